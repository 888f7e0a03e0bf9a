"""Test the predefined queries and the corpus pipeline on the sample tables."""

import base64
import math
import os
import random
import re
import string
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import starmap
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length, lit
from tiktoken import Encoding
from tokenizers import Tokenizer

import corpus_pipeline
from shelfscope.llm import chat, fixity, queries, queries_sql, warc
from shelfscope.llm.documents import read_corpus_table
from shelfscope.llm.tokenizing import SPLIT_PATTERN
from shelfscope.plans.scratch import materialize, shared_folder
from shelfscope.sources.files import Folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    ascii_lower,
    generate_words,
    split_words,
)
from tests.support import assert_same_rows, make_df, collect_rows


def column_by_id(data_dir, table, id_column, column):
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns[id_column], columns[column]))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passages, queries_sql.WORDS_AFTER_SUBSTRING_DEDUP),
        (queries.near_copy_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.periodic_runs, queries_sql.PERIODIC_RUNS),
        (queries.best_matches, queries_sql.BEST_MATCHES),
    ],
    ids=["repeated_passages", "near_copy_groups", "periodic_runs", "best_matches"],
)
def test_exact_queries_match_reference_sql(spark, data_dir, query, sql):
    assert_same_rows(
        collect_rows(query(spark, data_dir)), run_corpus_sql(data_dir, sql)
    )


def test_token_digests_match_tokenizers_library(spark, data_dir):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.VOCABULARY_FILE}"
    )

    def compute_digests(doc_id, text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        return (
            doc_id,
            len(ids),
            *(sha256(x).hexdigest() for x in (np.array(ids, "<u4"), decoded)),
        )

    texts = column_by_id(data_dir, "documents", "doc_id", "text")
    expected = sorted(starmap(compute_digests, texts.items()))
    assert collect_rows(queries.token_digests(spark, data_dir)) == expected


def test_language_model_has_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, data_dir
):
    texts = column_by_id(data_dir, "documents", "doc_id", "text")
    tokens = {n: [*split_words(ascii_lower(text)), None] for n, text in texts.items()}
    held_out_ids = {n for n in tokens if zlib.crc32(str(n).encode()) % 10 == 0}
    counts = Counter(token for n in tokens.keys() - held_out_ids for token in tokens[n])
    total = counts.total()

    def build_expected_row(doc_id):
        freqs = [counts[token] for token in tokens[doc_id]]
        baseline = sum(
            math.log10((c + 0.1) / (total + 0.1 * (len(counts) + 1))) for c in freqs
        )
        return (
            doc_id,
            doc_id in held_out_ids,
            len(freqs),
            sum(c > 0 for c in freqs),
            total,
            baseline,
        )

    scores = queries.language_model_scores(spark, data_dir).collect()
    assert_same_rows([row[:6] for row in scores], list(map(build_expected_row, tokens)))
    held_out_rows = [row for row in scores if row.held_out]
    assert (
        sum(row.base_score for row in held_out_rows)
        < sum(row.score for row in held_out_rows)
        < 0
    )


def test_source_mix_meets_every_target_within_half_a_document(spark, data_dir):
    mix = queries.source_mix(spark, data_dir)
    aggregates = (
        F.sum("size"),
        F.sum("taken"),
        F.max("size"),
        expr("every(taken <= 2 * size)"),
    )
    sources = mix.groupBy("source", "source_size", "target").agg(*aggregates).collect()
    for (
        _,
        source_size,
        target,
        size,
        sampled_size,
        max_doc_size,
        within_epoch_limit,
    ) in sources:
        assert size == source_size and target <= 2 * size and within_epoch_limit
        assert abs(sampled_size - target) <= max_doc_size / 2
    budget = 1.5 * sum(row.source_size for row in sources)
    assert sum(row.target for row in sources) == pytest.approx(budget)


def test_nearest_vectors_recall_against_brute_force(spark, data_dir):
    vectors = column_by_id(data_dir, "embeddings", "vec_id", "embedding")
    ids = np.array(list(vectors))
    points = np.array(list(vectors.values()))
    expected = set()
    for query_id in ids[ids % 20 == 0]:
        nearest = ids[np.lexsort((ids, -points @ vectors[query_id]))]
        expected |= {(query_id, vec_id) for vec_id in nearest[nearest != query_id][:20]}
    actual = collect_rows(
        queries.nearest_vectors(spark, data_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )


def test_contamination_check_flags_all_full_matches_and_requires_ngram_overlap(
    spark, data_dir
):
    def normalize(text):
        cleaned = re.sub(f"[{re.escape(string.punctuation)}]", " ", ascii_lower(text))
        return f" {' '.join(split_words(cleaned))} "

    def extract_ngrams(text):
        words = split_words(text)
        return set(zip(words, words[1:], words[2:], words[3:]))

    items = list(
        map(normalize, column_by_id(data_dir, "benchmark", "item_id", "text").values())
    )
    texts = column_by_id(data_dir, "documents", "doc_id", "text")
    texts, item_ngrams = {n: normalize(text) for n, text in texts.items()}, set().union(
        *map(extract_ngrams, items)
    )
    full_match_ids = {
        n for n, text in texts.items() if any(item in text for item in items)
    }
    overlap_ids = {
        n for n, text in texts.items() if len(extract_ngrams(text) & item_ngrams) > 1
    }
    flagged_df = queries.benchmark_leaks(spark, data_dir).filter("contaminated")
    assert (
        set()
        < full_match_ids
        <= {row.doc_id for row in flagged_df.collect()}
        <= overlap_ids
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_labels(spark, data_dir):
    scores = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scores.join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.8 and positive_rate_by_label[0] < 0.02


def test_held_out_labels_do_not_affect_toxicity_scores(spark, data_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped = expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    labels = read_corpus_table(spark, data_dir, "labels").withColumn("toxic", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    original_df, altered_df = (
        queries.toxicity_scores(spark, folder) for folder in (data_dir, tmp_path)
    )
    assert collect_rows(altered_df) == collect_rows(original_df)


def test_loss_masks_cover_exactly_the_assistant_turns(spark, data_dir):
    assistant_turns = defaultdict(list)
    for turn in (
        pq.read_table(f"{data_dir}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        assistant_turns[turn["conv_id"]] += [turn["text"]] * (
            turn["role"] == "assistant"
        )
    assert assistant_turns == {
        row.conv_id: [
            chat.unescape(row.text[start:end]) for start, end in row.loss_spans
        ]
        for row in queries.formatted_conversations(spark, data_dir).collect()
    }


def test_archive_audit_matches_record_by_record_comparison(spark, data_dir, tmp_path):
    # Deliberately corrupt the replica by flipping single bits at random offsets within records.
    tree = queries.build_archive_tree(spark, data_dir, f"{tmp_path}/primary")
    rng, expected = random.Random(0), []
    (tmp_path / "replica").mkdir()
    for file in (tmp_path / "primary").glob("*.warc.gz"):
        original = file.read_bytes()
        spans = [slice(r.offset, r.offset + r.length) for r in warc.records(original)]
        corrupted = bytearray(original)
        for span in rng.sample(spans[::2], len(spans) // 10):
            corrupted[rng.randrange(span.start, span.stop)] ^= 1 << rng.randrange(8)
        (tmp_path / "replica" / file.name).write_bytes(corrupted)
        expected += [
            (file.name, s.start, "altered")
            for s in spans
            if original[s] != corrupted[s]
        ]
    diff_df = fixity.diff_merkle_trees(
        tree, fixity.build_merkle_tree(spark, f"{tmp_path}/replica")
    )
    assert expected and collect_rows(
        diff_df, "file", "primary_offset", "finding"
    ) == sorted(expected)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_totals_match_tiktoken_counts(spark, data_dir, name):
    file = Path(os.environ["TOKENIZER_DIR"], name)
    lines = map(bytes.split, file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    counts = defaultdict(list)
    for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        counts[doc["source"], doc["lang"]].append(
            len(encoding.encode_ordinary(doc["text"]))
        )
    totals = queries.token_totals(spark, data_dir, str(file)).drop("tokenizer")
    assert collect_rows(totals) == sorted(
        (*key, len(lengths), sum(lengths)) for key, lengths in counts.items()
    )


def test_each_pipeline_stage_drops_only_its_target_documents(spark, tmp_path):
    # The texts are synthetic; "zork" is a placeholder for an insult.
    texts = {n: " ".join(generate_words(n, 200)) for n in range(60)}
    benchmark_item = " ".join(generate_words("item", 30))
    texts |= {n: f"zork {texts[n]} zork" for n in range(20)}
    texts |= {
        60: texts[20] + " again",
        61: " ".join(generate_words(21, 60) + generate_words("own", 99)),
        62: " ".join(generate_words(22, 60)),
        63: f"{benchmark_item} {' '.join(generate_words('other', 99))}",
        **dict(enumerate(EDGE_CASE_TEXTS, 70)),
    }
    docs = documents(
        spark, [*texts.items(), (30, texts[30]), (None, "no id", None, None)]
    )
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    output_columns = (
        "n_words",
        "n_removed",
        "toxicity",
        "toxic_spans",
        "leaks",
        "copies",
        "epoch",
    )
    docs = docs.withColumns({name: lit(name) for name in output_columns})
    labels = [(n, int(n < 20)) for n in range(2, 60)]
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark = make_df(spark, "item_id long, text string", [(1, benchmark_item)])
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    input_dtypes, remaining_ids = docs.dtypes, [*texts, None]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(20), [60], [62], [63]]
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)), "stage")
        remaining_ids = [
            doc_id for doc_id in remaining_ids if doc_id not in dropped_ids
        ]
        assert docs.dtypes == input_dtypes and {
            row.doc_id for row in docs.collect()
        } == set(remaining_ids)
    unique_text = " ".join(generate_words("own", 99))
    assert collect_rows(docs.filter("doc_id = 61"), "text", "n_chars") == [
        (unique_text, len(unique_text))
    ]
    assert docs.count() == len(remaining_ids)

    mix = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert sum(len((row.text or "").split()) for row in mix) == pytest.approx(
        1.5 * 8108, abs=110
    )
    assert {row[-len(output_columns) :] for row in mix} == {
        (*output_columns[:-1], epoch) for epoch in (1, 2)
    }


def test_pipeline_handles_empty_tables_and_cleans_up_intermediate_output(
    spark, data_dir, tmp_path
):
    for name in ("documents", "labels", "benchmark"):
        empty_df = read_corpus_table(spark, data_dir, name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    scratch_dir = Folder(spark, shared_folder(spark))
    initial_entries = scratch_dir.entries()
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    new_entries = [
        name for name in scratch_dir.entries() if name not in initial_entries
    ]
    assert [name.partition("-")[0] for name in new_entries] == ["source_mix"]
