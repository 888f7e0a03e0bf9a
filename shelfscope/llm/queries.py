"""Predefined queries over the operators. Each takes a session and a directory of Parquet tables."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from shelfscope.llm import (
    bpe,
    chat,
    decontamination,
    fixity,
    jaccard,
    katz,
    lexical,
    mixing,
    neighbours,
    periodic,
    substrings,
    toxicity,
)
from shelfscope.llm.documents import read_corpus_table
from shelfscope.llm.token_ledger import TokenLedger
from shelfscope.llm.tokenizing import count_tokens
from shelfscope.llm.warc import write_archives
from shelfscope.plans.scratch import new_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_PASSES = 2
VOCABULARY_FILE = "byte_bpe_50k.json"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and output digests."""
    deduplicated = substrings.remove_duplicate_substrings(
        _read_texts(spark, data_dir), min_words=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _words_digest().alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, with its source's target."""
    sizes = mixing.measure_documents(read_corpus_table(spark, data_dir, "documents"))
    return mixing.with_copies(sizes, plan_standard_mix(sizes), MIX_BUDGET).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def plan_standard_mix(sizes: DataFrame) -> DataFrame:
    """Plan a mix of 1.5 times the corpus size, with at most two passes over any source."""
    weights = mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    return mixing.plan_mix(sizes, weights, [MIX_BUDGET], MAX_PASSES)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz bigram model trained on a 90% split."""
    model, scores = katz.fit_and_score(
        _read_texts(spark, data_dir), learn=_fold(10) != 0, order=2
    )
    return scores.selectExpr(
        "doc_id",
        "NOT learned AS held_out",
        "n_tokens",
        "n_known",
        f"{model.statistics.tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out a third of the labels."""
    docs = _read_texts(spark, data_dir)
    held_out = _fold(3) == 1
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    return toxicity.score_toxicity(docs, toxicity.train_model(docs, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "toxic_spans",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates.

    Documents are linked when their three-word shingles have a Jaccard similarity of at least 0.9.
    """
    config = jaccard.SimilarityConfig(shingle_words=3, threshold=0.9)
    groups = jaccard.find_similarity_groups(_read_texts(spark, data_dir), config)
    return groups.select("doc_id", "n_shingles", "component_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector, excluding itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), k=20
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked item count and highest-overlap item."""
    items = decontamination.build_completion_items(
        read_corpus_table(spark, data_dir, "benchmark")
    )
    overlap_sort_key = (
        "struct(l.question_overlap, l.answer_overlap, l.score, l.item_id)"
    )
    return (
        decontamination.find_leaks(_read_texts(spark, data_dir), items)
        .withColumn(
            "best", expr(f"array_max(transform(leaks, l -> {overlap_sort_key}))")
        )
        .selectExpr(
            "doc_id",
            "size(leaks) > 0 AS contaminated",
            "size(leaks) AS n_items",
            "best.*",
        )
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all conversations as training text in the standard format, with their loss masks."""
    return chat.format_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def build_archive_tree(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages to a new directory and return the Merkle tree used to verify replicas."""
    archive_dir = archive_dir or new_path(spark, "archive")
    write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        archive_dir,
        datetime.now(timezone.utc),
    )
    return fixity.build_merkle_tree(spark, archive_dir)


def token_totals(
    spark: SparkSession, data_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Commit all documents' token counts to a new ledger; return totals by source and language."""
    docs = read_corpus_table(spark, data_dir, "documents")
    ledger = TokenLedger(spark, new_path(spark, "ledger"))
    ledger.commit(
        "documents", count_tokens(docs, vocabulary_file or _default_vocabulary_path())
    )
    return ledger.totals()


def token_digests(
    spark: SparkSession, data_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text.

    The vocabulary defaults to the standard one in the ``TOKENIZER_DIR`` directory.
    """
    vocabulary = bpe.Vocabulary.read(vocabulary_file or _default_vocabulary_path())
    return bpe.encode_and_decode(_read_texts(spark, data_dir), vocabulary).select(
        "doc_id",
        expr("length(packed_ids) div 4 AS n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`periodic_run_report` for all documents."""
    return periodic_run_report(_read_texts(spark, data_dir))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each document's longest periodic run and digests of its runs and remaining words."""
    runs_with_sort_key = "transform(runs, r -> struct(-r.length AS shortness, r.start, r.period, r.length))"
    run_lines = (
        r"transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n')"
    )
    return (
        periodic.collapse_runs(docs.select("doc_id", "text"))
        .withColumn("longest", expr(f"array_min({runs_with_sort_key})"))
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            *("longest.start", "longest.length", "longest.period"),
            expr("(1000 * longest.length) div longest.period AS exponent_milli"),
            expr(f"sha2(array_join({run_lines}, ''), 256) AS runs_sha256"),
            _words_digest().alias("collapsed_sha256"),
        )
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by lexical search score for each benchmark item."""
    items = read_corpus_table(spark, data_dir, "benchmark").selectExpr(
        "item_id query_id", "text"
    )
    ranked = lexical.ranked_search(_read_texts(spark, data_dir), items, k=10)
    return ranked.withColumnRenamed("query_id", "item_id")


def _default_vocabulary_path() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}"


def _words_digest() -> Column:
    """Return the SHA-256 of the words in ``text``, joined by single spaces."""
    normalized_text = regexp_replace(
        regexp_replace("text", r"[\x09-\x0D]", " "), "  +", " "
    )
    return sha2(coalesce(trim(normalized_text), lit("")), 256)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
