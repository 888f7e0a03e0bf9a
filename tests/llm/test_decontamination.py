"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from shelfscope.llm import bm25, decontamination
from shelfscope.llm.decontamination import (
    build_completion_items,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import assert_same_rows, make_df, physical_plan, collect_rows

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.2, 0.6, 0.95])
def test_block_max_wand_matches_brute_force(threshold, monkeypatch):
    monkeypatch.setattr(bm25, "_STEP_CELLS", 3000)
    monkeypatch.setattr(bm25, "_STEP_LANES", 500)
    rng = np.random.default_rng(0)
    entries = [Counter(rng.zipf(1.3, rng.integers(1, 20)) % 300) for _ in range(700)]
    queries = [set(rng.zipf(1.3, 64) % 400) for _ in range(60)]
    doc_freq = Counter(word for entry in entries for word in entry)
    avg_length = sum(entry.total() for entry in entries) / 700

    def score(query, entry):
        length_norm = 1.2 * (0.25 + 0.75 * entry.total() / avg_length)
        idf = {
            w: math.log(1 + (700.5 - doc_freq[w]) / (doc_freq[w] + 0.5)) for w in entry
        }
        return sum(
            idf[w] * tf * 2.2 / (tf + length_norm)
            for w, tf in entry.items()
            if w in query
        )

    normalized_scores = {
        (q, e): score(query, entry) / score(entry, entry)
        for q, query in enumerate(queries)
        for e, entry in enumerate(entries)
    }
    occurrences = [
        (e, word) for e, entry in enumerate(entries) for word in entry.elements()
    ]
    index = bm25.InvertedIndex(*np.array(occurrences).T, threshold)
    query_ids, words = np.array(
        [(q, word) for q, query in enumerate(queries) for word in query]
    ).T
    terms = index.terms(words)
    hits = index.search(query_ids[terms >= 0], terms[terms >= 0])
    expected = {
        pair: value for pair, value in normalized_scores.items() if value >= threshold
    }
    assert 0 < len(hits) == len(expected) < len(normalized_scores)
    assert {(q, e): value for q, e, value in hits} == pytest.approx(expected)


def test_prunes_all_blocks_for_term_present_in_every_entry():
    entries = np.repeat(np.arange(100), 2)
    index = bm25.InvertedIndex(entries, (entries + 1) * np.tile([0, 1], 100), 0.6)
    query = np.array([0])
    common_term = index.terms(np.array([0]))
    assert (
        not len(index._live_blocks(query, common_term))
        and index.search(query, common_term) == []
    )
    assert index.search(query.repeat(2), index.terms([0, 8])) == [
        (0, 7, pytest.approx(1))
    ]


@pytest.mark.parametrize(
    "index_bytes", [4000, 10**6], ids=["several indexes", "one index"]
)
def test_finds_leaks_at_any_offset_and_ignores_reordered_words(spark, index_bytes):
    question = generate_words(1, 30)
    answer = generate_words(2, 12)
    essay = generate_words(3, 300)
    items = [
        (1, question, answer),
        (2, essay, ["b"]),
        (3, ["who", "is", "zed"], ["nobody"]),
    ]
    items = [(n, " ".join(q_words), " ".join(a_words)) for n, q_words, a_words in items]
    items += [items[0], (4, None, None), (None, "", "?")]
    items += [(n, " ".join(generate_words(n, 25)), None) for n in range(10, 60)]
    injected = {
        1: question + answer,
        2: [f"{word.upper()}," for word in question],
        3: answer,
        4: question[:14] + ["edit"] + question[15:],
        5: essay,
        6: ["Who is Zed? Nobody."],
        7: sorted(question + answer),
        8: question[:9],
        9: ["who is zed"],
    }
    rows = [
        (n, " ".join(generate_words(-n, 1111 * n) + words + ["end"]))
        for n, words in injected.items()
    ]
    result = find_leaks(
        documents(spark, rows),
        make_df(spark, ITEMS_SCHEMA, items),
        index_bytes=index_bytes,
    )
    leaks = result.selectExpr("doc_id", "inline(leaks)").drop("score")
    assert collect_rows(leaks) == [
        (1, 1, 1.0, 1.0),
        (2, 1, 1.0, 0.0),
        (3, 1, 0.0, 1.0),
        (4, 1, pytest.approx(29 / 30), 0.0),
        (5, 2, 1.0, 0.0),
        (6, 3, 1.0, 1.0),
    ]


def find_leaks_brute_force(texts, items):
    """Score all passages against all item parts, assuming each is one distinctive index entry."""
    entries = [Counter(part) for _, *parts in items for part in parts]
    doc_freq = Counter(word for entry in entries for word in entry)
    avg_length = sum(entry.total() for entry in entries) / len(entries)

    def score_passage(passage, part):
        length_norm = 1.2 * (0.25 + 0.75 * len(part) / avg_length)
        idf = {w: math.log((len(entries) + 1) / (doc_freq[w] + 0.5)) for w in part}
        scores = {
            w: idf[w] * tf / (tf + length_norm) for w, tf in Counter(part).items()
        }
        return sum(score for w, score in scores.items() if w in passage) / sum(
            scores.values()
        )

    def compute_overlap(part, ngrams):
        match_starts = [
            pos for pos in range(len(part) - 3) if part[pos : pos + 4] in ngrams
        ]
        return len({pos + offset for pos in match_starts for offset in range(4)}) / len(
            part
        )

    for (doc_id, words), (item_id, *parts) in product(texts, items):
        passages = {pos: set(words[pos : pos + 64]) for pos in range(0, len(words), 32)}
        scored = [
            (pos, score_passage(passage, part))
            for pos, passage in passages.items()
            for part in parts
        ]
        hits, margin = [hit for hit in scored if hit[1] >= 0.6], sum(map(len, parts))
        ngram_starts = {
            n for pos, _ in hits for n in range(max(pos - margin, 0), pos + 64 + margin)
        }
        overlaps = [
            compute_overlap(part, [words[pos : pos + 4] for pos in ngram_starts])
            for part in parts
        ]
        if max(overlaps) >= 0.6:
            yield doc_id, item_id, max(score for _, score in hits), *overlaps


def test_partial_leak_scores_match_brute_force_regardless_of_index_sharding(spark):
    rng = random.Random(0)
    items = [
        (n, generate_words(n, rng.randint(16, 32)), generate_words(-n, 9))
        for n in range(1, 41)
    ]
    prefixes = [
        question[: round(len(question) * rng.uniform(0.5, 0.75))]
        for _, question, _ in items * 4
    ]
    texts = [
        (n, generate_words(f"a{n}", n) + prefix + generate_words(f"z{n}", 9))
        for n, prefix in enumerate(prefixes)
    ]
    expected = list(find_leaks_brute_force(texts, items))
    assert len(texts) / 4 < len(expected) < 3 * len(texts) / 4

    docs = documents(spark, [(n, " ".join(words)) for n, words in texts])
    benchmark = make_df(
        spark, ITEMS_SCHEMA, [(n, *map(" ".join, parts)) for n, *parts in items]
    )
    single_index, single_scan, multi_scan = (
        collect_rows(
            find_leaks(docs, benchmark, **limits).selectExpr("doc_id", "inline(leaks)")
        )
        for limits in (
            {},
            *({"index_bytes": 2000, "indexes_per_scan": n} for n in (9, 3)),
        )
    )
    assert single_index == single_scan == multi_scan
    assert_same_rows(single_index, expected)


def test_indexes_are_batched_per_corpus_scan(spark, monkeypatch):
    scans = []
    original_search = decontamination._search

    def search_spy(indexes):
        scans.append(list(indexes))
        return original_search(scans[-1])

    monkeypatch.setattr(decontamination, "_search", search_spy)
    # Each item counts as 100 bytes toward index_bytes.
    texts = [
        (n, " ".join(f"{n}x{pos}" for pos in range(10, 22)).ljust(84))
        for n in range(10, 30)
    ]
    docs = documents(spark, texts)
    items = make_df(spark, ITEMS_SCHEMA, [(*row, None) for row in texts])
    for per_scan, batch_sizes in ((2, [2, 2, 1]), (5, [5])):
        scans.clear()
        result = find_leaks(docs, items, index_bytes=400, indexes_per_scan=per_scan)
        assert list(map(len, scans)) == batch_sizes
        assert collect_rows(result, "doc_id", "leaks.item_id") == [
            (n, [n]) for n, _ in texts
        ]
    assert "Exchange" not in physical_plan(result)


def test_drop_contaminated_preserves_clean_and_edge_case_rows(spark):
    item = " ".join(generate_words(1, 20))
    benchmark = make_df(
        spark, "item_id long, text string", [(1, item), (2, None), (3, " ")]
    )
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "w1"), (None, "w1")]
    docs = documents(spark, [*clean_rows, (9, f"see {item}")])
    items = build_completion_items(benchmark)
    result = drop_contaminated(docs, items)
    assert collect_rows(result) == collect_rows(documents(spark, clean_rows))
    assert "Exchange" not in physical_plan(result)
    assert (
        drop_contaminated(docs, items.filter("item_id > 1")).count()
        == len(clean_rows) + 1
    )
    assert drop_contaminated(docs, items.limit(0)).count() == len(clean_rows) + 1
    assert drop_contaminated(docs.limit(0), items).count() == 0
