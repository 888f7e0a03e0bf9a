import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from shelfscope.llm import jaccard
from shelfscope.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    generate_words,
    split_words,
)
from tests.support import changed_settings, physical_plan, collect_rows


def shingles(text, shingle_size):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def meets_jaccard_threshold(left, right, threshold):
    return bool(left) and len(left & right) >= Fraction(str(threshold)) * len(
        left | right
    )


def generate_near_duplicates():
    """Generate near-duplicate edit chains and loose clusters of varying sizes, plus edge cases."""
    rng, texts = random.Random(2), []
    for seed, (length, num_variants) in enumerate(
        [(150, 60), (12, 12), (40, 25), (5, 5), (9000, 3)]
    ):
        versions = [generate_words(seed, length)]
        for _ in range(num_variants):
            words = list(rng.choice(versions))
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(3)] = generate_words(
                rng.random(), rng.randrange(1, 3)
            )
            versions.append(words)
        texts += [" ".join(words) for words in versions]
    texts += [texts[0].upper(), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_similarity_groups_match_brute_force_with_small_tiles(spark):
    rows = generate_near_duplicates()
    shingle_sets = [shingles(text, 3) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if meets_jaccard_threshold(shingle_sets[i], shingle_sets[j], 0.9):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    assert 20 < len(set(labels)) < len(rows) - 40
    groups = find_similarity_groups(
        documents(spark, rows), SimilarityConfig(3, 0.9, tile_shingles=1500)
    )
    expected = [
        (n, len(shingle_sets[n]), labels[n], labels[n] == n) for n in range(len(rows))
    ]
    assert collect_rows(groups.drop("key")) == expected


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, as_if_large):
    rows = generate_near_duplicates()
    pairs, members = find_similar_pairs(
        documents(spark, rows), SimilarityConfig(2, 0.7, tile_shingles=4000)
    )
    shingle_sets = {
        key: shingles(rows[doc_id][1], 2) for doc_id, key in members.collect()
    }
    expected = {
        frozenset((a, b)): pytest.approx(
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b])
        )
        for a, b in combinations(shingle_sets, 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], 0.7)
    }
    assert {
        frozenset((a, b)): similarity for a, b, similarity in pairs.collect()
    } == expected


def test_bitmap_filter_prunes_templated_pages_before_exact_comparison(
    spark, monkeypatch
):
    rng = random.Random(0)
    template = generate_words(1, 400)
    row_counts = []
    original_links = jaccard._links

    def generate_page():
        slots = {pos: f"slot{pos}{rng.choice('ab')}" for pos in range(5, 400, 10)}
        return " ".join(slots.get(pos, word) for pos, word in enumerate(template))

    def links_spy(tiles, *args, **kwargs):
        row_counts.append(tiles.count())
        return original_links(tiles, *args, **kwargs)

    monkeypatch.setattr(jaccard, "_links", links_spy)
    rows = [(n, generate_page()) for n in range(300)]
    rows.append((300, rows[0][1] + " more"))
    similar_pairs, _ = find_similar_pairs(
        documents(spark, rows), SimilarityConfig(tile_shingles=20_000)
    )
    all_pairs = combinations([shingles(text, 5) for _, text in rows], 2)
    assert (
        similar_pairs.count()
        == sum(meets_jaccard_threshold(*pair, 0.8) for pair in all_pairs)
        > 0
    )
    assert sum(row_counts) < 60


def test_large_group_is_split_across_tasks_even_if_it_fits_one_tile(spark, monkeypatch):
    base_words = generate_words(1, 100)
    tile_sizes = []
    original_links = jaccard._links

    def links_spy(tiles, *args, **kwargs):
        tile_sizes.extend(size for _, size in tiles.groupBy("tile").count().collect())
        return original_links(tiles, *args, **kwargs)

    monkeypatch.setattr(jaccard, "_links", links_spy)
    texts = [[*base_words, f"end{n}"] for n in range(1500)]
    # These are too long to match the group, except the one that shares "end1499" with a member.
    texts += [
        [*base_words, f"end{n}", *generate_words(n, 23)] for n in range(1499, 1503)
    ]
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        groups = find_similarity_groups(
            documents(spark, enumerate(map(" ".join, texts)))
        )
    assert collect_rows(groups, "doc_id", "component_id") == [
        (n, n * (n > 1500)) for n in range(1504)
    ]
    assert max(tile_sizes) < 400


def test_deduplication_keeps_one_row_per_group_with_inclusive_threshold(spark):
    rows = [(3, "a b c d e"), (2, "a b c d"), (4, "a b c x y"), (None, "A B C D")]
    rows += [
        (5, "twice"),
        (5, "twice"),
        (5, "same id"),
        (6, None),
        (7, None),
        (None, "no id"),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs, SimilarityConfig(1, 0.8))
    assert deduplicated.schema == docs.schema
    dropped = Counter([rows[0], rows[3], rows[4]])
    assert (
        Counter(collect_rows(deduplicated, "doc_id", "text")) == Counter(rows) - dropped
    )


def test_deduplication_is_deterministic_and_prunes_duplicates_before_shuffle(spark):
    rows = [(1, "a b", "en", f"site{n * 7 % 300:03}") for n in range(1, 301)] + [
        (2, "c d")
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows))
    assert re.search(r"WindowGroupLimit .*Partial", physical_plan(deduplicated))
    assert collect_rows(deduplicated, "doc_id", "source") == [
        (1, "site000"),
        (2, "web"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_bitmaps_give_tight_lower_bound_on_symmetric_difference():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 1100)
    left, right = jaccard._build_bitmaps(
        np.array([1000, 1000]), np.append(hashes[:1000], hashes[100:])
    )
    assert 160 <= np.bitwise_count(left ^ right).sum() <= 200
