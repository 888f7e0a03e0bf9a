import random
from collections import Counter

import pytest

from shelfscope.llm import substrings
from shelfscope.llm.documents import keyed_texts
from shelfscope.llm.substrings import (
    find_duplicate_substrings,
    remove_duplicate_substrings,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    split_words,
)
from tests.support import collect_rows


def deduplicate_brute_force(rows, min_words):
    first_doc_ids = {}
    for doc_id, text in rows:
        words = split_words(text) if doc_id is not None else []
        for start in range(len(words) - min_words + 1):
            window = tuple(words[start : start + min_words])
            first_doc_ids[window] = min(first_doc_ids.get(window, doc_id), doc_id)
    for doc_id, text in rows:
        words, removed = split_words(text), set()
        for start in range(len(words) - min_words + 1 if doc_id is not None else 0):
            if first_doc_ids[tuple(words[start : start + min_words])] < doc_id:
                removed.update(range(start, start + min_words))
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed
        )
        yield doc_id, remaining_words, len(words), len(removed)


def assert_matches_brute_force(spark, rows, min_words, anchor_words):
    deduped = remove_duplicate_substrings(
        documents(spark, rows), min_words, anchor_words
    ).collect()
    actual = [
        (row.doc_id, tuple(split_words(row.text)), row.n_words, row.n_removed)
        for row in deduped
    ]
    assert Counter(actual) == Counter(deduplicate_brute_force(rows, min_words))
    return deduped


def test_overlapping_duplicates_from_small_vocabulary_match_brute_force(
    spark, as_if_large
):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(400))) for _ in range(40)]
    assert_matches_brute_force(
        spark, list(enumerate([*texts, "a " * 700, "a b " * 300, "a " * 30])), 8, 3
    )


def test_handles_edge_case_rows_long_texts_and_frequent_passage(spark):
    passage = generate_words(1, 70)
    long_doc = generate_words(2, 30_000)
    rows = [
        (-5, " ".join(long_doc)),
        (-4, "\n".join(long_doc[:20_000] + ["edit"] + long_doc[20_001:])),
    ]
    for n in range(9, 90):
        rows.append(
            (
                n,
                " ".join(
                    generate_words(n, n % 9) + passage[n % 25 :] + generate_words(-n, 5)
                ),
            )
        )
    rows += [(100 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[5], (rows[6][0], " ".join(long_doc[:60])), (None, " ".join(passage))]
    deduped = assert_matches_brute_force(spark, rows, 50, 20)
    assert [
        row.text for row in sorted(r for r in deduped if (r.doc_id or 0) >= 100)
    ] == EDGE_CASE_TEXTS
    assert {tuple(row[name] for name in CONFLICTING_COLUMNS) for row in deduped} == {
        CONFLICTING_COLUMNS
    }


def test_periodic_texts_generate_few_probes(spark):
    docs = documents(
        spark, [(1, "a " * 100_000), (2, "x y " + "a " * 100_000 + "b c " * 999)]
    )
    probes, _ = substrings._find_seeds(keyed_texts(docs), 50, 20)
    assert probes.count() < 20
    assert collect_rows(remove_duplicate_substrings(docs), "doc_id", "n_removed") == [
        (1, 0),
        (2, 100_000),
    ]


def test_duplicate_is_reported_once_at_maximal_length(spark):
    passage = generate_words(1, 1000)
    rows = [(1, ["x", *passage]), (2, ["y", "y", *passage, "z"]), (3, passage[:49])]
    duplicates_df = find_duplicate_substrings(
        documents(spark, [(n, " ".join(words)) for n, words in rows])
    )
    assert collect_rows(duplicates_df.drop("key")) == [(2, 2, 1002, 1, 1)]


def test_preserves_whitespace_between_remaining_words(spark):
    docs = documents(spark, [(1, "a b c"), (2, "x\n\ny\ta  b c\nz  z a b\nc\n")])
    assert collect_rows(remove_duplicate_substrings(docs, 3, 2), "text") == [
        ("a b c",),
        ("x\n\ny\tz  z",),
    ]


def test_handles_empty_table_and_rejects_invalid_anchor_length(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="anchor_words"):
        remove_duplicate_substrings(documents(spark, []), 5, 6)
