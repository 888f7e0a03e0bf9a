"""Test periodic run detection against a brute-force reference, using synthetic texts."""

import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shelfscope.llm import periodic, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, split_words
from tests.support import physical_plan, collect_rows


def find_runs_brute_force(words, min_words):
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            size = len(list(group))
            if is_match and size + period >= max(min_words, 2 * period):
                runs.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, period) for span, period in runs.items()), key=lambda run: run[::2]
    )


def repetitive_texts():
    rng = random.Random(4)
    previous = "a"
    fibonacci = "ab"
    while len(fibonacci) < 600:
        previous, fibonacci = fibonacci, fibonacci + previous

    def generate_nested_runs(depth):
        if not depth:
            return rng.choices("abc", k=rng.randint(1, 4))
        root = generate_nested_runs(depth - 1) + rng.choices(
            "abcd", k=rng.randint(0, 3)
        )
        return (root * 4)[: rng.randint(len(root), 4 * len(root))]

    sequences = [fibonacci, "a" * 11, "a" * 12, "a" * 40 + "b" + "a" * 40]
    sequences += [
        generate_nested_runs(depth) + generate_nested_runs(2)
        for depth in range(5)
        for _ in range(25)
    ]
    sequences += [rng.choices("ab", k=rng.randint(0, 150)) for _ in range(40)]
    sequences += [
        generate_words(n, n % 5) + generate_words(-n, n) * 2 for n in range(1, 70)
    ]
    for period in (1, 2, 3, 5, 7, 12):
        run = generate_words(period, period) * (300 // period)
        sequences += [(run[:pos] + ["break"]) * 2 + run for pos in (31, 64, 97, 130)]
    return [" ".join(sequence) for sequence in sequences]


@pytest.mark.parametrize("min_words", [2, 12, 31])
def test_runs_and_remaining_words_match_brute_force(spark, min_words):
    texts = [*EDGE_CASE_TEXTS, *repetitive_texts()]
    collapsed = periodic.collapse_runs(
        documents(spark, enumerate(texts)), min_words
    ).collect()
    assert len(collapsed) == len(texts)
    for row in collapsed:
        words = split_words(texts[row.doc_id])
        runs = find_runs_brute_force(words, min_words)
        removed = {
            i
            for start, size, period in runs
            for i in range(start + period, start + size)
        }
        assert list(map(tuple, row.runs)) == runs
        assert split_words(row.text) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert runs or row.text == texts[row.doc_id]


def test_finds_full_runs_in_very_long_texts_with_two_shuffles(spark):
    unit = [f"u{n}" for n in range(70_001)]
    texts = [" ".join(["x", *unit, *unit, "u0", "y"]), "go " * 50_000]
    runs = periodic.find_runs(documents(spark, enumerate(texts)))
    assert physical_plan(runs).count("Exchange") == 2
    assert collect_rows(runs.drop("key")) == [
        (0, 1, 140_003, 70_001),
        (1, 0, 50_000, 1),
    ]


@pytest.mark.parametrize("period", [1, 7, 300])
def test_total_tile_size_scales_linearly_with_run_length(period):
    def compute_replication_factor(length):
        text = " ".join(f"w{i % period}" for i in range(length))
        batch = pa.record_batch({"doc_id": [1], "key": [1], "text": [text]})
        tiles = periodic._build_tiles([batch], periodic.MIN_WORDS)
        return sum(len(tile_batch["words"].flatten()) for tile_batch in tiles) / length

    assert compute_replication_factor(2**19) == pytest.approx(
        compute_replication_factor(2**14), rel=0.1
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = "Go\ton " * 7 + "home."
    other_text = "so " * 12
    rows = [(1, text), (1, text), (1, other_text), (None, text)]
    docs = documents(spark, rows).withColumns({"runs": lit(0), "cut": lit(1)})
    collapsed = periodic.collapse_runs(docs)
    assert collapsed.columns == [
        *docs.drop("runs").columns,
        "runs",
        "n_words",
        "n_removed",
    ]
    assert Counter(collect_rows(collapsed, "doc_id", "text", "cut", "spans")) == {
        (1, "Go\ton home.", 1, "spans"): 2,
        (1, "so", 1, "spans"): 1,
        (None, "Go\ton home.", 1, "spans"): 1,
    }
    assert periodic.collapse_runs(documents(spark, [])).collect() == []


def test_report_selects_earliest_longest_run(spark):
    docs = documents(spark, [(1, "x " + "a b c d e " * 3 + "f " * 15), (2, None)])
    columns = "doc_id", "n_runs", "start", "length", "period", "exponent_milli"
    assert collect_rows(queries.periodic_run_report(docs), *columns) == [
        (1, 2, 1, 15, 5, 3000),
        (2, 0, None, None, None, None),
    ]
