"""Test that skew-resistant query plans match simple reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, permutations
from operator import length_hint
from pathlib import Path
from threading import Event
from urllib.parse import urlparse

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import desc, spark_partition_id

from shelfscope.plans import first_come, joins
from shelfscope.plans.compose import Step, run_concurrently, run_dag
from shelfscope.plans.concatenation import concat_lines
from shelfscope.plans.first_come import deduplicate_first_wins
from shelfscope.plans.ordering import number_lines, number_rows
from shelfscope.plans.overlap import closest_sets, overlapping_sets
from shelfscope.plans.quantiles import exact_median
from shelfscope.plans.ranking import top_per_group
from shelfscope.plans.scratch import materialize, scratch_scope
from tests.support import changed_settings, make_df, physical_plan, collect_rows


def make_skewed_df(spark):
    """Return 12,000 rows, a third of them with key 0 and a few with a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 > 1 THEN id % 700 END AS key"
    return spark.range(0, 12_000, 1, 16).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how):
    df = make_skewed_df(spark)
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS value")
    salted = joins.lookup(df, lookup_df, "key", how)
    assert "_salt" in physical_plan(salted)
    assert collect_rows(salted) == collect_rows(df.join(lookup_df, "key", how))


def test_salted_lookup_is_deterministic_after_shuffle_file_loss(spark, as_if_large):
    joined = joins.lookup(make_skewed_df(spark), spark.range(700).toDF("key"), "key")
    first_result = collect_rows(joined)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_rows(joined) == first_result


def test_uniform_keys_are_not_salted(spark, as_if_large):
    joined = joins.lookup(make_skewed_df(spark), spark.range(700), "id")
    assert "_salt" not in physical_plan(joined)


def test_lookup_distributes_hot_key_across_tasks(spark, as_if_large):
    joined = joins.lookup(make_skewed_df(spark), spark.range(700).toDF("key"), "key")
    rows = joined.select("key", spark_partition_id().alias("task")).collect()
    hot_rows_per_task = Counter(row.task for row in rows if row.key == 0)
    assert max(hot_rows_per_task.values()) < sum(hot_rows_per_task.values()) / 2


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_small_batch_filters_large_table_before_shuffle(spark, how):
    batch_df = spark.range(-5, 5).toDF("key")
    lookup_df = spark.range(100_000).toDF("key")
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        joined = joins.lookup(batch_df, lookup_df, "key", how)
        scan_stage_plan = (
            physical_plan(joined).split("Range (0, 100000")[0].split("Exchange")[-1]
        )
        assert "BroadcastHashJoin" in scan_stage_plan
        assert collect_rows(joined) == collect_rows(
            batch_df.join(lookup_df, "key", how)
        )


@pytest.mark.parametrize(
    "threshold, width, fits", [(2000, 10, True), (2000, 900, False), (-1, 0, False)]
)
def test_selection_is_broadcast_only_within_size_threshold(
    spark, threshold, width, fits
):
    selection = spark.range(10_000).filter("id < 10")
    selection = selection.selectExpr("id AS key", f"repeat('x', {width}) AS text")
    with changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}
    ):
        joined = joins.join_selection(make_skewed_df(spark), selection, "key")
        assert ("Broadcast" in physical_plan(joined)) == fits
    assert collect_rows(joined) == collect_rows(
        make_skewed_df(spark).join(selection, "key")
    )


@pytest.mark.parametrize("key", ["key", "id"], ids=["skewed", "even"])
def test_partition_by_key_balances_rows_and_avoids_second_shuffle(
    spark, as_if_large, key
):
    df = make_skewed_df(spark)
    distinct_df = joins.partition_by_key(
        df, key, joins.heat(df, key) > 0, "id"
    ).distinct()
    assert physical_plan(distinct_df).count("Exchange") == 1
    rows_per_task = Counter(collect_rows(distinct_df.select(spark_partition_id())))
    assert max(rows_per_task.values()) < 12_000 / 3


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(make_skewed_df(spark), ["key"], [desc("id")], 3)
    assert "Partial" in physical_plan(top_df).split("Exchange")[1]
    with changed_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}
    ):
        salted = collect_rows(
            top_per_group(make_skewed_df(spark), ["key"], [desc("id")], 3)
        )
    assert salted == collect_rows(top_df)


@pytest.mark.parametrize("size", [0, 3, 1000])
def test_row_numbers_are_consecutive_in_sort_order(spark, as_if_large, size):
    values = random.Random(size).sample(range(-(2**61), 2**61), size)
    numbered = number_rows(
        make_df(spark, "seq bigint", zip(values)), ["seq"], "number", after=2**40
    )
    assert collect_rows(numbered, "number", "seq") == list(
        enumerate(sorted(values), start=2**40 + 1)
    )


def test_lines_are_numbered_across_blocks_without_range_shuffle(spark, as_if_large):
    rows = [(name, line_no) for name in ("B", "a", "é") for line_no in range(1, 40, 3)]
    df = make_df(spark, "file_name string, line_no bigint", rows[::-1])
    numbered = number_lines(df, "id", after=7, block_lines=8)
    assert collect_rows(numbered) == [
        (*row, row_id) for row_id, row in enumerate(rows, 8)
    ]
    assert "rangepartitioning" not in physical_plan(numbered)


def test_concat_lines_preserves_order_across_chunks(spark):
    lines = [("a", line_no, f"line {line_no}") for line_no in range(25)]
    df = make_df(
        spark, "key string, line_no bigint, text string", lines[::-1]
    ).repartition(3)
    assert collect_rows(concat_lines(df, ["key"], piece_rows=4)) == [
        ("a", 25, "\n".join(text for *_, text in lines))
    ]


def insert_sequentially(key_pairs):
    seen_ids, seen_asins, inserted = set(), set(), []
    for seq, (product_id, asin) in enumerate(key_pairs):
        if product_id not in seen_ids and asin not in seen_asins:
            seen_ids.add(product_id)
            seen_asins.add(asin)
            inserted.append((seq, product_id, asin))
    return inserted


@given(
    st.lists(
        st.tuples(st.integers(0, 14), st.integers(0, 14)), min_size=15, max_size=60
    )
)
@example([])
@example([(1, 1), (1, 2), (2, 2)])
@example([(1, 1), (2, 1), (2, 2)])
@example([(i // 2, (i + 1) // 2) for i in range(5000)])
def test_deduplicate_matches_sequential_inserts(spark, as_if_large, key_pairs):
    df = make_df(
        spark,
        "seq int, a int, b int",
        [(seq, *keys) for seq, keys in enumerate(key_pairs)],
    )
    assert collect_rows(
        deduplicate_first_wins(df, ["a", "b"], ["seq"])
    ) == insert_sequentially(key_pairs)


def test_conflict_chain_spanning_multiple_ranges_is_resolved(spark):
    key_pairs = [(i // 2, (i + 1) // 2) for i in range(100)]
    df = make_df(
        spark,
        "seq int, a int, b int",
        [(seq, *keys) for seq, keys in enumerate(key_pairs)],
    )
    assert collect_rows(
        deduplicate_first_wins(df, ["a", "b"], ["seq"], 40)
    ) == insert_sequentially(key_pairs)


def test_duplicates_and_simple_conflicts_send_no_rows_to_python(spark, monkeypatch):
    python_row_counts = []
    original_walk = first_come._walk

    def spy_on_walk(pending, keys, ranges):
        python_row_counts.append(pending.count())
        return original_walk(pending, keys, ranges)

    monkeypatch.setattr(first_come, "_walk", spy_on_walk)
    monkeypatch.setattr(first_come, "FOLD_ROWS", 0)
    key_pairs = [(n, n) for n in range(50)] * 3 + [(1, 99), (98, 2), (3, 4)]
    df = make_df(
        spark,
        "seq int, a int, b int",
        [(seq, *keys) for seq, keys in enumerate(key_pairs)],
    )
    assert collect_rows(
        deduplicate_first_wins(df, ["a", "b"], ["seq"])
    ) == insert_sequentially(key_pairs)
    assert sum(python_row_counts) == 0


def test_short_conflict_chain_is_resolved_without_python(spark, monkeypatch):
    monkeypatch.delattr(first_come, "_walk")
    key_pairs = [(i // 2, (i + 1) // 2) for i in range(first_come.FOLD_ROWS)]
    df = make_df(
        spark,
        "seq int, a int, b int",
        [(seq, *keys) for seq, keys in enumerate(key_pairs)],
    )
    assert collect_rows(
        deduplicate_first_wins(df, ["a", "b"], ["seq"])
    ) == insert_sequentially(key_pairs)


def test_many_conflict_chains_are_resolved_in_balanced_tasks_without_python(
    spark, monkeypatch
):
    fold_results, original_fold = [], first_come._fold

    def spy_on_fold(*args):
        fold_results.append(original_fold(*args))
        return fold_results[-1]

    monkeypatch.setattr(first_come, "_fold", spy_on_fold)
    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", None)
    base_df = spark.range(900_000).selectExpr(
        "id AS seq", "id % 100000 * 5 base", "id div 100000 n"
    )
    df = base_df.selectExpr(
        "seq", "n", "base + n div 2 AS a", "base + (n + 1) div 2 AS b"
    )
    deduplicated = deduplicate_first_wins(df, ["a", "b"], ["seq"])
    assert collect_rows(deduplicated.groupBy("n").count()) == [
        (n, 100_000) for n in range(0, 9, 2)
    ]
    rows_per_task = dict(
        fold_results[0].groupBy(spark_partition_id()).count().collect()
    )
    assert len(rows_per_task) == 8 and max(rows_per_task.values()) < 1.1 * min(
        rows_per_task.values()
    )


def test_deduplicate_handles_mixed_chains_random_conflicts_and_hot_key(spark):
    rng = random.Random(3)
    chains = [
        [
            (10_000 * chain_id + i // 2, 10_000 * chain_id + (i + 1) // 2)
            for i in range(length)
        ]
        for chain_id, length in enumerate([1500, 2500, 1200, 999, *range(1, 60)], 1)
    ]
    chains.append([(rng.randrange(900), rng.randrange(900)) for _ in range(3000)])
    # A third of the rows share a hot key; the first depends on the end of a long conflict chain.
    chains[0] += [(-1, 10_750), *((-1, -i) for i in range(1, 5000))]
    chain_iterators = [
        chain for chain in map(iter, chains) for _ in range(length_hint(chain))
    ]
    key_pairs = [
        next(chain) for chain in rng.sample(chain_iterators, len(chain_iterators))
    ]
    df = make_df(
        spark,
        "seq int, a int, b int",
        [(seq, *keys) for seq, keys in enumerate(key_pairs)],
    )
    assert collect_rows(
        deduplicate_first_wins(df, ["a", "b"], ["seq"])
    ) == insert_sequentially(key_pairs)


@pytest.mark.parametrize("count", [0, 5, joins.MAX_IN_LIST_KEYS + 1])
def test_key_filter_matches_plain_join_and_joins_only_above_in_list_limit(spark, count):
    df = make_skewed_df(spark)
    keys_df = make_df(spark, "k bigint", zip([None, *range(0, 2 * count, 2)]))
    key_filter = joins.KeyFilter(keys_df)
    for apply_filter, how in [
        (key_filter.having, "left_semi"),
        (key_filter.lacking, "left_anti"),
    ]:
        assert ("Join" in physical_plan(apply_filter(df, "key"))) == (
            count > joins.MAX_IN_LIST_KEYS
        )
        expected = df.join(keys_df.toDF("key"), "key", how)
        assert collect_rows(apply_filter(df, "key"), "id") == collect_rows(
            expected, "id"
        )


def test_dag_step_waits_only_for_its_dependencies(spark):
    completed, release_event = [], Event()
    steps = {
        "slow": Step(lambda: completed.append(release_event.wait(30) and "slow")),
        "fast": Step(lambda: completed.append("fast")),
        "after fast": Step(release_event.set, ["fast"]),
        "after both": Step(lambda: completed.append("last"), ["slow", "fast"]),
    }
    run_dag(spark, steps)
    assert completed == ["fast", "slow", "last"]


def test_no_dag_step_starts_after_failure(spark):
    started = Event()
    with pytest.raises(ZeroDivisionError):
        run_dag(
            spark, {"first": Step(lambda: 1 / 0), "next": Step(started.set, ["first"])}
        )
    assert not started.is_set()


INT32 = st.integers(-(2**31), 2**31 - 1) | st.integers(-3, 3) | st.integers(4094, 4098)


@given(
    st.lists(st.tuples(st.integers(0, 7), st.none() | INT32), min_size=30, max_size=90)
)
@example([(0, 2**31 - 1), (0, 2**31 - 2), (1, -1), (1, 4096), (2, None)])
def test_exact_median(spark, rows):
    groups = defaultdict(list)
    for group, value in rows:
        groups[group] += [] if value is None else [value]
    expected = sorted(
        (key, statistics.median(values)) for key, values in groups.items() if values
    )
    assert (
        collect_rows(exact_median(make_df(spark, "g int, v int", rows), "g", "v"))
        == expected
    )


def make_random_sets(seed):
    """Return 60 sets with skewed item frequencies; two items appear in most sets."""
    rng = random.Random(seed)
    probabilities = [0.9, 0.8, 0.3, 0.15, 0.15] + [0.04] * 40
    return {
        set_id: {item for item, p in enumerate(probabilities) if rng.random() < p}
        for set_id in range(60)
    }


def make_membership_df(spark, sets):
    rows = [(set_id, item) for set_id, items in sets.items() for item in items]
    return make_df(spark, "set_id int, item int", rows + rows[::5])


@pytest.mark.parametrize("min_shared, min_jaccard", [(1, 0.0), (3, 0.0), (2, 0.5)])
def test_overlapping_sets_match_brute_force(spark, min_shared, min_jaccard):
    sets = make_random_sets(min_shared)
    expected = [
        (i, j, len(a & b), len(a), len(b))
        for (i, a), (j, b) in combinations(sets.items(), 2)
        if len(a & b) >= max(min_shared, min_jaccard * len(a | b))
    ]
    actual = overlapping_sets(
        make_membership_df(spark, sets), min_shared, min_jaccard, rare_limit=4
    )
    assert collect_rows(actual) == expected


def make_skewed_sets():
    """Return sets with seven items at 50% frequency, rare items, and a set of all popular items."""
    rng = random.Random(5)
    probabilities = [0.5] * 7 + [0.03] * 12 + [0.006] * 100
    sets = [
        {i for i, p in enumerate(probabilities) if rng.random() < p} for _ in range(500)
    ]
    return dict(enumerate([*sets[:9], set(range(19)), *sets[9:]]))


@pytest.mark.parametrize(
    "seed, rare_limit", [(1, 5), (2, 25), (3, 0), (4, 100), (None, 8)]
)
def test_closest_sets_match_brute_force(spark, seed, rare_limit):
    sets = make_random_sets(seed) if seed else make_skewed_sets()
    neighbors = defaultdict(list)
    for (i, a), (j, b) in permutations(sets.items(), 2):
        if len(a & b) >= 2:
            neighbors[i].append((-len(a & b), j))
    expected = [
        (i, j, -negated_overlap, rank)
        for i, candidates in neighbors.items()
        for rank, (negated_overlap, j) in enumerate(sorted(candidates)[:3], start=1)
    ]
    assert collect_rows(
        closest_sets(make_membership_df(spark, sets), 2, 3, rare_limit)
    ) == sorted(expected)


def test_items_shared_by_all_sets_do_not_cause_join_explosion(spark, as_if_large):
    """Generating every pair of sets would produce five billion rows."""
    memberships = spark.range(100_000).selectExpr(
        "id AS set_id", "explode(array(1, 2, 3)) AS item"
    )
    closest = closest_sets(memberships, min_shared=2, limit=2)
    assert closest.count() == 200_000
    assert collect_rows(closest.filter("set_id IN (1, 777)")) == [
        (1, 0, 3, 1),
        (1, 2, 3, 2),
        (777, 0, 3, 1),
        (777, 1, 3, 2),
    ]


def test_scratch_scope_removes_only_its_own_tables(spark):
    def write_scratch_file():
        return Path(urlparse(materialize(spark.range(1), "rows").inputFiles()[0]).path)

    unscoped_path = write_scratch_file()
    with scratch_scope(spark):
        scoped_paths = run_concurrently(spark, [write_scratch_file, write_scratch_file])
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists()
    assert unscoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not any(path.exists() for path in scoped_paths)
