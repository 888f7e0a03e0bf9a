from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from shelfscope.llm import mixing
from tests.llm.corpus import documents
from tests.support import make_df, physical_plan, collect_rows


def test_plan_mix_caps_targets_and_redistributes_excess(spark):
    sizes = {"a": 10, "B": 100, "é": 40, None: 250, "z": 0}
    rows = [
        (n, "w " * size or None, "en", source)
        for n, (source, size) in enumerate(sizes.items())
    ]
    docs = documents(spark, [*rows, (None, "", "en", "z"), rows[4]])
    doc_sizes = mixing.measure_documents(docs)
    plan = mixing.plan_mix(
        doc_sizes, mixing.assign_cyclic_weights(doc_sizes, (3, 1, 2)), [1.5, 9], 2
    )
    # Sources sort as B, a, z, é, null. All but null are capped, so null gets 600 - 300.
    assert dict(
        collect_rows(plan.filter("budget = 1.5"), "source", "target")
    ) == pytest.approx({"B": 200, "a": 20, "z": 0, "é": 80, None: 300})
    assert all(
        row.target == 2 * row.source_size for row in plan.filter("budget = 9").collect()
    )
    mix = mixing.sample_mix(docs, plan, 1.5)
    assert mix.columns == [*docs.columns, "epoch"]
    assert Counter(row.source for row in mix.collect()) == {
        "a": 2,
        "B": 2,
        "é": 2,
        None: 1,
    }
    assert "Sort" not in physical_plan(mix)


def test_thresholds_match_sorted_prefix_and_samples_are_nested_across_budgets(
    spark, as_if_large
):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id",
        "IF(id % 10 < 8, 'hot', IF(id % 10 = 8, 'rare', 'unweighted')) AS source",
    )
    sizes = mixing.measure_documents(docs, size=col("doc_id") % 97)
    weights = make_df(
        spark, "source string, weight double", [("hot", 3.0), ("rare", 1.0)]
    )
    budgets = [0.1, 0.1000001, 0.5]
    plan = mixing.plan_mix(sizes, weights, budgets, max_passes=4)
    previous_copies = defaultdict(int)
    for budget in budgets:
        rows = (
            mixing.with_copies(sizes, plan, budget)
            .toArrow()
            .sort_by("place")
            .to_pylist()
        )
        running_totals = defaultdict(int)
        for row in rows:
            full_passes, remainder = divmod(row["target"], row["source_size"])
            has_extra_copy = (
                remainder > 0
                and running_totals[row["source"]] + row["size"] / 2 <= remainder
            )
            assert row["copies"] == full_passes + has_extra_copy or not row["size"]
            assert row["copies"] >= previous_copies[row["doc_id"]]
            running_totals[row["source"]] += row["size"]
            previous_copies[row["doc_id"]] = row["copies"]
        target_fractions = {
            row["source"]: row["target"] / budget / sum(running_totals.values())
            for row in rows
        }
        assert target_fractions == pytest.approx(
            {"hot": 0.75, "rare": 0.25, "unweighted": 0}
        )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    sizes = mixing.measure_documents(docs)
    plan = mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, [1]), [1], 1)
    assert mixing.sample_mix(docs, plan, 1).count() == 0
