"""Mix sources to target weights using hash-threshold sampling, without sorting documents.

Every document has a deterministic sampling hash. A source's target is met by full passes over the
source plus the documents whose hash is below a threshold. The threshold comes from a histogram of
sizes by source and hash bucket, in which only the boundary bucket is refined. All budgets use the
same hashes, so a smaller mix is a subset of a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfscope.llm.documents import word_count
from shelfscope.plans.compose import union_all
from shelfscope.plans.joins import lookup
from shelfscope.plans.ordering import number_rows
from shelfscope.plans.scratch import materialize, materialize_with_count

HASH_BITS = 60
BUCKET_BITS = 12


def measure_documents(
    docs: DataFrame, size: Column | None = None, seed: int = 0
) -> DataFrame:
    """Compute the planning input ``(doc_id, source, size, place)`` in one scan of the texts.

    ``size`` defaults to the word count, and null sizes become 0. ``place`` is the sampling hash.
    """
    size = word_count("text") if size is None else coalesce(size.cast("long"), lit(0))
    return materialize(
        docs.select("doc_id", "source", size.alias("size"), _sampling_hash(seed)),
        "sizes",
    )


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, cycling ``pattern`` over sources by code point, nulls last."""
    sources = (
        sizes.select("source").distinct().selectExpr("source", "source IS NULL AS last")
    )
    numbered = number_rows(sources, ["last", "source"], "number", after=-1)
    weights = lit([float(weight) for weight in pattern])
    return numbered.select(
        "source", weights[col("number") % len(pattern)].alias("weight")
    )


def plan_mix(
    sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_passes: float
) -> DataFrame:
    """Compute ``source_size``, ``target``, ``passes`` and ``threshold`` per budget and source.

    A budget is a multiple of the total corpus size and is allocated by weight. Targets are capped
    at ``max_passes`` times the source size, and the excess is redistributed to other sources. A
    source's sampled size is within half a document of its target. Null is treated as a regular
    source, and sources without a positive weight are not sampled. Rows with equal or null ids are
    sampled together.
    """
    hashed_docs = sizes.select(_source_join_key(), "size", "place")
    histogram = materialize(
        _build_histogram(hashed_docs, HASH_BITS, "origin"), "histogram"
    )
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.max("weight").alias("weight")
    )
    sources = materialize(
        histogram.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "origin", "left")
        .withColumn("weight", greatest("weight", lit(0.0))),
        "sources",
    )
    targets = union_all(
        _allocate_targets(sources, budget, max_passes) for budget in set(budgets)
    )
    targets = targets.withColumn(
        "passes", expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    remainders = targets.selectExpr(
        "origin", "budget", "target - passes * source_size AS missing"
    )
    thresholds = _find_thresholds(
        hashed_docs, histogram.join(remainders.filter("missing > 0"), "origin")
    )
    plan = targets.join(thresholds, ["origin", "budget"], "left").fillna(
        {"threshold": 0}
    )
    return materialize(
        plan.select(
            "budget", "origin.source", "source_size", "target", "passes", "threshold"
        ),
        "mix",
    )


def with_copies(
    docs: DataFrame, plan: DataFrame, budget: float, seed: int = 0
) -> DataFrame:
    """Add each row's ``copies`` in the mix and its source's ``source_size`` and ``target``."""
    added_columns = ["source_size", "target", "copies"]
    hashed_docs = docs.drop(*added_columns).select(
        struct("*").alias("row"), _source_join_key(), _sampling_hash(seed)
    )
    budget_plan = plan.filter(col("budget") == budget).select("*", _source_join_key())
    return (
        lookup(hashed_docs, budget_plan, "origin")
        .withColumn("copies", expr("passes + int(place < threshold)"))
        .select("row.*", *added_columns)
    )


def sample_mix(
    docs: DataFrame, plan: DataFrame, budget: float, seed: int = 0
) -> DataFrame:
    """Return one row per sampled copy of each document, numbered from 1 in ``epoch``.

    An existing ``epoch`` column is replaced. Empty input produces an empty plan and an empty mix.
    """
    packed_docs = docs.drop("epoch").select(
        "doc_id", "source", struct("*").alias("document")
    )
    return (
        with_copies(packed_docs, plan, budget, seed)
        .filter("copies > 0")
        .selectExpr("document.*", "explode(sequence(1, copies)) AS epoch")
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def _sampling_hash(seed: int) -> Column:
    hashed = xxhash64(lit(seed), col("doc_id").cast("long"))
    return shiftrightunsigned(hashed, 64 - HASH_BITS).alias("place")


def _allocate_targets(
    sources: DataFrame, budget: float, max_passes: float
) -> DataFrame:
    """Allocate by water-filling: raise the size per unit weight until no new source is capped."""
    cap = col("source_size") * float(max_passes)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining = F.sum("source_size") * budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            target = least(weight * level, cap)
            return sources.withColumns({"budget": lit(float(budget)), "target": target})
        level = next_level


def _build_histogram(hashed_docs: DataFrame, bits: int, *keys: str) -> DataFrame:
    """Split a range of ``2 ** bits`` hash values into buckets and sum the sizes in each."""
    bucket = shiftright("place", bits - BUCKET_BITS).alias("bucket")
    return hashed_docs.groupBy(*keys, bucket).agg(
        F.sum("size").alias("size"),
        F.min("place").alias("low"),
        F.max("place").alias("high"),
    )


def _find_thresholds(hashed_docs: DataFrame, histogram: DataFrame) -> DataFrame:
    """Refine each boundary bucket to one document, included if at least half fits the target."""
    cumulative_size = F.sum("size").over(
        Window.partitionBy("origin", "budget").orderBy("bucket")
    )
    resolved_dfs = []
    for bits in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundaries, num_unresolved = materialize_with_count(
            histogram.withColumn(
                "missing", col("missing") - (cumulative_size - col("size"))
            ).filter("missing > 0 AND missing <= size"),
            "boundaries",
            where="low < high",
        )
        resolved_dfs.append(boundaries.filter("low = high"))
        if not num_unresolved:
            break
        unresolved = boundaries.filter("low < high").select(
            "origin", "bucket", "budget", "missing"
        )
        boundary_docs = hashed_docs.withColumn("bucket", shiftright("place", bits))
        boundary_docs = lookup(boundary_docs, unresolved, ["origin", "bucket"]).drop(
            "bucket"
        )
        boundary_docs = materialize(boundary_docs, "inside")
        histogram = _build_histogram(boundary_docs, bits, "origin", "budget", "missing")
        hashed_docs = _deduplicate_boundary_docs(boundary_docs)
    return union_all(resolved_dfs).selectExpr(
        "origin", "budget", "low + int(2 * missing >= size) AS threshold"
    )


def _deduplicate_boundary_docs(boundary_docs: DataFrame) -> DataFrame:
    """Deduplicate documents across budgets that share a boundary bucket."""
    sizes_by_hash = boundary_docs.groupBy("origin", "budget", "place").agg(
        F.sum("size").alias("size")
    )
    return sizes_by_hash.drop("budget").distinct()
