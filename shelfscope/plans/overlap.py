"""Exact set-similarity joins that avoid a quadratic self-join on popular items.

The input is a table of ``(set_id, item)``. Sets are self-joined on their items, which is cheap for
an item in at most ``rare_limit`` sets and quadratic for a popular one. Popular items are avoided
by prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006): if two sets must share ``k`` items,
each can exclude its ``k - 1`` most popular ones (the suffix) and they will still match on one of
the rest (the prefix). Suffix items are then verified for each candidate pair, so every count is
exact. A 64-bit signature of each set's popular items skips verification for the many pairs that
provably share none of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, explode, expr, struct, when

from shelfscope.plans.compose import union_all
from shelfscope.plans.joins import heat, lookup, partition_by_key
from shelfscope.plans.ranking import top_per_group
from shelfscope.plans.scratch import materialize, materialize_with_count
from shelfscope.session import get_shuffle_partitions

RARE_LIMIT = 64
# Enumerate the subsets of a set's popular items when that is this many times cheaper than joining.
LISTING_GAIN = 4
MAX_LISTED_ITEMS = 16

_ABOVE_ANY_COUNT = 2**60
_ROLE = ("set_id", "size", "cutoff", "held_back", "held_bits", "popular_bits", "listed")
_OTHER_ROLE = ("other_id", *(f"other_{name}" for name in _ROLE[1:]))


def overlapping_sets(
    members: DataFrame,
    min_shared: int,
    min_jaccard: float = 0.0,
    rare_limit: int = RARE_LIMIT,
) -> DataFrame:
    """Find all pairs of sets that meet the ``min_shared`` and ``min_jaccard`` thresholds.

    Returns ``set_a < set_b``, ``shared``, ``size_a`` and ``size_b``.
    """
    set_items = _with_popularity(members, rare_limit)
    profiles = materialize(_set_profiles(set_items, min_shared, min_jaccard), "sets")
    return _pairs(set_items, profiles, min_shared, min_jaccard).selectExpr(
        "least(set_id, other_id) AS set_a",
        "greatest(set_id, other_id) AS set_b",
        "shared",
        "IF(set_id < other_id, size, other_size) AS size_a",
        "IF(set_id < other_id, other_size, size) AS size_b",
    )


def closest_sets(
    members: DataFrame, min_shared: int, limit: int, rare_limit: int = RARE_LIMIT
) -> DataFrame:
    """Find each set's top ``limit`` matches by number of shared items, breaking ties by id.

    Returns ``set_id``, ``other_id``, ``shared`` and ``place``. As only ``limit`` matches are
    needed, two exact optimizations prune most pairs that share only popular items.

    - Sets with identical popular items form a group, represented by its lowest few ids. The rest
      are *redundant*: they join on rare items only and inherit their popular-item matches from
      the group's first set, the *leader*.
    - Sets with a few very popular items are indexed (*listed*) by every subset of those items.
      Within a subset, only the lowest few ids can be among any set's top matches.
    """
    set_items = _with_popularity(members, rare_limit)
    profiles = materialize(_set_profiles(set_items, min_shared, 0.0), "sets")
    redundant = _redundant_sets(profiles, min_shared, kept=limit + 1)
    redundant, redundant_count = materialize_with_count(redundant, "twins")
    listed, listed_count = materialize_with_count(
        _listed_sets(
            set_items, profiles.join(redundant, "set_id", "left_anti"), rare_limit
        ),
        "listed",
    )
    if not redundant_count and not listed_count:
        matches = _symmetrize_pairs(_pairs(set_items, profiles, min_shared, 0.0))
        return _top_matches(matches.drop("shared_popular"), limit)
    adjusted_profiles = (
        profiles.drop("listed")
        .join(redundant.select("set_id", "leader"), "set_id", "left")
        .join(listed, "set_id", "left")
        .withColumn("cutoff", expr("IF(leader IS NULL, cutoff, 1)"))
        .withColumn("held_back", expr("IF(leader IS NULL, held_back, popular_items)"))
        .withColumn("held_bits", expr("IF(leader IS NULL, held_bits, popular_bits)"))
    )
    pairs = _symmetrize_pairs(
        _pairs(set_items, materialize(adjusted_profiles, "sets"), min_shared, 0.0)
    )
    matches = materialize(
        pairs.union(_match_by_subsets(listed, min_shared, limit + 1)), "pairs"
    )
    all_matches = union_all(
        [matches, _inherit_leader_matches(redundant, matches, min_shared, limit + 1)]
    )
    return _top_matches(_deduplicate_pairs(all_matches), limit)


def _with_popularity(members: DataFrame, rare_limit: int) -> DataFrame:
    """Deduplicate members and add item frequency as ``sets`` and ``popularity`` (0 if rare).

    Prefix filtering only needs a consistent global ordering of the items. Hot items are spread
    across tasks, so they are ranked above all others instead of being counted.
    """
    item_skew = heat(members, "item")
    set_count = expr("count(*) OVER (PARTITION BY _part, item)")
    set_items = materialize(
        partition_by_key(members, "item", item_skew > 0, spread_by="set_id")
        .distinct()
        .withColumn(
            "sets",
            when(item_skew > 0, item_skew + _ABOVE_ANY_COUNT).otherwise(set_count),
        )
        .drop("_part"),
        "members",
    )
    return set_items.withColumn("popularity", expr(f"IF(sets > {rare_limit}, sets, 0)"))


def _set_profiles(
    set_items: DataFrame, min_shared: int, min_jaccard: float
) -> DataFrame:
    """Compute each set's size, suffix length (``held_back``) and suffix popularity ``cutoff``.

    The window processes one row per set and popularity, not one per item.
    """
    min_overlap = (
        f"greatest({min_shared}, {min_jaccard} * sum(items) OVER (PARTITION BY set_id))"
    )
    running_count = "sum(items) OVER (PARTITION BY set_id ORDER BY popularity DESC)"
    return (
        set_items.groupBy("set_id", "popularity")
        .agg(
            expr("count(*) AS items"),
            expr("count_if(sets > 1) AS sharable"),
            expr("bit_xor(xxhash64(1, item)) AS high"),
            expr("bit_xor(xxhash64(2, item)) AS low"),
            expr("bit_or(shiftleft(1L, int(xxhash64(item) & 63))) AS bits"),
        )
        .selectExpr(
            "*", f"popularity > 0 AND {running_count} < {min_overlap} AS is_held_back"
        )
        .groupBy("set_id")
        .agg(
            expr("sum(items) AS size"),
            expr("sum(sharable) AS sharable"),
            expr(f"min(IF(is_held_back, popularity, {2**63 - 1})) AS cutoff"),
            expr("sum(IF(is_held_back, items, 0)) AS held_back"),
            expr("sum(IF(popularity > 0, items, 0)) AS popular_items"),
            expr("bit_or(IF(is_held_back, bits, 0)) AS held_bits"),
            expr("bit_or(IF(popularity > 0, bits, 0)) AS popular_bits"),
            expr("sum(double(popularity) * items) AS meetings"),
            expr("CAST(NULL AS array<bigint>) AS listed"),
            # A 128-bit fingerprint of the set's popular items.
            expr("bit_xor(IF(popularity > 0, high, 0)) AS high"),
            expr("bit_xor(IF(popularity > 0, low, 0)) AS low"),
        )
        .filter(f"sharable >= greatest({min_shared}, {min_jaccard} * size)")
    )


def _pairs(
    set_items: DataFrame, profiles: DataFrame, min_shared: int, min_jaccard: float
) -> DataFrame:
    """Return each qualifying pair once, with its ``shared`` and ``shared_popular`` item counts."""

    def meets_thresholds(shared: str) -> str:
        union_size = f"size + other_size - ({shared})"
        meets_jaccard = (
            f"{shared} >= {min_jaccard} * ({union_size})" if min_jaccard else "true"
        )
        return f"{shared} >= {min_shared} AND {meets_jaccard}"

    sharable = set_items.filter("sets > 1")
    enriched = lookup(sharable, profiles.select(*_ROLE), "set_id")
    candidates = _candidate_pairs(
        enriched.filter("popularity < cutoff"),
        meets_thresholds("least(size, other_size)"),
    )
    # The first set of a pair has the lower cutoff, so its suffix has all uncounted common items.
    suffix = enriched.filter("popularity > 0 AND popularity >= cutoff").select(
        "set_id", "item"
    )
    other_items = sharable.filter("popularity > 0").selectExpr(
        "set_id AS other_id", "item", "1 AS hit"
    )
    viable_pairs = candidates.filter(
        meets_thresholds("met + coalesce(both_list, held_back)")
    )
    # Both sides of the second join are plain shuffles, so AQE can split a skewed set's partition.
    return (
        lookup(viable_pairs, suffix, "set_id", "left", sharable)
        .join(other_items, ["other_id", "item"], "left")
        .groupBy("set_id", "other_id")
        .agg(
            expr("max(size) AS size"),
            expr("max(other_size) AS other_size"),
            expr("max(met) + coalesce(max(both_list), count(hit)) AS shared"),
            expr(
                "max(met_popular) + coalesce(max(both_list), count(hit)) AS shared_popular"
            ),
        )
        .filter(meets_thresholds("shared"))
    )


def _candidate_pairs(prefix_items: DataFrame, size_filter: str) -> DataFrame:
    """Pair sets on their prefix items; ``held_back`` bounds how many more items they may share.

    Two listed sets join only on rare items; ``both_list`` counts their common popular ones. Sizes
    are aggregates rather than grouping keys, so they are pruned before the shuffle when unused.
    """
    item_matches = [
        _pair_on_rare_items(prefix_items.filter("popularity = 0 AND item IS NOT NULL")),
        _pair_on_popular_items(prefix_items.filter("popularity > 0")),
    ]
    is_canonical_order = (
        "cutoff < other_cutoff OR cutoff = other_cutoff AND set_id < other_id"
    )
    suffix_bound = "IF((held_bits & other_popular_bits) = 0, 0, held_back)"
    other_suffix_bound = "IF((other_held_bits & popular_bits) = 0, 0, other_held_back)"
    return (
        union_all(item_matches)
        .withColumn("leads", expr(is_canonical_order))
        .filter("leads OR is_silent")
        .filter(size_filter)
        .groupBy(
            expr("IF(leads, set_id, other_id) AS set_id"),
            expr("IF(leads, other_id, set_id) AS other_id"),
        )
        .agg(
            expr("max(IF(leads, size, other_size)) AS size"),
            expr("max(IF(leads, other_size, size)) AS other_size"),
            expr(f"max(IF(leads, {suffix_bound}, {other_suffix_bound})) AS held_back"),
            expr("count(*) AS met"),
            expr("count_if(popularity > 0) AS met_popular"),
            expr("max(array_size(array_intersect(listed, other_listed))) AS both_list"),
        )
    )


def _pair_on_rare_items(prefix_items: DataFrame) -> DataFrame:
    """Pair sets on rare items in one shuffle by collecting each item's few sets into one row."""
    return (
        prefix_items.repartition(
            get_shuffle_partitions(prefix_items.sparkSession), "item"
        )
        .groupBy("item")
        .agg(collect_list(struct(*_ROLE)).alias("roles"))
        .selectExpr("roles", "inline(roles)")
        .selectExpr(*_ROLE, f"inline(roles) AS ({', '.join(_OTHER_ROLE)})")
        .selectExpr("*", "0L AS popularity", "false AS is_silent")
    )


def _pair_on_popular_items(prefix_items: DataFrame) -> DataFrame:
    """Pair sets on popular items, salting the self-join to spread each item across tasks."""
    num_partitions = get_shuffle_partitions(prefix_items.sparkSession)
    num_salts = f"least(popularity div {RARE_LIMIT} + 1, {num_partitions})"
    left = prefix_items.filter("listed IS NULL")
    left = left.selectExpr("*", f"pmod(xxhash64(set_id), {num_salts}) AS salt")
    right = prefix_items.selectExpr(
        "item",
        *(f"{name} AS {alias}" for name, alias in zip(_ROLE, _OTHER_ROLE)),
        "listed IS NOT NULL AS is_silent",
        f"explode(sequence(0, {num_salts} - 1)) AS salt",
    )
    return left.repartition(num_partitions, "item", "salt").join(
        right, ["item", "salt"]
    )


def _listed_sets(
    set_items: DataFrame, profiles: DataFrame, rare_limit: int
) -> DataFrame:
    """Return the sets that benefit from subset enumeration, with their popular items' hashes."""
    cost = f"{LISTING_GAIN} * (pow(2, popular_items) + {rare_limit} * popular_items)"
    eligible = profiles.filter(
        f"popular_items <= {MAX_LISTED_ITEMS} AND meetings > {cost}"
    )
    return (
        set_items.filter("popularity > 0")
        .join(eligible, "set_id", "left_semi")
        .groupBy("set_id")
        .agg(expr("sort_array(collect_list(xxhash64(item))) AS listed"))
    )


def _match_by_subsets(listed: DataFrame, min_shared: int, kept: int) -> DataFrame:
    """Return each listed set's top matches among the listed sets, by shared popular items.

    A true top match is among the lowest ids for the exact subset that the two share, so its count
    is exact. Other matches may be undercounted, which cannot improve their rank.
    """
    subsets = (
        listed.repartition(get_shuffle_partitions(listed.sparkSession), "set_id")
        .selectExpr("*", "explode(sequence(1, shiftleft(1, size(listed)) - 1)) AS mask")
        .filter(f"bit_count(mask) >= {min_shared}")
        .selectExpr(
            "set_id",
            "xxhash64(filter(listed, (item, place) -> getbit(mask, place) = 1)) AS subset",
            "bigint(bit_count(mask)) AS shared",
        )
    )
    subsets = materialize(subsets, "subsets")
    top_sets = top_per_group(subsets, ["subset"], ["set_id"], kept + 1).groupBy(
        "subset"
    )
    matches = lookup(
        subsets, top_sets.agg(collect_list("set_id").alias("firsts")), "subset"
    )
    matches = matches.withColumn("other_id", explode("firsts")).filter(
        "set_id <> other_id"
    )
    return _top_matches(_deduplicate_pairs(matches), kept).select(
        "set_id", "other_id", "shared", "shared"
    )


def _redundant_sets(profiles: DataFrame, min_shared: int, kept: int) -> DataFrame:
    """Return all but the first ``kept`` sets per fingerprint, with the lowest id as ``leader``."""
    fingerprint = ["high", "low"]
    eligible = profiles.filter(f"popular_items >= {min_shared}").select(
        "set_id", "popular_items", *fingerprint
    )
    id_bounds = (
        top_per_group(eligible, fingerprint, ["set_id"], kept)
        .groupBy(*fingerprint)
        .agg(expr("min(set_id) AS leader"), expr("max(set_id) AS last_kept"))
    )
    redundant = lookup(eligible, id_bounds, fingerprint).filter("set_id > last_kept")
    return redundant.select("set_id", "leader", "popular_items")


def _inherit_leader_matches(
    redundant: DataFrame, matches: DataFrame, min_shared: int, kept: int
) -> DataFrame:
    """Match each redundant set to its leader and the leader's top matches by popular items only."""
    leaders = redundant.selectExpr("leader AS set_id").distinct()
    popular_matches = matches.join(leaders, "set_id", "left_semi")
    popular_matches = popular_matches.selectExpr(
        "set_id", "other_id", "shared_popular AS shared"
    )
    leader_matches = _top_matches(
        _deduplicate_pairs(popular_matches.filter(f"shared >= {min_shared}")), kept
    )
    inherited = lookup(
        redundant, leader_matches.withColumnRenamed("set_id", "leader"), "leader"
    )
    return (
        inherited.filter("set_id <> other_id")
        .select("set_id", "other_id", "shared")
        .union(redundant.select("set_id", "leader", "popular_items"))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    both_directions = (
        "stack(2, set_id, other_id, other_id, set_id) AS (set_id, other_id)"
    )
    return pairs.selectExpr(both_directions, "shared", "shared_popular")


def _deduplicate_pairs(matches: DataFrame) -> DataFrame:
    return matches.groupBy("set_id", "other_id").agg(F.max("shared").alias("shared"))


def _top_matches(matches: DataFrame, limit: int) -> DataFrame:
    return top_per_group(matches, ["set_id"], [desc("shared"), "other_id"], limit)
