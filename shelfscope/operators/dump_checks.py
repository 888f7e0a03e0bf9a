"""Pre-load validation and change detection for dumps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    max_by,
    nullif,
    size,
    struct,
    when,
)

from shelfscope.functions import dump_grammar as grammar
from shelfscope.functions.text import is_integer, to_integer, tokens
from shelfscope.functions.validity import (
    all_matching_conditions,
    any_null,
    any_exceeds_limit,
    bad_rating,
    too_wide,
)
from shelfscope.operators.normalize import fill_defaults
from shelfscope.operators.parsing import (
    RECORD_KEY,
    field_aggregates,
    drop_preamble,
    product_columns,
)
from shelfscope.plans.ranking import latest_per_key
from shelfscope.schema import REVIEW_FIELDS


def validate_records(parsed: DataFrame) -> DataFrame:
    """Return one row per record with its product columns and ``faults`` (empty if valid).

    ``parsed`` comes from ``parsing.with_review_fields``. The faults are:

    - ``stray_field``: product data in the preamble, which is reported as record 0;
    - ``bad_id``: the id is not a 64-bit integer;
    - ``bad_asin``: the ASIN is missing, empty, too long, or inconsistent across the record's lines;
    - ``long_group`` and ``big_rank``: the value exceeds its column's limit;
    - ``bad_review``: a review precedes the ASIN line, has an out-of-range rating or exceeds a
      column limit.
    """
    is_review = col("review_date").isNotNull()
    is_oversized = any_exceeds_limit(["customer_id", "votes", "helpful"])
    is_bad_review = any_null(REVIEW_FIELDS) | bad_rating() | is_oversized
    is_orphan = (col("record_no") == 0) & (is_review | (col("label") == grammar.PATH))
    # Skip valid reviews and paths: they make up most of a dump and do not affect the result.
    relevant = (
        col("label").isin(*grammar.FIELD_LABELS)
        | (is_review & is_bad_review)
        | is_orphan
    )
    records = (
        parsed.filter(relevant)
        .groupBy(*RECORD_KEY)
        .agg(
            *field_aggregates(),
            expr("min(asin) <> max(asin) AS asins_differ"),
            bool_or(is_review).alias("has_bad_review"),
        )
        .select(
            *RECORD_KEY,
            *product_columns(),
            "rank_text",
            "asins_differ",
            "has_bad_review",
        )
    )
    faults = when(col("record_no") == 0, array(lit("stray_field")))
    return records.withColumn("faults", faults.otherwise(_record_faults())).drop(
        "rank_text", "asins_differ", "has_bad_review"
    )


def _record_faults() -> Column:
    rank_overflows = col("salesrank").isNull() | too_wide("salesrank")
    return all_matching_conditions(
        {
            "bad_id": col("product_id").isNull(),
            "bad_asin": expr("asin IS NULL OR asin = '' OR asins_differ")
            | too_wide("asin"),
            "long_group": too_wide("product_group"),
            "big_rank": is_integer(col("rank_text")) & rank_overflows,
            "bad_review": col("has_bad_review"),
        }
    )


def dump_faults(records: DataFrame) -> DataFrame:
    """Explode :func:`validate_records` output into one row per record and ``fault``."""
    return records.select(*RECORD_KEY, explode("faults").alias("fault"))


def count_mismatches(parsed: DataFrame) -> DataFrame:
    """Find records whose declared link, path or review count differs from the parsed count.

    A load silently skips malformed lines; this identifies the affected records. The last
    declaration of each kind is used, and is ignored unless it is an integer.
    """
    text, label = col("text"), col("label")
    words = tokens(text)
    review_count_index = nullif(array_position(words, "downloaded:"), lit(0)).cast(
        "int"
    )
    link_count = when(label == grammar.SIMILAR, size(grammar.parse_similar_asins(text)))
    count_exprs = {
        "similar": (get(words, 1), coalesce(F.sum(link_count), lit(0))),
        "categories": (get(words, 1), count_if(label == grammar.PATH)),
        "reviews": (get(words, review_count_index), count("review_date")),
    }
    counts = []
    for kind, (declared_token, actual) in count_exprs.items():
        is_header = text.startswith(f"{kind}:")
        declared = max_by(
            when(is_header, to_integer(declared_token)), when(is_header, col("line_no"))
        )
        counts.append(
            struct(
                lit(kind).alias("kind"),
                declared.alias("declared"),
                actual.alias("found"),
            )
        )
    return (
        drop_preamble(parsed)
        .groupBy(*RECORD_KEY)
        .agg(array(*counts).alias("counts"))
        .select(*RECORD_KEY, inline("counts"))
        .filter("declared <> found")
    )


def catalog_changes(records: DataFrame, products: DataFrame) -> DataFrame:
    """Return the fields that differ between each stored product and its latest dump record.

    Loads are insert-only, so they would ignore these updates.
    """
    latest = fill_defaults(latest_per_key(records, ["asin"], RECORD_KEY))
    comparisons = ", ".join(
        f"'{field}', string(old.{field}), string(new.{field})"
        for field in ("product_id", "title", "product_group", "salesrank")
    )
    return (
        products.alias("old")
        .join(latest.alias("new"), "asin")
        .selectExpr("asin", f"stack(4, {comparisons}) AS (field, old_value, new_value)")
        .filter("old_value IS DISTINCT FROM new_value")
    )
