"""Parse product dump lines into records, links, tags and reviews.

:func:`locate_lines` assigns each line to its record; the remaining steps build on its output.
Each line stays a separate row, so even a record with millions of reviews is processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    explode_outer,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from shelfscope.functions import dump_grammar as grammar
from shelfscope.functions.text import strip, to_integer
from shelfscope.plans.concatenation import concat_lines
from shelfscope.plans.joins import lookup, repartition_for_compute
from shelfscope.schema import REVIEW_TIME
from shelfscope.sources.dump_files import DumpLines

RECORD_KEY = ("file_name", "record_no")


def locate_lines(lines: DumpLines) -> DataFrame:
    """Assign each line to its record and drop empty lines.

    Returns ``file_name``; ``line_no`` and ``record_no``, 1-based within each file, with record 0
    for the preamble; the stripped ``text`` and its ``label``; and ``asin``, forward-filled from
    the most recent ASIN line in the same record.
    """
    return locate_raw_lines(lines).filter("text <> ''").drop("line_text")


def locate_raw_lines(lines: DumpLines) -> DataFrame:
    """Like :func:`locate_lines`, but keep empty lines and the original ``line_text``.

    This is a two-level prefix scan: one window within each block, and another over one summary row
    per block to compute the block's offsets in its file. Both windows and their join reuse the same
    shuffle, so the text is scanned and shuffled only once, and a task that decompresses a file
    does no other work.
    """
    blocks = repartition_for_compute(lines.rows, "block")
    offsets = _block_offsets(blocks, lines).withColumnsRenamed(
        {"block": "at", "source": "within"}
    )
    # Compare sources with XOR: an equality would add a second join key and reshuffle all lines.
    join_condition = expr("block = at AND (source ^ within) = 0")
    running_window = (
        "OVER (PARTITION BY block, source ORDER BY line_no ROWS UNBOUNDED PRECEDING)"
    )
    return (
        _with_line_markers(
            blocks.withColumn("source", xxhash64(*lines.source)), strip("line_text")
        )
        .selectExpr(
            "block",
            "source",
            "label",
            "text",
            "line_text",
            f"row_number() {running_window} AS lines_so_far",
            f"count_if(opens) {running_window} AS records_so_far",
            f"last(mark, true) {running_window} AS last_mark",
        )
        .join(offsets, join_condition)
        .selectExpr(
            "file_name",
            "lines_before + lines_so_far AS line_no",
            "records_before + records_so_far AS record_no",
            "label",
            "text",
            "coalesce(last_mark, mark_before).asin AS asin",
            "line_text",
        )
    )


def _with_line_markers(df: DataFrame, text: Column) -> DataFrame:
    """Label each line and set ``mark`` where the ASIN changes; an Id line resets the ASIN."""
    label = col("label")
    asin = when(label == grammar.ASIN, grammar.extract_field_value("text", "label"))
    marker = when(
        label.isin(grammar.ID, grammar.ASIN), struct("line_no", asin.alias("asin"))
    )
    return (
        df.withColumn("text", text)
        .withColumn("label", grammar.extract_line_label("text"))
        .withColumns({"opens": label.eqNullSafe(grammar.ID), "mark": marker})
    )


def _block_offsets(blocks: DataFrame, lines: DumpLines) -> DataFrame:
    """Return each block's file name, line and record offsets, and last preceding ASIN marker."""
    raw_text = col("line_text")
    is_marker_candidate = raw_text.contains(grammar.ID) | raw_text.contains(
        grammar.ASIN
    )
    preceding_window = (
        "OVER (PARTITION BY file_name ORDER BY place "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        _with_line_markers(blocks, when(is_marker_candidate, strip("line_text")))
        .groupBy("block", *lines.source)
        .agg(
            expr("min(line_no) AS line_no"),
            expr("count(*) AS lines"),
            expr("count_if(opens) AS records"),
            # The list is bounded by the block size; max() on a struct would sort all lines first.
            expr("array_max(collect_list(mark)) AS mark"),
        )
        .withColumns({"origin": lines.origin, "source": xxhash64(*lines.source)})
        .select("block", "source", "lines", "records", "mark", "origin.*")
        .selectExpr(
            "block",
            "source",
            "file_name",
            f"coalesce(sum(lines) {preceding_window}, 0) AS lines_before",
            f"coalesce(sum(records) {preceding_window}, 0) AS records_before",
            f"last(mark, true) {preceding_window} AS mark_before",
        )
    )


def drop_preamble(located_lines: DataFrame) -> DataFrame:
    """Drop the lines before the first record of each file."""
    return located_lines.filter("record_no > 0")


def record_texts(located_lines: DataFrame) -> DataFrame:
    """Return one row per record with its ``line_count`` and concatenated ``record_text``."""
    return concat_lines(drop_preamble(located_lines), RECORD_KEY).withColumnRenamed(
        "text", "record_text"
    )


def field_aggregates() -> list[Column]:
    """Build aggregates that extract each record field as text from the last line with its label."""
    names = ("id_text", "asin", "title", "product_group", "rank_text")
    return [
        grammar.extract_field_value(
            expr(f"max_by(text, line_no) FILTER (WHERE label = '{label}')"), lit(label)
        ).alias(name)
        for name, label in zip(names, grammar.FIELD_LABELS)
    ]


def product_columns() -> list[Column | str]:
    """Build the typed product columns from the text fields of :func:`field_aggregates`."""
    product_id = to_integer(col("id_text")).alias("product_id")
    salesrank = to_integer(col("rank_text")).alias("salesrank")
    return [product_id, "asin", "title", "product_group", salesrank]


def extract_products(located_lines: DataFrame) -> DataFrame:
    """Return each record's id, ASIN, title, group and rank; missing or invalid values are null."""
    return (
        drop_preamble(located_lines)
        .filter(col("label").isin(*grammar.FIELD_LABELS))
        .groupBy(*RECORD_KEY)
        .agg(*field_aggregates())
        .select(*RECORD_KEY, *product_columns())
    )


def extract_links(located_lines: DataFrame) -> DataFrame:
    """Return one row per ASIN on a ``similar:`` line, including duplicates and unknown targets."""
    return (
        drop_preamble(located_lines)
        .filter(col("label") == grammar.SIMILAR)
        .select(
            *RECORD_KEY,
            "asin",
            explode(grammar.parse_similar_asins("text")).alias("similar_asin"),
        )
    )


def extract_paths(located_lines: DataFrame) -> DataFrame:
    """Return one row per category path, with the preceding ASIN and root-to-leaf ``tags``."""
    return (
        drop_preamble(located_lines)
        .filter(col("label") == grammar.PATH)
        .select(*RECORD_KEY, "asin", grammar.parse_category_path("text").alias("tags"))
    )


def explode_paths(paths: DataFrame) -> DataFrame:
    """Return one row per path level, with its ``category_name`` and ``depth`` (1 at the root)."""
    # posexplode_outer keeps Spark from splitting each path again just to filter on its size.
    levels = paths.selectExpr("*", "posexplode_outer(tags) AS (level, category_name)")
    return levels.filter("level >= 0").selectExpr(
        "* EXCEPT (tags, level)", "level + 1 AS depth"
    )


def extract_tags(located_lines: DataFrame, records: DataFrame) -> DataFrame:
    """Return each path level with its record's ASIN, even if the ASIN line follows the path."""
    asins = records.select(*RECORD_KEY, "asin")
    return explode_paths(
        lookup(extract_paths(located_lines).drop("asin"), asins, RECORD_KEY, salt=False)
    )


def extract_single_asin_tags(located_lines: DataFrame, records: DataFrame) -> DataFrame:
    """Like :func:`extract_tags` for single-ASIN records, joining only paths before the ASIN."""
    tags_after_asin = explode_paths(
        extract_paths(located_lines.filter("asin IS NOT NULL"))
    )
    return tags_after_asin.unionByName(
        extract_tags(located_lines.filter("asin IS NULL"), records)
    )


def with_review_fields(located_lines: DataFrame) -> DataFrame:
    """Add ``date_text`` and the typed review fields, all null for non-review lines.

    ``review_date`` is also null for invalid dates, as are numeric fields that overflow 64 bits.
    """
    parts = when(col("label").isNull(), grammar.parse_review_fields("text"))
    # Wrapping the regex in a generator stops Spark from copying it into each pushed-down filter.
    matched = located_lines.select("*", explode_outer(array(parts)).alias("parts"))
    # Each failed cast throws an exception internally, so null out non-review lines before casting.
    return (
        matched.withColumn("parts", expr("IF(parts[0] = '', NULL, parts)"))
        .selectExpr(
            "* EXCEPT (parts)",
            "parts[0] AS date_text",
            "parts[1] AS customer_id",
            "try_cast(parts[2] AS bigint) AS rating",
            "try_cast(parts[3] AS bigint) AS votes",
            "try_cast(parts[4] AS bigint) AS helpful",
        )
        .withColumn("review_date", grammar.try_parse_date(col("date_text")))
    )


def extract_reviews(parsed: DataFrame) -> DataFrame:
    """Return the reviews with a valid date from the output of :func:`with_review_fields`."""
    return (
        drop_preamble(parsed)
        .filter("review_date IS NOT NULL")
        .selectExpr(
            *RECORD_KEY,
            "line_no",
            "asin",
            "customer_id",
            "review_date",
            f"'{REVIEW_TIME}' AS review_time",
            "rating",
            "votes",
            "helpful",
        )
    )


def review_rejects(parsed: DataFrame) -> DataFrame:
    """Return the review lines that :func:`extract_reviews` skips because of an invalid date."""
    return (
        drop_preamble(parsed)
        .filter("date_text IS NOT NULL AND review_date IS NULL")
        .selectExpr("file_name", "line_no", "asin", "text AS line_text", "date_text")
    )
