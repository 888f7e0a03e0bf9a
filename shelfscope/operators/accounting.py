"""Load metrics and summary statistics for store tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, count, count_if, expr, lit

from shelfscope.operators import parsing
from shelfscope.operators.normalize import PRODUCT_KEYS, flag_links
from shelfscope.operators.parsing import RECORD_KEY
from shelfscope.plans.compose import union_all
from shelfscope.plans.joins import lookup
from shelfscope.plans.ranking import top_per_group
from shelfscope.plans.sizing import task_count
from shelfscope.schema import STORE_TABLES, Table
from shelfscope.sources.tables import Tables


def load_summary(
    records: DataFrame,
    lines: DataFrame,
    after: Tables,
    insert_counts: Mapping[str, int],
) -> DataFrame:
    """Count the rows a load parsed, submitted and inserted, and the total stored, per table.

    ``records`` and ``lines`` are the validated input. A row is submitted if the products it
    references exist, and inserted only if it was not already in the table.
    """
    known_asins = after["products"].selectExpr("asin", "true AS is_submitted")
    tags = parsing.extract_single_asin_tags(lines, records)
    reviews = lookup(parsing.extract_reviews(lines), known_asins, "asin", "left")
    customers = reviews.groupBy("customer_id").agg(
        expr("any(is_submitted) AS is_submitted")
    )
    always_submitted = lit(True).alias("is_submitted")
    parsed = {
        "products": records.select(always_submitted),
        "categories": tags.select("category_name").distinct().select(always_submitted),
        "product_categories": lookup(
            tags.drop("depth"), known_asins, "asin", "left"
        ).distinct(),
        "customers": customers,
        "reviews": reviews,
        "similar_products": flag_links(
            parsing.extract_links(lines), after["products"]
        ).selectExpr("is_whole AS is_submitted"),
    }
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("parsed"),
            count_if("is_submitted").alias("submitted"),
            lit(insert_counts[name]).cast("bigint").alias("inserted"),
        ).withColumn("stored", after[name].agg(count("*")).scalar())
        for name, df in parsed.items()
    )


def record_outcomes(
    all_records: DataFrame,
    valid_records: DataFrame,
    valid_lines: DataFrame,
    products_before: DataFrame,
    products_after: DataFrame,
) -> DataFrame:
    """Label each record ``inserted``, ``skipped`` or ``quarantined``; count its stored reviews."""
    keys = list(PRODUCT_KEYS)
    record_key = list(RECORD_KEY)
    # Attribute each insert to the first record with the new product's id and ASIN.
    inserted = (
        top_per_group(valid_records.select(*record_key, *keys), keys, record_key, 1)
        .join(products_after, keys, "left_semi")
        .join(products_before, keys, "left_anti")
    )
    matched_records = lookup(
        valid_records, products_after.select("asin"), "asin", "left_semi"
    )
    stored_reviews = (
        parsing.extract_reviews(valid_lines)
        .groupBy(*record_key)
        .agg(count("*").alias("reviews"))
        .join(matched_records.select(*record_key), record_key)
    )
    status_dfs = [
        all_records.select(*record_key),
        valid_records.selectExpr(*record_key, "true AS is_sound"),
        inserted.selectExpr(*record_key, "true AS is_inserted"),
        stored_reviews,
    ]
    outcome = """CASE WHEN any(is_inserted) THEN 'inserted' WHEN any(is_sound) THEN 'skipped'
                      ELSE 'quarantined' END AS outcome"""
    return (
        union_all(status_dfs)
        .groupBy(*record_key)
        .agg(expr(outcome), expr("coalesce(sum(reviews), 0) AS reviews_stored"))
    )


def product_conflicts(staged: DataFrame, merged: DataFrame) -> DataFrame:
    """Return the ``staged`` rows that a merge skipped, each with its key conflict.

    ``merged`` holds the products after the merge, with ``source_seq`` set on inserted rows. Only
    products that existed before a staged row can conflict with it: ``id_held_by`` is the ASIN
    already using its id, and ``asin_held_by`` is the id already using its ASIN. ``conflict`` is
    ``known_product`` if both match the row, else ``id_taken``, ``asin_taken`` or ``both_taken``.
    """
    df = staged.select("seq", *PRODUCT_KEYS)
    for key, other, alias in zip(
        PRODUCT_KEYS, PRODUCT_KEYS[::-1], ("id_held_by", "asin_held_by")
    ):
        existing = merged.selectExpr(key, f"{other} AS holder", "source_seq")
        df = lookup(df, existing, key, "left", keys_from=staged).selectExpr(
            *df.columns, f"IF(source_seq >= seq, NULL, holder) AS {alias}"
        )
    conflict = """CASE WHEN id_held_by = asin THEN 'known_product'
                       WHEN asin_held_by IS NULL THEN 'id_taken'
                       WHEN id_held_by IS NULL THEN 'asin_taken' ELSE 'both_taken' END"""
    skipped = df.filter("id_held_by IS NOT NULL OR asin_held_by IS NOT NULL")
    return skipped.withColumn("conflict", expr(conflict))


def product_inventory(tables: Tables) -> DataFrame:
    """Return every product with its tag, link and review aggregates."""
    tags = (
        tables["product_categories"].groupBy("asin").agg(expr("count(*) AS tag_count"))
    )
    links = (
        tables["similar_products"].groupBy("asin").agg(expr("count(*) AS link_count"))
    )
    reviews = (
        tables["reviews"]
        .groupBy("asin")
        .agg(
            expr("count(*) AS review_count"),
            expr("count(DISTINCT customer_id) AS reviewer_count"),
            expr("sum(rating) AS rating_sum"),
            expr("sum(helpful) AS helpful_sum"),
        )
    )
    inventory = tables["products"].selectExpr("asin", "* EXCEPT (asin)")
    for counts in (tags, links, reviews):
        inventory = inventory.join(counts, "asin", "left").fillna(0, counts.columns[1:])
    return inventory


def tag_lists(tables: Tables) -> DataFrame:
    """Collect each tagged product's category names into a sorted ``tags`` array."""
    tags = lookup(tables["product_categories"], tables["categories"], "category_id")
    return tags.groupBy("asin").agg(
        expr("sort_array(collect_list(category_name)) AS tags")
    )


def mark_new_products(df: DataFrame, before: DataFrame) -> DataFrame:
    """Add an ``is_new`` flag that is true for ASINs absent from ``before``."""
    existing = before.selectExpr("asin", "false AS is_new")
    return df.join(existing, "asin", "left").fillna(True, ["is_new"])


def mark_new_rows(after: DataFrame, before: DataFrame) -> DataFrame:
    """Return the distinct rows of an append-only table, flagging added rows with ``is_new``."""
    df = after.withColumn("is_new", lit(True)).union(
        before.withColumn("is_new", lit(False))
    )
    return df.groupBy(*after.columns).agg(bool_and("is_new").alias("is_new"))


def describe_tables(tables: Tables) -> DataFrame:
    """Return the position, type, and row and non-null counts of each store table column."""

    def describe(table: Table) -> DataFrame:
        df = tables[table.name]
        column_structs = ", ".join(
            f"""struct('{table.name}' AS table_name, '{name}' AS column_name, {index} AS column_no,
                       '{data_type}' AS data_type, {name in table.required} AS required,
                       count(*) AS row_count, count({name}) AS filled_count)"""
            for index, (name, data_type) in enumerate(df.dtypes, start=1)
        )
        return df.selectExpr(f"array({column_structs}) AS columns").selectExpr(
            "inline(columns)"
        )

    return union_all(map(describe, STORE_TABLES))


def column_counts(tables: Tables) -> DataFrame:
    """Count rows, non-null values and distinct values per column, to reconcile store copies."""

    def unpivot(table: Table) -> DataFrame:
        stack_args = ", ".join(f"'{name}', string({name})" for name in table.columns)
        return tables[table.name].selectExpr(
            f"'{table.name}' AS table_name",
            f"stack({len(table.columns)}, {stack_args}) AS (column_name, value)",
            "1 AS cells",
        )

    values_sql = ", ".join(
        f"('{table.name}', '{name}', 0)"
        for table in STORE_TABLES
        for name in table.columns
    )
    zero_counts = tables["products"].sparkSession.sql(
        f"VALUES {values_sql} AS columns(table_name, column_name, cells)"
    )
    return (
        union_all([*map(unpivot, STORE_TABLES), zero_counts])
        .groupBy("table_name", "column_name")
        .agg(
            expr("sum(cells) AS row_count"),
            expr("count(value) AS filled_count"),
            expr("count(DISTINCT value) AS distinct_count"),
        )
    )


def key_counts(tables: Tables) -> DataFrame:
    """Count rows and distinct keys per store table; a difference indicates duplicates."""
    keys = union_all(
        tables[table.name].selectExpr(
            f"'{table.name}' AS table_name",
            *(f"string({name}) AS key_{index}" for index, name in enumerate(table.key)),
            "1 AS copies",
        )
        for table in STORE_TABLES
    )
    values_sql = ", ".join(f"('{table.name}', 0)" for table in STORE_TABLES)
    zero_counts = keys.sparkSession.sql(
        f"VALUES {values_sql} AS tables(table_name, copies)"
    )
    # Keys are nearly unique, so aggregate only after the shuffle, where a task holds each twice.
    num_partitions = task_count(keys, fan_out=2)
    key_cols = keys.drop("copies").columns
    return (
        union_all([keys, zero_counts])
        .repartition(num_partitions, *key_cols)
        .groupBy(*key_cols)
        .agg(expr("sum(copies) AS copies"))
        .groupBy("table_name")
        .agg(
            expr("sum(copies) AS row_count"), expr("count_if(copies > 0) AS key_count")
        )
    )
