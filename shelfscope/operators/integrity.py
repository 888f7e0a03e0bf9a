"""Schema constraints as data-quality checks, for tables that do not enforce them.

The ``check_`` functions validate staged rows before they are loaded. Each returns one row per
violation, starting with ``table_name`` and ``rule``, which :func:`violation_counts` aggregates.
:func:`violating_rows` and :func:`audit` apply all rules to an entire store.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from shelfscope.functions import validity
from shelfscope.operators.normalize import staged_links
from shelfscope.plans.compose import union_all
from shelfscope.plans.joins import is_small, lookup
from shelfscope.plans.scratch import materialize
from shelfscope.plans.sieve import with_bloom_flag
from shelfscope.schema import (
    CHILD_TABLES,
    STAGED_PRODUCTS,
    STAGED_REVIEWS,
    STORE_TABLES,
    Table,
)
from shelfscope.sources.tables import Tables

RULES = ("not_null", "unique", "foreign_key", "rating_range", "width")


def check_not_null(tables: Tables) -> DataFrame:
    """Find nulls in the required columns of staged rows."""
    violations = _failing_cells(
        tables, "not_null", lambda table: table.required, isnull
    )
    return violations.drop("measured")


def check_widths(tables: Tables) -> DataFrame:
    """Find staged values that exceed their column limits, with their length or magnitude."""
    return _failing_cells(
        tables,
        "width",
        lambda table: validity.columns_with_limits(table.columns),
        validity.too_wide,
        validity.width,
    )


def check_rating_range(tables: Tables) -> DataFrame:
    """Find staged reviews with an out-of-range rating."""
    violations = tables["staged_reviews"].filter(validity.bad_rating())
    return _with_rule_labels(
        violations.select("seq", "asin", "customer_id", "rating"),
        "staged_reviews",
        "rating_range",
    )


def check_unique(tables: Tables) -> DataFrame:
    """Find duplicate keys across stored and staged rows combined."""
    products = tables["products"]
    staged = tables["staged_products"]
    stored_tags = lookup(
        tables["product_categories"], tables["categories"], "category_id"
    )
    new_tags = staged.selectExpr("asin", "explode(category_tags) AS category_name")
    stored_links = tables["similar_products"]
    link_key = ("asin", "similar_asin")
    keys_by_rule = {
        ("products", "product_id"): _key_values(products, staged, "string(product_id)"),
        ("products", "asin"): _key_values(products, staged, "asin"),
        ("product_categories", "tag"): _key_values(
            stored_tags, new_tags, "asin", "category_name"
        ),
        ("similar_products", "link"): _key_values(
            stored_links, staged_links(staged), *link_key
        ),
    }
    occurrences = union_all(
        _with_rule_labels(df, *label) for label, df in keys_by_rule.items()
    )
    return (
        occurrences.dropna()
        .groupBy("table_name", "rule", "first_value", "second_value")
        .agg(
            expr("count_if(is_stored) AS stored_count"),
            expr("count_if(NOT is_stored) AS staged_count"),
        )
        .filter("stored_count + staged_count > 1")
    )


def _key_values(
    stored: DataFrame, staged: DataFrame, first: str, second: str = "''"
) -> DataFrame:
    columns = (f"{first} AS first_value", f"{second} AS second_value")
    stored_keys = stored.selectExpr(*columns, "true AS is_stored")
    return stored_keys.union(staged.selectExpr(*columns, "false AS is_stored"))


def check_foreign_keys(tables: Tables) -> DataFrame:
    """Find missing products, customers and categories that staged rows reference.

    A product exists if it is stored or staged. References are aggregated before the join.
    """
    asins = (
        tables["products"]
        .select("asin")
        .union(tables["staged_products"].select("asin"))
    )
    category_names = tables["categories"].select("category_name")
    rules = [
        ("staged_reviews", "review_product", "asin", asins),
        ("staged_products", "link_target", "explode(similar_asins)", asins),
        ("staged_reviews", "review_customer", "customer_id", tables["customers"]),
        ("staged_products", "tag_category", "explode(category_tags)", category_names),
    ]

    def find_missing_keys(
        table_name: str, rule: str, key: str, parents: DataFrame
    ) -> DataFrame:
        references = (
            tables[table_name]
            .selectExpr("seq", f"{key} AS missing_key")
            .filter("missing_key IS NOT NULL")
            .groupBy("missing_key")
            .agg(expr("count(*) AS reference_count"), expr("min(seq) AS first_seq"))
        )
        parent_keys = (
            parents.toDF("missing_key").distinct().withColumn("is_known", lit(True))
        )
        unmatched = references.join(parent_keys, "missing_key", "left").filter(
            "is_known IS NULL"
        )
        return _with_rule_labels(unmatched.drop("is_known"), table_name, rule)

    return union_all(find_missing_keys(*rule) for rule in rules)


STAGED_CHECKS: Mapping[str, Callable[[Tables], DataFrame]] = {
    "not_null": check_not_null,
    "unique": check_unique,
    "foreign_keys": check_foreign_keys,
    "rating_range": check_rating_range,
    "widths": check_widths,
}


def violation_counts(violations: DataFrame) -> DataFrame:
    """Count a check's violations per table and rule."""
    return violations.groupBy("table_name", "rule").agg(expr("count(*) AS violations"))


def violating_rows(tables: Tables, table: Table) -> DataFrame:
    """Return the rows of a store table that violate any rule, with their ``broken_rules``.

    Duplicate and dangling keys are found first, so only the keys of valid rows are shuffled.
    """
    flagged = df = tables[table.name]
    conditions = {
        "not_null": validity.any_null(table.required),
        "unique": lit(False),
        "foreign_key": lit(False),
        "rating_range": (
            validity.bad_rating() if "rating" in table.columns else lit(False)
        ),
        "width": validity.any_exceeds_limit(table.columns),
    }
    invalid_keys = [
        (rule, materialize(keys, "keys")) for rule, keys in _bad_keys(tables, table)
    ]
    if not all(is_small(keys) for _, keys in invalid_keys):
        bloom_keys = {
            f"_may_have_{index}": keys for index, (_, keys) in enumerate(invalid_keys)
        }
        for flag_col, keys in bloom_keys.items():
            flagged = with_bloom_flag(flagged, keys, flag_col)
        flagged = flagged.filter(
            validity.any_of([*conditions.values(), *map(col, bloom_keys)])
        )
    for index, (rule, keys) in enumerate(invalid_keys):
        flagged_keys = keys.withColumn(f"_has_{index}", lit(True))
        flagged = lookup(flagged, flagged_keys, keys.columns, "left", keys_from=df)
        conditions[rule] |= isnotnull(f"_has_{index}")
    return flagged.filter(validity.any_of(conditions.values())).select(
        *table.columns,
        validity.all_matching_conditions(conditions).alias("broken_rules"),
    )


def audit(violations_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Count the :func:`violating_rows` per table and rule, including zero counts."""
    counts = ", ".join(
        f"'{rule}', count_if(array_contains(broken_rules, '{rule}'))" for rule in RULES
    )
    return union_all(
        violations_by_table[table.name]
        .selectExpr(f"map({counts}) AS counts")
        .selectExpr(
            f"'{table.name}' AS table_name", "explode(counts) AS (rule, violations)"
        )
        for table in STORE_TABLES
    )


def dangling_keys(tables: Tables) -> DataFrame:
    """Return ``(parent_table, missing_key)`` for each foreign key value with no parent row."""
    foreign_keys = [
        (child, key) for child in CHILD_TABLES for key in child.foreign_keys
    ]
    parents = {key.parent.name: key.parent_column for _, key in foreign_keys}
    columns = [
        (child.name, key.column, key.parent.name, False) for child, key in foreign_keys
    ]
    columns += [(name, column, name, True) for name, column in parents.items()]
    return (
        union_all(
            tables[name].selectExpr(
                f"'{parent}' AS parent_table",
                f"string({column}) AS missing_key",
                f"{is_parent} AS is_parent",
            )
            for name, column, parent, is_parent in columns
        )
        .filter("missing_key IS NOT NULL")
        .groupBy("parent_table", "missing_key")
        .agg(expr("any(is_parent) AS is_known"))
        .filter("NOT is_known")
        .drop("is_known")
    )


def _bad_keys(tables: Tables, table: Table) -> Iterator[tuple[str, DataFrame]]:
    """Yield the rule and distinct violating values for each unique and foreign key of a table."""
    df = tables[table.name]
    for columns in table.unique_keys:
        yield "unique", df.groupBy(*columns).count().filter("count > 1").drop("count")
    for key in table.foreign_keys:
        parent_keys = tables[key.parent.name].selectExpr(key.parent_column, "true")
        all_keys = df.selectExpr(key.column, "false AS is_parent").union(parent_keys)
        distinct_keys = all_keys.groupBy(key.column).agg(
            expr("any(is_parent) AS is_known")
        )
        yield "foreign_key", distinct_keys.filter("NOT is_known").drop("is_known")


def _failing_cells(
    tables: Tables,
    rule: str,
    get_columns: Callable[[Table], Sequence[str]],
    is_invalid: Callable[[str], Column],
    measure: Callable[[str], Column] = lambda _: lit(0),
) -> DataFrame:
    """Return one row per staged row and column for which ``is_invalid`` is true."""

    def check_table(table: Table) -> DataFrame:
        conditions = {name: is_invalid(name) for name in get_columns(table)}
        cells = [
            when(
                failed,
                struct(lit(name).alias("column_name"), measure(name).alias("measured")),
            )
            for name, failed in conditions.items()
        ]
        violations = tables[table.name].filter(validity.any_of(conditions.values()))
        return _with_rule_labels(
            violations.select("seq", inline(array_compact(array(*cells)))),
            table.name,
            rule,
        )

    return union_all(map(check_table, (STAGED_PRODUCTS, STAGED_REVIEWS)))


def _with_rule_labels(df: DataFrame, table_name: str, rule: str) -> DataFrame:
    return df.selectExpr(f"'{table_name}' AS table_name", f"'{rule}' AS rule", "*")
