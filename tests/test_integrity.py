"""Tests that each integrity rule flags exactly the rows injected to violate it."""

from datetime import date, datetime

from shelfscope.jobs.quality import audit_store, check_staged
from shelfscope.sources.tables import read_tables
from tests.support import make_catalogue, product, review, collect_rows


def test_valid_store_has_no_violations(spark, data_dir, tmp_path):
    counts_df = audit_store(read_tables(spark, data_dir), str(tmp_path))
    assert collect_rows(counts_df, "violations") == [(0,)] * 30


def test_audit_detects_all_injected_violations(spark, as_if_large, tmp_path):
    tables = make_catalogue(
        spark,
        products=[
            product(1, "A"),
            product(1, "B"),
            product(2, "B", title=None),
            product(None, None, group="g" * 51),
            product(None, None, group="g" * 50),
        ],
        categories=[(1, "same"), (2, "same"), (3, None)],
        product_categories=[("A", 1), ("A", 1), ("?", 99), ("A", None), ("A", None)],
        customers=[("c",), ("c" * 71,)],
        reviews=[
            review(1, "B", "c"),
            review(1, "B", "?", rating=6),
            review(2, None, "c", rating=None),
        ],
        similar_products=[("A", "A"), ("A", "12345678901")],
    )
    assert collect_rows(
        audit_store(tables, str(tmp_path)).filter("violations > 0")
    ) == [
        ("categories", "not_null", 1),
        ("categories", "unique", 2),
        ("customers", "width", 1),
        ("product_categories", "foreign_key", 1),
        ("product_categories", "not_null", 2),
        ("product_categories", "unique", 2),
        ("products", "not_null", 3),
        ("products", "unique", 3),
        ("products", "width", 1),
        ("reviews", "foreign_key", 1),
        ("reviews", "not_null", 1),
        ("reviews", "rating_range", 1),
        ("reviews", "unique", 2),
        ("similar_products", "foreign_key", 1),
        ("similar_products", "width", 1),
    ]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/similar_products")) == [
        ("A", "12345678901", ["foreign_key", "width"])
    ]


def test_check_staged_returns_violations_and_counts(spark, tmp_path):
    tables = make_catalogue(
        spark,
        staged_products=[(1, None, None, None, None, None, None, None)],
        staged_reviews=[
            (1, "", "c", date(2020, 1, 1), None, 0, 0, datetime(2025, 1, 1))
        ],
    )
    result = check_staged(tables, "not_null", str(tmp_path))
    assert collect_rows(result.violations, "column_name") == [
        ("asin",),
        ("product_id",),
        ("rating",),
    ]
    assert collect_rows(result.counts) == [
        ("staged_products", "not_null", 2),
        ("staged_reviews", "not_null", 1),
    ]
