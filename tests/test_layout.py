"""The file layout enables data skipping, reduces report shuffles and limits file rewrites."""

import re
from collections import defaultdict
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql.functions import expr

from shelfscope.jobs import maintenance, staging
from shelfscope.operators import reports, upserts
from shelfscope.schema import (
    DELETE_REQUESTS,
    REVIEWS,
    STAGED_PRODUCTS,
    STAGED_REVIEWS,
    STORE_TABLES,
)
from shelfscope.sources.store import Store
from shelfscope.sources.tables import get_bucketed_or_plain, read_tables
from tests.support import (
    changed_settings,
    make_df,
    physical_plan,
    product,
    review,
    collect_rows,
    rows_scanned,
    write_catalogue,
)

ASINS = ["hot", *(f"P{n}" for n in range(1, 200))]
SAMPLE_TABLES = {
    "products": [product(n, asin, n % 17, f"G{n % 3}") for n, asin in enumerate(ASINS)],
    "categories": [(n, f"Tag[{n}]") for n in range(5)],
    "product_categories": [(asin, n % 5) for n, asin in enumerate(ASINS)],
    "customers": [(f"c{n}",) for n in range(23)],
    "reviews": [
        review(n, ASINS[n % 3 and n % 200], f"c{n % 23}", helpful=n % 11)
        for n in range(3000)
    ],
    "similar_products": list(zip(ASINS, ASINS[1:])),
}


@pytest.fixture
def shop(tmp_path):
    return write_catalogue(tmp_path / "data", **SAMPLE_TABLES)


@pytest.fixture
def store(spark, shop, tmp_path):
    return Store.copy_of(spark, shop, f"{tmp_path}/a 100% störe's root")


def make_staged_reviews(spark, *specs):
    """Build a DataFrame of staged reviews from (ASIN, customer, votes) tuples."""
    review_date = date(2020, 1, 1)
    arrived_at = datetime(2025, 1, 1)
    rows = [
        (seq, *key, review_date, 5, votes, 1, arrived_at)
        for seq, (*key, votes) in enumerate(specs)
    ]
    return make_df(spark, STAGED_REVIEWS.ddl, rows)


def append(store, table, df):
    txn = store.change()
    txn.append(table, df)
    txn.commit()


def delete(store, *requests):
    maintenance.cascade_delete(
        store, make_df(store.spark, DELETE_REQUESTS.ddl, requests)
    )


def list_data_files(store):
    tables = store.tables()
    uris = [uri for table in STORE_TABLES for uri in tables[table.name].inputFiles()]
    return {Path(unquote(urlparse(uri).path)) for uri in uris}


def find_asin_shuffles(df):
    return re.findall(r"Exchange hashpartitioning\(asin", physical_plan(df))


def test_single_product_report_skips_files_using_bloom_filters(spark, tmp_path):
    store = Store.create(spark, str(tmp_path))
    append(
        store, "products", make_df(spark, STORE_TABLES[0].ddl, [product(1, "P120003")])
    )
    template_df = make_df(spark, REVIEWS.ddl, [review(0, "", "c")]).drop(
        "review_id", "asin"
    )
    for batch_no in range(10):
        # Every file's min/max range covers the ASIN, and cardinality rules out dictionary encoding.
        batch_df = template_df.selectExpr(
            "*", f"explode(sequence({100_000 + batch_no}L, 139999L, 10L)) review_id"
        )
        append(store, "reviews", batch_df.withColumn("asin", expr("'P' || review_id")))

    def count_scanned_rows(bloom_enabled):
        settings = {
            "spark.sql.adaptive.enabled": "false",
            "parquet.filter.bloom.enabled": bloom_enabled,
        }
        with changed_settings(spark, settings):
            tables = store.tables()
            report_df = reports.daily_rating(
                tables["reviews"], tables["products"], "P120003"
            )
            assert len(report_df.collect()) == 1
            return rows_scanned(report_df, "review_date")

    assert (count_scanned_rows("false"), count_scanned_rows("true")) == (40_000, 4000)


def test_deleting_one_product_rewrites_only_affected_files(spark, store):
    maintenance.compact(store, STORE_TABLES, max_rows=150)
    files_before = list_data_files(store)
    delete(store, ("product", "P70"), ("customer", "nobody"))
    replaced_files = files_before - list_data_files(store)
    rewritten_tables = sorted(path.parts[-3] for path in replaced_files)
    assert rewritten_tables == [
        "product_categories",
        "products",
        "reviews",
        "similar_products",
    ]
    assert len(files_before) > 25 and len(list_data_files(store)) == len(files_before)

    assert {
        Path(urlparse(path).path) for path in store.unused_folders()
    } == replaced_files
    for path in replaced_files:
        path.unlink()
    delete(store, ("product", "P10"), ("product", "P71"))
    for name, rows in SAMPLE_TABLES.items():
        remaining_rows = [row for row in rows if not {"P70", "P10", "P71"} & set(row)]
        assert collect_rows(store.tables()[name]) == sorted(remaining_rows)


def test_last_id_is_max_remaining_review_id_after_delete(spark, store):
    maintenance.compact(store, [REVIEWS], max_rows=1000)
    assert store.change().last_id("reviews") == 2999
    delete(store, ("product", "P199"))
    assert store.change().last_id("reviews") == 2998


def test_delete_with_large_key_set_removes_matching_rows(spark, store, as_if_large):
    delete(store, ("product", "hot"), ("customer", "c1"), ("category", "Tag[2]"))
    tables = store.tables()
    assert collect_rows(tables["reviews"]) == [
        r for r in SAMPLE_TABLES["reviews"] if not {"hot", "c1"} & set(r)
    ]
    assert {
        category_id for _, category_id in collect_rows(tables["product_categories"])
    } == {0, 1, 3, 4}


def test_deduplication_rewrites_only_files_with_duplicates(spark, tmp_path):
    store = Store.create(spark, str(tmp_path))

    def append_batch(first_id, asin):
        rows = [review(first_id + n, asin, f"c{n}") for n in range(30)]
        append(store, "reviews", make_df(spark, REVIEWS.ddl, rows))
        return rows

    unique_rows = append_batch(0, "A")
    unaffected_files = list_data_files(store)
    duplicated_rows = append_batch(100, "B")
    _ = append_batch(200, "B")
    result = collect_rows(maintenance.deduplicate_reviews(store))
    assert result == [(*row, 1) for row in unique_rows] + [
        (*row, 2) for row in duplicated_rows
    ]
    assert (
        unaffected_files < list_data_files(store)
        and collect_rows(store.tables()["reviews"]) == unique_rows + duplicated_rows
    )
    assert store.change().last_id("reviews") == 129

    files_before_rerun = list_data_files(store)
    rerun_result = collect_rows(maintenance.deduplicate_reviews(store))
    assert (
        rerun_result == [(*row, 1) for row in unique_rows + duplicated_rows]
        and list_data_files(store) == files_before_rerun
    )


@pytest.mark.parametrize("buckets", [0, 4])
def test_deduplication_handles_heavily_skewed_key(spark, store, as_if_large, buckets):
    duplicates = [review(5000 + n, "P3", "c3", votes=7) for n in range(1500)]
    # A corrupt store may also contain exact duplicate rows or rows with nulls.
    duplicates += [
        SAMPLE_TABLES["reviews"][1],
        review(7000, "P4", None),
        review(7001, "P4", None),
    ]
    maintenance.bucket_by_product(store, buckets)
    append(store, "reviews", make_df(spark, REVIEWS.ddl, duplicates))
    rows_by_key = defaultdict(list)
    for row in SAMPLE_TABLES["reviews"] + duplicates:
        rows_by_key[row[1:]].append(row)
    expected = [(*rows[0], len(rows)) for rows in rows_by_key.values()]
    assert collect_rows(maintenance.deduplicate_reviews(store)) == expected
    assert collect_rows(store.tables()["reviews"]) == [row[:-1] for row in expected]


def test_deduplicating_empty_store_returns_no_rows(spark, tmp_path):
    assert maintenance.deduplicate_reviews(Store.create(spark, str(tmp_path))).isEmpty()


def test_upserts_rewrite_only_files_with_changed_rows(spark, store):
    maintenance.compact(store, STORE_TABLES, max_rows=150)
    staged_reviews = make_staged_reviews(spark, ("P70", "c1", 9), ("P3", "new", 2))
    staged_products = [
        product(999, "P70", None, "G9"),
        product(500, "N"),
        SAMPLE_TABLES["products"][100],
    ]
    staged_products = make_df(
        spark,
        STAGED_PRODUCTS.ddl,
        [(row[0], *row, None, None) for row in staged_products],
    )

    def upsert():
        files_before = list_data_files(store)
        results = staging.upsert_products(
            store, staged_products
        ), staging.upsert_reviews(store, staged_reviews)
        changed_rows = [
            collect_rows(df.filter("action <> 'kept'"), "asin", "action")
            for df in results
        ]
        return changed_rows, sorted(
            path.parts[-3] for path in files_before - list_data_files(store)
        )

    changed_rows, rewritten_tables = upsert()
    assert changed_rows == [
        [(asin, "inserted"), ("P70", "updated")] for asin in ("N", "P3")
    ]
    assert rewritten_tables == ["products", "reviews"]
    expected_products = [*SAMPLE_TABLES["products"], product(500, "N")]
    expected_products[70] = product(70, "P70", None, "G9")
    assert collect_rows(store.tables()["products"]) == expected_products

    files_before_rerun = list_data_files(store)
    assert upsert() == ([[], []], []) and list_data_files(store) == files_before_rerun


def test_single_product_batch_scans_one_file(spark, store):
    maintenance.compact(store, [REVIEWS], max_rows=150)
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        batch_df = make_staged_reviews(spark, ("P70", "c1", 9))
        matched_df = upserts.filter_to_batch_products(
            store.tables()["reviews"], batch_df
        )
        assert (
            len(matched_df.collect()) == 10 and rows_scanned(matched_df, "votes") <= 150
        )


@pytest.mark.parametrize("buckets", [0, 4])
def test_large_upsert_matches_row_by_row_reference(spark, store, as_if_large, buckets):
    maintenance.bucket_by_product(store, buckets)
    specs = [(ASINS[n % 2 and n % 50], f"c{n % 29}", n % 3) for n in range(400)]
    latest_by_key = {
        (asin, customer): (seq, votes)
        for seq, (asin, customer, votes) in enumerate(specs)
    }
    expected = []
    for old_row in SAMPLE_TABLES["reviews"]:
        new_row = (
            (*old_row[:6], latest_by_key[old_row[1:3]][1], 1)
            if old_row[1:3] in latest_by_key
            else old_row
        )
        expected.append((*new_row, "kept" if new_row == old_row else "updated"))
    new_keys = sorted(
        set(latest_by_key) - {row[1:3] for row in SAMPLE_TABLES["reviews"]},
        key=latest_by_key.get,
    )
    for review_id, key in enumerate(new_keys, start=3000):
        expected.append(
            (
                *review(review_id, *key, votes=latest_by_key[key][1], helpful=1),
                "inserted",
            )
        )
    assert (
        collect_rows(staging.upsert_reviews(store, make_staged_reviews(spark, *specs)))
        == expected
    )


def test_upsert_failure_before_commit_leaves_store_unchanged(spark, store, monkeypatch):
    staged_df = make_staged_reviews(spark, ("P70", "c1", 9), ("P3", "new", 2))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Store, "publish")
        staging.upsert_reviews(store, staged_df)
    assert collect_rows(store.tables()["reviews"]) == SAMPLE_TABLES["reviews"]
    changed_df = staging.upsert_reviews(store, staged_df).filter("action <> 'kept'")
    assert collect_rows(changed_df, "review_id", "votes") == [(70, 9), (3000, 2)]


def test_bucketing_avoids_report_shuffles_after_appends_and_deletes(
    spark, store, tmp_path
):
    new_reviews = [review(5000 + n, ASINS[n % 7], "c3", helpful=40) for n in range(50)]
    maintenance.bucket_by_product(store, 4)
    append(store, "reviews", make_df(spark, REVIEWS.ddl, new_reviews))
    append(store, "reviews", make_df(spark, REVIEWS.ddl, []))
    delete(store, ("product", "P5"))
    remaining_rows = {
        name: [row for row in rows if "P5" not in row]
        for name, rows in SAMPLE_TABLES.items()
    }
    remaining_rows["reviews"] += [row for row in new_reviews if "P5" not in row]
    unbucketed_tables = read_tables(
        spark, write_catalogue(tmp_path / "plain", **remaining_rows)
    )

    tables = store.tables()
    reviews = get_bucketed_or_plain(tables, "reviews")
    products = tables["products"]
    assert (
        reviews.hot_asins == ["hot"] and reviews.even.filter("asin = 'hot'").isEmpty()
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for report in (reports.helpful_products, reports.top_reviewers):
            expected_df = report(
                unbucketed_tables["reviews"], unbucketed_tables["products"]
            )
            assert find_asin_shuffles(expected_df)
            assert not find_asin_shuffles(
                report(replace(reviews, hot_asins=[]), products)
            )
            assert report(reviews, products).collect() == expected_df.collect()
        # Only the partial aggregates for hot keys are shuffled by ASIN.
        assert not find_asin_shuffles(reports.top_reviewers(reviews, products))
        assert len(find_asin_shuffles(reports.helpful_products(reviews, products))) == 1
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]

    for rewrite in (
        maintenance.compact,
        lambda store: maintenance.bucket_by_product(store, 0),
    ):
        rewrite(store)
        assert collect_rows(store.tables()["reviews"]) == remaining_rows["reviews"]
