"""Tests for store reconciliation and for preserving every row and column across rewrites."""

import math
from datetime import date, datetime
from itertools import pairwise

from shelfscope.jobs import maintenance, staging
from shelfscope.operators.reconciliation import store_differences
from shelfscope.schema import DELETE_REQUESTS, REVIEWS, STAGED_REVIEWS
from shelfscope.sources.store import Store
from tests.support import (
    make_catalogue,
    make_df,
    product,
    review,
    collect_rows,
    write_catalogue,
)


def test_rewrites_preserve_review_source_seq(spark, tmp_path):
    data_dir = write_catalogue(
        tmp_path / "data",
        products=[product(1, "A"), product(2, "B")],
        customers=[("c",)],
        reviews=[review(1, "A", "c"), review(2, "B", "c")],
    )
    store = Store.copy_of(spark, data_dir, f"{tmp_path}/store")
    staged_row = (70, "A", "d", date(2020, 1, 1), 3, 0, 0, datetime(2025, 1, 1))
    staged_df = make_df(spark, STAGED_REVIEWS.ddl, [staged_row])
    staging.append_reviews(store, staged_df)
    maintenance.compact(store)
    maintenance.cascade_delete(
        store, make_df(spark, DELETE_REQUESTS.ddl, [("product", "B")])
    )
    staging.upsert_reviews(store, staged_df)
    maintenance.deduplicate_reviews(store)
    reviews_df = store.read_with("reviews", staging.SOURCE_SEQ_DDL)
    assert collect_rows(reviews_df, "review_id", "source_seq") == [(1, None), (3, 70)]


def test_compaction_writes_few_bounded_sorted_files_despite_skew(spark, tmp_path):
    rows = [
        (*review(n, "hot" if n % 2 else f"{n % 37}x", "c"), n % 3 or None)
        for n in range(450)
    ]
    store = Store.create(spark, str(tmp_path))
    assert maintenance.read_rows_with_file_no(store, REVIEWS).count() == 0
    txn = store.change()
    txn.append(
        "reviews", make_df(spark, f"{REVIEWS.ddl}, note int", rows).repartition(16)
    )
    txn.commit()
    for _ in range(2):
        maintenance.compact(store, [REVIEWS], max_rows=100)
    rows_with_file_no = collect_rows(maintenance.read_rows_with_file_no(store, REVIEWS))
    assert [row[:-1] for row in rows_with_file_no] == rows
    max_file_no = max(row[-1] for row in rows_with_file_no)
    asins_by_file = [
        [row[1] for row in rows_with_file_no if row[-1] == file_no]
        for file_no in range(1, max_file_no + 1)
    ]
    assert len(asins_by_file) <= 2 * math.ceil(450 / 100) and all(
        0 < len(asins) <= 100 for asins in asins_by_file
    )
    assert all(
        max(prev_asins) <= min(next_asins)
        for prev_asins, next_asins in pairwise(asins_by_file)
    )


def test_differences_between_two_stores(spark):
    left = make_catalogue(
        spark,
        products=[product(1, "A"), product(2, "B", salesrank=5), product(3, "C")],
        reviews=[review(7, "A", "c")],
        similar_products=[("A", "B"), ("A", "B"), ("B", "A"), ("B", "A")],
    )
    right = make_catalogue(
        spark,
        products=[product(1, "A"), product(9, "B"), product(3, "C", title="A title ")],
        customers=[("c",)],
        similar_products=[("A", "B")],
    )
    assert collect_rows(store_differences(left, right)) == [
        ("customers", "c", "", "right_only", []),
        ("products", "B", "", "changed", ["product_id", "salesrank"]),
        ("products", "C", "", "changed", ["title"]),
        ("reviews", "7", "", "left_only", []),
        ("similar_products", "B", "A", "left_only", []),
    ]
    assert store_differences(left, left).isEmpty()
