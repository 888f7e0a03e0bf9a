"""Tests for jobs that modify a store: merges, upserts, totals refreshes and deletes."""

import random
from datetime import date, datetime
from itertools import groupby
from threading import Event

import pytest

from shelfscope.jobs import maintenance, staging, totals
from shelfscope.operators.history import salesrank_history
from shelfscope.operators.integrity import dangling_keys
from shelfscope.schema import DELETE_REQUESTS, STAGED_PRODUCTS, STAGED_REVIEWS
from shelfscope.sources.store import Transaction, Store
from tests.support import make_df, product, review, collect_rows, write_catalogue

DAY = date(2020, 1, 1)
STORED = {
    "products": [product(1, "A", salesrank=5), product(2, "B")],
    "categories": [(40, "Old[1]")],
    "product_categories": [("A", 40), ("B", 40)],
    "customers": [("c",), ("d",)],
    "reviews": [review(7, "A", "c"), review(9, "A", "c"), review(8, "B", "d")],
    "similar_products": [("A", "B"), ("B", "A"), ("B", "B")],
}


@pytest.fixture
def store(spark, tmp_path):
    return Store.copy_of(
        spark, write_catalogue(tmp_path / "data", **STORED), f"{tmp_path}/store"
    )


def staged_product(seq, product_id, asin, tags=None, links=None):
    return (seq, product_id, asin, "A title", "Book", None, tags, links)


def staged_review(seq, asin="A", customer="c", rating=5, votes=0, month=1):
    return (seq, asin, customer, DAY, rating, votes, 0, datetime(2025, month, 1))


def test_merge_writes_links_without_waiting_for_categories(spark, store, monkeypatch):
    original_append = Transaction.append
    links_written = Event()

    def append_categories_after_links(txn, table, df):
        assert table != "categories" or links_written.wait(timeout=120)
        original_append(txn, table, df)
        if table == "similar_products":
            links_written.set()

    monkeypatch.setattr(Transaction, "append", append_categories_after_links)
    staged_df = make_df(
        spark, STAGED_PRODUCTS.ddl, [staged_product(1, 3, "C", ["New[2]"], ["A"])]
    )
    row_counts = staging.merge_products(store, staged_df)
    assert [row_counts[name] for name in staging.PRODUCT_TABLES] == [1, 1, 1, 1]


def test_merge_products_is_idempotent(spark, store):
    rows = [
        staged_product(
            1, 3, "C", tags=["New[2]", "", None, "Old[1]"], links=["D", "missing"]
        ),
        staged_product(2, 3, "D"),
        staged_product(3, 4, "D"),
        staged_product(4, 9, "A", tags=["New[2]"]),
        staged_product(5, None, "E"),
    ]
    staged_df = make_df(spark, STAGED_PRODUCTS.ddl, rows)
    staging.merge_products(store, staged_df)
    tables = store.tables()
    assert collect_rows(tables["products"], "product_id", "asin")[2:] == [
        (3, "C"),
        (4, "D"),
    ]
    assert collect_rows(tables["categories"]) == [(40, "Old[1]"), (41, "New[2]")]
    assert collect_rows(tables["product_categories"].filter("category_id = 41")) == [
        ("A", 41),
        ("C", 41),
    ]
    assert collect_rows(tables["similar_products"].filter("asin = 'C'")) == [("C", "D")]
    assert collect_rows(tables["quarantined_products"], "seq", "problem") == [
        (5, "missing_value")
    ]
    assert list(staging.merge_products(store, staged_df).values()) == [0] * 5


def test_upsert_products_is_idempotent(spark, store):
    specs = [(1, 8, "A"), (2, 5, "C"), (3, 5, "D"), (4, 2, "E")]
    staged_df = make_df(
        spark, STAGED_PRODUCTS.ddl, [staged_product(*spec) for spec in specs]
    )
    result_df = staging.upsert_products(store, staged_df)
    assert collect_rows(result_df, "asin", "product_id", "salesrank", "action") == [
        ("A", 1, None, "updated"),
        ("B", 2, None, "kept"),
        ("C", 5, None, "inserted"),
    ]
    id_conflicts = collect_rows(
        store.tables()["quarantined_products"], "asin", "problem"
    )
    assert id_conflicts == [("D", "id_taken"), ("E", "id_taken")]
    assert (
        collect_rows(staging.upsert_products(store, staged_df), "action")
        == [("kept",)] * 3
    )


def test_append_reviews_continues_id_sequence_and_inserts_new_customers(spark, store):
    rows = [
        staged_review(30, customer="new"),
        staged_review(20, rating=0),
        staged_review(10),
    ]
    staging.append_reviews(store, make_df(spark, STAGED_REVIEWS.ddl, rows))
    tables = store.tables()
    assert collect_rows(tables["reviews"], "review_id", "customer_id")[3:] == [
        (10, "c"),
        (11, "new"),
    ]
    assert collect_rows(tables["quarantined_reviews"], "seq", "problem") == [
        (20, "bad_rating")
    ]
    assert dangling_keys(tables).isEmpty()


def test_upsert_reviews_is_idempotent(spark, store):
    rows = [
        staged_review(1, votes=9),
        staged_review(2, votes=4),
        staged_review(3, rating=1),
    ]
    staged_df = make_df(spark, STAGED_REVIEWS.ddl, rows)
    assert collect_rows(
        staging.upsert_reviews(store, staged_df), "review_id", "votes", "action"
    ) == [
        (7, 4, "updated"),
        (8, 0, "kept"),
        (9, 4, "updated"),
        (10, 0, "inserted"),
    ]
    assert (
        collect_rows(staging.upsert_reviews(store, staged_df), "action")
        == [("kept",)] * 4
    )


def test_refresh_totals_applies_each_batch_exactly_once(spark, store):
    rows = [
        staged_review(1, month=1),
        staged_review(2, month=3),
        staged_review(3, "?", month=3),
    ]
    batches = totals.split_by_month(make_df(spark, STAGED_REVIEWS.ddl, rows))
    totals.build_totals(store)
    batch_ids = ["2025-01", "2025-03", "2025-01"]
    applied = [
        totals.refresh_totals(store, batch_id, batches[batch_id])
        for batch_id in batch_ids
    ]
    assert applied == [True, True, False]
    totals_df = store.tables()[totals.TOTALS_TABLE]
    assert collect_rows(totals_df, "asin", "review_count") == [("A", 4), ("B", 1)]


def test_delete_cascades_and_is_idempotent(spark, store):
    requests_df = make_df(
        spark, DELETE_REQUESTS.ddl, [("product", "A"), ("customer", "c")]
    )
    counts_df = maintenance.cascade_delete(store, requests_df)
    assert dict(collect_rows(counts_df, "table_name", "rows_after")) == {
        "products": 1,
        "categories": 1,
        "product_categories": 1,
        "customers": 1,
        "reviews": 1,
        "similar_products": 1,
    }
    assert (
        collect_rows(maintenance.cascade_delete(store, requests_df), "rows_deleted")
        == [(0,)] * 6
    )


def test_delete_is_not_committed_on_foreign_key_violation(spark, tmp_path):
    invalid_data_dir = write_catalogue(
        tmp_path / "data", **(STORED | {"customers": [("c",)]})
    )
    store = Store.copy_of(spark, invalid_data_dir, f"{tmp_path}/store")
    with pytest.raises(maintenance.ForeignKeyViolationError):
        maintenance.cascade_delete(
            store, make_df(spark, DELETE_REQUESTS.ddl, [("product", "A")])
        )
    assert store.tables()["products"].count() == 2


def test_salesrank_history_merges_runs_across_slices(spark, as_if_large):
    rng = random.Random(5)
    ranks_by_asin = {
        "changing": [rng.choice([1, 2, None]) for _ in range(60)],
        "once": [None],
        "steady": [None] * 70 + [3] * 50 + [None],
    }
    expected = []
    for asin, ranks in ranks_by_asin.items():
        start = 0
        for version, (rank, run) in enumerate(groupby(ranks), start=1):
            end = start + len(list(run))
            to_seq = end if ranks[end:] else None
            expected.append((asin, version, rank, start, to_seq, end - start))
            start = end
    rows = [
        (asin, *observation)
        for asin, ranks in ranks_by_asin.items()
        for observation in enumerate(ranks)
    ]
    observations_df = make_df(
        spark, "asin string, seq bigint, salesrank bigint", [*rows, (None, 0, 1)]
    )
    assert collect_rows(salesrank_history(observations_df)) == expected
