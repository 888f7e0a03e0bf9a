"""Test the store, CSV exports and the database connection."""

import csv
from datetime import date

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from shelfscope.jobs.maintenance import restore_tables
from shelfscope.operators.accounting import describe_tables, key_counts
from shelfscope.schema import (
    CUSTOMERS,
    PRODUCTS,
    REVIEWS,
    STORE_TABLES,
)
from shelfscope.sources.csv_files import export_csv
from shelfscope.sources.database import Database
from shelfscope.sources.store import Transaction, Store
from tests.support import (
    make_catalogue,
    make_df,
    product,
    review,
    collect_rows,
    write_catalogue,
)

EDGE_CASE_STRINGS = ["", " ", " a ", "007", 'a,"b"', '""', "\\", '\\"', "#", "\0"]
EDGE_CASE_STRINGS += ["a\nb", "a\r\nb", "\r"]
EDGE_CASE_STRINGS += ["\u2028", "\ufeff", "😀\t", "null", "it's", "x" * 40_000]


def make_customers_df(spark, *ids):
    return make_df(spark, CUSTOMERS.ddl, zip(ids))


def test_new_store_has_six_empty_tables_with_expected_schemas(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store.open(spark, str(tmp_path))
    Store.create(spark, str(tmp_path))
    tables = Store.open(spark, str(tmp_path)).tables()
    for table in STORE_TABLES:
        assert tables[table.name].dtypes == list(table.columns.items())
    assert collect_rows(key_counts(tables)) == sorted(
        (table.name, 0, 0) for table in STORE_TABLES
    )


def test_restore_is_idempotent(spark, tmp_path):
    backup = make_catalogue(
        spark, products=[product(1, " A "), product(2, "B", salesrank=4)]
    )
    for _ in range(2):
        tables = restore_tables(spark, str(tmp_path), backup).tables()
    assert collect_rows(tables["products"]) == collect_rows(backup["products"])
    column_stats = collect_rows(describe_tables(tables))
    assert len(column_stats) == 20
    assert ("products", "salesrank", 5, "int", False, 2, 1) in column_stats


def test_writes_are_visible_only_after_commit(spark, tmp_path):
    store = Store.create(spark, str(tmp_path))
    initial_snapshot = store.tables()
    txn = store.change()
    txn.append("customers", make_customers_df(spark, "a"))
    assert collect_rows(txn.after()["customers"]) == [("a",)]
    assert store.tables()["customers"].isEmpty()
    txn.commit()
    assert collect_rows(store.tables()["customers"]) == [("a",)]
    assert initial_snapshot["customers"].isEmpty()


def test_conflicting_commit_fails_and_retry_discards_stale_writes(spark, tmp_path):
    store = Store.create(spark, str(tmp_path))
    slow_txn = store.change("slow")
    fast_txn = store.change("fast")
    slow_txn.append("customers", make_customers_df(spark, "outdated"))
    fast_txn.append("customers", make_customers_df(spark, "a"))
    fast_txn.commit()
    with pytest.raises(FileExistsError):
        slow_txn.commit()
    retry_txn = store.change("slow")
    retry_txn.append("customers", make_customers_df(spark, "b"))
    retry_txn.commit()
    assert collect_rows(store.tables()["customers"]) == [("a",), ("b",)]


def test_max_id_tracks_appends_and_overwrites(spark, tmp_path):
    store = Store.create(spark, str(tmp_path))
    max_ids = []
    writes = [(Transaction.append, ids) for ids in ([5], [], [3])]
    writes += [(Transaction.replace, ids) for ids in ([2], [])]
    for batch_id, (write, ids) in enumerate(writes):
        txn = store.change("numbering", batch_id)
        write(
            txn,
            "reviews",
            make_df(spark, REVIEWS.ddl, [review(n, "A", "c") for n in ids]),
        )
        txn.commit()
        max_ids.append(store.change().last_id("reviews"))
    assert max_ids == [5, 5, 5, 2, 0]
    assert not list(tmp_path.glob("_progress/*"))


def test_writing_to_store_copy_does_not_modify_source_files(spark, tmp_path):
    data_dir = write_catalogue(tmp_path / "data", customers=[("a",)])
    original_files = {file: file.read_bytes() for file in (tmp_path / "data").iterdir()}
    store = Store.copy_of(spark, data_dir, f"{tmp_path}/store")
    assert collect_rows(store.tables()["customers"]) == [("a",)]
    txn = store.change()
    txn.replace("customers", make_customers_df(spark, "b"))
    txn.commit()
    assert collect_rows(store.tables()["customers"]) == [("b",)]
    assert {
        file: file.read_bytes() for file in (tmp_path / "data").iterdir()
    } == original_files
    assert store.unused_folders() == []


@given(st.lists(st.none() | st.text('a,"\\\r\n \t#é'), min_size=20, max_size=40))
@example([None, *EDGE_CASE_STRINGS])
def test_csv_round_trip_is_lossless(spark, tmp_path, texts):
    rows = [(text, i, date(987, 6, 5), 1 / 3, text) for i, text in enumerate(texts)]
    df = make_df(spark, "a string, n int, day date, mean double, z string", rows)
    assert collect_rows(export_csv(df, f"{tmp_path}/out")) == collect_rows(df)


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            export_csv(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_csv_is_readable_by_other_tools(spark, tmp_path):
    rows = list(enumerate([None, *EDGE_CASE_STRINGS]))
    export_csv(
        make_df(spark, "n int, text string", rows).repartition(3), f"{tmp_path}/out"
    )
    actual = []
    for path in tmp_path.glob("out/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            actual += [(int(row["n"]), row["text"]) for row in csv.DictReader(file)]
    assert sorted(actual) == [(i, text or "") for i, text in rows]


@pytest.fixture(scope="module")
def awkward_tables(spark):
    asins = [
        "😀" * 10,
        "it's",
        "a",
        "A",
        *(f"{n:010d}" for n in range(len(EDGE_CASE_STRINGS))),
    ]
    return make_catalogue(
        spark,
        products=[
            product(2**40 + i, asin, title=title)
            for i, (asin, title) in enumerate(zip(asins, EDGE_CASE_STRINGS))
        ],
        categories=[(3, "Música[1]")],
        product_categories=[("a", 3), ("it's", 3)],
        customers=[("c",), ("C",), ("c ",), ("c ~",), ("c~",)],
        reviews=[
            review(1, "a", "c "),
            (2, "A", "C", date(1999, 12, 31), None, 1, 0, 7),
        ],
        similar_products=[("a", "a"), ("a", "A")],
    )


def test_insert_skips_existing_rows(spark):
    database = Database.embedded(spark)
    database.create([CUSTOMERS])
    database.insert(CUSTOMERS, make_customers_df(spark, "b"))
    database.insert(CUSTOMERS, make_customers_df(spark, "a", "b", "c"))
    assert collect_rows(database.read(CUSTOMERS)) == [("a",), ("b",), ("c",)]


def test_postgresql_ddl_uses_exact_column_lengths(spark):
    [statement] = Database(spark, "jdbc:postgresql:made_up").create_statements(PRODUCTS)
    assert statement == (
        "CREATE TABLE products (product_id BIGINT NOT NULL, asin VARCHAR(10) NOT NULL, "
        "title TEXT NOT NULL, product_group VARCHAR(50) NOT NULL, salesrank INT, "
        "PRIMARY KEY (asin), UNIQUE (product_id))"
    )
