"""Tests for loading dump files into a store and for the load reports. All dumps are synthetic."""

from threading import Event

import pytest

from shelfscope.jobs import load, maintenance
from shelfscope.jobs.load import LoadOptions, OnFault, load_dumps
from shelfscope.plans import joins
from shelfscope.schema import STORE_TABLES
from shelfscope.sources.store import Transaction, Store
from tests.sample_dump import SAMPLE_DUMP, review_line, write_dumps
from tests.support import collect_rows

# The second record is skipped for its duplicate ID, which orphans the rows referencing its ASIN.
CONFLICTING_DUMP = (
    f"Id: 70\nASIN: A\nId: 70\nASIN: B\n|Lost[9]\nsimilar: 1 A\n{review_line('U70')}"
)
INVALID_DUMP = (
    f"Id: 80\nASIN: F\n{review_line(rating=0)}\nId: 80\nASIN: G\n{review_line('U80')}"
)


class LoadInterrupted(Exception):
    pass


def stop_at(milestone):
    def on_progress(current_milestone):
        if current_milestone == milestone:
            raise LoadInterrupted

    return on_progress


def collect_tables(tables):
    return {table.name: collect_rows(tables[table.name]) for table in STORE_TABLES}


@pytest.fixture(scope="module")
def dumps(tmp_path_factory):
    return write_dumps(tmp_path_factory.mktemp("dumps"), sample=SAMPLE_DUMP)


@pytest.fixture(scope="module")
def loaded(spark, dumps, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("store"))
    load_dumps(spark, dumps, root, options=LoadOptions(summary=True))
    return Store(spark, root).tables()


def test_sample_dump_loads_expected_tables(loaded):
    assert collect_rows(loaded["products"]) == [
        (0, "X0", "Sem Nome", "Sem Grupo", None),
        (1, "X1", 'Rivers, Roads and "Rails"', "Book", 500),
        (2, "X2", "Maps sub", "Book", 20),
        (3, "X3", "Canção", "Music", -1),
        (4, "X4", "Sem Nome", "Music", None),
    ]
    assert collect_rows(loaded["similar_products"]) == [
        ("X1", "X0"),
        ("X1", "X1"),
        ("X1", "X2"),
        ("X1", "X3"),
        ("X3", "X1"),
    ]
    customer_ids = ["U1", "U2", "U3", "U4", "U5", "U6", "U1", "U1", "U2", "U9"]
    assert collect_rows(loaded["reviews"], "review_id", "customer_id") == list(
        enumerate(customer_ids, 1)
    )
    assert collect_rows(loaded["review_rejects"], "line_no", "date_text") == [
        (24, "2003-2-30")
    ]
    assert collect_rows(loaded["load_summary"]) == [
        ("categories", 6, 6, 6, 6),
        ("customers", 7, 7, 7, 7),
        ("product_categories", 8, 8, 8, 8),
        ("products", 6, 6, 5, 5),
        ("reviews", 10, 10, 10, 10),
        ("similar_products", 7, 6, 5, 5),
    ]


@pytest.mark.parametrize(
    "change", ["repair a file", "add a file", "quarantine instead"]
)
def test_restart_detects_changed_input(spark, tmp_path, change):
    dumps = write_dumps(tmp_path / "in", b=INVALID_DUMP)
    options = LoadOptions()
    with pytest.raises(LoadInterrupted):
        load_dumps(
            spark,
            dumps,
            f"{tmp_path}/store",
            "day1",
            on_progress=stop_at(load.VALIDATED),
        )
    if change == "repair a file":
        write_dumps(tmp_path / "in", b=INVALID_DUMP.replace("rating: 0", "rating: 1"))
    elif change == "add a file":
        write_dumps(tmp_path / "in", a=CONFLICTING_DUMP)
    else:
        options = LoadOptions(OnFault.QUARANTINE_RECORD)
    load_dumps(spark, dumps, f"{tmp_path}/store", "day1", options)
    load_dumps(spark, dumps, f"{tmp_path}/unbroken", options=options)
    restarted_tables = collect_tables(Store(spark, f"{tmp_path}/store").tables())
    assert restarted_tables["products"]
    assert restarted_tables == collect_tables(
        Store(spark, f"{tmp_path}/unbroken").tables()
    )


def test_load_samples_each_join_key_once(
    spark, dumps, loaded, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "_sampled", {})
    load_dumps(spark, dumps, str(tmp_path))
    sampled_keys = [
        keys for table_samples in joins._sampled.values() for keys in table_samples
    ]
    assert sorted(sampled_keys) == [("asin",), ("category_name",)]
    assert collect_tables(Store(spark, str(tmp_path)).tables()) == collect_tables(
        loaded
    )


def test_load_writes_reviews_without_waiting_for_categories(
    spark, dumps, loaded, tmp_path, monkeypatch
):
    reviews_written = Event()
    original_append = Transaction.append

    def append_categories_after_reviews(txn, table, df):
        assert table != "categories" or reviews_written.wait(120)
        result = original_append(txn, table, df)
        if table == "reviews":
            reviews_written.set()
        return result

    monkeypatch.setattr(Transaction, "append", append_categories_after_reviews)
    load_dumps(spark, dumps, str(tmp_path))
    assert collect_tables(Store(spark, str(tmp_path)).tables()) == collect_tables(
        loaded
    )


def test_load_resolves_many_chained_conflicts_without_python_workers(
    spark, tmp_path, monkeypatch
):
    key_pairs = [
        (4 * n + step // 2, 4 * n + (step + 1) // 2)
        for step in range(7)
        for n in range(1500)
    ]
    text = "\n".join(
        f"Id: {product_id}\nASIN: A{asin_no}" for product_id, asin_no in key_pairs
    )
    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", None)
    load_dumps(spark, write_dumps(tmp_path / "in", chains=text), f"{tmp_path}/store")
    products_df = Store(spark, f"{tmp_path}/store").tables()["products"]
    assert collect_rows(products_df, "product_id", "asin") == [
        (n, f"A{n}") for n in range(6000)
    ]


def test_restart_completes_load_and_new_load_duplicates_only_reviews(
    spark, dumps, loaded, tmp_path
):
    root = str(tmp_path)
    store = Store(spark, root)
    for milestone in (load.VALIDATED, load.PARENTS_WRITTEN, load.ALL_WRITTEN):
        with pytest.raises(LoadInterrupted):
            load_dumps(spark, dumps, root, "monday", on_progress=stop_at(milestone))
        assert not any(collect_tables(store.tables()).values())
    assert load_dumps(spark, dumps, root, "monday")["reviews"] == 10
    assert load_dumps(spark, dumps, root, "monday") == {}
    baseline = collect_tables(loaded)
    assert collect_tables(store.tables()) == baseline
    assert len(list(tmp_path.glob("products/*"))) == 1

    load_dumps(spark, dumps, root, "tuesday")
    duplicates = [(review_id + 10, *rest) for review_id, *rest in baseline["reviews"]]
    expected = baseline | {"reviews": baseline["reviews"] + duplicates}
    assert collect_tables(store.tables()) == expected

    maintenance.compact(store)
    assert collect_tables(store.tables()) == expected
    assert sum("/reviews/" in folder for folder in store.unused_folders()) == 2


def test_invalid_files_are_rejected_and_orphans_quarantined(spark, tmp_path):
    load_dumps(
        spark,
        write_dumps(tmp_path / "in", a=CONFLICTING_DUMP, b=INVALID_DUMP),
        f"{tmp_path}/store",
    )
    tables = Store(spark, f"{tmp_path}/store").tables()
    assert collect_rows(tables["refused_files"]) == [("b", ["bad_review"], 1)]
    assert collect_rows(tables["products"], "asin") == [("A",)]
    assert collect_rows(tables["categories"]) == [(1, "Lost[9]")]
    assert collect_rows(tables["orphan_tags"], "asin", "category_name") == [
        ("B", "Lost[9]")
    ]
    assert collect_rows(tables["orphan_reviews"], "asin", "customer_id") == [
        ("B", "U70")
    ]
    for name in ("reviews", "customers", "product_categories", "similar_products"):
        assert tables[name].isEmpty()


def test_strict_load_writes_nothing_if_any_file_is_invalid(spark, tmp_path):
    dumps = write_dumps(tmp_path / "in", a=SAMPLE_DUMP, b=INVALID_DUMP)
    with pytest.raises(load.InvalidDumpError, match="bad_review"):
        load_dumps(spark, dumps, f"{tmp_path}/store", options=LoadOptions(OnFault.FAIL))
    assert not (tmp_path / "store").exists()


def test_quarantined_record_does_not_block_other_records(spark, tmp_path):
    dumps = write_dumps(
        tmp_path / "in", a=CONFLICTING_DUMP, b=f"title: stray\n{INVALID_DUMP}"
    )
    options = LoadOptions(OnFault.QUARANTINE_RECORD, outcomes=True)
    load_dumps(spark, dumps, f"{tmp_path}/store", options=options)
    tables = Store(spark, f"{tmp_path}/store").tables()
    assert collect_rows(tables["record_outcomes"]) == [
        ("a", 1, "inserted", 0),
        ("a", 2, "skipped", 0),
        ("b", 1, "quarantined", 0),
        ("b", 2, "inserted", 1),
    ]
    assert collect_rows(tables["quarantined_records"], "line_no", "text", "faults") == [
        (2, "Id: 80", ["bad_review"]),
        (3, "ASIN: F", ["bad_review"]),
        (4, review_line(rating=0), ["bad_review"]),
    ]
