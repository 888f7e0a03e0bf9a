"""Test that streaming results are independent of batch boundaries and restarts."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from shelfscope.schema import DUMP_LINES
from shelfscope.sources.dump_files import deliver_dump_files, write_dump_files
from shelfscope.sources.store import Store
from shelfscope.streaming import ingest
from tests.sample_dump import dump_lines, review_line, write_dumps
from tests.support import (
    make_df,
    product,
    collect_rows,
    write_catalogue,
)


@pytest.fixture
def store(spark, tmp_path):
    products = [
        product(rank, asin, salesrank=rank) for rank, asin in enumerate("ABC", start=1)
    ]
    data_dir = write_catalogue(tmp_path / "data", products=products)
    return Store.copy_of(spark, data_dir, f"{tmp_path}/store")


def make_review_event(seq, rating):
    return (seq, "A", "c", date(2020, 1, 1), rating, 0, 0, datetime(2025, 1, 1))


def test_orphan_records_are_resolved_when_their_product_arrives(spark, tmp_path):
    store = Store.create(spark, f"{tmp_path}/store")
    # Synthetic dumps. In the first, B is rejected because it duplicates A's product ID.
    dumps = {
        "first": f"Id: 1\nASIN: A\nsimilar: 2 B Z\nId: 1\nASIN: B\n|Tag[1]\n{review_line()}",
        "second": "Id: 2\nASIN: B",
        "third": "Id: none\nASIN: Z",
    }
    for name, text in dumps.items():
        input_dir = write_dumps(tmp_path / "inbox", **{name: text})
        ingest.load_arriving_dumps(store, input_dir).awaitTermination()
    tables = store.tables()
    assert collect_rows(tables["similar_products"]) == [("A", "B")]
    assert collect_rows(tables["product_categories"]) == [("B", 1)]
    assert collect_rows(tables["reviews"], "review_id", "asin", "customer_id") == [
        (1, "B", "U1")
    ]
    assert collect_rows(tables["orphan_links"]) == [("A", "Z")]
    assert collect_rows(tables["refused_files"], "file_name") == [("third",)]


def test_stream_fails_on_late_part_of_ingested_dump(spark, tmp_path):
    store = Store.create(spark, f"{tmp_path}/store")
    input_dir = f"{tmp_path}/inbox"
    lines = make_df(
        spark, DUMP_LINES.ddl, dump_lines(big="Id: 1\nASIN: A\nId: 2\nASIN: B")
    )
    deliver_dump_files(lines.filter("line_no < 3"), input_dir, part_lines=3)
    ingest.load_arriving_dumps(store, input_dir).awaitTermination()
    with pytest.raises(FileExistsError):
        deliver_dump_files(lines.filter("line_no >= 3"), input_dir, part_lines=3)
    write_dump_files(lines.filter("line_no >= 3"), input_dir, part_lines=3)
    with pytest.raises(StreamingQueryException, match="dumps that were taken"):
        ingest.load_arriving_dumps(store, input_dir).awaitTermination()
    assert collect_rows(store.tables()["products"], "asin") == [("A",)]
