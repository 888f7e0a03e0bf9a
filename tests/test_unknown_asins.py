"""Test detection of loaded records whose ASIN has no matching product."""

from shelfscope.jobs.load import load_dumps
from shelfscope.sources.store import Store
from tests.shuffles import recorded
from tests.support import changed_settings, collect_rows


def test_asins_are_checked_map_side_and_only_unknown_ones_are_shuffled(spark, tmp_path):
    # Synthetic data: the last record has a duplicate ID, so no product is created for its ASIN.
    review = "2020-1-1 customer: C1 rating: 5 votes: 1 helpful: 1"
    records = [*((i, f"A{i}") for i in range(50)), (0, "LOST")]
    dump_path = tmp_path / "dump.txt"
    store_root = str(tmp_path / "store")
    dump_path.write_text(
        "".join(f"Id: {i}\nASIN: {asin}\n{review}\n" for i, asin in records)
    )
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "10m"}
    with recorded(spark) as metrics, changed_settings(spark, broadcast_conf):
        row_counts = load_dumps(spark, str(dump_path), store_root)
    assert row_counts["reviews"] == 50
    assert collect_rows(
        Store(spark, store_root).tables()["orphan_reviews"], "asin"
    ) == [("LOST",)]
    assert [
        shuffle.rows for shuffle in metrics.shuffles if shuffle.columns == ["asin"]
    ] == [1]
