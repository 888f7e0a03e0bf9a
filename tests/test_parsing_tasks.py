"""Tests for the parallelism of dump parsing."""

import gzip

import pytest

from shelfscope.operators.parsing import locate_lines
from shelfscope.plans import joins
from shelfscope.plans.scratch import materialize
from shelfscope.sources.dump_files import read_dump_files
from tests.shuffles import recorded
from tests.support import collect_rows


@pytest.mark.parametrize(
    ("name", "pack"), [("a.txt", bytes), ("a.txt.gz", gzip.compress)]
)
def test_parsing_task_count_scales_with_dump_size(
    spark, tmp_path, monkeypatch, name, pack
):
    lines = [(line_no, line_no, f"Id: {line_no}") for line_no in range(1, 501)]
    file_size = (tmp_path / name).write_bytes(
        pack("".join(f"{text}\n" for *_, text in lines).encode())
    )
    monkeypatch.setattr(joins, "FULL_TASK_BYTES", file_size // 5 + 1, raising=False)
    with recorded(spark) as metrics:
        lines_df = materialize(
            locate_lines(read_dump_files(spark, str(tmp_path), 10)), "lines"
        )
    assert collect_rows(lines_df, "line_no", "record_no", "text") == lines
    assert [
        shuffle.tasks for shuffle in metrics.shuffles if "line_text" in shuffle.columns
    ] == [5]


def test_join_results_and_unknown_size_inputs_get_no_extra_partitions(
    spark, as_if_large
):
    joined_df = spark.range(10_000).join(spark.range(10_000), "id")
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "id bigint"
    )
    for df in (joined_df, unknown_size_df):
        assert joins.repartition_for_compute(df, "id").rdd.getNumPartitions() == 8
