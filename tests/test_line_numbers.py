"""Tests for assigning sequential row numbers ordered by file name and line number."""

import pytest

from shelfscope.plans import sizing
from shelfscope.plans.ordering import number_lines
from tests.support import changed_settings, make_df, collect_rows


@pytest.mark.parametrize("count", [1000, 4000])
def test_rows_per_task_stay_bounded_as_input_grows(spark, monkeypatch, count):
    monkeypatch.setattr(sizing, "TASK_ROWS", 400)
    lines = [
        (name, line_no) for name in ("a.txt", "b.txt") for line_no in range(count // 2)
    ]
    lines_df = make_df(spark, "file_name string, line_no bigint", lines[::-1])
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "2",
    }
    with changed_settings(spark, settings):
        numbered_df = number_lines(lines_df, "id", after=7, block_lines=4)
        actual = collect_rows(
            numbered_df.selectExpr("file_name", "line_no", "id", "spark_partition_id()")
        )
    assert [row[:3] for row in actual] == [
        (*line, row_id) for row_id, line in enumerate(lines, 8)
    ]
    partition_ids = [row[3] for row in actual]
    assert max(map(partition_ids.count, set(partition_ids))) <= 400
