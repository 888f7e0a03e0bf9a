"""Tests for numbering a table's data files by the ASINs they contain."""

import re

from shelfscope.jobs.maintenance import compact, read_rows_with_file_no
from shelfscope.queries.workspace import copy_store
from shelfscope.schema import REVIEWS
from tests.shuffles import recorded
from tests.support import review, collect_rows, write_catalogue


def test_files_are_numbered_without_sorting_their_rows(spark, tmp_path):
    reviews = [review(i, "ABC"[i % 3], "x") for i in range(90)]
    store = copy_store(spark, write_catalogue(tmp_path, reviews=reviews))
    compact(store, [REVIEWS], max_rows=30)
    with recorded(spark) as metrics:
        rows = collect_rows(read_rows_with_file_no(store, REVIEWS), "file_no", "asin")
    assert [asin for _, asin in rows] == sorted("ABC" * 30)
    operator_nearest_scan = re.findall(r"Sort |HashAggregate", metrics.plans[0])[-1]
    assert operator_nearest_scan == "HashAggregate"
