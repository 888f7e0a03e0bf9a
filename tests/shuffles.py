"""Capture shuffle metrics and physical plans to check the shuffle and sort cost of job writes."""

from contextlib import contextmanager
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from tests.support import LARGE_DATA_SETTINGS, changed_settings


class Shuffle(NamedTuple):
    columns: list[str]
    rows: int
    tasks: int


class ShuffleLog(NamedTuple):
    shuffles: list[Shuffle]
    plans: list[str]

    def rows(self, *columns):
        """Return the total row count of shuffles that include all the given columns."""
        return sum(
            shuffle.rows
            for shuffle in self.shuffles
            if set(columns) <= set(shuffle.columns)
        )


@contextmanager
def recorded(spark):
    """Record the plan and shuffles of each Parquet or text write, using large-table settings."""
    shuffle_log = ShuffleLog([], [])

    def instrument(write):
        def wrapper(writer, *args, **kwargs):
            plan = writer._df.select("*")._jdf.queryExecution().executedPlan()
            plan.execute().count()
            shuffle_log.shuffles.extend(_find_shuffles(plan))
            shuffle_log.plans.append(plan.toString())
            return write(writer, *args, **kwargs)

        return wrapper

    patched_methods = {
        name: instrument(getattr(DataFrameWriter, name)) for name in ("parquet", "text")
    }
    settings = LARGE_DATA_SETTINGS | {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "2",
    }
    with changed_settings(spark, settings), patch.multiple(
        DataFrameWriter, **patched_methods
    ):
        yield shuffle_log


def _find_shuffles(plan):
    if plan.nodeName() == "Exchange":
        row_count = plan.metrics().apply("shuffleRecordsWritten").value()
        yield Shuffle(list(plan.schema().fieldNames()), row_count, plan.numPartitions())
    children = plan.children()
    for i in range(children.size()):
        yield from _find_shuffles(children.apply(i))
