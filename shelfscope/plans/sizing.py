"""Task counts that scale with data volume to keep per-task memory bounded."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from shelfscope.session import get_shuffle_partitions

TASK_ROWS = 2**20

_MIN_TASK_ROWS = 2**14


def task_count(rows: DataFrame, fan_out: float = 1) -> int:
    """Return the task count for about ``TASK_ROWS`` rows per task after expanding by ``fan_out``.

    Spark sizes tasks by compressed input bytes, a poor estimate of how much they sort or aggregate.
    Smaller inputs are still spread across the available cores. ``rows`` should be cheap to count.
    """
    spark = rows.sparkSession
    total = rows.count() * fan_out
    cores = min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    return max(
        math.ceil(total / TASK_ROWS), min(math.ceil(total / _MIN_TASK_ROWS), cores), 1
    )
