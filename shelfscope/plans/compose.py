"""Helpers for unioning DataFrames and running Spark actions concurrently."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from functools import partial, reduce
from threading import Event
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")


class Step(NamedTuple):
    """A DAG step: an action and the names of its upstream dependencies."""

    action: Callable[[], object]
    needs: Sequence[str] = ()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so none waits on another's straggler tasks.

    Returns results in input order. Exceptions are raised only after all actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [_submit(pool, spark, action) for action in actions]
    return [future.result() for future in futures]


def run_dag(spark: SparkSession, steps: Mapping[str, Step]) -> None:
    """Run each step as soon as its dependencies finish. ``steps`` must be in topological order.

    After a failure no new steps start, and the exception is raised once running steps finish.
    """
    failed, futures = Event(), {}

    def run_step(action: Callable[[], object], upstream_futures: list[Future]) -> None:
        wait(upstream_futures)
        try:
            if not failed.is_set():
                action()
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(len(steps) or 1) as pool:
        for name, (action, dependencies) in steps.items():
            upstream_futures = [futures[dependency] for dependency in dependencies]
            futures[name] = _submit(
                pool, spark, partial(run_step, action, upstream_futures)
            )
    for future in futures.values():
        future.result()


def _submit(
    pool: ThreadPoolExecutor, spark: SparkSession, action: Callable[[], Result]
) -> Future:
    """Submit an action with a copy of the caller's job group, scheduler pool and scratch scope."""
    return pool.submit(
        contextvars.copy_context().run, inheritable_thread_target(spark)(action)
    )
