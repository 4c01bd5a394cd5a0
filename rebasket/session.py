"""Default session configuration for the jobs, and a helper to run independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

JOB_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Write a table's few dataset splits concurrently to avoid sorting by the partition column first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}

# Spark sizes tasks by shuffle bytes, but rows of small numbers take over ten times more memory in a join.
SHOP_DEFAULTS = JOB_DEFAULTS | {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"
}


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = SHOP_DEFAULTS
) -> None:
    """Apply each default unless the cluster or the caller has already set that config key."""
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def scoped_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Apply defaults like ``apply_defaults``, but only for the duration of a ``with`` block."""
    missing_defaults = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    apply_defaults(spark, missing_defaults)
    try:
        yield
    finally:
        for name in missing_defaults:
            spark.conf.unset(name)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], parallelism: int = 6
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    The actions inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    inherit_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [pool.submit(inherit_context(action)) for action in actions]
        return [future.result() for future in futures]
