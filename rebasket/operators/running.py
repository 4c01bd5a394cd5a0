"""Running totals, lag and lead over groups of any size.

A window sends each group to one task. ``slice_large_groups`` range-partitions oversized groups into slices,
and ``with_window_columns`` evaluates the window within each slice and then adds the contribution of the other
slices. The result matches a plain window, which is also the plan used when no group is oversized.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from rebasket.functions.counts import zero_if_null
from rebasket.sources.scratch import materialize

SLICE = "_slice"

# Session config key for the maximum number of a group's rows sent to one task, and its default.
GROUP_LIMIT_SETTING = "spark.rebasket.maxGroupRows"
DEFAULT_GROUP_LIMIT = 50_000


def slice_large_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``SLICE`` if any group is oversized. It increases with ``order_by`` in those groups and is null elsewhere.

    The slices are also valid for any finer grouping with the same ordering. ``df`` is read up to three times,
    so it should be materialized. Its keys must not be null.
    """
    limit = int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))
    large_groups = df.groupBy(*keys).count().filter(col("count") > limit).select(*keys)
    if large_groups.isEmpty():
        return df
    large_groups = materialize(large_groups)
    partitioned = df.join(large_groups, list(keys), "semi").repartitionByRange(
        *keys, *order_by
    )
    # Range boundaries are sampled, so materialize the slice ids to keep them stable across reads.
    sliced = materialize(partitioned.withColumn(SLICE, spark_partition_id()))
    return df.join(large_groups, list(keys), "anti").unionByName(
        sliced, allowMissingColumns=True
    )


def sliced_keys(df: DataFrame, *keys: str) -> list[str]:
    """Return the columns to select, group and partition by: ``keys``, plus ``SLICE`` if ``df`` has it."""
    return [*keys, SLICE] if SLICE in df.columns else list(keys)


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums_before: Mapping[str, Column | str] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running total, lag and lead columns per group. ``order_by`` must have no ties within a group.

    Each mapping is from output column name to source column. ``sums_before`` sums the preceding rows, starting
    at 0. ``previous`` (lag) and ``following`` (lead) read a non-null column from the adjacent row, and are null
    at group boundaries.
    """
    sums_before, previous, following = (
        sums_before or {},
        previous or {},
        following or {},
    )
    partition_cols = sliced_keys(df, *keys)
    window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    windowed = df.withColumns(
        {
            name: zero_if_null(F.sum(value).over(_preceding_rows_window(window)))
            for name, value in sums_before.items()
        }
        | {name: lag(value).over(window) for name, value in previous.items()}
        | {name: lead(value).over(window) for name, value in following.items()}
    )
    if SLICE not in partition_cols:
        return windowed

    sort_key = struct(*order_by)
    slice_stats = (
        df.filter(col(SLICE).isNotNull())
        .groupBy(*partition_cols)
        .agg(
            *(F.sum(value).alias(name) for name, value in sums_before.items()),
            *(max_by(value, sort_key).alias(name) for name, value in previous.items()),
            *(min_by(value, sort_key).alias(name) for name, value in following.items()),
        )
    )
    cross_slice_window = Window.partitionBy(*keys).orderBy(SLICE)
    carryover = struct(
        *(
            F.sum(name).over(_preceding_rows_window(cross_slice_window)).alias(name)
            for name in sums_before
        ),
        *(lag(name).over(cross_slice_window).alias(name) for name in previous),
        *(lead(name).over(cross_slice_window).alias(name) for name in following),
    )
    joined = windowed.join(
        slice_stats.select(*partition_cols, carryover.alias("_outside")),
        partition_cols,
        "left",
    )
    return joined.withColumns(
        {name: col(name) + zero_if_null(f"_outside.{name}") for name in sums_before}
        | {name: coalesce(name, f"_outside.{name}") for name in [*previous, *following]}
    ).drop("_outside")


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add a global 0-based row number ordered by ``order_by``, without moving all rows to a single partition."""
    sliced = slice_large_groups(
        materialize(df.withColumn("_table", lit(0))), ["_table"], order_by
    )
    return with_window_columns(
        sliced, ["_table"], order_by, sums_before={output_col: lit(1)}
    ).drop("_table", SLICE)
