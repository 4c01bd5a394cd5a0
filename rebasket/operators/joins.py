"""Lookup joins and skew-aware join helpers.

Lookups are plain joins: Spark broadcasts a side only after checking its size, and splits skewed partitions at
run time. ``join_aggregate`` and ``salted_join`` cover the two cases that its skew handling misses.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from rebasket.sources.scratch import materialize

MAX_BROADCAST_BYTES = 128 * 2**20


class DuplicateKeyError(ValueError):
    """Raised when a table that must have one row per key contains duplicates."""


def require_unique(df: DataFrame, key: Sequence[str], table_name: str) -> None:
    """Raise ``DuplicateKeyError`` on duplicate keys, which would silently multiply rows in a lookup join."""
    duplicate = df.groupBy(*key).count().filter(col("count") > 1).select(*key).first()
    if duplicate:
        raise DuplicateKeyError(
            f"{table_name} holds the key {duplicate.asDict()} more than once"
        )


def join_lookup(df: DataFrame, lookup: DataFrame, key: Sequence[str]) -> DataFrame:
    """Left join ``lookup``, which must have one row per key.

    Unmatched keys get nulls. Columns present on both sides are taken from ``lookup``.
    """
    lookup_cols = [name for name in lookup.columns if name not in key]
    left_cols = [name for name in df.columns if name not in lookup_cols]
    return (
        df.select(*left_cols)
        .join(lookup, list(key), "left")
        .select(*left_cols, *lookup_cols)
    )


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Like ``join_lookup``, for a lookup aggregated by the join key when ``df`` may be skewed.

    Spark splits a skewed partition only if both sides come directly from a shuffle, and an aggregation in between
    prevents that. The aggregate is therefore materialized first, which also lets Spark broadcast it if it is small.
    """
    return join_lookup(df, materialize(aggregate_df), key)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized numeric table if its estimated size is within ``MAX_BROADCAST_BYTES``.

    Intended for tables above Spark's conservative auto-broadcast threshold, where it avoids a much larger shuffle.
    """
    estimated_bytes = df.count() * 8 * (len(df.columns) + 2)
    return broadcast(df) if estimated_bytes <= MAX_BROADCAST_BYTES else df


def salt_counts(df: DataFrame, key: Sequence[str], rows_per_salt: int) -> DataFrame:
    """Return each key with more than ``rows_per_salt`` rows and the number of salts it needs, as ``_salts``."""
    hot_keys = df.groupBy(*key).count().filter(col("count") > rows_per_salt)
    return hot_keys.select(*key, ceil(col("count") / rows_per_salt).alias("_salts"))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    spread_by: str,
    rows_per_salt: int = 4,
    left_keys: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys.

    A key can have a small input but a huge output, which Spark's skew handling cannot detect. The left rows of
    a hot key are therefore salted by a hash of ``spread_by``, and its right rows are replicated for every salt.
    If given, ``left_keys`` is used to count keys; it should hold the left rows' keys and be cheaper to read.
    """
    key = list(key)
    hot_keys = salt_counts(left if left_keys is None else left_keys, key, rows_per_salt)
    # Force a sort-merge join in both cases: a broadcast would leave the fan-out to the other side's few tasks.
    if hot_keys.isEmpty():
        return left.hint("merge").join(right, key)

    hot_keys = materialize(hot_keys)
    n_salts = coalesce("_salts", lit(1))
    salted = left.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(xxhash64(spread_by), n_salts)
    )
    replicated = right.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .hint("merge")
        .join(replicated.drop("_salts"), [*key, "_salt"])
        .drop("_salt")
    )
