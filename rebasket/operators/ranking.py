"""Top-k rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, with their 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so a group's task receives at most ``k`` rows per input partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)
