"""Exact co-occurrence counts for pairs of items in the same set."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, posexplode, sequence, size

# One task pairs this many items of a set with the items preceding them. Most sets fit in a single block.
BLOCK_ITEMS = 128


def split_sets_into_blocks(
    sets_df: DataFrame, block_size: int = BLOCK_ITEMS
) -> DataFrame:
    """Return one row per block of each set: the ``items`` up to the block's end, and its start offset, ``before``.

    First blocks are not shuffled. Later blocks, whose pairs grow quadratically with set size, are repartitioned evenly.
    """
    head_df = sets_df.select(
        F.slice("items", 1, block_size).alias("items"), lit(0).alias("before")
    )
    offsets = sequence(lit(block_size), size("items") - 1, lit(block_size))
    tail_df = sets_df.filter(size("items") > block_size).select(
        "set_id", "items", explode(offsets).alias("before")
    )
    tail_df = tail_df.withColumn(
        "items", F.slice("items", 1, col("before") + block_size)
    )
    # An explicit partition count stops AQE from coalescing these partitions, which are small only until exploded.
    n_partitions = int(sets_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return head_df.unionByName(
        tail_df.repartition(n_partitions, "set_id", "before").drop("set_id")
    )


def count_pairs(
    sets_df: DataFrame, min_count: int, block_size: int = BLOCK_ITEMS
) -> DataFrame:
    """Return one row per ``item`` and smaller ``partner`` whose co-occurrence count ``n`` is at least ``min_count``.

    ``sets_df`` is a materialized table of each ``set_id`` and its distinct ``items``, sorted ascending. Pairs are
    generated and partially aggregated in one codegen loop, so a frequent pair is shuffled only once per task.
    """
    block_items = posexplode(F.slice("items", col("before") + 1, block_size)).alias(
        "place", "item"
    )
    partners = explode(F.slice("items", 1, col("before") + col("place"))).alias(
        "partner"
    )
    pairs_df = (
        split_sets_into_blocks(sets_df, block_size)
        .select("items", "before", block_items)
        .select("item", partners)
    )
    return (
        pairs_df.groupBy("item", "partner")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count)
    )
