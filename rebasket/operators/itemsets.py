"""Level-wise mining of frequent itemsets of any size, extended by one item per pass.

MLlib's FP-growth builds a tree of all the sets containing an item in a single task's memory, and that tree grows
with the data. Here every pass is a join and a pre-aggregated count, so a very frequent item causes no task skew.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    size,
)

from rebasket.operators.cooccurrence import count_pairs
from rebasket.sources.scratch import materialize


def _extend_itemsets(occurrences_df: DataFrame, frequent_df: DataFrame) -> DataFrame:
    """Extend each occurrence's prefix (``stem``) by every item in ``rest`` that forms a frequent itemset with it.

    No other item can be in a larger frequent itemset with this prefix, so ``rest`` is pruned to those items first.
    Occurrences that become identical are merged, and ``n`` counts the sets they represent.
    """
    candidates_df = (
        frequent_df.groupBy("stem")
        .agg(collect_list("item").alias("viable"))
        .filter(size("viable") > 1)
    )
    pruned_df = occurrences_df.join(candidates_df, "stem").withColumn(
        "rest", array_intersect("rest", "viable")
    )
    merged_df = materialize(
        pruned_df.groupBy("stem", "rest").agg(F.sum("n").alias("n"))
    )
    exploded_df = merged_df.select(
        "*", posexplode("rest").alias("n_lower", "item")
    ).filter(col("n_lower") > 0)
    return exploded_df.select(
        array_append("stem", col("item")).alias("stem"),
        F.slice("rest", 1, col("n_lower")).alias("rest"),
        "n",
    )


def frequent_itemsets(
    sets_df: DataFrame, item_counts_df: DataFrame, min_count: int
) -> DataFrame:
    """Return every itemset (``items``) whose support count ``n`` is at least ``min_count``.

    ``sets_df`` is as for ``count_pairs``, and ``item_counts_df`` has each ``item`` with its support count ``n``.
    """
    itemset_dfs = [
        item_counts_df.filter(col("n") >= min_count).select(
            array("item").alias("items"), "n"
        )
    ]
    pairs_df = count_pairs(sets_df, min_count)
    frequent_df = materialize(
        pairs_df.select(array("item").alias("stem"), col("partner").alias("item"), "n")
    )
    occurrences_df = sets_df.withColumn("item", explode("items")).select(
        array("item").alias("stem"), col("items").alias("rest"), lit(1).alias("n")
    )
    while not frequent_df.isEmpty():
        itemset_dfs.append(
            frequent_df.select(array_append("stem", col("item")).alias("items"), "n")
        )
        occurrences_df = _extend_itemsets(occurrences_df, frequent_df)
        counts_df = (
            occurrences_df.withColumn("item", explode("rest"))
            .groupBy("stem", "item")
            .agg(F.sum("n").alias("n"))
        )
        frequent_df = materialize(counts_df.filter(col("n") >= min_count))
    return reduce(DataFrame.unionByName, itemset_dfs)
