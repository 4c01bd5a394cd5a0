"""Co-purchases, frequent itemsets and association rules. A basket is the set of distinct products for an order id."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_set,
    count,
    explode,
    size,
    sort_array,
)

from rebasket.features.history import order_baskets
from rebasket.functions.baskets import collect_product_ids
from rebasket.operators.cooccurrence import count_pairs
from rebasket.operators.itemsets import frequent_itemsets
from rebasket.operators.joins import join_lookup
from rebasket.operators.running import number_rows
from rebasket.sources.scratch import materialize

MIN_PAIR_BASKETS = 5

# A frequent itemset must meet both the minimum basket count and a minimum support of 1 / MIN_SUPPORT_DENOMINATOR.
MIN_ITEMSET_BASKETS = 20
MIN_SUPPORT_DENOMINATOR = 1000

MIN_CONFIDENCE = 0.5


class _IndexedBaskets(NamedTuple):
    """Baskets encoded as ``item`` indices, and a lookup of each item's ``product_id`` and basket count ``n``."""

    sets: DataFrame
    items: DataFrame


def _index_products(lines: DataFrame, min_baskets: int) -> _IndexedBaskets:
    """Index products by descending frequency, pruning those with fewer than ``min_baskets`` order lines."""
    frequent = lines.groupBy("product_id").count().filter(col("count") >= min_baskets)
    ranked = number_rows(
        frequent.withColumn("rarity", -col("count")), ["rarity", "product_id"], "item"
    )
    item_index = materialize(ranked.select(col("item").cast("int"), "product_id"))
    baskets = join_lookup(lines, item_index, ["product_id"]).groupBy(
        col("order_id").alias("set_id")
    )
    indexed_baskets = materialize(
        baskets.agg(sort_array(collect_set("item")).alias("items"))
    )
    counts = (
        indexed_baskets.select(explode("items").alias("item"))
        .groupBy("item")
        .agg(count("*").alias("n"))
    )
    return _IndexedBaskets(
        indexed_baskets, materialize(item_index.join(counts, "item"))
    )


def compute_co_purchases(
    lines: DataFrame, min_baskets: int = MIN_PAIR_BASKETS
) -> DataFrame:
    """Return counts, both confidences and lift for pairs ``product_a < product_b`` that meet ``min_baskets``."""
    baskets = materialize(order_baskets(lines).toDF("set_id", "items"))
    counts = (
        baskets.select(explode("items").alias("product_id"))
        .groupBy("product_id")
        .count()
    )
    pairs = count_pairs(baskets, min_baskets).selectExpr(
        "partner AS product_a", "item AS product_b", "n AS n_both"
    )
    for side in "ab":
        pairs = join_lookup(
            pairs, counts.toDF(f"product_{side}", f"n_{side}"), [f"product_{side}"]
        )
    n_both = col("n_both")
    n_a = col("n_a")
    n_b = col("n_b")
    return pairs.withColumns(
        {
            "confidence_ab": n_both / n_a,
            "confidence_ba": n_both / n_b,
            "lift": n_both / n_a * baskets.count() / n_b,
        }
    )


def mine_frequent_itemsets(
    lines: DataFrame,
    min_baskets: int = MIN_ITEMSET_BASKETS,
    support_denominator: int = MIN_SUPPORT_DENOMINATOR,
) -> DataFrame:
    """Return all frequent itemsets as ``product_ids``, with their size, exact ``n_baskets`` and ``support``."""
    n_baskets = lines.select("order_id").distinct().count()
    min_count = max(min_baskets, math.ceil(n_baskets / support_denominator))
    baskets, items = _index_products(lines, min_count)
    itemsets = frequent_itemsets(baskets, items, min_count)
    members = itemsets.withColumn("item", explode("items")).join(
        items.drop("n"), "item"
    )
    return (
        members.groupBy("items", "n")
        .agg(collect_product_ids().alias("product_ids"))
        .select(
            "product_ids",
            size("product_ids").alias("set_size"),
            col("n").alias("n_baskets"),
            (col("n") / n_baskets).alias("support"),
        )
    )


def generate_association_rules(
    itemsets: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Generate single-consequent rules that meet ``min_confidence`` from the output of ``mine_frequent_itemsets``."""
    itemsets = materialize(itemsets)
    rules = (
        itemsets.filter(col("set_size") > 1)
        .withColumn("consequent", explode("product_ids"))
        .select(
            array_remove("product_ids", col("consequent")).alias("antecedent"),
            "consequent",
            "n_baskets",
        )
    )
    antecedents = itemsets.select(
        col("product_ids").alias("antecedent"), col("n_baskets").alias("n_carts")
    )
    consequents = itemsets.filter(col("set_size") == 1).select(
        col("product_ids")[0].alias("consequent"), "support"
    )
    confidence = col("n_baskets") / col("n_carts")
    strong_rules = rules.join(antecedents, "antecedent").filter(
        confidence >= min_confidence
    )
    return strong_rules.join(consequents, "consequent").select(
        *rules.columns,
        confidence.alias("confidence"),
        (confidence / col("support")).alias("lift"),
    )
