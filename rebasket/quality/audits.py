"""Audits that find input rows violating the assumptions of the feature jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from rebasket.features.history import target_orders, user_history
from rebasket.features.pair import PAIR_KEY_COLUMNS
from rebasket.functions.counts import total
from rebasket.functions.orders import PAIR_KEY_BASE, PRIOR, in_split
from rebasket.operators.joins import join_lookup, join_aggregate
from rebasket.sources.shop import Shop


def _keys_with_marker(lookup: DataFrame, key: str, marker_col: str) -> DataFrame:
    return lookup.select(key, lit(True).alias(marker_col))


def check_line_integrity(shop: Shop, lines: DataFrame, split: str) -> DataFrame:
    """Return the total and failing row counts for each check. ``lines`` are expected to belong to ``split``."""
    catalog = shop.products.withColumn("has_product", lit(True))
    catalog = join_lookup(
        catalog, _keys_with_marker(shop.aisles, "aisle_id", "has_aisle"), ["aisle_id"]
    )
    catalog = join_lookup(
        catalog,
        _keys_with_marker(shop.departments, "department_id", "has_department"),
        ["department_id"],
    )
    has_null = col("add_to_cart_order").isNull() | col("reordered").isNull()
    counts = lines.groupBy("order_id", "product_id").agg(
        F.count("*").alias("n"), count_if(has_null).alias("n_null")
    )
    joined = join_lookup(
        join_lookup(counts, shop.orders, ["order_id"]), catalog, ["product_id"]
    )

    n = col("n")
    failure_counts = {
        "unknown_order": when(col("eval_set").isNull(), n),
        "wrong_split": when(col("eval_set") != split, n),
        "unknown_product": when(col("has_product").isNull(), n),
        "unknown_aisle": when(col("has_product") & col("has_aisle").isNull(), n),
        "unknown_department": when(
            col("has_product") & col("has_department").isNull(), n
        ),
        "null_field": col("n_null"),
        "repeated_key": n - 1,
        "wide_product_id": when(col("product_id") >= PAIR_KEY_BASE, n),
    }
    checks = (
        struct(
            lit(name).alias("check_name"),
            total(n).alias("n_rows"),
            total(n_bad).alias("n_bad"),
        )
        for name, n_bad in failure_counts.items()
    )
    return joined.agg(array(*checks).alias("checks")).select(inline("checks"))


def find_invalid_order_sequences(
    orders: DataFrame, prior_lines: DataFrame
) -> DataFrame:
    """Return users with an invalid order sequence.

    A valid sequence is numbered consecutively from 1: non-empty prior orders, then exactly one target order.
    """
    first_targets = (
        target_orders(orders)
        .groupBy("user_id")
        .agg(F.min("order_number").alias("first_target"))
    )
    non_empty_orders = _keys_with_marker(
        prior_lines, "order_id", "has_lines"
    ).distinct()
    joined = join_aggregate(
        join_lookup(orders, non_empty_orders, ["order_id"]), first_targets, ["user_id"]
    )

    order_number = col("order_number")
    is_prior = in_split(PRIOR)
    per_order_number = joined.groupBy("user_id", "order_number").agg(
        F.count("*").alias("n"),
        count_if(~is_prior).alias("n_targets"),
        count_if(is_prior & (order_number >= col("first_target"))).alias(
            "n_after_target"
        ),
        count_if(is_prior & col("has_lines").isNull()).alias("n_empty"),
        count_if((order_number > 1) & col("days_since_prior_order").isNull()).alias(
            "n_lost_gaps"
        ),
    )
    failure_counts = {
        "tied_numbers": F.sum(col("n") - 1),
        "missing_numbers": greatest(F.max(order_number), lit(0))
        - count_if(order_number >= 1),
        "prior_after_target": F.sum("n_after_target"),
        "empty_prior_orders": F.sum("n_empty"),
        "lost_gaps": F.sum("n_lost_gaps"),
    }
    per_user = per_order_number.groupBy("user_id").agg(
        F.sum("n").alias("n_orders"),
        F.sum("n_targets").alias("n_targets"),
        *(count.alias(name) for name, count in failure_counts.items()),
    )
    return per_user.filter((col("n_targets") != 1) | (greatest(*failure_counts) > 0))


def find_invalid_reorder_flags(
    orders: DataFrame, prior_lines: DataFrame, train_lines: DataFrame
) -> DataFrame:
    """Count lines whose ``reordered`` flag is null or inconsistent with the history, per order and product.

    The flag should be 1 if and only if the user has a prior line for the product with a lower order number.
    """
    first_purchases = (
        user_history(prior_lines, orders)
        .groupBy(*PAIR_KEY_COLUMNS)
        .agg(F.min("order_number").alias("first_number"))
    )
    lines = prior_lines.withColumn("table_name", lit("prior_lines")).unionByName(
        train_lines.withColumn("table_name", lit("train_lines"))
    )
    expected = when(col("first_number") < col("order_number"), 1).otherwise(0)
    return (
        join_aggregate(user_history(lines, orders), first_purchases, PAIR_KEY_COLUMNS)
        .filter(~col("reordered").eqNullSafe(expected))
        .groupBy(
            "table_name",
            "order_id",
            "product_id",
            "user_id",
            expected.alias("expected_flag"),
        )
        .agg(F.count("*").alias("n_lines"))
    )
