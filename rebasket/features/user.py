"""User-level features aggregated over the full purchase history."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    flatten,
    lit,
    posexplode,
    size,
    sort_array,
    try_divide,
    when,
)

from rebasket.features.catalog import with_product_columns
from rebasket.features.history import user_history
from rebasket.functions.baskets import empty_product_array, collect_product_ids
from rebasket.functions.counts import zero_if_null
from rebasket.functions.orders import count_reorders
from rebasket.operators.distributions import exact_median
from rebasket.operators.joins import join_lookup, broadcast_if_small
from rebasket.sources.scratch import materialize

# Maps each segment column to the ID of the department whose buyers belong to that segment.
SEGMENTS = {"u_has_a_pet": 8, "u_has_a_baby": 18}

# Partial aggregates for a user's mean order gap. Storing them allows incremental updates.
GAP_TOTALS = ("gap_sum", "gap_count")


def lines_as_pair_totals(history: DataFrame) -> DataFrame:
    """Project unaggregated lines to the ``pair_totals`` format, for when only user features are needed."""
    gap = col("days_since_prior_order")
    return history.select(
        "user_id",
        "product_id",
        lit(1).alias("up_orders"),
        gap.alias("gap_sum"),
        gap.isNotNull().cast("int").alias("gap_count"),
    )


def user_totals(
    purchases: DataFrame, products: DataFrame, segments: Mapping[str, int] = SEGMENTS
) -> DataFrame:
    """Aggregate the output of ``pair_totals`` or ``lines_as_pair_totals`` by user."""
    segment_products = products.filter(
        col("department_id").isin(list(segments.values()))
    )
    segment_products = broadcast_if_small(
        segment_products.select("product_id", "department_id")
    )
    return (
        with_product_columns(purchases, segment_products, "department_id")
        .groupBy("user_id")
        .agg(
            F.sum("up_orders").alias("u_total_products"),
            collect_product_ids().alias("u_all_products"),
            *(F.sum(name).alias(name) for name in GAP_TOTALS),
            *(
                bool_or(col("department_id") == department).alias(name)
                for name, department in segments.items()
            ),
        )
    )


def merge_user_totals(
    partial_totals: DataFrame, segments: Mapping[str, int] = SEGMENTS
) -> DataFrame:
    """Merge the ``user_totals`` of a few disjoint sets of lines into one row per user."""
    return partial_totals.groupBy("user_id").agg(
        sort_array(array_distinct(flatten(collect_list("u_all_products")))).alias(
            "u_all_products"
        ),
        *(F.sum(name).alias(name) for name in ("u_total_products", *GAP_TOTALS)),
        *(bool_or(name).alias(name) for name in segments),
    )


def order_counts(orders: DataFrame) -> DataFrame:
    return orders.groupBy("user_id").agg(count("*").alias("u_total_orders"))


def build_user_feature_table(
    totals: DataFrame,
    user_order_counts: DataFrame,
    segments: Mapping[str, int] = SEGMENTS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one feature row per user in ``order_counts``, including users missing from ``user_totals``.

    ``u_total_orders`` includes the target order, whose lines are unknown, so mean basket size is slightly low.
    The mean gap is averaged over lines and thus weighted by basket size; ``compute_order_gap_stats`` is unweighted.
    """
    n_lines = zero_if_null("u_total_products")
    product_ids = coalesce("u_all_products", empty_product_array())
    return join_lookup(user_order_counts, totals, ["user_id"]).select(
        "user_id",
        "u_total_orders",
        n_lines.alias("u_total_products"),
        product_ids.alias("u_all_products"),
        size(product_ids).cast("bigint").alias("u_total_distinct_products"),
        (n_lines / col("u_total_orders")).alias("u_avg_basket_size"),
        try_divide(*GAP_TOTALS).alias("u_avg_days_bn_orders"),
        *(coalesce(name, lit(False)).alias(name) for name in segments),
        *keep,
    )


def user_feature_table(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute user features directly from the input tables using ``build_user_feature_table``."""
    return build_user_feature_table(
        user_totals(lines_as_pair_totals(user_history(lines, orders)), products),
        order_counts(orders),
    )


def compute_order_gap_stats(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the count, min, max, mean and exact median of the gaps preceding each user's non-empty orders."""
    non_empty_orders = (
        lines.select("order_id").distinct().withColumn("has_lines", lit(True))
    )
    gap = when(col("has_lines"), col("days_since_prior_order")).alias("value")
    histogram = materialize(
        join_lookup(orders, non_empty_orders, ["order_id"])
        .groupBy("user_id", gap)
        .agg(count(gap).alias("n"))
    )
    summary = histogram.groupBy("user_id").agg(
        F.sum("n").alias("n_gaps"),
        F.min("value").alias("u_min_days_bn_orders"),
        F.max("value").alias("u_max_days_bn_orders"),
        try_divide(F.sum(col("value") * col("n")), F.sum("n")).alias("mean_gap"),
    )
    medians = exact_median(histogram.filter(col("value").isNotNull()), ["user_id"])
    return join_lookup(
        summary, medians.withColumnRenamed("median", "median_gap"), ["user_id"]
    )


def compute_user_aisle_stats(history: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate purchases by user and aisle. Products with no known aisle are grouped under a null aisle."""
    lines = join_lookup(
        history,
        broadcast_if_small(products.select("product_id", "aisle_id")),
        ["product_id"],
    )
    # Explode each line into an order row and a product row. With two distinct counts, Spark would expand
    # each line to three rows and shuffle them even if they are already partitioned by user.
    exploded = lines.select(
        "*", posexplode(array("order_id", "product_id")).alias("_kind", "_id")
    )
    per_id = exploded.groupBy("user_id", "aisle_id", "_kind", "_id").agg(
        count("*").alias("n"),
        count_reorders().alias("n_reorders"),
        F.max("order_number").alias("order_number"),
    )
    is_order = col("_kind") == 0
    per_aisle = per_id.groupBy("user_id", "aisle_id").agg(
        F.sum(when(is_order, col("n"))).alias("n_lines"),
        count(when(is_order, col("_id"))).alias("n_orders"),
        count(when(~is_order, col("_id"))).alias("n_products"),
        (F.sum("n_reorders") / F.sum("n")).alias("reorder_rate"),
        F.max("order_number").alias("last_order_number"),
    )
    # Each window partition has at most one row per aisle, regardless of the user's purchase volume.
    line_share = col("n_lines") / F.sum("n_lines").over(Window.partitionBy("user_id"))
    return per_aisle.select(
        *per_aisle.drop("last_order_number").columns,
        line_share.alias("line_share"),
        "last_order_number",
    )


def buyers_by_department(history: DataFrame, products: DataFrame) -> DataFrame:
    """Count order lines and distinct orders per department and user."""
    product_departments = products.filter(col("department_id").isNotNull()).select(
        "product_id", "department_id"
    )
    return (
        history.join(broadcast_if_small(product_departments), "product_id")
        .groupBy("department_id", "user_id")
        .agg(count("*").alias("n_lines"), count_distinct("order_id").alias("n_orders"))
    )
