"""Incrementally maintain feature tables and baskets from a stream of order lines.

These queries run the batch aggregations on a stream. Spark partially aggregates each micro-batch before the
shuffle, so a hot key costs one update per batch.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when
from pyspark.sql.streaming import StreamingQuery

from rebasket.features.history import packed_order_sort_key, user_history
from rebasket.features.pair import merge_pair_totals, pair_totals
from rebasket.features.product import describe_products, product_totals
from rebasket.features.user import (
    GAP_TOTALS,
    build_user_feature_table,
    lines_as_pair_totals,
    merge_user_totals,
    order_counts,
    user_totals,
)
from rebasket.functions.baskets import collect_product_ids
from rebasket.functions.orders import PRIOR, in_split
from rebasket.sources.scratch import materialize
from rebasket.sources.workspace import Table
from rebasket.streaming.runtime import start_incremental_aggregation, start_upserts


def track_products(
    lines: DataFrame, products: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Upsert product features from a stream of order lines into ``table``, keyed by product."""
    return start_upserts(
        product_totals(lines),
        partial(describe_products, products=products),
        table,
        every,
    )


def track_users(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    table: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain features in ``table``, keyed by user, for every user with at least one order line."""
    order_counts_df = materialize(order_counts(orders))

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return user_totals(
            lines_as_pair_totals(user_history(batch_df, orders)), products
        )

    def merge_aggregates(partial_totals: DataFrame) -> DataFrame:
        return build_user_feature_table(
            merge_user_totals(partial_totals), order_counts_df, keep=GAP_TOTALS
        ).filter(col("u_total_products") > 0)

    return start_incremental_aggregation(
        lines, aggregate_batch, merge_aggregates, table, every
    )


def track_pairs(
    lines: DataFrame, orders: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain totals in ``table``, keyed by user and product. First and last use order sequence, not arrival time."""
    aggregate_batch = partial(
        pair_totals,
        orders=orders,
        place=packed_order_sort_key(orders),
        fewest_tasks=table.n_buckets,
    )
    return start_incremental_aggregation(
        lines, aggregate_batch, merge_pair_totals, table, every
    )


def track_baskets(
    orders: DataFrame, lines: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Match the order and order line streams and upsert the baskets into ``table``, keyed by order.

    Both streams are unioned into one aggregation. A stream-stream join would keep every line in state indefinitely,
    and could not emit unmatched rows without a watermark.
    """
    baskets_df = (
        orders.unionByName(lines, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.max("user_id").alias("user_id"),
            F.max("order_number").alias("order_number"),
            count("product_id").alias("n_lines"),
            collect_product_ids().alias("product_ids"),
            bool_or(in_split(PRIOR)).alias("expects_lines"),
        )
    )

    def finalize_baskets(updates_df: DataFrame) -> DataFrame:
        has_lines = col("n_lines") > 0
        match_state = (
            when(col("user_id").isNull(), "no_order")
            .when(has_lines, "matched")
            .otherwise("no_lines")
        )
        return (
            updates_df.filter(has_lines | col("expects_lines"))
            .drop("expects_lines")
            .withColumn("match_state", match_state)
        )

    return start_upserts(baskets_df, finalize_baskets, table, every)
