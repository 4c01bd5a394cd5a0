"""Purchase features for user-product pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftleft,
    struct,
)

from rebasket.features.history import (
    history_partitioned_by_user,
    packed_order_sort_key,
    user_history,
)
from rebasket.functions.counts import total
from rebasket.functions.orders import count_reorders, order_sort_key, pair_key
from rebasket.operators.joins import join_aggregate
from rebasket.sources.scratch import materialize

PAIR_KEY_COLUMNS = ["user_id", "product_id"]

PAIR_FEATURES = (
    "up_orders",
    "up_reorders",
    "up_reorder_rate",
    "up_sum_pos_in_cart",
    "up_last_order_id",
    "up_days_since_prior_order",
)


def _line_aggregates(place: Column) -> list[Column]:
    return [
        count("*").alias("up_orders"),
        count_reorders().alias("up_reorders"),
        (count_reorders() / count("*")).alias("up_reorder_rate"),
        total("add_to_cart_order").alias("up_sum_pos_in_cart"),
        max_by("order_id", place).alias("up_last_order_id"),
    ]


def _pair_sort_key() -> Column:
    """Pack user, last order and purchase count into an approximate numeric sort key, avoiding full row comparisons."""
    last_order_bits = col("up_last_order_id").bitwiseAND(0xFFFF)
    count_bits = col("up_orders").bitwiseAND(0xFF)
    return (
        shiftleft("user_id", 24)
        .bitwiseOR(shiftleft(last_order_bits, 8))
        .bitwiseOR(count_bits)
    )


def pair_counts(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Count the order lines per user-product pair as ``up_orders``."""
    return (
        user_history(lines, orders)
        .groupBy(*PAIR_KEY_COLUMNS)
        .agg(count("*").alias("up_orders"))
    )


def pair_totals(
    lines: DataFrame,
    orders: DataFrame,
    place: Column | None = None,
    fewest_tasks: int = 0,
) -> DataFrame:
    """Aggregate lines with a matching order into pair features, plus intermediate columns for merges and rollups.

    ``up_days_since_prior_order`` is the gap before the pair's first order, not its recency. The ``first_place``
    and ``last_place`` sort keys support incremental merges; ``gap_sum`` and ``gap_count`` roll up to user level.
    Pass a precomputed ``packed_order_sort_key`` as ``place`` to avoid an extra scan of ``orders`` on each call.
    Pass a table's ``n_buckets`` as ``fewest_tasks`` to align the output partitioning with that table.
    """
    place = packed_order_sort_key(orders) if place is None else place
    first_order_key = struct(
        F.min("order_number").alias("number"), min_by("order_id", place).alias("id")
    )
    last_order_key = struct(
        F.max("order_number").alias("number"), max_by("order_id", place).alias("id")
    )
    totals = (
        history_partitioned_by_user(lines, orders, fewest_tasks)
        .groupBy(*PAIR_KEY_COLUMNS)
        .agg(
            *_line_aggregates(place),
            min_by("days_since_prior_order", place).alias("up_days_since_prior_order"),
            first_order_key.alias("first_place"),
            last_order_key.alias("last_place"),
            F.sum("days_since_prior_order").alias("gap_sum"),
            count("days_since_prior_order").alias("gap_count"),
        )
    )
    # A user's pairs have similar values, so clustering them improves compression in files and later shuffles.
    return totals.sortWithinPartitions(_pair_sort_key())


def merge_pair_totals(parts: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Merge partial ``pair_totals`` from disjoint sets of lines into overall totals."""
    return parts.groupBy(*PAIR_KEY_COLUMNS).agg(
        F.sum("up_orders").alias("up_orders"),
        F.sum("up_reorders").alias("up_reorders"),
        (F.sum("up_reorders") / F.sum("up_orders")).alias("up_reorder_rate"),
        F.sum("up_sum_pos_in_cart").alias("up_sum_pos_in_cart"),
        max_by("up_last_order_id", "last_place").alias("up_last_order_id"),
        min_by("up_days_since_prior_order", "first_place").alias(
            "up_days_since_prior_order"
        ),
        F.min("first_place").alias("first_place"),
        F.max("last_place").alias("last_place"),
        F.sum("gap_sum").alias("gap_sum"),
        F.sum("gap_count").alias("gap_count"),
        *extra_aggregates,
    )


def describe_pairs(totals: DataFrame) -> DataFrame:
    """Build the pair feature table from the output of ``pair_totals``."""
    packed_key = pair_key(col("user_id"), col("product_id"))
    return totals.select(
        *PAIR_KEY_COLUMNS, packed_key.alias("user_x_product"), *PAIR_FEATURES
    )


def with_pair_totals(history: DataFrame) -> DataFrame:
    """Add pair totals to each line, with ``is_first_line`` true for exactly one line per pair.

    The totals are aggregated and joined back because a window would send all lines for a hot key to one task.
    A generated row id breaks ties between duplicate lines, and is materialized so both join sides see the same ids.
    """
    output_columns = ["order_id", "product_id", "add_to_cart_order", "user_id"]
    row_id = monotonically_increasing_id().alias("serial")
    lines = materialize(
        history.select(*output_columns, "reordered", "order_number", row_id)
    )
    cart_position = col("add_to_cart_order")
    line_sort_key = struct(
        "order_number", "order_id", cart_position.isNull(), cart_position, "serial"
    )
    totals = lines.groupBy(*PAIR_KEY_COLUMNS).agg(
        *_line_aggregates(order_sort_key()),
        min_by("serial", line_sort_key).alias("first_serial"),
    )
    return join_aggregate(lines, totals, PAIR_KEY_COLUMNS).select(
        *output_columns,
        *totals.drop(*PAIR_KEY_COLUMNS, "first_serial").columns,
        (col("serial") == col("first_serial")).alias("is_first_line"),
    )
