"""Backtest the frequency rule on every historical order.

Joining each order to all of its user's earlier purchases is quadratic in the history length. However, the purchase
count alone determines the last order number at which a product stays above the threshold. Each purchase therefore
emits events that increment and decrement the number of predicted products, and a running total of these deltas
gives each order's predicted basket size. The cost is linear in the number of order lines.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from rebasket.features.pair import PAIR_KEY_COLUMNS
from rebasket.features.sequence import ORDER_SEQUENCE
from rebasket.functions.orders import PRIOR, in_split
from rebasket.functions.scores import BASKET_THRESHOLD, f1
from rebasket.operators.running import (
    with_window_columns,
    slice_large_groups,
    sliced_keys,
)
from rebasket.sources.scratch import materialize

_COUNT_COLUMNS = ("new_candidates", "new_predicted", "n_true", "n_hits")


def _last_predicted_order_number(n_lines: Column, threshold: float) -> Column:
    """Return the last order number T with ``n_lines / (T - 1) > threshold``, using integer arithmetic."""
    ratio = Fraction(str(threshold))
    return call_function(
        "div", n_lines * ratio.denominator + (ratio.numerator - 1), lit(ratio.numerator)
    )


def _purchases_with_prior_counts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per order and product, with running line counts for the user-product pair.

    ``lines_before`` counts all preceding lines, and ``tied`` counts those with the same order number.
    """
    sliced = slice_large_groups(orders, ["user_id"], ORDER_SEQUENCE)
    line_counts = lines.groupBy("order_id", "product_id").agg(
        count("*").alias("n_lines")
    )
    purchases = line_counts.join(sliced, "order_id").repartition(
        *sliced_keys(sliced, "user_id")
    )
    purchases = with_window_columns(
        purchases,
        PAIR_KEY_COLUMNS,
        ORDER_SEQUENCE,
        sums_before={"lines_before": "n_lines"},
    )
    return with_window_columns(
        purchases,
        [*PAIR_KEY_COLUMNS, "order_number"],
        ["order_id"],
        sums_before={"tied": "n_lines"},
    )


def _event_struct(
    condition: Column,
    order_number: Column,
    order_id: Column | None = None,
    **counts: Column | int
) -> Column:
    fields = (
        order_number.cast("bigint").alias("order_number"),
        lit(order_id).cast("bigint").alias("order_id"),
        *(lit(counts.get(name, 0)).cast("int").alias(name) for name in _COUNT_COLUMNS),
    )
    return when(condition, struct(*fields))


def _build_backtest_events(purchases: DataFrame, threshold: float) -> DataFrame:
    """Build per-user events: a row per evaluated order, plus delta rows by order number with a null ``order_id``."""
    order_number = col("order_number").cast("bigint")
    lines_before = col("lines_before")
    prior_count = lines_before - col("tied")
    old_end = greatest(
        order_number, _last_predicted_order_number(lines_before, threshold)
    )
    new_end = _last_predicted_order_number(lines_before + col("n_lines"), threshold)
    event_array = array(
        _event_struct(lines_before == 0, order_number + 1, new_candidates=1),
        _event_struct(new_end > old_end, old_end + 1, new_predicted=1),
        _event_struct(new_end > old_end, new_end + 1, new_predicted=-1),
        _event_struct(
            in_split(PRIOR) & (order_number >= 2),
            order_number,
            col("order_id"),
            n_true=prior_count > 0,
            n_hits=order_number <= _last_predicted_order_number(prior_count, threshold),
        ),
    )
    events = purchases.select("user_id", inline(event_array)).filter(
        col("order_number").isNotNull()
    )
    return events.groupBy("user_id", *ORDER_SEQUENCE).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def backtest_frequency_rule(
    orders: DataFrame, lines: DataFrame, threshold: float = BASKET_THRESHOLD
) -> DataFrame:
    """Evaluate each non-empty prior order with ``order_number >= 2``, predicting only from lower-numbered orders."""
    if threshold <= 0:
        raise ValueError("the threshold must be positive")
    events = materialize(
        _build_backtest_events(_purchases_with_prior_counts(orders, lines), threshold)
    )
    # Null order ids sort first, so deltas are applied before the orders with the same order number.
    running_totals = with_window_columns(
        slice_large_groups(events, ["user_id"], ORDER_SEQUENCE),
        ["user_id"],
        ORDER_SEQUENCE,
        sums_before={"n_candidates": "new_candidates", "n_predicted": "new_predicted"},
    )
    return running_totals.filter(col("order_id").isNotNull()).select(
        "order_id",
        "user_id",
        col("order_number").cast("int"),
        "n_candidates",
        "n_predicted",
        "n_true",
        "n_hits",
        f1(col("n_hits"), col("n_true"), col("n_predicted")).alias("f1"),
    )
