"""Roll the shop back by one order per user to derive training labels from each user's own history."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rebasket.functions.orders import PRIOR, TRAIN, in_split, order_sort_key
from rebasket.operators.joins import join_aggregate, broadcast_if_small
from rebasket.sources.scratch import materialize
from rebasket.sources.shop import Shop


def rewind_one_order(shop: Shop) -> Shop:
    """Move each user's last non-empty prior order to the train split and drop all later orders.

    The result is valid input for any job, and can be rewound again to go back one more order.
    """
    non_empty_order_ids = materialize(shop.prior_lines.select("order_id").distinct())
    non_empty_orders = shop.orders.filter(in_split(PRIOR)).join(
        non_empty_order_ids, "order_id", "semi"
    )
    latest_orders = non_empty_orders.groupBy("user_id").agg(
        F.max(order_sort_key()).alias("last_place")
    )
    orders = materialize(
        join_aggregate(shop.orders, latest_orders, ["user_id"])
        .filter(order_sort_key() <= col("last_place"))
        .withColumn(
            "eval_set",
            when(order_sort_key() == col("last_place"), TRAIN).otherwise(PRIOR),
        )
        .drop("last_place")
    )
    # Both ID sets have about one order per user. If they can be broadcast, the lines are filtered without a shuffle.
    excluded_order_ids = broadcast_if_small(
        materialize(
            non_empty_order_ids.join(orders.filter(in_split(PRIOR)), "order_id", "anti")
        )
    )
    train_order_ids = broadcast_if_small(
        orders.filter(in_split(TRAIN)).select("order_id")
    )
    rewound_tables = {
        "shop_orders": orders,
        "prior_lines": shop.prior_lines.dropna(subset="order_id").join(
            excluded_order_ids, "order_id", "anti"
        ),
        "train_lines": materialize(
            shop.prior_lines.join(train_order_ids, "order_id", "semi")
        ),
    }
    return Shop(
        lambda name: (
            rewound_tables[name] if name in rewound_tables else shop.table(name)
        ),
        lambda: f"{shop.stamp}.back",
    )
