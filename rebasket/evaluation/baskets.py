"""Build predicted and ground-truth baskets for every target order, including orders without candidates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from rebasket.features.history import (
    distinct_purchases,
    order_baskets,
    filter_orders_to_target_users,
    target_orders,
    user_history,
)
from rebasket.features.pair import PAIR_KEY_COLUMNS
from rebasket.functions.baskets import (
    format_basket,
    empty_product_array,
    collect_product_ids,
)
from rebasket.functions.counts import zero_if_null
from rebasket.functions.orders import TRAIN
from rebasket.functions.scores import BASKET_THRESHOLD, passes, set_f1
from rebasket.operators.joins import join_lookup
from rebasket.sources.scratch import materialize
from rebasket.sources.shop import Shop


def train_purchases(shop: Shop) -> DataFrame:
    """Return one row per train order and purchased product, with the order's ``user_id``."""
    return distinct_purchases(
        shop.train_lines,
        target_orders(shop.orders, TRAIN).select("order_id", "user_id"),
    )


def true_reorders(shop: Shop, pairs: DataFrame | None = None) -> DataFrame:
    """Return the train purchases that are reorders. First-time purchases cannot be predicted.

    Pass the shop's precomputed pair features as ``pairs`` to avoid joining prior lines to orders again.
    """
    purchases = materialize(train_purchases(shop))
    if pairs is None:
        history = user_history(
            shop.prior_lines,
            filter_orders_to_target_users(
                shop.orders, target_orders(shop.orders, TRAIN)
            ),
        )
        pairs = history.select(*PAIR_KEY_COLUMNS).distinct()
    reordered_pairs = materialize(
        pairs.select(*PAIR_KEY_COLUMNS).join(
            purchases.select(*PAIR_KEY_COLUMNS).distinct(), PAIR_KEY_COLUMNS, "semi"
        )
    )
    return purchases.join(reordered_pairs, PAIR_KEY_COLUMNS, "semi").select(
        "order_id", "product_id"
    )


def with_basket_text(targets: DataFrame, order_products: DataFrame) -> DataFrame:
    """Add a ``products`` column with each target order's ``order_products`` rows formatted as a basket string."""
    baskets = join_lookup(targets, order_baskets(order_products), ["order_id"])
    return baskets.withColumn("products", format_basket(col("product_ids"))).drop(
        "product_ids"
    )


def predict_baskets(
    targets: DataFrame, scored: DataFrame, threshold: float = BASKET_THRESHOLD
) -> DataFrame:
    """Return each target order's ``products`` scored above the threshold, with the closest score on each side of it."""
    pred = col("pred")
    is_predicted = passes(pred, threshold)
    per_order = scored.groupBy("order_id").agg(
        collect_product_ids(where=is_predicted).alias("product_ids"),
        count("*").alias("n_candidates"),
        F.min(when(is_predicted, pred)).alias("lowest_kept"),
        F.max(when(~is_predicted, pred)).alias("highest_dropped"),
        F.max(pred).alias("top_pred"),
    )
    return join_lookup(targets.select("order_id"), per_order, ["order_id"]).select(
        "order_id",
        format_basket(col("product_ids")).alias("products"),
        zero_if_null("n_candidates").alias("n_candidates"),
        "lowest_kept",
        "highest_dropped",
        "top_pred",
    )


def compare_baskets(
    targets: DataFrame, scored: DataFrame, threshold: float = BASKET_THRESHOLD
) -> DataFrame:
    """Add ``true_products``, ``predicted_products`` and their ``f1`` score to each target order."""
    per_order = scored.groupBy("order_id").agg(
        collect_product_ids(where=col("label") == 1).alias("true_ids"),
        collect_product_ids(where=passes(col("pred"), threshold)).alias(
            "predicted_ids"
        ),
    )
    true_ids, predicted_ids = (
        coalesce(name, empty_product_array()) for name in ("true_ids", "predicted_ids")
    )
    return join_lookup(targets, per_order, ["order_id"]).select(
        *targets.columns,
        format_basket(true_ids).alias("true_products"),
        format_basket(predicted_ids).alias("predicted_products"),
        set_f1(true_ids, predicted_ids).alias("f1"),
    )
