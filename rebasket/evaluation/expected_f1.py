"""Choose each basket's size by maximizing expected F1 instead of applying a global threshold."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    struct,
)

from rebasket.functions.baskets import format_basket
from rebasket.functions.counts import zero_if_null
from rebasket.operators.joins import join_lookup

_INTEGRATION_STEP = 0.5
_PRODUCTS_PER_BATCH = 4096


def expected_f1_curve(probabilities: np.ndarray) -> np.ndarray:
    """Compute the expected F1 of predicting the first k = 0, 1, ..., n products, assuming independent purchases.

    The last axis indexes products, and any leading axes index orders. With S products bought, the F1 denominator is
    ``k + S``. Writing ``1 / (k + S)`` as the integral of ``exp(-r * (k + S))`` over r lets the expectation factor
    by product. The trapezoid rule in ``log r`` then gives all sizes at once, to within 1e-6, in time linear in n.
    """
    p = probabilities[..., None]
    n_products = probabilities.shape[-1]
    rates = np.exp(
        np.arange(np.log(1e-8 / (n_products + 1)), np.log(20), _INTEGRATION_STEP)
    )
    purchase_terms = p * np.exp(-rates)
    factors = 1 - p + purchase_terms
    size_weights = (
        2
        * _INTEGRATION_STEP
        * rates
        * np.exp(-np.arange(1, n_products + 1)[:, None] * rates)
    )
    integrand = (
        np.cumsum(purchase_terms / factors, axis=-2)
        * factors.prod(axis=-2, keepdims=True)
        * size_weights
    )
    return np.concatenate(
        [np.prod(1 - p, axis=-2), integrand.sum(axis=-1)], axis=-1
    ).clip(0, 1)


def _find_optimal_basket_sizes(ranked_probabilities: pa.Array) -> pa.Array:
    """Return each order's optimal size and expected F1, batching by candidate count in chunks that fit the CPU cache."""
    values = ranked_probabilities.flatten().to_numpy()
    lengths = ranked_probabilities.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    sizes = np.empty(len(lengths), np.int64)
    max_f1 = np.empty(len(lengths))
    for length in np.unique(lengths):
        order_idx = np.flatnonzero(lengths == length)
        for batch in np.array_split(
            order_idx,
            min(len(order_idx) * length // _PRODUCTS_PER_BATCH + 1, len(order_idx)),
        ):
            curves = expected_f1_curve(values[offsets[batch, None] + np.arange(length)])
            sizes[batch], max_f1[batch] = curves.argmax(axis=1), curves.max(axis=1)
    return pa.StructArray.from_arrays([sizes, max_f1], ["size", "expected_f1"])


def predict_max_f1_baskets(targets: DataFrame, scored: DataFrame) -> DataFrame:
    """Select each target order's top k products, choosing k to maximize expected F1. ``pred`` must be a probability.

    An order has at most one candidate per product, so the collected list is bounded by the catalog size.
    """
    ranking_struct = struct((-col("pred")).alias("rank"), "product_id", "pred")
    optimal_size_udf = arrow_udf(
        _find_optimal_basket_sizes, "size bigint, expected_f1 double"
    )
    baskets = (
        scored.groupBy("order_id")
        .agg(sort_array(collect_list(ranking_struct)).alias("ranked"))
        .withColumn("best", optimal_size_udf("ranked.pred"))
        .select(
            "order_id",
            size("ranked").cast("bigint").alias("n_candidates"),
            "best.*",
            F.slice("ranked.product_id", 1, col("best.size").cast("int")).alias(
                "product_ids"
            ),
        )
    )
    return join_lookup(targets.select("order_id"), baskets, ["order_id"]).select(
        "order_id",
        zero_if_null("n_candidates").alias("n_candidates"),
        zero_if_null("size").alias("n_chosen"),
        coalesce("expected_f1", lit(1.0)).alias("expected_f1"),
        format_basket(col("product_ids")).alias("products"),
    )
