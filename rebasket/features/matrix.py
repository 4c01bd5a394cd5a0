"""Candidate generation, labelling and feature matrix assembly.

A candidate pairs a target order with a product that its user has previously bought.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, coalesce, col, lit, when

from rebasket.features.catalog import NAME_FLAGS
from rebasket.features.history import order_baskets, target_orders
from rebasket.features.pair import PAIR_FEATURES, describe_pairs, pair_totals
from rebasket.features.product import describe_products, product_totals
from rebasket.features.user import (
    SEGMENTS,
    build_user_feature_table,
    order_counts,
    user_totals,
)
from rebasket.functions.orders import TRAIN, in_split, split_code
from rebasket.operators.joins import join_lookup, broadcast_if_small, salted_join
from rebasket.sources.scratch import materialize
from rebasket.sources.shop import Shop

# Feature matrix columns, grouped by source table and listed in model input order.
KEY_COLUMNS = ("order_id", "user_id", "product_id", "user_x_product")
USER_FEATURES = (
    "u_total_orders",
    "u_total_products",
    "u_total_distinct_products",
    "u_avg_basket_size",
    "u_avg_days_bn_orders",
    *SEGMENTS,
)
PRODUCT_FEATURES = (
    "p_total_orders",
    "p_reorders",
    "p_reorder_rate",
    *NAME_FLAGS,
    "p_department_id",
    "p_aisle_id",
)
ORDER_FEATURES = (
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
)
MODEL_INPUTS = (
    *KEY_COLUMNS,
    *USER_FEATURES,
    *PRODUCT_FEATURES,
    *PAIR_FEATURES,
    *ORDER_FEATURES,
)

# Five of the 32 inputs are identifiers; the other 27 are descriptive features.
ID_COLUMNS = (*KEY_COLUMNS, "up_last_order_id")
DESCRIPTIVE_FEATURES = tuple(name for name in MODEL_INPUTS if name not in ID_COLUMNS)

# Sentinel for models that do not support nulls. Valid feature values are never negative.
MISSING_VALUE = -1.0


class FeatureTables(NamedTuple):
    products: DataFrame
    users: DataFrame
    pairs: DataFrame


def candidates(
    targets: DataFrame,
    pairs: DataFrame,
    train_lines: DataFrame | None = None,
    users: DataFrame | None = None,
) -> DataFrame:
    """Join each target order to its user's rows in ``pairs``, adding the ``users`` columns and a ``label``.

    The label indicates whether ``train_lines`` contains the product for that order, regardless of ``reordered``.
    It is null for test orders or when ``train_lines`` is omitted. Baskets are attached to the orders before the
    join to ``pairs``, so labelling does not shuffle the much larger candidate set a second time.
    """
    enriched_targets, label = targets, lit(None)
    if train_lines is not None:
        enriched_targets = join_lookup(
            enriched_targets, order_baskets(train_lines), ["order_id"]
        )
        was_bought = coalesce(
            array_contains("product_ids", col("product_id")), lit(False)
        )
        label = when(in_split(TRAIN), was_bought)
    if users is not None:
        enriched_targets = join_lookup(enriched_targets, users, ["user_id"])
    joined = salted_join(
        enriched_targets, pairs, ["user_id"], spread_by="order_id", left_keys=targets
    )
    return joined.withColumn("label", label.cast("int")).drop("product_ids")


def assemble_matrix(
    targets: DataFrame, features: FeatureTables, train_lines: DataFrame | None = None
) -> DataFrame:
    """Return one row per candidate with the 32 model inputs, the encoded ``eval_set`` and the ``label``."""
    matrix = candidates(
        targets,
        features.pairs,
        train_lines,
        features.users.select("user_id", *USER_FEATURES),
    )
    # Prefer a broadcast: shuffling by product would move wide rows and spread each order's candidates across files.
    matrix = join_lookup(matrix, broadcast_if_small(features.products), ["product_id"])
    return matrix.select(
        *MODEL_INPUTS, split_code(col("eval_set")).alias("eval_set"), "label"
    )


def lean_pair_totals(shop: Shop) -> DataFrame:
    """Compute ``pair_totals`` for the prior lines, without the sort key columns.

    Once materialized, the result feeds both user and pair features, so lines are joined to orders only once.
    """
    return pair_totals(shop.prior_lines, shop.orders).drop("first_place", "last_place")


def build_transient_matrix(shop: Shop, *splits: str) -> DataFrame:
    """Build a single-use feature matrix for the given splits (train and test by default) without persisting it."""
    totals = materialize(lean_pair_totals(shop))
    features = FeatureTables(
        products=materialize(
            describe_products(product_totals(shop.prior_lines), shop.products)
        ),
        users=build_user_feature_table(
            user_totals(totals, shop.products), order_counts(shop.orders)
        ),
        pairs=describe_pairs(totals),
    )
    return assemble_matrix(
        target_orders(shop.orders, *splits), features, shop.train_lines
    )


def as_number(name: str) -> Column:
    """Cast a column to double, mapping true to 1, false to 0 and null to ``MISSING_VALUE``."""
    return coalesce(col(name).cast("double"), lit(MISSING_VALUE))


def numeric_feature_array(columns: tuple[str, ...]) -> Column:
    return array(*map(as_number, columns))
