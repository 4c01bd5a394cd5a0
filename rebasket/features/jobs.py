"""Feature jobs. Each reads its input tables from ``data_dir`` and writes any output tables to ``out_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from rebasket.features import (
    catalog,
    history,
    matrix,
    pair,
    product,
    recency,
    refresh,
    sequence,
    user,
)
from rebasket.features.rewind import rewind_one_order
from rebasket.ingest.current import delivered_history
from rebasket.operators.joins import join_lookup
from rebasket.plans.feature_build import FeatureBuild
from rebasket.sources.shop import open_shop
from rebasket.sources.workspace import Workspace


def product_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the product feature table: purchases, reorder rate, name flags, department and aisle.

    All prior lines are counted, including duplicates and lines without a matching order. Products missing from
    the catalog keep their counts and get null attributes. Products that were never purchased are omitted.
    """
    shop = open_shop(spark, data_dir)
    features = product.describe_products(
        product.product_totals(shop.prior_lines), shop.products
    )
    return (
        Workspace(spark, out_dir)
        .table("product_features")
        .replace(features, shop.stamp)
    )


def user_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the user feature table: order and line counts, products bought, mean basket size and order gap, segments.

    Every user with an order has a row. Users without lines get zeros, an empty list and false flags.
    """
    shop = open_shop(spark, data_dir)
    features = user.user_feature_table(shop.orders, shop.prior_lines, shop.products)
    return (
        Workspace(spark, out_dir).table("user_features").replace(features, shop.stamp)
    )


def pair_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the user-product feature table: purchases, reorders, cart positions, first and last order."""
    shop = open_shop(spark, data_dir)
    features = pair.describe_pairs(pair.pair_totals(shop.prior_lines, shop.orders))
    return (
        Workspace(spark, out_dir).table("pair_features").replace(features, shop.stamp)
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the three feature tables, then the labelled train matrix and the test matrix built from them.

    Returns the union of both matrices: one row per target order and product its user previously bought, with the
    32 model inputs, ``eval_set`` (1 for train, 2 for test) and ``label`` (null for test).
    """
    return FeatureBuild(
        open_shop(spark, data_dir), Workspace(spark, out_dir)
    ).whole_matrix


def earlier_order_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write extra training rows that target each user's last prior basket, using features from earlier orders.

    This also produces labelled rows for test users. The schema matches the train matrix.
    """
    training_matrix = matrix.build_transient_matrix(
        rewind_one_order(open_shop(spark, data_dir))
    )
    return (
        Workspace(spark, out_dir).table("earlier_order_matrix").replace(training_matrix)
    )


def model_input_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each candidate's 27 descriptive features into an array, filling missing values with -1."""
    vector = matrix.numeric_feature_array(matrix.DESCRIPTIVE_FEATURES).alias("features")
    candidates = matrix.build_transient_matrix(open_shop(spark, data_dir))
    return candidates.select("order_id", "product_id", "eval_set", "label", vector)


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products, including unsold ones, with aisle and department names and keyword flags."""
    shop = open_shop(spark, data_dir)
    return catalog.with_name_flags(
        catalog.with_aisle_and_department_names(
            shop.products, shop.aisles, shop.departments
        )
    )


def order_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the denormalized history: one row per prior line, with its order, product, aisle and department."""
    wide_history = history.build_wide_history(open_shop(spark, data_dir))
    return Workspace(spark, out_dir).table("order_history").replace(wide_history)


def pair_totals_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add user-product totals to each history line and flag the first line of each pair."""
    shop = open_shop(spark, data_dir)
    return pair.with_pair_totals(history.user_history(shop.prior_lines, shop.orders))


def department_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the buyers in each department, generalizing the pet and baby segments to all departments."""
    shop = open_shop(spark, data_dir)
    buyers = user.buyers_by_department(
        history.history_partitioned_by_user(shop.prior_lines, shop.orders),
        shop.products,
    )
    with_department = join_lookup(buyers, shop.departments, ["department_id"])
    return with_department.select(
        "department_id", "user_id", "department", "n_lines", "n_orders"
    )


def product_cart_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's mean cart position and mean line count per basket containing it."""
    return product.compute_cart_features(open_shop(spark, data_dir).prior_lines)


def user_gap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's min, max, mean and median days between orders, counting each non-empty order once."""
    shop = open_shop(spark, data_dir)
    return user.compute_order_gap_stats(shop.orders, shop.prior_lines)


def user_aisle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase and reorder stats per user and aisle: lines, orders, products and share of the user's lines."""
    shop = open_shop(spark, data_dir)
    return user.compute_user_aisle_stats(
        history.history_partitioned_by_user(shop.prior_lines, shop.orders),
        shop.products,
    )


def pair_recency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders and days since each candidate's last purchase, using only history before its target order."""
    shop = open_shop(spark, data_dir)
    return recency.candidate_recency(shop.orders, shop.prior_lines)


def pair_streak_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaks of consecutive baskets containing a product: streak count, longest and current streak."""
    shop = open_shop(spark, data_dir)
    return sequence.purchase_streaks(
        sequence.basket_timeline(shop.orders, shop.prior_lines)
    )


def product_repurchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's repeat buyer count and repurchase interval in days."""
    shop = open_shop(spark, data_dir)
    return sequence.repurchase_intervals(
        sequence.basket_timeline(shop.orders, shop.prior_lines)
    )


def order_repeat_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each past basket's first-time purchases and its overlap with the user's previous basket."""
    shop = open_shop(spark, data_dir)
    return sequence.basket_repeats(
        sequence.basket_timeline(shop.orders, shop.prior_lines)
    )


def pair_features_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally merge the train lines into the stored pair features, treating those orders as history.

    Prior lines are read only to initialize the table. Batches are identified by a content fingerprint, so the
    merge is idempotent. ``change_kind`` records how this batch changed each pair.
    """
    shop = open_shop(spark, data_dir)
    table = refresh.open_pair_table(
        Workspace(spark, out_dir), "rolling_pair_features", shop
    )
    if not table.latest():
        refresh.initialize_pair_table(table, shop.prior_lines, shop.orders)
    batch_id = refresh.compute_batch_fingerprint(shop.train_lines)
    refresh.merge_lines_into_pairs(table, shop.train_lines, shop.orders, batch_id)
    change_kind = when(col("changed_by") == batch_id, col("change_kind")).otherwise(
        "unchanged"
    )
    return table.read().select(
        *pair.PAIR_KEY_COLUMNS, *pair.PAIR_FEATURES, change_kind.alias("change_kind")
    )


def user_features_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored user features with incoming orders, corrections and late-arriving lines.

    Only affected users are recomputed and written. If a correction reassigns an order to another user, its lines
    move with it, and users left without orders are deleted. ``is_new`` flags first-time users.
    Accepted and rejected lines are persisted in ``user_deliveries``, so later runs only need the new files.
    """
    shop = open_shop(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    table = workspace.table("current_user_features", ["user_id"])
    if not table.latest():
        table.replace(
            user.user_feature_table(shop.orders, shop.prior_lines, shop.products)
        )
    with delivered_history(shop, workspace.within("user_deliveries")) as (
        orders,
        lines,
        affected_users,
    ):
        refresh.refresh_users(table, affected_users, orders, lines, shop.products)

    existing_users = (
        shop.orders.select("user_id").distinct().withColumn("is_new", lit(False))
    )
    return join_lookup(table.read(), existing_users, ["user_id"]).fillna(
        {"is_new": True}
    )
