"""Build purchase history by joining order lines to orders."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least

from rebasket.features.catalog import with_aisle_and_department_names
from rebasket.functions.baskets import collect_product_ids
from rebasket.functions.counts import zero_if_null, total
from rebasket.functions.orders import TEST, TRAIN, in_split, order_sort_key, split_code
from rebasket.operators.joins import join_lookup
from rebasket.sources.shop import Shop

# Session config key and default for the target number of order lines per task.
LINES_PER_TASK_CONF = "spark.rebasket.linesPerTask"
DEFAULT_LINES_PER_TASK = 500_000


def _get_lines_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(LINES_PER_TASK_CONF, str(DEFAULT_LINES_PER_TASK)))


def estimate_task_count(spark: SparkSession, n_lines: int) -> int:
    """Estimate the number of tasks needed to process ``n_lines`` order lines.

    Spark would size tasks by shuffle bytes, which are only about 1/50 of the lines' in-memory size.
    """
    return max(
        math.ceil(n_lines / _get_lines_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )


def target_orders(orders: DataFrame, *splits: str) -> DataFrame:
    """Return the orders to predict baskets for in the given splits (train and test by default)."""
    return orders.filter(in_split(*(splits or (TRAIN, TEST))))


def filter_orders_to_target_users(orders: DataFrame, targets: DataFrame) -> DataFrame:
    """Return all orders of users with a target order. Joining lines to these drops other users before aggregation."""
    return orders.join(targets.select("user_id"), "user_id", "semi")


def user_history(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Join order lines to their orders. Lines without a matching order have no user and are dropped."""
    return lines.join(orders, "order_id")


def history_partitioned_by_user(
    lines: DataFrame, orders: DataFrame, fewest_tasks: int = 0
) -> DataFrame:
    """Repartition ``user_history`` by user, so aggregations whose keys include ``user_id`` need no further shuffle.

    The join spreads each user's orders across partitions, so partial aggregation would produce nearly as many rows
    as the input, and wider ones. This function eagerly checks for skew: if any user exceeds the per-task line
    limit, it skips the repartition and relies on partial aggregation to reduce those lines before the shuffle.
    """
    lines_per_order = user_history(
        lines.groupBy("order_id").count(), orders.select("order_id", "user_id")
    )
    lines_per_user = lines_per_order.groupBy("user_id").agg(F.sum("count").alias("n"))
    n_lines, max_user_lines = lines_per_user.agg(
        total("n"), zero_if_null(F.max("n"))
    ).first()
    spark = lines.sparkSession
    history = user_history(lines, orders)
    n_partitions = max(estimate_task_count(spark, n_lines), fewest_tasks)
    return (
        history
        if max_user_lines > _get_lines_per_task(spark)
        else history.repartition(n_partitions, "user_id")
    )


def order_baskets(lines: DataFrame) -> DataFrame:
    """Collect the distinct ``product_ids`` of each order that has lines."""
    return lines.groupBy("order_id").agg(collect_product_ids().alias("product_ids"))


def distinct_purchases(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return ``user_history`` deduplicated by order and product. The deduplication and join share one shuffle."""
    baskets = user_history(order_baskets(lines), orders)
    return baskets.withColumn("product_id", explode("product_ids")).drop("product_ids")


def build_wide_history(shop: Shop) -> DataFrame:
    """Left join every prior line to its order, product, aisle and department. Unmatched lookups yield nulls."""
    orders = shop.orders.withColumn("eval_set", split_code(col("eval_set")))
    lines = join_lookup(
        join_lookup(shop.prior_lines, orders, ["order_id"]),
        shop.products,
        ["product_id"],
    )
    return with_aisle_and_department_names(lines, shop.aisles, shop.departments)


def packed_order_sort_key(orders: DataFrame) -> Column:
    """Pack ``order_sort_key`` into a 64-bit integer, falling back to the struct if the values do not fit.

    Eagerly scans ``orders`` to check the bounds. With a numeric key, ``min_by`` and ``max_by`` run as a hash
    aggregate, whereas a struct key forces Spark to sort all the lines.
    """
    order_number = col("order_number").cast("bigint")
    order_id = col("order_id")
    bounds = orders.agg(
        F.min(least(order_number, order_id)), F.max(order_number), F.max(order_id)
    )
    min_value, max_order_number, max_order_id = bounds.first()
    if min_value is None or min_value < 0:
        return order_sort_key()
    stride = 2**62 // (max_order_number + 1)
    return (
        order_number * stride + order_id if max_order_id < stride else order_sort_key()
    )
