"""Sales and exact buyer counts by department and aisle, by weekday and hour, and by keyword."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    struct,
)

from rebasket.features.catalog import (
    with_product_columns,
    with_aisle_and_department_names,
)
from rebasket.features.history import history_partitioned_by_user, user_history
from rebasket.features.pair import PAIR_KEY_COLUMNS
from rebasket.features.product import product_totals
from rebasket.functions.counts import total
from rebasket.functions.orders import count_reorders
from rebasket.functions.text import tokens
from rebasket.operators.joins import join_lookup
from rebasket.sources.scratch import materialize, create_small_table
from rebasket.sources.shop import Shop

_SHELF = ["department_id", "aisle_id"]
_SHELF_GRAIN = ["grain", *_SHELF]


def _collect_distinct_shelves(df: DataFrame, group_key: str) -> DataFrame:
    """Collect each group's distinct (department, aisle) pairs into ``shelves``. The catalog bounds the array size."""
    return materialize(
        df.groupBy(group_key).agg(collect_set(struct(*_SHELF)).alias("shelves"))
    )


def _explode_rollup_grains(df: DataFrame) -> DataFrame:
    """Explode each row into one row per aisle in ``shelves``, one per department and one for the grand total."""
    grain_columns = {
        "aisle": inline("shelves"),
        "department": explode(array_distinct("shelves.department_id")).alias(
            "department_id"
        ),
        "total": lit(None).alias("department_id"),
    }
    grain_dfs = (
        df.select("*", lit(grain).alias("grain"), column)
        for grain, column in grain_columns.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), grain_dfs)


def shelf_rollup(shop: Shop) -> DataFrame:
    """Roll up line counts, distinct orders, products and users, and reorder rate by aisle, department and overall.

    A null aisle or department forms its own group, which ``grain`` distinguishes from a subtotal. A native rollup
    with three distinct counts would expand each line twelve times, so orders and users are pre-aggregated.
    """
    order_shelves = _collect_distinct_shelves(
        with_product_columns(shop.prior_lines, shop.products, *_SHELF), "order_id"
    )
    user_shelves = _collect_distinct_shelves(
        user_history(order_shelves, shop.orders).select("user_id", inline("shelves")),
        "user_id",
    )
    product_sales = with_product_columns(
        product_totals(shop.prior_lines), shop.products, *_SHELF
    )

    partial_aggs = _explode_rollup_grains(
        product_sales.withColumn("shelves", array(struct(*_SHELF))).drop(*_SHELF)
    )
    for partial_agg in (
        _explode_rollup_grains(order_shelves)
        .groupBy(*_SHELF_GRAIN)
        .agg(count("*").alias("n_orders")),
        _explode_rollup_grains(user_shelves)
        .groupBy(*_SHELF_GRAIN)
        .agg(count("*").alias("n_users")),
        create_small_table(product_sales.sparkSession, [["total"]], "grain string"),
    ):
        partial_aggs = partial_aggs.unionByName(partial_agg, allowMissingColumns=True)
    measures = {
        "n_lines": total("p_total_orders"),
        "n_orders": total("n_orders"),
        "n_products": count("product_id"),
        "n_users": total("n_users"),
        "reorder_rate": F.sum("p_reorders") / F.sum("p_total_orders"),
    }
    rollup = partial_aggs.groupBy(*_SHELF_GRAIN).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    enriched = with_aisle_and_department_names(rollup, shop.aisles, shop.departments)
    return enriched.select(*_SHELF_GRAIN, "department", "aisle", *measures)


def demand_by_hour(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate non-empty orders by weekday and hour: order, user and line counts, basket size and reorder rate."""
    per_order = lines.groupBy("order_id").agg(
        count("*").alias("size"), count_reorders().alias("n_reorders")
    )
    per_hour = materialize(
        user_history(per_order, orders)
        .groupBy("order_dow", "order_hour_of_day")
        .agg(
            count("*").alias("n_orders"),
            count_distinct("user_id").alias("n_users"),
            F.sum("size").alias("n_lines"),
            avg("size").alias("mean_basket_size"),
            (F.sum("n_reorders") / F.sum("size")).alias("reorder_rate"),
        )
    )
    return per_hour.withColumn(
        "order_share", col("n_orders") / per_hour.agg(F.sum("n_orders")).scalar()
    )


def sales_by_token(shop: Shop) -> DataFrame:
    """Compute product and line counts, reorder rate and distinct buyers for each product name token."""
    token = explode(array_distinct(tokens(col("product_name")))).alias("token")
    product_tokens = materialize(shop.products.select("product_id", token))
    sales = (
        join_lookup(product_tokens, product_totals(shop.prior_lines), ["product_id"])
        .groupBy("token")
        .agg(
            count("*").alias("n_products"),
            total("p_total_orders").alias("n_lines"),
            (F.sum("p_reorders") / F.sum("p_total_orders")).alias("reorder_rate"),
        )
    )
    # Partition by user before the join to avoid shuffling the much larger set of user-token rows.
    pairs = (
        history_partitioned_by_user(shop.prior_lines, shop.orders)
        .select(*PAIR_KEY_COLUMNS)
        .distinct()
    )
    buyers = (
        pairs.join(product_tokens, "product_id")
        .groupBy("token")
        .agg(count_distinct("user_id").alias("n_users"))
    )
    return join_lookup(sales, buyers, ["token"]).fillna({"n_users": 0})
