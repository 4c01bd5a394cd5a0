"""Reporting jobs over prior order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc

from rebasket.features.catalog import with_product_columns
from rebasket.features.history import distinct_purchases, user_history
from rebasket.features.pair import PAIR_KEY_COLUMNS
from rebasket.features.product import product_totals
from rebasket.features.sequence import basket_timeline, purchase_rhythm
from rebasket.operators.joins import join_lookup
from rebasket.operators.ranking import top_per_group
from rebasket.reports import buyer_sketches, sales
from rebasket.sources.shop import open_shop
from rebasket.sources.workspace import Workspace

BUY_AGAIN_LENGTH = 10
TOP_PER_AISLE = 5

# A reorder rate from fewer lines than this is too noisy to rank by.
MIN_LINES_TO_RANK = 20

MIN_BASKETS_FOR_REGULAR = 3
LAPSED_AFTER_INTERVALS = 2


def department_aisle_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, exact buyer counts and reorder rate by aisle, by department and overall."""
    return sales.shelf_rollup(open_shop(spark, data_dir))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order and user counts, basket size and reorder rate by weekday and hour."""
    shop = open_shop(spark, data_dir)
    return sales.demand_by_hour(shop.orders, shop.prior_lines)


def name_token_reorder_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, buyers and reorder rate per product name token, to identify candidate keyword flags."""
    return sales.sales_by_token(open_shop(spark, data_dir))


def top_reordered_per_aisle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by reorder rate in each aisle, among those with at least 20 order lines."""
    shop = open_shop(spark, data_dir)
    eligible_products = product_totals(shop.prior_lines).filter(
        col("p_total_orders") >= MIN_LINES_TO_RANK
    )
    enriched = eligible_products.join(
        shop.products.dropna(subset="aisle_id"), "product_id"
    )
    sort_order = [desc("p_reorder_rate"), desc("p_total_orders"), asc("product_id")]
    top_products = join_lookup(
        top_per_group(enriched, ["aisle_id"], sort_order, TOP_PER_AISLE),
        shop.aisles,
        ["aisle_id"],
    )
    return top_products.select(
        "aisle_id",
        "place",
        "aisle",
        "product_id",
        "product_name",
        "p_total_orders",
        "p_reorder_rate",
    )


def buy_again_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten products, ranked by order count and then by recency."""
    shop = open_shop(spark, data_dir)
    pairs = (
        distinct_purchases(shop.prior_lines, shop.orders)
        .groupBy(*PAIR_KEY_COLUMNS)
        .agg(
            count("*").alias("n_orders"),
            F.max("order_number").alias("last_order_number"),
        )
    )
    sort_order = [desc("n_orders"), desc("last_order_number"), asc("product_id")]
    top_products = top_per_group(pairs, ["user_id"], sort_order, BUY_AGAIN_LENGTH)
    return with_product_columns(top_products, shop.products, "product_name").select(
        "user_id",
        "place",
        "product_id",
        "product_name",
        "n_orders",
        "last_order_number",
    )


def lapsed_regulars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products a user bought regularly but has not reordered for more than twice the usual interval.

    Elapsed time is measured up to the user's last basket, so these users kept ordering but dropped the product.
    """
    shop = open_shop(spark, data_dir)
    cadence = purchase_rhythm(basket_timeline(shop.orders, shop.prior_lines))
    is_regular = (col("n_baskets") >= MIN_BASKETS_FOR_REGULAR) & (col("usual_days") > 0)
    # The 1e-6 day tolerance stops floating-point summation error from pushing an exact tie over the threshold.
    return cadence.filter(
        is_regular
        & (col("days_without") > LAPSED_AFTER_INTERVALS * col("usual_days") + 1e-6)
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a buyer sketch per product and estimate distinct buyers by product, aisle, department and overall."""
    shop = open_shop(spark, data_dir)
    sketches = buyer_sketches.product_sketches(
        user_history(shop.prior_lines, shop.orders)
    )
    stored_sketches = (
        Workspace(spark, out_dir).table("buyer_sketches").replace(sketches)
    )
    return buyer_sketches.estimate_buyers(stored_sketches, shop.products)
