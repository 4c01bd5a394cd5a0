"""Product features aggregated across all users."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_distinct

from rebasket.features.catalog import NAME_FLAGS, with_name_flags
from rebasket.functions.orders import count_reorders
from rebasket.operators.joins import join_lookup


def product_totals(lines: DataFrame) -> DataFrame:
    """Compute line count, reorder count and reorder rate per purchased product. Supports streaming input."""
    totals = lines.groupBy("product_id").agg(
        count("*").alias("p_total_orders"), count_reorders().alias("p_reorders")
    )
    return totals.withColumn(
        "p_reorder_rate", col("p_reorders") / col("p_total_orders")
    )


def describe_products(
    totals: DataFrame, products: DataFrame, flags: Mapping[str, str] = NAME_FLAGS
) -> DataFrame:
    """Build the product feature table by adding name flags, department and aisle to ``product_totals``.

    The catalog is joined after aggregation, at one row per product, so popular products cannot skew the join.
    """
    attributes = with_name_flags(products, flags).select(
        "product_id",
        *flags,
        col("department_id").alias("p_department_id"),
        col("aisle_id").alias("p_aisle_id"),
    )
    return join_lookup(totals, attributes, ["product_id"])


def compute_cart_features(lines: DataFrame) -> DataFrame:
    """Compute each product's mean cart position, basket count and mean line count per basket containing it."""
    return lines.groupBy("product_id").agg(
        avg("add_to_cart_order").alias("p_avg_position_in_basket"),
        count_distinct("order_id").alias("p_baskets"),
        (count("*") / count_distinct("order_id")).alias("p_avg_count_in_basket"),
    )
