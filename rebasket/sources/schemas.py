"""Explicit schemas for all inputs. Schemas are never inferred, and non-nullable fields are required."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

ORDERS = (
    StructType()
    .add("order_id", LongType(), nullable=False)
    .add("user_id", LongType(), nullable=False)
    .add("eval_set", StringType(), nullable=False)
    .add("order_number", IntegerType(), nullable=False)
    .add("order_dow", IntegerType())
    .add("order_hour_of_day", IntegerType())
    .add("days_since_prior_order", DoubleType())
)

LINES = (
    StructType()
    .add("order_id", LongType(), nullable=False)
    .add("product_id", LongType(), nullable=False)
    .add("add_to_cart_order", IntegerType())
    .add("reordered", IntegerType())
)

PRODUCTS = (
    StructType()
    .add("product_id", LongType(), nullable=False)
    .add("product_name", StringType())
    .add("aisle_id", LongType())
    .add("department_id", LongType())
)

AISLES = (
    StructType().add("aisle_id", LongType(), nullable=False).add("aisle", StringType())
)

DEPARTMENTS = (
    StructType()
    .add("department_id", LongType(), nullable=False)
    .add("department", StringType())
)

# Raw CSV deliveries, with one row per unparsed line.
DELIVERED_TEXT = (
    StructType()
    .add("line_id", LongType(), nullable=False)
    .add("file_name", StringType(), nullable=False)
    .add("exported_at", TimestampType(), nullable=False)
    .add("line_no", IntegerType(), nullable=False)
    .add("raw_line", StringType(), nullable=False)
)

BASKET_FILE = (
    StructType()
    .add("order_id", LongType(), nullable=False)
    .add("products", StringType())
)

SUBMITTED_BASKETS = StructType(list(BASKET_FILE)).add(
    "submission", StringType(), nullable=False
)

TYPED_TABLES = {
    "shop_orders": ORDERS,
    "prior_lines": LINES,
    "train_lines": LINES,
    "products": PRODUCTS,
    "aisles": AISLES,
    "departments": DEPARTMENTS,
}

INPUT_SCHEMAS = TYPED_TABLES | {
    "orders_csv": DELIVERED_TEXT,
    "lines_csv": DELIVERED_TEXT,
    "catalog_csv": DELIVERED_TEXT,
    "submitted_baskets": SUBMITTED_BASKETS,
}
