"""Ingestion jobs. Every line after the header is either loaded or quarantined with a rejection reason."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rebasket.features.catalog import with_aisle_and_department_names
from rebasket.functions.orders import PRIOR, TRAIN, split_code
from rebasket.ingest.deliveries import (
    CATALOG_FEED,
    CATALOG_FOLDERS,
    LINES_FEED,
    ORDERS_FEED,
    validate_and_quarantine,
)
from rebasket.ingest.merge import upsert_delivery, with_change_kind
from rebasket.session import run_concurrently
from rebasket.sources.schemas import LINES, ORDERS
from rebasket.sources.shop import open_shop
from rebasket.sources.workspace import Workspace


def _write_delivered_table(
    valid_rows: DataFrame, folder: str, columns: list[str], workspace: Workspace
) -> DataFrame:
    folder_rows = valid_rows.filter(col("folder") == folder).select(
        "line_id", "folder", *columns
    )
    return workspace.table(f"delivered_{folder}").replace(folder_rows)


def ingest_orders_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load delivered order files into a typed table partitioned by split (0 prior, 1 train, 2 test)."""
    workspace = Workspace(spark, out_dir)
    valid_rows = validate_and_quarantine(
        open_shop(spark, data_dir), ORDERS_FEED, workspace
    )
    orders = valid_rows.select("line_id", *ORDERS.names).withColumn(
        "eval_set", split_code(col("eval_set"))
    )
    return workspace.table("delivered_orders").replace(orders, divided_by=["eval_set"])


def ingest_lines_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load delivered order line files into separate typed tables for the prior and train splits."""
    workspace = Workspace(spark, out_dir)
    valid_rows = validate_and_quarantine(
        open_shop(spark, data_dir), LINES_FEED, workspace
    )
    prior, train = (
        _write_delivered_table(valid_rows, folder, LINES.names, workspace)
        for folder in (PRIOR, TRAIN)
    )
    return prior.unionByName(train)


def ingest_catalog_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load delivered product, aisle and department files into three typed tables, preserving names verbatim.

    Returns their union, with each table's ID and name columns renamed to ``entry_id`` and ``entry_name``.
    """
    workspace = Workspace(spark, out_dir)
    valid_rows = validate_and_quarantine(
        open_shop(spark, data_dir), CATALOG_FEED, workspace
    )
    entries = (
        _write_delivered_table(
            valid_rows, folder, schema.names, workspace
        ).withColumnsRenamed(
            {schema.names[0]: "entry_id", schema.names[1]: "entry_name"}
        )
        for folder, schema in CATALOG_FOLDERS.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), entries)


def orders_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new, late-arriving and corrected orders into the stored table, keeping the latest export of each.

    ``change_kind`` compares each resulting row with the shop's original orders.
    """
    shop = open_shop(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    table = workspace.table("current_orders", ["order_id"])
    merged = upsert_delivery(
        table, shop.orders, validate_and_quarantine(shop, ORDERS_FEED, workspace)
    )
    return with_change_kind(merged, shop.orders, table.key)


def catalog_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert catalog deliveries into the stored product, aisle and department tables.

    Returns every product with its current aisle and department names and its ``change_kind`` versus the original.
    """
    shop = open_shop(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    valid_rows = validate_and_quarantine(shop, CATALOG_FEED, workspace)

    def merge_folder(folder: str) -> DataFrame:
        table = workspace.table(
            f"current_{folder}", key=CATALOG_FOLDERS[folder].names[:1]
        )
        return upsert_delivery(
            table, shop.table(folder), valid_rows.filter(col("folder") == folder)
        )

    merge_tasks = [
        partial(merge_folder, folder)
        for folder in ("products", "aisles", "departments")
    ]
    products, aisles, departments = run_concurrently(spark, merge_tasks)
    return with_change_kind(
        with_aisle_and_department_names(products, aisles, departments),
        shop.products,
        ["product_id"],
    )
