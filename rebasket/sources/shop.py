"""The shop's input tables."""

import uuid
from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from rebasket.session import apply_defaults
from rebasket.sources import folders
from rebasket.sources.schemas import INPUT_SCHEMAS, TYPED_TABLES


class Shop:
    """Lazily loaded input tables, accessed by name.

    ``load_table`` returns the DataFrame for a table name, so ``Shop(spark.table)`` reads from a catalog.
    """

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        compute_fingerprint: Callable[[], str] | None = None,
    ):
        self.table = cache(load_table)
        self._take_stamp = compute_fingerprint

    @cached_property
    def stamp(self) -> str:
        """Fingerprint of the typed tables. Stages stored under the same fingerprint are not rebuilt."""
        return self._take_stamp() if self._take_stamp else uuid.uuid4().hex

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def prior_lines(self) -> DataFrame:
        return self.table("prior_lines")

    @property
    def train_lines(self) -> DataFrame:
        return self.table("train_lines")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def aisles(self) -> DataFrame:
        return self.table("aisles")

    @property
    def departments(self) -> DataFrame:
        return self.table("departments")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def open_shop(spark: SparkSession, data_dir: str) -> Shop:
    """Open the ``<table>.parquet`` files or directories in ``data_dir`` with their declared schemas."""
    apply_defaults(spark)
    paths = {name: table_path(data_dir, name) for name in INPUT_SCHEMAS}
    return Shop(
        lambda name: spark.read.schema(INPUT_SCHEMAS[name]).parquet(paths[name]),
        lambda: folders.stamp(spark, (paths[name] for name in TYPED_TABLES)),
    )
