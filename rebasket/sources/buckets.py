"""Keyed tables that use Spark bucketing, so reads and updates never shuffle the stored rows."""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import lag, lit
from pyspark.sql.types import StructType

from rebasket.sources import folders
from rebasket.sources.scratch import cached
from rebasket.sources.workspace import CHANGES, FULL, Table

_ROWS_PER_BUCKET = 500_000


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since bucketing requires the catalog. Its files survive the drop."""
    name = f"rebasket_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


class BucketedTable(Table):
    """A ``Table`` whose versions are all bucketed by the first key column. A plain ``Table`` can read it too.

    ``get_initial_buckets`` supplies the bucket count for a new table. Compaction increases it as the table grows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        get_initial_buckets: Callable[[], int],
    ):
        super().__init__(spark, path, key)
        self._first_buckets = get_initial_buckets

    @cached_property
    def n_buckets(self) -> int:
        latest = self.latest()
        return (latest and self._buckets_in(latest.path)) or self._allowed(
            self._first_buckets()
        )

    def fold_in(
        self, updates: DataFrame, combine: Callable[[DataFrame], DataFrame], batch: str
    ) -> None:
        """Merge like ``Table.fold_in``, partitioning updates by bucket so one sort puts each before its stored row."""
        if self.holds(batch):
            return
        with cached(self._dealt(updates)) as merge_input:
            if merge_input.count() and self.latest():
                existing = self._all_versions(self._live_paths(), merge_input.schema)
                existing = existing.join(
                    merge_input.select(self.key[0]).distinct().hint("shuffle_hash"),
                    self.key[0],
                    "semi",
                )
                df = merge_input.withColumns(
                    {"_deleted": lit(False), "_age": lit(-1)}
                ).unionByName(existing)
                df = df.withColumn("_newer_age", lag("_age").over(self._newest_first()))
                merge_input = df.filter(
                    "(_age = -1 OR _newer_age = -1) AND NOT _deleted"
                ).select(*merge_input.columns)
            self.upsert(combine(merge_input), batch)

    def _allowed(self, n_buckets: int) -> int:
        return min(
            n_buckets,
            int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )

    def _buckets_in(self, path: str) -> int:
        metadata_path = f"{path}/_buckets"
        return (
            int(folders.read_text(self.spark, metadata_path))
            if folders.exists(self.spark, metadata_path)
            else 0
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.n_buckets, self.key[0])

    def _writer(self, df: DataFrame, *divided_by: str) -> Callable[[str], None]:
        def write(path: str) -> None:
            writer = (
                self._dealt(df)
                .write.partitionBy(*divided_by)
                .bucketBy(self.n_buckets, self.key[0])
            )
            with _temporary_table_name(df.sparkSession) as name:
                writer.saveAsTable(
                    name, "parquet", path=folders.qualify_path(self.spark, path)
                )
            folders.write_text(self.spark, f"{path}/_buckets", str(self.n_buckets))

        return write

    def _compact(self) -> None:
        self.n_buckets = max(
            self.n_buckets,
            self._allowed(math.ceil(self.read().count() / _ROWS_PER_BUCKET)),
        )
        super()._compact()

    def _open(self, path: str, schema: StructType) -> DataFrame:
        n_buckets = self._buckets_in(path)
        if not n_buckets:
            return self.spark.read.schema(schema).parquet(path)
        columns_ddl = schema.toNullable().toDDL()
        location = (
            folders.qualify_path(self.spark, path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _temporary_table_name(self.spark) as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({columns_ddl}) USING parquet "
                f"CLUSTERED BY (`{self.key[0]}`) INTO {n_buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name).toDF(*schema.names)

    def _scan(
        self, paths: list[str], schema: StructType, only: DataFrame | None
    ) -> DataFrame:
        df = reduce(DataFrame.unionByName, (self._open(path, schema) for path in paths))
        return (df if only is None else df.join(only, self.key, "semi")).select(
            *schema.names
        )

    def _all_versions(
        self,
        live_paths: dict[str, list[str]],
        schema: StructType,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Union the live versions, tagging rows with ``_deleted`` and their version's ``_age`` (0 is the latest)."""
        change_schema = StructType(list(schema)).add("_deleted", "boolean")
        versions = [
            self._scan([path], change_schema, only) for path in live_paths[CHANGES]
        ]
        versions += [
            self._scan([path], schema, only).withColumn("_deleted", lit(False))
            for path in live_paths[FULL]
        ]
        return reduce(
            DataFrame.unionByName,
            (df.withColumn("_age", lit(age)) for age, df in enumerate(versions)),
        )

    def _newest_first(self) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy("_age")

    def _with_changes(
        self, live_paths: dict[str, list[str]], only: DataFrame | None
    ) -> DataFrame:
        df = self._all_versions(live_paths, self.schema, only)
        df = df.withColumn("_newer_age", lag("_age").over(self._newest_first()))
        return df.filter("_newer_age IS NULL AND NOT _deleted").select(
            *self.schema.names
        )
