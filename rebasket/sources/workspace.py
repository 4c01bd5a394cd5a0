"""Versioned storage for job outputs.

Every write goes to a new directory, ``<name>/<number>-<kind>-<batch>``, and is committed only once that
directory contains a ``_SUCCESS`` marker. As a result, a job can read the table it is updating, a crash leaves
the previous version current, named batches are idempotent, and nothing is deleted. Each output supports one
writer at a time.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from rebasket.sources import folders
from rebasket.sources.scratch import cached, create_scratch_folder, create_small_table

# A version contains a full snapshot, appended rows, or keyed changes (upserts and deletes).
FULL = "full"
APPENDED = "appended"
CHANGES = "changes"

# Compact a table into a full snapshot after this many incremental writes to bound read amplification.
COMPACT_AFTER = 16

_VERSION_NAME = re.compile(rf"(\d+)-({FULL}|{APPENDED}|{CHANGES})(?:-([\w.-]+))?")


class ChangedInputsError(ValueError):
    """Raised when the inputs have changed since a workspace's unfinished or running job started."""


class Version(NamedTuple):
    number: int
    kind: str
    batch: str | None
    path: str


class Output:
    """A named, versioned output in any format, such as a model or a CSV file."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._listed: list[Version] | None = None

    def take_over(self) -> None:
        """List the versions once, then track them in memory. Intended for a long-lived sole writer, like a stream."""
        self._listed = None
        self._listed = self._versions()

    def publish(
        self, write: Callable[[str], None], batch: str | None = None, kind: str = FULL
    ) -> str:
        """Call ``write`` with the next version's directory, commit the version and return its path."""
        number = self._next_number()
        name = f"{number:06d}-{kind}" + (f"-{batch}" if batch else "")
        if not _VERSION_NAME.fullmatch(name):
            raise ValueError(
                f"a batch name may hold only letters, digits, '_', '.' and '-': {batch!r}"
            )
        path = f"{self.path}/{name}"
        if self._listed is not None:
            self._listed.insert(0, Version(number, kind, batch, path))
        write(path)
        if not folders.exists(self.spark, f"{path}/_SUCCESS"):
            folders.write_text(self.spark, f"{path}/_SUCCESS", "")
        return path

    def latest(self) -> Version | None:
        return next(self._complete(self._versions()), None)

    def holds(self, batch: str | None) -> bool:
        """Return whether a committed version exists for this batch name."""
        batch_versions = [
            version for version in self._versions() if batch and version.batch == batch
        ]
        return any(self._complete(batch_versions))

    def _versions(self) -> list[Version]:
        """List all versions, newest first, including uncommitted ones."""
        if self._listed is not None:
            return self._listed
        matches = filter(
            None,
            map(_VERSION_NAME.fullmatch, folders.child_names(self.spark, self.path)),
        )
        versions = [
            Version(int(match[1]), match[2], match[3], f"{self.path}/{match[0]}")
            for match in matches
        ]
        return sorted(versions, key=lambda version: -version.number)

    def _complete(self, versions: list[Version]) -> Iterator[Version]:
        return (
            version
            for version in versions
            if folders.exists(self.spark, f"{version.path}/_SUCCESS")
        )

    def _next_number(self) -> int:
        return 1 + max((version.number for version in self._versions()), default=0)


class Table(Output):
    """A versioned Parquet table. With a ``key`` it supports upserts, which write only the changed rows."""

    # Rows in this many hash partitions of the first key column need no further shuffle. 0 means not bucketed.
    n_buckets = 0

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: StructType | None = None,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.schema = schema

    def replace(
        self, df: DataFrame, batch: str | None = None, divided_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df``, partitioned by the ``divided_by`` columns, and read it back."""
        self.publish(self._writer(df, *divided_by), batch)
        self.schema = df.schema
        return self.read()

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append ``df`` to an unkeyed table, unless this batch is already committed."""
        if self.key:
            raise ValueError(f"{self.path} has a key: use upsert")
        if not self.holds(batch):
            self.publish(df.write.parquet, batch, APPENDED)
            self.schema = df.schema
            self.compact_if_due()

    def upsert(
        self, df: DataFrame, batch: str | None = None, deleted: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` (one row per key) and remove the ``deleted`` keys, unless this batch is already committed."""
        if not self.key:
            raise ValueError(f"{self.path} has no key: use append")
        if self.holds(batch):
            return
        changes = df.withColumn("_deleted", lit(False))
        if deleted is not None:
            tombstones = deleted.select(*self.key, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.publish(
            self._writer(changes.withColumn("_version", lit(self._next_number()))),
            batch,
            CHANGES,
        )
        self.schema = df.schema
        self.compact_if_due()

    def compact_if_due(self) -> None:
        live_paths = self._live_paths()
        if len(live_paths[APPENDED] + live_paths[CHANGES]) >= COMPACT_AFTER:
            self._compact()

    def fold_in(
        self, updates: DataFrame, combine: Callable[[DataFrame], DataFrame], batch: str
    ) -> None:
        """Merge ``updates`` (one row per key) with the matching stored rows using ``combine``, and upsert the result.

        The updates are cached and counted so that Spark knows whether their keys can be broadcast. If so,
        the stored table is filtered without a shuffle.
        """
        if self.holds(batch):
            return
        with cached(updates) as merge_input:
            if merge_input.count() and self.latest():
                merge_input = merge_input.unionByName(
                    self.read(only=merge_input).select(*merge_input.columns)
                )
            self.upsert(combine(merge_input), batch)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``only`` before any shuffle.

        A table that was never written reads as empty if its schema is known.
        """
        live_paths = self._live_paths()
        if not any(live_paths.values()):
            if self.schema is None:
                raise FileNotFoundError(f"no complete table in {self.path}")
            return create_small_table(self.spark, [], self.schema)
        if self.schema is None:
            latest_path = (
                live_paths[CHANGES] + live_paths[APPENDED] + live_paths[FULL]
            )[0]
            self.schema = (
                self.spark.read.parquet(latest_path).drop("_deleted", "_version").schema
            )
        if not live_paths[CHANGES]:
            return self._scan(
                live_paths[FULL] + live_paths[APPENDED], self.schema, only
            )
        if not self.key:
            raise ValueError(f"{self.path} has had upserts: open it with its key")
        return self._with_changes(live_paths, only)

    def _writer(self, df: DataFrame, *divided_by: str) -> Callable[[str], None]:
        return df.write.partitionBy(*divided_by).parquet

    def _compact(self) -> None:
        self.replace(self.read())

    def _with_changes(
        self, live_paths: dict[str, list[str]], only: DataFrame | None
    ) -> DataFrame:
        change_schema = (
            StructType(list(self.schema))
            .add("_deleted", "boolean")
            .add("_version", "integer")
        )
        changes = self._scan(live_paths[CHANGES], change_schema, only)
        changed_keys = changes.select(*self.key)
        if len(live_paths[CHANGES]) > 1:
            version_rank = row_number().over(
                Window.partitionBy(*self.key).orderBy(desc("_version"))
            )
            changes = changes.withColumn("_age", version_rank).filter(col("_age") == 1)
        upserts = changes.filter(~col("_deleted")).select(*self.schema.names)
        if not live_paths[FULL]:
            return upserts
        return upserts.unionByName(
            self._scan(live_paths[FULL], self.schema, only).join(
                changed_keys, self.key, "anti"
            )
        )

    def _scan(
        self, paths: list[str], schema: StructType, only: DataFrame | None
    ) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(*paths)
        return (df if only is None else df.join(only, self.key, "semi")).select(
            *schema.names
        )

    def _live_paths(self) -> dict[str, list[str]]:
        """Return the paths of the latest full snapshot and all later committed versions, grouped by kind."""
        live_paths = {FULL: [], APPENDED: [], CHANGES: []}
        for version in self._complete(self._versions()):
            live_paths[version.kind].append(version.path)
            if version.kind == FULL:
                break
        return live_paths


class Workspace:
    """The root directory for a job's outputs. Defaults to a scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else create_scratch_folder(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def within(self, name: str) -> "Workspace":
        return Workspace(self.spark, self.path(name))

    def require_inputs(self, fingerprint: str) -> bool:
        """Pin an incremental job to one input fingerprint, raising ``ChangedInputsError`` on a mismatch.

        Returns True on the first run, when this call records the fingerprint.
        """
        start_marker = self.output("started")
        if is_first_run := not start_marker.latest():
            start_marker.publish(
                lambda path: folders.make_folder(self.spark, path), fingerprint
            )
        elif not start_marker.holds(fingerprint):
            raise ChangedInputsError(
                f"the inputs have changed since the work in {self.root} began: use a new folder"
            )
        return is_first_run

    def output(self, name: str) -> Output:
        return Output(self.spark, self.path(name))

    def table(
        self, name: str, key: Sequence[str] = (), schema: StructType | None = None
    ) -> Table:
        return Table(self.spark, self.path(name), key, schema)
