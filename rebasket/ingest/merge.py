"""Upsert delivered rows into stored tables, keeping the latest export for each key.

Each stored row records its source export and line. This makes merges idempotent and independent of
file arrival order and batching.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from rebasket.operators.joins import join_lookup
from rebasket.sources.workspace import Table

# Columns that order the versions of a row, most significant first.
PROVENANCE_COLUMNS = ["exported_at", "line_id"]


def get_latest_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    value_columns: Sequence[str],
    *extra_aggs: Column
) -> DataFrame:
    """Return the provenance and ``value_columns`` of the latest row per key, plus any extra aggregates."""
    latest = F.max(struct(*PROVENANCE_COLUMNS, *value_columns)).alias("_newest")
    return (
        df.groupBy(*key_columns)
        .agg(latest, *extra_aggs)
        .select("*", "_newest.*")
        .drop("_newest")
    )


def upsert_delivery(table: Table, original: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert valid delivered rows and return the table's contents. A new table is initialized from ``original``.

    A newer version overwrites the entire stored row, even with null values. Rows are never deleted.
    """
    if not table.latest():
        null_provenance = {
            name: lit(None).cast(updates.schema[name].dataType)
            for name in PROVENANCE_COLUMNS
        }
        table.replace(original.withColumns(null_provenance))

    latest_updates = get_latest_per_key(
        updates, table.key, original.drop(*table.key).columns
    )
    version = struct(*PROVENANCE_COLUMNS)
    stored_versions = (
        table.read()
        .filter(col("line_id").isNotNull())
        .select(*table.key, version.alias("held"))
    )
    newer_rows = join_lookup(latest_updates, stored_versions, table.key).filter(
        col("held").isNull() | (version > col("held"))
    )
    table.upsert(newer_rows.select(*original.columns, *PROVENANCE_COLUMNS))
    return table.read().drop(*PROVENANCE_COLUMNS)


def with_change_kind(
    current: DataFrame, original: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Add ``change_kind`` (``inserted``, ``updated`` or ``unchanged``) using a null-safe comparison."""
    row_values = struct(*original.drop(*key_columns).columns)
    joined = join_lookup(
        current, original.select(*key_columns, row_values.alias("_before")), key_columns
    )
    before = col("_before")
    change_kind = (
        when(before.isNull(), "inserted")
        .when(before == row_values, "unchanged")
        .otherwise("updated")
    )
    return joined.withColumn("change_kind", change_kind).drop("_before")
