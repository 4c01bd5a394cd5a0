"""Helpers for reading file streams and starting queries that write micro-batches to a table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rebasket.session import apply_defaults
from rebasket.sources.scratch import create_small_table
from rebasket.sources.workspace import Table

BATCH_LIMIT_SETTING = "spark.rebasket.maxBatchBytes"

# State never expires and grows with key cardinality, so keep it on disk in RocksDB with changelog checkpointing.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch, which also bounds the data reprocessed after a failure."""
    return int(spark.conf.get(BATCH_LIMIT_SETTING, str(32 << 30)))


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    batch_bytes: int | None = None,
    path_glob: str = "*",
) -> DataFrame:
    """Stream the Parquet files in ``folder`` that match ``path_glob``, in size-bounded micro-batches."""
    # The default maxFileAge would skip files more than a week older than the latest one Spark has seen.
    reader = spark.readStream.schema(schema).options(
        maxFileAge="36500d", pathGlobFilter=path_glob
    )
    return reader.option(
        "maxBytesPerTrigger", batch_bytes or get_max_batch_bytes(spark)
    ).parquet(folder)


def start_foreach_batch(
    stream_df: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch's new or updated rows and a batch name that is stable across replays.

    The checkpoint is stored under ``table.path``. ``every`` is the trigger interval, such as ``"1 minute"``. By
    default the query processes all available data and stops.
    """
    apply_defaults(stream_df.sparkSession)
    table.take_over()
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.path}/progress")
        .foreachBatch(
            lambda batch_df, batch_id: write_batch(batch_df, f"batch.{batch_id}")
        )
        .trigger(**trigger)
        .start()
    )


def start_upserts(
    aggregated_df: DataFrame,
    finalize: Callable[[DataFrame], DataFrame],
    table: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Apply ``finalize`` to a streaming aggregation and upsert only each batch's updated keys into ``table``."""
    apply_defaults(aggregated_df.sparkSession, STATE_DEFAULTS)
    table.schema = finalize(
        create_small_table(aggregated_df.sparkSession, [], aggregated_df.schema)
    ).schema

    def upsert_batch(updates_df: DataFrame, batch_name: str) -> None:
        if table.holds(batch_name):
            # This batch was committed before the failure, but Spark only commits its state if the rows are consumed.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.upsert(finalize(updates_df), batch_name)

    return start_foreach_batch(aggregated_df, table, upsert_batch, every)


def start_incremental_aggregation(
    stream_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    table: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate each micro-batch by key and merge it with the stored rows, so that ``table`` is the only state.

    Use this for aggregations that need a large join. Spark disables adaptive query execution (AQE) in stateful
    queries, so a skewed join key would go to a single task. Within a batch of a stateless query, AQE handles the
    skew as usual.
    """
    table.schema = merge(
        aggregate(create_small_table(stream_df.sparkSession, [], stream_df.schema))
    ).schema
    return start_foreach_batch(
        stream_df,
        table,
        lambda batch_df, batch_name: table.fold_in(
            aggregate(batch_df), merge, batch_name
        ),
        every,
    )
