"""Backfill a streaming table from historical data in size-bounded micro-batches.

An input table is streamed in place if each of its files fits in a batch. Otherwise it is first repartitioned into
smaller files under ``arrivals/<table>``. After the backfill, the same query can continue with live files added to
its source directory.
"""

import math
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rebasket.functions.counts import total
from rebasket.sources import folders
from rebasket.sources.schemas import INPUT_SCHEMAS
from rebasket.sources.shop import table_path
from rebasket.sources.workspace import Workspace
from rebasket.streaming.runtime import get_max_batch_bytes, read_file_stream

# Split even a small table into several batches, so that the first one is a cheap trial run.
_MIN_BATCHES = 3


class _Source(NamedTuple):
    folder: str
    schema: StructType
    batch_bytes: int
    first_file: str | None


def _inspect_source(
    workspace: Workspace, folder: str, schema: StructType
) -> tuple[_Source, int, int]:
    """Return the source descriptor for ``folder``, its largest file size and its total size in bytes."""
    files_df = folders.list_files(workspace.spark, [folder])
    total_bytes, max_file_bytes, first_file = files_df.agg(
        total("length"), F.max("length"), F.min("name")
    ).first()
    batch_bytes = min(
        get_max_batch_bytes(workspace.spark), total_bytes // _MIN_BATCHES + 1
    )
    return (
        _Source(folder, schema, batch_bytes, first_file),
        max_file_bytes or 0,
        total_bytes,
    )


def _prepare_source(workspace: Workspace, data_dir: str, table: str) -> _Source:
    spark = workspace.spark
    path = table_path(data_dir, table)
    schema = INPUT_SCHEMAS[table]
    source, max_file_bytes, total_bytes = _inspect_source(workspace, path, schema)
    if max_file_bytes <= source.batch_bytes:
        return source

    landing_dir = workspace.path(f"arrivals/{table}")
    if not folders.exists(spark, landing_dir):
        repartitioned = (
            spark.read.schema(schema)
            .parquet(path)
            .repartition(math.ceil(total_bytes / source.batch_bytes))
        )
        folders.make_folder(spark, workspace.path("arrivals"))
        folders.move(
            spark,
            workspace.output(f"cutting/{table}").publish(repartitioned.write.parquet),
            landing_dir,
        )
    return _inspect_source(workspace, landing_dir, schema)[0]


def backfill(
    workspace: Workspace,
    data_dir: str,
    tables: Sequence[str],
    start_query: Callable[..., StreamingQuery],
    fingerprint: str,
) -> None:
    """Stream every row of ``tables`` in ``data_dir`` through a query, resuming from its checkpoint if one exists.

    ``start_query`` takes one stream per table and starts a query that processes the available data, then stops. A
    new query runs on one file per table first, then resumes from its checkpoint for the rest. ``fingerprint``
    identifies the version of all query inputs. Resuming with a different fingerprint fails, because the checkpoint
    would cause changed rows to be skipped.
    """
    spark = workspace.spark
    is_first_run = workspace.require_inputs(fingerprint)
    sources = [_prepare_source(workspace, data_dir, table) for table in tables]

    def run_query(get_path_glob: Callable[[_Source], str]) -> None:
        streams = (
            read_file_stream(spark, s.folder, s.schema, s.batch_bytes, get_path_glob(s))
            for s in sources
        )
        start_query(*streams).awaitTermination()

    # Skip the trial run on restart: its glob filter would drop files from the replayed batch.
    if is_first_run:
        run_query(
            lambda source: re.escape(source.first_file) if source.first_file else "*"
        )
    run_query(lambda _: "*")
