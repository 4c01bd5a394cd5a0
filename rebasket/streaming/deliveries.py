"""Streaming ingestion of delivered order line files, keeping the latest version of each order line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rebasket.ingest.deliveries import (
    LINES_FEED,
    MISSING_HEADER,
    validate_lines,
    extract_headers,
    filter_rejected_lines,
    filter_valid_lines,
)
from rebasket.ingest.merge import PROVENANCE_COLUMNS, get_latest_per_key
from rebasket.sources.schemas import DELIVERED_TEXT
from rebasket.sources.scratch import cached
from rebasket.sources.workspace import Workspace
from rebasket.streaming.runtime import start_foreach_batch

_KEY = ["folder", "order_id", "product_id"]
_VALUES = ["add_to_cart_order", "reordered"]
_STORED_SCHEMA = (
    "folder string, order_id bigint, product_id bigint, exported_at timestamp, line_id bigint, "
    "add_to_cart_order int, reordered int, n_versions bigint"
)


def _get_latest_records(versions: DataFrame) -> DataFrame:
    latest_df = get_latest_per_key(
        versions, _KEY, _VALUES, F.sum("n_versions").alias("n_versions")
    )
    return latest_df.select(*_KEY, *PROVENANCE_COLUMNS, *_VALUES, "n_versions")


class LineLoader:
    """Streaming loader that validates raw order lines and upserts the valid ones.

    ``lines`` has one row per folder, order and product, and ``quarantine`` stores the rejected raw lines. A file
    may span batches and arrive out of order, so ``headers`` stores each file's header and ``waiting`` buffers the
    lines whose header has not arrived yet.
    """

    def __init__(self, workspace: Workspace):
        rejected_schema = StructType(list(DELIVERED_TEXT)).add("reason", "string")
        self.lines = workspace.table("lines", _KEY, StructType.fromDDL(_STORED_SCHEMA))
        self.quarantine = workspace.table("quarantine", schema=rejected_schema)
        self.waiting = workspace.table("waiting", schema=rejected_schema)
        self.headers = workspace.table("headers")

    def start(self, raw_lines: DataFrame, every: str | None = None) -> StreamingQuery:
        for table in (self.quarantine, self.waiting, self.headers):
            table.take_over()
        return start_foreach_batch(raw_lines, self.lines, self.load_batch, every)

    def load_batch(self, raw_lines: DataFrame, batch_name: str) -> None:
        """Load one micro-batch. ``waiting`` is written last, so a replay sees the same inputs as the failed attempt."""
        if self.waiting.holds(batch_name):
            return
        self.headers.append(extract_headers(raw_lines), batch_name)
        pending_df = raw_lines.unionByName(self.waiting.read().drop("reason"))
        with cached(
            validate_lines(pending_df, self.headers.read(), LINES_FEED)
        ) as validated_df:
            rejected_df = filter_rejected_lines(validated_df)
            is_missing_header = col("reason") == MISSING_HEADER
            self.quarantine.append(rejected_df.filter(~is_missing_header), batch_name)
            self.lines.fold_in(
                _get_latest_records(
                    filter_valid_lines(validated_df).withColumn("n_versions", lit(1))
                ),
                _get_latest_records,
                batch_name,
            )
            self.waiting.replace(rejected_df.filter(is_missing_header), batch_name)
