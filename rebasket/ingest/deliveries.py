"""Validation of delivered CSV lines against the schema for their folder."""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, size, substring_index, when
from pyspark.sql.types import StructType

from rebasket.functions.csv_fields import (
    parse_and_validate_value,
    field_text,
    split_raw_fields,
)
from rebasket.functions.orders import PRIOR, TRAIN
from rebasket.operators.joins import join_lookup
from rebasket.sources import schemas
from rebasket.sources.scratch import materialize
from rebasket.sources.shop import Shop
from rebasket.sources.workspace import Workspace

# Deduplication key that identifies a line across redeliveries of its file.
LINE_ID_COLUMNS = ["file_name", "exported_at", "line_no"]

MISSING_HEADER = "missing_header"

QUARANTINE_COLUMNS = [*schemas.DELIVERED_TEXT.names, "reason"]


class FileLayout(NamedTuple):
    """The schema for files in the given folders, or in any folder if none are specified."""

    schema: StructType
    folders: tuple[str, ...] = ()

    def applies(self) -> Column:
        return col("folder").isin(*self.folders) if self.folders else lit(True)


class Feed(NamedTuple):
    """A source table of raw CSV lines and its supported file layouts."""

    table: str
    layouts: tuple[FileLayout, ...]


ORDERS_FEED = Feed("orders_csv", (FileLayout(schemas.ORDERS),))
LINES_FEED = Feed("lines_csv", (FileLayout(schemas.LINES, (PRIOR, TRAIN)),))

CATALOG_FOLDERS = {
    "products": schemas.PRODUCTS,
    "aisles": schemas.AISLES,
    "departments": schemas.DEPARTMENTS,
}
CATALOG_FEED = Feed(
    "catalog_csv",
    tuple(FileLayout(schema, (name,)) for name, schema in CATALOG_FOLDERS.items()),
)


def _field_text(position: int) -> Column:
    return col(f"_text_{position}")


def _first_validation_error(schema: StructType) -> Column:
    header = col("header")
    line = col("raw_line")
    fields = col("_fields")
    error = (
        when(header.isNull(), MISSING_HEADER)
        .when(header != ",".join(schema.names), "wrong_header")
        .when(line == "", "empty_line")
        .when(line == header, "repeated_header")
        .when(fields.isNull(), "broken_quoting")
        .when(size(fields) != len(schema), "wrong_field_count")
    )
    for position, field in enumerate(schema):
        if not field.nullable:
            error = error.when(_field_text(position).isNull(), f"missing_{field.name}")
        error = error.when(
            _field_text(position).isNotNull() & col(field.name).isNull(),
            f"bad_{field.name}",
        )
    return error


def extract_headers(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.filter(col("line_no") == 1).select(
        "file_name", col("raw_line").alias("header")
    )


def validate_lines(raw_lines: DataFrame, headers: DataFrame, feed: Feed) -> DataFrame:
    """Validate each line after the header, adding its ``folder``, typed fields and rejection ``reason``.

    The reason is null for valid lines, and only rejected lines keep their ``raw_line``.
    """
    field_exprs: dict[str, list[Column]] = {}
    for layout in feed.layouts:
        for position, field in enumerate(layout.schema):
            field_exprs.setdefault(field.name, []).append(
                when(
                    layout.applies(),
                    parse_and_validate_value(_field_text(position), field),
                )
            )
    max_fields = max(len(layout.schema) for layout in feed.layouts)
    reason = coalesce(
        when(
            ~reduce(or_, (layout.applies() for layout in feed.layouts)),
            "unknown_folder",
        ),
        *(
            when(layout.applies(), _first_validation_error(layout.schema))
            for layout in feed.layouts
        ),
    )
    return (
        join_lookup(raw_lines.filter(col("line_no") > 1), headers, ["file_name"])
        .withColumn("folder", substring_index("file_name", "/", 1))
        .withColumn("_fields", split_raw_fields(col("raw_line")))
        .withColumns(
            {
                f"_text_{position}": field_text(get("_fields", position))
                for position in range(max_fields)
            }
        )
        .withColumns({name: coalesce(*exprs) for name, exprs in field_exprs.items()})
        .withColumn("reason", reason)
        .withColumn("raw_line", when(col("reason").isNotNull(), col("raw_line")))
        .select(*QUARANTINE_COLUMNS, "folder", *field_exprs)
    )


def filter_valid_lines(validated: DataFrame) -> DataFrame:
    return validated.filter(col("reason").isNull()).drop("raw_line", "reason")


def filter_rejected_lines(validated: DataFrame) -> DataFrame:
    return validated.filter(col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def validate_and_quarantine(shop: Shop, feed: Feed, workspace: Workspace) -> DataFrame:
    """Validate a feed once, append rejected lines to ``<table>_quarantine`` and return the valid lines."""
    raw_lines = shop.table(feed.table)
    # Materialize the headers so Spark knows their size and can avoid shuffling the raw lines by file name.
    headers = materialize(extract_headers(raw_lines))
    validated = materialize(validate_lines(raw_lines, headers, feed))
    quarantine = workspace.table(f"{feed.table}_quarantine")
    rejected = filter_rejected_lines(validated)
    if quarantine.latest():
        rejected = rejected.join(quarantine.read(), LINE_ID_COLUMNS, "anti").select(
            *QUARANTINE_COLUMNS
        )
    quarantine.append(rejected)
    return filter_valid_lines(validated)
