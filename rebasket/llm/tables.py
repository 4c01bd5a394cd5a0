"""Corpus table schemas and DataFrame helpers shared by several operators."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    decode,
    first,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
    xxhash64,
)

from rebasket.session import JOB_DEFAULTS, apply_defaults
from rebasket.sources.scratch import create_small_table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

# Limit batches by bytes: text lengths vary too much for a row limit to bound memory use.
CORPUS_DEFAULTS = JOB_DEFAULTS | {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet``, which should have at least the ``SCHEMAS`` columns."""
    apply_defaults(spark, CORPUS_DEFAULTS)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return one row per distinct ``text``, with its ``text_id``, ``digest``, number of ``copies`` and ``first_id``.

    ``text_id`` is non-deterministic, so materialize the result before reusing it.
    """
    distinct_texts = docs.groupBy(text_or_empty().alias("text")).agg(
        count("*").alias("copies"), F.min("doc_id").alias("first_id")
    )
    return distinct_texts.withColumns(
        {"text_id": monotonically_increasing_id(), "digest": text_digest()}
    )


def select_most_frequent(counts: DataFrame, max_rows: int) -> DataFrame:
    """Return at most ``max_rows`` rows with the highest ``count``. Tied rows are all kept or all dropped.

    The threshold comes from a log-scale histogram with 16 buckets per doubling, so each task only sees its own rows.
    """
    bucket = floor(log2("count") * 16)
    min_bucket, cumulative_rows = 1 << 10, 0
    for bucket_id, n_rows in sorted(
        counts.groupBy(bucket.alias("step")).count().collect(), reverse=True
    ):
        cumulative_rows += n_rows
        if cumulative_rows > max_rows:
            break
        min_bucket = bucket_id
    return counts.filter(bucket >= min_bucket)


def build_bitmap_filter(keys: DataFrame, column: str, n_bits: int = 1 << 21) -> Column:
    """Build a single-hash Bloom filter predicate from the integer ``column`` of a materialized table.

    There are no false negatives, and few false positives if there are far fewer keys than ``n_bits``. The
    fixed-size bitmap drops most unmatched rows before a join shuffles them.
    """
    slot = pmod(xxhash64(col(column).cast("long")), lit(n_bits))
    byte_idx = shiftright(slot, 3).cast("int")
    bit_idx = (slot % 8).cast("int")
    masks = (
        keys.groupBy(byte_idx.alias("at"))
        .agg(bit_or(F.pow(2.0, bit_idx).cast("int")).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 8, np.uint8)
    bitmap[masks["at"].to_numpy()] = masks["bits"].to_numpy()
    # Use a scalar subquery: a literal would be printed in every query plan description, and Spark retains many.
    bitmap_col = create_small_table(
        keys.sparkSession, [[bitmap.tobytes()]], "bits binary"
    ).scalar()
    bits = F.ascii(decode(substring(bitmap_col, byte_idx + 1, lit(1)), "ISO-8859-1"))
    return bit_get(bits, bit_idx) == 1


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column, replacing any existing column with the same name."""
    name = unique_column_name(df, "result")
    df = df.withColumn(name, struct_col)
    return df.withColumns(
        {field: df[name][field] for field in df.schema[name].dataType.names}
    ).drop(name)


def compute_group_count(n_rows: int, rows_per_group: int, spark: SparkSession) -> int:
    """Return a group count that averages at most ``rows_per_group`` rows and is at least the default parallelism."""
    return max(-(-n_rows // rows_per_group), spark.sparkContext.defaultParallelism)


def select_documents(
    docs: DataFrame, digest: Column, selected_keys: DataFrame
) -> DataFrame:
    """Return one full ``docs`` row per (``doc_id``, ``digest``) in ``selected_keys``. IDs may be null or duplicated."""
    join_key = struct("doc_id", "digest").alias("key")
    keyed_docs = docs.select("doc_id", digest.alias("digest"), struct("*").alias("row"))
    deduplicated = keyed_docs.groupBy(join_key).agg(first("row").alias("row"))
    return deduplicated.join(selected_keys.select(join_key), "key", "left_semi").select(
        "row.*"
    )
