"""Pack tokenised documents into as few training sequences as possible, splitting only those that cannot fit."""

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rebasket.llm import text_arrays as arrays
from rebasket.llm.bin_search import best_fit_decreasing, improve_by_local_search
from rebasket.llm.tables import compute_group_count, unique_column_name
from rebasket.llm.tokenizer import BatchEncoder, byte_level_ranks
from rebasket.sources.scratch import Scratch, materialize

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def tokenise_and_split(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and split into pieces of ``capacity``; only the first may be shorter.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` in the document, its ``length``, and its
    ``token_ids`` as little-endian 32-bit integers. Special-token strings in the input are encoded as plain text.

    A null or empty text yields the single token ``eos_id``. Every input row is processed regardless of its id,
    including duplicates. Other columns are ignored, and empty input gives an empty result.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        (definition, byte_level_ranks(definition))
    )

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(*tokenizer.value)
        for batch in arrays.split_batches(batches, 4 << 20):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            n_tokens = np.diff(offsets) + 1
            n_pieces = -(-n_tokens // capacity)
            row_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = arrays.concat_ranges(0, n_pieces)
            end = n_tokens[row_idx] - (n_pieces[row_idx] - 1 - piece_idx) * capacity
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "token_ids": arrays.from_utf8_buffers(
                        ids, 4 * arrays.lengths_to_offsets(length), pa.binary()
                    ),
                }
            )

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        encode_and_split,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def _pack_shard(capacity: int, items: pa.Table) -> pa.Table:
    """Improve a shard's packing by local search, first placing unassigned items with best-fit decreasing."""
    items = items.sort_by([("length", "ascending"), ("item", "ascending")])
    assigned = (
        items.drop_null()
        .group_by("sequence_id", use_threads=False)
        .aggregate([("length", "list")])
    )
    unassigned = items["length"].filter(items["sequence_id"].is_null()).to_pylist()
    bins = improve_by_local_search(
        assigned["length_list"].to_pylist() + best_fit_decreasing(unassigned, capacity),
        capacity,
    )

    lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_sizes = list(map(len, bins))
    item_ids = np.empty_like(lengths)
    item_ids[np.argsort(lengths, kind="stable")] = items["item"].to_numpy()
    bin_bounds = arrays.lengths_to_offsets(bin_sizes)
    token_offsets = arrays.lengths_to_offsets(lengths)
    return pa.table(
        {
            "item": item_ids,
            "length": lengths,
            "sequence_id": np.repeat(item_ids[bin_bounds[:-1]], bin_sizes),
            "offset": token_offsets[:-1]
            - np.repeat(token_offsets[bin_bounds[:-1]], bin_sizes),
            "fill": np.repeat(np.diff(token_offsets[bin_bounds]), bin_sizes),
        }
    )


def _pack_shards(
    items: DataFrame, capacity: int, n_shards: int, seed: int
) -> DataFrame:
    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(capacity, shard)

    shard = pmod(
        xxhash64(coalesce("sequence_id", "item"), lit(seed)), lit(n_shards)
    ).alias("shard")
    shards = items.select("item", "length", "sequence_id", shard).groupBy("shard")
    return shards.applyInArrow(
        pack, "item long, length long, sequence_id long, offset long, fill long"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = 100_000,
    n_rounds: int = 2,
) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to pieces whose ``length`` is between 1 and ``capacity``.

    A full-length piece forms its own sequence. The rest are hash-partitioned into shards of about ``shard_pieces``
    and packed by ``bin_search``, shuffling their lengths rather than their tokens. Each later round reshards the
    sequences that are not yet full and continues the local search.

    Duplicate rows are separate pieces, and pieces of equal length are interchangeable. All other columns are
    preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced. Empty input gives an empty
    result.
    """
    spark = pieces.sparkSession
    item_col = unique_column_name(pieces, "item")
    pieces = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            item_col, monotonically_increasing_id()
        )
    )
    is_valid = col("length").between(1, capacity)
    length = when(is_valid, col("length")).otherwise(
        raise_error(f"a length is not between 1 and {capacity}")
    )
    items = pieces.select(
        col(item_col).alias("item"), length.cast("long").alias("length")
    )
    with Scratch(spark) as scratch:
        completed = items.filter(col("length") == capacity).selectExpr(
            "item", "item AS sequence_id", "0L AS offset"
        )
        pending = items.filter(col("length") < capacity).withColumn(
            "sequence_id", lit(None).cast("long")
        )
        for round_idx in range(max(n_rounds, 1)):
            packed = scratch.store(
                _pack_shards(
                    pending,
                    capacity,
                    compute_group_count(pending.count(), shard_pieces, spark),
                    round_idx,
                )
            )
            completed = completed.unionByName(
                packed.filter(col("fill") == capacity).select(*completed.columns)
            )
            pending = packed.filter(col("fill") < capacity)
        assignments = materialize(
            completed.unionByName(pending.select(*completed.columns))
        )
    return pieces.join(assignments.withColumnRenamed("item", item_col), item_col).drop(
        item_col
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate(
                "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
