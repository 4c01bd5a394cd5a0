"""Exact deduplication by deterministic block ranking, using only DataFrame operations.

Texts are split into fixed-size blocks, and sorting assigns each distinct block an integer rank (the ``name`` column).
Adjacent ranks are paired and ranked again, halving every document until one rank remains. Two texts end with the
same rank at the same level only if they are byte-identical: hashes partition the sort but never determine equality.
No sort key is longer than one block, regardless of text length.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    dense_rank,
    explode,
    greatest,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from rebasket.llm.tables import select_documents, text_or_empty
from rebasket.sources.scratch import Scratch, materialize

_SORT_BUCKETS = 1 << 18


def _normalise_whitespace() -> Column:
    """Collapse each run of ASCII whitespace to one space and return UTF-8 bytes. The regex skips single spaces."""
    return regexp_replace(
        text_or_empty(), r"[\x20\x09-\x0D]++(?<![^\x20\x09-\x0D]\x20)", " "
    ).cast("binary")


def _symbol_rank() -> Column:
    """Return the dense rank of ``symbol`` within its hash bucket, made unique across buckets."""
    bucket = pmod(xxhash64("symbol"), lit(_SORT_BUCKETS))
    return (
        dense_rank().over(Window.partitionBy(bucket).orderBy("symbol")).cast("long")
        * _SORT_BUCKETS
        + bucket
    )


def _rank_distinct_symbols(symbols: DataFrame) -> DataFrame:
    """Rank the distinct symbols and join the ranks back, so that frequent symbols do not skew the sort."""
    ranks = symbols.select("symbol").distinct().withColumn("name", _symbol_rank())
    return symbols.join(ranks, "symbol").drop("symbol")


def _rank_blocks(
    texts: DataFrame, block_bytes: int, max_copies: int, scratch: Scratch
) -> DataFrame:
    """Split texts into blocks and rank them. Most are sorted in one shuffle; hot keys are deduplicated first."""
    blocks = texts.select(
        "row",
        "width",
        "bytes",
        explode(sequence(lit(0), col("width") - 1)).alias("place"),
    )
    block = substring("bytes", col("place") * block_bytes + 1, lit(block_bytes))
    blocks = blocks.select(
        "row", "width", "place", block.alias("symbol"), xxhash64(block).alias("route")
    )
    hot_keys = scratch.store(
        blocks.groupBy("route")
        .count()
        .filter(col("count") > max_copies)
        .select("route")
    )
    if hot_keys.isEmpty():
        return blocks.select("row", "width", "place", _symbol_rank().alias("name"))
    rare_blocks = blocks.join(hot_keys, "route", "left_anti").select(
        "row", "width", "place", _symbol_rank().alias("name")
    )
    hot_blocks = _rank_distinct_symbols(
        blocks.join(hot_keys, "route", "left_semi").drop("route")
    )
    return rare_blocks.unionByName(hot_blocks.withColumn("name", -col("name")))


def _pair_adjacent_ranks(ranked: DataFrame) -> DataFrame:
    """Pair adjacent ranks into the next level's symbols. An unpaired rank is padded with 0, which is never a rank."""
    left, right = (
        F.sum(when(col("place") % 2 == parity, col("name")).otherwise(0))
        for parity in (0, 1)
    )
    next_level_cols = shiftright(col("width") + 1, 1).alias("width"), shiftright(
        "place", 1
    ).alias("place")
    return ranked.groupBy("row", *next_level_cols).agg(
        struct(left.alias("left"), right.alias("right")).alias("symbol")
    )


def _assign_content_ids(
    texts: DataFrame, block_bytes: int, max_copies: int, scratch: Scratch
) -> DataFrame:
    max_blocks = texts.agg(F.max("width")).first()[0] or 1
    levels = [scratch.store(_rank_blocks(texts, block_bytes, max_copies, scratch))]
    for _ in range((max_blocks - 1).bit_length()):
        levels.append(
            scratch.store(
                _rank_distinct_symbols(
                    _pair_adjacent_ranks(levels[-1].filter("width > 1"))
                )
            )
        )
    ids_by_level = (
        ranked.filter("width = 1").select("row", lit(level).alias("level"), "name")
        for level, ranked in enumerate(levels)
    )
    return reduce(DataFrame.unionByName, ids_by_level)


def group_exact_duplicates(
    docs: DataFrame, block_bytes: int = 2048, max_copies: int = 500
) -> DataFrame:
    """Group documents whose texts are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per input row: ``doc_id``, the group's smallest id ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` of the normalised text, and the ``level`` and ``name`` that together identify that text
    within this corpus. Blocks that occur more than ``max_copies`` times are deduplicated before sorting.

    Null text is treated as empty. Exactly one row per group is kept, even with duplicate rows or ids; null ids
    sort last. Other columns are ignored, and empty input produces an empty result.
    """
    n_blocks = greatest(ceil(length("bytes") / block_bytes), lit(1)).cast("int")
    texts = docs.select("doc_id", _normalise_whitespace().alias("bytes")).withColumns(
        {
            "row": monotonically_increasing_id(),
            "width": n_blocks,
            "text_sha256": sha2("bytes", 256),
        }
    )
    with Scratch(docs.sparkSession) as scratch:
        texts = scratch.store(texts)
        content_ids = _assign_content_ids(texts, block_bytes, max_copies, scratch)
        members = scratch.store(
            texts.select("row", "doc_id", "text_sha256").join(content_ids, "row")
        )
        groups = members.groupBy("level", "name").agg(
            F.min(struct(isnull("doc_id"), "doc_id", "row")).alias("first"),
            count("*").alias("group_size"),
        )
        result = members.join(scratch.store(groups), ["level", "name"]).select(
            "doc_id",
            col("first.doc_id").alias("keep_id"),
            "group_size",
            (col("row") == col("first.row")).alias("kept"),
            "text_sha256",
            "level",
            "name",
        )
        return materialize(result)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the row that ``group_exact_duplicates`` keeps from each group, with all input columns."""
    keys_to_keep = (
        group_exact_duplicates(docs)
        .filter("kept")
        .select("doc_id", col("text_sha256").alias("digest"))
    )
    return select_documents(docs, sha2(_normalise_whitespace(), 256), keys_to_keep)
