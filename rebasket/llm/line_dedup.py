"""Corpus-wide deduplication of exact and near-duplicate lines.

Normalised lines are linked when their edit similarity meets the threshold, and each connected component is a group.
Lines are first bucketed by the blocks of a word-level SimHash, which connects large near-duplicate clusters without
enumerating their pairs. ``edit_join`` then finds all remaining links, so the groups match an all-pairs comparison.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    floor,
    greatest,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    xxhash64,
    zip_with,
)

from rebasket.llm import text_arrays as arrays
from rebasket.llm.components import find_connected_components, with_component
from rebasket.llm.edit_join import link_groups_by_edit_distance
from rebasket.llm.linking import (
    link_buckets,
    filter_shared_buckets,
    with_endpoint_values,
)
from rebasket.llm.tables import build_bitmap_filter
from rebasket.sources.scratch import Scratch, materialize

_ONE_PER_BYTE = np.uint64(0x0101010101010101)


def _normalise_character(character: str) -> str:
    if character == "\n":
        return character
    return (
        character
        if unicodedata.category(character)[0] == "N"
        else arrays.lower_letter(character)
    )


def _normalise_lines(texts: pa.Array) -> pa.ListArray:
    """Split texts into lines of lower-case alphanumeric tokens, with one space after each token."""
    lines = pc.split_pattern(arrays.translate(texts, _normalise_character), "\n")
    data, offsets = arrays.to_utf8_buffers(
        pc.binary_join_element_wise(lines.values, "", " ")
    )
    is_space = data == 0x20
    extra_spaces = np.flatnonzero(is_space & np.roll(is_space, 1))
    collapsed = arrays.from_utf8_buffers(
        np.delete(data, extra_spaces), offsets - extra_spaces.searchsorted(offsets)
    )
    return pa.ListArray.from_arrays(lines.offsets, collapsed)


def _features(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed word features of each normalised line and the per-line offsets.

    Words are split into eight-byte chunks so that scripts without spaces also produce enough features.
    """
    data, offsets = arrays.to_utf8_buffers(lines)
    ends = np.flatnonzero(data == 0x20)
    lengths = np.diff(ends, prepend=-1) - 1
    n_chunks = (lengths + 7) >> 3
    starts = np.repeat(ends - lengths, n_chunks) + 8 * arrays.concat_ranges(0, n_chunks)
    excess_bits = (8 * np.maximum(starts + 8 - np.repeat(ends, n_chunks), 0)).astype(
        np.uint64
    )
    windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    line_idx = np.repeat(
        np.arange(len(lines), dtype=np.uint64), np.diff(starts.searchsorted(offsets))
    )
    keys = np.sort(
        line_idx << np.uint64(32)
        | arrays.splitmix64(windows[starts] << excess_bits) >> np.uint64(32)
    )
    keys = keys[arrays.run_start_mask(keys)]
    return keys & np.uint64(0xFFFFFFFF), keys.searchsorted(
        np.arange(len(lines) + 1, dtype=np.uint64) << np.uint64(32)
    )


def simhash_blocks(lines: pa.Array, n_blocks: int, block_bits: int) -> np.ndarray:
    """Return one row of SimHash blocks per normalised, non-empty line. Each block's high bits hold its index."""
    features, offsets = _features(lines)
    # Each 64-bit sum packs eight one-byte counters, so it can cover at most 255 features without overflow.
    n_sums = -(-np.diff(offsets) // 255)
    sum_starts = np.repeat(offsets[:-1], n_sums) + 255 * arrays.concat_ranges(0, n_sums)
    sums = []
    for seed in range(-(-n_blocks * block_bits // 64)):
        hashes = arrays.splitmix64(features, seed)
        sums += [
            np.add.reduceat(hashes >> np.uint64(bit) & _ONE_PER_BYTE, sum_starts)
            for bit in range(8)
        ]
    cumsum = np.cumsum(np.column_stack(sums).view(np.uint8), axis=0, dtype=np.int32)[
        np.cumsum(n_sums) - 1
    ]
    bits = (
        2 * np.diff(cumsum, axis=0, prepend=0) + (np.arange(cumsum.shape[1]) & 1)
        > np.diff(offsets)[:, None]
    )
    padded = np.zeros((len(lines), n_blocks, 64), bool)
    padded[:, :, :block_bits] = bits[:, : n_blocks * block_bits].reshape(
        len(lines), n_blocks, block_bits
    )
    return (
        np.packbits(padded, axis=2, bitorder="little").view("<i8")[:, :, 0]
        | np.arange(n_blocks) << block_bits
    )


def _fails_pigeonhole_filter(shorter: str, longer: str, limit: int) -> bool:
    """Return whether over ``limit`` disjoint segments of ``longer`` have no nearby match, each requiring an edit."""
    width = max(len(longer) // (2 * limit + 2), 1)
    length_diff = len(longer) - len(shorter)
    n_missing = 0
    lookbehind = (limit + length_diff) // 2
    lookahead = (limit - length_diff) // 2
    for start in range(0, len(longer), width):
        n_missing += (
            shorter.find(
                longer[start : start + width],
                max(start - lookbehind, 0),
                start + width + lookahead,
            )
            < 0
        )
        if n_missing > limit:
            return True
    return False


def within_edits(one: str, other: str, limit: int) -> bool:
    """Return whether the Levenshtein distance is at most ``limit``.

    Strips the common prefix and suffix, then runs Myers' bit-vector algorithm on the remainder.
    """
    for _ in range(2):
        prefix_length = len(commonprefix([one, other]))
        one = one[prefix_length:][::-1]
        other = other[prefix_length:][::-1]
    shorter, longer = sorted((one, other), key=len)
    if len(longer) <= limit or len(longer) - len(shorter) > limit:
        return len(longer) <= limit
    if _fails_pigeonhole_filter(shorter, longer, limit):
        return False
    char_masks = defaultdict(int)
    for position, character in enumerate(longer):
        char_masks[character] |= 1 << position
    vert_pos = mask = (1 << len(longer)) - 1
    vert_neg = 0
    for character in shorter:
        matches = char_masks[character] | vert_neg
        diag_zero = ((matches & vert_pos) + vert_pos ^ vert_pos) | matches
        horiz_pos = (vert_neg | mask ^ (diag_zero | vert_pos)) << 1 | 1
        vert_neg = horiz_pos & diag_zero & mask
        vert_pos = ((vert_pos & diag_zero) << 1 | ~(horiz_pos | diag_zero)) & mask
    return len(shorter) + vert_pos.bit_count() - vert_neg.bit_count() <= limit


def _document_key() -> Column:
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )


def _extract_line_occurrences(
    docs: DataFrame, n_blocks: int, block_bits: int
) -> DataFrame:
    """Return the position, normalised ``text``, 128-bit fingerprint and SimHash of each line containing a word."""

    def fingerprint_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, 1 << 20):
            doc_lines = _normalise_lines(batch["text"])
            non_empty = np.flatnonzero(pc.binary_length(doc_lines.values).to_numpy())
            if not len(non_empty):
                continue
            lines = doc_lines.values.take(non_empty)
            doc_idx = pc.list_parent_indices(doc_lines).to_numpy()[non_empty]
            fingerprints = b"".join(
                map(xxhash.xxh3_128_digest, lines.cast(pa.binary()).to_numpy(False))
            )
            high, low = np.frombuffer(fingerprints, np.int64).reshape(-1, 2).T
            blocks = simhash_blocks(lines, n_blocks, block_bits).ravel()
            yield pa.record_batch(
                {
                    "document": batch["document"].take(doc_idx),
                    "line_no": (
                        non_empty - doc_lines.offsets.to_numpy()[doc_idx]
                    ).astype(np.int32),
                    "text": pc.utf8_rtrim(lines, " "),
                    "high": high,
                    "low": low,
                    "blocks": pa.ListArray.from_arrays(
                        np.arange(len(lines) + 1) * n_blocks, blocks
                    ),
                }
            )

    keyed_docs = docs.select(_document_key().alias("document"), "text")
    key_type = keyed_docs.schema["document"].dataType.simpleString()
    lines = keyed_docs.mapInArrow(
        fingerprint_lines,
        f"document {key_type}, line_no int, text string, high long, low long, blocks array<long>",
    )
    return lines.withColumns(
        {"node": monotonically_increasing_id(), "length": length("text")}
    )


def _max_edit_distance(similarity: float, length_a: Column, length_b: Column) -> Column:
    return floor(greatest(length_a, length_b) * (1 - similarity) + 1e-9)


def _verify_pairs(
    candidates: DataFrame, similarity: float, pairs: DataFrame
) -> DataFrame:
    def filter_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (
                batch[name].to_pylist() for name in ("text_a", "text_b", "limit")
            )
            yield batch.select(["a", "b"]).filter(
                pa.array(map(within_edits, *columns), pa.bool_())
            )

    limit = _max_edit_distance(similarity, length("text_a"), length("text_b"))
    return (
        with_endpoint_values(pairs, candidates, "text")
        .withColumn("limit", limit)
        .mapInArrow(filter_matches, "a long, b long")
    )


def _complete(
    groups: DataFrame,
    lines: DataFrame,
    duplicates: DataFrame,
    similarity: float,
    scratch: Scratch,
) -> DataFrame:
    """Recompute ``groups`` after adding links between similar lines that share no SimHash block."""
    lines = lines.select("node", "text", "length")
    maybe_grouped = build_bitmap_filter(
        groups.select("node").unionByName(duplicates.select("node")), "node"
    )
    grouped = scratch.store(
        with_component(
            lines.filter(maybe_grouped).join(duplicates, "node", "left_anti"), groups
        )
    )
    unique_lines = grouped.unionByName(
        lines.filter(~maybe_grouped).withColumn("group", col("node"))
    )
    links = link_groups_by_edit_distance(
        unique_lines, similarity, within_edits, scratch
    )
    return find_connected_components(
        links.unionByName(groups.selectExpr("node AS a", "group AS b")), scratch
    )


def _find_duplicate_lines(
    docs: DataFrame, similarity: float, n_blocks: int, block_bits: int
) -> DataFrame:
    """Return the ``dropped`` line numbers per ``document``: all but the first occurrence in each group."""

    def passes_length_filter(one: Column, other: Column) -> Column:
        return F.abs(one - other) <= _max_edit_distance(similarity, one, other)

    with Scratch(docs.sparkSession) as scratch:
        lines = scratch.store(_extract_line_occurrences(docs, n_blocks, block_bits))
        hash_counts = lines.groupBy("high", "low").agg(
            F.min("node").alias("original"), count("*").alias("copies")
        )
        duplicates = lines.join(
            scratch.store(hash_counts.filter("copies > 1")), ["high", "low"]
        )
        duplicates = scratch.store(
            duplicates.filter("node != original").select("node", "original")
        )

        unique_lines = scratch.store(
            lines.join(duplicates, "node", "left_anti").select("node", "blocks")
        )
        postings = filter_shared_buckets(
            unique_lines.select("node", posexplode("blocks").alias("rank", "bucket")),
            scratch,
        )
        buckets = scratch.store(
            postings.groupBy("node").agg(collect_list("bucket").alias("buckets"))
        )
        candidates = scratch.store(
            lines.select("node", "text")
            .filter(build_bitmap_filter(buckets, "node"))
            .join(buckets, "node")
        )
        postings = candidates.selectExpr(
            "explode(buckets) AS bucket",
            "node",
            "-size(buckets) AS rank",
            "length(text) AS traits",
        )
        verify = partial(_verify_pairs, candidates, similarity)
        groups = link_buckets(
            scratch.store(postings), passes_length_filter, verify, scratch
        ).groups
        groups = _complete(groups, lines, duplicates, similarity, scratch)

        duplicate_groups = with_component(
            duplicates.toDF("copy", "node"), groups
        ).select(col("copy").alias("node"), "group")
        non_roots = groups.unionByName(duplicate_groups)
        members = non_roots.unionByName(
            non_roots.selectExpr("group AS node", "group").distinct()
        )
        positions = lines.select("node", struct("document", "line_no").alias("place"))
        members = scratch.store(members.join(positions, "node"))
        first_positions = scratch.store(
            members.groupBy("group").agg(F.min("place").alias("first"))
        )
        to_drop = (
            members.join(first_positions, "group")
            .filter("place != first")
            .select("place.*")
        )
        return materialize(
            to_drop.groupBy("document").agg(
                sort_array(collect_set("line_no")).alias("dropped")
            )
        )


def dedup_lines(
    docs: DataFrame, similarity: float = 0.9, n_blocks: int = 6, block_bits: int = 32
) -> DataFrame:
    """Deduplicate similar lines, keeping each group's first occurrence by ``doc_id`` and then line number.

    Texts are split on line feeds, and lines are compared on their lower-case alphanumeric tokens. Similarity is
    ``1 - edit_distance / max_length``. Every pair that meets ``similarity`` is grouped together; the block settings
    only affect performance. Unrelated lines collide on a block about once in ``2 ** block_bits`` pairs, so set
    ``block_bits`` (at most 56) a few bits above log2 of the line count.

    Returns one row per input row with ``doc_id``, ``n_lines``, the zero-based ``dropped`` line numbers and the
    remaining ``text``. Lines without letters or digits are always kept. Null texts stay null and have zero lines.
    Rows with the same id and text are treated as one document and get the same result. Null ids sort last. Other
    columns are ignored, and empty input returns an empty result.
    """
    if not (0 < block_bits <= 56 and 0 < n_blocks <= 128):
        raise ValueError("a SimHash has 1 to 128 blocks of 1 to 56 bits")
    if not 0 < similarity <= 1:
        raise ValueError("the similarity is above 0 and at most 1")
    df = docs.select("doc_id", "text", _document_key().alias("document"))
    df = df.join(
        _find_duplicate_lines(docs, similarity, n_blocks, block_bits),
        "document",
        "left",
    ).select(
        "doc_id",
        split("text", "\n").alias("lines"),
        coalesce("dropped", array()).alias("dropped"),
    )
    bounds = array_prepend("dropped", -1), array_append("dropped", size("lines"))
    retained_slices = zip_with(
        *bounds, lambda lower, upper: F.slice("lines", lower + 2, upper - lower - 1)
    )
    return df.select(
        "doc_id",
        coalesce(array_size("lines"), lit(0)).cast("long").alias("n_lines"),
        "dropped",
        array_join(flatten(retained_slices), "\n").alias("text"),
    )
