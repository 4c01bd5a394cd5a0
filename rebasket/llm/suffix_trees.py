"""Distributed word-level suffix tree, partitioned into subtrees by variable-length prefix.

The top of the tree is found by counting: a prefix with too many suffixes is extended, any other becomes a subtree
root, and subtrees are assigned to groups that fit in memory (vertical partitioning; Mansour et al., 2011). Each task
builds its subtrees by sorting their leaves on the actual words rather than on hashes.

A node is *deep* if its path has at least ``depth`` words and it has at least two leaves. A repeat is maximal if it
cannot be extended in either direction: it *opens* at a leaf whose preceding word is unique within its deep node, and
it *closes* at a leaf that branches off alone at exactly that depth. Between the two, suffix links connect successive
deep nodes, so each subtree is only built to one word past ``depth`` and only emits those two boundaries.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, shiftrightunsigned

from rebasket.functions.counts import total
from rebasket.llm import text_arrays as arrays
from rebasket.sources.scratch import Scratch

# Hot prefixes are tracked by hash slot to bound the broadcast size. A collision only makes a prefix longer.
_SLOT_BITS = 24
_UNSPLITTABLE_GROUP = -1
_BOUNDARY_SCHEMA = "text_id long, position long, opens boolean"


def _prefix_lengths(depth: int) -> list[int]:
    return [1 << power for power in range((depth - 1).bit_length())] + [depth]


def _prefix_slots(prefixes: np.ndarray) -> np.ndarray:
    return (prefixes >> np.uint64(64 - _SLOT_BITS)).astype(np.int32)


def _hash_suffix_prefixes(
    words: arrays.TokenizedTexts, depth: int, hot_slots: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each suffix's start index and prefix hash, and the indices of suffixes that are hot at every level."""
    starts = arrays.concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - depth + 1, 0)
    )
    hashes = words.hashes()
    prefixes = np.zeros(len(starts), np.uint64)
    active = np.arange(len(starts))
    for level, length in enumerate(_prefix_lengths(depth)[: len(hot_slots) + 1]):
        prefixes[active] = arrays.window_hashes(hashes, length)[starts[active]]
        if level < len(hot_slots):
            active = active[
                arrays.find(hot_slots[level], _prefix_slots(prefixes[active]))
                < len(hot_slots[level])
            ]
    return starts, prefixes, active


def find_hot_prefixes(
    passages: DataFrame, depth: int, max_leaves: int
) -> list[np.ndarray]:
    """Return the hash slots of prefixes with more than ``max_leaves`` suffixes, for prefix lengths 1, 2, 4, etc."""

    def find_next_level(parent_levels: Broadcast) -> np.ndarray:
        def count_prefixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.split_batches(batches):
                _, prefixes, active = _hash_suffix_prefixes(
                    arrays.words(batch["text"]), depth, parent_levels.value
                )
                prefixes, counts = np.unique(prefixes[active], return_counts=True)
                yield pa.record_batch(
                    {"prefix": prefixes.view(np.int64), "count": counts}
                )

        counts = passages.select("text").mapInArrow(
            count_prefixes, "prefix long, count long"
        )
        hot = (
            counts.groupBy("prefix")
            .agg(F.sum("count").alias("count"))
            .filter(col("count") > max_leaves)
        )
        slots = hot.select(
            shiftrightunsigned("prefix", 64 - _SLOT_BITS).cast("int").alias("slot")
        ).distinct()
        return np.sort(slots.toArrow()["slot"].to_numpy())

    levels = []
    for _ in _prefix_lengths(depth):
        levels.append(
            find_next_level(passages.sparkSession.sparkContext.broadcast(levels))
        )
        if not len(levels[-1]):
            break
    return levels


def build_suffix_leaves(
    passages: DataFrame, depth: int, hot_slots: Broadcast, n_groups: int, groups: range
) -> DataFrame:
    """Return one row per suffix in ``groups``, with its ``path`` of ``depth`` words and the word on either side."""

    def extract_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words = arrays.words(batch["text"])
            starts, prefixes, unsplittable = _hash_suffix_prefixes(
                words, depth, hot_slots.value
            )
            group_ids = (prefixes % np.uint64(n_groups)).astype(np.int64)
            group_ids[unsplittable] = _UNSPLITTABLE_GROUP
            selected = np.flatnonzero(
                (group_ids >= groups.start) & (group_ids < groups.stop)
            )
            data, offsets = arrays.to_utf8_buffers(batch["text"])
            (first_byte, end_byte, _), text, word_rows = (
                arrays.word_spans(data, offsets),
                data.tobytes(),
                words.owners(),
            )
            for chunk in np.array_split(selected, len(selected) // 20_000 + 1):
                idx = starts[chunk]
                rows = word_rows[starts[chunk]]
                spans = zip(
                    first_byte[idx].tolist(), end_byte[idx + depth - 1].tolist()
                )
                before = pa.array(words.codes[idx - 1], mask=idx == words.bounds[rows])
                after = pa.array(
                    words.codes.take(idx + depth, mode="clip"),
                    mask=idx + depth == words.bounds[rows + 1],
                )
                yield pa.record_batch(
                    {
                        "group": group_ids[chunk],
                        "before": words.vocabulary.take(before),
                        "path": pa.array(
                            [text[start:end] for start, end in spans], pa.binary()
                        ),
                        "after": words.vocabulary.take(after),
                        "text_id": batch["text_id"].take(rows),
                        "position": batch["position"].to_numpy()[rows]
                        + idx
                        - words.bounds[rows],
                    }
                )

    return passages.mapInArrow(
        extract_leaves,
        "group long, before string, path binary, after string, text_id long, position long",
    )


def _has_unique_neighbour(
    node_ids: np.ndarray, neighbours: pa.ChunkedArray
) -> np.ndarray:
    """Return a mask of leaves whose neighbouring word is unique in their node. A passage boundary counts as unique."""
    codes = (
        neighbours.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
    )
    _, branch_ids, sizes = np.unique(
        node_ids * (len(node_ids) + 1) + codes, return_inverse=True, return_counts=True
    )
    return (sizes[branch_ids] == 1) | (codes < 0)


def _find_subtree_boundaries(group: pa.Table) -> pa.Table:
    """Sort a group's leaves by path, making each deep node a contiguous range, and return the repeat boundaries."""
    order = pc.sort_indices(group["path"].combine_chunks()).to_numpy()
    paths = group["path"].take(order)
    path_changed = pc.not_equal(paths[1:], paths[:-1]).to_numpy()
    node_ids = arrays.lengths_to_offsets(path_changed)
    is_deep = np.bincount(node_ids)[node_ids] > 1
    node_ids = node_ids[is_deep]
    leaves = group.drop_columns("path").take(order[is_deep])
    boundaries = []
    for side, opens in (("before", True), ("after", False)):
        positions = leaves.select(["text_id", "position"]).filter(
            _has_unique_neighbour(node_ids, leaves[side])
        )
        boundaries.append(
            positions.append_column("opens", pa.repeat(opens, len(positions)))
        )
    return pa.concat_tables(boundaries)


def _find_hot_node_boundaries(leaves: DataFrame, scratch: Scratch) -> DataFrame:
    """Find repeat boundaries for nodes too large for a single task, by counting the leaves of each branch."""
    deep_nodes = scratch.store(
        leaves.groupBy("path").count().filter("count > 1").select("path")
    )
    neighbours = leaves.selectExpr(
        "path",
        "text_id",
        "position",
        "stack(2, true, before, false, after) AS (opens, word)",
    )
    branches = neighbours.filter("word IS NOT NULL").groupBy("path", "opens", "word")
    counts = branches.agg(
        count("*").alias("n"),
        F.min("text_id").alias("text_id"),
        F.min("position").alias("position"),
    )
    boundaries = (
        counts.filter("n = 1").drop("n").unionByName(neighbours.filter("word IS NULL"))
    )
    return boundaries.join(deep_nodes, "path", "left_semi").select(
        "text_id", "position", "opens"
    )


def find_repeat_boundaries(
    passages: DataFrame,
    depth: int,
    leaves_per_group: int,
    bytes_per_pass: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the ``position`` of the first (``opens``) and last ``depth``-word window of each maximal repeat.

    ``passages`` is a materialized table of ``text_id``, ``text``, ``n_words`` and the ``position`` of the first word.
    Opening and closing boundaries alternate within a text. Groups hold about ``leaves_per_group`` suffixes and are
    processed in passes that shuffle about ``bytes_per_pass`` each, so the suffixes are never all on disk at once.
    """
    spark = passages.sparkSession
    n_suffixes = col("n_words") - depth + 1
    leaf_bytes = octet_length("text") / col("n_words") * (depth + 2)
    n_leaves, n_bytes = passages.agg(
        total(n_suffixes), total(n_suffixes * leaf_bytes)
    ).first()
    n_passes = int(n_bytes // bytes_per_pass) + 1
    groups_per_pass = max(
        n_leaves // (n_passes * leaves_per_group) + 1,
        2 * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    n_groups = n_passes * groups_per_pass

    levels = find_hot_prefixes(
        passages, depth, max(n_leaves // n_groups, min(leaves_per_group, 1000))
    )
    hot_slots = spark.sparkContext.broadcast(levels)
    boundaries = []
    for start in range(0, n_groups, groups_per_pass):
        leaves = build_suffix_leaves(
            passages, depth, hot_slots, n_groups, range(start, start + groups_per_pass)
        )
        boundaries.append(
            scratch.store(
                leaves.groupBy("group").applyInArrow(
                    _find_subtree_boundaries, _BOUNDARY_SCHEMA
                )
            )
        )
    if len(levels[-1]):
        hot_leaves = build_suffix_leaves(
            passages, depth, hot_slots, n_groups, range(_UNSPLITTABLE_GROUP, 0)
        )
        boundaries.append(_find_hot_node_boundaries(scratch.store(hot_leaves), scratch))
    return reduce(DataFrame.unionByName, boundaries)
