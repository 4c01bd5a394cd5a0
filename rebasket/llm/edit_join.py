"""Edit-distance similarity join between groups of lines, using filters with no false negatives.

An edit changes at most one of a line's disjoint q-grams. Given any ``k + n`` of them, a line within ``k`` edits
therefore contains ``n`` unchanged, each shifted by at most ``k / 2`` characters relative to the middle of the line.
Lines are partitioned by length into tiles. A task indexes the rarest q-grams of one tile, and every line that is
shorter by no more than the allowed edit distance probes that index with all its substrings.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
)

from rebasket.llm import text_arrays as arrays
from rebasket.llm.tables import compute_group_count
from rebasket.sources.scratch import Scratch

WithinEdits = Callable[[str, str, int], bool]

_KEY_BITS = 44
_LOOKUP_BYTES = 1 << 17
_HITS_PER_BATCH = 1 << 19


def _max_edit_distance(similarity: float, lengths: np.ndarray) -> np.ndarray:
    return np.minimum(
        np.floor(lengths * (1 - similarity) + 1e-9).astype(np.int64), lengths - 1
    )


def _encode_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash each character to a byte and return 8-byte sliding windows, text lengths and character histograms."""
    data, lengths, histograms = [], [], []
    for row_slice in arrays.slice_by_bytes(texts, max_bytes=_LOOKUP_BYTES):
        code_points, offsets = arrays.to_code_points(texts[row_slice])
        data.append((code_points ^ code_points >> 8).astype(np.uint8))
        lengths.append(np.diff(offsets))
        bins = np.repeat(32 * np.arange(len(offsets) - 1), lengths[-1]) + (
            data[-1] & 31
        )
        histograms.append(
            np.minimum(np.bincount(bins, minlength=32 * len(lengths[-1])), 127).astype(
                np.int8
            )
        )
    data = np.concatenate([*data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) - 8, "<u8", data, strides=1)
    return windows, np.concatenate(lengths), np.concatenate(histograms).reshape(-1, 32)


def _hash_windows(
    windows: np.ndarray, width: int, position_buckets: np.ndarray
) -> np.ndarray:
    """Hash the first ``width`` characters of each window together with its position bucket within the line."""
    keys = windows & np.uint64((1 << 8 * width) - 1)
    keys += position_buckets.view(np.uint64) * np.uint64(0xD1342543DE82EF95)
    keys *= np.uint64(0x9E3779B97F4A7C15)
    return (keys >> np.uint64(64 - _KEY_BITS)).view(np.int64)


class _TileIndex:
    """Inverted q-gram index of a tile. Entries with the same key and group form a run that can be skipped at once."""

    def __init__(self, lines: pa.Table, similarity: float):
        self.texts = lines["text"].combine_chunks()
        self.groups = lines["group"].to_numpy()
        windows, self.lengths, self.tallies = _encode_byte_windows(self.texts)
        self.limits = _max_edit_distance(similarity, self.lengths)
        widths = np.minimum(self.lengths // (self.limits + 1), 8)
        min_unchanged = self.lengths // widths - self.limits
        self.needed = np.minimum(min_unchanged, 2 + min_unchanged // 4)

        self.shapes = []
        entries = [(np.zeros(0, np.int64), np.zeros(0, np.int32))]
        for width in np.unique(widths[self.limits > 0]).tolist():
            selected = np.flatnonzero((widths == width) & (self.limits > 0))
            bucket_width = 2 * int(self.limits[selected].max())
            self.shapes.append((width, bucket_width, self.lengths[selected].max()))
            entries += self._entries(
                windows,
                selected[np.argsort(self.groups[selected])],
                width,
                bucket_width,
            )
        keys, line_ids = map(np.concatenate, zip(*entries))
        del entries
        key_order = np.argsort(keys, kind="stable")
        keys = keys[key_order]
        self.owners = line_ids[key_order]
        run_starts = np.flatnonzero(
            arrays.run_start_mask(keys)
            | arrays.run_start_mask(self.groups[self.owners])
        )
        self.keys = keys[run_starts]
        self.runs = np.append(run_starts, len(keys)).astype(np.int32)
        self.shift = _KEY_BITS - (2 * len(run_starts)).bit_length()
        self.slots = np.zeros((1 << _KEY_BITS - self.shift) + 1, np.int32)
        np.add.at(self.slots, (self.keys >> self.shift) + 1, np.int32(1))
        np.cumsum(self.slots, out=self.slots)
        self.present = np.zeros(4 << _KEY_BITS - self.shift, bool)
        self.present[self.keys >> self.shift - 2] = True

    def _entries(
        self, windows: np.ndarray, lines: np.ndarray, width: int, bucket_width: int
    ) -> list[tuple]:
        """Return keys and line ids for each line's rarest q-grams, in the one or two buckets edits can move them to."""
        n_grams = self.lengths[lines] // width
        line_ids = np.repeat(lines.astype(np.int32), n_grams)
        gram_indices = arrays.concat_ranges(0, n_grams)
        grams = windows[
            arrays.lengths_to_offsets(self.lengths)[line_ids] + width * gram_indices
        ]
        bins = (
            _hash_windows(grams, width, np.zeros(1, np.int64))
            >> _KEY_BITS - len(grams).bit_length()
        )
        rarest = np.argsort(
            np.repeat(np.arange(len(lines)) << 32, n_grams) | np.bincount(bins)[bins],
            kind="stable",
        )
        rarest = rarest[gram_indices < (self.limits + self.needed)[line_ids]]
        line_ids, grams = line_ids[rarest], grams[rarest]
        # Positions are measured in half characters from the middle of the line.
        positions = 2 * width * gram_indices[rarest] - self.lengths[line_ids]
        low = (positions - self.limits[line_ids]) // bucket_width
        high = (positions + self.limits[line_ids]) // bucket_width
        spans_buckets = low != high
        return [
            (_hash_windows(grams, width, low), line_ids),
            (
                _hash_windows(grams[spans_buckets], width, high[spans_buckets]),
                line_ids[spans_buckets],
            ),
        ]

    def _matching_runs(
        self, windows: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (probe line, run) pairs where the run's key matches a substring, ordered by probe line."""
        probe_ids = np.repeat(np.arange(len(lengths)), lengths)
        matches = [np.zeros(0, np.int64)]
        positions = np.arange(0, 2 * len(windows), 2) - np.repeat(
            2 * np.cumsum(lengths) - lengths, lengths
        )
        for width, bucket_width, max_length in self.shapes:
            if lengths.min() <= max_length:
                keys = _hash_windows(windows, width, positions // bucket_width)
                hits = np.flatnonzero(self.present.take(keys >> self.shift - 2))
                matches.append(probe_ids[hits] << _KEY_BITS | keys[hits])
        matches = np.sort(np.concatenate(matches))
        matches = matches[arrays.run_start_mask(matches)]
        keys = matches & (1 << _KEY_BITS) - 1
        slot_starts = self.slots[keys >> self.shift]
        n_runs = self.slots[(keys >> self.shift) + 1] - slot_starts
        runs = arrays.concat_ranges(slot_starts, n_runs)
        is_match = self.keys[runs] == np.repeat(keys, n_runs)
        return np.repeat(matches >> _KEY_BITS, n_runs)[is_match], runs[is_match]

    def candidates(
        self, texts: pa.Array, groups: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield candidate (probe, indexed) line pairs where the indexed line is in another group and is no shorter."""
        windows, lengths, histograms = _encode_byte_windows(texts)
        probe_ids, runs = self._matching_runs(windows, lengths)
        run_starts = self.runs[runs]
        n_hits = (self.runs[runs + 1] - run_starts) * (
            self.groups[self.owners[run_starts]] != groups[probe_ids]
        )
        probe_starts = np.flatnonzero(arrays.run_start_mask(probe_ids))
        batch_starts = probe_starts[
            arrays.run_start_mask(
                arrays.lengths_to_offsets(n_hits)[probe_starts] // _HITS_PER_BATCH
            )
        ].tolist()
        for batch in map(slice, batch_starts, [*batch_starts[1:], len(runs)]):
            probe = np.repeat(probe_ids[batch], n_hits[batch])
            indexed = self.owners[
                arrays.concat_ranges(run_starts[batch], n_hits[batch])
            ]
            pairs, n_shared = np.unique(probe << 32 | indexed, return_counts=True)
            pairs = pairs[n_shared >= self.needed[pairs & 0xFFFFFFFF]]
            probe, indexed = pairs >> 32, pairs & 0xFFFFFFFF
            length_diff = self.lengths[indexed] - lengths[probe]
            length_ok = (length_diff >= 0) & (length_diff <= self.limits[indexed])
            probe = probe[length_ok]
            indexed = indexed[length_ok]
            # Histogram filter: each edit removes at most one of a line's excess characters.
            histogram_ok = (
                np.maximum(self.tallies[indexed] - histograms[probe], 0).sum(axis=1)
                <= self.limits[indexed]
            )
            yield from zip(probe[histogram_ok].tolist(), indexed[histogram_ok].tolist())


def _find_root(parents: dict[int, int], group: int) -> int:
    while group in parents:
        parents[group] = parents.get(parents[group], parents[group])
        group = parents[group]
    return group


def _split_by_tile_and_role(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        tile_roles = (
            2 * batch["tile"].to_numpy()
            + pc.cast(batch["visiting"], pa.int64()).to_numpy()
        )
        run_starts = np.flatnonzero(arrays.run_start_mask(tile_roles)).tolist()
        for start, end in zip(run_starts, [*run_starts[1:], len(batch)]):
            yield tile_roles[start], batch[start:end]


def _link_tiles(
    similarity: float, within_edits: WithinEdits, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index and self-join each tile's own lines, which arrive first, then match its probe lines against the index."""
    index, indexed_tile_id, parents = None, None, {}
    for tile_role, tile_batches in groupby(
        _split_by_tile_and_role(batches), itemgetter(0)
    ):
        (tile_id, is_probe), tile_batches = divmod(tile_role, 2), map(
            itemgetter(1), tile_batches
        )
        if not is_probe:
            tile_batches = list(tile_batches)
            index = _TileIndex(pa.Table.from_batches(tile_batches), similarity)
            indexed_tile_id = tile_id
            parents = {}
        if tile_id != indexed_tile_id:
            continue
        for batch in arrays.split_batches(tile_batches, _LOOKUP_BYTES):
            texts = batch["text"]
            groups = batch["group"].to_numpy()
            links = []
            for probe, indexed in index.candidates(texts, groups):
                a = _find_root(parents, groups.item(probe))
                b = _find_root(parents, index.groups.item(indexed))
                if a != b and within_edits(
                    texts[probe].as_py(),
                    index.texts[indexed].as_py(),
                    index.limits.item(indexed),
                ):
                    parents[max(a, b)] = min(a, b)
                    links.append((a, b))
            if links:
                endpoints = list(chain.from_iterable(links))
                yield pa.record_batch({"a": endpoints[::2], "b": endpoints[1::2]})


def link_groups_by_edit_distance(
    lines: DataFrame,
    similarity: float,
    within_edits: WithinEdits,
    scratch: Scratch,
    tile_characters: int = 12_000_000,
) -> DataFrame:
    """Return materialized links (``a``, ``b``) that connect the same groups as an all-pairs comparison of lines.

    ``lines`` has distinct, non-empty ``text`` values, with their ``length`` and existing ``group``.
    ``within_edits`` checks whether two texts are within a given edit distance. ``tile_characters`` limits memory
    per task and does not affect the result. Tiles are shuffled in waves to limit disk usage.
    """
    spark = lines.sparkSession
    # Safe to collect: a corpus of n characters has fewer than sqrt(2 n) distinct line lengths.
    counts = lines.groupBy("length").count().toArrow().sort_by("length")
    if not len(counts):
        return lines.selectExpr("group AS a", "group AS b")
    lengths = counts["length"].to_numpy().astype(np.int64)
    offsets = arrays.lengths_to_offsets(lengths * counts["count"].to_numpy())
    n_tiles = compute_group_count(int(offsets[-1]), tile_characters, spark)
    tile_size = -(-int(offsets[-1]) // n_tiles)
    probe_ends = (lengths - _max_edit_distance(similarity, lengths)).searchsorted(
        lengths, "right"
    )
    extents = np.diff(offsets)
    last_tiles = (offsets[probe_ends] - 1) // tile_size
    tile_ranges = spark.createDataFrame(
        pa.table(
            {
                "length": lengths,
                "start": offsets[:-1],
                "extent": extents,
                "last": last_tiles,
            }
        )
    )
    index_tile = expr(f"(start + pmod(xxhash64(text), extent)) DIV {tile_size}")
    tiled_lines = lines.join(broadcast(tile_ranges), "length").withColumn(
        "home", index_tile
    )

    parallelism = spark.sparkContext.defaultParallelism
    avg_fanout = np.average(last_tiles - offsets[:-1] // tile_size + 1, weights=extents)
    tiles_per_wave = parallelism * max(int(n_tiles / avg_fanout) // parallelism, 1)
    wave_links = []
    for first_tile in range(0, n_tiles, tiles_per_wave):
        low = greatest("home", lit(first_tile))
        high = least("last", lit(first_tile + tiles_per_wave - 1))
        wave = tiled_lines.filter(low <= high).withColumn(
            "tile", explode(sequence(low, high))
        )
        wave = wave.selectExpr(
            "tile", "tile != home AS visiting", "length", "group", "text"
        )
        wave = wave.repartitionById(
            tiles_per_wave, (col("tile") - first_tile).cast("int")
        )
        wave = wave.sortWithinPartitions("tile", "visiting", "length")
        wave_links.append(
            scratch.store(
                wave.mapInArrow(
                    partial(_link_tiles, similarity, within_edits), "a long, b long"
                )
            )
        )
    return reduce(DataFrame.unionByName, wave_links)
