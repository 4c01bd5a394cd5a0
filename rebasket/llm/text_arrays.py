"""Cutting and hashing a batch of texts with array operations, inside a task."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20


class TokenizedTexts(NamedTuple):
    """Texts cut into pieces: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """The number of the text that each piece is in."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each piece, the same in every batch."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )[self.codes]

    def substitute(self, lists: pa.ListArray) -> pa.ListArray:
        """One list per text, in which each piece is replaced by the list given for its vocabulary entry."""
        taken = lists.take(self.codes)
        return pa.ListArray.from_arrays(taken.offsets.take(self.bounds), taken.values)


def dictionary_encode_tokens(values: pa.Array, bounds: np.ndarray) -> TokenizedTexts:
    encoded = values.dictionary_encode()
    return TokenizedTexts(encoded.indices.to_numpy(), encoded.dictionary, bounds)


def slice_by_bytes(*columns: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive row ranges that each hold about ``max_bytes`` of text. No text is cut."""
    sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        for column in columns
    )
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(sizes) - sizes) // max_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches with about ``max_bytes`` in their ``text`` column."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], max_bytes=max_bytes):
            yield batch[rows]


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets between them. A null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.string()
) -> pa.Array:
    """The inverse of ``utf8``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True for the first value and for each that differs from the one before."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each run of bytes other than ASCII white space starts and ends, and the runs before each text."""
    inside = np.concatenate([[False], _is_word_byte(data), [False]])
    edge = inside[1:] != inside[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(edge & inside[1:])
    ends = np.flatnonzero(edge & inside[:-1])
    return starts, ends, np.searchsorted(starts, offsets)


def words(texts: pa.Array) -> TokenizedTexts:
    """Cut texts at ASCII white space."""
    data, offsets = to_utf8_buffers(texts)
    starts, ends, bounds = word_spans(data, offsets)
    letters = np.frombuffer(data.tobytes().translate(None, b" \t\n\v\f\r"), np.uint8)
    return dictionary_encode_tokens(
        from_utf8_buffers(letters, lengths_to_offsets(ends - starts)), bounds
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``utf8``, but in characters. Malformed bytes become U+FFFD."""
    decoded = [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_numpy(False)
    ]
    lengths = np.fromiter(map(len, decoded), np.int64, len(decoded))
    return np.frombuffer(
        "".join(decoded).encode("utf-32-le"), np.uint32
    ), lengths_to_offsets(lengths)


def translate(texts: pa.Array, replacement: Callable[[str], str]) -> pa.Array:
    """Replace each character by one other. ``replacement`` is called once per distinct character."""
    points, offsets = to_code_points(texts)
    present = np.concatenate(
        [np.arange(128), np.flatnonzero(np.bincount(points[points > 127]))]
    )
    table = np.zeros(present[-1] + 1, np.uint32)
    table[present] = [ord(replacement(chr(point))) for point in present]
    joined = str(table.take(points).data, "utf-32-le")
    cuts = offsets.tolist()
    return pa.array(
        [joined[start:end] for start, end in zip(cuts, cuts[1:])], pa.string()
    )


def lower_letter(character: str) -> str:
    """A letter or combining mark in lower case; a space for anything else."""
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """The runs of letters in each text, in lower case."""
    return words(translate(texts, lower_letter))


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """The SplitMix64 finaliser: for each seed another scrambling of the 64-bit integers, one to one."""
    values = values + np.uint64(0x9E3779B97F4A7C15 * (seed + 1) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive values, by the position of the first."""
    n_windows = max(len(values) - width + 1, 0)
    hashes = np.full(n_windows, width, np.uint64)
    for shift in range(width):
        hashes *= np.uint64(0xD1342543DE82EF95)
        hashes += values[shift : shift + n_windows]
    return splitmix64(hashes)


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The position of each wanted value in the sorted ``keys``; ``len(keys)`` for those that are not there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.searchsorted(keys, wanted)
    return np.where(keys.take(at, mode="clip") == wanted, at, len(keys))
