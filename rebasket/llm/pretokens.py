"""Split texts at boundaries that no byte-level token can span, so that each distinct chunk is encoded once."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa

from rebasket.llm import text_arrays as arrays

# The pre-tokenizer regex that the byte-level rank files were built with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes that rule out whitespace: all Unicode whitespace starts with 09-20, C2 or E1-E3.
_IS_VISIBLE_BYTE = np.zeros(256, bool)
_IS_VISIBLE_BYTE[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True


def resolve_tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return a tokenizer file's path in ``directory`` (default ``TOKENIZER_DIR``). Executors do not need the file."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def chunks(texts: pa.Array) -> arrays.TokenizedTexts:
    """Split before each space followed by a visible character, and around a single newline between visible characters.

    The byte-level split pattern starts a new match at each of these positions, and matches a chunk the same way in
    isolation as within its text. The chunks are binary.
    """
    data, offsets = arrays.to_utf8_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    spaces, newlines = (
        np.flatnonzero((data == byte) & ~is_boundary[1:]) for byte in b" \n"
    )
    newlines = newlines[
        _IS_VISIBLE_BYTE[data[newlines - 1]] & _IS_VISIBLE_BYTE[data[newlines + 1]]
    ]
    is_boundary[spaces[_IS_VISIBLE_BYTE[data[spaces + 1]]]] = is_boundary[newlines] = (
        is_boundary[newlines + 1]
    ) = True
    starts = np.flatnonzero(is_boundary)
    return arrays.dictionary_encode_tokens(
        arrays.from_utf8_buffers(data, starts, pa.binary()),
        np.searchsorted(starts, offsets),
    )


def required_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the chunk offsets that are needed to keep adjacent chunks from merging."""
    starts = offsets[:-1]
    is_implicit = (
        (data[starts] == 0x20)
        & (np.diff(offsets) > 1)
        & _IS_VISIBLE_BYTE[data.take(starts + 1, mode="clip")]
    )
    is_implicit[:1] = False
    return offsets[np.append(~is_implicit, True)]


def concat_token_ids(
    chunked_texts: arrays.TokenizedTexts, encoded: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 32-bit token ids and per-text offsets, given each dictionary entry's ids as bytes."""
    data, offsets = arrays.to_utf8_buffers(
        encoded.cast(pa.large_binary()).take(chunked_texts.codes)
    )
    return data.view("<i4"), offsets[chunked_texts.bounds] // 4
