"""Applying a tokenizer file to batches of texts, inside a task."""

import json
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from rebasket.llm import pretokens
from rebasket.llm import text_arrays as arrays

# Merging by rank takes time with the square of a word's length, so longer chunks are left to the general path.
_MAX_FAST_CHUNK_LENGTH = 50_000


def byte_level_ranks(definition: str) -> dict[bytes, int] | None:
    """The ids of a plain byte-level BPE whose merges are in the order of their ids; None for any other tokenizer."""
    parts = json.loads(definition)
    model = parts["model"]
    splitter = parts["pre_tokenizer"] or {}
    by_pattern = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex")
        and not splitter["add_prefix_space"]
    )
    additions = [not token["special"] for token in parts["added_tokens"]]
    additions += [
        parts["normalizer"],
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
    ]
    if not by_pattern or any(additions) or "merges" not in model:
        return None
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    # The vocabulary spells printable bytes as themselves, and the others as the characters from U+0100 on.
    hidden = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    as_byte = dict(enumerate(hidden, 0x100))
    singles = [
        chr(0x100 + hidden.index(byte) if byte in hidden else byte)
        for byte in range(256)
    ]
    ids = [model["vocab"].get(token) for token in singles + merged]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    return {
        token.translate(as_byte).encode("latin-1"): rank
        for token, rank in zip(singles + merged, ids)
    }


def _flatten_with_offsets(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(lists), "<i4"), arrays.lengths_to_offsets(
        list(map(len, lists))
    )


class BatchEncoder:
    """Gives the ids that the tokenizer of ``definition`` gives, taking the names of special tokens as plain text.

    With its ``byte_level_ranks`` it does so several times faster, by encoding each distinct chunk of a batch once.
    """

    def __init__(self, definition: str, ranks: dict[bytes, int] | None):
        self._definition, self._ranks = definition, ranks

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _by_rank(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        ranks = self._ranks
        encoding = tiktoken.Encoding(
            "file",
            pat_str=pretokens.SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return encoding, np.bincount(
            list(ranks.values()), list(map(len, ranks))
        ).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets between texts. The texts must be valid UTF-8."""
        if self._ranks:
            chunks = pretokens.chunks(texts)
            data, offsets = arrays.to_utf8_buffers(chunks.vocabulary)
            if np.diff(offsets).max(initial=0) <= _MAX_FAST_CHUNK_LENGTH:
                return pretokens.concat_token_ids(
                    chunks, self._encode_chunks(data, offsets)
                )
        whole = (
            self._general.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return _flatten_with_offsets([encoding.ids for encoding in whole])

    def _encode_chunks(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The ids of each chunk as bytes. A call costs more than a chunk, so many chunks go in as one text."""
        encoding, token_bytes = self._by_rank
        runs = arrays.from_utf8_buffers(
            data, pretokens.required_boundaries(data, offsets)
        )
        ids, _ = _flatten_with_offsets(
            list(map(encoding.encode_ordinary, runs.to_pylist()))
        )
        return arrays.from_utf8_buffers(
            ids,
            4 * arrays.lengths_to_offsets(token_bytes[ids]).searchsorted(offsets),
            pa.binary(),
        )
