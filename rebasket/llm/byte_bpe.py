"""Byte-level BPE tokenizer that merges and decodes with Spark higher-order functions.

Texts are split into words, and the distinct words are counted. BPE merges are applied once per frequent word, and
the resulting size-limited lookup table is broadcast so that documents can be encoded without a shuffle. Words that
are too rare or too long for the table are encoded inline with the same merge expression.
"""

import base64
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_position,
    array_repeat,
    cbrt,
    col,
    concat,
    exists,
    flatten,
    isnotnull,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from rebasket.llm import pretokens
from rebasket.llm import text_arrays as arrays
from rebasket.llm.expressions import let, json_literal
from rebasket.llm.tables import select_most_frequent
from rebasket.sources.scratch import Scratch

_SHORT_WORD_BYTES = 48
_HASH_MULTIPLIER = 1021
_SLICE_BYTES = 4 << 20

Ranks = dict[bytes, int]


def read_ranks(path: str | Path) -> Ranks:
    """Read a rank file. Each line holds a base64-encoded token and its rank, which is also its token id."""
    lines = Path(path).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


def _build_pair_rank_lookup(ranks: Ranks) -> Callable[[Column, Column], Column]:
    """Build a lookup from a pair of token ids to the rank of the merged token, or null if there is none.

    Map lookups in Spark are linear scans, so the literal is an array of small hash buckets. There are at least as
    many buckets as ids, which makes the right id alone a unique key within each bucket.
    """
    mask = (1 << max(ranks.values()).bit_length()) - 1
    buckets = [{} for _ in range(mask + 1)]
    for token, rank in ranks.items():
        for left, right in (
            (ranks.get(token[:i]), ranks.get(token[i:])) for i in range(1, len(token))
        ):
            if left is not None and right is not None:
                buckets[(left * _HASH_MULTIPLIER + right) & mask][right] = rank
    maps = json_literal(buckets, "array<map<string, int>>").cast("array<map<int, int>>")
    return lambda left, right: maps[(left * _HASH_MULTIPLIER + right).bitwiseAND(mask)][
        right
    ]


def _merge_first(ids: Column, pair_ranks: Column, min_rank: Column) -> Column:
    def merge_at(merge_pos: Column) -> Column:
        def select_token(rank: Column, pos: Column) -> Column:
            return (
                when(pos < merge_pos, ids[pos])
                .when(pos > merge_pos, ids[pos + 1])
                .otherwise(rank)
            )

        return transform(pair_ranks, select_token)

    return let(array_position(pair_ranks, min_rank).cast("int") - 1, merge_at)


def _merge_all(ids: Column, pair_ranks: Column, min_rank: Column) -> Column:
    """Merge every pair with the lowest rank. A regex over per-pair markers resolves overlaps from left to right."""
    markers = array_join(
        transform(pair_ranks, lambda rank: when(rank == min_rank, "+")), "", "-"
    )
    markers = regexp_extract_all(
        regexp_replace(concat(markers, lit("-")), r"\+.", "LR"), lit("."), 0
    )
    merged = zip_with(
        ids,
        markers,
        lambda token, marker: when(marker == "L", min_rank).when(marker == "-", token),
    )
    return F.filter(merged, isnotnull)


def apply_bpe_merges(word: Column, ranks: Ranks) -> Column:
    """Encode a binary word as token ids: start from its bytes and repeatedly merge the lowest-ranked adjacent pair.

    For long words, all pairs with that rank are merged at once, which gives the same result in fewer steps.
    """
    get_pair_rank = _build_pair_rank_lookup(ranks)
    byte_ids = json_literal([ranks[bytes([byte])] for byte in range(256)], "array<int>")

    def build_state(ids: Column) -> Column:
        pair_ranks = transform(
            F.slice(ids, 2, size(ids)),
            lambda right, pos: get_pair_rank(ids[pos], right),
        )
        return struct(ids.alias("ids"), pair_ranks.alias("pair_ranks"))

    def run_step(state: Column, _: Column) -> Column:
        def merge(min_rank: Column) -> Column:
            args = state["ids"], state["pair_ranks"], min_rank
            merged = when(
                size(state["ids"]) <= _SHORT_WORD_BYTES, _merge_first(*args)
            ).otherwise(_merge_all(*args))
            return when(min_rank.isNull(), state).otherwise(let(merged, build_state))

        return let(array_min(state["pair_ranks"]), merge)

    def run_round(state: Column, round_no: Column) -> Column:
        """Run one round of merges. ``aggregate`` cannot exit early, so rounds grow and fully merged words skip them."""
        steps = array_repeat(
            lit(0),
            least(size(state["pair_ranks"]), _SHORT_WORD_BYTES * round_no * round_no),
        )
        return when(
            exists(state["pair_ranks"], isnotnull), aggregate(steps, state, run_step)
        ).otherwise(state)

    initial_ids = transform(
        split(F.decode(word, "ISO-8859-1"), ""), lambda byte: byte_ids[F.ascii(byte)]
    )
    rounds = sequence(
        lit(1), cbrt(length(word) * (3 / _SHORT_WORD_BYTES)).cast("int") + 1
    )
    return aggregate(rounds, let(initial_ids, build_state), run_round)["ids"]


def _split_words(chunks: pa.Array) -> arrays.TokenizedTexts:
    """Split each binary chunk into words with the pre-tokenization regex."""
    find_words = regex.compile(pretokens.SPLIT_PATTERN).findall
    matches = [
        find_words(chunk.decode(errors="replace")) for chunk in chunks.to_numpy(False)
    ]
    words = pa.array(matches, pa.list_(pa.string()))
    return arrays.dictionary_encode_tokens(
        words.values.cast(pa.binary()), words.offsets.to_numpy()
    )


def _count_words(docs: DataFrame) -> DataFrame:
    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, _SLICE_BYTES):
            chunks = pretokens.chunks(batch["text"])
            yield pa.record_batch(
                {"text": chunks.vocabulary, "count": np.bincount(chunks.codes)}
            )

    def split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _split_words(batch["text"])
            counts = batch["count"].take(words.owners())
            yield pa.record_batch(
                {"text": words.vocabulary.take(words.codes), "count": counts}
            )

    counts = docs.select("text")
    for map_func in (count_chunks, split_chunks):
        counts = (
            counts.mapInArrow(map_func, "text binary, count long")
            .groupBy("text")
            .agg(F.sum("count").alias("count"))
        )
    return counts.withColumnRenamed("text", "word")


def _build_word_table(
    docs: DataFrame, ranks: Ranks, max_words: int
) -> tuple[pa.Array, pa.Array]:
    """Return the frequent words and their token ids packed as bytes, plus a -1 sentinel entry for lookup misses."""
    with Scratch(docs.sparkSession) as scratch:
        counts = scratch.store(
            _count_words(docs).filter(length("word") <= _SHORT_WORD_BYTES)
        )
        words = select_most_frequent(counts, max_words).repartition(
            docs.sparkSession.sparkContext.defaultParallelism
        )
        table = words.select(
            "word", apply_bpe_merges(col("word"), ranks).alias("ids")
        ).toArrow()
    ids = np.append(pc.list_flatten(table["ids"]).to_numpy(), -1).astype("<i4")
    lengths = np.append(pc.list_value_length(table["ids"]).to_numpy(), 1)
    return table["word"].combine_chunks(), arrays.from_utf8_buffers(
        ids, 4 * arrays.lengths_to_offsets(lengths), pa.binary()
    )


def _look_up_words(
    texts: pa.Array, known_words: pa.Array, known_ids: pa.Array
) -> tuple[pa.ListArray, pa.ListArray]:
    """For each text, return the words missing from the table and the runs of ids before, between and after them."""
    chunks = pretokens.chunks(texts)
    words = _split_words(chunks.vocabulary)
    table_indices = (
        pc.index_in(words.vocabulary, known_words)
        .fill_null(len(known_words))
        .to_numpy()
    )
    chunk_ids, chunk_offsets = pretokens.concat_token_ids(
        words, known_ids.take(table_indices)
    )
    ids, offsets = pretokens.concat_token_ids(
        chunks, arrays.from_utf8_buffers(chunk_ids, 4 * chunk_offsets, pa.binary())
    )

    misses = np.flatnonzero(table_indices[words.codes] == len(known_words))
    missing_words = pa.ListArray.from_arrays(
        misses.searchsorted(words.bounds), words.vocabulary.take(words.codes[misses])
    )
    sentinel_pos = np.flatnonzero(ids < 0)
    sentinels_before = sentinel_pos.searchsorted(offsets)
    run_offsets = np.sort(
        np.concatenate(
            [offsets - sentinels_before, sentinel_pos - np.arange(len(sentinel_pos))]
        )
    )
    runs = pa.ListArray.from_arrays(run_offsets, np.delete(ids, sentinel_pos))
    return chunks.substitute(missing_words), pa.ListArray.from_arrays(
        sentinels_before + np.arange(len(offsets)), runs
    )


def encode(docs: DataFrame, ranks: Ranks, max_table_words: int = 500_000) -> DataFrame:
    """Tokenize each input row and return ``doc_id`` and ``token_ids``, without special tokens.

    ``max_table_words`` limits the size of the broadcast table and does not affect the result. Null or empty texts
    produce no tokens, and malformed UTF-8 is read as U+FFFD. Document ids may be null or non-unique, and duplicate
    rows are preserved. Other columns are ignored, and empty input produces an empty result.
    """
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must hold every single byte")
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        _build_word_table(docs, ranks, max_table_words)
    )

    def look_up_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, _SLICE_BYTES):
            missing_words, runs = _look_up_words(batch["text"], *broadcast_table.value)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "runs": runs, "rare": missing_words}
            )

    def append_encoded_word(run: Column, word: Column) -> Column:
        return when(word.isNull(), run).otherwise(
            concat(run, apply_bpe_merges(word, ranks))
        )

    df = docs.select(col("doc_id").cast("long"), "text")
    df = df.mapInArrow(
        look_up_batches, "doc_id long, runs array<array<int>>, rare array<binary>"
    )
    return df.select(
        "doc_id",
        flatten(zip_with("runs", "rare", append_encoded_word)).alias("token_ids"),
    )


def _concat_pieces(ids: Column, pieces: list[bytes]) -> Column:
    """Concatenate ``pieces[id]`` for each id. Casting to string lets Spark join them byte for byte in one step."""
    table = json_literal(
        [base64.b64encode(piece).decode() for piece in pieces], "array<binary>"
    ).cast("array<string>")
    return array_join(transform(ids, lambda token_id: table[token_id]), "").cast(
        "binary"
    )


def decode(ids: Column, ranks: Ranks) -> Column:
    """Decode an array of token ids to bytes. A null array returns null, and null ids are skipped."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return _concat_pieces(
        ids, [tokens_by_id.get(rank, b"") for rank in range(max(tokens_by_id) + 1)]
    )


def as_uint32(ids: Column, ranks: Ranks) -> Column:
    """Pack an array of token ids as little-endian 32-bit integers, the format that training loops memory-map."""
    return _concat_pieces(
        ids, [rank.to_bytes(4, "little") for rank in range(max(ranks.values()) + 1)]
    )
