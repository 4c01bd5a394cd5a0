import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import chain

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from rebasket.llm import jobs
from rebasket.llm.bin_search import best_fit_decreasing, improve_by_local_search
from rebasket.llm.byte_bpe import read_ranks
from rebasket.llm.packing import assemble_sequences, tokenise_and_split, pack_pieces
from rebasket.llm.pretokens import resolve_tokenizer_file
from rebasket.llm.tables import read_table
from rebasket.llm.tokenizer import byte_level_ranks
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, make_documents
from tests.llm.test_byte_bpe import edge_case_texts


def expected_pieces(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(tokenizer_name)))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            piece = token_ids[max(end - capacity, 0) : end]
            yield doc_id, piece_index, end - len(piece), len(piece), struct.pack(
                f"<{len(piece)}I", *piece
            )


def count_sequences(pieces, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_match_reference_token_ids(spark, name):
    rows = [
        *enumerate(edge_case_texts()),
        *EDGE_CASE_ROWS,
        (-1, "a <|endoftext|> b"),
        (-2, " a" * 15),
        (-3, " a" * 16),
    ]
    pieces_df = tokenise_and_split(
        make_documents(spark, rows), resolve_tokenizer_file(name), capacity=16
    )
    assert row_multiset(pieces_df) == row_multiset(expected_pieces(rows, name, 16))


def test_extracts_ranks_only_from_plain_byte_level_tokenizer():
    byte_bpe_json, word_bpe_json = (
        resolve_tokenizer_file(name).read_text()
        for name in ("byte_bpe_50k.json", "word_bpe_49k.json")
    )
    assert byte_level_ranks(byte_bpe_json) == read_ranks(
        resolve_tokenizer_file("byte_bpe_50k.tiktoken")
    )
    assert byte_level_ranks(word_bpe_json) is None


def test_splits_single_very_long_word(spark):
    rows = [(1, "ab" * 200_000), (2, " " * 100_000)]
    pieces_df = tokenise_and_split(
        make_documents(spark, rows), resolve_tokenizer_file("byte_bpe_50k.json")
    )
    assert row_multiset(pieces_df) == row_multiset(
        expected_pieces(rows, "byte_bpe_50k.json", 1024)
    )


@pytest.mark.parametrize(
    "bins",
    [
        [[7], [3], [10]],
        [[5, 4], [5, 3], [3]],
        [[6, 1, 1], [4, 3], [5]],
        [[6, 3], [2, 2, 4], [3]],
    ],
    ids=["move", "one for one", "two for one", "one for two"],
)
def test_local_search_eliminates_a_bin(bins):
    assert [sum(lengths) for lengths in improve_by_local_search(bins, 10)] == [10, 10]


def test_local_search_improves_on_best_fit_and_preserves_items():
    rng = random.Random(5)
    lengths = [rng.randint(250, 500) for _ in range(3000)]
    initial_bins = best_fit_decreasing(lengths, 1024)
    improved_bins = improve_by_local_search(initial_bins, 1024)
    assert (
        Counter(chain(*improved_bins)) == Counter(lengths)
        and max(map(sum, improved_bins)) <= 1024
    )
    assert len(improved_bins) < 0.96 * len(initial_bins)


def test_sharded_packing_is_near_optimal_and_preserves_columns(spark):
    rng = random.Random(6)
    rows = [(rng.choice([None, 7, n]), rng.randint(1, 60)) for n in range(3000)] + [
        (1, 100)
    ] * 5
    pieces_df = make_documents(spark, rows, "doc_id long, length long").withColumn(
        "offset", lit("stray")
    )
    packed = pack_pieces(pieces_df, 100, shard_pieces=100).collect()
    assert row_multiset(
        (piece.doc_id, piece.length, piece.item) for piece in packed
    ) == row_multiset((*row, "stray") for row in rows)
    assert (
        count_sequences(packed, 100) <= 1.01 * sum(length for _, length in rows) / 100
    )


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    packed_df = pack_pieces(
        tokenise_and_split(
            make_documents(spark, EDGE_CASE_ROWS),
            resolve_tokenizer_file("byte_bpe_50k.json"),
            16,
        ),
        16,
    )
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(
            piece.token_ids
        )


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_pieces(
            tokenise_and_split(
                make_documents(spark, []), resolve_tokenizer_file("byte_bpe_50k.json")
            )
        ).count()
        == 0
    )


def test_packed_sequences_job_packs_all_pieces_near_lower_bound(spark, larger_dir):
    rows = read_table(spark, larger_dir, "documents").select("doc_id", "text").collect()
    packed = jobs.packed_sequences(spark, larger_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(rows, "byte_bpe_50k.json", 1024)
    ]
    assert row_multiset(piece[:5] for piece in packed) == row_multiset(expected)
    assert (
        count_sequences(packed, 1024)
        <= 1.01 * sum(piece.length for piece in packed) / 1024
    )
