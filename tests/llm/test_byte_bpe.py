import hashlib
import random
import struct

import pytest
import tiktoken
from pyspark.sql.functions import col

from rebasket.llm import byte_bpe, jobs
from rebasket.llm.pretokens import SPLIT_PATTERN, resolve_tokenizer_file
from rebasket.llm.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_documents,
    physical_plan,
)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(resolve_tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library_ids(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def edge_case_texts():
    rng = random.Random(4)
    fragments = [
        *" \n\t\r\x1c\x85\xa0 　aé1²'.中🙂",
        " ",
        " ",
        "'s",
        "'ll",
        "the",
        "ing",
        "...",
        "́",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(600)]
    return texts + [
        "a" * 20_001,
        " " * 999,
        "".join(rng.choices("etaoin", k=1500)),
        "long text. " * 50_000,
    ]


@pytest.mark.parametrize("max_table_words", [0, 40, 100_000])
def test_encoding_matches_tiktoken_and_round_trips(
    spark, ranks, library_ids, max_table_words
):
    rows = [*enumerate(edge_case_texts()), *EDGE_CASE_ROWS]
    encoded_df = byte_bpe.encode(make_documents(spark, rows), ranks, max_table_words)
    actual = encoded_df.withColumn(
        "decoded", byte_bpe.decode(col("token_ids"), ranks)
    ).collect()
    assert row_multiset(
        (doc_id, tuple(ids), bytes(decoded)) for doc_id, ids, decoded in actual
    ) == row_multiset(
        (doc_id, tuple(library_ids(text)), (text or "").encode())
        for doc_id, text in rows
    )


def test_bpe_merges_map_each_vocab_token_to_its_id_without_python_udfs(spark, ranks):
    vocab_df = make_documents(
        spark, [item for item in ranks.items() if item[0]], "word binary, id int"
    )
    merged_df = vocab_df.select(
        "id", byte_bpe.apply_bpe_merges(col("word"), ranks).alias("ids")
    )
    assert "Python" not in physical_plan(merged_df)
    assert all(ids == [token_id] for token_id, ids in merged_df.collect())


def test_encode_handles_empty_input(spark, ranks):
    assert byte_bpe.encode(make_documents(spark, []), ranks).collect() == []


def test_job_hashes_token_ids_and_decoded_text(spark, sample_dir, library_ids):
    def build_expected_row(doc_id, text):
        ids = library_ids(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert row_multiset(jobs.token_round_trip(spark, sample_dir)) == row_multiset(
        build_expected_row(*row) for row in rows
    )
