"""Corpus-level jobs that run each operator on a full table and replace large outputs with hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from rebasket.llm import byte_bpe
from rebasket.llm.exact_dedup import group_exact_duplicates
from rebasket.llm.jaccard_join import find_near_duplicates
from rebasket.llm.language_id import fit_language_identifier
from rebasket.llm.line_dedup import dedup_lines
from rebasket.llm.packing import tokenise_and_split, pack_pieces
from rebasket.llm.pretokens import resolve_tokenizer_file
from rebasket.llm.secret_scan import fit_secret_scanner
from rebasket.llm.substring_dedup import remove_duplicate_substrings
from rebasket.llm.tables import read_table
from rebasket.llm.top_k import quantize, find_top_k_matches
from rebasket.llm.toxicity import fit_toxicity_model


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the row to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. One fifth of the documents is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = fit_toxicity_model(
        docs.filter(~held_out), read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack tokenised documents into 1,024-token training sequences and return the position of each piece."""
    pieces = tokenise_and_split(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_file("byte_bpe_50k.json", tokenizer_dir),
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word spans and return each document's word counts and a hash of the remaining text."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_words=35
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and rejection flag. One third is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    predictions = fit_language_identifier(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier corpus lines, returning their line numbers and a hash of the remaining text."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        size("dropped").cast("long").alias("n_removed"),
        col("dropped").alias("removed_lines"),
        sha2("text", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace and flag the one to keep in each group."""
    return group_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "level", "name"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its connected component's minimum id (Jaccard >= 0.85 on four-word shingles)."""
    duplicates = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )
    return duplicates.members.select("doc_id", "n_shingles", "component_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by inner product for every 100th vector, quantized to steps of 1/1024."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantize(col("embedding"), 1024)
    )
    return find_top_k_matches(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and hashes of its token ids and decoded text."""
    ranks = byte_bpe.read_ranks(
        resolve_tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    ids = col("token_ids")
    return byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(byte_bpe.as_uint32(ids, ranks), 256).alias("ids_sha256"),
        sha2(byte_bpe.decode(ids, ranks), 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations of credentials in each document and a hash of the redacted text."""
    docs = read_table(spark, data_dir, "documents")
    return (
        fit_secret_scanner(docs)
        .scan(docs)
        .select(
            "doc_id",
            "n_candidates",
            size("secrets").alias("n_secrets"),
            "secrets",
            sha2("redacted", 256).alias("redacted_sha256"),
        )
    )
