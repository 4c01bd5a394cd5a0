"""Convert raw documents to packed training sequences: ``spark-submit corpus_pipeline.py --data DIR --out DIR``.

Each stage consumes the previous stage's output. Outputs are written to Parquet and read back, which limits
recomputation after executor loss to one stage and makes intermediate results inspectable. All stages but the last
preserve the input columns. See each operator for its handling of nulls, duplicate rows and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from rebasket.llm.exact_dedup import drop_exact_duplicates
from rebasket.llm.jaccard_join import drop_near_duplicates
from rebasket.llm.language_id import fit_language_identifier
from rebasket.llm.packing import tokenise_and_split, pack_pieces
from rebasket.llm.pretokens import resolve_tokenizer_file
from rebasket.llm.secret_scan import fit_secret_scanner
from rebasket.llm.tables import CORPUS_DEFAULTS, read_table
from rebasket.session import apply_defaults
from rebasket.sources.workspace import Workspace


def _wrap_documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and nest the full row in a ``document`` struct so operator output cannot overwrite it."""
    return docs.select(*columns, struct("*").alias("document"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in ``lang``."""
    apply_defaults(spark, CORPUS_DEFAULTS)
    return (
        fit_language_identifier(docs)
        .identify(_wrap_documents(docs, "text"))
        .filter("NOT rejected")
        .select("document.*")
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the smallest id."""
    apply_defaults(spark, CORPUS_DEFAULTS)
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    apply_defaults(spark, CORPUS_DEFAULTS)
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. No rows are dropped, and rows without secrets are unchanged."""
    scanned = fit_secret_scanner(docs).scan(_wrap_documents(docs, "text", "source"))
    n_chars = when(size("secrets") > 0, length("redacted")).otherwise(
        col("document.n_chars")
    )
    masked = (
        col("document").withField("text", col("redacted")).withField("n_chars", n_chars)
    )
    return scanned.select(masked.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum and its offset in a 1,024-token sequence."""
    apply_defaults(spark, CORPUS_DEFAULTS)
    pieces = tokenise_and_split(docs, resolve_tokenizer_file("byte_bpe_50k.json"))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("token_ids"))).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output under its stage name, in ``out_dir`` if given."""
    workspace = Workspace(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.table(name).replace(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a table of documents."
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--out", required=True, help="the folder for the result of each stage"
    )
    arguments = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(),
        arguments.data,
        arguments.out,
    )
