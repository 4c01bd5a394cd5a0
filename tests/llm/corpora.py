"""Small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rebasket.sources.scratch import create_small_table
from rebasket.sql import load_sql

# Nulls, blank strings, unusual whitespace, non-Latin scripts, a duplicate ID and a duplicate row.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c"),
    (9004, "word"),
    (9005, "no\xa0break space \x00 nul \x85 next line"),
    (9006, "日本語のテキスト 🙂 ÉCOLE straße İ"),
    (None, "a text without an id"),
    (9007, "one of two texts under one id"),
    (9007, "the other text under that id"),
    (9008, "a row that was delivered twice"),
    (9008, "a row that was delivered twice"),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row node group digest count score result name width place bucket item length evidence toxic key secrets"


def make_documents(
    spark, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose collisions with operators' internal columns."""
    df = create_small_table(spark, rows, schema).repartition(3)
    return df.withColumns(
        {
            name: lit("stray")
            for name in CONFLICTING_COLUMNS.split()
            if name not in df.columns
        }
    )


def random_words(
    rng: random.Random,
    n_words: int,
    syllables: str = "ka lo mi nu pe ra si to vu ze ba di",
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run one of the library's SQL queries in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        return pa.table(conn.sql(load_sql(query_name)))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
