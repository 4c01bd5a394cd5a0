"""Exact maximum inner product search using tiled matrix multiplication, per-tile top-k and a tree reduction.

Both the queries and the corpus may be of any size. Neither is broadcast: a task holds one block of queries and one
shard of the corpus, and each merge holds a bounded number of top-k lists.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from rebasket.llm.tables import compute_group_count
from rebasket.llm.text_arrays import lengths_to_offsets
from rebasket.sources.scratch import Scratch, materialize

_MAX_SCORES_PER_BATCH = 2_000_000
_INT64_MAX = 2**63 - 1
_TOP_K_SCHEMA = "query long, query_id long, shard long, best array<struct<cost: long, vec_id: long>>"


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if the vector or any component is null or not finite."""
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def _matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _choose_exact_dtype(queries: np.ndarray, shard: np.ndarray) -> type:
    """Return the fastest dtype that holds every partial sum of the product without rounding or overflow."""
    bound = np.abs(queries, dtype=float).sum(axis=1).max() * np.abs(
        shard, dtype=float
    ).max(initial=0)
    return np.float64 if bound < 2**52 else np.int64 if bound < 2**62 else object


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores in each row, without sorting. Ties go to the lowest column index."""
    kth = max(scores.shape[1] - k, 0)
    threshold = np.partition(scores, kth, axis=1)[:, kth, None]
    above = scores > threshold
    tied = scores == threshold
    return above | tied & (
        np.cumsum(tied, axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True)
    )


def _search_tile(k: int, queries: pa.Table, shard: pa.Table) -> pa.Table:
    top_k_type = pa.list_(pa.struct({"cost": pa.int64(), "vec_id": pa.int64()}))
    keys = queries.select(["query", "query_id", "shard"])
    if not len(queries) or not len(shard):
        return keys.slice(0, 0).append_column("best", pa.array([], top_k_type))
    shard = shard.sort_by("vec_id")
    query_ids = queries["query_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (queries, shard)
    )
    left = _matrix(queries["vector"], dim)
    right = _matrix(shard["vector"], dim)
    dtype = _choose_exact_dtype(left, right)
    left = left.astype(dtype)
    right = right.astype(dtype).T

    results = []
    batch_size = max(_MAX_SCORES_PER_BATCH // len(shard), 1)
    for start in range(0, len(queries), batch_size):
        scores = left[start : start + batch_size] @ right
        scores = (
            scores.clip(-_INT64_MAX, _INT64_MAX) if dtype is object else scores
        ).astype(np.int64)
        is_self_match = query_ids[start : start + batch_size, None] == vec_ids
        scores[is_self_match] = -_INT64_MAX - 1
        in_top_k = _top_k_mask(scores, k) & ~is_self_match
        matches = pa.StructArray.from_arrays(
            [-scores[in_top_k], vec_ids[in_top_k.nonzero()[1]]], ["cost", "vec_id"]
        )
        results.append(
            pa.ListArray.from_arrays(lengths_to_offsets(in_top_k.sum(axis=1)), matches)
        )
    return keys.append_column("best", pa.concat_arrays(results))


def find_top_k_matches(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    block_rows: int = 16_384,
    shard_rows: int = 32_768,
    fan_in: int = 32,
) -> DataFrame:
    """Find the ``k`` corpus vectors with the highest inner product for each query. Ties go to the smaller ID.

    Both tables have a ``vec_id`` and an integer array ``vector``. Returns ``query_id``, a 1-based ``rank``, ``vec_id``
    and ``score``. A tile is about ``block_rows`` queries by ``shard_rows`` vectors; lower them for very wide vectors.

    A query never matches a row with its own ID. Rows with a null ID, vector or component are dropped. Duplicate rows
    count separately, both as queries and as matches. Shorter vectors are zero-padded, and scores are clamped to the
    int64 range. Other columns are ignored, and an empty input gives an empty result.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    is_valid = col("vec_id").isNotNull() & forall("vector", isnotnull)
    columns = (
        col("vec_id").cast("long"),
        col("vector").cast("array<long>"),
        monotonically_increasing_id(),
    )
    with Scratch(corpus.sparkSession) as scratch:
        queries = scratch.store(
            queries.filter(is_valid)
            .select(*columns)
            .toDF("query_id", "vector", "query")
        )
        corpus = scratch.store(
            corpus.filter(is_valid).select(*columns).toDF("vec_id", "vector", "row")
        )
        n_blocks = queries.count() // block_rows + 1
        n_shards = compute_group_count(corpus.count(), shard_rows, corpus.sparkSession)

        def assign_tiles(
            df: DataFrame,
            id_col: str,
            bucket_col: str,
            n_buckets: int,
            replica_col: str,
            n_replicas: int,
        ) -> DataFrame:
            df = df.withColumn(bucket_col, pmod(xxhash64(id_col), lit(n_buckets)))
            return df.withColumn(
                replica_col, explode(sequence(lit(0).cast("long"), lit(n_replicas - 1)))
            )

        blocks = assign_tiles(
            queries, "query", "block", n_blocks, "shard", n_shards
        ).groupBy("block", "shard")
        shards = assign_tiles(
            corpus, "row", "shard", n_shards, "block", n_blocks
        ).groupBy("block", "shard")
        top_k = blocks.cogroup(shards).applyInArrow(
            partial(_search_tile, k), _TOP_K_SCHEMA
        )

        merged = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best")
        while n_shards > 1:
            top_k = top_k.groupBy(
                "query", "query_id", floor(col("shard") / fan_in).alias("shard")
            ).agg(merged)
            n_shards = -(-n_shards // fan_in)
        ranked = top_k.select("query_id", posexplode("best").alias("place", "match"))
        return materialize(
            ranked.selectExpr(
                "query_id", "place + 1 AS rank", "match.vec_id", "-match.cost AS score"
            )
        )
