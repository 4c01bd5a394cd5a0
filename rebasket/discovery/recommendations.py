"""Recommend products a user has never bought by combining popularity with a low-rank preference model.

A user's preference vector (``taste``) is the normalized sum of their purchased products' embeddings. A product's
score is the log of the fraction of users who bought it, plus its weighted cosine similarity to that vector. The
full user-product matrix is scored in bounded-size tiles, each emitting only its top candidates per user.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from rebasket.discovery.embeddings import DIMENSIONS, embed_products
from rebasket.functions.baskets import collect_product_ids
from rebasket.operators.joins import broadcast_if_small
from rebasket.operators.ranking import top_per_group
from rebasket.sources.scratch import Scratch, materialize

N_RECOMMENDATIONS = 10

# Weight of user preference relative to popularity. Tuned on each user's last prior basket (``rewind_one_order``).
TASTE_WEIGHT = 0.5

USERS_PER_TILE = 50_000
PRODUCTS_PER_TILE = 50_000
_SCORES_PER_BATCH = 2_000_000


def _recommend_for_tile(
    users: pd.DataFrame, products: pd.DataFrame, length: int, taste_weight: float
) -> pd.DataFrame:
    if users.empty or products.empty:
        return pd.DataFrame()
    product_ids = pd.Index(products.product_id)
    log_popularity = np.log(products.share.to_numpy())
    embeddings = np.stack(products.embedding).T
    user_vectors = np.stack(users.taste)
    user_vectors *= taste_weight / np.maximum(
        np.linalg.norm(user_vectors, axis=1, keepdims=True), 1e-12
    )
    results = []
    batch_size = max(_SCORES_PER_BATCH // len(product_ids), 1)
    k = min(length, len(product_ids))
    for start in range(0, len(users), batch_size):
        batch = users[start : start + batch_size]
        scores = user_vectors[start : start + batch_size] @ embeddings + log_popularity
        buyer_idx = np.repeat(np.arange(len(batch)), batch.bought.map(len))
        purchased_idx = product_ids.get_indexer(np.concatenate(batch.bought.to_numpy()))
        scores[buyer_idx[purchased_idx >= 0], purchased_idx[purchased_idx >= 0]] = (
            -np.inf
        )
        cutoff = np.partition(scores, -k, axis=1)[:, -k, None]
        rows, cols = np.nonzero((scores >= cutoff) & np.isfinite(scores))
        top_k = {
            "user_id": batch.user_id.to_numpy()[rows],
            "product_id": product_ids[cols],
            "score": scores[rows, cols],
        }
        results.append(pd.DataFrame(top_k))
    return pd.concat(results)


def _replicate_to_tiles(
    df: DataFrame, key: str, own: str, n_own: int, other: str, n_other: int
) -> GroupedData:
    """Hash rows by ``key`` into ``n_own`` buckets, replicate them to all ``n_other`` buckets, and group by tile."""
    df = df.withColumn(own, pmod(xxhash64(key), lit(n_own)).cast("int"))
    return df.withColumn(other, explode(sequence(lit(0), lit(n_other - 1)))).groupBy(
        "across", "down"
    )


def recommend_new_products(
    history: DataFrame,
    length: int = N_RECOMMENDATIONS,
    taste_weight: float = TASTE_WEIGHT,
) -> DataFrame:
    """Return each user's top ``length`` products from ``history``, excluding those they have already bought."""

    def score_tile(users: pd.DataFrame, products: pd.DataFrame) -> pd.DataFrame:
        return _recommend_for_tile(users, products, length, taste_weight)

    spark = history.sparkSession
    with Scratch(spark) as scratch:
        users = scratch.store(
            history.groupBy("user_id").agg(collect_product_ids().alias("bought"))
        )
        purchases = users.select("user_id", explode("bought").alias("product_id"))
        n_users = users.count()
        popularity = purchases.groupBy("product_id").agg(
            (count("*") / n_users).alias("share")
        )
        products = scratch.store(
            embed_products(history).join(popularity, "product_id").drop("n_baskets")
        )

        product_vectors = products.selectExpr(
            "product_id", *(f"embedding[{i}] AS _{i}" for i in range(DIMENSIONS))
        )
        embedding_sum = array(*map(F.sum, product_vectors.columns[1:])).alias("taste")
        user_vectors = (
            purchases.join(broadcast_if_small(product_vectors), "product_id")
            .groupBy("user_id")
            .agg(embedding_sum)
        )

        n_user_buckets = max(
            math.ceil(n_users / USERS_PER_TILE), spark.sparkContext.defaultParallelism
        )
        n_product_buckets = products.count() // PRODUCTS_PER_TILE + 1
        tiles = _replicate_to_tiles(
            users.join(user_vectors, "user_id"),
            "user_id",
            "across",
            n_user_buckets,
            "down",
            n_product_buckets,
        ).cogroup(
            _replicate_to_tiles(
                products,
                "product_id",
                "down",
                n_product_buckets,
                "across",
                n_user_buckets,
            )
        )
        candidates = tiles.applyInPandas(
            score_tile, "user_id bigint, product_id bigint, score double"
        )
        top_k = top_per_group(
            candidates, ["user_id"], [desc("score"), asc("product_id")], length
        )
        return materialize(top_k.select("user_id", "place", "product_id", "score"))
