"""Spectral product embeddings from the leading eigenvectors of the product co-occurrence graph.

The adjacency matrix is never materialized. Each multiplication averages the product vectors per basket and then
sums the basket vectors per product, which costs two pre-aggregated passes over the order lines. A few power
iterations from random vectors approximate the leading eigenvectors (Halko, Martinsson and Tropp, 2011).
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    exists,
    explode,
    lit,
    pandas_udf,
    size,
    when,
    xxhash64,
)

from rebasket.features.history import order_baskets
from rebasket.operators.joins import join_lookup, broadcast_if_small
from rebasket.operators.nearest import nearest_in_group
from rebasket.sources.scratch import cached, materialize

DIMENSIONS = 32
N_PROPAGATION_STEPS = 4
N_SUBSTITUTES = 5

# Regularize degree normalization by adding this multiple of the mean basket count to each product's degree.
# Otherwise, chance co-occurrences of rare products would dominate the leading eigenvectors.
SMOOTHING = 5


def _propagate_embeddings(
    baskets: DataFrame, products: DataFrame, dim_cols: list[str], n_steps: int
) -> DataFrame:
    """Run power iteration from random vectors, updating each to the weighted sum of co-purchased products' vectors."""
    exploded_product = explode("product_ids").alias("product_id")
    random_init = [
        (xxhash64("product_id", lit(dim)) / 2.0**63).alias(dim) for dim in dim_cols
    ]
    means = [avg(dim).alias(dim) for dim in dim_cols]
    sums = [F.sum(dim).alias(f"{dim}_sum") for dim in dim_cols]
    # Basket means include the product itself, so subtract its contribution using ``own_share``.
    update_exprs = [
        f"({dim}_sum - own_share * {dim}) / degree AS {dim}" for dim in dim_cols
    ]

    vectors = materialize(products.select("product_id", *random_init))
    for _ in range(n_steps):
        basket_items = baskets.select("order_id", exploded_product).join(
            broadcast_if_small(vectors), "product_id"
        )
        basket_vectors = (
            basket_items.groupBy("order_id")
            .agg(*means)
            .join(baskets.hint("merge"), "order_id")
        )
        summed = (
            basket_vectors.select(exploded_product, *dim_cols)
            .groupBy("product_id")
            .agg(*sums)
        )
        updated = (
            summed.join(vectors, "product_id")
            .join(products, "product_id")
            .selectExpr("product_id", *update_exprs)
        )
        vectors = materialize(updated)
    return vectors


def _compute_r_factor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reduce a partition by QR to its R factor, which has the same Gram matrix and at most one row per dimension."""
    r_factor = None
    for batch in batches:
        r_factor = pd.DataFrame(
            np.linalg.qr(pd.concat([r_factor, batch]), mode="r"), columns=batch.columns
        )
    if r_factor is not None:
        yield r_factor


def _whiten_and_normalize(whitening: np.ndarray, vectors: pd.Series) -> pd.Series:
    whitened = np.stack(vectors) @ whitening
    norms = np.linalg.norm(whitened, axis=1, keepdims=True)
    return pd.Series(list(whitened / np.where(norms > 0, norms, 1)))


def _compute_whitening_matrix(vectors: DataFrame) -> np.ndarray:
    """Compute the matrix that orthonormalizes the columns so that the leading component does not dominate."""
    r_factors = np.array(
        vectors.mapInPandas(_compute_r_factor, vectors.schema).collect()
    )
    padding = np.zeros((len(vectors.columns),) * 2)
    _, singular_values, components = np.linalg.svd(
        np.vstack([*r_factors, padding]), full_matrices=False
    )
    above_tolerance = singular_values > 1e-12 * singular_values[0]
    return components.T * np.divide(
        1, singular_values, out=np.zeros_like(singular_values), where=above_tolerance
    )


def embed_products(
    lines: DataFrame, dimensions: int = DIMENSIONS, n_steps: int = N_PROPAGATION_STEPS
) -> DataFrame:
    """Return ``n_baskets`` and an L2-normalized ``embedding`` for each purchased product.

    Dot products equal cosine similarities. Products with similar co-purchases get similar embeddings even if they
    never share a basket, as is typical of substitutes. Products only ever bought alone get the zero vector.
    """
    dim_cols = [f"axis_{i}" for i in range(dimensions)]
    basket_size = size("product_ids")
    # Caching keeps the baskets partitioned by order, so each iteration shuffles only the per-product sums.
    with cached(order_baskets(lines)) as baskets:
        weighted_baskets = baskets.select(
            when(basket_size > 1, 1 / basket_size).alias("share"), "product_ids"
        )
        counts = materialize(
            weighted_baskets.select("share", explode("product_ids").alias("product_id"))
            .groupBy("product_id")
            .agg(count("*").alias("n_baskets"), F.sum("share").alias("own_share"))
        )
        mean_baskets = counts.agg(avg("n_baskets")).first()[0] or 0
        products = counts.withColumn(
            "degree", col("n_baskets") + SMOOTHING * mean_baskets
        )
        vectors = _propagate_embeddings(
            baskets.where(basket_size > 1), products, dim_cols, n_steps
        )

    whitening = _compute_whitening_matrix(vectors.select(*dim_cols))
    normalize_udf = pandas_udf(
        lambda batch: _whiten_and_normalize(whitening, batch), "array<double>"
    )
    embeddings = vectors.select(
        "product_id", normalize_udf(array(*dim_cols)).alias("embedding")
    )
    return join_lookup(
        counts.select("product_id", "n_baskets"), embeddings, ["product_id"]
    ).withColumn("embedding", coalesce("embedding", array_repeat(lit(0.0), dimensions)))


def find_nearest_in_aisle(
    embeddings: DataFrame, products: DataFrame, k: int = N_SUBSTITUTES
) -> DataFrame:
    """Find each product's ``k`` nearest neighbours in its aisle, excluding products with no aisle or a zero vector."""
    nonzero = embeddings.where(exists("embedding", lambda value: value != 0)).join(
        products, "product_id"
    )
    points = nonzero.dropna(subset="aisle_id").select(
        "product_id", "aisle_id", "embedding"
    )
    nearest = nearest_in_group(materialize(points.toDF("id", "group", "vector")), k)
    return nearest.selectExpr(
        "id AS product_id", "place", "neighbour AS substitute_id", "similarity"
    )
