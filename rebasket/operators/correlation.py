"""Pearson correlations of many columns, using pairwise-complete observations.

MLlib's correlation cannot drop nulls pairwise, and hundreds of ``corr`` aggregates are too wide for code
generation. Here each task reduces its rows to a few small matrices, which Spark then aggregates.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, signum, sqrt, try_divide, when

from rebasket.sources.scratch import create_small_table

_SUMS = ("n", "sum_a", "sum_b", "squares_a", "squares_b", "products")
_LOWS = ("low_a", "low_b")
_HIGHS = ("high_a", "high_b")


def _pair_moments(
    batches: Iterator[pd.DataFrame], centres: np.ndarray
) -> Iterator[pd.DataFrame]:
    """Yield sums and ranges per batch and column pair, over the rows where both columns are non-null."""
    a, b = np.triu_indices(len(centres), k=1)
    for batch in batches:
        values = batch.to_numpy(dtype=float)
        not_null = ~np.isnan(values)
        centred, weights = np.where(not_null, values - centres, 0.0), not_null.astype(
            float
        )
        # In each of these matrices, cell (i, j) aggregates column i over the rows where column j is non-null.
        n, sums, squares = (
            terms.T @ weights for terms in (weights, centred, centred**2)
        )
        products = centred.T @ centred
        minima = _pairwise_minima(np.where(not_null, values, np.inf), not_null)
        maxima = -_pairwise_minima(np.where(not_null, -values, np.inf), not_null)
        matrices = (
            n,
            sums,
            sums.T,
            squares,
            squares.T,
            products,
            minima,
            minima.T,
            maxima,
            maxima.T,
        )
        moments = {
            name: matrix[a, b]
            for name, matrix in zip((*_SUMS, *_LOWS, *_HIGHS), matrices)
        }
        yield pd.DataFrame(
            {"feature_a": batch.columns[a], "feature_b": batch.columns[b], **moments}
        )


def _pairwise_minima(values: np.ndarray, not_null: np.ndarray) -> np.ndarray:
    """Return a matrix whose cell (i, j) is the minimum of column i over the rows where column j is non-null."""
    minima = values.min(axis=0, initial=np.inf)
    return np.column_stack(
        [
            minima if mask.all() else values[mask].min(axis=0, initial=np.inf)
            for mask in not_null.T
        ]
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column pair, in name order, with ``n_rows`` and ``correlation``. Scans ``df`` twice.

    The correlation is null if either column is constant on the pair's rows. Constant columns are detected by
    their range, since a variance computed in floating point is seldom exactly 0.
    """
    names = sorted(columns)
    numeric_df = df.select(*(col(name).cast("double") for name in names))
    # Centre on the means before summing squares, to avoid catastrophic cancellation with large values.
    centres = np.array(
        [mean or 0.0 for mean in numeric_df.agg(*map(avg, names)).first()]
    )
    # An all-null row affects no aggregate, but ensures every pair appears even if the input is empty.
    null_row_df = create_small_table(
        df.sparkSession,
        [[None] * len(names)],
        ", ".join(f"{name} double" for name in names),
    )
    schema = "feature_a string, feature_b string, " + ", ".join(
        f"{name} double" for name in (*_SUMS, *_LOWS, *_HIGHS)
    )
    moments_df = numeric_df.unionByName(null_row_df).mapInPandas(
        partial(_pair_moments, centres=centres), schema
    )
    totals_df = moments_df.groupBy("feature_a", "feature_b").agg(
        *(F.sum(name).alias(name) for name in _SUMS),
        ((F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))).alias(
            "both_vary"
        ),
    )
    n, sum_a, sum_b, squares_a, squares_b, products = map(col, _SUMS)
    denominator = sqrt(F.abs((n * squares_a - sum_a**2) * (n * squares_b - sum_b**2)))
    ratio = try_divide(n * products - sum_a * sum_b, denominator)
    correlation = when(
        col("both_vary"), when(F.abs(ratio) > 1, signum(ratio)).otherwise(ratio)
    )
    return totals_df.select(
        "feature_a",
        "feature_b",
        n.cast("bigint").alias("n_rows"),
        correlation.alias("correlation"),
    )
