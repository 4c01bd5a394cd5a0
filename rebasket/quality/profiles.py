"""Per-column statistics for the feature matrix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    posexplode,
    sqrt,
    struct,
    when,
)

from rebasket.functions.counts import total
from rebasket.functions.orders import SPLIT_CODES, TEST, TRAIN
from rebasket.operators.distributions import exact_quantiles, ks_distance
from rebasket.operators.joins import join_lookup
from rebasket.sources.scratch import materialize, create_small_table

QUANTILE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def value_counts(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Materialize a histogram with ``n_train`` and ``n_test`` row counts per ``feature`` and distinct ``value``.

    Every feature has a row for the null value, even with counts of 0, so no feature is missing from a report.
    """
    values = array(*(col(name).cast("double") for name in features)).alias("values")
    null_row = create_small_table(
        matrix.sparkSession,
        [(None, [None] * len(features))],
        "eval_set int, values array<double>",
    )
    rows = matrix.select("eval_set", values).unionByName(null_row)
    exploded = rows.select("eval_set", posexplode("values").alias("position", "value"))
    counts = exploded.groupBy("position", "value").agg(
        *(
            count_if(col("eval_set") == SPLIT_CODES[split]).alias(f"n_{split}")
            for split in (TRAIN, TEST)
        )
    )
    return materialize(
        counts.withColumn("feature", get(lit(list(features)), "position")).drop(
            "position"
        )
    )


def profile_by_split(histogram: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts, min, max, mean and population stddev per split and feature."""
    splits = (
        struct(lit(SPLIT_CODES[s]).alias("eval_set"), col(f"n_{s}").alias("n"))
        for s in (TRAIN, TEST)
    )
    n = col("n")
    value = when(n > 0, col("value"))
    n_non_null = F.sum(when(value.isNotNull(), n))
    split_counts = histogram.select("feature", "value", inline(array(*splits)))
    keys = ["eval_set", "feature"]
    summary = split_counts.groupBy(*keys).agg(
        F.sum(n).alias("n_rows"),
        total(when(value.isNull(), n)).alias("n_null"),
        count(value).alias("n_distinct"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        when(count(value) == 1, F.min(value))
        .otherwise(F.sum(value * n) / n_non_null)
        .alias("mean_value"),
    )
    stddev = sqrt(F.sum((value - col("mean_value")) ** 2 * n) / n_non_null)
    return (
        split_counts.join(summary, keys)
        .groupBy(*summary.columns)
        .agg(stddev.alias("std_value"))
    )


def drift_between_splits(histogram: DataFrame) -> DataFrame:
    """Compute each feature's non-null counts and exact Kolmogorov-Smirnov distance between train and test."""
    distances = ks_distance(
        histogram.filter(col("value").isNotNull()), ["feature"], "n_train", "n_test"
    )
    features = histogram.filter(col("value").isNull()).select("feature")
    return join_lookup(features, distances, ["feature"]).fillna(
        0, ["n_train", "n_test"]
    )


def train_quantiles(
    histogram: DataFrame, percents: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Return the train split's non-null count and percentile ``value`` per feature and ``pct``.

    Feature values repeat so often that counting them is cheaper than a quantile sketch, and is exact.
    """
    counts = histogram.select(
        "feature", "value", when(col("value").isNotNull(), col("n_train")).alias("n")
    )
    requested_quantiles = (
        counts.groupBy("feature")
        .agg(total("n").alias("n_values"))
        .select("feature", explode(lit(list(percents))).alias("pct"), "n_values")
    )
    return join_lookup(
        requested_quantiles,
        exact_quantiles(counts.filter(col("n") > 0), ["feature"], percents),
        ["feature", "pct"],
    )
