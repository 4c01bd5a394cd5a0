"""The reorder model: gradient-boosted trees with logistic loss."""

import hashlib
import json
import math
import warnings
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rebasket.features.matrix import MODEL_INPUTS, numeric_feature_array
from rebasket.functions.scores import BASKET_THRESHOLD
from rebasket.models.batch_scores import (
    Tree,
    prune_unused_inputs,
    predict_probability,
    extract_trees,
)
from rebasket.models.binned_boosting import fit_binned
from rebasket.session import run_concurrently
from rebasket.sources import folders
from rebasket.sources.scratch import cached

# The score an untrained model gives every candidate. It is below the usual thresholds, so no reorders are predicted.
UNTRAINED_SCORE = 0.1

# A fit makes one pass per tree level, so tasks must be large enough to justify their overhead, but not too large.
_ROWS_PER_TASK = (40_000, 1_000_000)
_MAX_SMALL_TASKS = 8

# Spark config key for the maximum total rows across concurrent fits, and its default per core.
FIT_LIMIT_SETTING = "spark.rebasket.maxFitRows"
_FIT_ROWS_PER_CORE = 1_000_000
_MAX_CONCURRENT_FITS = 6

# Spark config key for the row count above which training uses binned blocks, and its default.
BINNED_FIT_SETTING = "spark.rebasket.binnedFitRows"
_BINNED_FIT_ROWS = 1_000_000


@dataclass(frozen=True)
class BoostingSettings:
    """Training hyperparameters. Their meaning is independent of the dataset size and the cluster."""

    n_trees: int = 10
    max_depth: int = 10
    learning_rate: float = 0.02
    row_sample: float = 0.75
    column_sample: float = 0.4
    # MLlib gives its first tree full weight and has no leaf penalty; a minimum row fraction limits overfitting.
    min_leaf_share: float = 0.0025
    inputs: tuple[str, ...] = MODEL_INPUTS
    seed: int = 42

    def stamp(self) -> str:
        """Return a short hash that identifies these settings."""
        return hashlib.sha256(repr(self).encode()).hexdigest()[:8]

    def booster_params(self) -> dict:
        """Return these settings as ``GBTClassifier`` parameters."""
        return {
            "maxIter": self.n_trees,
            "maxDepth": self.max_depth,
            "stepSize": float(self.learning_rate),
            "subsamplingRate": float(self.row_sample),
            "featureSubsetStrategy": str(float(self.column_sample)),
            "minWeightFractionPerNode": float(self.min_leaf_share),
            "seed": self.seed,
        }


def is_large_fit(spark: SparkSession, n_rows: int) -> bool:
    """Return whether ``n_rows`` exceeds the threshold for binned training and batch scoring."""
    return n_rows > int(spark.conf.get(BINNED_FIT_SETTING, str(_BINNED_FIT_ROWS)))


def with_feature_vector(df: DataFrame, feature_names: tuple[str, ...]) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(numeric_feature_array(feature_names))
    )


@dataclass(frozen=True)
class ReorderModel:
    """A tree ensemble with its settings, training row count, and score threshold for basket inclusion.

    A model fitted on an empty dataset is untrained and has no trees.
    """

    trees: GBTClassificationModel | None
    settings: BoostingSettings
    n_fit: int
    threshold: float = BASKET_THRESHOLD

    @property
    def inputs(self) -> tuple[str, ...]:
        return self.settings.inputs

    @cached_property
    def arrays(self) -> list[Tree]:
        return extract_trees(self.trees)

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``pred``, each candidate's reorder probability. Requires no shuffle."""
        if self.trees is None:
            return features_df.withColumn("pred", lit(UNTRAINED_SCORE))
        if is_large_fit(features_df.sparkSession, self.n_fit):
            trees, used_features = prune_unused_inputs(self.arrays, self.inputs)
            return features_df.withColumn(
                "pred", predict_probability(trees, numeric_feature_array(used_features))
            )
        scored_df = self.trees.transform(with_feature_vector(features_df, self.inputs))
        return scored_df.select(
            *features_df.columns, vector_to_array("probability")[1].alias("pred")
        )

    def save(self, path: str) -> "ReorderModel":
        """Save the model and return the reloaded copy. Raise ``OSError`` if its splits or weights differ."""
        is_trained = self.trees is not None
        if is_trained:
            self.trees.save(f"{path}/trees")
        metadata = {
            "trained": is_trained,
            "n_fit": self.n_fit,
            "threshold": self.threshold,
            "settings": asdict(self.settings),
        }
        folders.write_text(
            SparkSession.active(), f"{path}/model.json", json.dumps(metadata, indent=2)
        )
        loaded = self.load(path)
        if loaded.stamp() != self.stamp():
            raise OSError(f"the model saved in {path} would not give the same scores")
        return loaded

    def stamp(self) -> str:
        """Return a short hash of the trees, features and threshold, which determine the predicted baskets."""
        splits = self.trees and self.trees.toDebugString.partition("\n")[2]
        return hashlib.sha256(
            repr((splits, self.inputs, self.threshold)).encode()
        ).hexdigest()[:16]

    @classmethod
    def load(cls, path: str) -> "ReorderModel":
        metadata = json.loads(
            folders.read_text(SparkSession.active(), f"{path}/model.json")
        )
        settings = BoostingSettings(
            **metadata["settings"] | {"inputs": tuple(metadata["settings"]["inputs"])}
        )
        trees = (
            GBTClassificationModel.load(f"{path}/trees")
            if metadata["trained"]
            else None
        )
        return cls(trees, settings, metadata["n_fit"], metadata["threshold"])


def _task_count(n_rows: int) -> int:
    max_tasks, min_tasks = (math.ceil(n_rows / size) for size in _ROWS_PER_TASK)
    return max(min(max_tasks, _MAX_SMALL_TASKS), min_tasks)


def max_concurrent_fits(spark: SparkSession, n_rows: int) -> int:
    """Return how many fits of ``n_rows`` rows each may run concurrently.

    A fit caches its binned rows in memory and scans them once per tree level. Concurrent fits that evict each
    other's rows to disk take far longer than they would sequentially.
    """
    limit = int(
        spark.conf.get(
            FIT_LIMIT_SETTING,
            str(_FIT_ROWS_PER_CORE * spark.sparkContext.defaultParallelism),
        )
    )
    return min(max(limit // max(n_rows, 1), 1), _MAX_CONCURRENT_FITS)


def _fit(train_df: DataFrame, n_rows: int, settings: BoostingSettings) -> ReorderModel:
    booster = GBTClassifier(**settings.booster_params())
    return ReorderModel(
        booster.fit(with_feature_vector(train_df, settings.inputs)), settings, n_rows
    )


def fit_reorder_models(
    train_df: DataFrame, variants: Sequence[BoostingSettings]
) -> list[ReorderModel]:
    """Fit one model per settings variant, like ``fit_reorder_model``, shuffling and caching the data only once."""
    spark = train_df.sparkSession
    n_rows = train_df.count()
    if not n_rows:
        warnings.warn(
            f"no train rows: the model is untrained and scores everything {UNTRAINED_SCORE}",
            stacklevel=2,
        )
        return [ReorderModel(None, settings, 0) for settings in variants]
    if is_large_fit(spark, n_rows):
        models = fit_binned(
            train_df,
            n_rows,
            [(settings.inputs, settings.booster_params()) for settings in variants],
        )
        return [
            ReorderModel(trees, settings, n_rows)
            for trees, settings in zip(models, variants)
        ]
    # Row sampling depends on partitioning and row order. Fixing both makes a fit reproducible, and keeps a
    # partition recomputed after executor loss aligned with its cached residuals.
    key_columns = ["order_id", "product_id"]
    partitioned_df = train_df.repartition(
        _task_count(n_rows), *key_columns
    ).sortWithinPartitions(*key_columns)
    # Spark compresses cached columns, but not cached vectors.
    columns = dict.fromkeys(
        name for settings in variants for name in (*settings.inputs, "label")
    )
    with cached(partitioned_df.select(*columns)) as cached_df:
        fits = [partial(_fit, cached_df, n_rows, settings) for settings in variants]
        return run_concurrently(spark, fits, max_concurrent_fits(spark, n_rows))


def fit_reorder_model(
    train_df: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> ReorderModel:
    """Fit a model to a materialized, labelled feature matrix. If it is empty, warn and return an untrained model."""
    return fit_reorder_models(train_df, [settings])[0]
