"""Global feature importance and per-prediction feature contributions for a saved model."""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, lit, posexplode

from rebasket.functions.scores import passes
from rebasket.models.boosting import ReorderModel, with_feature_vector
from rebasket.sources import folders
from rebasket.sources.scratch import create_small_table

REASONS_PER_SCORE = 5

_REASON_SCHEMA = (
    "order_id bigint, product_id bigint, pred double, place int, feature string, feature_value double, "
    "effect double, base_log_odds double, other_effects double"
)


def read_tree_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """Return one row per tree node of a saved model, numbered in pre-order. A leaf's child IDs are -1."""
    if not folders.exists(spark, f"{model_path}/trees"):
        return create_small_table(
            spark,
            [],
            "tree int, node int, value double, left int, right int, input int",
        )
    return spark.read.parquet(f"{model_path}/trees/data").select(
        col("treeID").alias("tree"),
        col("nodeData.id").alias("node"),
        col("nodeData.prediction").alias("value"),
        col("nodeData.leftChild").alias("left"),
        col("nodeData.rightChild").alias("right"),
        col("nodeData.split.featureIndex").alias("input"),
    )


def split_importance(nodes_df: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Return one row per feature, ranked by the number of nodes that split on it. Ties are broken by name."""
    split_counts = dict(
        nodes_df.where(col("left") >= 0).groupBy("input").count().collect()
    )
    ranking = sorted(
        ((name, split_counts.get(i, 0)) for i, name in enumerate(features)),
        key=lambda x: (-x[1], x[0]),
    )
    n_splits = sum(split_counts.values()) or 1
    rows = [
        (name, n, n / n_splits, rank) for rank, (name, n) in enumerate(ranking, start=1)
    ]
    schema = "feature string, n_splits bigint, split_share double, importance_rank int"
    return create_small_table(nodes_df.sparkSession, rows, schema)


def _compute_leaf_contributions(
    nodes_df: DataFrame, model: ReorderModel
) -> tuple[float, list[np.ndarray]]:
    """Return the base log odds and, per tree, a leaves-by-features matrix of decision path contributions.

    Collecting the nodes is safe: they are the model itself, whose size does not depend on the data.
    """
    trees = nodes_df.toPandas().sort_values("node").groupby("tree")
    base_log_odds, contributions = 0.0, []
    for (_, tree), weight in zip(trees, model.trees.treeWeights):
        # MLlib's probability is the logistic function of twice the weighted sum of the trees.
        log_odds = 2 * weight * tree["value"].to_numpy()
        path_contributions = np.zeros((len(tree), len(model.inputs)))
        for split in tree[tree["left"] >= 0].itertuples():
            for child in (split.left, split.right):
                path_contributions[child] = path_contributions[split.node]
                path_contributions[child, split.input] += (
                    log_odds[child] - log_odds[split.node]
                )
        base_log_odds += log_odds[0]
        contributions.append(path_contributions[tree["left"] < 0])
    return float(base_log_odds), contributions


def explain_predictions(
    model: ReorderModel,
    nodes_df: DataFrame,
    features_df: DataFrame,
    n_reasons: int = REASONS_PER_SCORE,
) -> DataFrame:
    """Return the top contributing features for each candidate above the model's threshold.

    Each split on the decision path attributes the change in node value to its feature. Contributions are additive
    in log odds: ``base_log_odds``, the ``effect`` values and ``other_effects`` sum to the logit of ``pred``.
    The result is empty for an untrained model.
    """
    if model.trees is None:
        return create_small_table(features_df.sparkSession, [], _REASON_SCHEMA)
    base_log_odds, contributions = _compute_leaf_contributions(nodes_df, model)

    # Order the features by name so that a stable sort breaks ties by name.
    feature_names = sorted(model.inputs)
    contributions = [
        matrix[:, np.argsort(model.inputs, kind="stable")] for matrix in contributions
    ]
    top_k = min(n_reasons, len(feature_names))

    @arrow_udf("inputs array<int>, effects array<double>, others double")
    def rank_contributions(leaves: pa.Array) -> pa.Array:
        leaf_indices = (
            leaves.flatten().to_numpy().reshape(-1, len(contributions)).astype(int)
        )
        totals = sum(
            matrix[leaf_indices[:, tree_id]]
            for tree_id, matrix in enumerate(contributions)
        )
        ranking = np.argsort(-np.abs(totals), axis=1, kind="stable").astype(np.int32)
        ranked = np.take_along_axis(totals, ranking, axis=1)
        offsets = np.arange(len(ranked) + 1) * top_k
        top_arrays = (
            pa.ListArray.from_arrays(offsets, matrix[:, :top_k].ravel())
            for matrix in (ranking, ranked)
        )
        remainder = sum(ranked.T[top_k:], np.zeros(len(ranked)))
        return pa.StructArray.from_arrays(
            [*top_arrays, pa.array(remainder)], ["inputs", "effects", "others"]
        )

    feature_values = array(*(col(name).cast("double") for name in feature_names))
    return (
        model.trees.transform(
            with_feature_vector(features_df, model.inputs),
            {model.trees.leafCol: "leaves"},
        )
        .withColumn("pred", vector_to_array("probability")[1])
        .where(passes(col("pred"), model.threshold))
        .withColumns(
            {
                "reasons": rank_contributions(vector_to_array("leaves")),
                "values": feature_values,
            }
        )
        .select("*", posexplode("reasons.inputs").alias("position", "input"))
        .select(
            "order_id",
            "product_id",
            "pred",
            (col("position") + 1).alias("place"),
            lit(feature_names)[col("input")].alias("feature"),
            col("values")[col("input")].alias("feature_value"),
            col("reasons.effects")[col("position")].alias("effect"),
            lit(base_log_odds).alias("base_log_odds"),
            col("reasons.others").alias("other_effects"),
        )
    )
