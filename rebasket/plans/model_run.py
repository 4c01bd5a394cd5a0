"""Fit a model once on the persisted matrices and produce a submission, training F1 and feature importances."""

from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if

from rebasket.evaluation.baskets import compare_baskets, predict_baskets
from rebasket.features.history import target_orders
from rebasket.functions.orders import TEST, TRAIN
from rebasket.models.boosting import BoostingSettings, ReorderModel, fit_reorder_model
from rebasket.models.explain import (
    explain_predictions,
    read_tree_nodes,
    split_importance,
)
from rebasket.operators.joins import join_lookup
from rebasket.plans.feature_build import FeatureBuild
from rebasket.session import run_concurrently
from rebasket.sources.csv_files import EXPORT_FILES, open_export, publish_baskets
from rebasket.sources.shop import Shop
from rebasket.sources.workspace import Output, Workspace


@dataclass(frozen=True)
class ModelChoice:
    """Model configuration for a job: load from ``model_dir`` if set, otherwise fit with ``settings``.

    ``model_dir`` is a model directory, or an output such as ``best_model``, which resolves to its latest version.
    ``threshold`` overrides the model's threshold without refitting.
    """

    settings: BoostingSettings = BoostingSettings()
    threshold: float | None = None
    model_dir: str | None = None


class ModelRun:
    """Each method persists one result and reads it back. ``workspace`` defaults to the build's workspace."""

    def __init__(
        self,
        build: FeatureBuild,
        choice: ModelChoice = ModelChoice(),
        workspace: Workspace | None = None,
    ):
        self.build = build
        self.choice = choice
        self.workspace = workspace or build.workspace

    @cached_property
    def _saved(self) -> tuple[str, ReorderModel]:
        """The model's path and the loaded model. A model saved for the same inputs and settings is reused."""
        if self.choice.model_dir:
            latest_version = Output(
                self.workspace.spark, str(self.choice.model_dir)
            ).latest()
            path = latest_version.path if latest_version else str(self.choice.model_dir)
            return path, ReorderModel.load(path)
        output = self.workspace.output("model")
        batch = f"{self.build.stamp}.{self.choice.settings.stamp()}"
        if (latest := output.latest()) and latest.batch == batch:
            return latest.path, ReorderModel.load(latest.path)
        fitted = fit_reorder_model(self.build.train_matrix, self.choice.settings)
        loaded = []
        return (
            output.publish(lambda path: loaded.append(fitted.save(path)), batch),
            loaded[0],
        )

    @property
    def model(self) -> ReorderModel:
        """The model loaded from its saved files, so that scoring uses the same artifact that is shipped."""
        _, model = self._saved
        return (
            model
            if self.choice.threshold is None
            else replace(model, threshold=self.choice.threshold)
        )

    def _nodes(self) -> DataFrame:
        return read_tree_nodes(self.workspace.spark, self._saved[0])

    def scored_candidates(self) -> DataFrame:
        matrix = self.build.whole_matrix
        scored = self.model.score(matrix).select(
            "order_id", "product_id", "user_id", "eval_set", "label", "pred"
        )
        return self.workspace.table("scored_candidates").replace(scored)

    def _test_matrix(self) -> DataFrame:
        if not self.choice.model_dir:
            self.build.store_matrices()
        return self.build.test_matrix

    def submission(self) -> DataFrame:
        """Write the basket file for the test orders and return its rows with per-order score statistics."""
        matrix = self._test_matrix()
        targets = target_orders(self.build.shop.orders, TEST)
        baskets = predict_baskets(
            targets, self.model.score(matrix), self.model.threshold
        )
        saved_baskets = self.workspace.table("test_baskets").replace(baskets)
        publish_baskets(saved_baskets, self.workspace.output("submission"))
        return saved_baskets

    def training_f1(self) -> DataFrame:
        """Compute baskets and F1 for the training orders. In-sample F1 is optimistic and is not a validation score."""
        targets = target_orders(self.build.shop.orders, TRAIN).select("order_id")
        per_order = compare_baskets(
            targets, self.model.score(self.build.train_matrix), self.model.threshold
        )
        return self.workspace.table("training_f1_per_order").replace(per_order)

    def mean_training_f1(self, per_order: DataFrame) -> DataFrame:
        return self.workspace.table("training_f1").replace(
            per_order.agg(avg("f1").alias("mean_training_f1"))
        )

    def importance(self) -> DataFrame:
        return self.workspace.table("feature_importance").replace(
            split_importance(self._nodes(), self.model.inputs)
        )

    def explanations(self) -> DataFrame:
        matrix = self._test_matrix()
        explanations = explain_predictions(self.model, self._nodes(), matrix)
        return self.workspace.table("score_explanations").replace(explanations)

    def train_basket_file(self) -> str:
        """Write the predicted baskets for the training orders to a basket file and return its path."""
        targets = target_orders(self.build.shop.orders, TRAIN)
        output = self.workspace.output("train_baskets")
        scored = self.model.score(self.build.train_matrix)
        publish_baskets(predict_baskets(targets, scored, self.model.threshold), output)
        return output.latest().path


def _convert_to_parquet(export: Shop, workspace: Workspace) -> Shop:
    """Fully parse each CSV file once, so that invalid input fails fast and later stages read Parquet."""
    landing = FeatureBuild(export, workspace)
    load_tasks = [
        partial(landing.stage, f"input/{name}", partial(export.table, name))
        for name in EXPORT_FILES
    ]
    tables = dict(zip(EXPORT_FILES, run_concurrently(workspace.spark, load_tasks)))
    return Shop(tables.__getitem__, lambda: export.stamp)


def submission_from_csv(
    spark: SparkSession,
    csv_dir: str,
    out_dir: str | None = None,
    choice: ModelChoice = ModelChoice(),
) -> DataFrame:
    """Build features, matrices, a model, a submission, training F1 and feature importances from six CSV files.

    Fails on a missing file, a wrong header, a malformed number or an unknown ``eval_set``. Returns the
    persisted submission with each order's total and organic candidate counts, and the mean training F1.
    """
    export = open_export(spark, csv_dir)
    workspace = Workspace(spark, out_dir)
    run = ModelRun(
        FeatureBuild(_convert_to_parquet(export, workspace), workspace), choice
    )
    submission = run.submission().select("order_id", "products", "n_candidates")
    mean_f1 = run.mean_training_f1(run.training_f1())
    run.importance()

    is_organic = col("p_organic") == 1
    organic_counts = run.build.test_matrix.groupBy("order_id").agg(
        count_if(is_organic).alias("n_organic_candidates")
    )
    enriched = join_lookup(submission, organic_counts, ["order_id"]).fillna(
        {"n_organic_candidates": 0}
    )
    return enriched.withColumn("mean_training_f1", mean_f1.scalar())
