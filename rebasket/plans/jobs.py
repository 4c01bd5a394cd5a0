"""End-to-end jobs. Rerunning a job with the same ``out_dir`` resumes it where it stopped."""

from pyspark.sql import DataFrame, SparkSession

from rebasket.plans.delivery_run import submission_after_deliveries
from rebasket.plans.feature_build import FeatureBuild
from rebasket.plans.model_run import ModelChoice, ModelRun, submission_from_csv
from rebasket.sources.shop import open_shop
from rebasket.sources.workspace import Workspace


def build_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the feature tables and matrices missing from ``out_dir``, and report which stages were reused."""
    return FeatureBuild(open_shop(spark, data_dir), Workspace(spark, out_dir)).finish()


def csv_to_submission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    choice: ModelChoice = ModelChoice(),
) -> DataFrame:
    """Build features, matrices, a model, a submission, F1 and feature importances from a folder of six CSV files."""
    return submission_from_csv(spark, data_dir, out_dir, choice)


def update_submission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    choice: ModelChoice = ModelChoice(),
) -> DataFrame:
    """Apply newly delivered order, line and product files, and rescore all test orders with the saved model.

    Files may arrive out of order, across any number of runs, and more than once.
    """
    build = FeatureBuild(open_shop(spark, data_dir), Workspace(spark, out_dir))
    return submission_after_deliveries(ModelRun(build, choice))
