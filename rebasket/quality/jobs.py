"""Data quality jobs. Feature matrix jobs cover the 27 descriptive features, treating true as 1 and false as 0."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rebasket.features.matrix import DESCRIPTIVE_FEATURES, build_transient_matrix
from rebasket.functions.orders import PRIOR, TRAIN
from rebasket.operators.correlation import pairwise_correlations
from rebasket.plans.feature_build import FeatureBuild
from rebasket.quality import audits, profiles
from rebasket.sources.scratch import materialize
from rebasket.sources.shop import open_shop
from rebasket.sources.workspace import Workspace


def _matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None, train_only: bool = False
) -> DataFrame:
    """Return the feature matrix shared by jobs in ``out_dir``, or a transient one if ``out_dir`` is not set."""
    shop = open_shop(spark, data_dir)
    if not out_dir:
        return (
            build_transient_matrix(shop, TRAIN)
            if train_only
            else build_transient_matrix(shop)
        )
    build = FeatureBuild(shop, Workspace(spark, out_dir))
    return build.train_matrix if train_only else build.whole_matrix


def input_integrity_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the number of rows failing each of eight checks, for both line tables. A row can fail several.

    The checks are: an unknown order, product, aisle or department; an order from the wrong split; a null cart
    position or reorder flag; a duplicate (order, product) key; a product id too large for the packed pair key.
    """
    shop = open_shop(spark, data_dir)
    prior, train = (
        audits.check_line_integrity(shop, shop.table(name), split).select(
            lit(name).alias("table_name"), "*"
        )
        for name, split in (("prior_lines", PRIOR), ("train_lines", TRAIN))
    )
    return (
        Workspace(spark, out_dir)
        .table("input_integrity_report")
        .replace(prior.unionByName(train))
    )


def order_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose order sequence would distort features or leak future purchases, with failure counts."""
    shop = open_shop(spark, data_dir)
    return audits.find_invalid_order_sequences(shop.orders, shop.prior_lines)


def reordered_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prior and train lines whose ``reordered`` flag is inconsistent with the user's order history."""
    shop = open_shop(spark, data_dir)
    return audits.find_invalid_reorder_flags(
        shop.orders, shop.prior_lines, shop.train_lines
    )


def feature_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile every feature per split: missing values, distinct values, range, mean and dispersion."""
    histogram = profiles.value_counts(
        _matrix(spark, data_dir, out_dir), DESCRIPTIVE_FEATURES
    )
    return (
        Workspace(spark, out_dir)
        .table("feature_profile")
        .replace(profiles.profile_by_split(histogram))
    )


def feature_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure each feature's distribution drift between the train and test candidates."""
    histogram = profiles.value_counts(
        _matrix(spark, data_dir, out_dir), DESCRIPTIVE_FEATURES
    )
    return (
        Workspace(spark, out_dir)
        .table("feature_drift")
        .replace(profiles.drift_between_splits(histogram))
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute pairwise correlations among the features and the label over the train candidates."""
    columns = [*DESCRIPTIVE_FEATURES, "label"]
    train = _matrix(spark, data_dir, out_dir, train_only=True).select(*columns)
    correlations = pairwise_correlations(
        train if out_dir else materialize(train), columns
    )
    return Workspace(spark, out_dir).table("feature_correlations").replace(correlations)


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute seven quantiles of every feature over the train candidates, for binning and outlier detection."""
    histogram = profiles.value_counts(
        _matrix(spark, data_dir, out_dir, train_only=True), DESCRIPTIVE_FEATURES
    )
    quantiles = profiles.train_quantiles(histogram).withColumnRenamed(
        "value", "approx_value"
    )
    return (
        Workspace(spark, out_dir).table("approx_feature_quantiles").replace(quantiles)
    )
