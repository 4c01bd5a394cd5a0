"""Evaluation jobs. Jobs that evaluate scores use the purchase frequency baseline, so they need no trained model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lit

from rebasket.evaluation import (
    backtest,
    baselines,
    baskets,
    expected_f1,
    metrics,
    submissions,
)
from rebasket.features.history import filter_orders_to_target_users, target_orders
from rebasket.features.user import SEGMENTS, user_feature_table
from rebasket.functions.baskets import basket_size
from rebasket.functions.orders import TEST, TRAIN, in_split
from rebasket.functions.scores import passes
from rebasket.operators.joins import join_lookup
from rebasket.plans.feature_build import FeatureBuild
from rebasket.plans.model_run import ModelChoice, ModelRun
from rebasket.session import run_concurrently
from rebasket.sources.csv_files import publish_baskets, read_baskets
from rebasket.sources.scratch import materialize
from rebasket.sources.shop import Shop, open_shop
from rebasket.sources.workspace import Workspace

# Bucket width, in orders, for grouping users by history length.
HISTORY_BUCKET_WIDTH = 10


def _train_order_ids(shop: Shop) -> DataFrame:
    return target_orders(shop.orders, TRAIN).select("order_id")


def _train_scores(shop: Shop) -> DataFrame:
    return baselines.frequency_scores(shop, target_orders(shop.orders, TRAIN))


def _load_submissions(shop: Shop) -> DataFrame:
    return materialize(submissions.parse_submissions(shop.table("submitted_baskets")))


def _load_scoring_inputs(
    shop: Shop, targets: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the parsed submissions, the target orders with their true basket sizes, and the ground truth."""
    loaders = [
        partial(_load_submissions, shop),
        lambda: materialize(baskets.true_reorders(shop)),
    ]
    parsed, ground_truth = run_concurrently(targets.sparkSession, loaders)
    return parsed, submissions.with_true_sizes(targets, ground_truth), ground_truth


def true_baskets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ground truth file, listing the products actually reordered in each train order.

    If ``out_dir`` contains pair features built from the same inputs, they are reused to look up prior purchases.
    """
    shop = open_shop(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    pairs = FeatureBuild(shop, workspace).stored("pair_features")
    ground_truth = baskets.with_basket_text(
        _train_order_ids(shop), baskets.true_reorders(shop, pairs)
    )
    published = publish_baskets(ground_truth, workspace.output("true_baskets"))
    return published.withColumn("n_products", basket_size(col("products")))


def baseline_baskets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a baseline basket file per split, predicting products bought in over 22% of a user's prior orders."""
    shop = open_shop(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    targets = target_orders(shop.orders)
    above_threshold = baselines.frequency_scores(shop, targets, labelled=False).filter(
        passes(col("pred"))
    )
    predicted = materialize(
        baskets.with_basket_text(
            targets.select("order_id", "eval_set"), above_threshold
        )
    )

    def publish_split(split: str) -> DataFrame:
        published = publish_baskets(
            predicted.filter(in_split(split)),
            workspace.output(f"baseline_{split}_baskets"),
        )
        return published.select("order_id", lit(split).alias("eval_set"), "products")

    return (
        publish_split(TRAIN)
        .unionByName(publish_split(TEST))
        .withColumn("n_products", basket_size(col("products")))
    )


def mean_f1(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    basket_file: str | None = None,
    answer_file: str | None = None,
    choice: ModelChoice = ModelChoice(),
) -> DataFrame:
    """Score a basket file against a ground truth file, reporting mean F1 and missing and unexpected order counts.

    Both are CSV files with the header ``order_id,products``. ``basket_file`` defaults to the model's train
    predictions and ``answer_file`` to the output of ``true_baskets``. If both are given, ``data_dir`` is not read.
    """
    workspace = Workspace(spark, out_dir)
    if not basket_file:
        basket_file = ModelRun(
            FeatureBuild(open_shop(spark, data_dir), workspace), choice
        ).train_basket_file()
    if not answer_file:
        true_baskets(spark, data_dir, workspace.root)
        answer_file = workspace.output("true_baskets").latest().path
    score = submissions.score_basket_file(
        read_baskets(spark, answer_file), read_baskets(spark, basket_file)
    )
    return workspace.table("mean_f1").replace(score)


def expected_f1_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test basket at the size that maximizes expected F1, instead of using a fixed threshold."""
    shop = open_shop(spark, data_dir)
    targets = target_orders(shop.orders, TEST)
    return expected_f1.predict_max_f1_baskets(
        targets, baselines.frequency_scores(shop, targets, labelled=False)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean F1 on the train orders at each threshold in 1% steps, for threshold tuning."""
    shop = open_shop(spark, data_dir)
    return metrics.f1_by_threshold(_train_order_ids(shop), _train_scores(shop)).drop(
        "n_orders"
    )


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean F1 across the baselines: empty basket, all candidates, last basket and purchase frequency."""
    return baselines.compare_baselines(open_shop(spark, data_dir))


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a point-in-time backtest of the frequency baseline on every past order and report F1 by order number."""
    shop = open_shop(spark, data_dir)
    return (
        backtest.backtest_frequency_rule(shop.orders, shop.prior_lines)
        .groupBy("order_number")
        .agg(
            count("*").alias("n_orders"),
            *(
                F.sum(name).alias(name)
                for name in ("n_candidates", "n_predicted", "n_true", "n_hits")
            ),
            avg("f1").alias("mean_f1"),
        )
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and NDCG for the top 1, 5, 10 and 20 candidates of each train order."""
    return metrics.ranking_quality(_train_scores(open_shop(spark, data_dir)))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss, Brier score and exact ROC AUC over all train candidates."""
    return metrics.probability_quality(_train_scores(open_shop(spark, data_dir)))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monotonic mapping from score to observed reorder rate, so thresholds can be read as probabilities."""
    return metrics.calibration_table(_train_scores(open_shop(spark, data_dir)))


def candidate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per department, the fraction of purchases that are candidates and of candidates that are purchased."""
    return baselines.coverage_by_department(open_shop(spark, data_dir))


def parse_submitted_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each submitted basket string into a set of product ids and flag malformed rows."""
    return submissions.parse_submissions(
        open_shop(spark, data_dir).table("submitted_baskets")
    )


def submission_order_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every submission against the ground truth basket of each train order."""
    shop = open_shop(spark, data_dir)
    return submissions.score_all_orders(
        *_load_scoring_inputs(shop, _train_order_ids(shop))
    )


def submission_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank submissions by mean F1 and count their invalid, unexpected and missing predictions."""
    shop = open_shop(spark, data_dir)
    parsed, targets, ground_truth = _load_scoring_inputs(shop, _train_order_ids(shop))
    return submissions.build_leaderboard(
        parsed,
        _train_order_ids(shop),
        submissions.score_answers(parsed, targets, ground_truth),
    )


def submission_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each submission's F1 gap to the leader is statistically significant."""
    shop = open_shop(spark, data_dir)
    parsed, targets, ground_truth = _load_scoring_inputs(shop, _train_order_ids(shop))
    scores = submissions.score_answers(parsed, targets, ground_truth)
    return submissions.compare_to_leader(parsed, _train_order_ids(shop).count(), scores)


def f1_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each submission's mean F1 by pet segment, baby segment and history length."""
    shop = open_shop(spark, data_dir)
    orders = target_orders(shop.orders, TRAIN).select("order_id", "user_id")
    history_bucket = (
        floor(col("u_total_orders") / HISTORY_BUCKET_WIDTH) * HISTORY_BUCKET_WIDTH
    ).alias("orders_from")
    users = user_feature_table(
        filter_orders_to_target_users(shop.orders, orders),
        shop.prior_lines,
        shop.products,
    )
    orders = materialize(
        join_lookup(
            orders, users.select("user_id", *SEGMENTS, history_bucket), ["user_id"]
        )
    )
    parsed, targets, ground_truth = _load_scoring_inputs(shop, orders)
    scores = submissions.score_answers(parsed, targets, ground_truth)
    return submissions.means_by_segment(
        parsed, targets, scores, [*SEGMENTS, "orders_from"]
    )


def submission_blend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a basket file that blends all submissions by majority vote per train order and product."""
    shop = open_shop(spark, data_dir)
    blended = materialize(
        submissions.blend_by_majority_vote(
            _load_submissions(shop), _train_order_ids(shop)
        )
    )
    publish_baskets(blended, Workspace(spark, out_dir).output("blended_baskets"))
    return blended
