"""Tests for the model jobs. They share an output directory, so they reuse one feature matrix and one default model."""

import json
import math
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit, monotonically_increasing_id

from rebasket.evaluation.baskets import predict_baskets
from rebasket.evaluation.jobs import mean_f1
from rebasket.features.history import target_orders
from rebasket.features.matrix import DESCRIPTIVE_FEATURES
from rebasket.models import linear
from rebasket.models.boosting import BoostingSettings, ReorderModel, fit_reorder_model
from rebasket.plans.feature_build import FeatureBuild
from rebasket.plans.model_run import ModelRun
from rebasket.quality.jobs import feature_correlations, feature_drift
from rebasket.sources.shop import open_shop
from rebasket.sources.workspace import Workspace
from rebasket.streaming.jobs import stream_basket_predictions
from tests.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    run_reference_sql,
)

FAST_SETTINGS = BoostingSettings(n_trees=2, max_depth=3)


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def build(spark, sample_dir, out_dir):
    return FeatureBuild(open_shop(spark, sample_dir), Workspace(spark, out_dir))


def mean_log_loss(predictions) -> float:
    return -np.log(
        np.where(predictions.label == 1, predictions.pred, 1 - predictions.pred)
    ).mean()


def roc_auc(scores, labels) -> float:
    n_positive = (labels == 1).sum()
    return (scores.rank()[labels == 1].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (labels == 0).sum()
    )


def predict_all_baseline_f1(data_dir) -> float:
    return (
        run_reference_sql("baseline_comparison", data_dir)
        .set_index("rule_name")
        .mean_f1["everything"]
    )


def test_fit_is_deterministic_and_round_trips_through_save_and_load(build, tmp_path):
    model = fit_reorder_model(build.train_matrix, FAST_SETTINGS)
    model.save(f"{tmp_path}/model")
    expected = model.score(build.test_matrix).toArrow()
    assert (
        ReorderModel.load(f"{tmp_path}/model")
        .score(build.test_matrix)
        .toArrow()
        .equals(expected)
    )
    assert_same_rows(
        fit_reorder_model(build.train_matrix.repartition(5), FAST_SETTINGS).score(
            build.test_matrix
        ),
        expected,
    )


def test_streaming_predictions_match_batch_predictions(
    spark, sample_dir, out_dir, build
):
    streamed = stream_basket_predictions(spark, sample_dir, out_dir)
    assert_same_rows(streamed, ModelRun(build).submission().select(*streamed.columns))


@pytest.mark.parametrize("job", [feature_drift, feature_correlations])
def test_profiling_jobs_reuse_stored_matrices(spark, sample_dir, out_dir, job):
    assert_matches_reference_sql(
        job(spark, sample_dir, out_dir), job.__name__, sample_dir
    )
    assert len(list(out_dir.glob("train_matrix/*"))) == 1


def test_logistic_coefficients_require_both_classes_and_ignore_constant_features(build):
    assert (
        linear.logistic_coefficients(build.train_matrix.where("label = 0"))
        .toPandas()
        .coefficient.isna()
        .all()
    )
    coefficients = linear.logistic_coefficients(
        build.train_matrix.withColumn("flat", lit(0.1)), ("flat", "up_orders")
    )
    assert coefficients.first()[2:] == (0.0, 0.0)


@pytest.mark.parametrize("n_rows", [1, 2, 3])
def test_tiny_training_set_produces_usable_model(build, n_rows):
    train_df = build.train_matrix.orderBy("order_id", "product_id").limit(n_rows)
    train_df = train_df.withColumn(
        "label", (monotonically_increasing_id() == 1).cast("int")
    )
    model = fit_reorder_model(train_df)
    assert model.score(build.test_matrix).toPandas().pred.between(0, 1).all()
    assert n_rows == 1 or model.trees.totalNumNodes > model.trees.getNumTrees


def test_empty_training_set_marks_model_untrained_and_predicts_empty_baskets(
    build, tmp_path
):
    with pytest.warns(UserWarning, match="untrained"):
        model = fit_reorder_model(build.train_matrix.limit(0)).save(f"{tmp_path}/model")
    assert (
        json.loads((tmp_path / "model" / "model.json").read_text())["trained"] is False
    )
    baskets = predict_baskets(
        target_orders(build.shop.orders, "test"), model.score(build.test_matrix)
    )
    assert {basket.products for basket in baskets.collect()} == {"None"}
