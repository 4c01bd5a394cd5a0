"""Test that batch scoring, used for large feature matrices, matches MLlib's row-by-row scoring."""

from contextlib import contextmanager
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from rebasket.evaluation.baskets import predict_baskets
from rebasket.evaluation.jobs import mean_f1
from rebasket.models.boosting import BoostingSettings, fit_reorder_model
from rebasket.plans.jobs import csv_to_submission
from rebasket.plans.model_run import ModelChoice
from rebasket.sources.csv_files import write_export
from rebasket.sources.shop import open_shop
from rebasket.streaming.jobs import stream_basket_predictions
from tests.comparing import assert_same_rows
from tests.settings import session_settings

LARGE_FIT_CONF = {"spark.rebasket.binnedFitRows": "0"}
SETTINGS = BoostingSettings(3, 3, 0.3, column_sample=0.6, inputs=("c", "a", "b"))
MODEL_CHOICE = ModelChoice(BoostingSettings(n_trees=2, max_depth=2))


@contextmanager
def only_batches(spark):
    with pytest.MonkeyPatch.context() as patch, session_settings(spark, LARGE_FIT_CONF):
        for method in ("transform", "evaluateEachIteration"):
            patch.setattr(
                GBTClassificationModel,
                method,
                lambda *_: pytest.fail("rows were scored one by one"),
            )
        yield


@pytest.fixture(scope="module")
def rows(spark):
    features = {
        name: pmod(xxhash64("id", lit(name)), lit(n))
        for name, n in dict(a=7, b=20, c=3).items()
    }
    keys = {
        "order_id": expr("id DIV 9"),
        "user_id": expr("id DIV 9"),
        "product_id": col("id") % 9,
    }
    label = expr("int(pmod(xxhash64(id), 100) < 5 * a + b * c)")
    return (
        spark.range(3000, numPartitions=2)
        .withColumns(features | keys)
        .withColumn("label", label)
    )


@pytest.fixture(scope="module")
def model(spark, rows):
    with session_settings(spark, LARGE_FIT_CONF):
        return fit_reorder_model(rows, SETTINGS)


def test_batch_scores_match_mllib_on_split_thresholds_and_edge_cases(
    spark, rows, model
):
    values = lit(
        [
            None,
            float("nan"),
            float("inf"),
            float("-inf"),
            *np.arange(0, 7, 0.5).tolist(),
        ]
    )
    edge_case_df = rows.withColumn("a", values[(col("id") % 18).cast("int")])
    expected = model.score(edge_case_df).toPandas()
    with only_batches(spark):
        scored = model.score(edge_case_df).toPandas()
        assert model.score(edge_case_df.where("id < 0")).collect() == []
    assert (
        list(scored.columns) == list(expected.columns) and expected.pred.nunique() > 10
    )
    np.testing.assert_allclose(scored.pred, expected.pred, rtol=1e-14)


def test_tree_without_splits_scores_every_row(spark, rows):
    with only_batches(spark):
        single_leaf_model = fit_reorder_model(
            rows, BoostingSettings(1, 0, inputs=("a",))
        )
        scored = single_leaf_model.score(rows).toPandas()
    np.testing.assert_allclose(
        scored.pred, single_leaf_model.score(rows).toPandas().pred, rtol=1e-14
    )


def assert_batch_scoring_matches_mllib(job, spark, data_dir, out_dir):
    """Assert that ``job`` returns the same rows with batch scoring and MLlib scoring.

    The second run loads the model saved by the first and scores it with MLlib.
    """
    with only_batches(spark):
        batch_result = job(spark, data_dir, out_dir, choice=MODEL_CHOICE).toArrow()
    assert batch_result.num_rows > 0
    assert_same_rows(batch_result, job(spark, data_dir, out_dir, choice=MODEL_CHOICE))


def test_batch_csv_to_submission_matches_mllib(spark, tiny_dir, tmp_path):
    write_export(open_shop(spark, tiny_dir), f"{tmp_path}/csv")
    assert_batch_scoring_matches_mllib(
        csv_to_submission, spark, f"{tmp_path}/csv", f"{tmp_path}/out"
    )


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("batches")


def test_batch_mean_f1_matches_mllib(spark, tiny_dir, out_dir):
    assert_batch_scoring_matches_mllib(mean_f1, spark, tiny_dir, out_dir)


def test_batch_baskets_match_mllib_and_apply_trees_once(spark, rows, model, capsys):
    targets_df = rows.select("order_id").distinct()
    with only_batches(spark):
        baskets_df = predict_baskets(targets_df, model.score(rows))
    baskets_df.explain()
    assert capsys.readouterr().out.count("apply_trees(") == 1
    assert_same_rows(baskets_df, predict_baskets(targets_df, model.score(rows)))


def test_batch_scoring_prunes_unused_features(spark, rows):
    with_constant_df = rows.withColumn("flat", lit(1))
    with only_batches(spark):
        fitted_model = fit_reorder_model(
            with_constant_df,
            BoostingSettings(1, 3, column_sample=1, inputs=("c", "flat", "a", "b")),
        )
        scored = fitted_model.score(rows).toPandas()
    assert scored.pred.nunique() > 4
    np.testing.assert_allclose(
        scored.pred, fitted_model.score(with_constant_df).toPandas().pred, rtol=1e-14
    )
