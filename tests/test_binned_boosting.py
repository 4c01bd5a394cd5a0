"""Tests for binned training on large matrices. A session config forces the small test matrices onto that path."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import col, expr, lit, nullif, pmod, xxhash64

from rebasket.evaluation.jobs import mean_f1
from rebasket.models import binned_boosting
from rebasket.models.boosting import (
    BoostingSettings,
    fit_reorder_model,
    fit_reorder_models,
)
from rebasket.models.explain import explain_predictions, read_tree_nodes
from rebasket.plans.jobs import csv_to_submission
from rebasket.plans.model_run import ModelChoice
from rebasket.sources.csv_files import write_export
from rebasket.sources.shop import open_shop
from rebasket.streaming.jobs import stream_basket_predictions
from tests.settings import session_settings

LARGE_FIT_CONF = {"spark.rebasket.binnedFitRows": "0"}
SMALL_TREES = BoostingSettings(n_trees=2, max_depth=2)


@pytest.fixture(scope="module")
def rows(spark):
    inputs = {
        name: pmod(xxhash64("id", lit(name)), lit(n))
        for name, n in dict(a=7, b=20, c=3, d=999).items()
    }
    df = spark.range(6000).withColumns(
        inputs | {"order_id": expr("id DIV 9"), "product_id": col("id") % 9}
    )
    label = expr("int(pmod(xxhash64(id), 100) < 3 * a + b * c + d / 40)")
    return df.withColumns({"label": label, "c": nullif("c", lit(0))})


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("binned")


@pytest.fixture
def only_binned_fits(spark, monkeypatch):
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda *_: pytest.fail("a large matrix was cached as row objects"),
    )
    with session_settings(spark, LARGE_FIT_CONF):
        yield


def collect_scores(model, df) -> np.ndarray:
    return model.score(df).toPandas().sort_values("id").pred.to_numpy()


def test_binned_trees_match_mllib_without_sampling(spark, rows, tmp_path):
    settings = BoostingSettings(
        3,
        4,
        0.3,
        row_sample=1,
        column_sample=1,
        min_leaf_share=0.02,
        inputs=("c", "a", "b"),
    )
    mllib_model = fit_reorder_model(rows, settings)
    with session_settings(spark, LARGE_FIT_CONF):
        binned_model = fit_reorder_model(rows, settings).save(f"{tmp_path}/model")
    assert binned_model.trees.totalNumNodes == mllib_model.trees.totalNumNodes > 45
    np.testing.assert_allclose(
        collect_scores(binned_model, rows), collect_scores(mllib_model, rows), atol=1e-6
    )


def test_fit_depends_on_seed_but_not_on_partitioning_or_other_fits(
    spark, rows, only_binned_fits
):
    settings_a, settings_b = (
        BoostingSettings(2, 3, inputs=("a", "b", "c", "d"), seed=seed)
        for seed in (1, 2)
    )
    joint_models = fit_reorder_models(
        rows, [BoostingSettings(1, 1, inputs=("d",)), settings_a, settings_b]
    )
    standalone_model = fit_reorder_model(rows.repartition(5), settings_a)
    assert (
        joint_models[1].stamp() == standalone_model.stamp() != joint_models[2].stamp()
    )


def test_samples_rows_per_tree_and_features_per_node(
    spark, rows, tmp_path, only_binned_fits
):
    settings = BoostingSettings(3, 3, column_sample=0.25, inputs=("a", "b", "c", "d"))
    fit_reorder_model(rows, settings).save(f"{tmp_path}/model")
    nodes = spark.read.parquet(f"{tmp_path}/model/trees/data").select(
        "treeID", "nodeData.*", "nodeData.split.*"
    )
    sample_sizes = {root.rawCount for root in nodes.where("id = 0").collect()}
    assert list(sample_sizes) == pytest.approx([4500] * 3, rel=0.03)
    assert (
        len(
            {
                node.featureIndex
                for node in nodes.where("treeID = 0 AND leftChild > 0").collect()
            }
        )
        > 1
    )


def test_large_export_uses_binned_fit(spark, tiny_dir, tmp_path, only_binned_fits):
    write_export(open_shop(spark, tiny_dir), f"{tmp_path}/csv")
    baskets = csv_to_submission(
        spark, f"{tmp_path}/csv", choice=ModelChoice(SMALL_TREES, threshold=0)
    )
    assert [basket[:3] for basket in baskets.collect()] == [(70, "1 3", 2)]


def test_large_fit_ranks_feature_contributions_in_batches(
    spark, rows, tmp_path, only_binned_fits, capsys
):
    model = fit_reorder_model(
        rows, BoostingSettings(1, 1, inputs=("d", "c", "b", "a"))
    ).save(f"{tmp_path}/model")
    explanations = explain_predictions(
        model, read_tree_nodes(spark, f"{tmp_path}/model"), rows, n_reasons=3
    )
    explanations.explain()
    assert "sort_array" not in capsys.readouterr().out

    joined = explanations.toPandas().merge(rows.toPandas())
    top, *lower_ranked = (joined[joined.place == rank] for rank in (1, 2, 3))
    (split_feature,) = set(top.feature)
    assert [set(group.feature) for group in lower_ranked] == [
        {name} for name in "abcd" if name != split_feature
    ][:2]
    np.testing.assert_array_equal(top.feature_value, top[split_feature])
    np.testing.assert_allclose(
        1 / (1 + np.exp(-top.base_log_odds - top.effect - top.other_effects)), top.pred
    )


def test_bin_packing_is_lossless_and_uses_fewer_bytes():
    bins = np.random.default_rng(1).integers(
        [[1], *[[2]] * 4, *[[32]] * 9, [7]], size=(15, 500), dtype=np.uint8
    )
    packed = binned_boosting._PackedBins(bins)
    indices = np.arange(0, 500, 3)
    assert sum(word.nbytes for word in packed.words) == 8 * 500
    np.testing.assert_array_equal(packed.select(range(15), indices), bins[:, indices])
    for column, max_bin in np.ndindex(15, 32):
        np.testing.assert_array_equal(
            packed.at_most(column, max_bin, indices), bins[column, indices] <= max_bin
        )


@pytest.mark.parametrize("n_rows", [0, 10, 5000])
def test_histograms_are_exact_for_small_and_large_inputs(n_rows):
    rng = np.random.default_rng(2)
    histograms = np.zeros((5, 32), np.int64)
    columns = rng.integers(32, size=(5, n_rows), dtype=np.uint16)
    weights = rng.integers(-99, 99, n_rows)
    binned_boosting._fill_histograms(list(columns), weights, iter(histograms))
    np.testing.assert_array_equal(
        histograms, [np.bincount(column, weights, 32) for column in columns]
    )


def test_skips_aggregation_pass_for_nodes_too_small_to_split(
    rows, only_binned_fits, monkeypatch
):
    passes, tree_reduce = [], RDD.treeReduce
    monkeypatch.setattr(
        RDD, "treeReduce", lambda *args: passes.append(1) or tree_reduce(*args)
    )
    model = fit_reorder_model(
        rows, BoostingSettings(n_trees=1, min_leaf_share=0.3, inputs=("d",))
    )
    assert (model.trees.totalNumNodes, len(passes)) == (3, 1)


@pytest.fixture
def summed_by_pass(monkeypatch):
    results, tree_reduce = [], RDD.treeReduce
    monkeypatch.setattr(
        RDD,
        "treeReduce",
        lambda *args: results.append(tree_reduce(*args)) or results[-1],
    )
    return results


def test_aggregates_histograms_only_for_smaller_sibling(
    rows, only_binned_fits, summed_by_pass
):
    fit_reorder_model(rows, BoostingSettings(1, 3, row_sample=1, inputs=("d",)))
    root_count, *level_counts = (
        histograms[..., 0].sum() for histograms in summed_by_pass
    )
    assert root_count == 6000 and len(level_counts) == 2 and max(level_counts) <= 3000


def test_fits_differing_only_in_learning_rate_share_first_two_trees(
    rows, only_binned_fits, summed_by_pass
):
    low_rate, high_rate = (
        BoostingSettings(3, 1, rate, inputs=("d",)) for rate in (0.02, 0.5)
    )
    joint_models = fit_reorder_models(rows, [low_rate, high_rate])
    assert list(map(len, summed_by_pass)) == [1, 1, 2]
    assert (
        joint_models[1].stamp()
        == fit_reorder_model(rows, high_rate).stamp()
        != joint_models[0].stamp()
    )


@pytest.mark.parametrize("n_bounds", [0, 1, 31])
def test_assigns_bins_to_boundary_and_non_finite_values(n_bounds):
    bounds = np.arange(float(n_bounds))
    values = np.array([np.nan, np.inf, -np.inf, *np.arange(-1, 33, 0.5)])
    bins = binned_boosting._assign_bins(values, bounds)
    np.testing.assert_array_equal(
        bins, bounds.searchsorted(values).astype(np.uint8), strict=True
    )
