"""Tests that the approximate jobs stay within their documented error bounds."""

import numpy as np
import pytest

from rebasket.features.history import user_history
from rebasket.quality.jobs import approx_feature_quantiles
from rebasket.reports.buyer_sketches import estimate_buyers, product_sketches
from rebasket.reports.jobs import approx_distinct_buyers
from rebasket.sources.shop import open_shop
from rebasket.sql import load_sql
from tests.comparing import assert_same_rows, run_sql, run_reference_sql


def test_buyer_estimates_are_within_tolerance(spark, larger_dir):
    exact = run_reference_sql("exact_distinct_buyers", larger_dir)
    joined = (
        approx_distinct_buyers(spark, larger_dir)
        .toPandas()
        .merge(exact, "outer", ["grain", "group_id", "n_lines"])
    )
    abs_error = (joined.approx_buyers - joined.n_buyers).abs()
    assert len(joined) == len(exact)
    assert (abs_error <= np.maximum(0.05 * joined.n_buyers, 1)).all()


def test_merging_overlapping_sketches_does_not_change_estimates(spark, larger_dir):
    shop = open_shop(spark, larger_dir)
    # Count orders instead of users so the sketches grow beyond their exact, sparse representation.
    history = user_history(shop.prior_lines, shop.orders).selectExpr(
        "product_id", "order_id AS user_id", "order_dow"
    )
    unioned = product_sketches(history.where("order_dow < 3")).union(
        product_sketches(history.repartition(5))
    )
    actual, expected = (
        estimate_buyers(sketches, shop.products)
        for sketches in (unioned, product_sketches(history))
    )
    assert_same_rows(actual.drop("n_lines"), expected.drop("n_lines"))


def test_empty_shop_has_no_buyers(spark, empty_dir):
    estimates = approx_distinct_buyers(spark, empty_dir).withColumnRenamed(
        "approx_buyers", "n_buyers"
    )
    assert_same_rows(estimates, run_sql(load_sql("exact_distinct_buyers"), empty_dir))


@pytest.mark.parametrize("shop", ["larger_dir", "empty_dir"])
def test_quantiles_are_observed_values_within_rank_error(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    train = run_reference_sql("numeric_features", data_dir).query("eval_set == 1")
    quantiles = approx_feature_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 27 * 7
    for feature, pct, n, value in quantiles:
        values = np.sort(train[feature].dropna())
        assert n == len(values)
        ranks = np.flatnonzero(values == value) + 1
        assert (
            np.abs(ranks - n * pct / 100).min() <= 0.001 * n + 1 if n else value is None
        )
