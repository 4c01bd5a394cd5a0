import itertools

import numpy as np
import pytest

from rebasket.evaluation import jobs
from rebasket.evaluation.baskets import predict_baskets
from rebasket.evaluation.expected_f1 import expected_f1_curve
from rebasket.evaluation.submissions import score_basket_file
from rebasket.plans.feature_build import FeatureBuild
from rebasket.sources.schemas import BASKET_FILE
from rebasket.sources.scratch import create_small_table
from rebasket.sources.shop import open_shop
from rebasket.sources.workspace import Workspace
from tests.comparing import assert_matches_reference_sql, run_sql, run_reference_sql


@pytest.fixture
def scored(spark):
    rows = [
        (40, 1, 1, 0.9),
        (40, 2, 0, 0.3),
        (40, 4, 1, 0.22),
        (90, 5, 0, 0.5),
        (110, 10, 1, 0.6),
        (110, 2, 1, 0.8),
    ]
    return create_small_table(
        spark, rows, "order_id bigint, product_id bigint, label int, pred double"
    )


@pytest.fixture
def targets(spark):
    return create_small_table(spark, zip([40, 90, 110, 130]), "order_id bigint")


def test_basket_files_are_joined_on_order_id_not_row_position(spark):
    ground_truth = create_small_table(
        spark,
        [(40, "1 4"), (110, "2 10"), (90, "None"), (130, "None"), (7, "0")],
        BASKET_FILE,
    )
    predictions = create_small_table(
        spark,
        [(40, "1 2"), (90, "5"), (110, "10 2"), (130, "None"), (8, "0")],
        BASKET_FILE,
    )
    assert score_basket_file(ground_truth, predictions).first() == (5, 1, 1, 0.5)


def test_mean_f1_scores_arbitrary_files_and_ignores_duplicate_rows(spark, tmp_path):
    (tmp_path / "answers.csv").write_text("order_id,products\n1,5 6\n2,7\n1,6\n")
    (tmp_path / "guesses.csv").write_text(
        "order_id,products\n" + "1,6 5\n" * 9 + "2,None\n"
    )
    metrics = jobs.mean_f1(
        spark,
        "unused",
        basket_file=f"{tmp_path}/guesses.csv",
        answer_file=f"{tmp_path}/answers.csv",
    )
    assert metrics.collect() == [(2, 0, 0, 0.5)]


def test_predicted_baskets_report_scores_around_threshold(targets, scored):
    baskets = {
        row.order_id: row[1:] for row in predict_baskets(targets, scored).collect()
    }
    assert baskets[40] == ("1 2", 3, 0.3, 0.22, 0.9)
    assert baskets[130] == ("None", 0, None, None, None)


def test_ground_truth_file_has_header_and_literal_none_for_empty_baskets(
    spark, tiny_dir, tmp_path
):
    jobs.true_baskets(spark, tiny_dir, tmp_path)
    parts = [
        path.read_text().splitlines() for path in tmp_path.glob("true_baskets/*/*.csv")
    ]
    assert {part[0] for part in parts} == {"order_id,products"}
    assert sorted(line for part in parts for line in part[1:]) == [
        "110,2 10",
        "130,None",
        "40,1 4",
        "90,None",
    ]


@pytest.mark.parametrize(
    "probabilities",
    [[], [1.0], [0.3], [0.05, 0.01], [1.0, 1.0, 0.7, 0.5, 0.5, 0.2, 0.01, 0.0]],
)
def test_expected_f1_matches_brute_force_enumeration(probabilities):
    p = np.array(probabilities)
    expected = np.zeros(len(p) + 1)
    for outcome in itertools.product([0, 1], repeat=len(p)):
        outcome_prob = np.prod(np.where(outcome, p, 1 - p))
        for k in range(len(p) + 1):
            expected[k] += outcome_prob * (
                2 * sum(outcome[:k]) / (k + sum(outcome)) if k + sum(outcome) else 1
            )
    assert expected_f1_curve(p) == pytest.approx(expected, abs=1e-6)


def test_expected_f1_is_accurate_at_full_catalog_size():
    sizes = np.arange(25_001)
    assert expected_f1_curve(np.ones(25_000)) == pytest.approx(
        2 * sizes / (sizes + 25_000), abs=1e-6
    )


@pytest.mark.parametrize("shop", ["sample_dir", "awkward_dir", "empty_dir"])
def test_basket_maximizes_expected_f1_for_each_test_order(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    scores = run_reference_sql("frequency_scores", data_dir).sort_values(
        ["score", "product_id"], ascending=[False, True]
    )
    baskets = jobs.expected_f1_baskets(spark, data_dir).collect()
    assert (
        len(baskets)
        == run_sql("FROM shop_orders WHERE eval_set = 'test'", data_dir).num_rows
    )
    for basket in baskets:
        ranked = scores[scores.order_id == basket.order_id]
        curve = expected_f1_curve(ranked.score.to_numpy())
        assert basket.n_candidates == len(ranked)
        assert (
            basket.expected_f1 == pytest.approx(curve.max()) == curve[basket.n_chosen]
        )
        assert basket.products == (
            " ".join(map(str, sorted(ranked.product_id[: basket.n_chosen]))) or "None"
        )


def test_true_baskets_reuse_stored_pairs_only_when_inputs_match(
    spark, awkward_dir, tiny_dir, tmp_path, monkeypatch
):
    assert (
        FeatureBuild(
            open_shop(spark, awkward_dir), Workspace(spark, tmp_path)
        ).features.pairs.count()
        > 0
    )
    assert_matches_reference_sql(
        jobs.true_baskets(spark, tiny_dir, tmp_path), "true_baskets", tiny_dir
    )
    monkeypatch.setattr(
        "rebasket.evaluation.baskets.user_history",
        lambda *_: pytest.fail("lines were joined again"),
    )
    assert_matches_reference_sql(
        jobs.true_baskets(spark, awkward_dir, tmp_path), "true_baskets", awkward_dir
    )
