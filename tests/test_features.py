"""Tests for feature values against hand-computed results, and for building, resuming and refreshing feature tables."""

import re
from pathlib import Path

import pytest

from rebasket.features import jobs
from rebasket.features.matrix import DESCRIPTIVE_FEATURES, MODEL_INPUTS
from rebasket.features.pair import pair_totals
from rebasket.features.user import user_feature_table
from rebasket.operators.joins import DuplicateKeyError
from rebasket.plans.feature_build import FeatureBuild
from rebasket.plans.jobs import build_features
from rebasket.sources.shop import open_shop
from rebasket.sources.workspace import Workspace
from tests.comparing import assert_matches_reference_sql, assert_same_rows
from tests.shops import (
    LINES_HEADER,
    ORDERS_HEADER,
    TINY_SHOP,
    make_delivery_rows,
    write_shop,
)


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_product_features(spark, tiny_dir):
    assert collect_sorted(jobs.product_features(spark, tiny_dir)) == [
        (1, 5, 2, 0.4, 0, 1, 0, 0, 0, 0, 4, 1),
        (2, 3, 1, 1 / 3, 1, 0, 1, 0, 0, 0, 3, 2),
        (3, 2, 1, 0.5, 0, 0, 0, 0, 0, 0, 18, 2),
        (4, 2, 1, 0.5, 0, 0, 0, 0, 0, 1, 8, 2),
        (5, 1, 0, 0.0, 0, 0, 0, 0, 1, 0, 3, 1),
        (10, 1, 0, 0.0, 0, 0, 0, 1, 0, 0, 3, 99),
    ]


def test_user_features_count_target_order_and_weight_gaps_by_line_count(
    spark, tiny_dir
):
    assert collect_sorted(jobs.user_features(spark, tiny_dir)) == [
        (1, 4, 7, [1, 2, 4], 3, 1.75, 11.2, True, False),
        (2, 3, 3, [1, 3], 2, 1.0, 30.0, False, True),
        (3, 2, 1, [5], 1, 0.5, None, False, False),
        (4, 2, 2, [2, 10], 2, 1.0, None, False, False),
        (5, 2, 1, [1], 1, 0.5, None, False, False),
    ]


def test_pair_features_sort_by_order_number_and_preserve_null_first_gap(
    spark, tiny_dir
):
    assert collect_sorted(
        jobs.pair_features(spark, tiny_dir).filter("user_id <= 2")
    ) == [
        (1, 1, 100_001, 3, 2, 2 / 3, 4, 20, None),
        (1, 2, 100_002, 2, 1, 0.5, 3, 20, None),
        (1, 4, 100_004, 2, 1, 0.5, 5, 20, 7.0),
        (2, 1, 200_001, 1, 0, 0.0, 2, 50, None),
        (2, 3, 200_003, 2, 1, 0.5, 2, 60, None),
    ]


def test_only_prior_purchases_are_candidates(spark, tiny_dir):
    matrix = jobs.feature_matrix(spark, tiny_dir)
    assert (len(MODEL_INPUTS), len(DESCRIPTIVE_FEATURES)) == (32, 27)
    assert collect_sorted(matrix.select("order_id", "product_id", "label")) == [
        (40, 1, 1),
        (40, 2, 0),
        (40, 4, 1),
        (70, 1, None),
        (70, 3, None),
        (90, 5, 0),
        (110, 2, 1),
        (110, 10, 1),
        (130, 1, 0),
    ]


def test_duplicate_feature_key_fails_matrix_build(spark, tiny_dir, tmp_path):
    shop = open_shop(spark, tiny_dir)
    workspace = Workspace(spark, tmp_path)
    products = jobs.product_features(spark, tiny_dir)
    workspace.table("product_features").replace(products.union(products), shop.stamp)
    with pytest.raises(DuplicateKeyError, match="product_features"):
        FeatureBuild(shop, workspace).finish()


def test_resumed_build_reuses_completed_stages_and_rebuilds_incomplete_stage(
    spark, tiny_dir, tmp_path
):
    for job in (jobs.product_features, jobs.user_features, jobs.pair_features):
        job(spark, tiny_dir, tmp_path)
    next(tmp_path.glob("pair_features/*/_SUCCESS")).unlink()
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }

    assert collect_sorted(build_features(spark, tiny_dir, tmp_path)) == [
        ("pair_features", False, 9, 14),
        ("product_features", True, 6, 14),
        ("test_matrix", False, 2, 3),
        ("train_matrix", False, 7, 11),
        ("user_features", True, 5, 14),
    ]
    assert {
        path: path.stat().st_mtime_ns for path in original_mtimes
    } == original_mtimes


def test_stages_are_rebuilt_when_inputs_change(spark, tmp_path):
    data_dir = write_shop(tmp_path / "data", TINY_SHOP)
    jobs.product_features(spark, data_dir, tmp_path / "out")
    write_shop(
        Path(data_dir), TINY_SHOP | {"prior_lines": TINY_SHOP["prior_lines"][:-1]}
    )
    assert ("product_features", False, 6, 13) in collect_sorted(
        build_features(spark, data_dir, tmp_path / "out")
    )


def test_pair_refresh_applies_each_batch_once_without_historical_lines(
    spark, tiny_dir, tmp_path
):
    out_dir = tmp_path / "out"
    first_result = jobs.pair_features_refresh(spark, tiny_dir, out_dir).toArrow()
    replay_dir = write_shop(
        tmp_path / "resent",
        TINY_SHOP | {"prior_lines": [], "train_lines": TINY_SHOP["train_lines"][::-1]},
    )
    assert_same_rows(
        jobs.pair_features_refresh(spark, replay_dir, out_dir), first_result
    )

    late_data_dir = write_shop(
        tmp_path / "older",
        TINY_SHOP | {"prior_lines": [], "train_lines": [(30, 4, 3, 0)]},
    )
    changed = jobs.pair_features_refresh(spark, late_data_dir, out_dir).filter(
        "change_kind != 'unchanged'"
    )
    assert collect_sorted(changed) == [(1, 4, 4, 2, 0.5, 10, 40, None, "updated")]


def test_user_refresh_writes_only_affected_users_and_is_idempotent(spark, tmp_path):
    deliveries = {
        "orders_csv": make_delivery_rows(
            (
                "orders/1.csv",
                1,
                [ORDERS_HEADER, "80,9,prior,1,2,15,", "90,9,train,2,5,16,10"],
            )
        ),
        "lines_csv": make_delivery_rows(
            ("prior/1.csv", 1, [LINES_HEADER, "120,4,2,0"])
        ),
    }
    data_dir = write_shop(tmp_path / "data", TINY_SHOP | deliveries)
    out_dir = tmp_path / "out"
    assert_matches_reference_sql(
        jobs.user_features_refresh(spark, data_dir, out_dir),
        "user_features_refresh",
        data_dir,
    )
    changes = spark.read.parquet(f"{out_dir}/current_user_features/000002-*")
    assert collect_sorted(changes.select("user_id", "_deleted")) == [
        (3, True),
        (5, False),
        (9, False),
    ]

    # Replay the same deliveries, plus a new one that reassigns order 80 to yet another user.
    deliveries["orders_csv"] += make_delivery_rows(
        ("orders/2.csv", 2, [ORDERS_HEADER, "80,1,prior,1,2,15,"]), first_id=10
    )
    write_shop(tmp_path / "data", TINY_SHOP | deliveries)
    assert_matches_reference_sql(
        jobs.user_features_refresh(spark, data_dir, out_dir),
        "user_features_refresh",
        data_dir,
    )


def test_restart_in_pair_stage_does_not_rejoin_order_lines(
    spark, tiny_dir, tmp_path, monkeypatch
):
    def interrupt(_):
        raise InterruptedError

    def run_build():
        return FeatureBuild(
            open_shop(spark, tiny_dir), Workspace(spark, tmp_path)
        ).features

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("rebasket.plans.feature_build.describe_pairs", interrupt)
        run_build()
    monkeypatch.setattr("rebasket.plans.feature_build.lean_pair_totals", interrupt)
    assert_matches_reference_sql(run_build().pairs, "pair_features", tiny_dir)


def test_segments_are_flagged_without_shuffling_purchases_by_product(
    spark, tiny_dir, no_broadcasts, capsys
):
    shop = open_shop(spark, tiny_dir)
    user_feature_table(shop.orders, shop.prior_lines, shop.products).explain()
    assert "hashpartitioning(product_id" not in capsys.readouterr().out


def test_pair_totals_are_sorted_by_user_within_partitions_using_single_sort_key(
    spark, tiny_dir, capsys
):
    shop = open_shop(spark, tiny_dir)
    totals = pair_totals(shop.prior_lines, shop.orders)
    totals.explain()
    assert re.search(r"Sort \[.*", capsys.readouterr().out)[0].count(" ASC ") == 1
    keys = [
        (row.task, row.user_id)
        for row in totals.selectExpr(
            "spark_partition_id() AS task", "user_id"
        ).collect()
    ]
    assert keys == sorted(keys)
