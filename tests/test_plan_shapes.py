"""Test Spark's physical plans with automatic broadcast joins disabled to simulate large tables."""

import re

import pytest
from pyspark.sql.functions import col, when, xxhash64

from rebasket.evaluation.baselines import frequency_scores
from rebasket.features import jobs as features
from rebasket.features.history import target_orders
from rebasket.features.matrix import assemble_matrix
from rebasket.features.pair import pair_totals
from rebasket.features.product import product_totals
from rebasket.features.rewind import rewind_one_order
from rebasket.operators import joins
from rebasket.plans.feature_build import FeatureBuild
from rebasket.reports.jobs import buy_again_top10, name_token_reorder_rates
from rebasket.sources.shop import open_shop
from rebasket.sources.workspace import Workspace
from tests.comparing import assert_matches_reference_sql
from tests.settings import session_settings
from tests.shops import TINY_SHOP, write_shop

pytestmark = pytest.mark.usefixtures("no_broadcasts")


@pytest.fixture
def shop(spark, sample_dir):
    return open_shop(spark, sample_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def shuffle_keys(plan: str) -> list[str]:
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    return sorted(re.sub(r"#\d+L?", "", key) for key in keys)


@pytest.fixture(scope="module")
def even_dir(tmp_path_factory):
    """Write a shop dataset with 1,000 order lines, ten per user."""
    orders = [(n, n // 2, "prior", 1 + n % 2, 0, 9, 7.0) for n in range(200)]
    lines = [(n // 5, 1 + n % 5, 1 + n % 5, 0) for n in range(1000)]
    return write_shop(
        tmp_path_factory.mktemp("even"),
        TINY_SHOP | {"shop_orders": orders, "prior_lines": lines},
    )


@pytest.fixture
def assert_sized_by_lines(spark, even_dir, plan_of):
    """Assert that lines are joined, repartitioned by user based on line count, and not shuffled again."""

    def check(job, *downstream_keys: str) -> None:
        with session_settings(spark, {"spark.rebasket.linesPerTask": "10"}):
            plan = plan_of(job(spark, even_dir))
        n_partitions = max(100, spark.sparkContext.defaultParallelism)
        assert re.search(
            rf"hashpartitioning\(user_id#\d+L, {n_partitions}\), REPARTITION_BY_NUM",
            plan,
        )
        assert set(shuffle_keys(plan)) == {"order_id", "user_id", *downstream_keys}

    return check


def test_product_totals_read_two_columns_and_shuffle_partial_counts(shop, plan_of):
    plan = plan_of(product_totals(shop.prior_lines))
    assert "ReadSchema: struct<product_id:bigint,reordered:int>" in plan
    assert "partial_count" in plan and shuffle_keys(plan) == ["product_id"]


def test_pair_totals_use_hash_aggregate(shop, plan_of):
    plan = plan_of(pair_totals(shop.prior_lines, shop.orders))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_labelling_does_not_shuffle_candidates(shop, plan_of):
    plan = plan_of(frequency_scores(shop, target_orders(shop.orders, "train")))
    assert "EqualTo(eval_set,train)" in plan
    assert "order_id, product_id" not in shuffle_keys(plan)


@pytest.mark.parametrize(
    "job", [features.pair_streak_features, features.order_repeat_features]
)
def test_sequence_features_shuffle_by_user_once(spark, sample_dir, plan_of, job):
    assert shuffle_keys(plan_of(job(spark, sample_dir))) == [
        "order_id",
        "order_id",
        "user_id",
    ]


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(buy_again_top10(spark, sample_dir))
    )


def test_join_aggregate_uses_skew_join_for_hot_key(
    spark, sample_dir, small_tasks, plan_of
):
    open_shop(spark, sample_dir)
    key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(20_000, numPartitions=8).select(
        key, xxhash64("id").alias("payload")
    )
    joined = joins.join_aggregate(df, df.groupBy("key").count(), ["key"])
    assert len(joined.collect()) == 20_000
    assert "skew=true" in plan_of(joined)


def test_table_is_broadcast_only_within_size_limit(shop, plan_of, monkeypatch):
    def get_join_plan() -> str:
        product_ids = joins.broadcast_if_small(shop.products.select("product_id"))
        return plan_of(shop.prior_lines.join(product_ids, "product_id"))

    assert "BroadcastHashJoin" in get_join_plan()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    assert "Broadcast" not in get_join_plan()


def test_streak_features_scale_partitions_with_line_count(assert_sized_by_lines):
    assert_sized_by_lines(features.pair_streak_features)


def test_department_buyers_scale_partitions_with_line_count(assert_sized_by_lines):
    assert_sized_by_lines(features.department_buyers, "department_id")


def test_skips_repartition_by_user_when_user_exceeds_lines_per_task(
    spark, tiny_dir, plan_of
):
    with session_settings(spark, {"spark.rebasket.linesPerTask": "5"}):
        buyers = features.department_buyers(spark, tiny_dir)
    assert "user_id" not in shuffle_keys(plan_of(buyers))
    assert_matches_reference_sql(buyers, "department_buyers", tiny_dir)


def test_token_reorder_rates_scale_partitions_with_line_count(assert_sized_by_lines):
    assert_sized_by_lines(
        name_token_reorder_rates, "product_id", "token", "token, user_id"
    )


def test_user_aisle_features_do_not_reshuffle_lines(assert_sized_by_lines):
    assert_sized_by_lines(features.user_aisle_features)


def test_pair_totals_do_not_shuffle_partial_aggregates(assert_sized_by_lines):
    def compute_pair_totals(spark, data_dir):
        shop = open_shop(spark, data_dir)
        return pair_totals(shop.prior_lines, shop.orders)

    assert_sized_by_lines(compute_pair_totals)


def test_rewind_filters_lines_without_shuffle(shop, plan_of):
    assert shuffle_keys(plan_of(rewind_one_order(shop).prior_lines)) == []


def test_order_repeat_features_scale_partitions_with_line_count(assert_sized_by_lines):
    assert_sized_by_lines(features.order_repeat_features)


def test_candidates_shuffle_by_product_only_above_broadcast_limit(
    spark, shop, plan_of, monkeypatch
):
    features = FeatureBuild(shop, Workspace(spark)).features

    def get_shuffle_keys() -> list[str]:
        return shuffle_keys(
            plan_of(
                assemble_matrix(target_orders(shop.orders), features, shop.train_lines)
            )
        )

    assert "product_id" not in get_shuffle_keys()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    assert "product_id" in get_shuffle_keys()
