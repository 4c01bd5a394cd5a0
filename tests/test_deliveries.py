"""Tests that processing deliveries incrementally gives the same result as processing them in a single run."""

from itertools import chain

import pytest

from rebasket.features import jobs, refresh
from rebasket.models.boosting import BoostingSettings
from rebasket.plans.jobs import update_submission
from rebasket.plans.model_run import ModelChoice
from rebasket.sources.schemas import DELIVERED_TEXT
from rebasket.sources.workspace import Workspace
from tests.comparing import assert_matches_reference_sql
from tests.shops import (
    LINES_HEADER,
    ORDERS_HEADER,
    PRODUCTS_HEADER,
    TINY_SHOP,
    make_delivery_rows,
    write_parquet,
    write_shop,
)

FEEDS = ("orders_csv", "lines_csv", "catalog_csv")

# Order 80 is reassigned twice, order 200 arrives before its order line, and user 5 gets a line in both deliveries.
FIRST_DELIVERY = {
    "orders_csv": make_delivery_rows(
        ("orders/1.csv", 1, [ORDERS_HEADER, "80,8,prior,1,2,15,", "200,9,prior,1,0,0,"])
    ),
    "lines_csv": make_delivery_rows(
        ("prior/1.csv", 1, [LINES_HEADER, "120,4,2,0", "broken"])
    ),
}
SECOND_DELIVERY = {
    "orders_csv": make_delivery_rows(
        ("orders/2.csv", 2, [ORDERS_HEADER, "80,1,prior,1,2,15,", "201,9,test,2,,,"]),
        first_id=9,
    ),
    "lines_csv": make_delivery_rows(
        ("prior/2.csv", 2, [LINES_HEADER, "120,6,3,0", "200,2,1,0"]), first_id=9
    ),
    "catalog_csv": make_delivery_rows(
        ("products/1.csv", 2, [PRODUCTS_HEADER, "10,Organic Cat Chili,2,8"])
    ),
}


def write_deliveries(data_dir, *deliveries) -> None:
    for feed in FEEDS:
        rows = chain(*(delivery.get(feed, []) for delivery in deliveries))
        write_parquet(f"{data_dir}/{feed}.parquet", rows, DELIVERED_TEXT)


def test_incremental_user_refresh_matches_single_run_even_after_failure(
    spark, tmp_path, monkeypatch
):
    data_dir = write_shop(tmp_path / "data", TINY_SHOP | FIRST_DELIVERY)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(refresh, "refresh_users")
        jobs.user_features_refresh(spark, data_dir, tmp_path / "failed")
    jobs.user_features_refresh(spark, data_dir, tmp_path / "smooth")

    write_deliveries(data_dir, SECOND_DELIVERY)
    results = [
        jobs.user_features_refresh(spark, data_dir, tmp_path / name)
        for name in ("failed", "smooth")
    ]
    write_deliveries(data_dir, FIRST_DELIVERY, SECOND_DELIVERY)
    for result in results:
        assert_matches_reference_sql(result, "user_features_refresh", data_dir)


def test_deliveries_update_submission_without_retraining(spark, tmp_path):
    data_dir = write_shop(tmp_path / "data", TINY_SHOP)
    choice = ModelChoice(BoostingSettings(n_trees=1), threshold=0)
    for deliveries in ([FIRST_DELIVERY], [SECOND_DELIVERY, FIRST_DELIVERY]):
        write_deliveries(data_dir, *deliveries)
        submission = update_submission(spark, data_dir, tmp_path / "out", choice)
    assert sorted(submission.drop("top_pred").collect()) == [
        (70, 2, 2, 1, 3, 7, "1 3"),
        (201, 9, 1, 0, 1, 4, "2"),
    ]
    assert len(list(tmp_path.glob("out/model/*"))) == 1

    upserts = [
        (80, 1, "prior", 1, 2, 15, None),
        (200, 9, "prior", 1, 0, 0, None),
        (201, 9, "test", 2, None, None, None),
    ]
    updated = {
        "shop_orders": [order for order in TINY_SHOP["shop_orders"] if order[0] != 80]
        + upserts,
        "prior_lines": TINY_SHOP["prior_lines"]
        + [(120, 4, 2, 0), (120, 6, 3, 0), (200, 2, 1, 0)],
        "products": TINY_SHOP["products"][:-1] + [(10, "Organic Cat Chili", 2, 8)],
    }
    current = Workspace(spark, tmp_path / "out/current")
    updated_dir = write_shop(tmp_path / "updated", TINY_SHOP | updated)
    for name, key in (
        ("product", []),
        ("user", ["user_id"]),
        ("pair", ["user_id", "product_id"]),
    ):
        assert_matches_reference_sql(
            current.table(f"{name}_features", key).read(),
            f"{name}_features",
            updated_dir,
        )
    assert [
        row.raw_line for row in current.table("lines_csv_quarantine").read().collect()
    ] == ["broken"]


def test_delivery_joins_order_lines_once_and_keeps_pairs_bucketed(
    spark, tmp_path, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(
        refresh,
        "user_feature_table",
        lambda *_: pytest.fail("the lines were joined a second time"),
    )
    data_dir = write_shop(tmp_path / "data", TINY_SHOP)
    choice = ModelChoice(BoostingSettings(n_trees=1), threshold=0)
    write_deliveries(data_dir, FIRST_DELIVERY, SECOND_DELIVERY)
    submission = update_submission(spark, data_dir, tmp_path / "out", choice)
    assert sorted(submission.drop("top_pred").collect()) == [
        (70, 2, 2, 1, 3, 7, "1 3"),
        (201, 9, 1, 0, 1, 4, "2"),
    ]
    assert len(list(tmp_path.glob("out/current/pair_features/*/_buckets"))) == 2
