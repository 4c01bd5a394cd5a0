"""Streaming jobs. Each backfills a streaming table from the stored inputs and returns the table's contents.

The table and the query checkpoint are stored in ``<out_dir>/<job name>``, so the same query can continue on live
files. Rerunning a job resumes from that checkpoint, and fails if the inputs have changed since the previous run.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rebasket.features.pair import PAIR_KEY_COLUMNS, PAIR_FEATURES
from rebasket.features.refresh import open_pair_table
from rebasket.features.user import GAP_TOTALS
from rebasket.plans.feature_build import FeatureBuild
from rebasket.plans.model_run import ModelChoice, ModelRun
from rebasket.sources import folders
from rebasket.sources.shop import open_shop, table_path
from rebasket.sources.workspace import Workspace
from rebasket.streaming import features, predictions
from rebasket.streaming.backfill import backfill
from rebasket.streaming.deliveries import LineLoader


def stream_product_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update product purchase counts and reorder rates as order lines arrive."""
    shop = open_shop(spark, data_dir)
    job_workspace = Workspace(spark, out_dir).within("stream_product_features")
    table = job_workspace.table("features", ["product_id"])
    start_query = partial(features.track_products, products=shop.products, table=table)
    backfill(job_workspace, data_dir, ["prior_lines"], start_query, shop.stamp)
    return table.read()


def stream_user_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each active user's product set, basket size, mean order interval and segments as order lines arrive."""
    shop = open_shop(spark, data_dir)
    job_workspace = Workspace(spark, out_dir).within("stream_user_features")
    table = job_workspace.table("features", ["user_id"])
    start_query = partial(
        features.track_users, orders=shop.orders, products=shop.products, table=table
    )
    backfill(job_workspace, data_dir, ["prior_lines"], start_query, shop.stamp)
    return table.read().drop(*GAP_TOTALS)


def stream_pair_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update user-product features from order lines that may arrive out of order."""
    shop = open_shop(spark, data_dir)
    job_workspace = Workspace(spark, out_dir).within("stream_pair_features")
    table = open_pair_table(job_workspace, "features", shop)
    start_query = partial(features.track_pairs, orders=shop.orders, table=table)
    backfill(job_workspace, data_dir, ["prior_lines"], start_query, shop.stamp)
    return table.read().select(*PAIR_KEY_COLUMNS, *PAIR_FEATURES)


def stream_order_baskets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build baskets from incoming orders and order lines, including those that are still unmatched.

    ``match_state`` is ``matched``, ``no_order`` (lines without an order) or ``no_lines`` (a prior order without lines).
    """
    shop = open_shop(spark, data_dir)
    job_workspace = Workspace(spark, out_dir).within("stream_order_baskets")
    table = job_workspace.table("baskets", ["order_id"])
    backfill(
        job_workspace,
        data_dir,
        ["shop_orders", "prior_lines"],
        partial(features.track_baskets, table=table),
        shop.stamp,
    )
    return table.read()


def stream_lines_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest delivered order line files as a stream, upserting the latest version of each order line.

    A late-arriving older version never overwrites a newer one. ``n_versions`` counts the valid lines per key,
    including redelivered duplicates.
    """
    job_workspace = Workspace(spark, out_dir).within("stream_lines_upsert")
    loader = LineLoader(job_workspace)
    backfill(
        job_workspace,
        data_dir,
        ["lines_csv"],
        loader.start,
        folders.stamp(spark, [table_path(data_dir, "lines_csv")]),
    )
    return loader.lines.read().drop("exported_at")


def stream_basket_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_choice: ModelChoice = ModelChoice(),
) -> DataFrame:
    """Store the features and the model, then predict a basket for each test order as it arrives."""
    shop = open_shop(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    model_run = ModelRun(FeatureBuild(shop, workspace), model_choice)
    job_workspace = workspace.within("stream_basket_predictions")
    table = job_workspace.table("baskets")
    start_query = partial(
        predictions.predict_arrivals,
        features=model_run.build.features,
        model=model_run.model,
        table=table,
    )
    backfill(
        job_workspace,
        data_dir,
        ["shop_orders"],
        start_query,
        f"{shop.stamp}.{model_run.model.stamp()}",
    )
    return table.read()
