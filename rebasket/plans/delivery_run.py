"""Incremental updates of the features, test matrix and submission from delivered files, using one saved model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from rebasket.evaluation.baskets import predict_baskets
from rebasket.features import refresh
from rebasket.features.history import target_orders
from rebasket.features.matrix import FeatureTables, assemble_matrix
from rebasket.features.product import describe_products, product_totals
from rebasket.functions.counts import total
from rebasket.functions.orders import TEST
from rebasket.ingest.current import delivered_history
from rebasket.ingest.deliveries import CATALOG_FEED, validate_and_quarantine
from rebasket.ingest.merge import upsert_delivery
from rebasket.operators.joins import join_lookup
from rebasket.plans.feature_build import FeatureBuild
from rebasket.plans.model_run import ModelRun
from rebasket.session import run_concurrently
from rebasket.sources.csv_files import publish_baskets
from rebasket.sources.workspace import Workspace


def _update_features(
    build: FeatureBuild, workspace: Workspace
) -> tuple[DataFrame, FeatureTables]:
    """Apply the delivered files. Only affected users' rows are written; product features are fully recomputed."""
    shop = build.shop
    users = workspace.table("user_features", ["user_id"])
    pairs = refresh.open_pair_table(workspace, "pair_features", shop)
    for table, load_initial in (
        (users, lambda: build.features.users),
        (pairs, lambda: build.features.pairs),
    ):
        if not table.latest():
            table.replace(load_initial())

    product_updates = validate_and_quarantine(shop, CATALOG_FEED, workspace).filter(
        col("folder") == "products"
    )
    catalog = upsert_delivery(
        workspace.table("current_products", ["product_id"]),
        shop.products,
        product_updates,
    )
    with delivered_history(shop, workspace) as (orders, lines, affected_users):
        products, _ = run_concurrently(
            workspace.spark,
            [
                lambda: workspace.table("product_features").replace(
                    describe_products(product_totals(lines), catalog)
                ),
                lambda: refresh.refresh_users_and_pairs(
                    users, pairs, affected_users, orders, lines, catalog
                ),
            ],
        )
    refresh.refresh_segments(users, catalog)
    return orders, FeatureTables(products, users.read(), pairs.read())


def submission_after_deliveries(run: ModelRun) -> DataFrame:
    """Apply the shop's delivered files incrementally and rescore every test order.

    The model is fitted once, on the typed tables only. Incremental state is stored in the ``current`` workspace;
    changing the typed tables would invalidate it, and raises an error. ``user_lines`` and ``product_lines``
    sum the purchase counts of an order's candidates, to detect dropped or duplicated lines.
    """
    workspace = run.workspace.within("current")
    workspace.require_inputs(run.build.stamp)
    model = run.model
    orders, features = _update_features(run.build, workspace)

    targets = target_orders(orders, TEST)
    matrix = workspace.table("test_matrix").replace(assemble_matrix(targets, features))
    control_totals = matrix.groupBy("order_id").agg(
        count_if(col("p_organic") == 1).alias("n_organic_candidates"),
        total("up_orders").alias("user_lines"),
        total("p_total_orders").alias("product_lines"),
    )
    baskets = join_lookup(
        targets.select("order_id", "user_id"), control_totals, ["order_id"]
    ).fillna(0)
    baskets = join_lookup(
        baskets,
        predict_baskets(targets, model.score(matrix), model.threshold),
        ["order_id"],
    )
    baskets = baskets.select(
        "order_id",
        "user_id",
        "n_candidates",
        *control_totals.columns[1:],
        "products",
        "top_pred"
    )
    saved_baskets = workspace.table("test_baskets").replace(baskets)
    publish_baskets(saved_baskets, workspace.output("submission"))
    return saved_baskets
