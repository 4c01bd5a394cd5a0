"""The shop's current order history, with all deliveries to date applied."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rebasket.functions.orders import PRIOR
from rebasket.ingest.deliveries import (
    LINE_ID_COLUMNS,
    LINES_FEED,
    ORDERS_FEED,
    validate_and_quarantine,
)
from rebasket.ingest.merge import upsert_delivery
from rebasket.session import run_concurrently
from rebasket.sources.schemas import LINES
from rebasket.sources.scratch import materialize
from rebasket.sources.shop import Shop
from rebasket.sources.workspace import Workspace


class CurrentHistory(NamedTuple):
    """All orders and prior lines, plus the users whose orders or lines have changed."""

    orders: DataFrame
    lines: DataFrame
    touched_users: DataFrame


@contextmanager
def delivered_history(shop: Shop, workspace: Workspace) -> Iterator[CurrentHistory]:
    """Merge the shop's delivered orders and prior lines into the history stored in ``workspace`` by earlier calls.

    Use the ``with`` block to refresh downstream data for the affected users. A corrected order affects both its old
    and its new user. Affected users are recorded before the merge and cleared only when the block succeeds, so the
    next run picks them up after a failure. Use a separate workspace for each consumer.
    """
    late_orders, late_lines = run_concurrently(
        workspace.spark,
        [
            lambda: validate_and_quarantine(shop, ORDERS_FEED, workspace),
            lambda: validate_and_quarantine(shop, LINES_FEED, workspace).filter(
                col("folder") == PRIOR
            ),
        ],
    )
    orders_table = workspace.table("current_orders", ["order_id"])
    lines_table = workspace.table("late_lines", LINE_ID_COLUMNS)
    affected_users_table = workspace.table("touched_users")

    affected_order_ids = (
        late_orders.select("order_id").union(late_lines.select("order_id")).distinct()
    )
    existing_orders = (
        orders_table.read() if orders_table.latest() else shop.orders
    ).join(affected_order_ids, "order_id", "semi")
    affected_users_table.append(
        existing_orders.select("user_id")
        .union(late_orders.select("user_id"))
        .distinct()
    )

    lines_table.upsert(
        late_lines.select(*LINE_ID_COLUMNS, *LINES.names).dropDuplicates(
            LINE_ID_COLUMNS
        )
    )
    yield CurrentHistory(
        orders=upsert_delivery(orders_table, shop.orders, late_orders),
        lines=shop.prior_lines.unionByName(lines_table.read().select(*LINES.names)),
        touched_users=materialize(affected_users_table.read().distinct()),
    )
    affected_users_table.replace(affected_users_table.read().limit(0))
