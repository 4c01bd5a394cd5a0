"""Incremental updates to stored feature tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from rebasket.features.history import estimate_task_count
from rebasket.features.pair import (
    PAIR_KEY_COLUMNS,
    describe_pairs,
    merge_pair_totals,
    pair_totals,
)
from rebasket.features.user import (
    SEGMENTS,
    build_user_feature_table,
    order_counts,
    user_feature_table,
    user_totals,
)
from rebasket.operators.joins import join_lookup
from rebasket.sources.buckets import BucketedTable
from rebasket.sources.scratch import Scratch
from rebasket.sources.shop import Shop
from rebasket.sources.workspace import Table, Workspace


def compute_batch_fingerprint(df: DataFrame) -> str:
    """Return a content-based batch ID that is independent of row order and file layout."""
    row_hash = xxhash64(to_json(struct(*df.columns))).cast("decimal(20,0)")
    n_rows, checksum = df.agg(count("*"), F.sum(row_hash)).first()
    return f"rows.{n_rows}.{int(checksum or 0) % 2**64:016x}"


def open_pair_table(workspace: Workspace, name: str, shop: Shop) -> Table:
    """Open an updatable pair table bucketed by user. New tables are sized for all of the shop's prior lines."""
    spark = workspace.spark
    return BucketedTable(
        spark,
        workspace.path(name),
        PAIR_KEY_COLUMNS,
        lambda: estimate_task_count(spark, shop.prior_lines.count()),
    )


def initialize_pair_table(table: Table, lines: DataFrame, orders: DataFrame) -> None:
    """Overwrite the table with pair totals that ``merge_lines_into_pairs`` can update incrementally."""
    null_string = lit(None).cast("string")
    totals = pair_totals(lines, orders, fewest_tasks=table.n_buckets)
    table.replace(
        totals.withColumns({"change_kind": null_string, "changed_by": null_string})
    )


def merge_lines_into_pairs(
    table: Table, lines: DataFrame, orders: DataFrame, batch: str
) -> None:
    """Merge new or late-arriving order lines into the stored pairs. Idempotent per batch ID.

    Only affected pairs are written, with ``changed_by`` set to the batch ID and
    ``change_kind`` set to ``inserted`` or ``updated``.
    """
    change_kind = (
        when(count("*") > 1, "updated").otherwise("inserted").alias("change_kind")
    )
    changed_by = lit(batch).alias("changed_by")
    batch_totals = pair_totals(lines, orders, fewest_tasks=table.n_buckets)
    table.fold_in(
        batch_totals,
        lambda partial_totals: merge_pair_totals(
            partial_totals, change_kind, changed_by
        ),
        batch,
    )


def refresh_users(
    table: Table,
    users: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
) -> None:
    """Recompute features for ``users`` from the current orders and lines, deleting those with no orders left."""
    with Scratch(table.spark) as scratch:
        user_orders = scratch.store(orders.join(users, "user_id", "semi"))
        deleted_users = users.join(
            user_orders.select("user_id").distinct(), "user_id", "anti"
        )
        table.upsert(
            user_feature_table(user_orders, lines, products), deleted=deleted_users
        )


def refresh_users_and_pairs(
    user_table: Table,
    pair_table: Table,
    users: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
) -> None:
    """Like ``refresh_users``, but also refresh the users' pairs, joining lines to orders only once.

    Pairs whose lines now belong to another user are deleted. ``pair_table`` must come from ``open_pair_table``.
    """
    spark = pair_table.spark
    n_buckets = pair_table.n_buckets
    with Scratch(spark) as scratch:
        user_orders = scratch.store(orders.join(users, "user_id", "semi"))
        totals = pair_totals(lines, user_orders, fewest_tasks=n_buckets).drop(
            "first_place", "last_place"
        )
        totals = BucketedTable(
            spark, scratch.new_path(), PAIR_KEY_COLUMNS, lambda: n_buckets
        ).replace(totals)

        deleted_users = users.join(
            user_orders.select("user_id").distinct(), "user_id", "anti"
        )
        user_table.upsert(
            build_user_feature_table(
                user_totals(totals, products), order_counts(user_orders)
            ),
            deleted=deleted_users,
        )

        # Union and group to reuse the bucketing; a join on the full key would shuffle both sides.
        existing_keys = (
            pair_table.read()
            .join(users, "user_id", "semi")
            .select(*PAIR_KEY_COLUMNS, lit(False).alias("stays"))
        )
        all_keys = existing_keys.unionByName(
            totals.select(*PAIR_KEY_COLUMNS, lit(True).alias("stays"))
        )
        stale_keys = (
            all_keys.groupBy(*PAIR_KEY_COLUMNS)
            .agg(bool_or("stays").alias("stays"))
            .filter(~col("stays"))
        )
        pair_table.upsert(describe_pairs(totals), deleted=stale_keys)


def refresh_segments(table: Table, products: DataFrame) -> None:
    """Upsert users whose segment flags changed because products moved to another department."""
    users = table.read()
    user_products = users.select(
        "user_id", explode("u_all_products").alias("product_id")
    )
    segment_products = products.filter(
        col("department_id").isin(list(SEGMENTS.values()))
    )
    departments = (
        user_products.join(segment_products, "product_id")
        .groupBy("user_id")
        .agg(collect_set("department_id").alias("_in"))
    )
    new_flags = {
        name: coalesce(array_contains("_in", department), lit(False))
        for name, department in SEGMENTS.items()
    }
    changed_users = join_lookup(users, departments, ["user_id"]).filter(
        array(*SEGMENTS) != array(*new_flags.values())
    )
    table.upsert(changed_users.withColumns(new_flags).drop("_in"))
