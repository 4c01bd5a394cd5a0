"""Rule-based baselines and candidate coverage metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from rebasket.evaluation.baskets import train_purchases
from rebasket.features.catalog import with_product_columns
from rebasket.features.history import (
    filter_orders_to_target_users,
    target_orders,
    user_history,
)
from rebasket.features.matrix import candidates
from rebasket.features.pair import PAIR_KEY_COLUMNS, pair_counts, pair_totals
from rebasket.functions.counts import total
from rebasket.functions.orders import TRAIN
from rebasket.functions.scores import f1, passes, purchase_frequency
from rebasket.operators.joins import join_lookup, join_aggregate
from rebasket.sources.shop import Shop


def _with_frequency_score(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "pred", purchase_frequency(col("up_orders"), col("order_number"))
    )


def frequency_scores(
    shop: Shop, targets: DataFrame, labelled: bool = True
) -> DataFrame:
    """Score each target order's candidates by the user's purchase frequency over their earlier orders."""
    pairs = pair_counts(
        shop.prior_lines, filter_orders_to_target_users(shop.orders, targets)
    )
    return _with_frequency_score(
        candidates(targets, pairs, shop.train_lines if labelled else None)
    )


def compare_baselines(shop: Shop) -> DataFrame:
    """Return the prediction count, hit count and mean F1 of four baseline rules over all train orders."""
    rules = {
        "nothing": lit(False),
        "everything": lit(True),
        "last_basket": col("in_last_basket"),
        "frequency": passes(col("pred")),
    }
    targets = target_orders(shop.orders, TRAIN)
    totals = pair_totals(
        shop.prior_lines, filter_orders_to_target_users(shop.orders, targets)
    )
    # Each window partition has one row per product, regardless of the user's order count.
    in_last_basket = col("last_place") == F.max("last_place").over(
        Window.partitionBy("user_id")
    )
    pairs = totals.select(
        *PAIR_KEY_COLUMNS, "up_orders", in_last_basket.alias("in_last_basket")
    )

    is_positive = col("label") == 1
    per_order = (
        _with_frequency_score(candidates(targets, pairs, shop.train_lines))
        .groupBy("order_id")
        .agg(
            count_if(is_positive).alias("n_true"),
            *(
                count_if(is_predicted).alias(f"{rule}_predicted")
                for rule, is_predicted in rules.items()
            ),
            *(
                count_if(is_predicted & is_positive).alias(f"{rule}_hits")
                for rule, is_predicted in rules.items()
            ),
        )
    )
    rule_metrics = (
        struct(
            lit(rule).alias("rule_name"),
            total(f"{rule}_predicted").alias("n_predicted"),
            total(f"{rule}_hits").alias("n_hits"),
            avg(f1(col(f"{rule}_hits"), col("n_true"), col(f"{rule}_predicted"))).alias(
                "mean_f1"
            ),
        )
        for rule in rules
    )
    all_orders = join_lookup(
        targets.select("order_id"), per_order, ["order_id"]
    ).fillna(0)
    return all_orders.agg(array(*rule_metrics).alias("rules")).select(inline("rules"))


def coverage_by_department(shop: Shop) -> DataFrame:
    """Count the train orders' candidates, actual purchases and their overlap per department.

    Candidates are counted without being generated: each historical user-product pair counts once per train order
    of that user.
    """
    per_user = (
        target_orders(shop.orders, TRAIN)
        .groupBy("user_id")
        .agg(count("*").alias("n_targets"))
    )
    orders = join_aggregate(shop.orders, per_user, ["user_id"]).filter(
        col("n_targets") > 0
    )
    history_pairs = user_history(shop.prior_lines, orders).select(
        *PAIR_KEY_COLUMNS, "n_targets", lit(0).alias("bought")
    )
    target_pairs = train_purchases(shop).select(
        *PAIR_KEY_COLUMNS, lit(0).alias("n_targets"), lit(1).alias("bought")
    )
    per_pair = (
        history_pairs.unionByName(target_pairs)
        .groupBy(*PAIR_KEY_COLUMNS)
        .agg(
            F.max("n_targets").alias("n_candidates"),
            F.sum("bought").alias("n_purchases"),
        )
    )
    n_covered = when(col("n_candidates") > 0, col("n_purchases"))
    counts = [
        total(name).alias(name) for name in ("n_candidates", "n_purchases", "n_covered")
    ]
    per_product = (
        per_pair.withColumn("n_covered", n_covered).groupBy("product_id").agg(*counts)
    )
    with_department = with_product_columns(per_product, shop.products, "department_id")
    return (
        with_department.groupBy("department_id")
        .agg(*counts)
        .withColumns(
            {
                "coverage": try_divide("n_covered", "n_purchases"),
                "positive_rate": try_divide("n_covered", "n_candidates"),
            }
        )
    )
