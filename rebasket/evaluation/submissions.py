"""Score, rank and blend submitted basket predictions.

Predicted ids need not exist in the catalog, so an order with multiple rows can have an unbounded number of them.
They are therefore counted as exploded rows and never collected into a single set.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    greatest,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from rebasket.evaluation.baskets import with_basket_text
from rebasket.functions.baskets import parse_basket
from rebasket.functions.counts import zero_if_null, total
from rebasket.functions.scores import f1
from rebasket.operators.joins import join_lookup
from rebasket.operators.running import number_rows
from rebasket.sources.scratch import Scratch, materialize

_ANSWER_KEY_COLUMNS = ["submission", "order_id"]
_N_ORDER_BUCKETS = 1024
_Z_CRITICAL = 1.96


def parse_submissions(raw_submissions: DataFrame) -> DataFrame:
    """Parse each submitted row into ``product_ids``, which is null if and only if ``is_valid`` is false."""
    parsed = raw_submissions.withColumn("product_ids", parse_basket(col("products")))
    return parsed.select(
        *_ANSWER_KEY_COLUMNS,
        col("product_ids").isNotNull().alias("is_valid"),
        "product_ids",
    )


def _explode_predictions(parsed: DataFrame) -> DataFrame:
    """Return one row per submission, order and predicted id. A valid empty basket yields a row with a null id."""
    return (
        parsed.filter("is_valid")
        .select(*_ANSWER_KEY_COLUMNS, explode_outer("product_ids").alias("product_id"))
        .distinct()
    )


def _build_submission_order_grid(parsed: DataFrame, targets: DataFrame) -> DataFrame:
    """Cross join submissions with target orders, using a hash bucket as the join key so either side can be large."""
    bucketed = targets.withColumn(
        "share", pmod(xxhash64("order_id"), lit(_N_ORDER_BUCKETS))
    )
    all_buckets = explode(sequence(lit(0), lit(_N_ORDER_BUCKETS - 1)))
    return bucketed.join(
        parsed.select("submission").distinct().withColumn("share", all_buckets), "share"
    ).drop("share")


def with_true_sizes(targets: DataFrame, ground_truth: DataFrame) -> DataFrame:
    sizes = ground_truth.groupBy("order_id").agg(count("*").alias("n_true"))
    return join_lookup(targets, sizes, ["order_id"]).fillna({"n_true": 0})


def score_answers(
    parsed: DataFrame, targets: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """Compute set sizes and F1 for each submission and target order with a valid prediction.

    ``ground_truth`` is a materialized table with one row per order and true product, and ``targets`` comes from
    ``with_true_sizes``. Multiple valid rows for the same order are scored as their union.
    """
    with_hits = join_lookup(
        _explode_predictions(parsed),
        ground_truth.withColumn("is_hit", lit(True)),
        ["order_id", "product_id"],
    )
    counts = with_hits.groupBy(*_ANSWER_KEY_COLUMNS).agg(
        count("product_id").alias("n_pred"), count("is_hit").alias("n_common")
    )
    return counts.join(targets, "order_id").withColumn(
        "f1", f1(*map(col, ("n_common", "n_true", "n_pred")))
    )


def score_all_orders(
    parsed: DataFrame, targets: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """Extend ``score_answers`` with zero-filled rows for unanswered orders. Summaries only need their count."""
    scores = score_answers(parsed, targets, ground_truth).select(
        *_ANSWER_KEY_COLUMNS, "n_pred", "n_common", "f1"
    )
    return join_lookup(
        _build_submission_order_grid(parsed, targets), scores, _ANSWER_KEY_COLUMNS
    ).select(
        *_ANSWER_KEY_COLUMNS,
        col("f1").isNotNull().alias("answered"),
        "n_true",
        *(zero_if_null(name).alias(name) for name in ("n_pred", "n_common", "f1")),
    )


def _mean_and_standard_error(
    value_sum: Column, sum_of_squares: Column, n_values: int
) -> tuple[Column, Column]:
    """Return the mean and its standard error. Each is null if there are too few values to compute it."""
    mean = try_divide(value_sum, lit(n_values))
    sum_squared_deviations = greatest(sum_of_squares - mean * value_sum, lit(0.0))
    return mean, sqrt(
        try_divide(sum_squared_deviations, lit(float(n_values * (n_values - 1))))
    )


def build_leaderboard(
    parsed: DataFrame, targets: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return each submission's validation counts, mean F1, standard error and rank. Ties share a rank."""
    n_orders = targets.count()
    flagged = join_lookup(
        parsed, targets.select("order_id", lit(True).alias("is_target")), ["order_id"]
    )
    validation_counts = flagged.groupBy("submission").agg(
        count("*").alias("n_rows"),
        count_if(~col("is_valid")).alias("n_invalid"),
        count_if(col("is_target").isNull()).alias("n_stray"),
    )
    f1_totals = scores.groupBy("submission").agg(
        count("*").alias("n_answered"),
        F.sum("f1").alias("sum"),
        F.sum(col("f1") ** 2).alias("squares"),
    )
    mean, std_error = _mean_and_standard_error(
        zero_if_null("sum"), zero_if_null("squares"), n_orders
    )
    leaderboard = join_lookup(validation_counts, f1_totals, ["submission"]).select(
        *validation_counts.columns,
        (n_orders - zero_if_null("n_answered")).alias("n_unanswered"),
        mean.alias("mean_f1"),
        std_error.alias("f1_std_error"),
    )
    # Round to nine decimals so floating-point summation error does not break ties.
    numbered = number_rows(
        leaderboard.withColumn("standing", -F.round("mean_f1", 9)),
        ["standing", "submission"],
        "row",
    )
    rank = F.min(col("row") + 1).over(Window.partitionBy("standing")).cast("int")
    return numbered.select(
        *leaderboard.columns, when(col("mean_f1").isNotNull(), rank).alias("place")
    )


def means_by_segment(
    parsed: DataFrame, targets: DataFrame, scores: DataFrame, segment_columns: list[str]
) -> DataFrame:
    """Compute order count, mean F1 and mean true and predicted basket sizes per submission and target segment."""
    segment_stats = targets.groupBy(*segment_columns).agg(
        count("*").alias("n_orders"), avg("n_true").alias("mean_true")
    )
    all_segments = segment_stats.agg(
        collect_list(struct(*segment_stats.columns))
    ).scalar()
    with_segments = (
        parsed.select("submission").distinct().withColumn("segments", all_segments)
    )
    totals = scores.groupBy("submission", *segment_columns).agg(
        F.sum("f1").alias("f1"), F.sum("n_pred").alias("n_pred")
    )
    return join_lookup(
        with_segments.select("submission", inline("segments")),
        totals,
        ["submission", *segment_columns],
    ).select(
        "submission",
        *segment_columns,
        "n_orders",
        (zero_if_null("f1") / col("n_orders")).alias("mean_f1"),
        "mean_true",
        (zero_if_null("n_pred") / col("n_orders")).alias("mean_pred"),
    )


def compare_to_leader(parsed: DataFrame, n_orders: int, scores: DataFrame) -> DataFrame:
    """Compare each submission to the leader using paired per-order F1 differences, controlling for order difficulty.

    The differences start from the leader's totals, as if the submission scored zero on every order, and are then
    adjusted for the orders it answered. ``is_behind`` is true when the gap exceeds 1.96 standard errors.
    Ties for the lead are broken by ascending submission name.
    """
    scores = materialize(scores.select(*_ANSWER_KEY_COLUMNS, "f1"))
    submission_names = parsed.select("submission").distinct()
    submission_f1 = col("f1")
    leader_f1 = zero_if_null("leading_f1")

    def build_delta_aggregates(value: Column, baseline: Column) -> list[Column]:
        n_positive_delta = count_if(value > 0) - count_if(baseline > 0)
        return [
            total(value - baseline).alias("sum"),
            total(value**2 - baseline**2).alias("squares"),
            n_positive_delta.alias("n"),
        ]

    totals = join_lookup(
        submission_names,
        scores.groupBy("submission").agg(
            *build_delta_aggregates(submission_f1, lit(0))
        ),
        ["submission"],
    ).fillna(0)
    mean_f1 = F.round(col("sum") / max(n_orders, 1), 9)
    leader, leader_sum, leader_sum_of_squares, leader_n_positive = totals.orderBy(
        mean_f1.desc(), "submission"
    ).first() or ("", 0.0, 0.0, 0)

    leader_scores = scores.filter(col("submission") == leader).select(
        "order_id", submission_f1.alias("leading_f1")
    )
    adjustments = join_lookup(scores, leader_scores, ["order_id"]).groupBy("submission")
    adjustments = adjustments.agg(
        *build_delta_aggregates(leader_f1 - submission_f1, leader_f1),
        count_if(submission_f1 > leader_f1).alias("n_wins"),
    )
    is_not_leader = (col("submission") != leader).cast("int")
    gap, std_error = _mean_and_standard_error(
        is_not_leader * (leader_sum + col("sum")),
        is_not_leader * (leader_sum_of_squares + col("squares")),
        n_orders,
    )
    return (
        join_lookup(
            submission_names.filter(lit(n_orders > 0)), adjustments, ["submission"]
        )
        .fillna(0)
        .select(
            "submission",
            lit(leader).alias("leader"),
            "n_wins",
            (leader_n_positive + col("n")).alias("n_losses"),
            gap.alias("f1_gap"),
            std_error.alias("gap_std_error"),
            coalesce(gap > _Z_CRITICAL * std_error, lit(False)).alias("is_behind"),
        )
    )


def score_basket_file(actual: DataFrame, predicted: DataFrame) -> DataFrame:
    """Score predicted baskets against actual baskets and return a one-row summary.

    Both inputs have ``order_id`` and ``products`` columns. ``n_orders`` counts the orders in ``actual``,
    ``n_unanswered`` those without a valid prediction (scored as 0), and ``n_stray`` the orders found only in
    ``predicted``. Rows are joined on ``order_id`` and each order's valid rows are unioned, so row order and
    duplicate rows do not affect ``mean_f1``.
    """
    actual, predicted = (
        parse_submissions(df.withColumn("submission", lit("")))
        for df in (actual, predicted)
    )
    with Scratch(actual.sparkSession) as scratch:
        actual, predicted = (
            scratch.store(df.dropna(subset="order_id")) for df in (actual, predicted)
        )
        ground_truth = scratch.store(
            _explode_predictions(actual).select("order_id", "product_id").dropna()
        )
        targets, submitted_orders = (
            df.select("order_id").distinct() for df in (actual, predicted)
        )
        scores = score_answers(
            predicted, with_true_sizes(targets, ground_truth), ground_truth
        ).select("order_id", "f1")
        orders = join_lookup(
            targets.withColumn("is_due", lit(True)).join(
                submitted_orders, "order_id", "full"
            ),
            scores,
            ["order_id"],
        )
        summary = orders.agg(
            count("is_due").alias("n_orders"),
            (count("is_due") - count("f1")).alias("n_unanswered"),
            count_if(isnull("is_due")).alias("n_stray"),
            try_divide(total("f1"), count("is_due")).alias("mean_f1"),
        )
        return materialize(summary)


def blend_by_majority_vote(parsed: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each target's count of valid submissions (``n_voters``) and the ``products`` over half of them predict."""
    valid_by_order = parsed.filter("is_valid").groupBy("order_id")
    voter_counts = materialize(
        valid_by_order.agg(count_distinct("submission").alias("n_voters"))
    )
    vote_counts = (
        _explode_predictions(parsed)
        .dropna(subset="product_id")
        .groupBy("order_id", "product_id")
        .count()
    )
    majority_products = vote_counts.join(voter_counts, "order_id").filter(
        2 * col("count") > col("n_voters")
    )
    return with_basket_text(
        join_lookup(targets.select("order_id"), voter_counts, ["order_id"]).fillna(
            {"n_voters": 0}
        ),
        majority_products,
    )
