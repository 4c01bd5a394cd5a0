"""Linear models: an interpretable counterpart to the boosted trees, and a model of reorder counts per order."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    exp,
    greatest,
    least,
    lit,
    log1p,
    stddev_pop,
    when,
)

from rebasket.features.matrix import (
    DESCRIPTIVE_FEATURES,
    ORDER_FEATURES,
    USER_FEATURES,
    as_number,
)
from rebasket.functions.counts import zero_if_null
from rebasket.functions.orders import TRAIN, in_split
from rebasket.operators.joins import join_lookup
from rebasket.sources.scratch import materialize, create_small_table

# L2 penalty: the logistic model minimizes the mean log loss plus this times the sum of its squared weights.
WEIGHT_PENALTY = 0.005


def logistic_coefficients(
    train_df: DataFrame,
    features: tuple[str, ...] = DESCRIPTIVE_FEATURES,
    l2_penalty: float = WEIGHT_PENALTY,
) -> DataFrame:
    """Return each feature's mean, standard deviation and standardized coefficient, and the unpenalized ``intercept``.

    The L2 penalty makes the optimum unique, so the fit is reproducible. Coefficients are null unless both classes
    are present.
    """
    columns = [as_number(name) for name in features]
    # Detect constant columns by their range: floating-point error can leave the standard deviation just above 0.
    std_exprs = (
        when(F.min(col) == F.max(col), 0.0).otherwise(stddev_pop(col))
        for col in columns
    )
    has_both_labels = F.min("label") < F.max("label")
    means, stds, can_fit = train_df.agg(
        array(*map(avg, columns)), array(*std_exprs), has_both_labels
    ).first()

    weights = [None] * (len(features) + 1)
    if can_fit:
        scaled = (
            (col - mean) / std if std else lit(0.0)
            for col, mean, std in zip(columns, means, stds)
        )
        scaled_df = train_df.select(
            array_to_vector(array(*scaled)).alias("features"), "label"
        )
        # MLlib's penalty is half of regParam times the squared weights.
        model = LogisticRegression(
            regParam=2 * l2_penalty, standardization=False, tol=1e-8, maxIter=500
        ).fit(scaled_df)
        weights = [*model.coefficients.toArray().tolist(), model.intercept]
    return create_small_table(
        train_df.sparkSession,
        zip([*features, "intercept"], [*means, None], [*stds, None], weights),
        "feature string, mean_value double, std_value double, coefficient double",
    )


def _fit_formula(
    estimator, train_df: DataFrame, terms: list[Column], target: Column
) -> Column:
    """Fit a linear estimator and return its linear predictor as a column expression."""
    model = estimator.fit(
        train_df.select(
            array_to_vector(array(*terms)).alias("features"), target.alias("label")
        )
    )
    return sum(
        (term * weight for term, weight in zip(terms, model.coefficients.toArray())),
        lit(model.intercept),
    )


def _clip(value: Column, upper_bound: Column) -> Column:
    return greatest(least(value, upper_bound), lit(0.0))


def predict_reorder_counts(
    targets_df: DataFrame, users_df: DataFrame, reorders_df: DataFrame
) -> DataFrame:
    """Predict each target order's expected number of reordered products and its probability of having none.

    ``reorders_df`` has one row per training order and reordered product. The count is fitted by least squares. The
    probability is fitted by logistic regression and then calibrated by least squares, so neither can do worse than
    a constant baseline on the training data.
    """
    counts_df = reorders_df.groupBy("order_id").agg(count("*").alias("n_reordered"))
    orders_df = materialize(
        join_lookup(
            join_lookup(targets_df, counts_df, ["order_id"]),
            users_df.select("user_id", *USER_FEATURES),
            ["user_id"],
        )
        .withColumn("n_reordered", when(in_split(TRAIN), zero_if_null("n_reordered")))
        .withColumn("n_candidates", F.col("u_total_distinct_products"))
    )
    n_candidates = F.col("n_candidates")
    has_no_reorders = (F.col("n_reordered") == 0).cast("double")
    reorders_per_order = (F.col("u_total_products") - n_candidates) / greatest(
        F.col("u_total_orders") - 2, lit(1)
    )
    terms = [
        *map(as_number, (*USER_FEATURES, *ORDER_FEATURES)),
        reorders_per_order,
        *map(log1p, (reorders_per_order, "u_avg_basket_size", "u_total_orders")),
    ]

    # Orders without candidates can never have reorders, so they carry no training signal.
    train_df = orders_df.filter(in_split(TRAIN) & (n_candidates > 0))
    mean_count, no_reorder_rate, counts_vary = train_df.agg(
        coalesce(avg("n_reordered"), lit(0.0)),
        coalesce(avg(has_no_reorders), lit(1.0)),
        F.min("n_reordered") < F.max("n_reordered"),
    ).first()
    expected_count = lit(mean_count)
    no_reorder_prob = lit(no_reorder_rate)
    least_squares = LinearRegression(solver="normal", regParam=1e-4)
    if counts_vary:
        expected_count = _fit_formula(
            least_squares, train_df, terms, F.col("n_reordered")
        )
    if 0 < no_reorder_rate < 1:
        log_odds = _fit_formula(
            LogisticRegression(regParam=0.01, maxIter=25),
            train_df,
            terms,
            has_no_reorders,
        )
        no_reorder_prob = _fit_formula(
            least_squares, train_df, [1 / (1 + exp(-log_odds))], has_no_reorders
        )
    return orders_df.select(
        "order_id",
        "eval_set",
        "n_candidates",
        "n_reordered",
        _clip(expected_count, n_candidates).alias("expected_reorders"),
        when(n_candidates == 0, 1.0)
        .otherwise(_clip(no_reorder_prob, lit(1.0)))
        .alias("none_probability"),
    )
