"""Reorder scores and evaluation metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    greatest,
    least,
    lit,
    log,
    nanvl,
    rint,
    size,
    when,
)

# A product is included in the predicted basket if its score is strictly above this threshold.
BASKET_THRESHOLD = 0.22

_MIN_PROBABILITY = 1e-15


def passes(score: Column, threshold: float = BASKET_THRESHOLD) -> Column:
    """Return whether the score is strictly above the threshold. False for null and NaN."""
    # Reference the score only once, since a filter would rerun the model for each reference.
    return coalesce(nanvl(score, lit(float("-inf"))) > threshold, lit(False))


def purchase_frequency(n_lines: Column, order_number: Column) -> Column:
    """Compute the baseline score: lines per previous order, capped at 1."""
    return least(n_lines / greatest(order_number - 1, lit(1)), lit(1.0))


def f1(n_common: Column, n_true: Column, n_pred: Column) -> Column:
    """Compute F1 from the sizes of two sets and their intersection. Two empty sets score 1."""
    return when(n_true + n_pred == 0, 1.0).otherwise(2 * n_common / (n_true + n_pred))


def set_f1(true_ids: Column, predicted_ids: Column) -> Column:
    """Compute F1 for two arrays of distinct IDs."""
    return f1(
        size(array_intersect(true_ids, predicted_ids)),
        size(true_ids),
        size(predicted_ids),
    )


def log_loss(score: Column, label: Column) -> Column:
    """Compute per-row log loss (natural log), clipping the probability to keep the result finite."""
    true_class_probability = when(label == 1, score).otherwise(1 - score)
    return -log(greatest(true_class_probability, lit(_MIN_PROBABILITY)))


def percent_floor(score: Column) -> Column:
    """Round ``score`` down to a whole percent. Floating-point error would make a plain floor return 28 for 0.29."""
    nearest = rint(score * 100).cast("int")
    return nearest - (score < nearest / 100).cast("int")


def percent_ceiling(score: Column) -> Column:
    """Round ``score`` up to a whole percent. Floating-point error would make a plain ceiling return 8 for 0.07."""
    nearest = rint(score * 100).cast("int")
    return nearest + (score > nearest / 100).cast("int")
