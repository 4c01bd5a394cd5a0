"""Column expressions for orders and order lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    lit,
    raise_error,
    struct,
    try_add,
    try_multiply,
    when,
)

PRIOR, TRAIN, TEST = "prior", "train", "test"

# Numeric code for each eval_set value.
SPLIT_CODES = {PRIOR: 0, TRAIN: 1, TEST: 2}

# Number of product IDs reserved per user in the packed pair key.
PAIR_KEY_BASE = 100_000


def split_code(eval_set: Column) -> Column:
    """Map an eval_set value to its numeric code. Nulls are preserved; unknown values fail the job."""
    case_expr = when(eval_set.isNull(), lit(None).cast("int"))
    for split, code in SPLIT_CODES.items():
        case_expr = case_expr.when(eval_set == split, code)
    return case_expr.otherwise(raise_error(concat(lit("unknown eval_set: "), eval_set)))


def in_split(*splits: str) -> Column:
    return col("eval_set").isin(*splits)


def order_sort_key() -> Column:
    """Return the chronological sort key for a user's orders. IDs are not chronological and only break ties."""
    return struct("order_number", "order_id")


def pair_key(user_id: Column, product_id: Column) -> Column:
    """Pack a user ID and a product ID into one integer, or return null on 64-bit overflow.

    Large product IDs can cause collisions, so use it only as a model feature and never as a join key.
    """
    return try_add(try_multiply(user_id, lit(PAIR_KEY_BASE)), product_id)


def count_reorders() -> Column:
    """Count a group's lines flagged as reordered. Null flags are not counted."""
    return count_if(col("reordered") == 1)
