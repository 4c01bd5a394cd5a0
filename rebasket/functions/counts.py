"""Count and sum helpers that return 0 instead of null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(value))
