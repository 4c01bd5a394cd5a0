"""Product attributes derived from the catalog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rebasket.functions.text import token_flag
from rebasket.operators.joins import join_lookup

# Maps each flag column to the product name token that sets it.
NAME_FLAGS = {
    "p_vegan": "Vegan",
    "p_organic": "Organic",
    "p_gluten_free": "Gluten",
    "p_vegetarian": "Vegetarian",
    "p_lowfat": "Lowfat",
    "p_lite": "Lite",
}


def with_name_flags(
    products: DataFrame, flags: Mapping[str, str] = NAME_FLAGS
) -> DataFrame:
    """Add a 0/1 column per keyword. Only whole tokens match, so ``Gluten`` does not match ``Gluten-Free``."""
    name = col("product_name")
    return products.withColumns(
        {column: token_flag(name, token) for column, token in flags.items()}
    )


def with_aisle_and_department_names(
    df: DataFrame, aisles: DataFrame, departments: DataFrame
) -> DataFrame:
    """Add the ``aisle`` and ``department`` names. Null or unmatched ids get a null name."""
    return join_lookup(
        join_lookup(df, aisles, ["aisle_id"]), departments, ["department_id"]
    )


def with_product_columns(
    df: DataFrame, products: DataFrame, *columns: str
) -> DataFrame:
    """Left join the given catalog columns on ``product_id``. Unmatched products get nulls."""
    return join_lookup(df, products.select("product_id", *columns), ["product_id"])
