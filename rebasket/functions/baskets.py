"""Expressions for baskets represented as product ID arrays or strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_set,
    get,
    size,
    sort_array,
    split,
    when,
)

from rebasket.functions.text import SEPARATORS, tokens

EMPTY_BASKET = "None"


def empty_product_array() -> Column:
    return array().cast("array<bigint>")


def collect_product_ids(where: Column | None = None) -> Column:
    """Aggregate a group's distinct product IDs into an ascending array.

    IDs are deduplicated before the shuffle, so the set is bounded by the catalog size even for skewed keys.
    """
    product_id = col("product_id")
    return sort_array(
        collect_set(product_id if where is None else when(where, product_id))
    )


def format_basket(product_ids: Column) -> Column:
    """Join IDs with spaces in ascending numeric order. Return ``"None"`` for an empty or null array."""
    text = array_join(sort_array(product_ids).cast("array<string>"), " ")
    return when(size(product_ids) > 0, text).otherwise(EMPTY_BASKET)


def parse_basket(text: Column) -> Column:
    """Parse a basket string into sorted, distinct IDs. Return an empty array for ``"None"`` and null if malformed.

    A valid ID list has at least one token, and every token consists of ASCII digits and fits in a bigint.
    """
    only_digits = ~text.rlike(f"[^0-9{SEPARATORS}]")
    ids = sort_array(array_distinct(tokens(text).try_cast("array<bigint>")))
    # Overflowing IDs become null and sort first, so checking the first element catches both overflow and blank input.
    cast_succeeded = get(ids, 0).isNotNull()
    return when(cast_succeeded & only_digits, ids).when(
        text == EMPTY_BASKET, empty_product_array()
    )


def basket_size(text: Column) -> Column:
    """Count the IDs in a string produced by ``format_basket``."""
    return (
        when(text == EMPTY_BASKET, 0).otherwise(size(split(text, " "))).cast("bigint")
    )
