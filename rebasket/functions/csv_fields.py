"""Strict parsing and validation of CSV fields.

Spark's CSV reader accepts padding, signs and exponents, and does not report which field is invalid.
Deliveries need line-level validation, so these expressions split and validate the fields instead.
"""

import sys

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)
from pyspark.sql.types import DataType, DoubleType, StringType, StructField

from rebasket.functions.orders import SPLIT_CODES

# Inclusive upper bound for each range-checked field.
FIELD_MAXIMA = {
    "order_dow": 6,
    "order_hour_of_day": 23,
    "reordered": 1,
    "days_since_prior_order": sys.float_info.max,
}

# Matches a quoted field (inner quotes doubled) or an unquoted one. Possessive to avoid backtracking on long names.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'


def split_raw_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        array_join(fields, ",") == line, fields
    )


def field_text(raw_field: Column) -> Column:
    """Unquote a field without trimming whitespace. Return null if it is empty."""
    unquoted = replace(
        raw_field.substr(lit(2), length(raw_field) - 2), lit('""'), lit('"')
    )
    text = when(raw_field.startswith('"'), unquoted).otherwise(raw_field)
    return when(~raw_field.isin("", '""'), text)


def _starts_with_digit(text: Column) -> Column:
    return (text >= "0") & (text < chr(ord("9") + 1))


def parse_value(text: Column, data_type: DataType, exponents: bool = False) -> Column:
    """Parse text as a string, integer or double. Numbers are null unless they are plain digits that fit the type.

    With ``exponents``, doubles may use scientific notation (e.g. ``1.0E-4``), which programs emit for small values.
    """
    if data_type == StringType():
        return text
    if data_type == DoubleType():
        decimal_pattern = r"[0-9]+(\.[0-9]+)?" + "([eE][-+]?[0-9]+)?" * exponents
        return when(text.rlike(rf"\A{decimal_pattern}\z"), text.try_cast(data_type))
    # Besides digits, this cast accepts only a sign and padding. Checking both ends rules those out without a regex.
    return when(
        _starts_with_digit(text) & _starts_with_digit(text.substr(-1, 1)),
        text.try_cast(data_type),
    )


def parse_and_validate_value(
    text: Column, field: StructField, exponents: bool = False
) -> Column:
    """Apply ``parse_value``, also returning null for an unknown ``eval_set`` or an out-of-range number."""
    value = parse_value(text, field.dataType, exponents)
    if field.name == "eval_set":
        return when(value.isin(*SPLIT_CODES), value)
    if field.name in FIELD_MAXIMA:
        return when(value <= FIELD_MAXIMA[field.name], value)
    return value
