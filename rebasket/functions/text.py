"""Tokenization of free text."""

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, array_remove, split, when

# Token separators: Unicode whitespace (including the no-break space) and U+001C to U+001F.
SEPARATORS = r"\p{IsWhite_Space}\x1c-\x1f"


def tokens(text: Column) -> Column:
    """Split text into non-empty tokens, preserving case and punctuation. Return null for null input."""
    return array_remove(split(text, f"[{SEPARATORS}]+"), "")


def token_flag(text: Column, token: str) -> Column:
    """Return 1 if the text contains the exact token, otherwise 0 (including for null input)."""
    return when(
        text.contains(token) & array_contains(tokens(text), token), 1
    ).otherwise(0)
