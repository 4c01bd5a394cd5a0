import itertools
import re
import sys

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, transform
from pyspark.sql.types import IntegerType, LongType

from rebasket.functions.baskets import basket_size, format_basket, parse_basket
from rebasket.functions.csv_fields import field_text, split_raw_fields, parse_value
from rebasket.functions.orders import pair_key, split_code
from rebasket.functions.scores import (
    passes,
    percent_ceiling,
    percent_floor,
    purchase_frequency,
    set_f1,
)
from rebasket.functions.text import token_flag, tokens
from rebasket.sources.scratch import create_small_table


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, value_type, values):
        df = create_small_table(spark, zip(values), f"value {value_type}")
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return evaluate


def test_tokenization_matches_python_split(apply):
    characters = [
        chr(code) for code in range(sys.maxunicode) if code < 0x3100 or code == 0xFEFF
    ]
    text = "x".join(characters)
    assert apply(tokens, "string", [text, " ", None]) == [text.split(), [], None]


def test_token_flag_requires_exact_match(apply):
    names = [
        "Wheat Gluten",
        "Gluten\u00a0Free",
        "Gluten-Free",
        "gluten",
        "Gluten,",
        "Gluten\u200bFree",
        None,
    ]
    assert apply(lambda name: token_flag(name, "Gluten"), "string", names) == [
        1,
        1,
        0,
        0,
        0,
        0,
        0,
    ]


def test_baskets_are_formatted_in_numeric_order(apply):
    baskets = [[10, 2], [0], [], None]
    assert apply(format_basket, "array<bigint>", baskets) == [
        "2 10",
        "0",
        "None",
        "None",
    ]
    assert apply(
        lambda ids: basket_size(format_basket(ids)), "array<bigint>", baskets
    ) == [2, 1, 0, 0]


def test_basket_parsing_is_strict(apply):
    valid = {
        "None": [],
        " 010\t2  2 ": [2, 10],
        str(2**63 - 1): [2**63 - 1],
        "0" * 30: [0],
    }
    invalid = [
        None,
        "",
        " ",
        "none",
        "None 5",
        "1,2",
        "7.0",
        "-1",
        str(2**63),
        f"1 {2**63}",
    ]
    assert apply(parse_basket, "string", valid) == list(valid.values())
    assert apply(parse_basket, "string", invalid) == [None] * len(invalid)


def test_f1_of_empty_and_overlapping_sets(apply):
    cases = [[[], []], [[0], []], [[], [0]], [[1, 4], [1, 2]]]
    assert apply(
        lambda sets: set_f1(sets[0], sets[1]), "array<array<bigint>>", cases
    ) == [1.0, 0.0, 0.0, 0.5]


def test_threshold_is_exclusive_and_rejects_missing_scores(apply):
    assert apply(passes, "double", [0.2200001, 0.22, float("nan"), None]) == [
        True,
        False,
        False,
        False,
    ]
    assert apply(
        lambda n: passes(purchase_frequency(n, lit(51))), "bigint", [11, 12]
    ) == [False, True]


def test_percent_rounding_matches_integer_arithmetic(apply):
    fractions = [(a, b) for b in (3, 7, 50, 100, 700) for a in range(b + 1)]
    scores = [a / b for a, b in fractions]
    assert apply(percent_floor, "double", scores) == [
        100 * a // b for a, b in fractions
    ]
    assert apply(percent_ceiling, "double", scores) == [
        -(-100 * a // b) for a, b in fractions
    ]


def test_pair_key_can_collide_and_is_null_on_overflow(apply):
    pairs = [[3, 42], [1, 100_001], [2, 1], [2**62, 1]]
    assert apply(lambda ids: pair_key(ids[0], ids[1]), "array<bigint>", pairs) == [
        300_042,
        200_001,
        200_001,
        None,
    ]


def test_unknown_split_raises(apply):
    assert apply(split_code, "string", ["prior", "train", "test", None]) == [
        0,
        1,
        2,
        None,
    ]
    with pytest.raises(PySparkException, match="unknown eval_set: Train"):
        apply(split_code, "string", ["Train"])


def test_csv_parsing_preserves_field_text(apply):
    lines = ['1,"a, ""b""",, c\\ ,""', "", 'a"b,c', '"open,1']
    fields = apply(
        lambda line: transform(split_raw_fields(line), field_text), "string", lines
    )
    assert fields == [["1", 'a, "b"', None, " c\\ ", None], [None], None, None]


@pytest.mark.parametrize(
    "data_type, limit",
    [(IntegerType(), 2**31), (LongType(), 2**63)],
    ids=["int", "bigint"],
)
def test_integer_parsing_accepts_only_ascii_digits_without_regex(
    apply, data_type, limit
):
    # Synthetic field values, most of them deliberately malformed.
    characters = "09/:+-.ed \t\n\x00\x7f\u0663"
    texts = [
        "".join(chars)
        for n in range(4)
        for chars in itertools.product(characters, repeat=n)
    ]
    texts += [str(limit - 1), str(limit), "0" * 30 + "7"]
    expected = [
        int(text) if re.fullmatch("[0-9]+", text) and int(text) < limit else None
        for text in texts
    ]
    assert apply(
        lambda text: parse_value(text, data_type), "string", [*texts, None]
    ) == [*expected, None]
    assert "rlike" not in str(parse_value(col("value"), data_type)).lower()
