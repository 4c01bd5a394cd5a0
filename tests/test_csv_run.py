"""Tests for the end-to-end pipeline on the six input CSV files, and for the CLI."""

import csv

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from rebasket.plans.jobs import csv_to_submission
from rebasket.sources.csv_files import EXPORT_FILES, open_export, write_export
from rebasket.sources.schemas import INPUT_SCHEMAS
from rebasket.sources.shop import open_shop
from tests.comparing import assert_same_rows
from tests.shops import ORDERS_HEADER, TINY_SHOP


@pytest.fixture
def csv_dir(tmp_path):
    for table, file_name in EXPORT_FILES.items():
        with open(tmp_path / file_name, "w", newline="") as file:
            csv.writer(file).writerows([INPUT_SCHEMAS[table].names, *TINY_SHOP[table]])
    return tmp_path


def test_export_round_trip_is_lossless(spark, awkward_dir, tmp_path):
    shop = open_shop(spark, awkward_dir)
    write_export(shop, tmp_path)
    for table in EXPORT_FILES:
        assert_same_rows(open_export(spark, tmp_path).table(table), shop.table(table))


def test_missing_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="aisles.csv"):
        csv_to_submission(spark, tmp_path)


# Synthetic order files, each with a single validation error.
@pytest.mark.parametrize(
    "text, message",
    [
        (
            ORDERS_HEADER.replace("order_id,user_id", "user_id,order_id")
            + "\n1,1,test,1,1,1,",
            "does not conform",
        ),
        (f"{ORDERS_HEADER}\n1,1,test,1,1,noon,", "MALFORMED"),
        (f"{ORDERS_HEADER}\n1,1,test,1,1,1", "MALFORMED"),
        (f"{ORDERS_HEADER}\n1,1,test,1,1,1,NaN", "not a finite number"),
        (f"{ORDERS_HEADER}\n1,,test,1,1,1,", "user_id is empty"),
        (
            f"{ORDERS_HEADER}\n1,1,holdout,1,1,1,",
            "eval_set is not prior, train or test",
        ),
        (f"{ORDERS_HEADER}\n1,1,test,1,1,1,7d", "not a finite number of 0 or more: 7d"),
        (
            f"{ORDERS_HEADER}\n1,1,test,1,1,1,0x1p3",
            "not a finite number of 0 or more: 0x1p3",
        ),
        (f"{ORDERS_HEADER}\n1,1,test,1,1,1,-1", "not a finite number of 0 or more: -1"),
        (f"{ORDERS_HEADER}\n-1,1,test,1,1,1,", "order_id is not a whole number"),
        (
            f"{ORDERS_HEADER}\n1,1,test,1,99,1,",
            "order_dow is not a whole number from 0 to 6: 99",
        ),
    ],
    ids=[
        "header",
        "number",
        "field count",
        "nan",
        "missing id",
        "eval_set",
        "suffix",
        "hex",
        "gap",
        "id",
        "weekday",
    ],
)
def test_invalid_input_fails_before_features_are_written(spark, csv_dir, text, message):
    (csv_dir / "orders.csv").write_text(text)
    with pytest.raises((PySparkException, Py4JJavaError), match=message):
        csv_to_submission(spark, csv_dir, csv_dir / "out")
    assert not (csv_dir / "out" / "product_features").exists()
