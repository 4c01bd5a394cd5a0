"""CSV readers and writers for the shop's six-file export and for basket files."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from rebasket.functions.csv_fields import FIELD_MAXIMA, parse_and_validate_value
from rebasket.session import apply_defaults, run_concurrently
from rebasket.sources import folders
from rebasket.sources.schemas import BASKET_FILE, INPUT_SCHEMAS
from rebasket.sources.shop import Shop
from rebasket.sources.workspace import Output

# Maps each exported table to its file, or directory of part files.
EXPORT_FILES = {
    "shop_orders": "orders.csv",
    "prior_lines": "order_products__prior.csv",
    "train_lines": "order_products__train.csv",
    "products": "products.csv",
    "aisles": "aisles.csv",
    "departments": "departments.csv",
}

# Only name columns can contain line breaks. The large files have none, so they remain splittable across tasks.
_TABLES_WITH_NAMES = ("products", "aisles", "departments")


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = False
) -> DataFrame:
    """Read CSV with a header, failing on any header, field count or type mismatch."""
    return spark.read.csv(
        path,
        schema,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        escape='"',
        multiLine=multiline,
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV with a header, quotes escaped by doubling, nulls as empty fields and whitespace preserved."""
    rows.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _cast_strict(field: StructField, file_name: str) -> Column:
    """Cast a string column to the field's type, failing on invalid values. Spark's parser would read ``7d`` as 7."""
    raw_value = col(field.name)
    if field.name == "eval_set":
        expected = "prior, train or test"
    elif field.dataType == DoubleType():
        expected = "a finite number of 0 or more"
    else:
        expected = f"a whole number from 0 to {FIELD_MAXIMA.get(field.name, 'the limit of its type')}"
    on_empty = (
        lit(None)
        if field.nullable
        else raise_error(f"{file_name}: {field.name} is empty")
    )
    on_invalid = raise_error(
        concat(
            lit(f"[MALFORMED_FIELD] {file_name}: {field.name} is not {expected}: "),
            raw_value,
        )
    )
    value = when(raw_value.isNull(), on_empty).otherwise(
        coalesce(parse_and_validate_value(raw_value, field, exponents=True), on_invalid)
    )
    return value.alias(field.name)


def open_export(spark: SparkSession, csv_dir: str) -> Shop:
    """Open the six CSV files in ``csv_dir``. Missing or empty files fail immediately; malformed data fails on read."""
    apply_defaults(spark)
    paths = {name: f"{csv_dir}/{file_name}" for name, file_name in EXPORT_FILES.items()}
    missing = [path for path in paths.values() if not folders.size(spark, path)]
    if missing:
        raise FileNotFoundError(f"missing or empty input: {', '.join(missing)}")

    def load_table(name: str) -> DataFrame:
        schema = INPUT_SCHEMAS[name]
        string_schema = StructType(
            [StructField(column, StringType()) for column in schema.names]
        )
        raw_df = read_csv(
            spark, paths[name], string_schema, multiline=name in _TABLES_WITH_NAMES
        )
        return raw_df.select(
            *(_cast_strict(field, EXPORT_FILES[name]) for field in schema)
        )

    return Shop(load_table, lambda: folders.stamp(spark, paths.values()))


def write_export(shop: Shop, csv_dir: str) -> None:
    """Write a shop's six tables in the layout that ``open_export`` reads."""
    writes = [
        partial(write_csv, shop.table(name), f"{csv_dir}/{file}")
        for name, file in EXPORT_FILES.items()
    ]
    run_concurrently(shop.orders.sparkSession, writes)


def read_baskets(spark: SparkSession, path: str) -> DataFrame:
    """Read an external CSV file or directory with an ``order_id,products`` header. Quoted baskets may span lines."""
    return read_csv(spark, path, BASKET_FILE, multiline=True)


def publish_baskets(baskets: DataFrame, output: Output) -> DataFrame:
    """Write ``order_id,products`` as CSV and read it back. The literal ``None`` remains a string."""
    path = output.publish(
        lambda version_path: write_csv(baskets.select(*BASKET_FILE.names), version_path)
    )
    return read_csv(output.spark, path, BASKET_FILE)
