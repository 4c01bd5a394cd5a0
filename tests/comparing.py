"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same tables."""

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from rebasket.sources.schemas import INPUT_SCHEMAS
from rebasket.sql import load_sql


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in INPUT_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        return pa.table(conn.sql(statement))


def run_reference_sql(query_name: str, data_dir: str) -> pd.DataFrame:
    """Run one of the library's SQL queries in DuckDB and return the result as a pandas DataFrame."""
    return run_sql(load_sql(query_name), data_dir).to_pandas()


def _is_floating_type(column_type: pa.DataType) -> bool:
    return pa.types.is_floating(
        column_type.value_type if pa.types.is_list(column_type) else column_type
    )


def _column_names_and_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list of {f.type.value_type}" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    sort_keys = {
        field.name: (
            pa.array(map(str, column.to_pylist()), pa.string())
            if pa.types.is_list(field.type)
            else column
        )
        for field, column in zip(table.schema, table.columns)
        if not _is_floating_type(field.type)
    }
    return table.take(
        pa.compute.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _column_names_and_types(actual) == _column_names_and_types(expected)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in expected.column_names:
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        if not _is_floating_type(expected_col.type):
            assert (
                actual_col.equals(expected_col)
                or actual_col.to_pylist() == expected_col.to_pylist()
            ), name
            continue
        if pa.types.is_list(expected_col.type):
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        assert actual_col.is_null().equals(expected_col.is_null()), name
        np.testing.assert_allclose(
            actual_col.drop_null(),
            expected_col.drop_null(),
            1e-9,
            1e-9,
            equal_nan=False,
            err_msg=name,
        )


def assert_matches_reference_sql(
    result: DataFrame, query_name: str, data_dir: str
) -> None:
    assert_same_rows(result, run_sql(load_sql(query_name), data_dir))
