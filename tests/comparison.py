"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from wardclock.sources.tables import COLUMN_TYPES
from wardclock.specs import load_spec_sql

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for table in COLUMN_TYPES:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            connection.read_parquet(str(path)).create_view(table)
    return connection


def run_reference_sql(name: str, data_dir: str) -> pd.DataFrame:
    """Run one of the library's reference SQL queries in DuckDB and return the result."""
    with open_duckdb(data_dir) as connection:
        return connection.sql(load_spec_sql(name)).df()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the SQL result, ignoring row order and floating-point noise."""
    with open_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert [dtype for _, dtype in result.dtypes] == [
            SPARK_TYPES[str(dtype)] for dtype in expected.types
        ]
        assert_same_rows(result.toArrow(), expected.to_arrow_table())


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables contain the same rows in any order. Null and NaN are treated as distinct."""
    assert actual.num_rows == expected.num_rows
    assert [column.null_count for column in actual.columns] == [
        column.null_count for column in expected.columns
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-10, atol=1e-9
    )


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    pdf = table.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)
    exact_columns_first = sorted(
        pdf.columns, key=lambda name: pdf[name].dtype == "float64"
    )
    sorted_index = pdf.round(7).sort_values(exact_columns_first).index
    return pdf.loc[sorted_index].reset_index(drop=True)
