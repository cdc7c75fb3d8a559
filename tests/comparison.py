"""Helpers for comparing a Spark result with a DuckDB reference query over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that columns, types and rows match the query result, ignoring row order. Return the row count."""
    with connect(data_dir) as connection:
        expected = pa.table(connection.sql(sql).arrow())
    actual = result_df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    return actual.num_rows


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(arrow_type: pa.DataType) -> str:
        if pa.types.is_timestamp(arrow_type):
            return "instant" if arrow_type.tz else "wall clock"
        return (
            f"list of {arrow_type.value_type}"
            if pa.types.is_list(arrow_type)
            else str(arrow_type)
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    rows = zip(*(column.to_pylist() for column in columns), strict=True)
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
