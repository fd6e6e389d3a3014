"""Helpers for comparing Spark results with DuckDB results or each other, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from metercast.sources.schemas import SCHEMAS


def run_sql(data_dir, statement: str) -> pa.Table:
    """Run a statement in DuckDB with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name in SCHEMAS:
            table_path = Path(data_dir, f"{name}.parquet")
            if table_path.exists():
                files = table_path / "*.parquet" if table_path.is_dir() else table_path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def to_records(result) -> list[dict]:
    """Return the rows of a DataFrame or Arrow table as dicts."""
    return _to_arrow(result).to_pylist()


def column_values(result, column: str, by: str | None = None) -> list:
    """Return a column's values, optionally sorted by the ``by`` column."""
    table = _to_arrow(result)
    return (table.sort_by(by) if by else table)[column].to_pylist()


def close(left, right) -> bool:
    """Compare values with a floating-point tolerance, recursing into lists and tuples."""
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both results have the same columns and the same multiset of rows."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.column_names == expected.column_names
    for row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=False
    ):
        assert close(
            row, expected_row
        ), f"\n{actual.column_names}\n     got {row}\nexpected {expected_row}"
    assert actual.num_rows == expected.num_rows


def _to_arrow(result) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )
