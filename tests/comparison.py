"""Helpers for comparing query results regardless of row order."""

import datetime
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{pattern}'")
        return pa.table(connection.sql(sql))


def _normalize_timestamps(table: DataFrame | pa.Table) -> pa.Table:
    """Return an Arrow table with naive UTC timestamps, regardless of session or host time zone."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, table.column_names)


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in _normalize_timestamps(table).columns))
    )


def to_records(table: DataFrame | pa.Table) -> list[dict]:
    return _normalize_timestamps(table).to_pylist()


def at(hours: float = 0, **more: float) -> datetime.datetime:
    """Return the naive UTC timestamp at the given offset from 2024-03-01 00:00."""
    return datetime.datetime(2024, 3, 1) + datetime.timedelta(hours=hours, **more)


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error cannot reorder rows."""
    float_columns = [
        column for column in table.columns if pa.types.is_floating(column.type)
    ]
    sort_keys = [
        *(column for column in table.columns if not pa.types.is_floating(column.type)),
        *map(pc.is_null, float_columns),
        *(pc.round(pc.add(column, 1.234e-8), 6) for column in float_columns),
    ]
    names = [f"key_{i}" for i in range(len(sort_keys))]
    indices = pc.sort_indices(
        pa.table(sort_keys, names), [(name, "ascending") for name in names]
    )
    return table.take(indices)


def _values_match(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, tolerance: float
) -> np.ndarray:
    nulls_match = pc.equal(pc.is_null(actual), pc.is_null(expected)).to_numpy()
    if not pa.types.is_floating(actual.type):
        return nulls_match & pc.equal(actual, expected).fill_null(True).to_numpy()
    values = actual.to_numpy(), expected.to_numpy()
    return nulls_match & np.isclose(
        *values, rtol=tolerance / 1000, atol=tolerance, equal_nan=True
    )


def _assert_tables_equal(
    actual_table: pa.Table, expected_table: pa.Table, tolerance: float
) -> None:
    actual = _sort_for_comparison(actual_table)
    expected = _sort_for_comparison(expected_table)
    count_message = f"found {len(actual)} rows, expected {len(expected)}"
    min_rows = min(len(actual), len(expected))
    column_pairs = zip(
        actual[:min_rows].columns, expected[:min_rows].columns, strict=True
    )
    row_matches = np.logical_and.reduce(
        [_values_match(*pair, tolerance) for pair in column_pairs]
    )
    for i in np.flatnonzero(~row_matches)[:1]:
        actual_row, expected_row = (
            to_tuples(table[i : i + 1])[0] for table in (actual, expected)
        )
        raise AssertionError(
            f"found {actual_row}, expected {expected_row} ({count_message})"
        )
    assert len(actual) == len(expected), count_message


def assert_rows_equal(
    actual_df: DataFrame, expected: Iterable[Sequence], tolerance: float = TOLERANCE
) -> None:
    """Assert that the rows match, ignoring order but counting duplicates."""
    actual = _normalize_timestamps(actual_df)
    expected_records = [
        dict(zip(actual.column_names, row, strict=True)) for row in expected
    ]
    _assert_tables_equal(
        actual, pa.Table.from_pylist(expected_records, actual.schema), tolerance
    )


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match those of a DuckDB query over ``data_dir``."""
    tables = _normalize_timestamps(result), _normalize_timestamps(
        run_sql(sql, data_dir)
    )
    actual, expected = (
        [(field.name, field.type) for field in table.schema] for table in tables
    )
    assert actual == expected, f"found the columns {actual}, expected {expected}"
    _assert_tables_equal(*tables, TOLERANCE)
