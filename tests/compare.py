"""Helpers for order-independent row comparison with floating-point tolerance."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def read_table(data_dir, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def write_table(
    data_dir, name: str, rows: list[dict], schema: pa.Schema | None = None
) -> None:
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), Path(data_dir) / f"{name}.parquet"
    )


def run_sql(sql: str, data_dir) -> list[dict]:
    """Run SQL in DuckDB against the Parquet tables in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')")
    result = connection.sql(sql)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], tolerance=1e-7
) -> None:
    """Assert that rows match in any order, comparing only the columns in `expected`."""
    actual = collect_records(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    if not expected:
        return
    inexact_columns = {
        name for row in expected for name, value in row.items() if _is_inexact(value)
    }
    columns = sorted(expected[0], key=lambda name: name in inexact_columns)

    def sort_rows(rows):
        return sorted(([row[name] for name in columns] for row in rows), key=_sort_key)

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert _close(
            actual_row, expected_row, tolerance
        ), f"{dict(zip(columns, actual_row))} != {expected_row}"


def _is_inexact(value) -> bool:
    return isinstance(value, (float, list))


def _sort_key(value):
    if isinstance(value, list):
        return 1, [_sort_key(item) for item in value]
    if value is None:
        return 0, 0
    return 1, round(value, 5) if isinstance(value, float) else value


def _close(actual, expected, tolerance) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=tolerance)
    return actual == expected
