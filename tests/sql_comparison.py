"""Compare a query's result with that of a DuckDB statement over the same Parquet tables."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa


def _run_sql(sql: str, data_dir: str):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, float):
        return f"{value:.9e}"
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return repr(value)


def _row_counts(table) -> Counter:
    return Counter(
        tuple(map(_normalize_value, row.values())) for row in table.to_pylist()
    )


def assert_same_as_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names and rows as the SQL output, ignoring row order."""
    expected = _run_sql(sql, data_dir)
    assert result.column_names == expected.column_names, expected.column_names
    actual_rows = _row_counts(result)
    expected_rows = _row_counts(expected)
    assert (
        actual_rows == expected_rows
    ), f"extra: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"
