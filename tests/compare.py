"""Helpers for comparing job output with DuckDB results computed from the same files."""

import math
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from twinclock.plans import catalog

INPUT_TABLES = (
    "binance_ticks",
    "kucoin_ticks",
    "kucoin_cadence",
    "late_ticks",
    "tick_lines",
)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                connection.read_parquet(str(path)).create_view(table)
        return connection.sql(statement).to_arrow_table()


def _normalize_arrow_types(result: DataFrame | pa.Table) -> pa.Table:
    """Return an Arrow table with timestamp and string columns cast to canonical types."""
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us", "UTC")
        return pa.string() if pa.types.is_large_string(data_type) else data_type

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, with timestamps as epoch microseconds."""
    table = _normalize_arrow_types(result)
    fields = [
        (field.name, pa.int64() if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        if math.isnan(actual) or math.isnan(expected):
            return math.isnan(actual) and math.isnan(expected)
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_records(rows: list[dict], float_columns: set[str]) -> list[dict]:
    def sort_key(value):
        if value is None:
            return (0, 0)
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 6))
        return (1, value)

    sort_columns = (
        sorted(rows[0], key=lambda name: (name in float_columns, name)) if rows else []
    )
    return sorted(rows, key=lambda row: [sort_key(row[name]) for name in sort_columns])


def assert_same_records(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the records are equal in any order, within floating-point tolerance."""
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        _sort_records(actual, float_columns),
        _sort_records(expected, float_columns),
        strict=True,
    ):
        assert row.keys() == expected_row.keys()
        assert all(
            close(row[name], expected_row[name]) for name in row
        ), f"\n{row}\n{expected_row}"


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, order and types match, and that the rows are equal in any order."""
    actual = _normalize_arrow_types(actual)
    expected = _normalize_arrow_types(expected)
    assert actual.schema == expected.schema, f"\n{actual.schema}\n--\n{expected.schema}"
    assert_same_records(to_records(actual), to_records(expected))


def read_stored_tables(out_dir) -> dict[str, list[dict]]:
    """Read the rows of every output table with PyArrow, bypassing Spark and this library's readers."""
    return {
        table.name: to_records(
            pq.read_table(f"{out_dir}/{table.name}", columns=table.columns)
        )
        for table in catalog.FULL_ANALYSIS
    }


def assert_same_stores(actual_dir, expected_dir) -> None:
    for actual, expected in zip(
        read_stored_tables(actual_dir).values(),
        read_stored_tables(expected_dir).values(),
        strict=True,
    ):
        assert_same_records(actual, expected)


def assert_approx_quantile(
    actual: float | None, sorted_values: list | None, p: float
) -> None:
    """Assert that ``actual`` is the p-quantile of ``sorted_values``, within a 2% rank error."""
    if not sorted_values:
        assert actual is None
        return
    size = len(sorted_values)
    ranks = [
        math.ceil((Fraction(str(p)) + sign * Fraction(2, 100)) * size)
        for sign in (-1, 1)
    ]
    low, high = (sorted_values[min(max(rank, 1), size) - 1] for rank in ranks)
    assert (
        low - 1e-9 <= actual <= high + 1e-9
    ), f"p={p} of {size}: {actual} not in [{low}, {high}]"
