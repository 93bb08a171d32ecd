"""Helpers for comparing Spark results with each other and with the reference SQL."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB, with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                file_pattern = path / "**" / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return pa.table(connection.sql(statement).arrow())


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dictionaries."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def rows_by_key(result: DataFrame | pa.Table, *key_cols: str) -> dict:
    """Index rows by a unique key: a scalar for one key column, or a tuple for a composite key."""
    rows = collect_rows(result)
    indexed_rows = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(row[k] for k in key_cols): row
        for row in rows
    }
    assert len(indexed_rows) == len(rows), f"{key_cols} is not a key"
    return indexed_rows


def column_by_key(
    result: DataFrame | pa.Table, value_col: str, by: str = "campaign_id"
) -> dict:
    """Map each key in the `by` column to its value in `value_col`."""
    return {key: row[value_col] for key, row in rows_by_key(result, by).items()}


def approx_values_by_key(result: DataFrame | pa.Table, *key_cols: str) -> dict:
    """Map each key to its non-key values, with floats compared at a relative tolerance of 1e-9."""

    def approx_if_float(value: object) -> object:
        return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value

    return {
        key: [
            approx_if_float(value)
            for name, value in row.items()
            if name not in key_cols
        ]
        for key, row in rows_by_key(result, *key_cols).items()
    }


def get_single_row(result: DataFrame | pa.Table) -> dict:
    """Return the result's only row, raising unless there is exactly one."""
    (row,) = collect_rows(result)
    return row


def assert_row(result: DataFrame, **expected: object) -> None:
    """Assert that the result has exactly one row, with the expected values in the given columns."""
    row = get_single_row(result)
    for name, value in expected.items():
        expected_value = (
            float(value)
            if isinstance(row[name], float) and value is not None
            else value
        )
        assert _values_match(
            row[name], expected_value
        ), f"{name} should be {value} in {row}"


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to nine digits."""
    actual_table, expected_table = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert actual_table.column_names == expected_table.column_names
    assert actual_table.num_rows == expected_table.num_rows
    for actual_row, expected_row in zip(
        _sort_rows(actual_table.to_pylist()), _sort_rows(expected_table.to_pylist())
    ):
        mismatches = {
            k: (actual_row[k], expected_row[k])
            for k in actual_row
            if not _values_match(actual_row[k], expected_row[k])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _sort_rows(rows: Iterable[dict]) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        exact_values = [
            repr(v) for v in row.values() if not isinstance(v, (float, list, dict))
        ]
        return exact_values, [round(v, 6) for v in row.values() if isinstance(v, float)]

    return sorted(rows, key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if type(got) is not type(wanted):
        return False
    if isinstance(got, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    if isinstance(got, dict):
        return list(got) == list(wanted) and _values_match(
            list(got.values()), list(wanted.values())
        )
    if isinstance(got, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    return got == wanted
