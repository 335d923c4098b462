"""Helpers for order-independent comparison of Spark results with expected rows."""

import json
import math
from datetime import datetime

import duckdb

from skyledger.sources.datasets import SCHEMAS


def run_sql(data_dir, sql):
    """Run a DuckDB query on the input tables in ``data_dir`` and return a list of dicts."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        names = [column[0] for column in result.description]
        return [dict(zip(names, row)) for row in result.fetchall()]


def collect_as_dicts(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def values(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = df.select(*columns or df.columns).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def assert_same_rows(actual, expected, tolerance=0.0):
    """Assert that the rows are equal as multisets, comparing ``payload`` as parsed JSON."""
    actual, expected = (
        sorted(
            map(
                _normalize_row,
                rows if isinstance(rows, list) else collect_as_dicts(rows),
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            _values_match(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def snapshot_file_stats(path):
    """Return each file's size and modification time, to verify that no file was modified."""
    files = [file for file in path.rglob("*") if file.is_file()]
    return {file: (file.stat().st_size, file.stat().st_mtime_ns) for file in files}


def _normalize_row(row):
    def normalize_value(name, value):
        if name == "payload" and value is not None:
            return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else value + 0.0
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    return {name: normalize_value(name, value) for name, value in row.items()}


def _sort_key(row):
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        (name, value) for name, value in row.items() if isinstance(value, float)
    ]


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return type(a) is type(b) and a == b
