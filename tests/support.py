"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from floorsmith.queries import sql
from floorsmith.sources.storage import Storage

TABLES = [
    "floor_feedback",
    "new_feedback",
    "floor_requests",
    "feedback_files",
    "published_schedules",
    "feature_vocab",
    "action_vocab",
    "policy_weights",
    "extra_holidays",
    "outside_predictions",
]


class Stopped(Exception):
    """Stands in for a job being killed."""


@contextmanager
def stopping_at(fragment: str, after: bool = False) -> Iterator[None]:
    """Stop a job just before, or just after, it records a finished step under a matching path."""
    write_json = Storage.write_json

    def write_or_stop(storage: Storage, path: str, content: dict) -> None:
        if after or fragment not in path:
            write_json(storage, path, content)
        if fragment in path:
            raise Stopped(path)

    with mock.patch.object(Storage, "write_json", write_or_stop):
        yield


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a complete statement in DuckDB over the tables of a data folder."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def select(data_dir: str, query: str) -> pd.DataFrame:
    """Run a ``SELECT`` that may use the shared SQL tables."""
    return run_sql(data_dir, sql.with_shared_ctes(query)).to_pandas()


def to_pandas(frame: DataFrame) -> pd.DataFrame:
    """The rows of a small DataFrame."""
    return frame.toArrow().to_pandas()


def to_sorted_rows(
    table: DataFrame | pd.DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """The rows as tuples, in an order that depends on their values alone."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pd.DataFrame):
        table = pa.Table.from_pandas(table, preserve_index=False)
    if isinstance(table, pa.Table):
        table = zip(*[column.to_pylist() for column in table.columns])
    return sorted(map(tuple, table), key=_sort_key)


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if value is None:
        return 0, 0
    return 1, float(f"{value:.7g}") if isinstance(value, float) else value


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Both have the same rows, in any order; doubles may differ by the tolerance."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or _is_close(got, wanted, tolerance), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(frame: DataFrame, data_dir: str, statement: str) -> None:
    """The DataFrame has the statement's column names, column types and rows."""
    expected = run_sql(data_dir, statement)
    types = [
        from_arrow_type(field.type, True).simpleString() for field in expected.schema
    ]
    assert frame.dtypes == list(zip(expected.column_names, types))
    assert_same_rows(frame, expected)
