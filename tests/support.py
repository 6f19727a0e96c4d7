"""Test helpers for collecting and comparing results."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from threadtone.operators.joins import BROADCAST_BYTES_SETTING, ROWS_PER_SALT_SETTING
from threadtone.plans.statements import statement

# Force large-data code paths on small inputs: shuffle and salted joins, and many range partitions.
LARGE_DATA_CONF = {
    BROADCAST_BYTES_SETTING: "-1",
    ROWS_PER_SALT_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_checks_concurrently(request, check: Callable) -> dict[object, Future]:
    """Run ``check`` on each parameter of the selected tests that use the requesting fixture.

    Return futures keyed by parameter. Checks run concurrently as a small plan leaves most cores idle.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    cases = [case for test in tests for case in test.callspec.params.values()]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {case: pool.submit(check, case) for case in cases}


def _normalise_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _normalise_and_sort_rows(raw_rows) -> list[tuple]:
    def sort_key(row):
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted((tuple(map(_normalise_value, row)) for row in raw_rows), key=sort_key)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps in UTC."""
    table = df.select(*columns or ["*"]).toArrow()
    return _normalise_and_sort_rows(
        zip(*(column.to_pylist() for column in table.columns))
    )


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows as dictionaries indexed by the ``key`` column, which must be unique."""
    records = [dict(zip(df.columns, row)) for row in rows(df)]
    records_by_key = {row[key]: row for row in records}
    assert len(records_by_key) == len(records)
    return records_by_key


def create_text_df(spark, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))


def evaluate(spark, expression: str, texts: Iterable[str | None]) -> dict:
    """Evaluate a SQL expression over the ``text`` column and map each text to its result."""
    return dict(rows(create_text_df(spark, texts).selectExpr("text", expression)))


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_duckdb_query(query: str, data_dir: Path) -> tuple[list[str], list[tuple]]:
    """Query the Parquet tables in ``data_dir`` and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_glob = f"{path}/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(file_glob).create_view(path.stem)
        result = connection.sql(query)
        return result.columns, _normalise_and_sort_rows(result.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(v, 1e-9, 2e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_values)


def assert_matches_reference_sql(df: DataFrame, name: str, data_dir: Path) -> None:
    columns, expected = run_duckdb_query(statement(name), data_dir)
    assert df.columns == columns
    assert_same_rows(rows(df), expected)
