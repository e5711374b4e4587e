"""Helpers for collecting Spark results and comparing them with DuckDB or pure-Python reference results."""

import datetime
import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from tidemark import schemas
from tidemark.frames import create_small_df

Result = DataFrame | pa.Table


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in schemas.TABLES:
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def collect_records(result: Result) -> list[dict]:
    """Collect rows as dicts keyed by column name, converting timestamps to naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        {name: _to_naive_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def collect_sorted_rows(result: Result) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sorted(
        (tuple(row.values()) for row in collect_records(result)), key=_sort_key
    )


def apply_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type="string",
) -> list:
    """Apply a column function to each value and return the results."""
    input_df = create_small_df(spark, zip(values), f"value {data_type}")
    return [
        row["result"]
        for row in collect_records(
            input_df.select(function(input_df.value).alias("result"))
        )
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_rows_equal(actual: Result, expected: Iterable[Sequence]) -> None:
    """Assert that the result has the expected rows, ignoring row order and floating-point rounding."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_results_equal(actual: Result, expected: Result) -> None:
    """Assert that both results have the same column names and rows."""
    assert actual.schema.names == expected.schema.names
    assert_rows_equal(actual, collect_sorted_rows(expected))


def assert_binomial_count(count: int, n_trials: int, probability: float) -> None:
    """Assert that a count is within five standard deviations of the binomial mean."""
    assert abs(count - n_trials * probability) <= 1 + 5 * math.sqrt(
        n_trials * probability * (1 - probability)
    ), f"{count} of {n_trials}"


def assert_quantile(
    estimate: float,
    values: Sequence[float],
    quantile: float,
    relative_error: float = 0.002,
) -> None:
    """Assert that the estimate is in ``values`` and its relative rank is within ``relative_error`` of ``quantile``."""
    assert estimate in values
    assert sum(value < estimate for value in values) <= (
        quantile + relative_error
    ) * len(values)
    assert sum(value <= estimate for value in values) >= (
        quantile - relative_error
    ) * len(values)


def _to_naive_utc(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def _sort_key(value) -> tuple:
    if isinstance(value, list | tuple):
        return (1, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        return (1, round(value, 9))
    return (0,) if value is None else (1, value)


def _is_close(left, right) -> bool:
    if left == right:
        return True
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    are_floats = isinstance(left, float) and isinstance(right, float)
    return are_floats and math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
