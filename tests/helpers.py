"""Helpers for building test inputs and comparing results."""

import json
import math
import os
import re
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START = datetime(2025, 2, 3, tzinfo=timezone.utc)


def data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def create_arrow_table(rows, schema: str) -> pa.Table:
    """Create an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_rows(path: Path, rows, schema: str) -> None:
    """Write tuples to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows in a deterministic order, with timestamps in UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by non-float values first, so that floating-point noise cannot reorder them."""

    def sort_key(row):
        exact_values = [
            (v is not None, v) if not isinstance(v, float) else (True, 0) for v in row
        ]
        return exact_values, [f"{v:.7e}" for v in row if isinstance(v, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that rows match in any order, comparing floats to nine significant digits."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, (DataFrame, pa.Table))
        else sort_rows(expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@dataclass
class ExecutionMetrics:
    """Executed plan nodes, output row counts per node and shuffle write row counts per stage."""

    nodes: set[str] = field(default_factory=set)
    shuffled_rows: list[int] = field(default_factory=list)
    output_rows: list[int] = field(default_factory=list)


@contextmanager
def recorded_work(spark: SparkSession):
    """Capture metrics from the event log, which also covers materialized tables and streams."""
    (log_path,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "local-*"
    )
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty(120_000)
    start_offset = log_path.stat().st_size
    metrics = ExecutionMetrics()
    yield metrics
    listener_bus.waitUntilEmpty(120_000)
    with log_path.open("rb") as event_log:
        event_log.seek(start_offset)
        for line in event_log:
            metrics.nodes.update(
                map(bytes.decode, re.findall(rb'"nodeName":"(\w+)', line))
            )
            if line.startswith(b'{"Event":"SparkListenerStageCompleted"'):
                stage_metrics = json.loads(line)["Stage Info"]["Accumulables"]
                shuffle_metric = "internal.metrics.shuffle.write.recordsWritten"
                metrics.shuffled_rows += [
                    m["Value"] for m in stage_metrics if m.get("Name") == shuffle_metric
                ]
                output_metric = "number of output rows"
                metrics.output_rows += [
                    int(m["Value"])
                    for m in stage_metrics
                    if m.get("Name") == output_metric
                ]


@contextmanager
def changed_settings(spark: SparkSession, settings: dict[str, str]):
    """Temporarily override Spark config, restoring the previous values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(request, func) -> dict[str, Future]:
    """Run ``func(name)`` in a thread pool for every selected test that uses the calling fixture.

    Small queries leave most cores idle, and sharing a session between threads is worth testing.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(func, name) for name in names}


def run_sql(sf_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(sf_dir).glob("*.parquet"):
            # Read via Arrow because DuckDB relies on Parquet statistics, which exclude NaN.
            connection.register(table_path.stem, pq.read_table(table_path))
        return pa.table(connection.sql(query))


def assert_matches_sql(actual: DataFrame, sf_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    expected = run_sql(sf_dir, query)
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, expected)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
