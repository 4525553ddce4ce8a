"""Helpers for building small tables and comparing results."""

import importlib.util
import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwatch.catalog import JOBS
from shelfwatch.functions.times import as_utc
from shelfwatch.plans import DEFAULT_AS_OF
from shelfwatch.schemas import INPUT_TABLES

Rows = list[dict]


def at(seconds: float = 0, **span: float) -> datetime:
    """Return a timestamp offset from the jobs' default as-of time."""
    return DEFAULT_AS_OF + timedelta(seconds=seconds, **span)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily set Spark config values. On exit they are unset, not restored."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def create_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from dicts or tuples. ``schema`` is a DDL string or input table name."""
    struct_type = INPUT_TABLES.get(schema) or StructType.fromDDL(schema)
    rows = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def write_tables(data_dir: Path, tables: dict[str, Rows], part: int = 0) -> str:
    """Add a part file to each input table in ``data_dir``, empty if it has no rows in ``tables``."""
    for name, schema in INPUT_TABLES.items():
        path = data_dir / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        # Write then rename atomically so a running stream never reads a partial file.
        pq.write_table(table, path / "_unfinished")
        (path / "_unfinished").rename(path / f"part-{part}.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> Rows:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def get_reference_sql(job_name: str) -> str | None:
    """Return the job's reference SQL, or None if it has no exact SQL equivalent."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


def collect_dicts(result: DataFrame | pa.Table) -> Rows:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {
            name: as_utc(value) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in table.to_pylist()
    ]


def collect_tuples(result: DataFrame | pa.Table | Rows, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only ``columns``."""
    rows = result if isinstance(result, list) else collect_dicts(result)
    return in_order(tuple(row[name] for name in columns or row) for row in rows)


def in_order(rows) -> list[tuple]:
    def sort_key(value):
        if isinstance(value, float):
            return (
                1,
                math.isnan(value),
                0 if math.isnan(value) else float(f"{value:.9g}"),
            )
        return (0,) if value is None else (1, False, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order, with a tolerance for doubles."""
    assert actual.schema.names == expected.schema.names
    actual_rows = collect_tuples(actual)
    expected_rows = collect_tuples(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_same_value, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Count records for the Spark jobs run inside the block.

    The counter is populated on exit with ``read`` (input), ``shuffled`` (shuffle write) and
    ``fetched`` (shuffle read).
    """
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    start_job_id = sc.dagScheduler().nextJobId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    end_job_id = sc.dagScheduler().nextJobId()
    for stage_id in {
        n
        for job_id in range(start_job_id, end_job_id)
        for n in tracker.getJobInfo(job_id).stageIds
    }:
        stage = sc.statusStore().lastStageAttempt(stage_id)
        metrics["read"] += stage.inputRecords()
        metrics["shuffled"] += stage.shuffleWriteRecords()
        metrics["fetched"] += stage.shuffleReadRecords()


def _is_same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right
