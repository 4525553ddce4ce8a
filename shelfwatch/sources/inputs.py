"""Locate and read the input tables in a data directory.

A table is stored at ``<data_dir>/<name>.parquet``, ``.orc`` or ``.json``, as a single file or a
directory of files. If none exists, ``data_dir`` is treated as a workspace and the table is read
from the job output stored there. This lets one job's ``work_dir`` be the next job's ``data_dir``.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.schemas import INPUT_TABLES
from shelfwatch.session import apply_job_defaults
from shelfwatch.sources.folders import Folder
from shelfwatch.sources.streams import create_file_stream_reader
from shelfwatch.sources.tables import SharedTable
from shelfwatch.sources.workspace import Workspace

FORMATS = ("parquet", "orc", "json")


def read_table(
    spark: SparkSession, data_dir: str, name: str, dated: bool = False
) -> DataFrame:
    """Read an input table and select its declared columns.

    With ``dated``, a table partitioned by ``event_date`` keeps that column for partition pruning.
    """
    schema = INPUT_TABLES[name]
    if file_format := detect_file_format(apply_job_defaults(spark), data_dir, name):
        df = spark.read.load(f"{data_dir}/{name}.{file_format}", file_format, schema)
    else:
        df = reduce(
            DataFrame.union,
            [table.read() for table in _get_workspace_tables(spark, data_dir, name)],
        )
    date_cols = ["event_date"] if dated and "event_date" in df.columns else []
    return df.select(*schema.names, *date_cols)


def read_tables(
    spark: SparkSession, data_dir: str, *names: str, dated: bool = False
) -> list[DataFrame]:
    return [read_table(spark, data_dir, name, dated) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, ordered: bool = False
) -> DataFrame:
    """Read an input table as a stream: existing rows first, then newly added rows."""
    schema = INPUT_TABLES[name]
    if file_format := detect_file_format(apply_job_defaults(spark), data_dir, name):
        pattern = f"{name}.{file_format}"
        if Folder(spark, f"{data_dir}/{pattern}").is_file():
            # The file source rejects a single file path but accepts a glob matching only that file.
            pattern = "{" + pattern + "}"
        df = (
            create_file_stream_reader(spark, schema, ordered)
            .format(file_format)
            .load(f"{data_dir}/{pattern}")
        )
    else:
        tables = _get_workspace_tables(spark, data_dir, name)
        df = reduce(DataFrame.union, [table.stream(ordered) for table in tables])
    return df.select(schema.names)


def detect_file_format(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the table's file format, or None if no matching path exists."""
    matches = (
        fmt for fmt in FORMATS if Folder(spark, f"{data_dir}/{name}.{fmt}").exists()
    )
    return next(matches, None)


def _get_workspace_tables(
    spark: SparkSession, data_dir: str, name: str
) -> list[SharedTable]:
    """Return the workspace tables that make up an input table.

    Raises ``FileNotFoundError`` if it is missing, so a mistyped path is not read as empty input.
    """
    workspace = Workspace(spark, data_dir)
    tables = workspace.inputs_for_other_jobs().get(name)
    if not tables or not workspace.is_in_use():
        raise FileNotFoundError(f"no table {name} in {data_dir}")
    return tables
