"""Triage tables stored by day of arrival, in which one day can be replaced by a corrected export.

Each table has one folder for every UTC day of arrival. A day's correction is
triaged on its own first; then only that day's folder is replaced in each table,
so the other days' files are not even read.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions.columns import utc_day
from logsieve.functions.rules import ALLOWED_TABLES
from logsieve.plans.triage import TriageResult, triage_exports
from logsieve.plans.workspace import run_folder
from logsieve.sources.readers import join_path, scan_table, table_format_name
from logsieve.sources.sinks import stored_schema, write_table

DAY_COLUMN = "ingested_day"


def _with_day(rows: DataFrame, ts_column: str) -> DataFrame:
    """``rows`` with the UTC day of ``ts_column``, a timestamp or ISO text; NULL where it can't be read."""
    return rows.withColumn(DAY_COLUMN, utc_day(F.col(ts_column).try_cast("timestamp")))


def triage_by_day(spark: SparkSession, source: str | list[str], output_base: str, *, ts_column: str = "ingested_at", **options) -> TriageResult:
    """Triage JSON exports (options as for ``triage_exports``) into tables stored by day of ``ts_column``."""

    def write_days(rows: DataFrame, path: str, mode: str = "overwrite", table_format: str = "parquet") -> str:
        return write_table(_with_day(rows, ts_column), path, mode, table_format, partition_by=DAY_COLUMN)

    return triage_exports(spark, source, output_base, writer=write_days, **options)


def backfill_day(
    spark: SparkSession,
    source: str | list[str],
    output_base: str,
    day: dt.date,
    *,
    ts_column: str = "ingested_at",
    table_format: str = "parquet",
    **options,
) -> None:
    """Replace the rows of ``day`` in the four tables by those that a triage of ``source`` gives for it.

    Rows of ``source`` that arrived on other days are ignored. A tier that gets
    no rows loses those it had on that day. A stop between tables leaves the
    correction in some of them; running the backfill again completes it, and
    running it twice gives the same rows as once.
    """
    work = run_folder(spark, "backfill")
    triage_exports(spark, source, work, table_format=table_format, **options | {"on_empty": "overwrite"})
    for name in ALLOWED_TABLES:
        path = join_path(output_base, name)
        rows = _with_day(scan_table(spark, join_path(work, name), table_format), ts_column).filter(F.col(DAY_COLUMN) == F.lit(day))
        replace_days(spark, rows, path, [day], table_format=table_format)


def replace_days(
    spark: SparkSession, rows: DataFrame, path: str, days: list[dt.date | None], staging: str | None = None, table_format: str = "parquet"
) -> None:
    """Replace the given days of the table at ``path`` by ``rows``, which may leave some of them empty.

    Rows that are read from the table itself are first written to ``staging``, a new folder.
    """
    if staging is not None:
        write_table(rows, staging, "errorifexists", table_format)
        rows = spark.read.schema(rows.schema).format(table_format_name(spark, table_format)).load(staging)
    filled = {r[0] for r in rows.select(DAY_COLUMN).distinct().collect()}
    if filled:
        write_table(rows, path, "overwrite", table_format, options={"partitionOverwriteMode": "dynamic"}, partition_by=DAY_COLUMN)
    if stored_schema(spark, path, table_format) is None:
        return
    for day in set(days) - filled:
        # No rows means no folder to replace, so the day's own folder gets an empty file.
        folder = f"{DAY_COLUMN}={day.isoformat() if day else '__HIVE_DEFAULT_PARTITION__'}"
        empty = rows.limit(0).drop(DAY_COLUMN).write.format(table_format_name(spark, table_format))
        empty.mode("overwrite").save(join_path(path, folder))


def rows_by_day(spark: SparkSession, output_base: str, table_format: str = "parquet") -> DataFrame:
    """table_name, day, row_count for every table and day with rows; tables that don't exist have none."""
    counts = [spark.createDataFrame([], "table_name string, day date, row_count long")]
    for name in ALLOWED_TABLES:
        path = join_path(output_base, name)
        if stored_schema(spark, path, table_format) is not None:
            stored = scan_table(spark, path, table_format).groupBy(F.col(DAY_COLUMN).alias("day")).agg(F.count(F.lit(1)).alias("row_count"))
            counts.append(stored.select(F.lit(name).alias("table_name"), "day", "row_count"))
    return reduce(DataFrame.union, counts)
