"""Nightly upkeep of stored triage tables: drop days past retention and merge small files.

Incremental appends leave at least one file per batch in every table. Upkeep
copies the rows that are still wanted into few large files, as a new published
version of all four tables (see :mod:`logsieve.plans.publish`). Readers change
over in one step, and a run that stops halfway changes nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions.columns import utc_day
from logsieve.functions.rules import ALL_LOGS_TABLE, ALLOWED_TABLES
from logsieve.plans.publish import VERSIONS, new_version, publish
from logsieve.sources.readers import join_path, scan_table
from logsieve.sources.sinks import path_exists, write_table

#: Stored bytes that are merged into one file.
FILE_BYTES = 128 << 20


def _stored_bytes(spark: SparkSession, path: str) -> int:
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()


def _within_retention(arrived: Column, latest: dt.date | None, days: int) -> Column:
    """Whether a time falls on one of the ``days`` UTC dates that end with ``latest``, as a range that scans can use."""
    if latest is None:
        return F.lit(True)
    midnight = dt.datetime.combine(latest, dt.time(), dt.timezone.utc)
    return (arrived >= F.lit(midnight - dt.timedelta(days=days - 1))) & (arrived < F.lit(midnight + dt.timedelta(days=1)))


def expire_and_compact(
    spark: SparkSession,
    sources: str | list[str],
    destination: str,
    days: int,
    *,
    ts_column: str = "ingested_at",
    table_format: str = "parquet",
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Publish the last ``days`` days of the four tables at ``destination``, in few files; returns one row per table.

    ``sources`` are folders with tables of the four names, such as the version
    published the night before and a folder of appends since then. The days end
    with the latest UTC date of ``ts_column`` in ``all_logs``, for all tables
    alike. Rows of other days, or without a readable time, are left out; if
    ``all_logs`` has no readable time at all, every row stays. Kept rows don't
    change. The sources stay as they are, for their owner to remove.

    Returned: ``table_name``, ``row_count``, ``oldest_ingested_at``,
    ``newest_ingested_at``, ``files_before`` and ``files_after``. A table that
    none of the sources has is left out.
    """
    if days < 1:
        raise ValueError("at least one day must be kept")
    folders = [sources] if isinstance(sources, str) else sources
    paths = {name: [p for f in folders if path_exists(spark, p := join_path(f, name))] for name in ALLOWED_TABLES}
    if not paths[ALL_LOGS_TABLE]:
        raise FileNotFoundError(f"no {ALL_LOGS_TABLE} in {', '.join(folders)}")
    arrived = F.col(ts_column).try_cast("timestamp")

    def stored(name: str) -> DataFrame:
        tables = [scan_table(spark, path, table_format) for path in paths[name]]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)

    latest = stored(ALL_LOGS_TABLE).agg(utc_day(F.max(arrived))).first()[0]
    kept = _within_retention(arrived, latest, days)
    version, report = new_version(spark, destination), []
    for name in ALLOWED_TABLES:
        if not paths[name]:
            continue
        rows = stored(name)
        files = len(rows.inputFiles())
        total, staying = rows.agg(F.count(F.lit(1)), F.count_if(kept)).first()
        size = sum(_stored_bytes(spark, path) for path in paths[name]) * staying / max(total, 1)
        # Neighbouring input files are read by one task and written as one file, without a shuffle.
        merged = rows.filter(kept).coalesce(max(1, min(files, int(size / file_bytes))))
        path = join_path(destination, f"{VERSIONS}/{version}/{name}")
        write_table(merged, path, "errorifexists", table_format)
        table = scan_table(spark, path, table_format)
        count, oldest, newest = F.count(F.lit(1)), F.min(arrived), F.max(arrived)
        report.append(table.agg(
            F.lit(name).alias("table_name"), count.alias("row_count"), oldest.alias("oldest_ingested_at"), newest.alias("newest_ingested_at"),
            F.lit(files).cast("long").alias("files_before"), F.lit(len(table.inputFiles())).cast("long").alias("files_after"),
        ))
    publish(spark, destination, version)
    return reduce(DataFrame.union, report)
