"""Tables that readers only ever see complete: each write is a version, published once it is finished.

A published folder holds its versions under ``versions`` and, under
``published``, an empty marker for every version that was finished. The newest
marker names the version that readers get. Creating that one empty file is the
only step that changes what they see, so a write that fails or stops at any point
leaves the previous version as it was, and all tables of a version change
together. A version's files never change, so queries that are still reading an
older one go on undisturbed.

Older versions stay until their owner removes them; :func:`superseded_versions`
lists them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logsieve.functions.rules import ALLOWED_TABLES
from logsieve.plans.triage import TriageResult, triage_exports
from logsieve.sources.readers import join_path, scan_files, scan_table
from logsieve.sources.sinks import overlaps, path_exists, write_table

VERSIONS, PUBLISHED = "versions", "published"


def _hadoop_path(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def published_versions(spark: SparkSession, folder: str) -> list[str]:
    """Names of the finished versions of ``folder``, the current one last."""
    if not path_exists(spark, join_path(folder, PUBLISHED)):
        return []
    path, files = _hadoop_path(spark, join_path(folder, PUBLISHED))
    return sorted(status.getPath().getName() for status in files.listStatus(path))


def superseded_versions(spark: SparkSession, folder: str) -> list[str]:
    """Paths of all finished versions but the current one, oldest first; nothing reads them any more once running queries end."""
    return [join_path(folder, f"{VERSIONS}/{name}") for name in published_versions(spark, folder)[:-1]]


def new_version(spark: SparkSession, folder: str) -> str:
    """Name of a version to be written; later ones sort after all that are published now."""
    last = published_versions(spark, folder)[-1:]
    number = int(last[0].split("-", 1)[0]) + 1 if last else 1
    return f"{number:09d}-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, folder: str, version: str) -> None:
    """Make a finished version the current one."""
    path, files = _hadoop_path(spark, join_path(folder, f"{PUBLISHED}/{version}"))
    files.create(path, False).close()


def published_path(spark: SparkSession, folder: str) -> str:
    """The path of the current version; a reader that opens several tables takes it once."""
    names = published_versions(spark, folder)
    if not names:
        raise FileNotFoundError(f"nothing is published in {folder}")
    return join_path(folder, f"{VERSIONS}/{names[-1]}")


def scan_published(spark: SparkSession, folder: str, table_format: str = "parquet") -> DataFrame:
    """The rows of a published table."""
    return scan_table(spark, published_path(spark, folder), table_format)


def reload_table(
    spark: SparkSession,
    source: str,
    destination: str,
    file_format: str = "parquet",
    *,
    table_format: str = "parquet",
    schema: StructType | str | None = None,
    options: dict | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Replace all rows of the published table at ``destination`` by those of ``source``; returns the table, read back.

    ``prepare`` may change the rows on their way. If the load fails at any
    step, readers keep the previous rows, and a repeated load starts afresh.
    """
    if overlaps(spark, source, destination):
        raise ValueError(f"destination {destination} overlaps source {source}")
    rows = scan_files(spark, source, file_format, schema, options=options)
    version = new_version(spark, destination)
    write_table(prepare(rows) if prepare else rows, join_path(destination, f"{VERSIONS}/{version}"), "errorifexists", table_format)
    publish(spark, destination, version)
    return scan_published(spark, destination, table_format)


def triage_and_publish(spark: SparkSession, source: str | list[str], folder: str, **options) -> TriageResult:
    """Triage JSON exports (options as for ``triage_exports``) and publish the four tables together.

    A tier without rows gets an empty table, so no earlier run's rows show.
    """
    version = new_version(spark, folder)
    result = triage_exports(spark, source, join_path(folder, f"{VERSIONS}/{version}"), **options | {"on_empty": "overwrite"})
    publish(spark, folder, version)
    return result


def read_together(spark: SparkSession, folder: str, table_format: str = "parquet") -> dict[str, DataFrame]:
    """The four tables of one and the same run."""
    path = published_path(spark, folder)
    return {name: scan_table(spark, join_path(path, name), table_format) for name in ALLOWED_TABLES}
