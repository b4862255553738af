"""The conversion job: CSV, JSON, Parquet or Avro files into a table.

The destination is overwritten, rows and schema. A Parquet overwrite removes the
old files before the new ones are committed, so the source is first loaded in
full into a folder beside the destination: a load that fails leaves the old
table as it was. A destination that overlaps the source is refused.
A failed attempt commits nothing (Spark's output committer discards the
attempt's files), so retrying with the same arguments ends with exactly one
copy of the source.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logsieve.plans.workspace import delete_path
from logsieve.sources.readers import scan_files, scan_table
from logsieve.sources.sinks import overlaps, write_table

log = logging.getLogger(__name__)


def convert_to_table(
    spark: SparkSession,
    source: str,
    destination: str,
    file_format: str = "parquet",
    *,
    table_format: str = "parquet",
    schema: StructType | str | None = None,
    options: dict | None = None,
    max_attempts: int = 1,
    retry_wait_seconds: float = 0.0,
    prepare: Callable[[DataFrame, int], DataFrame] | None = None,
) -> DataFrame:
    """Load ``source`` files of ``file_format`` into the table at ``destination``.

    While the loaded rows replace the old ones, the table can't be read; if
    that fails, the error names the folder that holds all loaded rows. Use
    ``publish.reload_table`` where readers need the old rows until the new ones are complete.

    Retries up to ``max_attempts`` times with the same arguments. ``prepare``
    may adjust the frame per attempt number (from 1) before it is written.
    Returns the written table, read back.
    """
    if overlaps(spark, source, destination):
        raise ValueError(f"destination {destination} overlaps source {source}")
    last: Exception | None = None
    folders: list[str] = []
    for attempt in range(1, max_attempts + 1):
        try:
            df = scan_files(spark, source, file_format, schema, options=options)
            if prepare is not None:
                df = prepare(df, attempt)
            loaded = f"{destination.rstrip('/')}.loading-{uuid.uuid4().hex[:12]}"
            folders.append(loaded)
            try:
                write_table(df, loaded, "overwrite", table_format)
            except Exception:
                delete_path(spark, folders.pop())
                raise
            try:
                write_table(scan_table(spark, loaded, table_format), destination, "overwrite", table_format)
            except Exception as exc:
                raise RuntimeError(f"replacing {destination} failed; all loaded rows are in {loaded}") from exc
            for folder in folders:
                delete_path(spark, folder)
            return scan_table(spark, destination, table_format)
        except Exception as exc:  # retried below; the last failure is re-raised
            last = exc
            log.warning("conversion attempt %d of %d failed: %s", attempt, max_attempts, exc)
            if retry_wait_seconds:
                time.sleep(retry_wait_seconds)
    assert last is not None
    raise last
