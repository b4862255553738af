"""Erase the log rows that name given people from triage tables stored by day.

A row names a person when one of their numbers stands in its message as a whole
run of digits. Only the days that hold such rows are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions.rules import ALLOWED_TABLES
from logsieve.plans.backfill import DAY_COLUMN, replace_days
from logsieve.plans.workspace import run_folder
from logsieve.sources.readers import join_path, scan_table
from logsieve.sources.sinks import stored_schema, write_table


def naming_messages(rows: DataFrame, numbers: DataFrame, message_column: str = "message") -> DataFrame:
    """Digests of the distinct messages of ``rows`` in which a value of ``numbers`` (column ``number``) is a run of digits."""
    runs = F.explode(F.array_distinct(F.regexp_extract_all(F.col(message_column), F.lit("[0-9]+"), F.lit(0)))).alias("number")
    named = rows.select(F.sha2(message_column, 256).alias("digest"), runs)
    return named.join(numbers.select(F.col("number").cast("string")).distinct(), "number", "left_semi").select("digest").distinct()


def erase_people(spark: SparkSession, output_base: str, numbers: DataFrame, table_format: str = "parquet") -> DataFrame:
    """Remove the rows that name a person from the four tables; returns table_name, row_count (left) and erased_count.

    ``numbers`` has a column ``number`` of digits as text. All other rows stay as
    stored, NULL messages too. A stop leaves some tables or days unchanged;
    running it again completes the erasure, and after that finds nothing more.
    """
    work, report = run_folder(spark, "erasure"), []
    requested = join_path(work, "numbers")
    write_table(numbers.select("number"), requested)  # the requests may come from the very rows that go
    for name in ALLOWED_TABLES:
        path = join_path(output_base, name)
        if stored_schema(spark, path, table_format) is None:
            continue
        stored = scan_table(spark, path, table_format)
        found = join_path(work, f"{name}-messages")
        write_table(naming_messages(stored, scan_table(spark, requested)), found)
        digests = scan_table(spark, found)
        digest = F.sha2("message", 256)
        counts = stored.select(DAY_COLUMN, digest.alias("digest")).join(digests, "digest", "left_semi").groupBy(DAY_COLUMN).count().collect()
        if counts:
            days = [r[DAY_COLUMN] for r in counts]
            touched = F.lit(False)
            for day in days:
                touched |= F.col(DAY_COLUMN).eqNullSafe(F.lit(day))
            kept = stored.filter(touched).withColumn("digest", digest).join(digests, "digest", "left_anti").select(stored.columns)
            replace_days(spark, kept, path, days, join_path(work, name), table_format)
        left = scan_table(spark, path, table_format).count()
        report.append((name, left, sum(r["count"] for r in counts)))
    return spark.createDataFrame(report, "table_name string, row_count long, erased_count long")
