"""One log table for several exporters: their columns, levels and times brought to one form, then triaged together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.functions.columns import parse_event_time
from logsieve.operators.flatten import flatten_logs
from logsieve.plans.triage import SYSLOG_LEVEL_NAMES, TriageResult, triage_frame

#: Epoch numbers below this are seconds; as milliseconds they would lie before March 1973.
_FIRST_MILLIS = 100_000_000_000


def _common(rows: DataFrame, exporter: str, level: Column, event_ts: Column) -> DataFrame:
    """The columns that all exporters share; those that ``rows`` lacks are NULL."""
    text = lambda name: (F.col(name) if name in rows.columns else F.lit(None)).cast("string").alias(name)
    return rows.select(
        F.lit(exporter).alias("exporter"), text("log_id"), level.cast("string").alias("level"), text("message"),
        event_ts.alias("event_ts"), text("k8s_pod_name"), text("host"),
    )


def textual_rows(rows: DataFrame, exporter: str) -> DataFrame:
    """Flat or envelope rows, whose levels are words and whose times are text."""
    flat = flatten_logs(rows)
    return _common(flat, exporter, F.col("level"), parse_event_time(F.col("time")))


def syslog_rows(rows: DataFrame, exporter: str) -> DataFrame:
    """Rows with numeric syslog severities, which get their names, and epoch times in milliseconds or seconds.

    A number that is no severity becomes its decimal text.
    """
    level, time = F.col("level").cast("string"), F.col("time")
    named = reduce(lambda other, item: F.when(level == str(item[0]), item[1]).otherwise(other), SYSLOG_LEVEL_NAMES.items(), level)
    return _common(rows, exporter, named, F.timestamp_millis(F.when(time < _FIRST_MILLIS, time * 1000).otherwise(time)))


def triage_exporters(parts: list[DataFrame], output_base: str, **options) -> TriageResult:
    """Triage the rows of several exporters, brought to common columns, into one set of tables."""
    return triage_frame(reduce(DataFrame.unionByName, parts), output_base, **{"check_preview": False} | options)
