"""Enrichment: processing stamps and the alarm keyword flag."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.functions.rules import DEFAULT_RULES, PROCESSED_AT, PROCESSING_DATE, TriageRules


def run_instant(instant: dt.datetime | None = None) -> dt.datetime:
    """The run's processing instant as an aware UTC datetime, read from the clock once."""
    t = instant or dt.datetime.now(dt.timezone.utc)
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc)


def add_processing_metadata(df: DataFrame, instant: dt.datetime | None = None) -> DataFrame:
    """Add processed_at (the run instant) and processing_date (its UTC date).

    The instant is a literal, so every table and count derived from this frame
    carries the same stamp whatever the plan recomputes. Existing columns of
    the same names are replaced in place.
    """
    t = run_instant(instant)
    return df.withColumns(
        {
            PROCESSED_AT: F.lit(t).cast("timestamp"),
            PROCESSING_DATE: F.lit(t.date()).cast("date"),
        }
    )


def flag_critical_patterns(df: DataFrame, rules: TriageRules = DEFAULT_RULES) -> DataFrame:
    """Add the keyword flag: true when the message holds any alarm keyword.

    Substring match with no word boundaries, ASCII case ignored; an empty
    message gives false and a NULL message NULL. Replaces an existing column.
    """
    return df.withColumn(rules.flag_column, rules.keyword_flag())


def enrich(df: DataFrame, instant: dt.datetime | None = None, rules: TriageRules = DEFAULT_RULES) -> DataFrame:
    """Stamps then flag, in the output column order of the tier tables."""
    return flag_critical_patterns(add_processing_metadata(df, instant), rules)
