"""The triage job: raw JSON exports in, four tier tables and reports out.

Plan, per run:

1. scan the exports (one inference pass, or none when a schema is given);
2. flatten, stamp with one run instant and flag - all narrow, fused stages;
3. check names and preview columns, raising before anything is written;
4. write ``all_logs``: this is the one materialisation of the enriched rows,
   and it survives executor loss where an in-memory cache would not;
5. one conditional aggregate over the stored ``all_logs`` (two columns read)
   gives the total, the tier counts, their overlap and the unrouted rows;
6. write each non-empty tier from the stored table, its predicate pushed into
   the Parquet scan;
7. audit the four paths and preview the critical tier.

Every table therefore carries the same ``processed_at``. Parquet offers no
transaction across tables: a failure between writes leaves tables from two
runs, and rerunning the job restores them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logsieve.functions.rules import ALL_LOGS_TABLE, DEFAULT_RULES, TIER_NAMES, TIER_TABLES, TriageRules
from logsieve.operators.enrich import enrich, run_instant
from logsieve.operators.flatten import check_name_clashes, export_attribute_names, flatten_logs
from logsieve.operators.reports import audit_tables, preview_rows, routing_gap_report, segregation_from_counts
from logsieve.operators.routing import route_critical
from logsieve.sources.readers import inferred_json_schema, join_path, scan_json, scan_table
from logsieve.sources.sinks import write_table

Writer = Callable[..., str]

# Syslog severities (RFC 5424) as level spellings the tier lists know; 5
# (notice) stays unlisted, as textual 'Notice' levels are.
SYSLOG_LEVEL_NAMES: dict[int, str] = {
    0: "CRITICAL", 1: "CRITICAL", 2: "CRITICAL", 3: "ERROR", 4: "WARNING", 5: "NOTICE", 6: "INFO", 7: "DEBUG",
}


@dataclass
class TriageResult:
    """Everything one triage run reports; the tables themselves are on storage."""

    output_base: str
    processed_at: dt.datetime
    counts: dict[str, int]
    summary: DataFrame
    audit: DataFrame
    preview: DataFrame
    written: list[str]


def syslog_levels(df: DataFrame, level_column: str = "level", names: dict[int, str] = SYSLOG_LEVEL_NAMES) -> DataFrame:
    """Replace numeric syslog severities with level spellings; other values become NULL."""
    mapping = F.create_map(*[x for k, v in sorted(names.items()) for x in (F.lit(k), F.lit(v))])
    return df.withColumn(level_column, mapping[F.col(level_column).cast("long")])


def triage_frame(
    raw: DataFrame,
    output_base: str,
    *,
    rules: TriageRules = DEFAULT_RULES,
    instant: dt.datetime | None = None,
    table_format: str = "parquet",
    on_empty: str = "skip",
    preview_n: int = 5,
    preview_order_by: str | None = None,
    check_preview: bool = True,
    writer: Writer = write_table,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> TriageResult:
    """Triage an already-scanned export frame into tables under ``output_base``.

    ``on_empty='skip'`` leaves an empty tier's table as the previous run left
    it; ``'overwrite'`` replaces it with an empty table. ``prepare`` runs on the
    flat rows before stamping (for example :func:`syslog_levels`).
    """
    if on_empty not in ("skip", "overwrite"):
        raise ValueError("on_empty must be 'skip' or 'overwrite'")
    spark = raw.sparkSession
    flat = flatten_logs(raw)
    if prepare is not None:
        flat = prepare(flat)
    if check_preview:
        missing = [c for c in rules.preview_columns if c not in flat.columns]
        if missing:
            raise ValueError(f"preview columns missing from the data: {', '.join(missing)}")
    t = run_instant(instant)
    enriched = enrich(flat, t, rules)

    written = []
    all_path = join_path(output_base, ALL_LOGS_TABLE)
    writer(enriched, all_path, "overwrite", table_format)
    written.append(ALL_LOGS_TABLE)
    stored = scan_table(spark, all_path, table_format)

    gap = routing_gap_report(stored, rules).first().asDict()
    counts = {k: int(v) for k, v in gap.items()}
    predicates = rules.tier_predicates()
    for tier, table in zip(TIER_NAMES, TIER_TABLES):
        if counts[f"{tier}_count"] > 0 or on_empty == "overwrite":
            writer(stored.filter(predicates[tier]), join_path(output_base, table), "overwrite", table_format)
            written.append(table)

    summary = segregation_from_counts(spark.createDataFrame([counts]))
    audit = audit_tables(spark, output_base, table_format=table_format)
    cols = [c for c in rules.preview_columns if c in stored.columns]
    if counts["critical_count"] > 0:
        preview = preview_rows(route_critical(stored, rules), cols, preview_n, preview_order_by)
    else:
        preview = preview_rows(stored.limit(0), cols, preview_n)
    return TriageResult(output_base, t, counts, summary, audit, preview, written)


def triage_exports(
    spark: SparkSession,
    source: str | list[str],
    output_base: str,
    *,
    schema: StructType | str | None = None,
    multi_line: bool = True,
    read_options: dict | None = None,
    **kwargs,
) -> TriageResult:
    """Read JSON exports (envelope or flat, chosen once for the input) and triage them.

    Without ``schema`` the inference pass runs case-sensitively, so attribute
    names that collide once dots become underscores (or differ only in case)
    are reported by name before anything is read or written; the inferred
    schema is then reused for the read.
    """
    if schema is None:
        schema = inferred_json_schema(spark, source, multi_line=multi_line, options=read_options)
        check_name_clashes(export_attribute_names(schema))
    raw = scan_json(spark, source, schema, multi_line=multi_line, options=read_options)
    return triage_frame(raw, output_base, **kwargs)


def triage_legacy_exports(spark: SparkSession, source: str | list[str], output_base: str, **kwargs) -> TriageResult:
    """Triage an older exporter's flat files whose level is a numeric syslog severity.

    Levels are compared as text, so a number matches no level list and rows are
    routed by their keywords alone. Pass ``prepare=syslog_levels`` to route by
    the severities' names instead.
    """
    return triage_exports(spark, source, output_base, **kwargs)
