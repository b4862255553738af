"""Counts, distributions, previews and table metadata, returned as DataFrames.

Every count over a frame is one aggregate: the tier counts are conditional
counts in a single pass instead of one action per tier, and grouped reports
use partial (map-side) aggregation so a hot key never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from logsieve.functions.columns import rounded_percent, truncate_cell
from logsieve.functions.rules import ALARM_KEYWORDS, DEFAULT_RULES, TIER_NAMES, TriageRules, ascii_lower, ascii_upper
from logsieve.sources.readers import join_path, scan_table
from logsieve.sources.sinks import path_exists


def _flag(df: DataFrame, rules: TriageRules) -> Column:
    return rules.flag() if rules.flag_column in df.columns else rules.keyword_flag()


def tier_count_columns(df: DataFrame, rules: TriageRules = DEFAULT_RULES) -> dict[str, Column]:
    """Conditional counts for the three tiers, their overlap and the unrouted rows."""
    p = rules.tier_predicates(_flag(df, rules))
    crit = F.coalesce(p["critical"], F.lit(False))
    warn = F.coalesce(p["warning"], F.lit(False))
    samp = F.coalesce(p["sample"], F.lit(False))
    return {
        "critical_count": F.count_if(crit),
        "warning_count": F.count_if(warn),
        "sample_count": F.count_if(samp),
        "overlap_count": F.count_if(crit & warn),
        "unrouted_count": F.count_if(~(crit | warn | samp)),
    }


def count_logs(df: DataFrame) -> DataFrame:
    """total_logs: every row, duplicates and all-NULL rows included."""
    return df.agg(F.count(F.lit(1)).alias("total_logs"))


def tier_counts(df: DataFrame, rules: TriageRules = DEFAULT_RULES) -> DataFrame:
    """critical_count, warning_count, sample_count in one pass; overlapping rows count twice."""
    c = tier_count_columns(df, rules)
    return df.agg(*(c[k].alias(k) for k in ("critical_count", "warning_count", "sample_count")))


def routing_gap_report(df: DataFrame, rules: TriageRules = DEFAULT_RULES) -> DataFrame:
    """Totals that satisfy total = critical + warning + sample - overlap + unrouted."""
    c = tier_count_columns(df, rules)
    return df.agg(F.count(F.lit(1)).alias("total_logs"), *(v.alias(k) for k, v in c.items()))


def segregation_from_counts(counts: DataFrame) -> DataFrame:
    """Three rows (critical, warning, sample) from a one-row frame of counts."""
    stacked = counts.select(
        F.col("total_logs"),
        F.inline(
            F.array(
                *(
                    F.struct(F.lit(t).alias("tier"), F.col(f"{t}_count").alias("log_count"))
                    for t in TIER_NAMES
                )
            )
        ),
    )
    return stacked.select(
        "tier",
        F.col("log_count").cast("long").alias("log_count"),
        F.col("total_logs").cast("long").alias("total_logs"),
        rounded_percent(F.col("log_count"), F.col("total_logs")).alias("pct"),
    )


def segregation_summary(df: DataFrame, rules: TriageRules = DEFAULT_RULES) -> DataFrame:
    """tier, log_count, total_logs, pct (two decimals, half up; NULL on no rows)."""
    return segregation_from_counts(routing_gap_report(df, rules))


def level_distribution(df: DataFrame, level_column: str = "level") -> DataFrame:
    """Rows per raw level value; NULL and the empty string are groups of their own."""
    return df.groupBy(F.col(level_column).alias("level")).agg(F.count(F.lit(1)).alias("log_count"))


def level_distribution_sorted(df: DataFrame, level_column: str = "level", limit: int = 20) -> DataFrame:
    """The distribution ordered by level text descending (binary, NULL last), first ``limit`` groups."""
    dist = level_distribution(df, level_column)
    return dist.orderBy(F.col("level").desc_nulls_last()).limit(limit)


def preview_rows(
    df: DataFrame,
    columns: tuple[str, ...] | list[str] = DEFAULT_RULES.preview_columns,
    n: int = 5,
    order_by: str | None = None,
    width: int = 80,
) -> DataFrame:
    """The first ``n`` rows of ``columns``, long values cut to ``width`` characters.

    With ``order_by`` the rows are taken in that column's order, ties broken by
    ingested_at (when present) and then the shown columns, all ascending with
    NULL first; that is a distributed top-k. Without it the choice is free.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"preview columns missing from the data: {', '.join(missing)}")
    src = df
    if order_by is not None:
        keys = [order_by] + [c for c in ("ingested_at", *columns) if c in df.columns and c != order_by]
        keys = list(dict.fromkeys(keys))
        src = df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    return src.limit(n).select(*[truncate_cell(F.col(c), width).alias(c) for c in columns])


def describe_schema(df: DataFrame) -> DataFrame:
    """position (from 1), column_name, data_type (SQL name), nullable for each top-level column."""
    schema = StructType(
        [
            StructField("position", IntegerType(), False),
            StructField("column_name", StringType(), False),
            StructField("data_type", StringType(), False),
            StructField("nullable", BooleanType(), False),
        ]
    )
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, schema)


AUDIT_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("status", StringType(), False),
        StructField("row_count", LongType(), True),
    ]
)


def audit_tables(
    spark: SparkSession,
    output_base: str,
    tables: tuple[str, ...] = ("all_logs", "critical_logs", "warning_logs", "sample_logs"),
    table_format: str = "parquet",
) -> DataFrame:
    """Status and row count of each table under ``output_base``; never raises.

    'ok' with the stored row count when the table reads, 'not_created' when the
    path does not exist, 'unreadable' when it exists but cannot be read.
    """
    rows = []
    for name in tables:
        path = join_path(output_base, name)
        try:
            if not path_exists(spark, path):
                rows.append((name, "not_created", None))
                continue
            n = scan_table(spark, path, table_format).count()
            rows.append((name, "ok", int(n)))
        except Exception:  # any failure to read is reported, not raised
            rows.append((name, "unreadable", None))
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def grouped_tier_counts(
    df: DataFrame,
    keys: list[Column],
    rules: TriageRules = DEFAULT_RULES,
    tiers: tuple[str, ...] = ("critical", "warning", "sample"),
    extra: list[Column] | None = None,
) -> DataFrame:
    """log_count and per-tier counts for each group, in one partially aggregated pass."""
    c = tier_count_columns(df, rules)
    aggs = [F.count(F.lit(1)).alias("log_count")] + [c[f"{t}_count"].alias(f"{t}_count") for t in tiers]
    return df.groupBy(*keys).agg(*aggs, *(extra or []))


def critical_by_pod(df: DataFrame, rules: TriageRules = DEFAULT_RULES) -> DataFrame:
    """Per pod (NULL one group): rows, critical-tier rows and their share."""
    g = grouped_tier_counts(df, [F.col("k8s_pod_name")], rules, tiers=("critical",))
    return g.select(
        "k8s_pod_name", "log_count", "critical_count",
        rounded_percent(F.col("critical_count"), F.col("log_count")).alias("critical_pct"),
    )


def critical_share_by_service(df: DataFrame, rules: TriageRules = DEFAULT_RULES) -> DataFrame:
    """Per service (NULL one group): rows, rows per tier and the critical share."""
    g = grouped_tier_counts(df, [F.col("service")], rules)
    return g.select(
        "service", "log_count", "critical_count", "warning_count", "sample_count",
        rounded_percent(F.col("critical_count"), F.col("log_count")).alias("critical_pct"),
    )


def keyword_hit_counts(df: DataFrame, keywords: tuple[str, ...] = ALARM_KEYWORDS, message_column: str = "message") -> DataFrame:
    """Rows whose message holds each keyword (ASCII case ignored); every keyword listed."""
    lowered = ascii_lower(F.col(message_column).cast("string"))
    counts = df.agg(*(F.count_if(lowered.contains(k)).alias(f"k{i}") for i, k in enumerate(keywords)))
    return counts.select(
        F.inline(
            F.array(
                *(
                    F.struct(F.lit(k).alias("keyword"), F.col(f"k{i}").cast("long").alias("log_count"))
                    for i, k in enumerate(keywords)
                )
            )
        )
    )


def unknown_level_spellings(df: DataFrame, rules: TriageRules = DEFAULT_RULES) -> DataFrame:
    """Level values in no list, with the list each would match once trimmed and ASCII upper-cased.

    Matching stays exact, so a value that differs from a listed spelling by
    case, white space or a look-alike character is counted here; near_list
    tells which list a fix of trimming and upper-casing would route it to.
    """
    level = F.col(rules.level_column).cast("string")
    listed = rules.is_critical_level() | rules.is_warning_level() | rules.is_sample_level()
    unknown = df.filter(F.coalesce(listed, F.lit(False)) == F.lit(False))
    dist = unknown.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("log_count"))
    normalized = ascii_upper(F.regexp_replace(F.col("level"), r"^\s+|\s+$", ""))

    def upper_set(levels: tuple[str, ...]) -> list[str]:
        return sorted({v.upper() for v in levels})

    near = (
        F.when(normalized.isin(*upper_set(rules.critical_levels)), F.lit("critical"))
        .when(normalized.isin(*upper_set(rules.warning_levels)), F.lit("warning"))
        .when(normalized.isin(*upper_set(rules.sample_levels)), F.lit("sample"))
    )
    return dist.select("level", "log_count", near.alias("near_list"))


def long_message_report(df: DataFrame, width: int = 80) -> DataFrame:
    """Per service with a non-NULL message: messages over ``width`` characters and the longest length."""
    length = F.length(F.col("message"))
    return (
        df.filter(F.col("message").isNotNull())
        .groupBy("service")
        .agg(F.count_if(length > width).alias("long_count"), F.max(length).cast("int").alias("max_length"))
    )


def top_noisy_pods(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pods with the most rows, ranked (ties broken by pod name)."""
    counts = df.filter(F.col("k8s_pod_name").isNotNull()).groupBy("k8s_pod_name").agg(
        F.count(F.lit(1)).alias("log_count")
    )
    top = counts.orderBy(F.col("log_count").desc(), F.col("k8s_pod_name").asc()).limit(n)
    # The window below sees at most n rows: the limit has already been applied.
    w = Window.orderBy(F.col("log_count").desc(), F.col("k8s_pod_name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "k8s_pod_name", "log_count")


def stamp_report(
    spark: SparkSession,
    output_base: str,
    tables: tuple[str, ...] = ("all_logs", "critical_logs", "warning_logs", "sample_logs"),
    table_format: str = "parquet",
) -> DataFrame:
    """Per existing table: distinct processed_at values and, when there is one, that value.

    One aggregate per table over a single column; a run that computed its
    enriched rows once gives one stamp everywhere.
    """
    frames = []
    for name in tables:
        path = join_path(output_base, name)
        if not path_exists(spark, path):
            continue
        df = scan_table(spark, path, table_format)
        frames.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.countDistinct("processed_at").alias("distinct_stamps"),
                F.min("processed_at").alias("processed_at"),
            )
        )
    if not frames:
        return spark.createDataFrame([], "table_name string, distinct_stamps bigint, processed_at timestamp")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def schema_drift_report(left: StructType, right: StructType, merged: StructType) -> list[tuple]:
    """(column_name, left_type, right_type, merged_type, conflict) for every top-level name of either."""
    lt = {f.name: f.dataType.simpleString() for f in left.fields}
    rt = {f.name: f.dataType.simpleString() for f in right.fields}
    mt = {f.name: f.dataType.simpleString() for f in merged.fields}
    names = list(dict.fromkeys([*lt, *rt]))
    return [
        (n, lt.get(n), rt.get(n), mt.get(n), n in lt and n in rt and lt[n] != rt[n])
        for n in names
    ]
