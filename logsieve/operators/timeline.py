"""Time-based reports: hourly trends and sketches, arrival spans, bursts, spikes, lateness and what came before a failure.

Gap-based grouping (bursts) is done without sorting a whole pod in one task:
rows are first reduced to fixed buckets no wider than the gap, which is a
partially aggregated group-by that a hot pod cannot skew, and only the
bucket summaries - at most one per bucket width of time per pod, however many
rows the pod has - are ordered in a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsieve.functions.columns import hour_start, parse_event_time
from logsieve.functions.rules import DEFAULT_RULES, TriageRules
from logsieve.operators.reports import grouped_tier_counts
from logsieve.operators.routing import route_critical

_MICROS = 1_000_000


def with_event_time(df: DataFrame, time_column: str = "time", out: str = "event_ts") -> DataFrame:
    """Add the parsed event time (NULL when the text does not parse)."""
    return df.withColumn(out, parse_event_time(F.col(time_column)))


def parse_event_time_report(df: DataFrame) -> DataFrame:
    """log_id, raw time and the parsed instant for every row."""
    return df.select("log_id", "time", parse_event_time(F.col("time")).alias("event_ts"))


def hourly_tier_counts(df: DataFrame, rules: TriageRules = DEFAULT_RULES, ts_column: str = "ingested_at") -> DataFrame:
    """Per UTC hour of arrival holding rows: row count and rows per tier."""
    return grouped_tier_counts(df, [hour_start(F.col(ts_column)).alias("hour_start")], rules)


def pod_first_last_seen(df: DataFrame, rules: TriageRules = DEFAULT_RULES, ts_column: str = "ingested_at") -> DataFrame:
    """Per pod: first and last arrival, rows and critical-tier rows."""
    g = grouped_tier_counts(
        df.filter(F.col("k8s_pod_name").isNotNull()),
        [F.col("k8s_pod_name")],
        rules,
        tiers=("critical",),
        extra=[F.min(ts_column).alias("first_ingested_at"), F.max(ts_column).alias("last_ingested_at")],
    )
    return g.select("k8s_pod_name", "first_ingested_at", "last_ingested_at", "log_count", "critical_count")


def gap_sessions(
    df: DataFrame,
    key: str,
    ts_column: str,
    gap_seconds: int,
    extra: list[Column] | None = None,
) -> DataFrame:
    """Maximal runs per key where each row follows the previous within ``gap_seconds``.

    Returns key, session_start, session_end, log_count (plus ``extra``
    aggregates, which must be re-aggregatable by sum). Rows in one bucket of
    width ``gap_seconds`` are always within the gap of each other, so each
    bucket is reduced to (first, last, count) by a hash aggregate; buckets are
    then chained when the next bucket's first row follows the previous
    bucket's last row within the gap. Exact, and the ordered window only sees
    bucket summaries.
    """
    gap = gap_seconds * _MICROS
    micros = F.unix_micros(F.col(ts_column))
    buckets = df.groupBy(F.col(key), F.call_function("div", micros, F.lit(gap)).alias("__bucket")).agg(
        F.min(micros).alias("__first"),
        F.max(micros).alias("__last"),
        F.count(F.lit(1)).alias("__n"),
        *(extra or []),
    )
    w = Window.partitionBy(key).orderBy("__bucket")
    prev_last = F.lag("__last").over(w)
    starts = buckets.withColumn(
        "__new", F.when(prev_last.isNull() | ((F.col("__first") - prev_last) > gap), 1).otherwise(0)
    ).withColumn("__session", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    extra_names = [c for c in buckets.columns if c not in (key, "__bucket", "__first", "__last", "__n")]
    return starts.groupBy(key, "__session").agg(
        F.timestamp_micros(F.min("__first")).alias("session_start"),
        F.timestamp_micros(F.max("__last")).alias("session_end"),
        F.sum("__n").cast("long").alias("log_count"),
        *(F.sum(c).alias(c) for c in extra_names),
    ).drop("__session")


def critical_bursts(
    df: DataFrame,
    rules: TriageRules = DEFAULT_RULES,
    gap_seconds: int = 300,
    min_rows: int = 5,
    ts_column: str = "ingested_at",
) -> DataFrame:
    """Per pod, runs of critical-tier rows arriving at most ``gap_seconds`` apart, of ``min_rows`` or more."""
    crit = route_critical(df.filter(F.col("k8s_pod_name").isNotNull()), rules)
    s = gap_sessions(crit, "k8s_pod_name", ts_column, gap_seconds)
    return s.filter(F.col("log_count") >= min_rows).select(
        "k8s_pod_name",
        F.col("session_start").alias("burst_start"),
        F.col("session_end").alias("burst_end"),
        "log_count",
    )


def error_rate_spikes(
    df: DataFrame,
    rules: TriageRules = DEFAULT_RULES,
    min_count: int = 10,
    factor: float = 3.0,
    baseline_hours: int = 24,
    ts_column: str = "ingested_at",
) -> DataFrame:
    """Service-hours whose critical-tier count is at least ``min_count`` and over ``factor`` x baseline.

    The baseline is the mean critical count over the preceding
    ``baseline_hours`` hours, hours without rows counting as zero. Only hours
    with a full baseline window after the earliest input hour are judged.
    """
    scoped = df.filter(F.col("service").isNotNull())
    hour_no = F.call_function("div", F.unix_micros(F.col(ts_column)), F.lit(3600 * _MICROS))
    first_hour = scoped.agg(F.min(hour_no).alias("h")).first()["h"]
    if first_hour is None:
        return df.sparkSession.createDataFrame(
            [], "service string, hour_start timestamp, critical_count bigint, baseline double"
        )
    hourly = route_critical(scoped, rules).groupBy("service", hour_no.alias("__hour")).agg(
        F.count(F.lit(1)).alias("critical_count")
    )
    w = Window.partitionBy("service").orderBy("__hour").rangeBetween(-baseline_hours, -1)
    base = hourly.withColumn(
        "baseline", F.coalesce(F.sum("critical_count").over(w), F.lit(0)).cast("double") / F.lit(float(baseline_hours))
    )
    judged = base.filter(F.col("__hour") >= F.lit(int(first_hour) + baseline_hours))
    return judged.filter(
        (F.col("critical_count") >= min_count) & (F.col("critical_count") > F.lit(factor) * F.col("baseline"))
    ).select(
        "service",
        F.timestamp_micros(F.col("__hour") * F.lit(3600 * _MICROS)).alias("hour_start"),
        F.col("critical_count").cast("long").alias("critical_count"),
        "baseline",
    )


def late_arrival_report(
    df: DataFrame, late_seconds: int = 3600, ts_column: str = "ingested_at", time_column: str = "time"
) -> DataFrame:
    """Per service with a parseable event time: parsed rows, rows later than ``late_seconds``, worst lateness."""
    event = parse_event_time(F.col(time_column))
    lateness = (F.unix_micros(F.col(ts_column)) - F.unix_micros(event)).cast("double") / F.lit(float(_MICROS))
    scored = df.select("service", event.alias("__event"), lateness.alias("__late"))
    return (
        scored.groupBy("service")
        .agg(
            F.count("__event").alias("parsed_count"),
            F.count_if(F.col("__late") > late_seconds).alias("late_count"),
            F.max("__late").alias("max_lateness_seconds"),
        )
        .filter(F.col("parsed_count") > 0)
    )


def last_good_log_before_failure(
    df: DataFrame, rules: TriageRules = DEFAULT_RULES, ts_column: str = "ingested_at", stretch_seconds: int = 60
) -> DataFrame:
    """For every critical-tier row, the last row outside that tier that its pod wrote strictly before it.

    Returned: log_id, k8s_pod_name, ``ts_column``, good_log_id, good_message,
    good_ingested_at; the last three are NULL where there is no earlier row.
    Of good rows at the same instant, the one with the smallest log_id, then
    message, counts (NULL first). Rows without a pod are left out; repeated
    critical rows stay repeated.

    A pod is looked at in stretches of ``stretch_seconds``. The last good row of
    each stretch is carried to the next ones in a window over one row per
    stretch, so no task sorts all rows of a busy pod.
    """
    stretch = F.call_function("div", F.unix_micros(F.col(ts_column)), F.lit(stretch_seconds * _MICROS)).alias("__stretch")
    is_critical = F.coalesce(rules.critical_tier(rules.keyword_flag()), F.lit(False)).alias("__critical")
    rows = df.filter(F.col("k8s_pod_name").isNotNull()).select(
        "k8s_pod_name", stretch, F.col(ts_column).alias("__at"), "log_id", "message", is_critical
    )
    place = ["k8s_pod_name", "__stretch"]

    good = rows.filter(~F.col("__critical") & F.col("__at").isNotNull()).groupBy(*place, "__at").agg(
        F.min(F.struct("log_id", "message")).alias("__row")
    ).select(*place, F.struct("__at", "__row").alias("__good"))
    failed = rows.filter("__critical").select(*place, "__at", "log_id")

    summary = good.groupBy(*place).agg(F.max("__good").alias("__good")).unionByName(
        failed.filter("__at IS NOT NULL").select(*place).distinct().withColumn("__good", F.lit(None))
    ).groupBy(*place).agg(F.max("__good").alias("__good"))
    before = Window.partitionBy("k8s_pod_name").orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*place, F.last("__good", ignorenulls=True).over(before).alias("__good")).filter("__good IS NOT NULL")

    # At one instant failures come first, so that only earlier good rows count.
    events = failed.withColumn("__good", F.lit(None)).unionByName(good.unionByName(carried).select(
        *place, F.col("__good.__at").alias("__at"), F.lit(None).cast("string").alias("log_id"), "__good"
    ))
    so_far = Window.partitionBy(*place).orderBy("__at", F.col("__good").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = events.select("*", F.last("__good", ignorenulls=True).over(so_far).alias("__last")).filter("__good IS NULL")
    return found.select(
        "log_id", "k8s_pod_name", F.col("__at").alias(ts_column), F.col("__last.__row.log_id").alias("good_log_id"),
        F.col("__last.__row.message").alias("good_message"), F.col("__last.__at").alias("good_ingested_at"),
    )


def hourly_sketches(
    df: DataFrame, columns: tuple[str, ...] = ("k8s_pod_name", "trace_id"), ts_column: str = "ingested_at", lg_k: int = 14
) -> DataFrame:
    """One row per UTC hour with a sketch of each column's distinct values, of at most 2**lg_k bytes and a little more.

    The sketches' standard error is about 0.8% for the default. NULL values are
    not counted, nor are rows without a time.
    """
    timed = df.filter(F.col(ts_column).isNotNull())
    return timed.groupBy(hour_start(F.col(ts_column)).alias("hour_start")).agg(*[F.hll_sketch_agg(c, F.lit(lg_k)).alias(c) for c in columns])


def distinct_in_ranges(sketches: DataFrame, names: dict[str, str], hours: int = 24) -> DataFrame:
    """Estimated distinct values in the ``hours`` before the end of every hour, from stored hourly sketches alone.

    ``names`` maps the sketched columns to those of the result. Returned:
    range_end, one row per hour from the first to the last, then the estimates.
    """
    one_hour = F.expr("INTERVAL 1 HOUR")
    span = sketches.agg(F.min("hour_start").alias("first"), F.max("hour_start").alias("last")).filter("first IS NOT NULL")
    ends = span.select(F.explode(F.sequence(F.col("first") + one_hour, F.col("last") + one_hour, one_hour)).alias("range_end"))
    later = F.transform(F.sequence(F.lit(1), F.lit(hours)), lambda h: F.timestamp_micros(F.unix_micros("hour_start") + h * F.lit(3600 * _MICROS)))
    merged = sketches.withColumn("range_end", F.explode(later)).groupBy("range_end").agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(c)).alias(out) for c, out in names.items()]
    )
    return ends.join(merged, "range_end", "left").select("range_end", *[F.coalesce(out, F.lit(0).cast("long")).alias(out) for out in names.values()])
