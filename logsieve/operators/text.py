"""Message text reports: templates, stack traces, HTTP status classes and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.functions.columns import message_template, status_class, utc_day
from logsieve.functions.rules import DEFAULT_RULES, TriageRules
from logsieve.operators.routing import route_critical

CAUSED_BY_LINE = r"(?md)^Caused by: (.*)$"
CAUSED_BY_START = r"(?md)^Caused by: "


def message_template_counts(df: DataFrame) -> DataFrame:
    """Per template of non-NULL messages: rows and distinct non-NULL services."""
    t = df.filter(F.col("message").isNotNull()).select(message_template(F.col("message")).alias("template"), "service")
    return t.groupBy("template").agg(
        F.count(F.lit(1)).alias("log_count"), F.countDistinct("service").alias("service_count")
    )


def heavy_hitter_templates(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent templates with their counts.

    The counts are exact: a partially aggregated group-by over templates
    followed by a distributed top-k, which meets any error bound an estimate
    would and scales the same way.
    """
    t = df.filter(F.col("message").isNotNull()).select(message_template(F.col("message")).alias("template"))
    counts = t.groupBy("template").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.orderBy(F.col("approx_count").desc(), F.col("template").asc()).limit(k)


def stack_trace_heads(df: DataFrame) -> DataFrame:
    """For multi-line messages: first line, line count and the first 'Caused by: ' cause."""
    msg = F.col("message")
    multi = df.filter(msg.contains("\n"))
    line_feeds = F.length(msg) - F.length(F.regexp_replace(msg, "\n", ""))
    caused = F.when(msg.rlike(CAUSED_BY_START), F.regexp_extract(msg, CAUSED_BY_LINE, 1))
    return multi.select(
        "log_id",
        F.substring_index(msg, "\n", 1).alias("first_line"),
        (line_feeds + 1).cast("int").alias("line_count"),
        caused.alias("caused_by"),
    )


def http_status_by_service(df: DataFrame) -> DataFrame:
    """Responses per service (NULL one group) and status class, for rows with a status."""
    coded = df.filter(F.col("http_status_code").isNotNull())
    return coded.groupBy("service", status_class(F.col("http_status_code")).alias("status_class")).agg(
        F.count(F.lit(1)).alias("log_count")
    )


def approx_distinct_pods_per_level(df: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct non-NULL pods per raw level (NULL one group), within a relative error bound.

    By default the count is exact: distinct (level, pod) pairs collapse in the
    partial aggregate before the shuffle, so only pairs move, and a sketch's
    register collisions cannot break a per-group bound on small groups. Pass
    ``rsd`` to use HyperLogLog++ instead where the pairs are too many to move.
    """
    if rsd is not None:
        return df.groupBy("level").agg(F.approx_count_distinct("k8s_pod_name", rsd).alias("approx_pods"))
    pairs = df.groupBy("level", "k8s_pod_name").agg(F.count(F.lit(1)).alias("__n"))
    return pairs.groupBy("level").agg(F.count("k8s_pod_name").alias("approx_pods"))


def tier_labels(rules: TriageRules = DEFAULT_RULES):
    """Array of the tier names a row belongs to (0, 1 or 2 of them)."""
    p = rules.tier_predicates(rules.keyword_flag())
    labels = [F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in p.items()]
    return F.filter(F.array(*labels), lambda x: x.isNotNull())


def approx_message_length_quantiles(
    df: DataFrame, rules: TriageRules = DEFAULT_RULES, accuracy: int = 10000
) -> DataFrame:
    """p50, p90, p99 of message length (code points) per tier, always three rows.

    Each row is expanded once per tier it belongs to, so the three overlapping
    tiers are summarised in one aggregate; percentile_approx keeps a bounded
    sketch per group and returns lengths that occur in the data.
    """
    tagged = df.filter(F.col("message").isNotNull()).select(
        F.explode(tier_labels(rules)).alias("tier"), F.length("message").alias("len")
    )
    q = tagged.groupBy("tier").agg(
        F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    tiers = df.sparkSession.createDataFrame([("critical",), ("warning",), ("sample",)], "tier string")
    joined = tiers.join(F.broadcast(q), "tier", "left")
    return joined.select(
        "tier",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def new_failure_types(df: DataFrame, rules: TriageRules = DEFAULT_RULES, ts_column: str = "ingested_at") -> DataFrame:
    """Failure messages of a kind that was never logged on an earlier UTC day.

    A kind is the template of a critical-tier message's first line, so traces
    that differ further down are alike. Returned: failure_type, day (its first),
    log_count and service_count on that day, first_log_id (the earliest row's).
    The first day of all is left out, since everything is new then.
    """
    failing = route_critical(df, rules).filter(F.col("message").isNotNull() & F.col(ts_column).isNotNull())
    kinds = failing.select(
        message_template(F.substring_index("message", "\n", 1)).alias("failure_type"), utc_day(F.col(ts_column)).alias("day"), "service",
        F.struct(F.col(ts_column), F.col("log_id")).alias("row"),
    )
    daily = kinds.groupBy("failure_type", "day").agg(
        F.count(F.lit(1)).alias("log_count"), F.countDistinct("service").alias("service_count"), F.min("row").alias("first")
    )
    first_days = daily.groupBy("failure_type").agg(F.min(F.struct("day", "log_count", "service_count", "first.log_id")).alias("new"))
    start = kinds.agg(F.min("day").alias("start"))  # one row
    return first_days.join(F.broadcast(start), F.col("new.day") > F.col("start")).select(
        "failure_type", "new.day", "new.log_count", "new.service_count", F.col("new.log_id").alias("first_log_id")
    )
