"""Trace fan-out, failure origins and incident grouping over critical-tier rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsieve.functions.columns import parse_event_time
from logsieve.functions.rules import DEFAULT_RULES, TriageRules, ascii_lower
from logsieve.operators.quality import dedupe_log_records
from logsieve.operators.routing import route_critical
from logsieve.operators.reports import tier_count_columns
from logsieve.operators.components import connected_components

_MICROS = 1_000_000


def trace_error_fanout(df: DataFrame, rules: TriageRules = DEFAULT_RULES) -> DataFrame:
    """Per trace with a critical-tier row: all its rows, its critical rows and the distinct services touched."""
    traced = df.filter(F.col("trace_id").isNotNull())
    crit = tier_count_columns(traced, rules)["critical_count"]
    return (
        traced.groupBy("trace_id")
        .agg(
            F.count(F.lit(1)).alias("log_count"),
            crit.alias("critical_count"),
            F.countDistinct("service").alias("service_count"),
        )
        .filter(F.col("critical_count") > 0)
    )


def failure_propagation(df: DataFrame, rules: TriageRules = DEFAULT_RULES, time_column: str = "time") -> DataFrame:
    """How often failures that began in one service reached another.

    A trace's failure begins in the service of its earliest critical-tier row by
    event time, the smallest name where several tie. Every other service with
    such a row in the trace was reached. Returned: origin_service,
    affected_service, trace_count, one row per pair that occurs. Rows without a
    trace, a service or a readable event time say nothing. Rows are first
    reduced to one per trace and service, so a busy trace is never gathered.
    """
    failing = route_critical(df, rules).filter(F.col("trace_id").isNotNull() & F.col("service").isNotNull())
    began = failing.select("trace_id", "service", parse_event_time(F.col(time_column)).alias("__at")).filter("__at IS NOT NULL")
    reached = began.groupBy("trace_id", "service").agg(F.min("__at").alias("__at"))
    origins = began.groupBy("trace_id").agg(F.min(F.struct("__at", "service")).alias("__first"))
    pairs = reached.join(origins, "trace_id").filter(F.col("service") != F.col("__first.service"))
    return pairs.groupBy(F.col("__first.service").alias("origin_service"), F.col("service").alias("affected_service")).agg(
        F.count(F.lit(1)).alias("trace_count")
    )


def routing_rule_quality(df: DataFrame, labels: DataFrame, rules: TriageRules = DEFAULT_RULES) -> DataFrame:
    """How well each keyword, level list and tier finds the records that on-call staff judged to be incidents.

    Every record counts once, in its latest version and with its latest
    judgment (of several at one instant, an incident wins); records without a
    judgment don't count. Returned: one row per rule: rule, matched_count,
    incident_count, precision, recall; the last two are NULL when nothing
    matches or there is no incident.
    """
    judged = labels.groupBy("log_id").agg(F.max(F.struct("labeled_at", "is_incident")).alias("last"))
    rows = dedupe_log_records(df).join(judged.select("log_id", (F.col("last.is_incident") == 1).alias("__incident")), "log_id")
    lowered = ascii_lower(F.col(rules.message_column).cast("string"))
    tiers = rules.tier_predicates(rules.keyword_flag())
    matches = {keyword: lowered.contains(keyword) for keyword in rules.keywords} | {"critical_level": rules.is_critical_level()}
    matches |= {f"{name}_tier": tier for name, tier in tiers.items()}
    matches["no_tier"] = ~reduce(lambda a, b: a | b, [F.coalesce(tier, F.lit(False)) for tier in tiers.values()])
    counts = rows.agg(
        F.count_if("__incident").alias("all"),
        *[F.count_if(match).alias(f"m{k}") for k, match in enumerate(matches.values())],
        *[F.count_if(match & F.col("__incident")).alias(f"i{k}") for k, match in enumerate(matches.values())],
    )
    ratio = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))
    return counts.select(F.inline(F.array(*[
        F.struct(
            F.lit(rule).alias("rule"), F.col(f"m{k}").alias("matched_count"), F.col(f"i{k}").alias("incident_count"),
            ratio(f"i{k}", f"m{k}").alias("precision"), ratio(f"i{k}", "all").alias("recall"),
        ) for k, rule in enumerate(matches)
    ])))


def trace_incident_groups(
    df: DataFrame,
    rules: TriageRules = DEFAULT_RULES,
    pod_gap_seconds: int = 60,
    ts_column: str = "ingested_at",
) -> DataFrame:
    """Incidents: critical-tier rows linked by a shared trace id or the same pod within a minute, transitively.

    Nodes are the distinct critical-tier rows with a log_id. Same-pod linking
    within the gap is transitive along time, so a pod's rows first collapse
    to gap sessions (fixed buckets of the gap width, chained in a window over
    bucket summaries, so a busy pod never becomes one sorted group). Traces
    then link sessions, and the connected components are the incidents. Returned: one row per incident of two or
    more rows: group_id (its smallest log_id), node_count, pod_count,
    first_ingested_at, last_ingested_at.
    """
    gap = pod_gap_seconds * _MICROS
    crit = (
        route_critical(df.distinct(), rules)
        .filter(F.col("log_id").isNotNull())
        .select("log_id", "k8s_pod_name", "trace_id", F.col(ts_column).alias("__ts"))
    )
    crit = crit.withColumn("__row", F.monotonically_increasing_id()).checkpoint()
    micros = F.unix_micros(F.col("__ts"))
    pod_linkable = F.col("k8s_pod_name").isNotNull() & F.col("__ts").isNotNull()
    with_bucket = crit.withColumn("__bucket", F.when(pod_linkable, F.call_function("div", micros, F.lit(gap))))

    buckets = with_bucket.filter(pod_linkable).groupBy("k8s_pod_name", "__bucket").agg(
        F.min(micros).alias("__first"), F.max(micros).alias("__last")
    )
    w = Window.partitionBy("k8s_pod_name").orderBy("__bucket")
    prev_last = F.lag("__last").over(w)
    new_session = F.when(prev_last.isNull() | ((F.col("__first") - prev_last) > gap), F.col("__bucket"))
    sessions = buckets.withColumn(
        "__session_bucket", F.last(new_session, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).select("k8s_pod_name", "__bucket", "__session_bucket")

    rows = with_bucket.join(sessions, ["k8s_pod_name", "__bucket"], "left")
    pod_node = F.when(
        pod_linkable,
        F.concat(F.lit("P:"), F.col("k8s_pod_name"), F.lit("@"), F.col("__session_bucket").cast("string")),
    )
    trace_node = F.when(F.col("trace_id").isNotNull(), F.concat(F.lit("T:"), F.col("trace_id")))
    rows = rows.withColumn("__pod_node", pod_node).withColumn("__trace_node", trace_node).checkpoint()

    # A trace belongs to the first of its sessions and links the others to it. Most
    # traces touch one session and link nothing, so the graph is small.
    touched = rows.filter(F.col("__pod_node").isNotNull() & F.col("__trace_node").isNotNull()).select(
        "__pod_node", "__trace_node"
    ).distinct()
    homes = touched.groupBy("__trace_node").agg(F.min("__pod_node").alias("__home")).checkpoint()
    links = touched.join(homes, "__trace_node").select(F.col("__pod_node").alias("src"), F.col("__home").alias("dst"))
    labels = connected_components(links).withColumnRenamed("node", "__node")

    in_session = rows.filter(F.col("__pod_node").isNotNull()).withColumn("__node", F.col("__pod_node"))
    alone = F.concat(F.lit("R:"), F.col("__row").cast("string"))
    without = rows.filter(F.col("__pod_node").isNull()).withColumn("__trace_node", F.coalesce("__trace_node", alone))
    without = without.join(homes, "__trace_node", "left").withColumn("__node", F.coalesce("__home", "__trace_node"))
    # One label row per session, so a busy one is large on the left side only, which Spark can split.
    tagged = in_session.unionByName(without.drop("__home")).join(labels, "__node", "left")
    tagged = tagged.withColumn("__group", F.coalesce(F.col("label"), F.col("__node")))
    return (
        tagged.groupBy("__group")
        .agg(
            F.min("log_id").alias("group_id"),
            F.count(F.lit(1)).alias("node_count"),
            F.countDistinct("k8s_pod_name").alias("pod_count"),
            F.min("__ts").alias("first_ingested_at"),
            F.max("__ts").alias("last_ingested_at"),
        )
        .filter(F.col("node_count") >= 2)
        .drop("__group")
    )
