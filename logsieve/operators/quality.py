"""Data-quality operators: repeats, validity rules, quarantine, export page health and reconciliation of two tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.functions.columns import parse_event_time
from logsieve.functions.rules import DEFAULT_RULES, TriageRules

# Tie-break order among rows of one log_id that share the latest ingested_at.
DEDUPE_TIE_BREAK: tuple[str, ...] = (
    "level", "message", "time", "k8s_pod_name", "host", "trace_id", "http_status_code", "export_file",
)


def dedupe_log_records(
    df: DataFrame,
    key: str = "log_id",
    order_column: str = "ingested_at",
    tie_break: tuple[str, ...] = DEDUPE_TIE_BREAK,
) -> DataFrame:
    """One row per key: the latest ``order_column``, ties to the smallest tie-break tuple.

    A single aggregate per key: the minimum of a struct that starts with the
    negated arrival time, so the latest row wins, and continues with the
    tie-break columns (binary order, NULL first). Spark sorts by key on both
    sides of the shuffle for such a minimum; reducing before the shuffle too is
    worth that, because an id that is repeated very often then never lands
    whole on one task.
    """
    rest = [c for c in df.columns if c != key]
    lead = [c for c in tie_break if c in rest]
    tail = [c for c in rest if c not in lead and c != order_column]
    ordered = F.struct(
        (-F.unix_micros(F.col(order_column))).alias("__order"),
        *[F.col(c) for c in lead],
        *[F.col(c) for c in tail],
        F.col(order_column),
    )
    best = df.groupBy(key).agg(F.min(ordered).alias("__best"))
    return best.select(*[F.col(key) if c == key else F.col(f"__best.{c}").alias(c) for c in df.columns])


def duplicate_log_report(df: DataFrame, key: str = "log_id", order_column: str = "ingested_at") -> DataFrame:
    """Ids on more than one row: occurrences, distinct rows, first and last arrival."""
    row = F.struct(*[F.col(c) for c in df.columns])
    return (
        df.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.countDistinct(row).alias("distinct_rows"),
            F.min(order_column).alias(f"first_{order_column}"),
            F.max(order_column).alias(f"last_{order_column}"),
        )
        .filter(F.col("occurrences") > 1)
    )


def validity_rules(rules: TriageRules = DEFAULT_RULES) -> dict[str, Column]:
    """Row-local rule name to a predicate that is true when a row breaks the rule."""
    level = F.col(rules.level_column).cast("string")
    message = F.col(rules.message_column)
    listed = rules.is_critical_level() | rules.is_warning_level() | rules.is_sample_level()
    return {
        "level_null": level.isNull() | (level == ""),
        "level_unlisted": level.isNotNull() & (level != "") & ~F.coalesce(listed, F.lit(False)),
        "message_null": message.isNull(),
        "message_empty": message == "",
        "time_unparseable": parse_event_time(F.col("time")).isNull(),
        "pod_null": F.col("k8s_pod_name").isNull(),
    }


def validate_log_records(df: DataFrame, rules: TriageRules = DEFAULT_RULES, key: str = "log_id") -> DataFrame:
    """Rows breaking each validity rule: rule, log_count; every rule listed, zero included.

    The row-local rules and the repeated-id rule (a row whose id occurs on
    another row) share one aggregation: rows first group by id, which
    partially aggregates map-side so a hot id is combined before the shuffle,
    and the per-id counts then fold into one row of totals.
    """
    checks = validity_rules(rules)
    per_id = df.groupBy(F.col(key).alias("__id")).agg(
        F.count(F.lit(1)).alias("__rows"),
        *(F.count_if(F.coalesce(p, F.lit(False))).alias(f"r{i}") for i, p in enumerate(checks.values())),
    )
    repeated = F.when(F.col("__id").isNotNull() & (F.col("__rows") > 1), F.col("__rows")).otherwise(F.lit(0))
    totals = per_id.agg(
        *(F.sum(f"r{i}").alias(f"r{i}") for i in range(len(checks))),
        F.sum(repeated).alias("repeated"),
    )
    names = [*checks, "repeated_id"]
    values = [*(F.col(f"r{i}") for i in range(len(checks))), F.col("repeated")]
    return totals.select(
        F.inline(
            F.array(
                *(
                    F.struct(F.lit(name).alias("rule"), F.coalesce(v, F.lit(0)).cast("long").alias("log_count"))
                    for name, v in zip(names, values)
                )
            )
        )
    )


def quarantine_reason(rules: TriageRules = DEFAULT_RULES) -> Column:
    """Why a row cannot be triaged meaningfully; NULL for a clean row. First match wins."""
    level = F.col(rules.level_column).cast("string")
    return (
        F.when(F.col(rules.message_column).isNull(), F.lit("message_null"))
        .when(level.isNull() | (level == ""), F.lit("level_null"))
        .when(parse_event_time(F.col("time")).isNull(), F.lit("time_unparseable"))
    )


def with_quarantine_reason(df: DataFrame, rules: TriageRules = DEFAULT_RULES) -> DataFrame:
    """The rows of ``df`` with their ``reason`` (NULL for clean rows) and whether they are ``quarantined``."""
    tagged = df.withColumn("reason", quarantine_reason(rules))
    return tagged.withColumn("quarantined", F.col("reason").isNotNull())


def export_page_stats(pages: DataFrame, results: str = "results") -> DataFrame:
    """Per export document: results state and element, NULL-element and NULL-log counts."""
    arr = F.col(results)
    state = F.when(arr.isNull(), F.lit("null")).when(F.size(arr) == 0, F.lit("empty")).otherwise(F.lit("ok"))
    ok = arr.isNotNull() & (F.size(arr) > 0)
    null_elements = F.size(F.filter(arr, lambda x: x.isNull()))
    null_logs = F.size(F.filter(arr, lambda x: x.isNotNull() & x.getField("log").isNull()))
    return pages.select(
        "export_id",
        "file_name",
        state.alias("results_state"),
        F.when(ok, F.size(arr)).otherwise(F.lit(0)).cast("int").alias("element_count"),
        F.when(ok, null_elements).otherwise(F.lit(0)).cast("int").alias("null_elements"),
        F.when(ok, null_logs).otherwise(F.lit(0)).cast("int").alias("null_logs"),
    )


def cross_page_duplicates(pages: DataFrame, results: str = "results", doc_key: str = "export_id") -> DataFrame:
    """log_ids found in more than one export element: occurrences and distinct documents."""
    elements = pages.select(F.col(doc_key), F.explode(F.col(results)).alias("e"))
    ids = elements.select(F.col(doc_key), F.col("e.log.log_id").alias("log_id")).filter(F.col("log_id").isNotNull())
    return (
        ids.groupBy("log_id")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct(doc_key).alias("documents"))
        .filter(F.col("occurrences") > 1)
    )


def reconcile(exported: DataFrame, stored: DataFrame, by: str = "export_file") -> DataFrame:
    """Per value of ``by``: how many rows of ``exported`` the table ``stored`` lacks, and how many it has too many.

    Rows are compared over all columns of ``exported``, text exactly and NULL
    equal to NULL; a row that occurs n times should be stored n times. Columns
    that only ``stored`` has are ignored. Returned: ``by``, exported_count,
    stored_count, missing_count, extra_count, so that
    exported - missing + extra = stored.

    Both sides are counted together in one aggregation over 128-bit digests of
    the rows, so no text is shuffled and a large file is reduced within each task.
    """
    columns = [F.col(f"`{c}`") for c in exported.columns]
    # A hash passes over NULL, so the digests also read which values are there.
    there = F.array(*[c.isNotNull() for c in columns])
    digests = [F.xxhash64(there, *columns).alias("__a"), F.xxhash64(F.lit("second"), *reversed(columns), there).alias("__b")]

    def side(rows: DataFrame, out: int, kept: int) -> DataFrame:
        return rows.select(F.col(f"`{by}`").alias(by), *digests, F.lit(out).alias("__out"), F.lit(kept).alias("__kept"))

    rows = side(exported, 1, 0).union(side(stored.select(*columns), 0, 1)).groupBy(by, "__a", "__b").agg(
        F.sum("__out").alias("__out"), F.sum("__kept").alias("__kept")
    )
    return rows.groupBy(by).agg(
        F.sum("__out").alias("exported_count"), F.sum("__kept").alias("stored_count"),
        F.sum(F.greatest(F.col("__out") - F.col("__kept"), F.lit(0))).alias("missing_count"),
        F.sum(F.greatest(F.col("__kept") - F.col("__out"), F.lit(0))).alias("extra_count"),
    )
