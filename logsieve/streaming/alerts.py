"""Streaming jobs that follow bursts and requests over many files: burst alerts, and requests with the errors after them.

Burst alerts keep the runs that are still going on in a small table, one version
for each micro-batch. A micro-batch reads the version before its own and writes
its alerts and its version to folders named after it, so a replay after a stop
replaces what it wrote before: no alert is lost or repeated. Requests and errors
are joined by Spark's own stream-stream join, which forgets both once the
watermark has passed them.
"""

from __future__ import annotations

from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logsieve.functions.rules import DEFAULT_RULES, TriageRules
from logsieve.operators.routing import route_critical
from logsieve.sources.readers import join_path
from logsieve.sources.sinks import path_exists, write_table
from logsieve.streaming.jobs import _run, read_export_stream

_RUNS = "k8s_pod_name string, first long, last long, n long, early array<long>, alerted boolean, clock long"
_MICROS = 1_000_000


def _stretches(critical: DataFrame, gap: int, least: int) -> DataFrame:
    """Per pod and stretch of ``gap``: first and last instant, rows, and the ``least`` earliest instants."""
    at = F.unix_micros("ingested_at")
    rows = critical.select("k8s_pod_name", at.alias("at"), F.call_function("div", at, F.lit(gap)).alias("stretch"))
    place = Window.partitionBy("k8s_pod_name", "stretch").orderBy("at")
    early = rows.withColumn("place", F.row_number().over(place)).filter(F.col("place") <= least).groupBy("k8s_pod_name", "stretch").agg(
        F.collect_list("at").alias("early")
    )
    sizes = rows.groupBy("k8s_pod_name", "stretch").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"))
    return sizes.join(early, ["k8s_pod_name", "stretch"]).select("k8s_pod_name", "first", "last", "n", "early", F.lit(False).alias("alerted"))


def continued_runs(batch: DataFrame, going_on: DataFrame, gap_seconds: int, least: int, rules: TriageRules = DEFAULT_RULES) -> DataFrame:
    """The runs in ``going_on`` and in the rows of ``batch``, joined where they are at most ``gap_seconds`` apart.

    Columns as in ``going_on``; ``clock`` is the latest instant of any row so far. One more row has nothing but the clock.
    """
    gap = gap_seconds * _MICROS
    critical = route_critical(batch.filter("k8s_pod_name IS NOT NULL AND ingested_at IS NOT NULL"), rules)
    clock = batch.select(F.unix_micros("ingested_at").alias("clock")).union(going_on.select("clock")).agg(F.max("clock").alias("clock"))
    pieces = _stretches(critical, gap, least).union(going_on.drop("clock").filter("k8s_pod_name IS NOT NULL"))
    in_order = Window.partitionBy("k8s_pod_name").orderBy("first", "last")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(before.isNull() | (F.col("first") - before > gap), 1).otherwise(0)
    runs = pieces.withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = runs.groupBy("k8s_pod_name", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"),
        F.slice(F.sort_array(F.flatten(F.collect_list("early"))), 1, least).alias("early"), F.max("alerted").alias("alerted"),
    ).drop("run")
    # The clock is sent to the runs, not the runs to the clock: they may be many.
    return joined.crossJoin(F.broadcast(clock)).unionByName(clock, allowMissingColumns=True)


def streaming_burst_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    schema: StructType | str,
    *,
    rules: TriageRules = DEFAULT_RULES,
    gap_seconds: int = 300,
    min_rows: int = 5,
    file_format: str = "json",
    max_files_per_trigger: int | None = 1,
    trigger: dict | None = None,
    wait: bool = True,
) -> DataFrame:
    """Alert when a pod's burst of critical-tier rows begins, and again when it has ended.

    A burst is a run of ``min_rows`` rows or more, at most ``gap_seconds``
    apart by ``ingested_at``. Its ``start`` alert comes with the file that holds
    row number ``min_rows``, its ``end`` alert once any row is ingested more than
    ``gap_seconds`` after the burst's last. Alerts lie in ``output/alerts``:
    k8s_pod_name, burst_start, alert, alert_at, log_count. Files are expected in
    the order of ``ingested_at``; a row that comes later than that joins a run
    only while the run is going on.
    """
    stream = read_export_stream(spark, source, schema, file_format=file_format, max_files_per_trigger=max_files_per_trigger)
    started: Future[str] = Future()
    alerts = join_path(output, "alerts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        runs_of = lambda number: join_path(output, f"runs/{started.result()}-{number:012d}")
        session = batch.sparkSession
        earlier = runs_of(batch_id - 1)
        going_on = session.read.schema(_RUNS).parquet(earlier) if path_exists(session, earlier) else session.createDataFrame([], _RUNS)
        runs = continued_runs(batch, going_on, gap_seconds, min_rows, rules).persist()
        try:
            ended = F.col("clock") - F.col("last") > gap_seconds * _MICROS
            burst = runs.filter(F.col("n") >= min_rows)

            def alert(rows: DataFrame, kind: str, at, count) -> DataFrame:
                return rows.select(
                    "k8s_pod_name", F.timestamp_micros("first").alias("burst_start"), F.lit(kind).alias("alert"),
                    F.timestamp_micros(at).alias("alert_at"), count.cast("long").alias("log_count"),
                )

            begun = alert(burst.filter("NOT alerted"), "start", F.col("early")[min_rows - 1], F.lit(min_rows))
            over = alert(burst.filter(ended), "end", F.col("last"), F.col("n"))
            write_table(begun.union(over), join_path(alerts, f"batch={started.result()}-{batch_id:012d}"), "overwrite")
            # The clock goes on even when no run does.
            kept = [F.when(~ended, F.col(c)).alias(c) for c in ("k8s_pod_name", "first", "last", "n", "early")]
            write_table(runs.select(*kept, (F.col("n") >= min_rows).alias("alerted"), "clock").distinct(), runs_of(batch_id), "overwrite")
        finally:
            runs.unpersist()

    query = _run(stream.writeStream.foreachBatch(handle), checkpoint, trigger, wait, started)
    return spark.read.parquet(alerts).drop("batch") if wait else query


def streaming_trace_completion(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    schema: StructType | str,
    *,
    rules: TriageRules = DEFAULT_RULES,
    within: str = "24 hours",
    watermark: str = "0 seconds",
    file_format: str = "json",
    max_files_per_trigger: int | None = 1,
    trigger: dict | None = None,
    wait: bool = True,
) -> DataFrame:
    """Pair each HTTP request with the errors of its trace that came after it, ``within`` a time.

    Requests are rows with a status code, errors rows of the critical tier. A
    request that had no error by then is reported once the time is over, with
    NULL for the error. Returned and stored in ``output``: trace_id,
    request_log_id, request_at, error_log_id, error_at. Rows that arrive later
    than ``watermark`` after newer ones are dropped.
    """

    def side(wanted, name: str) -> DataFrame:
        stream = read_export_stream(spark, source, schema, file_format=file_format, max_files_per_trigger=max_files_per_trigger)
        return wanted(stream.filter(F.col("trace_id").isNotNull())).select(
            F.col("trace_id").alias(f"{name}_trace"), F.col("log_id").alias(f"{name}_log_id"), F.col("ingested_at").alias(f"{name}_at")
        ).withWatermark(f"{name}_at", watermark)

    requests = side(lambda rows: rows.filter(F.col("http_status_code").isNotNull()), "request")
    errors = side(lambda rows: route_critical(rows, rules), "error")
    after = F.expr(f"request_trace = error_trace AND error_at > request_at AND error_at <= request_at + INTERVAL {within}")
    pairs = requests.join(errors, after, "left").select(
        F.col("request_trace").alias("trace_id"), "request_log_id", "request_at", "error_log_id", "error_at"
    )
    query = _run(pairs.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint, trigger, wait)
    return spark.read.parquet(output) if wait else query
