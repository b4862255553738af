"""Structured Streaming jobs over a folder of arriving flat export files.

Every job reads the folder as a file stream with a given schema (streams never
infer), keeps its progress in a checkpoint folder and can be stopped and
started again without losing or repeating rows:

* ``streaming_triage``: each micro-batch is stamped, flagged and appended to
  the four tier tables through ``foreachBatch``, in folders of its own, so a
  replayed batch replaces itself.
* ``streaming_tier_counts``: running totals in the state store.
* ``streaming_dedupe_log_id``: the earliest-ingested row of each log_id, kept in
  the state store across restarts.
* ``streaming_windowed_critical_counts`` and ``streaming_pod_error_sessions``:
  event-time windows and sessions with a watermark, late rows dropped.

The transformations are the same column expressions as the batch jobs.
"""

from __future__ import annotations

from concurrent.futures import Future

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logsieve.functions.columns import parse_event_time
from logsieve.functions.rules import DEFAULT_RULES, TriageRules
from logsieve.operators.flatten import normalize_column_names
from logsieve.operators.reports import tier_count_columns
from logsieve.operators.routing import route_critical
from logsieve.plans.incremental import append_batch
from logsieve.sources.readers import join_path, scan_table
from logsieve.sources.sinks import write_table


def read_export_stream(
    spark: SparkSession,
    source: str,
    schema: StructType | str,
    *,
    file_format: str = "json",
    max_files_per_trigger: int | None = 1,
    options: dict | None = None,
) -> DataFrame:
    """A file stream over ``source``; JSON files are read as whole documents."""
    reader = spark.readStream.schema(schema).format(file_format)
    opts = {"multiLine": "true"} if file_format == "json" else {}
    if max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    opts.update({k: str(v) for k, v in (options or {}).items()})
    return reader.options(**opts).load(source)


def _run(writer, checkpoint: str, trigger: dict | None = None, wait: bool = True, started: Future[str] | None = None):
    """Start the query; by default process what has arrived and stop.

    ``trigger`` takes DataStreamWriter.trigger keywords (for example
    ``{"processingTime": "1 minute"}`` to keep running); with ``wait=False``
    the running StreamingQuery is returned instead of waiting for it.
    ``started`` gets the stream's id as soon as there is one.
    """
    q = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    query = q.start()
    if started is not None:
        started.set_result(query.id)
    if not wait:
        return query
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def triage_micro_batch(
    batch: DataFrame,
    batch_id: int,
    output_base: str,
    stream_id: str = "stream",
    *,
    rules: TriageRules = DEFAULT_RULES,
    table_format: str = "parquet",
) -> None:
    """Write one micro-batch to its own folder in the four tables; a replay writes the same folders again."""
    append_batch(
        normalize_column_names(batch), output_base, f"{stream_id}-{batch_id:012d}", rules=rules, table_format=table_format
    )


def streaming_triage(
    spark: SparkSession,
    source: str,
    output_base: str,
    checkpoint: str,
    schema: StructType | str,
    *,
    rules: TriageRules = DEFAULT_RULES,
    file_format: str = "json",
    max_files_per_trigger: int | None = 1,
    table_format: str = "parquet",
    trigger: dict | None = None,
    wait: bool = True,
) -> object:
    """Triage every file that has arrived in ``source``, then stop (restartable); see ``_run`` for triggers.

    Batches are named by the stream's own id, which its checkpoint keeps, so
    several streams, or a new checkpoint, can add to the same tables.
    """
    stream = read_export_stream(spark, source, schema, file_format=file_format,
                                max_files_per_trigger=max_files_per_trigger)

    started: Future[str] = Future()

    def handle(batch: DataFrame, batch_id: int) -> None:
        triage_micro_batch(batch, batch_id, output_base, started.result(), rules=rules, table_format=table_format)

    return _run(stream.writeStream.foreachBatch(handle), checkpoint, trigger, wait, started)


def streaming_tier_counts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    schema: StructType | str,
    *,
    rules: TriageRules = DEFAULT_RULES,
    file_format: str = "json",
    max_files_per_trigger: int | None = 1,
    trigger: dict | None = None,
    wait: bool = True,
) -> DataFrame:
    """Running total and tier counts kept in the state store; the latest totals are written to ``output``."""
    stream = read_export_stream(spark, source, schema, file_format=file_format,
                                max_files_per_trigger=max_files_per_trigger)
    c = tier_count_columns(stream, rules)
    counts = stream.agg(
        F.count(F.lit(1)).alias("total_logs"),
        *[c[k].alias(k) for k in ("critical_count", "warning_count", "sample_count")],
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_table(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), output, "overwrite")

    query = _run(counts.writeStream.outputMode("complete").foreachBatch(handle), checkpoint, trigger, wait)
    return scan_table(spark, output).drop("batch_id") if wait else query


def streaming_dedupe_log_id(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    schema: StructType | str,
    *,
    file_format: str = "json",
    max_files_per_trigger: int | None = 1,
    trigger: dict | None = None,
    wait: bool = True,
) -> DataFrame:
    """Pass on each log_id when it is new, and again when a copy arrives that was ingested earlier.

    The state store keeps each id's earliest-ingested row, so ids stay seen
    across restarts. After every micro-batch the rows kept for the ids in it are
    written to a folder named after the stream and the batch, which a replay
    replaces. Reading the output keeps the earliest row per id, so the stored
    result is one row per id. Copies of an id are reduced before the shuffle.
    For very many ids, keep the state in RocksDB
    (``spark.sql.streaming.stateStore.providerClass``).
    """
    stream = read_export_stream(spark, source, schema, file_format=file_format,
                                max_files_per_trigger=max_files_per_trigger)
    kept = stream.filter(F.col("log_id").isNotNull()).groupBy("log_id").agg(_earliest().alias("kept"))
    started: Future[str] = Future()

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("log_id", "kept.ingested_at", "kept.level", "kept.message")
        write_table(rows, join_path(output, f"batch={started.result()}-{batch_id:012d}"), "overwrite")

    query = _run(kept.writeStream.outputMode("update").foreachBatch(handle), checkpoint, trigger, wait, started)
    return earliest_per_id(spark.read.parquet(output)) if wait else query


def _earliest() -> Column:
    """The earliest-ingested row of a group; rows without an instant come last."""
    return F.min(F.struct(F.col("ingested_at").isNull().alias("undated"), "ingested_at", "level", "message"))


def earliest_per_id(passed_on: DataFrame, key: str = "log_id") -> DataFrame:
    """One row per id from the dedupe output: the earliest-ingested of its passed-on rows."""
    return passed_on.groupBy(key).agg(_earliest().alias("kept")).select(key, "kept.ingested_at", "kept.level", "kept.message")


def streaming_windowed_critical_counts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    schema: StructType | str,
    *,
    rules: TriageRules = DEFAULT_RULES,
    window: str = "5 minutes",
    watermark: str = "10 minutes",
    file_format: str = "json",
    max_files_per_trigger: int | None = 1,
    trigger: dict | None = None,
    wait: bool = True,
) -> DataFrame:
    """Critical-tier rows per service and event-time window; rows later than the watermark are dropped."""
    stream = read_export_stream(spark, source, schema, file_format=file_format,
                                max_files_per_trigger=max_files_per_trigger)
    crit = route_critical(stream, rules).withColumn("event_ts", parse_event_time(F.col("time")))
    counts = (
        crit.filter(F.col("event_ts").isNotNull())
        .withWatermark("event_ts", watermark)
        .groupBy(F.window("event_ts", window).alias("w"), F.col("service"))
        .agg(F.count(F.lit(1)).alias("critical_count"))
        .select("service", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "critical_count")
    )
    query = _run(counts.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint,
                 trigger, wait)
    return spark.read.parquet(output) if wait else query


def streaming_pod_error_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    schema: StructType | str,
    *,
    rules: TriageRules = DEFAULT_RULES,
    gap: str = "5 minutes",
    watermark: str = "10 minutes",
    file_format: str = "json",
    max_files_per_trigger: int | None = 1,
    trigger: dict | None = None,
    wait: bool = True,
) -> DataFrame:
    """Each pod's critical-tier rows grouped into event-time sessions closed by ``gap`` of silence."""
    stream = read_export_stream(spark, source, schema, file_format=file_format,
                                max_files_per_trigger=max_files_per_trigger)
    crit = route_critical(stream.filter(F.col("k8s_pod_name").isNotNull()), rules).withColumn(
        "event_ts", parse_event_time(F.col("time"))
    )
    sessions = (
        crit.filter(F.col("event_ts").isNotNull())
        .withWatermark("event_ts", watermark)
        .groupBy(F.session_window("event_ts", gap).alias("s"), F.col("k8s_pod_name"))
        .agg(F.count(F.lit(1)).alias("log_count"), F.max("event_ts").alias("last_event_ts"))
        .select(
            "k8s_pod_name",
            F.col("s.start").alias("session_start"),
            F.col("s.end").alias("session_end"),
            "last_event_ts",
            "log_count",
        )
    )
    query = _run(sessions.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint,
                 trigger, wait)
    return spark.read.parquet(output) if wait else query
