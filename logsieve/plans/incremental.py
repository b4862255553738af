"""Incremental triage: append source files as batches of their own, resumable after a stop.

Each file is a batch with its own processing instant. In every table a batch
has a folder of its own, named after the file, and a batch that was not
finished is written again over that folder: whatever a stop left behind is
replaced, and no row is lost or appended twice. Many files go through one set of
jobs, so the number of jobs doesn't grow with every file. An empty marker per finished
batch, under ``_finished`` in the output folder, tells a restart what to skip.

Also here: an upsert of new records into ``all_logs`` keyed by ``log_id``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logsieve.functions.rules import ALL_LOGS_TABLE, DEFAULT_RULES, TIER_NAMES, TIER_TABLES, TriageRules
from logsieve.operators.enrich import PROCESSED_AT, PROCESSING_DATE, enrich, run_instant
from logsieve.operators.flatten import flatten_logs
from logsieve.operators.quality import dedupe_log_records
from logsieve.operators.reports import audit_tables, routing_gap_report
from logsieve.plans.triage import Writer
from logsieve.plans.workspace import delete_path, list_files
from logsieve.sources.readers import join_path, scan_json, scan_table, table_format_name
from logsieve.sources.sinks import SchemaConflictError, path_exists, schema_conflicts, stored_schema, write_table

FINISHED_FOLDER = "_finished"
BATCH_COLUMN = "batch"
STAGING_FOLDER = "_staging"
#: Column that an upserted table is partitioned by; the number of parts follows.
ID_PART = "id_part_of_"


def finished_batches(spark: SparkSession, output_base: str) -> set[str]:
    """Names of the batches that are complete in all tables."""
    folder = join_path(output_base, FINISHED_FOLDER)
    if not path_exists(spark, folder):
        return set()
    hpath = spark._jvm.org.apache.hadoop.fs.Path(folder)
    listed = hpath.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(hpath)
    return {status.getPath().getName() for status in listed}


def _mark_finished(spark: SparkSession, output_base: str, batch: str) -> None:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(join_path(output_base, f"{FINISHED_FOLDER}/{batch}"))
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).create(hpath, True).close()


def check_appendable(spark: SparkSession, output_base: str, schema: StructType, table_format: str = "parquet") -> None:
    """Refuse appends to a table written whole, whose rows batch folders would hide, and appends that change a type."""
    path = join_path(output_base, ALL_LOGS_TABLE)
    stored = stored_schema(spark, path, table_format)
    if stored is None:
        return
    if BATCH_COLUMN not in stored.fieldNames():
        raise ValueError(f"{path} was not written in batches; append to a new output folder")
    if conflicts := schema_conflicts(stored, schema):
        raise SchemaConflictError(f"append to {path} refused; conflicting columns: {'; '.join(conflicts)}")


def append_batch(
    rows: DataFrame,
    output_base: str,
    batch: str,
    *,
    rules: TriageRules = DEFAULT_RULES,
    table_format: str = "parquet",
    writer: Writer = write_table,
    instant: dt.datetime | None = None,
    within: str = "",
) -> None:
    """Stamp, flag and route flat ``rows`` into the batch's folder of each table, then mark the batch finished.

    The tier tables are filled from what ``all_logs`` got, and a tier without
    rows gets no folder. ``within`` names a folder, with a slash, between each
    table and its batches.
    """
    spark = rows.sparkSession
    folder = lambda table: join_path(output_base, f"{table}/{within}{BATCH_COLUMN}={batch}")
    enriched = enrich(rows, run_instant(instant), rules)
    writer(enriched, folder(ALL_LOGS_TABLE), "overwrite", table_format)
    stored = spark.read.schema(enriched.schema).format(table_format_name(spark, table_format)).load(folder(ALL_LOGS_TABLE))
    counts = routing_gap_report(stored, rules).first()
    predicates = rules.tier_predicates()
    for table, tier in zip(TIER_TABLES, TIER_NAMES):
        if counts[f"{tier}_count"]:
            writer(stored.filter(predicates[tier]), folder(table), "overwrite", table_format)
    _mark_finished(spark, output_base, batch)


def _file_key(file: str) -> str:
    """A file's path without its scheme, which Spark and Hadoop write in several ways."""
    return re.sub("^[A-Za-z0-9+.-]+:/*", "/", file)


def append_files(
    spark: SparkSession,
    files: dict[str, str],
    output_base: str,
    schema: StructType | str,
    instants: list[dt.datetime],
    *,
    rules: TriageRules = DEFAULT_RULES,
    table_format: str = "parquet",
    writer: Writer = write_table,
) -> None:
    """Append JSON files, given with their batch names, to the four tables, each stamped with its own instant.

    All files are read, flagged and routed together; only their rows' folders
    differ. The batches are marked finished once all tables have them.
    """
    from_file = F.regexp_replace(F.url_decode(F.replace(F.input_file_name(), F.lit("+"), F.lit("%2B"))), "^[A-Za-z0-9+.-]+:/*", "/")
    by_file = F.create_map(*[
        part for (file, batch), instant in zip(files.items(), instants)
        for part in (F.lit(_file_key(file)), F.struct(F.lit(batch).alias("batch"), F.lit(instant).cast("timestamp").alias("at"), F.lit(instant.date()).alias("day")))
    ])
    rows = flatten_logs(scan_json(spark, list(files), schema)).withColumn("__of", by_file[from_file])
    enriched = enrich(rows, instants[0], rules).withColumns({PROCESSED_AT: F.col("__of.at"), PROCESSING_DATE: F.col("__of.day"), BATCH_COLUMN: F.col("__of.batch")})
    enriched = enriched.drop("__of")
    how = {"options": {"partitionOverwriteMode": "dynamic"}, "partition_by": BATCH_COLUMN}
    table = join_path(output_base, ALL_LOGS_TABLE)
    writer(enriched, table, "overwrite", table_format, **how)

    # Files without rows leave no folder.
    folders = [folder for batch in files.values() if path_exists(spark, folder := join_path(table, f"{BATCH_COLUMN}={batch}"))]
    if folders:
        reader = spark.read.schema(enriched.schema).format(table_format_name(spark, table_format)).option("basePath", table)
        stored = reader.load(folders)
        counts, predicates = routing_gap_report(stored, rules).first(), rules.tier_predicates()
        for name, tier in zip(TIER_TABLES, TIER_NAMES):
            if counts[f"{tier}_count"]:
                writer(stored.filter(predicates[tier]), join_path(output_base, name), "overwrite", table_format, **how)
    for batch in files.values():
        _mark_finished(spark, output_base, batch)


def _batch_name(file: str) -> str:
    """A folder name for a source file: its own name, made safe, and a digest of its whole path."""
    return f"{re.sub('[^A-Za-z0-9.-]', '_', file.rsplit('/', 1)[-1])}-{hashlib.sha256(file.encode()).hexdigest()[:12]}"


def incremental_triage(
    spark: SparkSession,
    source: str,
    output_base: str,
    *,
    rules: TriageRules = DEFAULT_RULES,
    schema: StructType | str | None = None,
    recursive: bool = False,
    table_format: str = "parquet",
    writer: Writer = write_table,
    clock=run_instant,
    files_per_job: int | None = None,
) -> DataFrame:
    """Append every unfinished file of ``source`` in path order; returns the audit of the four tables.

    ``files_per_job`` files are appended together, by default a sixteenth of
    the new ones but 64 at least; a stop loses at most the work on those, and a
    restart goes on with them. Every file is a batch with
    an instant of its own, taken from ``clock`` in path order. Without
    ``schema``, one is inferred over all the new files. New columns are added to
    the tables; a column whose type differs from the stored one is refused
    before anything is written.
    """
    done = finished_batches(spark, output_base)
    files = [(file, name) for file in list_files(spark, source, recursive) if (name := _batch_name(file)) not in done]
    if files:
        schema = schema or scan_json(spark, [file for file, _ in files]).schema
        flat = enrich(flatten_logs(scan_json(spark, files[0][0], schema)), run_instant(None), rules)
        check_appendable(spark, output_base, flat.schema, table_format)
    files_per_job = files_per_job or max(64, -(-len(files) // 16))
    for start in range(0, len(files), files_per_job):
        together = dict(files[start:start + files_per_job])
        instants: list[dt.datetime] = []
        for _ in together:
            # The clock may stand still between two files.
            instants.append(max([clock(), *(last + dt.timedelta(microseconds=1) for last in instants[-1:])]))
        append_files(
            spark, together, output_base, schema, instants, rules=rules, table_format=table_format, writer=writer
        )
    return audit_tables(spark, output_base, table_format=table_format)


def upsert_all_logs(
    spark: SparkSession,
    output_base: str,
    updates: DataFrame,
    *,
    instant: dt.datetime | None = None,
    rules: TriageRules = DEFAULT_RULES,
    table_format: str = "parquet",
    id_parts: int = 32,
) -> DataFrame:
    """Merge new flat records into ``all_logs`` by log_id, keeping each record's latest version.

    The table is stored in ``id_parts`` folders by a hash of log_id, and only
    the folders that an update falls into are read, merged (latest ingested_at)
    and replaced, after all of them are written. Choose more parts for a larger
    table; a stored table keeps its number. A table that was written another way
    is rewritten whole, once, by way of a staging folder of this run. The tier
    tables are not changed; run the triage again to bring them up to date.
    """
    path = join_path(output_base, ALL_LOGS_TABLE)
    new = enrich(flatten_logs(updates), run_instant(instant), rules)
    current = scan_table(spark, path, table_format) if path_exists(spark, path) else None
    part = next((c for c in current.columns if c.startswith(ID_PART)), None) if current is not None else None

    in_parts = part is not None
    part = part or f"{ID_PART}{id_parts}"
    of_id = F.pmod(F.xxhash64("log_id"), F.lit(int(part.removeprefix(ID_PART)))).cast("int")

    def write(rows: DataFrame, replaced: str) -> None:
        # Rebalancing cuts large parts and joins small ones, so files have a sensible size whatever the table's.
        writer = rows.withColumn(part, of_id).hint("rebalance", part).write.format(table_format_name(spark, table_format))
        writer.mode("overwrite").option("partitionOverwriteMode", replaced).partitionBy(part).save(path)

    if in_parts:
        touched = [r[0] for r in new.select(of_id).distinct().collect()]
        stored = current.filter(F.col(part).isin(touched)).drop(part)
        write(dedupe_log_records(stored.unionByName(new, allowMissingColumns=True)), "dynamic")
    elif current is None:
        write(dedupe_log_records(new), "static")
    else:
        staging = join_path(output_base, f"{STAGING_FOLDER}/upsert-{uuid.uuid4().hex[:12]}")
        write_table(dedupe_log_records(current.unionByName(new, allowMissingColumns=True)), staging, "overwrite", table_format)
        write(scan_table(spark, staging, table_format), "static")
        delete_path(spark, staging)
    return scan_table(spark, path, table_format).drop(part)
