"""Reports and jobs over a folder of stored log tables.

Each function takes the session and a folder holding the exporters' tables as
``<name>.parquet`` (``log_records``, ``export_pages``, ``legacy_records``,
``triage_labels``) and returns a DataFrame. Reports are lazy; jobs that write
tables place them in a fresh run folder under the session's checkpoint folder
and return what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from logsieve.functions.rules import DEFAULT_RULES
from logsieve.operators import (
    enrich,
    flatten,
    incidents,
    models,
    precursors,
    quality,
    reports,
    routing,
    text,
    timeline,
)
from logsieve.plans import convert, exporters
from logsieve.plans.workspace import run_folder
from logsieve.sources import readers
from logsieve.sources.readers import join_path, read_named_table, scan_table
from logsieve.sources.sinks import write_table

log = logging.getLogger(__name__)

LOG_RECORDS = "log_records"
EXPORT_PAGES = "export_pages"
TRIAGE_LABELS = "triage_labels"


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named_table(spark, tables_dir, LOG_RECORDS)


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named_table(spark, tables_dir, EXPORT_PAGES)


def _id_level_message(df: DataFrame) -> DataFrame:
    return df.select("log_id", "level", "message")


# -- flattening and enrichment ----------------------------------------------

def flatten_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope documents to flat rows, one per results element."""
    return flatten.flatten_logs(_pages(spark, tables_dir))


def count_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened rows of the envelope exports, repeats and all-NULL rows included."""
    return reports.count_logs(flatten.flatten_logs(_pages(spark, tables_dir)))


def add_processing_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flat row stamped with one run instant and its UTC date."""
    return enrich.add_processing_metadata(flatten.normalize_column_names(_logs(spark, tables_dir)))


def flag_critical_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log_id, message and the alarm keyword flag of every row."""
    return enrich.flag_critical_patterns(_logs(spark, tables_dir)).select("log_id", "message", DEFAULT_RULES.flag_column)


# -- filters and routing ------------------------------------------------------

def filter_critical_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _id_level_message(routing.filter_critical_levels(_logs(spark, tables_dir)))


def filter_warning_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _id_level_message(routing.filter_warning_levels(_logs(spark, tables_dir)))


def filter_sample_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _id_level_message(routing.filter_sample_levels(_logs(spark, tables_dir)))


def route_critical(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _id_level_message(routing.route_critical(_logs(spark, tables_dir)))


def route_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _id_level_message(routing.route_sample(_logs(spark, tables_dir)))


def tier_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.tier_membership(_logs(spark, tables_dir), keep=["log_id"])


def unrouted_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in no tier, with the two columns that decide routing: level and message."""
    return routing.unrouted_logs(_logs(spark, tables_dir)).select("log_id", "level", "message")


# -- counts and summaries -----------------------------------------------------

def tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tier_counts(_logs(spark, tables_dir))


def segregation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.segregation_summary(_logs(spark, tables_dir))


def routing_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.routing_gap_report(_logs(spark, tables_dir))


def level_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.level_distribution(_logs(spark, tables_dir))


def level_distribution_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.level_distribution_sorted(_logs(spark, tables_dir))


def unknown_level_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unknown_level_spellings(_logs(spark, tables_dir))


def keyword_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.keyword_hit_counts(_logs(spark, tables_dir))


def preview_critical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five critical-tier rows in log_id order, long values cut to 80 characters."""
    logs = flatten.normalize_column_names(_logs(spark, tables_dir))
    return reports.preview_rows(routing.route_critical(logs), n=5, order_by="log_id")


def long_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.long_message_report(_logs(spark, tables_dir))


def top_noisy_pods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_noisy_pods(_logs(spark, tables_dir))


def critical_by_pod(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.critical_by_pod(_logs(spark, tables_dir))


def critical_share_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.critical_share_by_service(_logs(spark, tables_dir))


def http_status_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.http_status_by_service(_logs(spark, tables_dir))


# -- time ---------------------------------------------------------------------

def hourly_tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.hourly_tier_counts(_logs(spark, tables_dir))


def pod_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.pod_first_last_seen(_logs(spark, tables_dir))


def critical_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.critical_bursts(_logs(spark, tables_dir))


def error_rate_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.error_rate_spikes(_logs(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.late_arrival_report(_logs(spark, tables_dir))


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.parse_event_time_report(_logs(spark, tables_dir))


# -- text -----------------------------------------------------------------------

def message_template_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.message_template_counts(_logs(spark, tables_dir))


def heavy_hitter_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.heavy_hitter_templates(_logs(spark, tables_dir))


def stack_trace_heads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.stack_trace_heads(_logs(spark, tables_dir))


def approx_distinct_pods_per_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.approx_distinct_pods_per_level(_logs(spark, tables_dir))


def approx_message_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.approx_message_length_quantiles(_logs(spark, tables_dir))


# -- quality ------------------------------------------------------------------

def duplicate_log_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_log_report(_logs(spark, tables_dir))


def dedupe_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per log_id (latest version), written as a table and read back."""
    out = join_path(run_folder(spark, "dedupe"), "log_records_deduped")
    write_table(quality.dedupe_log_records(_logs(spark, tables_dir)), out)
    return scan_table(spark, out)


def validate_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_log_records(_logs(spark, tables_dir))


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes clean and quarantined rows apart, in one pass; returns the quarantined rows with their reason.

    Each side has its own folder, ``quarantined=false`` and ``quarantined=true``, which reads as a table.
    """
    tagged = quality.with_quarantine_reason(_logs(spark, tables_dir))
    out = join_path(run_folder(spark, "quarantine"), "log_records")
    tagged.write.partitionBy("quarantined").parquet(out)
    return spark.read.schema(tagged.schema).parquet(out).filter("quarantined").drop("quarantined")


def export_page_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.export_page_stats(_pages(spark, tables_dir))


def cross_page_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.cross_page_duplicates(_pages(spark, tables_dir))


# -- conversion ---------------------------------------------------------------

def convert_parquet_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log_records Parquet files copied into a new table, read back."""
    dest = join_path(run_folder(spark, "convert-parquet"), "log_table")
    return convert.convert_to_table(spark, join_path(tables_dir, f"{LOG_RECORDS}.parquet"), dest)


# -- around failures and over ranges of hours -----------------------------------

def last_good_log_before_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.last_good_log_before_failure(_logs(spark, tables_dir))


def templates_before_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return precursors.templates_before_incidents(_logs(spark, tables_dir))


def new_failure_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.new_failure_types(_logs(spark, tables_dir))


def hourly_pod_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores one sketch of pods and traces per hour; returns the estimates of every 24 hours, made from those alone."""
    out = join_path(run_folder(spark, "hourly-sketches"), "hourly_sketches")
    write_table(timeline.hourly_sketches(_logs(spark, tables_dir)), out)
    return timeline.distinct_in_ranges(scan_table(spark, out), {"k8s_pod_name": "approx_pods", "trace_id": "approx_traces"})


# -- several exporters --------------------------------------------------------------

def triage_all_exporters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat, envelope and older exporters' records triaged into one set of tables; returns its all_logs."""
    out = run_folder(spark, "all-exporters")
    exporters.triage_exporters([
        exporters.textual_rows(_logs(spark, tables_dir), "flat"), exporters.textual_rows(_pages(spark, tables_dir), "envelope"),
        exporters.syslog_rows(read_named_table(spark, tables_dir, "legacy_records"), "legacy"),
    ], out)
    stored = readers.scan_tier(spark, out)
    return stored.select("exporter", "log_id", "level", "message", "event_ts", "k8s_pod_name", "host", DEFAULT_RULES.flag_column)


# -- traces, incidents and models ---------------------------------------------

def trace_error_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.trace_error_fanout(_logs(spark, tables_dir))


def failure_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.failure_propagation(_logs(spark, tables_dir))


def routing_rule_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.routing_rule_quality(_logs(spark, tables_dir), read_named_table(spark, tables_dir, TRIAGE_LABELS))


def trace_incident_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.trace_incident_groups(_logs(spark, tables_dir))


def incident_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident likelihood per distinct log_id; a ``metrics`` table in the run's folder has the held-out AUC."""
    labels = read_named_table(spark, tables_dir, TRIAGE_LABELS)
    model = models.incident_classifier(_logs(spark, tables_dir), labels)
    metrics = [(model.heldout_auc, model.keyword_auc, model.heldout_count, model.train_count)]
    out = join_path(run_folder(spark, "incident-classifier"), "metrics")
    columns = "heldout_auc double, keyword_auc double, heldout_count long, train_count long"
    write_table(spark.createDataFrame(metrics, columns), out)
    log.info("incident classifier: held-out AUC %s (keyword flag %s), stored in %s", *metrics[0][:2], out)
    return model.scores


def message_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.message_anomaly_scores(_logs(spark, tables_dir))


def log_template_mining(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.log_template_mining(_logs(spark, tables_dir))



def reference_sql(name: str) -> str:
    """The DuckDB reference SQL for the report ``name``, from the ``sql`` folder beside this module."""
    from importlib.resources import files

    return files("logsieve.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the reports that have reference SQL."""
    from importlib.resources import files

    return sorted(p.name[:-4] for p in files("logsieve.plans").joinpath("sql").iterdir() if p.name.endswith(".sql"))


# -- the scans and reshaping steps on their own --------------------------------

def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored log records read through the Parquet scan."""
    return readers.scan_parquet(spark, join_path(tables_dir, f"{LOG_RECORDS}.parquet"))


def explode_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per results element of the envelope documents, as a struct column ``result``."""
    return flatten.explode_results(_pages(spark, tables_dir))


def expand_log_struct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploded elements with the log fields lifted to columns, names not yet normalized."""
    pages = _pages(spark, tables_dir)
    return flatten.expand_log_struct(flatten.explode_results(pages), flatten.export_attribute_names(pages.schema)[1:])


def flatten_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The envelope documents flattened and normalized (the same as flatten_exports)."""
    return flatten.flatten_logs(_pages(spark, tables_dir))


def convert_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conversion job with its default format, Parquet, on the stored log records."""
    return convert_parquet_to_table(spark, tables_dir)
