"""Physical plans: filters reach the scan, no Python in the hot path, partial aggregation before shuffles."""

from __future__ import annotations

import os

from logsieve.plans import warehouse
from logsieve.sources import readers


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_level_filter_is_pushed_into_the_scan(spark, sf001):
    p = plan(warehouse.filter_critical_levels(spark, sf001))
    assert "PushedFilters: [In(level" in p
    assert "ReadSchema: struct<log_id:string,level:string,message:string>" in p


def test_summary_reads_two_columns_in_one_scan(spark, sf001):
    p = plan(warehouse.segregation_summary(spark, sf001))
    assert p.count("FileScan") == 1
    assert "ReadSchema: struct<level:string,message:string>" in p


def test_reports_have_no_python_evaluation(spark, sf001):
    for name in ("segregation_summary", "tier_membership", "critical_by_pod", "hourly_tier_counts", "critical_bursts",
                 "error_rate_spikes", "late_arrival_report", "message_template_counts", "flatten_exports",
                 "duplicate_log_report", "stack_trace_heads", "trace_error_fanout"):
        p = plan(getattr(warehouse, name)(spark, sf001))
        assert "EvalPython" not in p and "PythonUDF" not in p, name


def test_grouped_reports_aggregate_before_the_shuffle(spark, sf001):
    for name in ("critical_by_pod", "critical_share_by_service", "level_distribution", "pod_first_last_seen"):
        p = plan(getattr(warehouse, name)(spark, sf001))
        assert "partial_count" in p, name


def test_bursts_shuffle_bucket_summaries_not_rows_by_pod(spark, sf001):
    p = plan(warehouse.critical_bursts(spark, sf001))
    first_exchange = p.rfind("Exchange hashpartitioning")
    assert "partial_min" in p[first_exchange:]


def test_tier_predicates_reach_the_stored_table_scan(spark, tmp_dir, sf0001):
    from logsieve.functions.rules import DEFAULT_RULES
    from logsieve.operators.enrich import enrich
    from logsieve.sources.sinks import write_table

    path = os.path.join(tmp_dir, "all_logs")
    write_table(enrich(spark.read.parquet(f"{sf0001}/log_records.parquet")), path)
    stored = readers.scan_table(spark, path)
    for predicate in DEFAULT_RULES.tier_predicates().values():
        pushed = plan(stored.filter(predicate)).split("PushedFilters: ")[1].split("], ")[0]
        assert "In(level" in pushed, pushed
    sample = plan(stored.filter(DEFAULT_RULES.sample_tier())).split("PushedFilters: ")[1].split(", ReadSchema")[0]
    assert "has_critical_pattern" in sample


def test_flatten_to_tier_filter_needs_no_exchange(spark, sf001):
    from logsieve.operators import enrich, flatten, routing

    pages = spark.read.parquet(f"{sf001}/export_pages.parquet")
    enriched = enrich.enrich(flatten.flatten_logs(pages))
    for route in (routing.route_critical, routing.route_warning, routing.route_sample):
        p = plan(route(enriched))
        assert "Exchange" not in p and "EvalPython" not in p
        assert "WholeStageCodegen" in p or "*(" in p


def test_preview_order_is_independent_of_partitioning(spark, sf001):
    from logsieve.operators import reports

    logs = spark.read.parquet(f"{sf001}/log_records.parquet")
    one = [tuple(r) for r in reports.preview_rows(logs, n=5, order_by="log_id").collect()]
    many = [tuple(r) for r in reports.preview_rows(logs.repartition(7), n=5, order_by="log_id").collect()]
    assert one == many
    assert "TakeOrderedAndProject" in plan(reports.preview_rows(logs, n=5, order_by="log_id"))
