"""Time, trace and validity reports on a few made-up rows whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logsieve.operators import incidents, models, quality, timeline

SCHEMA = "log_id string, level string, message string, time string, k8s_pod_name string, service string, trace_id string, ingested_at timestamp"


def _at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 11, 2, hour, minute)


def _row(log_id, level="INFO", message="ok", time="2026-11-02T00:00:00Z", pod="p", service="s", trace=None, at=_at(0)):
    return (log_id, level, message, time, pod, service, trace, at)


def _frame(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_lateness_is_over_an_hour_by_service(spark):
    found = timeline.late_arrival_report(_frame(
        spark,
        _row("1", at=_at(1)),  # exactly an hour, so not late
        _row("2", at=_at(1, 1)),
        _row("3", at=_at(1, 1)),
        _row("4", time="2026-11-02 00:01:00+00:00", at=_at(0)),  # ahead of its arrival
        _row("5", time="not-a-time", at=_at(9)),
        _row("6", time="1793577600000", service=None, at=_at(2)),  # the first instant of 2 November
        _row("7", time="1793577600000\n", service="only broken times", at=_at(2)),
        _row("8", time="2026-11-02T02:00:00+01:00", service="ahead", at=_at(0, 30)),
    ))
    assert _sorted(found) == _sorted(spark.createDataFrame(
        [("s", 4, 2, 3660.0), (None, 1, 1, 7200.0), ("ahead", 1, 0, -1800.0)], "a string, b long, c long, d double"
    ))


def test_spikes_are_judged_against_the_day_before(spark):
    def critical(service, hour, n):
        return [_row(f"{service}{hour}-{k}", "ERROR", service=service, at=_at(0) + dt.timedelta(hours=hour)) for k in range(n)]

    rows = critical("s", 0, 12) + critical("s", 24, 10) + critical("s", 25, 9)  # 9 rows are too few
    rows += critical("exactly three times", 0, 80) + critical("exactly three times", 24, 10)
    rows += critical("within the first day", 23, 50) + critical("new", 30, 11) + critical(None, 30, 99)
    found = timeline.error_rate_spikes(_frame(spark, *rows))
    assert _sorted(found.select("service", F.hour("hour_start"), "critical_count", "baseline")) == [("new", 6, 11, 0.0), ("s", 0, 10, 0.5)]


def test_traces_with_a_critical_row_are_counted_whole(spark):
    found = incidents.trace_error_fanout(_frame(
        spark,
        _row("1", "ERROR", trace="a", service="x"), _row("1", "ERROR", trace="a", service="x"),
        _row("2", trace="a", service="y"), _row("3", trace="a", service=None),
        _row("4", "error", "request timeout", trace="b", service=None),  # critical by its message alone
        _row("5", "error", None, trace="c"), _row("6", "FATAL"),
    ))
    assert _sorted(found) == [("a", 4, 2, 2), ("b", 1, 1, 0)]


ODD_ROWS = (
    _row("1"), _row("2", None, None, None, None), _row("3", "", ""), _row("3", "info", "ok", "12:00"), _row("4", " INFO", "ok", ""),
    _row(None, "WARN"), _row(None, "WARN"),
)


def test_broken_rules_are_counted_row_by_row(spark):
    found = {r["rule"]: r["log_count"] for r in quality.validate_log_records(_frame(spark, *ODD_ROWS)).collect()}
    assert found == {
        "level_null": 2, "level_unlisted": 2, "message_null": 1, "message_empty": 1, "time_unparseable": 3, "pod_null": 1, "repeated_id": 2,
    }


def test_the_first_reason_quarantines_a_row(spark):
    found = quality.with_quarantine_reason(_frame(spark, *ODD_ROWS))
    assert [r["reason"] for r in found.collect()] == [None, "message_null", "level_null", "time_unparseable", "time_unparseable", None, None]
    assert found.filter("quarantined").count() == 4


def test_mining_merges_templates_that_differ_in_one_place(spark):
    messages = [f"user {who} logged {where}" for who, where in (("ann", "in"), ("bob", "in"), ("eve", "out"), ("kim", "out"))]
    messages += ["disk full", "disk full", "other text here now", None, ""]
    rows = spark.createDataFrame([(str(k), m) for k, m in enumerate(messages)], "log_id string, message string")
    found = [r["template"] for r in models.log_template_mining(rows).orderBy("log_id").collect()]
    assert found == ["user <*> logged <*>"] * 4 + ["disk full"] * 2 + ["other text here now", None, ""]
