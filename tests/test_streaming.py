"""Streaming jobs over made-up arriving files, stopped and restarted from their checkpoints."""

from __future__ import annotations

import os

from fixtures import FLAT, write
from logsieve.functions.schemas import FLAT_RECORD_SCHEMA, FLAT_RECORD_TIMED_SCHEMA
from logsieve.streaming import alerts, jobs


def batch(i, n=3):
    rows = []
    for j in range(n):
        r = dict(FLAT[j % 2], log_id=f"id-{i}-{j}", ingested_at=f"2026-11-02T0{i}:00:0{j}.000000Z",
                 time=f"2026-11-02T0{i}:00:0{j}Z", service="svc")
        rows.append(r)
    return rows


def arrive(folder, i, rows):
    path = write(folder, f"export-{i:03d}.json", rows)
    os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_tier_counts_survive_a_restart(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    arrive(src, 0, batch(0))
    out, ck = os.path.join(tmp_dir, "counts"), os.path.join(tmp_dir, "ck")
    first = jobs.streaming_tier_counts(spark, src, out, ck, FLAT_RECORD_SCHEMA).first()
    assert first["total_logs"] == 3
    arrive(src, 1, batch(1))
    arrive(src, 2, batch(2))
    second = jobs.streaming_tier_counts(spark, src, out, ck, FLAT_RECORD_SCHEMA).first()
    assert second["total_logs"] == 9
    assert second["warning_count"] == 6 and second["sample_count"] == 3 and second["critical_count"] == 6


def test_dedupe_keeps_first_arrival_across_restarts(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    arrive(src, 0, batch(0))
    out, ck = os.path.join(tmp_dir, "first"), os.path.join(tmp_dir, "ck")
    jobs.streaming_dedupe_log_id(spark, src, out, ck, FLAT_RECORD_TIMED_SCHEMA)
    resend = [dict(r, level="ERROR", ingested_at="2026-11-02T09:00:00.000000Z") for r in batch(0)]
    arrive(src, 1, resend + batch(1))
    got = jobs.streaming_dedupe_log_id(spark, src, out, ck, FLAT_RECORD_TIMED_SCHEMA)
    rows = {r["log_id"]: r for r in got.collect()}
    assert len(rows) == 6
    assert rows["id-0-0"]["level"] == "WARN"


def test_dedupe_takes_an_earlier_ingested_copy_from_a_later_file(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    arrive(src, 0, batch(5))
    out, ck = os.path.join(tmp_dir, "first"), os.path.join(tmp_dir, "ck")
    jobs.streaming_dedupe_log_id(spark, src, out, ck, FLAT_RECORD_TIMED_SCHEMA)
    earlier = dict(batch(5)[0], level="ERROR", ingested_at="2026-11-02T01:00:00.000000Z")
    later = dict(batch(5)[1], level="ERROR", ingested_at="2026-11-02T08:00:00.000000Z")
    arrive(src, 1, [earlier, later])
    got = jobs.streaming_dedupe_log_id(spark, src, out, ck, FLAT_RECORD_TIMED_SCHEMA)
    rows = {r["log_id"]: r for r in got.collect()}
    assert len(rows) == 3
    assert rows["id-5-0"]["level"] == "ERROR" and rows["id-5-0"]["ingested_at"].hour == 1
    assert rows["id-5-1"]["level"] == batch(5)[1]["level"]


def test_streaming_triage_appends_each_batch_once(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    out, ck = os.path.join(tmp_dir, "tables"), os.path.join(tmp_dir, "ck")
    arrive(src, 0, batch(0))
    jobs.streaming_triage(spark, src, out, ck, FLAT_RECORD_SCHEMA)
    arrive(src, 1, batch(1))
    jobs.streaming_triage(spark, src, out, ck, FLAT_RECORD_SCHEMA)
    jobs.streaming_triage(spark, src, out, ck, FLAT_RECORD_SCHEMA)
    all_logs = spark.read.parquet(os.path.join(out, "all_logs"))
    assert all_logs.count() == 6
    assert all_logs.select("processed_at").distinct().count() == 2
    assert spark.read.parquet(os.path.join(out, "warning_logs")).count() == 4


def test_a_new_checkpoint_adds_to_the_same_tables(spark, tmp_dir):
    out = os.path.join(tmp_dir, "tables")
    for k in range(2):
        src = os.path.join(tmp_dir, f"in-{k}")
        arrive(src, 0, batch(k))
        jobs.streaming_triage(spark, src, out, os.path.join(tmp_dir, f"ck-{k}"), FLAT_RECORD_SCHEMA)
    assert spark.read.parquet(os.path.join(out, "all_logs")).count() == 6


def test_replayed_micro_batch_adds_nothing(spark, tmp_dir):
    out = os.path.join(tmp_dir, "tables")
    df = spark.createDataFrame([(r["log_id"], r["level"], r["message"]) for r in batch(0)],
                               "log_id string, level string, message string")
    jobs.triage_micro_batch(df, 7, out)
    jobs.triage_micro_batch(df, 7, out)
    assert spark.read.parquet(os.path.join(out, "all_logs")).count() == 3


def test_windowed_counts_and_sessions_are_exact_without_late_rows(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    # Made-up critical rows, two files in event-time order, none later than the watermark.
    first = [dict(FLAT[0], log_id=f"a{i}", level="ERROR", service="svc", k8s_pod_name="pod-1",
                  time=f"2026-11-02T00:0{i}:00Z", ingested_at=f"2026-11-02T00:0{i}:01.000000Z") for i in range(4)]
    second = [dict(FLAT[0], log_id=f"b{i}", level="ERROR", service="svc", k8s_pod_name="pod-1",
                   time=f"2026-11-02T00:{20 + i}:00Z", ingested_at=f"2026-11-02T00:{20 + i}:01.000000Z")
              for i in range(3)]
    arrive(src, 0, first)
    arrive(src, 1, second)
    # A third file moves the watermark past every window above, so all of them are emitted.
    arrive(src, 2, [dict(FLAT[1], log_id="c0", level="ERROR", service="svc", k8s_pod_name="pod-2",
                         time="2026-11-02T02:00:00Z", ingested_at="2026-11-02T02:00:01.000000Z")])
    arrive(src, 3, [dict(FLAT[1], log_id="c1", level="INFO", message="ok", service="svc", k8s_pod_name="pod-2",
                         time="2026-11-02T03:00:00Z", ingested_at="2026-11-02T03:00:01.000000Z")])
    w = jobs.streaming_windowed_critical_counts(spark, src, os.path.join(tmp_dir, "w"), os.path.join(tmp_dir, "ckw"),
                                                FLAT_RECORD_TIMED_SCHEMA)
    got = sorted((r["window_start"].minute, r["critical_count"]) for r in w.collect() if r["window_start"].hour == 0)
    assert got == [(0, 4), (20, 3)]
    s = jobs.streaming_pod_error_sessions(spark, src, os.path.join(tmp_dir, "s"), os.path.join(tmp_dir, "cks"),
                                          FLAT_RECORD_TIMED_SCHEMA)
    sessions = sorted((r["k8s_pod_name"], r["log_count"]) for r in s.collect())
    assert ("pod-1", 4) in sessions and ("pod-1", 3) in sessions
    for r in s.collect():
        assert r["session_start"] <= r["last_event_ts"] < r["session_end"]


def record(minute, **columns):
    at = f"2026-11-02T{minute // 60:02d}:{minute % 60:02d}:00.000000Z"
    return {"log_id": f"r{minute}", "level": "ERROR", "message": "m", "ingested_at": at, "k8s_pod_name": "p"} | columns


def test_burst_alerts_come_once_each_across_restarts(spark, tmp_dir):
    src, out, ck = (os.path.join(tmp_dir, name) for name in ("in", "out", "ck"))
    batches = [
        ([0, 1, 2], set()),
        ([3, 4, 9], {(0, "start", 4, 5)}),
        ([14, 40, 41], {(0, "end", 14, 7)}),
        ([42, 43, 44, 45], {(40, "start", 44, 5)}),
        ([], set()),
    ]
    expected = set()
    for k, (minutes, alerts_then) in enumerate(batches):
        arrive(src, k, [record(m) for m in minutes] or [record(50, level="Info", k8s_pod_name=None)])
        expected |= alerts_then
        found = alerts.streaming_burst_alerts(spark, src, out, ck, FLAT_RECORD_TIMED_SCHEMA).collect()
        minute = lambda at: at.hour * 60 + at.minute
        rows = [(minute(r.burst_start), r.alert, minute(r.alert_at), r.log_count) for r in found]
        assert sorted(rows) == sorted(expected)
    arrive(src, 9, [record(51, level="Info", k8s_pod_name="other")])
    found = alerts.streaming_burst_alerts(spark, src, out, ck, FLAT_RECORD_TIMED_SCHEMA)
    assert found.count() == len(expected) + 1 and found.filter("alert = 'end' AND log_count = 6").count() == 1


def test_requests_are_paired_with_later_errors_of_their_trace(spark, tmp_dir):
    src, out, ck = (os.path.join(tmp_dir, name) for name in ("in", "out", "ck"))
    request = lambda minute, trace: record(minute, level="Info", http_status_code=200, trace_id=trace)
    files = [
        [request(0, "a"), request(1, "b"), record(0, trace_id="a")], [record(5, trace_id="a"), record(6, trace_id="a")],
        [record(100, trace_id="b"), request(100, "c")], [record(130, trace_id=None)], [record(131, trace_id="x")],
    ]
    for k, rows in enumerate(files):
        arrive(src, k, rows)
        found = alerts.streaming_trace_completion(spark, src, out, ck, FLAT_RECORD_TIMED_SCHEMA, within="1 hour")
    assert sorted((r.trace_id, r.request_log_id, r.error_log_id or "") for r in found.collect()) == [
        ("a", "r0", "r5"), ("a", "r0", "r6"), ("b", "r1", ""),
    ]
