"""The triage, inspection, conversion and incremental jobs on made-up exports and the stored tables."""

from __future__ import annotations

import contextlib
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fixtures import ENVELOPE, FLAT, write
from logsieve.operators import reports
from logsieve.plans import convert, incremental, inspect, triage
from logsieve.sources import readers, sinks

T0 = dt.datetime(2026, 11, 9, 6, 0, tzinfo=dt.timezone.utc)


def audit(df):
    return {r["table_name"]: (r["status"], r["row_count"]) for r in df.collect()}


def test_flat_run_writes_four_tables_with_one_stamp(spark, tmp_dir):
    src, out = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "out")
    write(src, "f.json", FLAT)
    res = triage.triage_exports(spark, src, out, instant=T0)
    assert audit(res.audit) == {
        "all_logs": ("ok", 2), "critical_logs": ("ok", 1), "warning_logs": ("ok", 1), "sample_logs": ("ok", 1),
    }
    stamps = reports.stamp_report(spark, out).collect()
    assert {r["distinct_stamps"] for r in stamps} == {1}
    assert {r["processed_at"] for r in stamps} == {dt.datetime(2026, 11, 9, 6, 0)}
    dates = readers.scan_tier(spark, out, "all_logs").select("processing_date").distinct().collect()
    assert [r[0] for r in dates] == [dt.date(2026, 11, 9)]


def test_empty_tier_keeps_previous_rows_or_is_overwritten(spark, tmp_dir):
    flat_src, env_src = os.path.join(tmp_dir, "flat"), os.path.join(tmp_dir, "env")
    write(flat_src, "f.json", FLAT)
    write(env_src, "e.json", ENVELOPE)
    out = os.path.join(tmp_dir, "out")
    triage.triage_exports(spark, flat_src, out, instant=T0)
    second = triage.triage_exports(spark, env_src, out, instant=T0 + dt.timedelta(hours=1))
    assert audit(second.audit)["warning_logs"] == ("ok", 1)
    kept = readers.scan_tier(spark, out, "warning_logs").select("log_id").collect()
    assert [r[0] for r in kept] == ["b1"]
    third = triage.triage_exports(spark, env_src, out, instant=T0, on_empty="overwrite")
    assert audit(third.audit)["warning_logs"] == ("ok", 0)


def test_missing_preview_column_raises_before_writing(spark, tmp_dir):
    src, out = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "out")
    write(src, "f.json", [{k: v for k, v in r.items() if k != "k8s.pod.name"} for r in FLAT])
    with pytest.raises(ValueError, match="k8s_pod_name"):
        triage.triage_exports(spark, src, out, instant=T0)
    assert not os.path.exists(out)


def test_clashing_attribute_names_stop_before_writing(spark, tmp_dir):
    src, out = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "out")
    write(src, "f.json", [dict(FLAT[0], Level="WARN"), FLAT[1]])
    with pytest.raises(Exception, match="level"):
        triage.triage_exports(spark, src, out, instant=T0)
    assert not os.path.exists(out)


def test_preview_is_ordered_and_cut(spark, tmp_dir):
    src, out = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "out")
    rows = [dict(FLAT[0], log_id=f"c{i}", level="ERROR", message="m" * (70 + i)) for i in range(20)]
    write(src, "f.json", rows)
    res = triage.triage_exports(spark, src, out, instant=T0, preview_order_by="log_id")
    got = res.preview.collect()
    assert [r["log_id"] for r in got] == ["c0", "c1", "c10", "c11", "c12"]
    assert got[2]["message"] == "m" * 80
    assert got[3]["message"] == "m" * 77 + "..."


def test_inspect_accepts_all_four_tables_and_raises_when_unreadable(spark, tmp_dir):
    src, out = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "out")
    write(src, "f.json", FLAT)
    triage.triage_exports(spark, src, out, instant=T0)
    ins = inspect.inspect_table(spark, out, "warning_logs")
    assert ins.row_count == 1
    assert [r["level"] for r in ins.distribution.collect()] == ["WARN"]
    assert ins.schema.filter(F.col("column_name") == "has_critical_pattern").count() == 1
    with pytest.raises(ValueError):
        inspect.inspect_table(spark, out, "other_logs")
    write(os.path.join(tmp_dir, "bad", "sample_logs"), "part-0.parquet", "not parquet")
    with pytest.raises(Exception):
        inspect.inspect_table(spark, os.path.join(tmp_dir, "bad"), "sample_logs")


def test_audit_reports_missing_and_unreadable_tables(spark, tmp_dir):
    src, out = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "out")
    write(src, "f.json", FLAT)
    triage.triage_exports(spark, src, out, instant=T0)
    base = os.path.join(tmp_dir, "copy")
    sinks.write_table(readers.scan_tier(spark, out, "all_logs"), os.path.join(base, "all_logs"))
    write(os.path.join(base, "sample_logs"), "junk.parquet", "junk")
    got = audit(reports.audit_tables(spark, base))
    assert got == {
        "all_logs": ("ok", 2), "critical_logs": ("not_created", None),
        "warning_logs": ("not_created", None), "sample_logs": ("unreadable", None),
    }


def test_failure_between_writes_then_rerun_equals_clean_run(spark, tmp_dir):
    src, out = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "out")
    write(src, "f.json", FLAT)
    calls = {"n": 0}

    def failing(df, path, mode="overwrite", table_format="parquet"):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("made-up failure on the second write")
        return sinks.write_table(df, path, mode, table_format)

    with pytest.raises(RuntimeError):
        triage.triage_exports(spark, src, out, instant=T0, writer=failing)
    rerun = triage.triage_exports(spark, src, out, instant=T0)
    clean = triage.triage_exports(spark, src, out + "-clean", instant=T0)
    assert audit(rerun.audit) == audit(clean.audit)
    for table in ("all_logs", "critical_logs"):
        rows = [sorted(map(str, readers.scan_tier(spark, base, table).collect())) for base in (out, out + "-clean")]
        assert rows[0] == rows[1]


def test_legacy_severities_match_no_level_unless_named(spark, tmp_dir):
    src, out = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "out")
    rows = [{"log_id": "l1", "level": 3, "message": "x", "time": 1, "k8s_pod_name": "p"},
            {"log_id": "l2", "level": 4, "message": "y", "time": 2, "k8s_pod_name": "p"},
            {"log_id": "l3", "level": 6, "message": "z", "time": 3, "k8s_pod_name": "p"},
            {"log_id": "l4", "level": 5, "message": "panic", "time": 4, "k8s_pod_name": "p"}]
    write(src, "f.json", rows)
    res = triage.triage_legacy_exports(spark, src, out, instant=T0)
    assert [res.counts[f"{tier}_count"] for tier in ("critical", "warning", "sample")] == [1, 0, 0]
    assert audit(res.audit)["warning_logs"] == ("not_created", None)
    res = triage.triage_legacy_exports(spark, src, out + "-named", instant=T0, prepare=triage.syslog_levels)
    assert res.counts["critical_count"] == 2 and res.counts["warning_count"] == 1 and res.counts["sample_count"] == 1


@pytest.mark.parametrize("fmt", ["parquet", "json", "csv", "avro"])
def test_convert_round_trips(spark, tmp_dir, sf0001, fmt):
    logs = spark.read.parquet(f"{sf0001}/log_records.parquet").select("log_id", "level", "http_status_code")
    src = os.path.join(tmp_dir, "src")
    writer = logs.write.mode("overwrite")
    if fmt == "avro":
        writer.format(readers.avro_format(spark)).save(src)
    elif fmt == "csv":
        writer.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False).csv(src)
        # CSV cannot tell an empty string from NULL: both read back as NULL.
        logs = logs.withColumn("level", F.when(F.col("level") != "", F.col("level")))
    else:
        writer.format(fmt).save(src)
    options = {"multiLine": False} if fmt == "json" else None
    got = convert.convert_to_table(spark, src, os.path.join(tmp_dir, "dest"), fmt, options=options)
    assert got.count() == logs.count()
    key = ["log_id", "level"]
    assert got.select(*key).exceptAll(logs.select(*key)).count() == 0


def test_convert_refuses_overlapping_destination(spark, tmp_dir):
    with pytest.raises(ValueError, match="overlaps"):
        convert.convert_to_table(spark, tmp_dir, os.path.join(tmp_dir, "inside"))


def test_convert_retry_leaves_one_copy(spark, tmp_dir, sf0001):
    src = os.path.join(tmp_dir, "src")
    spark.read.parquet(f"{sf0001}/log_records.parquet").repartition(3).write.parquet(src)

    def fail_once(df, attempt):
        if attempt > 1:
            return df
        return df.filter(F.when(F.spark_partition_id() == 1, F.raise_error(F.lit("made-up failure"))).isNull())

    got = convert.convert_to_table(spark, src, os.path.join(tmp_dir, "dest"), max_attempts=3, prepare=fail_once)
    assert got.count() == spark.read.parquet(src).count()


def test_save_modes(spark, tmp_dir):
    a = spark.createDataFrame([(1, "x")], "id long, v string")
    b = spark.createDataFrame([(2, "y")], "id long, v string")
    bad = spark.createDataFrame([("3", "z")], "id string, v string")
    steps = [("overwrite", a), ("append", b), ("ignore", a), ("errorifexists", a), ("append", bad)]
    got = [(r["outcome"], r["row_count"]) for r in sinks.save_mode_steps(spark, os.path.join(tmp_dir, "t"), steps).collect()]
    assert got == [("written", 1), ("written", 2), ("skipped", 2), ("error", 2), ("error", 2)]


@pytest.mark.parametrize("stop_at, files_per_job", [*((call, 1) for call in range(1, 7)), (1, 9), (3, 9)])
def test_incremental_resume_appends_each_file_once(spark, tmp_dir, stop_at, files_per_job):
    src, out = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "out")
    for i in (1, 2):
        write(src, f"hour {i:03d}+é%20.json", [dict(r, log_id=f"{r['log_id']}-{i}") for r in FLAT])
    calls = {"n": 0}

    def stopping(df, path, mode="append", table_format="parquet", **how):
        calls["n"] += 1
        if calls["n"] == stop_at:
            raise RuntimeError("made-up stop")
        return sinks.write_table(df, path, mode, table_format, **how)

    with contextlib.suppress(RuntimeError):
        incremental.incremental_triage(spark, src, out, writer=stopping, files_per_job=files_per_job)
    # A file that sorts before the others arrives after the stop.
    write(src, "hour 000.json", [dict(r, log_id=f"{r['log_id']}-0") for r in FLAT])
    got = audit(incremental.incremental_triage(spark, src, out))
    assert got["all_logs"] == ("ok", 6) and got["critical_logs"] == ("ok", 3)
    assert audit(incremental.incremental_triage(spark, src, out)) == got
    stored = readers.scan_tier(spark, out, "all_logs")
    assert stored.select("log_id").distinct().count() == 6
    assert stored.select("processed_at").distinct().count() == 3


def test_incremental_keeps_new_columns_and_refuses_changed_types(spark, tmp_dir):
    src, out = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "out")
    write(src, "a.json", FLAT)
    incremental.incremental_triage(spark, src, out)
    write(src, "b.json", [dict(r, region="north") for r in FLAT])
    incremental.incremental_triage(spark, src, out)
    regions = [r["region"] for r in readers.scan_tier(spark, out, "all_logs").select("region").collect()]
    assert sorted(regions, key=str) == [None] * len(FLAT) + ["north"] * len(FLAT)
    write(src, "c.json", [dict(r, region=5) for r in FLAT])
    with pytest.raises(sinks.SchemaConflictError, match="region"):
        incremental.incremental_triage(spark, src, out)
    whole = os.path.join(tmp_dir, "whole")
    triage.triage_exports(spark, os.path.join(src, "a.json"), whole, instant=T0)
    with pytest.raises(ValueError, match="not written in batches"):
        incremental.incremental_triage(spark, os.path.join(src, "a.json"), whole)


def test_appended_columns_can_be_read_back(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    sinks.write_table(spark.createDataFrame([(1,)], "id long"), path)
    sinks.write_table(spark.createDataFrame([(2, "new")], "id long, more string"), path, "append")
    assert {tuple(r) for r in readers.scan_table(spark, path).select("id", "more").collect()} == {(1, None), (2, "new")}


def test_a_failed_load_leaves_the_old_table(spark, tmp_dir):
    src, dest = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "dest")
    spark.range(5).write.parquet(src)
    spark.range(3).write.parquet(dest)

    def broken(df, attempt):  # a made-up failure in the middle of the load
        return df.filter(F.when(F.col("id") == 4, F.raise_error(F.lit("made-up failure"))).isNull())

    with pytest.raises(Exception, match="made-up failure"):
        convert.convert_to_table(spark, src, dest, prepare=broken)
    assert readers.scan_table(spark, dest).count() == 3
    assert convert.convert_to_table(spark, src, dest).count() == 5


def test_overwrites_never_delete_their_own_input(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    spark.range(3).write.parquet(path)
    assert sinks.overlaps(spark, f"file:{path}", f"{path}/part") and sinks.overlaps(spark, path, f"file://{path}/")
    assert not sinks.overlaps(spark, path, f"{path}-other")
    with pytest.raises(ValueError, match="read from"):
        sinks.write_table(readers.scan_table(spark, path), f"file:{path}")
    assert readers.scan_table(spark, path).count() == 3


def test_upsert_keeps_latest_version(spark, tmp_dir):
    base = os.path.join(tmp_dir, "out")
    first = spark.createDataFrame(
        [("a", "INFO", "m", "t", "p", dt.datetime(2026, 1, 1)), ("b", "INFO", "m", "t", "p", dt.datetime(2026, 1, 1))],
        "log_id string, level string, message string, time string, k8s_pod_name string, ingested_at timestamp",
    )
    triage.triage_frame(first, base, instant=T0)
    update = spark.createDataFrame(
        [("a", "ERROR", "m", "t", "p", dt.datetime(2026, 1, 2)), ("c", "WARN", "m", "t", "p", dt.datetime(2026, 1, 2))],
        first.schema,
    )
    merged = incremental.upsert_all_logs(spark, base, update, instant=T0)
    got = {r["log_id"]: r["level"] for r in merged.collect()}
    assert got == {"a": "ERROR", "b": "INFO", "c": "WARN"}


def test_upserts_replace_only_the_parts_they_touch(spark, tmp_dir):
    rows = lambda ids, level, day: spark.createDataFrame(
        [(i, level, "m", "t", "p", dt.datetime(2026, 1, day)) for i in ids],
        "log_id string, level string, message string, time string, k8s_pod_name string, ingested_at timestamp",
    )
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(os.path.join(tmp_dir, "all_logs")) for f in names if f.endswith(".parquet")}
    ids = [f"id{k}" for k in range(100)]
    incremental.upsert_all_logs(spark, tmp_dir, rows(ids, "INFO", 1), instant=T0, id_parts=8)
    before = files()
    merged = incremental.upsert_all_logs(spark, tmp_dir, rows(ids[:1], "ERROR", 2), instant=T0)
    assert len(before) == 8 and len(before & files()) == 7 and len(files()) == 8
    assert {r["log_id"]: r["level"] for r in merged.collect()} == {i: "ERROR" if i == "id0" else "INFO" for i in ids}
    merged = incremental.upsert_all_logs(spark, tmp_dir, rows(["id0", "new"], "WARN", 1).withColumn("extra", F.lit(1)), instant=T0)
    assert {r["log_id"]: (r["level"], r["extra"]) for r in merged.collect()}["new"] == ("WARN", 1)
    assert merged.count() == 101


def test_overwrite_of_its_own_input_is_refused_among_many_files(spark, tmp_dir, monkeypatch):
    table, other = f"{tmp_dir}/table", f"{tmp_dir}/table-2"
    for path in (table, other):
        spark.range(5).write.parquet(path)
    stored = spark.read.parquet(table)
    files = [f"file:///elsewhere/day={k % 7}/part-{k}.parquet" for k in range(3000)]  # made up, listed before the table's
    listed = type(stored).inputFiles
    monkeypatch.setattr(type(stored), "inputFiles", lambda df: files + listed(df))
    with pytest.raises(ValueError, match="would delete"):
        sinks.write_table(stored, table)
    assert spark.read.parquet(table).count() == 5
    assert sinks.write_table(stored, other) == "written"
