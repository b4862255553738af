"""Published versions, evolving batches, day corrections and reconciliation. All export rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fixtures import FLAT, write
from logsieve.operators import quality
from logsieve.plans import backfill, erasure, evolving, incremental, publish, upkeep
from logsieve.sources import readers

T0 = dt.datetime(2026, 11, 9, 6, 0, tzinfo=dt.timezone.utc)


def ids(df) -> list:
    return sorted(r["log_id"] for r in df.collect())


@pytest.fixture()
def two_sources(spark, tmp_dir):
    paths = [os.path.join(tmp_dir, name) for name in ("old", "new")]
    for path, names in zip(paths, (["a", "b"], ["c"])):
        spark.createDataFrame([(n,) for n in names], "log_id string").write.parquet(path)
    return *paths, os.path.join(tmp_dir, "table")


def test_a_reload_that_fails_at_any_step_keeps_the_old_rows(spark, two_sources, monkeypatch):
    old, new, table = two_sources
    with pytest.raises(FileNotFoundError):
        publish.scan_published(spark, table)
    reader = publish.reload_table(spark, old, table)
    with pytest.raises(Exception, match="made-up"):
        publish.reload_table(spark, new, table, prepare=lambda rows: rows.withColumn("x", F.raise_error(F.lit("made-up")).cast("string")))
    assert ids(publish.scan_published(spark, table)) == ["a", "b"]
    with monkeypatch.context() as stopped:  # the whole version is written, but the last step fails
        stopped.setattr(publish, "publish", lambda *_: (_ for _ in ()).throw(OSError("made-up")))
        with pytest.raises(OSError):
            publish.reload_table(spark, new, table)
    assert ids(publish.scan_published(spark, table)) == ["a", "b"]
    assert ids(publish.reload_table(spark, new, table)) == ["c"]
    assert ids(reader) == ["a", "b"], "a query that began before the reload can finish"
    assert [ids(spark.read.parquet(v)) for v in publish.superseded_versions(spark, table)] == [["a", "b"]]
    with pytest.raises(ValueError, match="overlaps"):
        publish.reload_table(spark, table, table)


def test_versions_sort_in_the_order_they_were_published(spark, tmp_dir):
    made = []
    for _ in range(12):
        made.append(publish.new_version(spark, tmp_dir))
        publish.publish(spark, tmp_dir, made[-1])
    assert publish.published_versions(spark, tmp_dir) == made


def test_tiers_of_one_run_are_published_together(spark, tmp_dir):
    first, second, out = (os.path.join(tmp_dir, name) for name in ("first", "second", "out"))
    write(first, "f.json", FLAT)
    write(second, "f.json", [r | {"level": "Info", "message": "fine"} for r in FLAT])
    publish.triage_and_publish(spark, first, out, instant=T0)
    before = publish.read_together(spark, out)
    publish.triage_and_publish(spark, second, out, instant=T0)
    counts = lambda tables: {name: rows.count() for name, rows in tables.items()}
    assert counts(publish.read_together(spark, out)) == {"all_logs": 2, "critical_logs": 0, "warning_logs": 0, "sample_logs": 2}
    assert counts(before) == {"all_logs": 2, "critical_logs": 1, "warning_logs": 1, "sample_logs": 1}


def test_batches_with_other_columns_and_types_read_as_one_table(spark, tmp_dir):
    batches = {
        "one": [{"log_id": "1", "level": "ERROR", "message": "x", "status": 503, "took": 1, "more": {"a": 1}}],
        "two": [{"log_id": "2", "level": "Info", "message": "ok", "status": "n/a", "took": 2.5, "pod.name": "p", "more": "text"}],
        "three": [{"log_id": "3", "status": 200, "level": None}],
        "four": [{"log_id": "4", "level": "ERROR", "message": "y", "status": 500, "took": 3, "more": {"a": 2}}],
    }
    out = os.path.join(tmp_dir, "out")
    for name, rows in batches.items():
        write(os.path.join(tmp_dir, name), "f.json", rows)
        for _ in range(2):  # a finished batch is not appended again
            evolving.append_exports(spark, os.path.join(tmp_dir, name), out, name, instant=T0)
    rows = {r["log_id"]: r for r in evolving.scan_evolving(spark, out).collect()}
    assert [rows[k]["status"] for k in "1234"] == ["503", "n/a", "200", "500"]
    assert [rows[k]["took"] for k in "1234"] == [1.0, 2.5, None, 3.0]
    assert [rows[k]["more"] for k in "1234"] == ['{"a":1}', "text", None, '{"a":2}']
    assert [rows[k]["pod_name"] for k in "1234"] == [None, "p", None, None]
    assert ids(evolving.scan_evolving(spark, out, "critical_logs")) == ["1", "4"]
    assert ids(evolving.scan_evolving(spark, out, "sample_logs")) == ["2"]
    with pytest.raises(FileNotFoundError):
        evolving.scan_evolving(spark, out, "warning_logs")


def test_an_unfinished_batch_is_not_read(spark, tmp_dir, monkeypatch):
    src, out = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "out")
    write(src, "f.json", FLAT)
    evolving.append_exports(spark, src, out, "one", instant=T0)
    from logsieve.plans import incremental
    with monkeypatch.context() as stopped:
        stopped.setattr(incremental, "_mark_finished", lambda *_: (_ for _ in ()).throw(OSError("made-up")))
        with pytest.raises(OSError):
            evolving.append_exports(spark, src, out, "two", instant=T0)
    assert evolving.scan_evolving(spark, out).count() == len(FLAT)
    evolving.append_exports(spark, src, out, "two", instant=T0)
    assert evolving.scan_evolving(spark, out).count() == 2 * len(FLAT)


def test_a_backfill_replaces_one_day_only(spark, tmp_dir):
    src, fixed, out = (os.path.join(tmp_dir, name) for name in ("src", "fixed", "out"))
    record = lambda k, level, day: {"log_id": k, "level": level, "message": "m", "time": "", "k8s.pod.name": "p", "ingested_at": f"2026-11-0{day}T23:59:59.9Z"}
    write(src, "f.json", [record("a", "ERROR", 3), record("b", "ERROR", 4), record("c", "WARN", 4), record("d", "WARN", 5), record("e", "Info", 5)])
    write(fixed, "f.json", [record("B", "Info", 4), record("stray", "Info", 5)])
    backfill.triage_by_day(spark, src, out, instant=T0)
    stamps = lambda: {(r["log_id"], r["processed_at"]) for r in readers.scan_tier(spark, out).collect() if r["log_id"] != "B"}
    before = {s for s in stamps() if s[0] not in "bc"}
    for _ in range(2):
        backfill.backfill_day(spark, fixed, out, dt.date(2026, 11, 4), instant=T0 + dt.timedelta(days=1))
        assert stamps() == before
        tiers = {name: ids(readers.scan_tier(spark, out, name)) for name in ("all_logs", "critical_logs", "warning_logs", "sample_logs")}
        assert tiers == {"all_logs": ["B", "a", "d", "e"], "critical_logs": ["a"], "warning_logs": ["d"], "sample_logs": ["B", "e"]}
    assert {(r.table_name, r.day.day): r.row_count for r in backfill.rows_by_day(spark, out).collect()}["sample_logs", 4] == 1


def test_erasure_removes_only_rows_that_name_a_person(spark, tmp_dir):
    src, out = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "out")
    said = {  # made-up user numbers
        "a": ("user 12345678 failed", 3), "b": ("usuario 12345678: ok", 3), "c": ("id 123456789", 3), "d": (None, 3), "e": ("user 12345678", 4), "f": ("12345679", 5),
        "g": ("user 12345678", None),
    }
    write(src, "f.json", [
        {"log_id": k, "level": "Info", "message": m, "time": "", "k8s.pod.name": "p", "ingested_at": f"2026-11-0{day}T10:00:00Z" if day else "?"}
        for k, (m, day) in said.items()
    ])
    backfill.triage_by_day(spark, src, out, instant=T0)
    numbers = spark.createDataFrame([("12345678",), ("12345678",), ("99999999",)], "number string")
    for erased in (4, 0):
        report = {r.table_name: (r.row_count, r.erased_count) for r in erasure.erase_people(spark, out, numbers).collect()}
        assert report["all_logs"] == (3, erased)
        assert ids(readers.scan_tier(spark, out)) == ["c", "d", "f"]
        assert ids(readers.scan_tier(spark, out, "sample_logs")) == ["c", "f"]


def test_reconciliation_counts_copies(spark):
    draw = random.Random(5)
    some = lambda n: [(draw.choice("fg"), draw.choice(("x", "X", "", None)), draw.choice(("x", None)), draw.choice((1, None))) for _ in range(n)]
    exported, stored = some(200), some(170) + [("h", "x", "x", 1)]
    columns = "export_file string, `a.b` string, c string, d int"
    found = quality.reconcile(spark.createDataFrame(exported, columns), spark.createDataFrame(stored, columns).withColumn("processed_at", F.lit(1)))
    out, kept = Counter(exported), Counter(stored)
    total = lambda counts, file: sum(n for row, n in counts.items() if row[0] == file)
    assert {tuple(r) for r in found.collect()} == {
        (f, total(out, f), total(kept, f), total(out - kept, f), total(kept - out, f)) for f in "fgh"
    }


def test_upkeep_keeps_the_last_days_in_few_files(spark, tmp_dir):
    appended, later, kept = (os.path.join(tmp_dir, name) for name in ("appended", "later", "kept"))
    days = ["2026-11-01T23:59:59.999999Z", "2026-11-02T00:00:00Z", "2026-11-03T12:00:00Z", "2026-11-04T00:00:00Z", None, "no time"]
    for k, day in enumerate(days):
        rows = [r | {"log_id": f"{k}-{n}", "ingested_at": day} for n, r in enumerate([*FLAT, FLAT[0]])]
        write(os.path.join(tmp_dir, "exports"), f"{k}.json", rows)
    incremental.incremental_triage(spark, os.path.join(tmp_dir, "exports"), appended)
    before = {name: readers.scan_tier(spark, appended, name) for name in readers.ALLOWED_TABLES}
    report = {r.table_name: r for r in upkeep.expire_and_compact(spark, appended, kept, days=3).collect()}
    after = publish.read_together(spark, kept)
    plain = lambda rows: Counter(map(repr, rows.select(sorted(rows.columns)).collect()))
    for name, rows in before.items():
        assert plain(after[name]) == plain(rows.filter(F.col("ingested_at").isin(days[1:4])))
        assert report[name].row_count == after[name].count() > 0
        assert report[name].files_after == 1 < report[name].files_before == len(rows.inputFiles())
    assert report["all_logs"].oldest_ingested_at == dt.datetime(2026, 11, 2)

    again = upkeep.expire_and_compact(spark, publish.published_path(spark, kept), kept, days=3)
    assert {r.table_name: r.row_count for r in again.collect()} == {name: r.row_count for name, r in report.items()}
    write(os.path.join(tmp_dir, "new"), "n.json", [FLAT[0] | {"log_id": "n", "ingested_at": "2026-11-05T01:00:00Z"}])
    incremental.incremental_triage(spark, os.path.join(tmp_dir, "new"), later)
    upkeep.expire_and_compact(spark, [publish.published_path(spark, kept), later], kept, days=3)
    assert {i.split("-")[0] for i in ids(publish.read_together(spark, kept)["all_logs"])} == {"2", "3", "n"}


def test_upkeep_of_tables_without_times_or_rows(spark, tmp_dir):
    spark.createDataFrame([("a", None)], "log_id string, ingested_at string").write.parquet(f"{tmp_dir}/t/all_logs")
    spark.createDataFrame([], "log_id string, ingested_at timestamp").write.parquet(f"{tmp_dir}/t/critical_logs")
    found = upkeep.expire_and_compact(spark, f"{tmp_dir}/t", f"{tmp_dir}/kept", days=1).collect()
    assert [(r.table_name, r.row_count, r.newest_ingested_at, r.files_after) for r in found] == [("all_logs", 1, None, 1), ("critical_logs", 0, None, 1)]
    with pytest.raises(ValueError):
        upkeep.expire_and_compact(spark, f"{tmp_dir}/t", f"{tmp_dir}/kept", days=0)
    with pytest.raises(FileNotFoundError):
        upkeep.expire_and_compact(spark, f"{tmp_dir}/none", f"{tmp_dir}/kept", days=1)
