"""Routing, flag and column-expression semantics on small rows built here."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from logsieve.functions import columns as C
from logsieve.functions.rules import ALARM_KEYWORDS, DEFAULT_RULES
from logsieve.operators import enrich, reports, routing, text

# Golden rows covering every cell of the routing truth table: id, level, message, flag, tiers.
GOLDEN = [
    (1, "ERROR", "disk full", False, {"critical"}),
    (2, "Severe", None, None, {"critical"}),
    (3, "Fatal", "kernel panic", True, {"critical"}),
    (4, "WARN", "slow response", False, {"warning"}),
    (5, "Warning", "connection refused", True, {"critical", "warning"}),
    (6, "Warn", None, None, {"warning"}),
    (7, "INFO", "request timed out", False, {"sample"}),
    (8, "Info", "0 errors found", True, {"critical"}),
    (9, "DEBUG", None, None, set()),
    (10, "Trace", "", False, {"sample"}),
    (11, "error", "disk full", False, set()),
    (12, "Notice", "IOEXCEPTION", True, {"critical"}),
    (13, " WARN", "slow response", False, set()),
    (14, None, "access Denied", True, {"critical"}),
    (15, None, "started", False, set()),
    (16, None, None, None, set()),
]


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame([r[:3] for r in GOLDEN], "id int, level string, message string")


def test_flag_values(golden):
    got = {r["id"]: r["has_critical_pattern"] for r in enrich.flag_critical_patterns(golden).collect()}
    assert got == {r[0]: r[3] for r in GOLDEN}


def test_tier_membership_matches_truth_table(golden):
    rows = routing.tier_membership(golden).collect()
    for r in rows:
        want = next(g[4] for g in GOLDEN if g[0] == r["id"])
        got = {t for t in ("critical", "warning", "sample") if r[f"in_{t}"]}
        assert got == want, r
        assert r["tier_count"] == len(want)


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_routes_and_filters(golden):
    assert ids(routing.route_critical(golden)) == [1, 2, 3, 5, 8, 12, 14]
    assert ids(routing.route_warning(golden)) == [4, 5, 6]
    assert ids(routing.route_sample(golden)) == [7, 10]
    assert ids(routing.filter_critical_levels(golden)) == [1, 2, 3]
    assert ids(routing.filter_sample_levels(golden)) == [7, 8, 9, 10]
    assert ids(routing.unrouted_logs(golden)) == [9, 11, 13, 15, 16]


def test_summary_counts_and_percentages(golden):
    rows = {r["tier"]: r for r in reports.segregation_summary(golden).collect()}
    assert rows["critical"]["log_count"] == 7 and rows["critical"]["pct"] == 43.75
    assert rows["warning"]["log_count"] == 3 and rows["warning"]["pct"] == 18.75
    assert rows["sample"]["log_count"] == 2 and rows["sample"]["pct"] == 12.5
    gap = reports.routing_gap_report(golden).first()
    assert gap["overlap_count"] == 1 and gap["unrouted_count"] == 5
    assert gap["total_logs"] == gap["critical_count"] + gap["warning_count"] + gap["sample_count"] - gap[
        "overlap_count"] + gap["unrouted_count"]


def test_summary_of_no_rows_has_null_percentages(spark):
    empty = spark.createDataFrame([], "level string, message string")
    rows = reports.segregation_summary(empty).collect()
    assert len(rows) == 3
    assert all(r["pct"] is None and r["log_count"] == 0 for r in rows)


@pytest.mark.parametrize(
    "message,expected",
    [
        ("0 errors", True), ("noncritical", True), ("IOException", True), ("job FAILED", True),
        ("timed out", False), ("failing", False), ("unauthorised", False),
        # Made-up near misses with non-ASCII letters: a long s and a dotted capital I.
        ("craſh", False), ("TİMEOUT", False),
        ("first line\nsecond line with Timeout", True), ("", False), (None, None),
    ],
)
def test_keyword_edges(spark, message, expected):
    df = spark.createDataFrame([(message,)], "message string")
    assert enrich.flag_critical_patterns(df).first()["has_critical_pattern"] == expected


def test_keyword_hits_count_each_keyword_once_per_row(spark):
    df = spark.createDataFrame([("failure failure",), ("IOException",), ("errors",), (None,)], "message string")
    got = {r["keyword"]: r["log_count"] for r in reports.keyword_hit_counts(df).collect()}
    assert set(got) == set(ALARM_KEYWORDS)
    assert got["failure"] == 1 and got["failed"] == 0 and got["exception"] == 1 and got["error"] == 1


def test_rounding_is_half_up_on_exact_ties(spark):
    df = spark.createDataFrame([(201, 20000), (1, 8), (1, 3), (0, 0)], "n long, t long")
    got = [r["p"] for r in df.select(C.rounded_percent(F.col("n"), F.col("t")).alias("p")).collect()]
    assert got == [1.01, 12.5, 33.33, None]


def test_truncation(spark):
    long = "x" * 90
    df = spark.createDataFrame([(long,), ("short",), (None,), ("y" * 80,)], "v string")
    got = [r["v"] for r in df.select(C.truncate_cell(F.col("v")).alias("v")).collect()]
    assert got == ["x" * 77 + "...", "short", None, "y" * 80]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-11-03T10:15:30.123Z", dt.datetime(2026, 11, 3, 10, 15, 30, 123000)),
        ("2026-11-03T10:15:30.123456Z", dt.datetime(2026, 11, 3, 10, 15, 30, 123456)),
        ("2026-11-03T12:15:30+02:00", dt.datetime(2026, 11, 3, 10, 15, 30)),
        ("2026-11-03 10:15:30", dt.datetime(2026, 11, 3, 10, 15, 30)),
        ("1793577609914", dt.datetime(2026, 11, 2, 0, 0, 9, 914000)),
        ("not-a-time", None), (" 2026-11-03T10:15:30Z", None), ("2026-13-03T10:15:30Z", None), (None, None),
    ],
)
def test_parse_event_time(spark, text, expected):
    df = spark.createDataFrame([(text,)], "time string")
    got = df.select(C.parse_event_time(F.col("time")).alias("t")).first()["t"]
    assert got == expected


def _template_by_hand(message: str) -> str:
    out, i = [], 0
    for m in re.finditer(r"[0-9a-f]+", message):
        run = m.group(0)
        out.append(message[i:m.start()])
        out.append("<h>" if len(run) >= 8 and re.search(r"[0-9]", run) else run)
        i = m.end()
    out.append(message[i:])
    return re.sub(r"[0-9]+", "<n>", "".join(out))


@pytest.mark.parametrize(
    "message",
    ["payload hash 5e0be392c98b accepted", "user 62354118 id deadbeef", "abcdefab12 x9 0xFF 12ab", "", "日本 42"],
)
def test_message_template_matches_hand_rule(spark, message):
    df = spark.createDataFrame([(message,)], "message string")
    assert df.select(C.message_template(F.col("message")).alias("t")).first()["t"] == _template_by_hand(message)


def test_status_classes(spark):
    df = spark.createDataFrame([(503,), (99,), (600,), (200,), (None,)], "c long")
    got = [r["s"] for r in df.select(C.status_class(F.col("c")).alias("s")).collect()]
    assert got == ["5xx", "other", "other", "2xx", None]


def test_numeric_levels_are_compared_as_text(spark):
    df = spark.createDataFrame([(3, "fine"), (None, "fatal")], "level long, message string")
    assert routing.route_critical(df).count() == 1


def test_rules_are_the_documented_lists():
    assert DEFAULT_RULES.critical_levels == ("Critical", "Error", "Fatal", "CRITICAL", "ERROR", "FATAL", "Severe", "SEVERE")
    assert DEFAULT_RULES.warning_levels == ("Warning", "Warn", "WARNING", "WARN")
    assert DEFAULT_RULES.sample_levels == ("Info", "Debug", "Trace", "INFO", "DEBUG", "TRACE")


def test_heavy_hitters_are_exact_top_k(spark, sf001):
    from logsieve.plans import warehouse

    logs = spark.read.parquet(f"{sf001}/log_records.parquet")
    hh = [(r["template"], r["approx_count"]) for r in text.heavy_hitter_templates(logs).collect()]
    exact = warehouse.message_template_counts(spark, sf001).orderBy(F.desc("log_count"), "template").limit(20)
    assert hh == [(r["template"], r["log_count"]) for r in exact.collect()]
