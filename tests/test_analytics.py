"""Reports without exact SQL, checked against brute force, error bounds or held-out accuracy."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from logsieve.functions.columns import message_template
from logsieve.functions.rules import DEFAULT_RULES
from logsieve.operators import incidents, models, precursors, text, timeline
from logsieve.plans import warehouse


@pytest.fixture(scope="module")
def logs(spark, sf001):
    return spark.read.parquet(f"{sf001}/log_records.parquet")


def critical_rows(logs):
    crit = DEFAULT_RULES.critical_tier(DEFAULT_RULES.keyword_flag())
    return logs.filter(crit).select("log_id", "k8s_pod_name", "trace_id", "service", "ingested_at").collect()


def test_bursts_match_a_sequential_scan(logs):
    by_pod = defaultdict(list)
    for r in critical_rows(logs):
        if r["k8s_pod_name"] is not None:
            by_pod[r["k8s_pod_name"]].append(r["ingested_at"])
    want = set()
    for pod, ts in by_pod.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() <= 300:
                n += 1
            else:
                if n >= 5:
                    want.add((pod, start, prev, n))
                start, n = t, 1
            prev = t
        if n >= 5:
            want.add((pod, start, prev, n))
    got = {(r["k8s_pod_name"], r["burst_start"], r["burst_end"], r["log_count"])
           for r in timeline.critical_bursts(logs).collect()}
    assert got == want


def test_gap_sessions_handle_gaps_exactly_at_the_limit(spark):
    import datetime as dt

    base = dt.datetime(2026, 11, 2, 0, 0, 0)
    times = [0, 300, 600, 901, 1201, 1201]
    df = spark.createDataFrame([("p", base + dt.timedelta(seconds=s)) for s in times], "k string, ts timestamp")
    got = sorted((r["log_count"], r["session_start"]) for r in timeline.gap_sessions(df, "k", "ts", 300).collect())
    assert got == [(3, base), (3, base + dt.timedelta(seconds=901))]


def test_incident_groups_match_union_find(logs):
    crit = DEFAULT_RULES.critical_tier(DEFAULT_RULES.keyword_flag())
    rows = logs.distinct().filter(crit & F.col("log_id").isNotNull()).collect()
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb

    by_trace = defaultdict(list)
    by_pod = defaultdict(list)
    for i, r in enumerate(rows):
        if r["trace_id"] is not None:
            by_trace[r["trace_id"]].append(i)
        if r["k8s_pod_name"] is not None:
            by_pod[r["k8s_pod_name"]].append(i)
    for ids in by_trace.values():
        for i in ids[1:]:
            union(ids[0], i)
    for ids in by_pod.values():
        ids.sort(key=lambda i: rows[i]["ingested_at"])
        for a, b in zip(ids, ids[1:]):
            if (rows[b]["ingested_at"] - rows[a]["ingested_at"]).total_seconds() <= 60:
                union(a, b)
    members = defaultdict(list)
    for i in range(len(rows)):
        members[find(i)].append(rows[i])
    want = sorted(
        (
            min(r["log_id"] for r in g),
            len(g),
            len({r["k8s_pod_name"] for r in g} - {None}),
            min(r["ingested_at"] for r in g),
            max(r["ingested_at"] for r in g),
        )
        for g in members.values()
        if len(g) >= 2
    )
    got = sorted(tuple(r) for r in incidents.trace_incident_groups(logs).collect())
    assert got == want


def test_approx_distinct_pods_within_five_percent(logs):
    exact = {r["level"]: r["n"] for r in logs.groupBy("level").agg(F.countDistinct("k8s_pod_name").alias("n")).collect()}
    approx = {r["level"]: r["approx_pods"] for r in text.approx_distinct_pods_per_level(logs).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert (approx[k] == 0) if n == 0 else abs(approx[k] - n) <= 0.05 * n, (k, n, approx[k])


def test_length_quantiles_within_rank_tolerance(logs):
    got = {r["tier"]: r for r in text.approx_message_length_quantiles(logs).collect()}
    assert set(got) == {"critical", "warning", "sample"}
    tiers = DEFAULT_RULES.tier_predicates(DEFAULT_RULES.keyword_flag())
    for tier, pred in tiers.items():
        lengths = sorted(r[0] for r in logs.filter(F.col("message").isNotNull() & pred)
                         .select(F.length("message")).collect())
        n = len(lengths)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[tier][col]
            assert v in set(lengths)
            lo = sum(1 for x in lengths if x < v)
            hi = sum(1 for x in lengths if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (tier, q, v)


def test_heavy_hitters_cover_frequent_templates(logs):
    counts = (logs.filter(F.col("message").isNotNull()).groupBy(message_template(F.col("message")).alias("t")).count())
    total = logs.filter(F.col("message").isNotNull()).count()
    frequent = {r["t"] for r in counts.filter(F.col("count") > 0.02 * total).collect()}
    top = {r["template"] for r in text.heavy_hitter_templates(logs).collect()}
    assert frequent <= top


def test_template_mining_templates_match_their_messages(logs):
    mined = models.log_template_mining(logs).join(logs.select("log_id", "message"), "log_id")
    rows = mined.filter(F.col("message").isNotNull()).limit(3000).collect()
    assert rows
    for r in rows:
        masked = _mask(r["message"])
        pattern = "^" + " ".join("[^ ]*" if tok == "<*>" else re.escape(tok) for tok in r["template"].split(" ")) + "$"
        assert re.match(pattern, masked, flags=re.S), (r["template"], masked)
    assert mined.filter(F.col("message").isNotNull() & F.col("template").isNull()).count() == 0


def _mask(message):
    out = re.sub(r"(?<![0-9a-f])(?=[a-f]*[0-9])[0-9a-f]{8,}(?![0-9a-f])", "<h>", message)
    return re.sub(r"[0-9]+", "<n>", out)


def test_anomaly_scores_rank_rare_templates_higher(logs):
    scored = models.message_anomaly_scores(logs).filter(F.col("template").isNotNull())
    rows = scored.select("template_count", "anomaly_score").distinct().collect()
    for r in rows:
        assert 0.0 <= r["anomaly_score"] <= 1.0
    ordered = sorted(rows, key=lambda r: r["template_count"])
    scores = [r["anomaly_score"] for r in ordered]
    assert scores == sorted(scores, reverse=True)
    assert scored.count() == logs.filter(F.col("message").isNotNull()).count()


def test_connected_components_on_a_chain(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("x", "y"), ("c", "d")], "src string, dst string")
    got = {r["node"]: r["label"] for r in incidents.connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x"}


def test_a_long_chain_needs_few_steps(spark, monkeypatch):
    frame = type(spark.range(1))
    steps, checkpoint = [], frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *a: steps.append(1) or checkpoint(df, *a))
    chain = spark.range(1000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    labels = incidents.connected_components(chain)
    assert len(steps) <= 15
    assert labels.agg(F.count("node"), F.max("label")).first()[:] == (1001, 0)


def test_components_of_a_random_graph(spark):
    draw = random.Random(3)
    edges = [(draw.randrange(400), draw.randrange(400)) for _ in range(260)]
    label = {n: n for e in edges for n in e if e[0] != e[1]}
    for _ in range(400):
        for a, b in edges:
            if a != b:
                label[a] = label[b] = min(label[a], label[b])
    got = {r["node"]: r["label"] for r in incidents.connected_components(spark.createDataFrame(edges, "src int, dst int")).collect()}
    assert got == label


def test_ranges_of_hours_are_estimated_from_sketches(spark, logs, sf001):
    found = {r["range_end"]: r for r in warehouse.hourly_pod_sketches(spark, sf001).collect()}
    rows = logs.select("ingested_at", "k8s_pod_name", "trace_id").toPandas()
    hours = rows["ingested_at"].dt.floor("h")
    assert len(found) == (hours.max() - hours.min()) / pd.Timedelta("1h") + 1
    for end, estimate in found.items():
        inside = rows[(hours < end) & (hours >= end - pd.Timedelta("24h"))]
        for column, name in (("k8s_pod_name", "approx_pods"), ("trace_id", "approx_traces")):
            exact = inside[column].nunique()
            assert abs(estimate[name] - exact) <= math.ceil(exact * 0.05)


def test_hours_without_rows_have_no_distinct_values(spark):
    rows = spark.sql("SELECT timestamp_seconds(h * 3600) AS ingested_at, 'p' AS k8s_pod_name, CAST(NULL AS STRING) AS trace_id FROM VALUES (0), (5) t(h)")
    found = timeline.distinct_in_ranges(timeline.hourly_sketches(rows), {"k8s_pod_name": "pods", "trace_id": "traces"}, hours=2)
    assert [tuple(r)[1:] for r in found.orderBy("range_end").collect()] == [(1, 0), (1, 0), (0, 0), (0, 0), (0, 0), (1, 0)]


@pytest.mark.skipif(not os.environ.get("TEST_DATA_DIR"), reason="needs the stored tables")
def test_incident_classifier_beats_the_keyword_flag(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    logs = spark.read.parquet(f"{tables}/log_records.parquet")
    labels = spark.read.parquet(f"{tables}/triage_labels.parquet")
    model = models.incident_classifier(logs, labels)
    assert model.heldout_count >= 500
    assert model.heldout_auc >= 0.72
    assert model.heldout_auc >= model.keyword_auc + 0.05
    scores = model.scores
    assert scores.count() == logs.select("log_id").distinct().count()
    bad = scores.filter((F.col("incident_score") < 0) | (F.col("incident_score") > 1) | F.col("incident_score").isNull())
    assert bad.count() == 0


def test_heldout_split_is_the_last_fifth_in_binary_order(spark):
    ids = spark.createDataFrame([(f"id{i:03d}",) for i in range(100)] + [("ID",), ("é",)], "log_id string")
    split = {r["log_id"]: r["heldout"] for r in models.heldout_split(ids).collect()}
    ordered = sorted(split, key=lambda s: s.encode())
    cut = len(ordered) - math.floor(len(ordered) * 0.2)
    assert [split[i] for i in ordered] == [False] * cut + [True] * (len(ordered) - cut)


def test_warehouse_classifier_scores_every_id(spark, sf0001):
    scores = warehouse.incident_classifier(spark, sf0001)
    assert scores.count() == spark.read.parquet(f"{sf0001}/log_records.parquet").select("log_id").distinct().count()


def test_template_counts_match_a_python_count(spark, sf001, logs):
    rows = logs.select("message", "service").collect()
    want_rows = defaultdict(int)
    want_services = defaultdict(set)
    for r in rows:
        if r["message"] is None:
            continue
        t = _mask(r["message"])
        want_rows[t] += 1
        if r["service"] is not None:
            want_services[t].add(r["service"])
    got = {r["template"]: (r["log_count"], r["service_count"]) for r in warehouse.message_template_counts(spark, sf001).collect()}
    assert got == {t: (n, len(want_services[t])) for t, n in want_rows.items()}


def test_processing_metadata_is_one_instant_for_every_row(spark, sf001, logs):
    import datetime as dt

    from logsieve.operators import enrich

    t = dt.datetime(2026, 11, 9, 23, 30, tzinfo=dt.timezone(dt.timedelta(hours=-3)))
    out = enrich.add_processing_metadata(logs, t)
    stamps = out.select("processed_at", "processing_date").distinct().collect()
    assert len(stamps) == 1
    assert stamps[0]["processing_date"] == dt.date(2026, 11, 10)
    assert out.count() == logs.count()
    assert warehouse.add_processing_metadata(spark, sf001).select("processed_at").distinct().count() == 1


def test_sequences_before_incidents_match_brute_force(spark):
    """Made-up messages of three pods, with a burst of errors in each of many hours."""
    draw, rows = random.Random(6), []
    for pod in "pqr":
        for hour in range(30):
            start = hour * 3600 * 2
            rows += [(pod, start + 3000 + k, "ERROR", "boom") for k in range(5)]
            for _ in range(draw.randrange(7)):
                rows += [(pod, start + 3000 - draw.choice((1, 600, 601, 1799, 1800, 1801, 2500)), "Info", draw.choice(("a", "b 1", "b 2", "c", None)))]
    logs = spark.createDataFrame(rows, "k8s_pod_name string, s long, level string, message string").withColumn("ingested_at", F.timestamp_seconds("s"))
    expected = {"incident": defaultdict(int), "control": defaultdict(int)}
    for pod in "pqr":
        said = sorted((s, re.sub("[0-9]", "<n>", m)) for p, s, level, m in rows if p == pod and level == "Info" and m is not None)
        for hour in range(30):
            for side, back in (("incident", 0), ("control", 24 * 3600)):
                end = hour * 3600 * 2 + 3000 - back
                history = [m for s, m in said if end - 1800 <= s < end]
                for pattern in {p for n in (1, 2, 3) for p in itertools.combinations(history, n)}:
                    expected[side][pattern] += 1
    found = {tuple(x for x in r[:3] if x is not None): (r.incident_count, r.control_count) for r in precursors.templates_before_incidents(logs).collect()}
    assert found == {p: (n, expected["control"][p]) for p, n in expected["incident"].items() if n >= 90 * 0.05}
    assert {len(p) for p in found} == {1, 2, 3}
