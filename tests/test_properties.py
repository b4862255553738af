"""Laws of the routing and renaming, checked on generated rows (Hypothesis)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logsieve.functions.rules import ALARM_KEYWORDS, CRITICAL_LEVELS, SAMPLE_LEVELS, WARNING_LEVELS
from logsieve.operators import flatten, reports, routing

LEVELS = st.one_of(
    st.none(),
    st.sampled_from(CRITICAL_LEVELS + WARNING_LEVELS + SAMPLE_LEVELS + ("error", " WARN", "Info\n", "Notice", "", "5")),
)
WORDS = st.sampled_from(ALARM_KEYWORDS + ("ok", "timed out", "failing", "IOException", "0 errors", "craſh", " "))
MESSAGES = st.one_of(st.none(), st.lists(WORDS, max_size=4).map(" ".join))
ROWS = st.lists(st.tuples(LEVELS, MESSAGES), min_size=0, max_size=40)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=ROWS)
def test_routing_laws(spark, rows):
    df = spark.createDataFrame(rows, "level string, message string")
    m = routing.tier_membership(df).collect()
    for r in m:
        assert not (r["in_sample"] and (r["in_critical"] or r["in_warning"]))
        assert r["tier_count"] == sum([r["in_critical"], r["in_warning"], r["in_sample"]])
    gap = reports.routing_gap_report(df).first()
    assert gap["total_logs"] == len(rows)
    assert gap["total_logs"] == (
        gap["critical_count"] + gap["warning_count"] + gap["sample_count"] - gap["overlap_count"] + gap["unrouted_count"]
    )
    crit_levels = routing.filter_critical_levels(df)
    assert crit_levels.exceptAll(routing.route_critical(df)).count() == 0
    assert routing.route_sample(df).exceptAll(routing.filter_sample_levels(df)).count() == 0
    counts = reports.tier_counts(df).first()
    assert counts["critical_count"] == routing.route_critical(df).count()
    assert counts["sample_count"] == routing.route_sample(df).count()


NAMES = st.lists(
    st.text(alphabet="ab._", min_size=1, max_size=4).filter(lambda s: not s.startswith("_") and "`" not in s),
    min_size=1, max_size=5, unique=True,
)


@SETTINGS
@given(names=NAMES)
def test_normalize_is_idempotent_or_raises_on_clash(spark, names):
    df = spark.createDataFrame([tuple(range(len(names)))], ", ".join(f"`{n}` int" for n in names))
    lowered = [n.replace(".", "_").lower() for n in names]
    if len(set(lowered)) < len(lowered):
        try:
            flatten.normalize_column_names(df)
        except flatten.ColumnClashError:
            return
        raise AssertionError("clash not reported")
    once = flatten.normalize_column_names(df)
    assert once.columns == [n.replace(".", "_") for n in names]
    assert flatten.normalize_column_names(once).columns == once.columns
    assert once.first() == df.first()


@SETTINGS
@given(parts=st.lists(st.tuples(st.integers(0, 50), st.integers(0, 50)), min_size=1, max_size=5))
def test_rounded_percent_is_half_up(spark, parts):
    from fractions import Fraction

    from logsieve.functions.columns import rounded_percent

    rows = [(a, a + b) for a, b in parts]
    df = spark.createDataFrame(rows, "n long, t long")
    got = [r["p"] for r in df.select(rounded_percent(F.col("n"), F.col("t")).alias("p")).collect()]
    for (n, t), p in zip(rows, got):
        if t == 0:
            assert p is None
        else:
            hundredths = Fraction(n * 10000, t)
            assert p == float(int(hundredths + Fraction(1, 2))) / 100
