"""Early warning signs: sequences of log messages that tend to come before a pod's bursts of critical logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.functions.columns import message_template
from logsieve.functions.rules import DEFAULT_RULES, TriageRules
from logsieve.operators.timeline import critical_bursts

_MICROS = 1_000_000
_CASE = ["incident", "side"]


def _histories(df: DataFrame, bursts: DataFrame, rules: TriageRules, minutes: int, control_hours: int) -> DataFrame:
    """``incident``, ``side`` (history or control), ``template`` and ``at``, one row per message before an incident.

    ``at`` gives the order: the instant, then the template, then the number of
    the copy. More than three copies of one message at one instant tell nothing more.
    """
    width = minutes * 60 * _MICROS
    stretch = lambda at: F.call_function("div", at, F.lit(width))
    start = F.unix_micros("burst_start")
    incident = F.struct("k8s_pod_name", "burst_start").alias("incident")
    ends = F.array(F.struct(F.lit("history").alias("side"), start.alias("end")), F.struct(F.lit("control").alias("side"), (start - control_hours * 3600 * _MICROS).alias("end")))
    # A window of one stretch's length touches two stretches, so rows meet it by equality.
    wanted = bursts.select(incident, "k8s_pod_name", F.inline(ends)).select(
        "*", F.explode(F.array(stretch(F.col("end")) - 1, stretch(F.col("end")))).alias("stretch")
    )
    good = ~F.coalesce(rules.critical_tier(rules.keyword_flag()), F.lit(False))
    moment = F.unix_micros("ingested_at")
    said = df.filter(good & F.col("message").isNotNull() & F.col("k8s_pod_name").isNotNull()).groupBy(
        "k8s_pod_name", moment.alias("moment"), message_template(F.col("message")).alias("template")
    ).agg(F.count(F.lit(1)).alias("copies")).withColumn("stretch", stretch(F.col("moment")))
    inside = said.join(wanted, ["k8s_pod_name", "stretch"]).filter((F.col("moment") < F.col("end")) & (F.col("moment") >= F.col("end") - width))
    copy = F.explode(F.sequence(F.lit(1), F.least(F.col("copies").cast("int"), F.lit(3)))).alias("copy")
    return inside.select(*_CASE, "template", "moment", copy).select(*_CASE, "template", F.struct("moment", "template", "copy").alias("at"))


def templates_before_incidents(
    df: DataFrame, rules: TriageRules = DEFAULT_RULES, minutes: int = 30, control_hours: int = 24, least_share: float = 0.05
) -> DataFrame:
    """Sequences of one to three message templates found before at least ``least_share`` of all incidents.

    Incidents are the bursts of ``critical_bursts``. An incident's history are
    its pod's messages outside the critical tier in the ``minutes`` before it;
    its control is a stretch as long that ended ``control_hours`` earlier. A
    sequence is contained in them if its templates occur in this order, with any
    others between. Returned: template_1, template_2, template_3 (NULL beyond the
    sequence), incident_count and control_count.

    Sequences grow from those that are frequent, since no longer one can be more
    frequent than its parts. Each is followed by the earliest place where it can
    end, so a history is never gathered in one row.
    """
    bursts = critical_bursts(df, rules).checkpoint()
    least = bursts.count() * least_share
    events = _histories(df, bursts, rules, minutes, control_hours).checkpoint()

    def frequent(found: DataFrame, names: list[str]) -> DataFrame:
        """Counts per sequence, where ``found`` has one row for each case that contains it."""
        count = lambda side: F.count_if(F.col("side") == side).alias(f"{'incident' if side == 'history' else side}_count")
        return found.groupBy(names).agg(count("history"), count("control")).filter((F.col("incident_count") >= least) & (F.col("incident_count") > 0))

    def longer(found: DataFrame, name: str) -> DataFrame:
        """``found`` with one more template after each sequence, and the earliest place where that can end."""
        later = events.select(*_CASE, F.col("template").alias(name), F.col("at").alias("next"))
        return found.join(later, _CASE).filter(F.col("next") > F.col("at")).groupBy(
            *[c for c in found.columns if c != "at"], name
        ).agg(F.min("next").alias("at"))

    names = ["template_1", "template_2", "template_3"]
    found = events.groupBy(*_CASE, F.col("template").alias(names[0])).agg(F.min("at").alias("at"))
    results = []
    for length in (1, 2, 3):
        if length > 1:
            found = longer(found, names[length - 1]).checkpoint()
        counts = frequent(found, names[:length]).checkpoint()
        missing: list[Column] = [F.lit(None).cast("string").alias(name) for name in names[length:]]
        results.append(counts.select(*names[:length], *missing, "incident_count", "control_count"))
        found = found.join(counts.select(names[:length]), names[:length], "left_semi")
        if length == 1:
            events = events.join(counts.select(F.col(names[0]).alias("template")), "template", "left_semi").checkpoint()
    return results[0].union(results[1]).union(results[2])
