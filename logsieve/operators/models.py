"""Learned and unsupervised scores over log messages.

* ``incident_classifier``: logistic regression on hashed message tokens plus
  one-hot level, service and pod, trained on on-call labels with a held-out
  slice for an honest area under the ROC curve.
* ``message_anomaly_scores``: how rare a message's template is.
* ``log_template_mining``: templates learned by iterative merging of
  templates that differ in one token position.

All three are Spark jobs: Spark ML fits the model, and the scoring and merging
steps are joins and partially aggregated group-bys.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsieve.functions.columns import message_template
from logsieve.functions.rules import DEFAULT_RULES, TriageRules, ascii_lower
from logsieve.operators.quality import dedupe_log_records

# -- incident classifier ------------------------------------------------------

@dataclass
class IncidentModel:
    scores: DataFrame
    heldout_auc: float | None
    keyword_auc: float | None
    heldout_count: int
    train_count: int


def latest_labels(labels: DataFrame) -> DataFrame:
    """Each log_id's label from its latest judgment; on equal times the larger verdict."""
    best = labels.groupBy("log_id").agg(F.max(F.struct("labeled_at", "is_incident")).alias("b"))
    return best.select("log_id", F.col("b.is_incident").cast("double").alias("label"))


def heldout_split(ids: DataFrame, fraction: float = 0.2) -> DataFrame:
    """log_id and heldout: true for the ids that sort last ``fraction`` in binary order.

    Ids are distinct. They are dealt into ranges, and only the range that the cut
    falls in is sorted, so the cut is exact without gathering the ids anywhere.
    """
    ranged = ids.select("log_id").repartitionByRange("log_id").select("log_id", F.spark_partition_id().alias("piece")).checkpoint()
    sizes = sorted(tuple(r) for r in ranged.groupBy("piece").count().collect())
    n = sum(size for _, size in sizes)
    left = n - int(math.floor(n * fraction + 1e-9))
    if left == n:
        return ranged.select("log_id", F.lit(False).alias("heldout"))
    for piece, size in sizes:
        if left < size:
            break
        left -= size
    place = F.row_number().over(Window.partitionBy("piece").orderBy("log_id"))
    first = ranged.filter(F.col("piece") == piece).withColumn("place", place).filter(F.col("place") == left + 1).first()
    return ranged.select("log_id", (F.col("log_id") >= F.lit(first["log_id"])).alias("heldout"))


def _category(col: Column) -> Column:
    """A categorical value with NULL and the empty string given names of their own."""
    text = col.cast("string")
    return F.when(text.isNull(), F.lit("<null>")).when(text == "", F.lit("<empty>")).otherwise(text)


def _features(df: DataFrame, rules: TriageRules) -> DataFrame:
    msg = F.coalesce(F.col(rules.message_column), F.lit(""))
    tokens = F.filter(
        F.split(ascii_lower(message_template(msg)), r"[^a-z0-9<>]+"), lambda t: F.length(t) > 0
    )
    flag = F.coalesce(rules.keyword_flag(), F.lit(False)).cast("double")
    return df.select(
        "log_id",
        *[_category(F.col(c)).alias(f"f_{c}") for c in ("level", "service", "k8s_pod_name")],
        tokens.alias("f_tokens"),
        flag.alias("f_flag"),
    )


def incident_classifier(
    logs: DataFrame,
    labels: DataFrame,
    rules: TriageRules = DEFAULT_RULES,
    heldout_fraction: float = 0.2,
    num_features: int = 1 << 16,
    reg_param: float = 0.02,
    max_iter: int = 30,
) -> IncidentModel:
    """Score every distinct log_id with the probability of being a real incident."""
    records = dedupe_log_records(logs.select("log_id", "level", "message", "service", "k8s_pod_name", "ingested_at"))
    feats = _features(records, rules).checkpoint()
    known = latest_labels(labels).join(feats.select("log_id"), "log_id", "left_semi")
    split = heldout_split(known, heldout_fraction)
    labeled = known.join(split, "log_id").join(feats, "log_id").checkpoint()
    train = labeled.filter(~F.col("heldout"))
    test = labeled.filter(F.col("heldout"))

    stages = []
    cats = ["f_level", "f_service", "f_k8s_pod_name"]
    stages.append(FeatureHasher(inputCols=cats, outputCol="f_categories", numFeatures=num_features))
    stages.append(HashingTF(inputCol="f_tokens", outputCol="f_tf", numFeatures=num_features, binary=True))
    stages.append(VectorAssembler(inputCols=["f_categories", "f_tf", "f_flag"], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                                     elasticNetParam=0.0, maxIter=max_iter))
    model = Pipeline(stages=stages).fit(train)

    n_test = test.count()
    heldout_auc = keyword_auc = None
    if n_test:
        scored = model.transform(test).withColumn("score", vector_to_array("probability")[1])
        ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC")
        heldout_auc = float(ev.evaluate(scored))
        keyword_auc = float(ev.evaluate(test.withColumn("score", F.col("f_flag"))))
    scores = model.transform(feats).select(
        "log_id", vector_to_array("probability")[1].cast("double").alias("incident_score")
    )
    return IncidentModel(scores, heldout_auc, keyword_auc, n_test, train.count())


# -- anomaly scores -------------------------------------------------------------

def message_anomaly_scores(logs: DataFrame) -> DataFrame:
    """Per row: its message template, how many rows share it and a rarity score in [0, 1].

    The score is the template's surprisal, -log2(count / total), divided by
    log2(total): 0 for a template every row shares, 1 for a template seen once.
    NULL messages get NULL scores.
    """
    rows = logs.select("log_id", "service", "message").withColumn("template", message_template(F.col("message")))
    counts = rows.filter(F.col("template").isNotNull()).groupBy("template").agg(F.count(F.lit(1)).alias("template_count"))
    counts = counts.checkpoint()
    total = counts.agg(F.sum("template_count").alias("t")).first()["t"] or 0
    scored = rows.join(counts, "template", "left")
    denom = math.log2(total) if total > 1 else 1.0
    surprisal = -F.log2(F.col("template_count") / F.lit(float(max(total, 1))))
    return scored.select(
        "log_id", "service", "template", "template_count",
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), surprisal / F.lit(denom))).alias("anomaly_score"),
    )


# -- template mining ------------------------------------------------------------

WILDCARD = "<*>"


def _merge_round(templates: DataFrame, max_wildcard_share: float) -> DataFrame:
    """One merging round over (template, n): each template that joins a group, and its ``new_template``.

    A template's hash is the exclusive or of a hash per position and token.
    Taking one position out again gives the key of the group of templates that
    differ only there, so a template costs as much as it has tokens.
    """
    split = templates.select(
        F.monotonically_increasing_id().alias("id"), "template", "n", F.split("template", " ").alias("tokens")
    ).checkpoint()
    hashed = split.select(
        "id", "n", F.transform("tokens", lambda t, i: F.struct(F.xxhash64(i, t).alias("h"), (t == WILDCARD).alias("wild"))).alias("at")
    ).select(
        "id", "n", "at", F.size("at").alias("length"),
        F.aggregate("at", F.lit(0).cast("long"), lambda total, x: total.bitwiseXOR(x["h"])).alias("whole"),
        F.size(F.filter("at", lambda x: x["wild"])).alias("wildcards"),
    )
    places = hashed.select("id", "n", "length", "whole", "wildcards", F.posexplode("at").alias("i", "x"))
    allowed = F.col("wildcards") + F.when(F.col("x.wild"), 0).otherwise(1) <= max_wildcard_share * F.col("length")
    keyed = places.filter(allowed).select(
        "id", "n", "i", F.xxhash64("length", "i", F.col("whole").bitwiseXOR(F.col("x.h"))).alias("key")
    )
    groups = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.sum("n").alias("weight")).filter("members > 1")
    best = keyed.join(groups, "key").groupBy("id").agg(F.max(F.struct("weight", "key", "i"))["i"].alias("place"))
    masked = F.transform("tokens", lambda t, i: F.when(i == F.col("place"), F.lit(WILDCARD)).otherwise(t))
    return split.join(best, "id").select("template", F.array_join(masked, " ").alias("new_template")).checkpoint()


def log_template_mining(logs: DataFrame, max_wildcard_share: float = 0.5) -> DataFrame:
    """Per row: a learned template_id and template text.

    Messages are masked (hex ids, numbers) and split into tokens; then, round
    after round, templates of equal length that differ only in one position are
    merged into one with a wildcard there, while at most ``max_wildcard_share``
    of a template's tokens are wildcards. A template joins the largest group
    it qualifies for, so each round leaves fewer templates, and rounds stop
    when nothing merges. No pairs of templates are ever compared.
    """
    rows = logs.select("log_id", "message").withColumn("masked", message_template(F.col("message")))
    base = rows.filter(F.col("masked").isNotNull()).groupBy("masked").agg(F.count(F.lit(1)).alias("n"))
    current = base.select(
        F.col("masked").alias("source"), F.col("masked").alias("template"), "n"
    ).checkpoint()
    while True:
        mapping = _merge_round(current.groupBy("template").agg(F.sum("n").alias("n")), max_wildcard_share)
        if mapping.isEmpty():
            break
        current = current.join(mapping, "template", "left").select(
            "source", F.coalesce("new_template", "template").alias("template"), "n"
        ).checkpoint()
    final = current.select(F.col("source").alias("masked"), "template").withColumn(
        "template_id", F.xxhash64("template")
    )
    return rows.join(final, "masked", "left").select("log_id", "template_id", "template")
