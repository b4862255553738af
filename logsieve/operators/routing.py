"""Level filters and tier routing.

All filters are plain column predicates, so on a Parquet input they reach the
scan as pushed filters and on a stream they run per micro-batch unchanged.
The tier routes need the keyword flag; when the frame has no flag column yet
it is computed inline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.functions.rules import DEFAULT_RULES, TriageRules


def _flag(df: DataFrame, rules: TriageRules) -> Column:
    return rules.flag() if rules.flag_column in df.columns else rules.keyword_flag()


def filter_critical_levels(df: DataFrame, rules: TriageRules = DEFAULT_RULES) -> DataFrame:
    """Rows whose level is a critical spelling; the message plays no part."""
    return df.filter(rules.is_critical_level())


def filter_warning_levels(df: DataFrame, rules: TriageRules = DEFAULT_RULES) -> DataFrame:
    """Rows whose level is a warning spelling. This is the warning tier."""
    return df.filter(rules.is_warning_level())


def filter_sample_levels(df: DataFrame, rules: TriageRules = DEFAULT_RULES) -> DataFrame:
    """Rows whose level is an info, debug or trace spelling; the message plays no part."""
    return df.filter(rules.is_sample_level())


def route_critical(df: DataFrame, rules: TriageRules = DEFAULT_RULES) -> DataFrame:
    """The critical tier: a critical level, or a flag that is true."""
    return df.filter(rules.critical_tier(_flag(df, rules)))


def route_warning(df: DataFrame, rules: TriageRules = DEFAULT_RULES) -> DataFrame:
    """The warning tier."""
    return filter_warning_levels(df, rules)


def route_sample(df: DataFrame, rules: TriageRules = DEFAULT_RULES) -> DataFrame:
    """The sample tier: a sample level and a flag that is false (a NULL flag is not)."""
    return df.filter(rules.sample_tier(_flag(df, rules)))


def route_tiers(df: DataFrame, rules: TriageRules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """Tier name to filtered frame; tiers overlap and do not cover every row."""
    return {
        "critical": route_critical(df, rules),
        "warning": route_warning(df, rules),
        "sample": route_sample(df, rules),
    }


def tier_membership(df: DataFrame, rules: TriageRules = DEFAULT_RULES, keep: list[str] | None = None) -> DataFrame:
    """Each row with in_critical, in_warning, in_sample (never NULL) and tier_count."""
    preds = rules.tier_predicates(_flag(df, rules))
    flags = {f"in_{name}": F.coalesce(p, F.lit(False)) for name, p in preds.items()}
    cols = [F.col(c) for c in (keep if keep is not None else df.columns)]
    out = df.select(*cols, *[v.alias(k) for k, v in flags.items()])
    count = sum((F.col(k).cast("int") for k in flags), F.lit(0))
    return out.withColumn("tier_count", count.cast("int"))


def unrouted_logs(df: DataFrame, rules: TriageRules = DEFAULT_RULES) -> DataFrame:
    """Rows in no tier: counted by the triage but written only to all_logs."""
    preds = rules.tier_predicates(_flag(df, rules))
    in_any = F.coalesce(preds["critical"], F.lit(False)) | F.coalesce(preds["warning"], F.lit(False)) | F.coalesce(
        preds["sample"], F.lit(False)
    )
    return df.filter(~in_any)
