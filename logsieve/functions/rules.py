"""Triage rules: the level vocabularies, the alarm keywords and the tier predicates.

Every tier filter, count and membership flag in the library is built from the
predicates here, so a row is routed the same way whether it is being written to
a tier table, counted in a summary or marked in a membership report.

Routing semantics (all three-valued, as SQL evaluates them):

* critical tier: level is a critical spelling OR the keyword flag is true;
* warning tier: level is a warning spelling (the message plays no part);
* sample tier: level is an info/debug/trace spelling AND the flag is false.

A row can therefore sit in both the critical and the warning tier, and rows
with an unlisted level and no keyword (or a NULL message) sit in none.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Level spellings matched exactly (case-sensitive, untrimmed), in this order.
CRITICAL_LEVELS: tuple[str, ...] = (
    "Critical", "Error", "Fatal", "CRITICAL", "ERROR", "FATAL", "Severe", "SEVERE",
)
WARNING_LEVELS: tuple[str, ...] = ("Warning", "Warn", "WARNING", "WARN")
SAMPLE_LEVELS: tuple[str, ...] = ("Info", "Debug", "Trace", "INFO", "DEBUG", "TRACE")

# Alarm keywords, matched as unanchored substrings with ASCII case ignored.
ALARM_KEYWORDS: tuple[str, ...] = (
    "error", "exception", "failed", "failure", "critical", "fatal",
    "crash", "panic", "timeout", "refused", "denied", "unauthorized",
)

TIER_NAMES: tuple[str, ...] = ("critical", "warning", "sample")
TIER_TABLES: tuple[str, ...] = ("critical_logs", "warning_logs", "sample_logs")
ALL_LOGS_TABLE = "all_logs"
# Table names that the inspection job accepts; all four that triage writes.
ALLOWED_TABLES: tuple[str, ...] = ("all_logs", "critical_logs", "warning_logs", "sample_logs")

FLAG_COLUMN = "has_critical_pattern"
PROCESSED_AT = "processed_at"
PROCESSING_DATE = "processing_date"

# Java regular expressions fold only ASCII letters under (?i) unless
# UNICODE_CASE is also given, which is exactly the matching the flag needs.
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def keyword_pattern(keywords: tuple[str, ...] = ALARM_KEYWORDS) -> str:
    """The unanchored, ASCII-case-insensitive alternation used for the flag."""
    return "(?i)(" + "|".join(keywords) + ")"


def ascii_lower(col: Column) -> Column:
    """Lower-case ASCII letters only; every other character is left as it is."""
    return F.translate(col, _ASCII_UPPER, _ASCII_LOWER)


def ascii_upper(col: Column) -> Column:
    """Upper-case ASCII letters only; every other character is left as it is."""
    return F.translate(col, _ASCII_LOWER, _ASCII_UPPER)


@dataclass(frozen=True)
class TriageRules:
    """Level lists, keywords and column names that define the three tiers."""

    critical_levels: tuple[str, ...] = CRITICAL_LEVELS
    warning_levels: tuple[str, ...] = WARNING_LEVELS
    sample_levels: tuple[str, ...] = SAMPLE_LEVELS
    keywords: tuple[str, ...] = ALARM_KEYWORDS
    level_column: str = "level"
    message_column: str = "message"
    flag_column: str = FLAG_COLUMN
    preview_columns: tuple[str, ...] = field(
        default=("log_id", "level", "message", "time", "k8s_pod_name")
    )

    # -- level membership ------------------------------------------------
    def _level(self) -> Column:
        # A numeric level (older exporters) is compared as text, so that the
        # string lists never force a failing cast under ANSI mode.
        return F.col(self.level_column).cast("string")

    def is_critical_level(self) -> Column:
        return self._level().isin(*self.critical_levels)

    def is_warning_level(self) -> Column:
        return self._level().isin(*self.warning_levels)

    def is_sample_level(self) -> Column:
        return self._level().isin(*self.sample_levels)

    # -- keyword flag ----------------------------------------------------
    def keyword_flag(self) -> Column:
        """True when the message holds any keyword; NULL for a NULL message."""
        return F.col(self.message_column).cast("string").rlike(keyword_pattern(self.keywords))

    def flag(self) -> Column:
        """The stored flag column when present, the computed expression otherwise."""
        return F.col(self.flag_column)

    # -- tier predicates over an enriched frame (flag column present) ----
    def critical_tier(self, flag: Column | None = None) -> Column:
        f = self.flag() if flag is None else flag
        return self.is_critical_level() | (f == F.lit(True))

    def warning_tier(self) -> Column:
        return self.is_warning_level()

    def sample_tier(self, flag: Column | None = None) -> Column:
        f = self.flag() if flag is None else flag
        return self.is_sample_level() & (f == F.lit(False))

    def tier_predicates(self, flag: Column | None = None) -> dict[str, Column]:
        """Tier name to predicate, in the canonical order."""
        return {
            "critical": self.critical_tier(flag),
            "warning": self.warning_tier(),
            "sample": self.sample_tier(flag),
        }


DEFAULT_RULES = TriageRules()
