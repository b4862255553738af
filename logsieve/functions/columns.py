"""Column expressions shared by the operators.

All of them are built from Spark built-in functions so that they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PREVIEW_WIDTH = 80

# Event time text accepted by parse_event_time: ISO-8601 date, 'T' or a single
# space, hh:mm:ss, an optional fraction of up to six digits, then 'Z', an
# offset +hh:mm / -hh:mm, or nothing (read as UTC).
ISO_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?\z"
)
# Epoch milliseconds, and the last that a timestamp in microseconds can hold.
_LAST_MILLIS = (2**63 - 1) // 1000
EPOCH_MILLIS_PATTERN = r"^\d+\z"

# Message templates: runs of 8+ lower-case hex characters holding a digit
# become <h>, then the remaining digit runs become <n>.
HEX_RUN_PATTERN = r"(?<![0-9a-f])(?=[a-f]*[0-9])[0-9a-f]{8,}(?![0-9a-f])"
DIGIT_RUN_PATTERN = r"[0-9]+"

_MICROS_PER_HOUR = 3_600_000_000


def truncate_cell(col: Column, width: int = PREVIEW_WIDTH) -> Column:
    """Cut a value longer than ``width`` characters to ``width - 3`` plus '...'."""
    text = col.cast("string")
    return F.when(F.length(text) > width, F.concat(F.substring(text, 1, width - 3), F.lit("..."))).otherwise(text)


def rounded_percent(part: Column, total: Column) -> Column:
    """part * 100 / total, rounded half up to two decimals; NULL for a zero total.

    Integer arithmetic gives the hundredths exactly, so ties round the same way
    on every engine: hundredths = (part * 20000 + total) div (2 * total).
    """
    p = part.cast("long")
    t = total.cast("long")
    hundredths = F.call_function("div", p * F.lit(20000) + t, t * F.lit(2))
    return F.when(t == 0, F.lit(None).cast("double")).otherwise(hundredths.cast("double") / F.lit(100.0))


def hour_start(ts: Column) -> Column:
    """The first instant of the UTC hour holding ``ts``, independent of session time zone."""
    hours = F.call_function("div", F.unix_micros(ts), F.lit(_MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(_MICROS_PER_HOUR))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of ``ts``, independent of the session time zone."""
    days = F.call_function("div", F.unix_micros(ts), F.lit(_MICROS_PER_HOUR * 24)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def parse_event_time(col: Column) -> Column:
    """Parse free-text event time into a timestamp; unparseable text gives NULL.

    ISO-8601 forms are rewritten, with one regular-expression replacement, to
    'yyyy-MM-dd HH:mm:ss.ffffff|zone' (the fraction padded with zeros) and
    parsed with an explicit offset, so the instant does not depend on the
    session time zone. A string of digits only, of any length, is epoch
    milliseconds; instants beyond the range of a timestamp give NULL.
    """
    text = col.cast("string")
    canonical = F.regexp_replace(text, ISO_TIME_PATTERN, "$1 $2.$3000000|$4")
    stamp = F.substring(canonical, 1, 26)
    zone = F.substring_index(canonical, "|", -1)
    offset = F.when(zone.isin("", "Z"), F.lit("+00:00")).otherwise(zone)
    iso = F.try_to_timestamp(F.concat(stamp, offset), F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))
    millis = text.try_cast("long")
    epoch = F.timestamp_millis(F.when(millis <= _LAST_MILLIS, millis))
    return (
        F.when(text.rlike(ISO_TIME_PATTERN), iso)
        .when(text.rlike(EPOCH_MILLIS_PATTERN), epoch)
        .otherwise(F.lit(None).cast("timestamp"))
    )


def message_template(col: Column) -> Column:
    """Mask hex ids and numbers in a message, leaving every other character unchanged."""
    masked = F.regexp_replace(col, HEX_RUN_PATTERN, "<h>")
    return F.regexp_replace(masked, DIGIT_RUN_PATTERN, "<n>")


def status_class(code: Column) -> Column:
    """'1xx' to '5xx' for codes 100-599, 'other' for anything else, NULL for NULL."""
    c = code.cast("long")
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when((c >= 100) & (c <= 599), F.concat(F.floor(c / 100).cast("string"), F.lit("xx")))
        .otherwise(F.lit("other"))
    )
