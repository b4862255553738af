"""Reshaping raw exports into flat log rows.

Two export shapes exist. An envelope document carries a ``results`` array of
``{timestamp, log}`` elements; a flat export is already one row per record.
The shape is chosen once for the whole input, by the presence of a top-level
``results`` column, and both end in top-level names without dots.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

RESULTS = "results"
EVENT_TIMESTAMP = "event_timestamp"


class ColumnClashError(ValueError):
    """Two attribute names become the same once dots are replaced."""


def normalized_name(name: str) -> str:
    return name.replace(".", "_")


def name_clashes(names: list[str]) -> dict[str, list[str]]:
    """Normalized lower-case name to the original names that collide on it.

    Names collide when they are equal after replacing dots with underscores,
    ignoring case (the rule Parquet and Spark apply to column names).
    """
    groups: dict[str, set[str]] = defaultdict(set)
    counts: dict[str, int] = defaultdict(int)
    for n in names:
        key = normalized_name(n).lower()
        groups[key].add(n)
        counts[key] += 1
    return {k: sorted(v) for k, v in sorted(groups.items()) if counts[k] > 1}


def check_name_clashes(names: list[str]) -> None:
    clashes = name_clashes(names)
    if clashes:
        detail = "; ".join(f"{k}: {', '.join(v)}" for k, v in clashes.items())
        raise ColumnClashError(f"column names collide after replacing dots with underscores: {detail}")


def normalize_column_names(df: DataFrame, *, check: bool = True) -> DataFrame:
    """Replace every '.' in top-level column names with '_'.

    Renaming is positional (``toDF``), so dotted names need no quoting. Names
    inside structs are left alone. Idempotent. Raises on names that would
    collide, naming them, unless ``check`` is False.
    """
    if check:
        check_name_clashes(df.columns)
    new = [normalized_name(c) for c in df.columns]
    return df if new == df.columns else df.toDF(*new)


def explode_results(df: DataFrame, column: str = RESULTS) -> DataFrame:
    """One row per element of the results array; NULL or empty arrays give none."""
    return df.select(F.explode(F.col(column)).alias("result"))


def _log_fields(df: DataFrame, column: str = RESULTS) -> list[str]:
    dtype = df.schema[column].dataType
    if not isinstance(dtype, ArrayType) or not isinstance(dtype.elementType, StructType):
        raise ValueError(
            f"'{column}' is not an array of records (it is {dtype.simpleString()}); every "
            "document may have an empty results array - pass an explicit schema"
        )
    element = dtype.elementType
    if "log" not in element.fieldNames() or not isinstance(element["log"].dataType, StructType):
        raise ValueError(f"'{column}' elements carry no 'log' record")
    return element["log"].dataType.fieldNames()


def expand_log_struct(exploded: DataFrame, log_fields: list[str]) -> DataFrame:
    """event_timestamp from the element's timestamp, then each log field as a column."""
    cols = [F.col("result.timestamp").alias(EVENT_TIMESTAMP)]
    cols += [F.col("result.log").getField(name).alias(name) for name in log_fields]
    return exploded.select(*cols)


def flatten_logs(df: DataFrame, *, check: bool = True) -> DataFrame:
    """Flatten an export frame into flat log rows with normalized names.

    With a ``results`` column (case-sensitive) the frame is exploded and each
    element's ``log`` fields are lifted to columns after ``event_timestamp``;
    any other envelope field is dropped. Without it only the names change.
    """
    if RESULTS in df.columns:
        fields = _log_fields(df)
        if check:
            check_name_clashes([EVENT_TIMESTAMP] + fields)
        flat = expand_log_struct(explode_results(df), fields)
        return normalize_column_names(flat, check=False)
    return normalize_column_names(df, check=check)


def clash_report(df: DataFrame) -> list[tuple[str, list[str]]]:
    """(normalized name, original names) for every clash among the frame's attributes."""
    names = df.columns
    if RESULTS in names:
        try:
            names = [EVENT_TIMESTAMP] + _log_fields(df)
        except ValueError:
            pass
    return list(name_clashes(names).items())


def clash_frame(spark, names: list[str]):
    """column_name (normalized, lower case) and source_names for every clash among ``names``."""
    rows = [(k, v) for k, v in name_clashes(names).items()]
    return spark.createDataFrame(rows, "column_name string, source_names array<string>")


def export_attribute_names(schema) -> list[str]:
    """Top-level attribute names a flattened export will have, before normalizing."""
    names = [f.name for f in schema.fields]
    if RESULTS in names:
        element = schema[RESULTS].dataType
        if isinstance(element, ArrayType) and isinstance(element.elementType, StructType):
            log = element.elementType["log"].dataType if "log" in element.elementType.fieldNames() else None
            if isinstance(log, StructType):
                return [EVENT_TIMESTAMP] + log.fieldNames()
    return names
