"""Triage of export batches whose attributes appear, vanish or change type.

Every batch is stored with the types its own files have. Batches of one shape
(the same columns and types) share a folder in each table, so a table is read
with one scan for each shape, and stored rows are never rewritten. Where shapes
differ in a column's type, reading widens it: whole numbers and fractions to
fractions, anything else to text, as if all files had been read together.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.functions.rules import ALL_LOGS_TABLE, DEFAULT_RULES, TriageRules
from logsieve.operators.flatten import check_name_clashes, export_attribute_names, flatten_logs
from logsieve.plans.incremental import BATCH_COLUMN, append_batch, finished_batches
from logsieve.sources.readers import check_table_name, inferred_json_schema, join_path, scan_json, table_format_name
from logsieve.sources.sinks import path_exists

SHAPE_COLUMN = "shape"


def append_exports(
    spark: SparkSession,
    source: str | list[str],
    output_base: str,
    batch: str,
    *,
    rules: TriageRules = DEFAULT_RULES,
    instant: dt.datetime | None = None,
    read_options: dict | None = None,
) -> None:
    """Triage the JSON files at ``source`` as the batch ``batch`` and append it to the four tables.

    A finished batch is left as it is, so a stopped series can be started again
    from its beginning. Attributes that are NULL throughout the batch have no
    type of their own and count as absent. ``batch`` may hold letters, digits, dots and hyphens.
    """
    if batch in finished_batches(spark, output_base):
        return
    options = {"dropFieldIfAllNull": True} | (read_options or {})
    schema = inferred_json_schema(spark, source, options=options)
    check_name_clashes(export_attribute_names(schema))
    rows = flatten_logs(scan_json(spark, source, schema, options=read_options))
    needed = {rules.level_column, rules.message_column} - set(rows.columns)
    rows = rows.withColumns({name: F.lit(None).cast("string") for name in sorted(needed)})
    shape = hashlib.sha256(repr(sorted((f.name, f.dataType.json()) for f in rows.schema)).encode()).hexdigest()[:16]
    append_batch(rows, output_base, batch, rules=rules, instant=instant, within=f"{SHAPE_COLUMN}=s{shape}/")


def widened(types: list[T.DataType]) -> T.DataType:
    """The type that holds values of all ``types``."""
    if all(t == types[0] for t in types):
        return types[0]
    return T.DoubleType() if all(isinstance(t, T.NumericType) for t in types) else T.StringType()


def _as_type(name: str, old: T.DataType, new: T.DataType) -> Column:
    value = F.col(f"`{name}`")
    if old == new:
        return value
    nested = isinstance(old, (T.StructType, T.ArrayType, T.MapType))
    return (F.to_json(value) if nested else value.cast(new)).alias(name)


def scan_evolving(spark: SparkSession, output_base: str, name: str = ALL_LOGS_TABLE, table_format: str = "parquet") -> DataFrame:
    """The rows of all finished batches of a table, with every column that any of them has, NULL where a batch lacks it.

    ``batch`` tells each row's batch. A table to which no batch gave rows raises FileNotFoundError.
    """
    table = join_path(output_base, check_table_name(name))
    if not path_exists(spark, table):
        raise FileNotFoundError(f"no batch has rows for {table}")
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    names = sorted(status.getPath().getName() for status in found if status.getPath().getName().startswith(f"{SHAPE_COLUMN}="))
    reader = spark.read.format(table_format_name(spark, table_format))
    shapes = [reader.load(join_path(table, name)) for name in names]
    finished = sorted(finished_batches(spark, output_base))

    types: dict[str, list[T.DataType]] = {}
    for field in (field for shape in shapes for field in shape.schema if field.name != BATCH_COLUMN):
        types.setdefault(field.name, []).append(field.dataType)
    target = {column: widened(seen) for column, seen in types.items()}
    alike = [
        shape.filter(F.col(BATCH_COLUMN).isin(finished)).select(
            *[_as_type(f.name, f.dataType, target[f.name]) for f in shape.schema if f.name != BATCH_COLUMN],
            F.col(BATCH_COLUMN).cast("string").alias(BATCH_COLUMN),
        ) for shape in shapes
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), alike)
