"""Sinks: write tables by path under the four save modes.

Parquet has no transaction log, so two guarantees are made here by checks
instead: an append whose columns conflict in type with the stored table is
refused before any file is written, and an overwrite never targets a folder
that its own input is read from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logsieve.sources.readers import scan_table, table_format_name

SAVE_MODES: tuple[str, ...] = ("overwrite", "append", "ignore", "errorifexists")
_MODE_ALIASES = {"error": "errorifexists", "default": "errorifexists"}


class SchemaConflictError(ValueError):
    """An append would mix column types with the stored table."""


class TableExistsError(RuntimeError):
    """An error-if-exists write found a table already at the path."""


def normalize_mode(mode: str) -> str:
    m = _MODE_ALIASES.get(mode.lower(), mode.lower())
    if m not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {', '.join(SAVE_MODES)}")
    return m


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that owns the URI."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def stored_schema(spark: SparkSession, path: str, table_format: str = "parquet") -> StructType | None:
    """The schema of the table at ``path``, or None when there is no readable table."""
    if not path_exists(spark, path):
        return None
    try:
        return scan_table(spark, path, table_format).schema
    except Exception:  # a folder without table files has no schema
        return None


def schema_conflicts(existing: StructType, incoming: StructType) -> list[str]:
    """Columns present in both schemas (names compared ignoring case) with different types."""
    by_name = {f.name.lower(): f for f in existing.fields}
    out = []
    for f in incoming.fields:
        old = by_name.get(f.name.lower())
        if old is not None and old.dataType != f.dataType:
            out.append(f"{f.name}: {old.dataType.simpleString()} vs {f.dataType.simpleString()}")
    return out


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    table_format: str = "parquet",
    *,
    options: dict | None = None,
    partition_by: str | None = None,
) -> str:
    """Write ``df`` as a table at ``path``, in a folder for each value of ``partition_by`` if given; returns what happened.

    overwrite replaces rows and schema; append adds rows after checking that
    no shared column changes type; ignore leaves an existing table alone;
    errorifexists raises when a table is already there. The result is
    'written' or 'skipped'.
    """
    spark = df.sparkSession
    m = normalize_mode(mode)
    exists = path_exists(spark, path)
    if m == "ignore" and exists:
        return "skipped"
    if m == "errorifexists" and exists:
        raise TableExistsError(f"a table already exists at {path}")
    if m == "append" and exists:
        current = stored_schema(spark, path, table_format)
        if current is not None:
            conflicts = schema_conflicts(current, df.schema)
            if conflicts:
                raise SchemaConflictError(f"append to {path} refused; conflicting columns: {'; '.join(conflicts)}")
    if m == "overwrite" and exists:
        inside = qualified(spark, path).rstrip("/") + "/"
        folders = {file.rsplit("/", 1)[0] for file in df.inputFiles()}  # far fewer than files
        if any(f"{qualified(spark, folder)}/".startswith(inside) for folder in folders):
            raise ValueError(f"overwriting {path} would delete the files it is read from")
    writer = df.write.format(table_format_name(spark, table_format)).mode(m if m != "errorifexists" else "error")
    if m == "overwrite":
        writer = writer.option("overwriteSchema", "true")
    if options:
        writer = writer.options(**{k: str(v) for k, v in options.items()})
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(path)
    return "written"


def qualified(spark: SparkSession, path: str) -> str:
    """The full URI of a path, so that ``/a``, ``file:/a`` and ``file:///a`` compare equal."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hpath).toString()


def overlaps(spark: SparkSession, a: str, b: str) -> bool:
    """Whether one path is the other or lies inside it."""
    qa, qb = (qualified(spark, p).rstrip("/") + "/" for p in (a, b))
    return qa.startswith(qb) or qb.startswith(qa)


def save_mode_steps(
    spark: SparkSession,
    path: str,
    steps: list[tuple[str, DataFrame]],
    table_format: str = "parquet",
) -> DataFrame:
    """Write each (mode, batch) to ``path`` in order and report every step.

    Returns step (from 1), mode, outcome ('written', 'skipped' or 'error') and
    the table's row count after the step. A failed step leaves the table as it
    was: the checks run before any file is written.
    """
    out = []
    for i, (mode, batch) in enumerate(steps, start=1):
        try:
            outcome = write_table(batch, path, mode, table_format)
        except (SchemaConflictError, TableExistsError):
            outcome = "error"
        n = scan_table(spark, path, table_format).count() if path_exists(spark, path) else None
        out.append((i, normalize_mode(mode), outcome, None if n is None else int(n)))
    return spark.createDataFrame(out, "step int, mode string, outcome string, row_count bigint")
