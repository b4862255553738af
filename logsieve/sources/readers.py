"""Scans: raw log exports in JSON, CSV, Parquet or Avro, and stored tier tables.

Paths are passed to Spark untouched, so local paths, ``file://`` and object
store URIs such as ``s3a://`` or ``gs://`` all work the same way; nothing here
calls ``os.path`` on them.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logsieve.functions.rules import ALLOWED_TABLES

# Spark ships Avro as an external module; when its short name is not
# registered, the data source class is still on the classpath.
AVRO_FORMATS: tuple[str, ...] = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")
FILE_FORMATS: tuple[str, ...] = ("csv", "json", "parquet", "avro")


def join_path(base: str, name: str) -> str:
    """Join a base folder or URI and a child name with exactly one slash."""
    return base.rstrip("/") + "/" + name.lstrip("/")


def _reader(spark: SparkSession, schema: StructType | str | None, options: dict | None):
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**{k: str(v) for k, v in options.items()})
    return reader


def scan_json(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    *,
    multi_line: bool = True,
    mode: str | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Read JSON log exports.

    By default every file is one whole document (an object or a top-level
    array of objects), as exporters write them. A whole-document file cannot be
    split, so the largest file bounds a task's memory; JSON Lines input
    (``multi_line=False``) splits freely. Give ``schema`` to skip the inference
    pass and to keep one stray file from changing the shape or the types.
    ``mode`` is the reader's corrupt-record policy (PERMISSIVE, DROPMALFORMED,
    FAILFAST).
    """
    opts = {"multiLine": multi_line}
    if mode:
        opts["mode"] = mode
    opts.update(options or {})
    if schema is None and str(opts["multiLine"]).lower() == "true":
        schema = _document_schema(spark, path, opts)
    return _reader(spark, schema, opts).json(path)


def _document_schema(spark: SparkSession, path: str | list[str], options: dict) -> StructType | None:
    """The schema inferred over whole documents, or None to leave it to the reader.

    The reader's own inference puts up to 128 MB of files in one task, however
    many they are, and each file costs it more the more files there are. Read as
    text, small files are dealt over many tasks.
    """
    if {"encoding", "charset", "samplingratio"} & {name.lower() for name in options}:
        return None
    documents = _reader(spark, None, options).text(path, wholetext=True).select(F.ltrim("value", F.lit("\ufeff")))
    strings = getattr(documents._jdf, "as")(spark._jvm.org.apache.spark.sql.Encoders.STRING())
    reader = spark._jsparkSession.read()
    for name, value in options.items():
        reader = reader.option(name, str(value))
    schema = StructType.fromJson(json.loads(reader.json(strings).schema().json()))
    return schema if schema.fields and "_corrupt_record" not in schema.fieldNames() else None


def scan_json_lines(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    *,
    options: dict | None = None,
) -> DataFrame:
    """Read line-delimited JSON (one record per line); large files split across tasks."""
    return scan_json(spark, path, schema, multi_line=False, options=options)


def scan_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    *,
    header: bool = True,
    infer_schema: bool = True,
    options: dict | None = None,
) -> DataFrame:
    """Read CSV with a header line and inferred types.

    Quoted values may span lines and hold doubled quotes (RFC 4180), and
    leading or trailing spaces are kept.
    """
    opts = {
        "header": header,
        "inferSchema": infer_schema and schema is None,
        "multiLine": True,
        "escape": '"',
    }
    opts.update(options or {})
    return _reader(spark, schema, opts).csv(path)


def scan_parquet(spark: SparkSession, path: str | list[str], *, options: dict | None = None) -> DataFrame:
    """Read Parquet, the default input format; filters and projections reach the scan."""
    reader = _reader(spark, None, options)
    return reader.parquet(*path) if isinstance(path, list) else reader.parquet(path)


def avro_format(spark: SparkSession) -> str:
    """The Avro data source name usable in this session."""
    for name in AVRO_FORMATS:
        try:
            spark._jvm.org.apache.spark.sql.execution.datasources.DataSource.lookupDataSource(
                name, spark._jsparkSession.sessionState().conf()
            )
            return name
        except Exception:  # the lookup raises when the name is not registered
            continue
    raise RuntimeError("no Avro data source is available in this Spark session")


def scan_avro(spark: SparkSession, path: str | list[str], *, options: dict | None = None) -> DataFrame:
    """Read Avro files, by short name when registered and by class name otherwise."""
    return _reader(spark, None, options).format(avro_format(spark)).load(path)


def scan_files(
    spark: SparkSession,
    path: str | list[str],
    file_format: str = "parquet",
    schema: StructType | str | None = None,
    *,
    options: dict | None = None,
) -> DataFrame:
    """Read files of one of the four supported formats."""
    fmt = file_format.lower()
    if fmt == "parquet":
        return scan_parquet(spark, path, options=options)
    if fmt == "json":
        return scan_json(spark, path, schema, options=options)
    if fmt == "csv":
        return scan_csv(spark, path, schema, options=options)
    if fmt == "avro":
        return scan_avro(spark, path, options=options)
    raise ValueError(f"unsupported file format {file_format!r}; expected one of {', '.join(FILE_FORMATS)}")


def table_format_name(spark: SparkSession, table_format: str) -> str:
    """Resolve a table format; 'avro' maps to the available Avro source."""
    return avro_format(spark) if table_format.lower() == "avro" else table_format


def scan_table(spark: SparkSession, path: str, table_format: str = "parquet") -> DataFrame:
    """Read the current contents of a stored table addressed by path.

    The schemas of a Parquet table's files are merged, so columns that came
    with a later append are there, NULL in the rows before it.
    """
    reader = spark.read.format(table_format_name(spark, table_format))
    return (reader.option("mergeSchema", True) if table_format.lower() == "parquet" else reader).load(path)


def check_table_name(name: str) -> str:
    """Return ``name`` when it is one of the four tier tables, else raise naming them."""
    if name not in ALLOWED_TABLES:
        raise ValueError(f"unknown table {name!r}; allowed tables are {', '.join(ALLOWED_TABLES)}")
    return name


def scan_tier(
    spark: SparkSession, output_base: str, name: str = "all_logs", table_format: str = "parquet"
) -> DataFrame:
    """Open one of the four tier tables under ``output_base`` by name."""
    return scan_table(spark, join_path(output_base, check_table_name(name)), table_format)


def read_named_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))


def inferred_json_schema(
    spark: SparkSession, path: str | list[str], *, multi_line: bool = True, options: dict | None = None
) -> StructType:
    """The schema JSON inference gives, with names compared case-sensitively.

    Case-sensitive analysis keeps names such as ``Level`` and ``level`` apart,
    so callers can report such clashes themselves instead of meeting Spark's
    duplicate-column error.
    """
    key = "spark.sql.caseSensitive"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        return scan_json(spark, path, multi_line=multi_line, options=options).schema
    finally:
        spark.conf.set(key, before)
