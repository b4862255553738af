"""Command-line entry points for the three jobs.

    python -m logsieve triage SOURCE OUTPUT [--schema envelope|flat] [--json-lines] [--on-empty skip|overwrite]
    python -m logsieve inspect OUTPUT [TABLE]
    python -m logsieve convert SOURCE DESTINATION [FORMAT]

On a cluster, submit this file with the package shipped alongside, for example
``spark-submit --py-files logsieve.zip logsieve/cli.py triage SOURCE OUTPUT``.
The session comes from the submitting environment
(``SparkSession.builder.getOrCreate()``); the reports are printed as tables.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from logsieve.functions.rules import ALLOWED_TABLES
from logsieve.functions.schemas import ENVELOPE_SCHEMA, FLAT_RECORD_SCHEMA
from logsieve.plans import convert, inspect, triage
from logsieve.sources.readers import FILE_FORMATS

SCHEMAS = {"envelope": ENVELOPE_SCHEMA, "flat": FLAT_RECORD_SCHEMA}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="logsieve", description="Log triage jobs on Spark.")
    sub = p.add_subparsers(dest="job", required=True)

    t = sub.add_parser("triage", help="triage JSON exports into the four tier tables")
    t.add_argument("source")
    t.add_argument("output")
    t.add_argument("--schema", choices=sorted(SCHEMAS), help="declared export schema instead of inference")
    t.add_argument("--json-lines", action="store_true", help="read one record per line instead of whole documents")
    t.add_argument("--on-empty", choices=("skip", "overwrite"), default="skip")
    t.add_argument("--table-format", default="parquet")

    i = sub.add_parser("inspect", help="count, schema, preview and level distribution of a tier table")
    i.add_argument("output")
    i.add_argument("table", nargs="?", default="all_logs", choices=ALLOWED_TABLES)
    i.add_argument("--table-format", default="parquet")

    c = sub.add_parser("convert", help="load CSV, JSON, Parquet or Avro files into a table")
    c.add_argument("source")
    c.add_argument("destination")
    c.add_argument("file_format", nargs="?", default="parquet", choices=FILE_FORMATS)
    c.add_argument("--table-format", default="parquet")
    c.add_argument("--attempts", type=int, default=1)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"logsieve-{args.job}").getOrCreate()
    if args.job == "triage":
        res = triage.triage_exports(
            spark, args.source, args.output,
            schema=SCHEMAS.get(args.schema), multi_line=not args.json_lines,
            on_empty=args.on_empty, table_format=args.table_format,
        )
        res.summary.show(truncate=False)
        res.audit.show(truncate=False)
        res.preview.show(truncate=False)
    elif args.job == "inspect":
        report = inspect.inspect_table(spark, args.output, args.table, table_format=args.table_format)
        print(f"{report.table_name}: {report.row_count} rows")
        report.schema.show(200, truncate=False)
        report.preview.show(truncate=False)
        report.distribution.show(truncate=False)
    else:
        table = convert.convert_to_table(
            spark, args.source, args.destination, args.file_format,
            table_format=args.table_format, max_attempts=args.attempts,
        )
        print(f"{args.destination}: {table.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
