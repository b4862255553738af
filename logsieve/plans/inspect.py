"""The inspection job: count, schema, preview and level distribution of a tier table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from logsieve.functions.rules import DEFAULT_RULES, TriageRules
from logsieve.operators.reports import count_logs, describe_schema, level_distribution_sorted, preview_rows
from logsieve.sources.readers import check_table_name, join_path, scan_table


@dataclass
class Inspection:
    table_name: str
    row_count: int
    schema: DataFrame
    preview: DataFrame
    distribution: DataFrame


def inspect_table(
    spark: SparkSession,
    output_base: str,
    name: str = "all_logs",
    *,
    table_format: str = "parquet",
    rules: TriageRules = DEFAULT_RULES,
    preview_n: int = 10,
    order_by: str | None = None,
    limit: int = 20,
) -> Inspection:
    """Inspect one of the four tier tables; unknown names are refused before any read.

    A table that cannot be read raises, so a caller never mistakes a broken
    table for an empty one.
    """
    check_table_name(name)
    df = scan_table(spark, join_path(output_base, name), table_format)
    total = int(count_logs(df).first()["total_logs"])
    cols = [c for c in rules.preview_columns if c in df.columns]
    return Inspection(
        table_name=name,
        row_count=total,
        schema=describe_schema(df),
        preview=preview_rows(df, cols, preview_n, order_by),
        distribution=level_distribution_sorted(df, rules.level_column, limit),
    )
