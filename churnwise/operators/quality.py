"""Data profiling and the warehouse's declared data tests.

Each check is one aggregation per table, reporting failing-row counts instead of
failing rows, so checks stay cheap on any table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_table(df: DataFrame) -> DataFrame:
    """Per column: name, Spark SQL type (DDL, lower case), null count and the row count.

    All null counts come from a single aggregation over the table.
    """
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"_null_{i}").alias("null_count"),
        )
        for i, c in enumerate(cols)
    ])
    return counts.select(F.inline(entries), F.col("_rows").alias("row_count")).select(
        "column_name", "data_type", "null_count", "row_count"
    )


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row with the number of NULLs in each of ``columns``."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """One row: the number of distinct non-NULL values of ``column`` occurring more than once."""
    per_value = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.agg(F.count_if(F.col("_n") > 1).alias(column))


def _check_rows(counts: DataFrame, names: dict[str, str]) -> DataFrame:
    entries = F.array(*[
        F.struct(F.lit(check).alias("check_name"), F.col(c).cast("bigint").alias("failures"))
        for check, c in names.items()
    ])
    return counts.select(F.inline(entries))


def warehouse_data_tests(staged: DataFrame, segments: DataFrame, risk_mart: DataFrame) -> DataFrame:
    """The warehouse's seven declared tests with failure counts and a pass flag."""
    staging = _check_rows(
        null_counts(staged, ["invoice_no", "customer_id", "quantity", "revenue"]),
        {
            "staging_invoice_no_not_null": "invoice_no",
            "staging_customer_id_not_null": "customer_id",
            "staging_quantity_not_null": "quantity",
            "staging_revenue_not_null": "revenue",
        },
    )
    seg_null = _check_rows(null_counts(segments, ["customer_id"]), {"segments_customer_id_not_null": "customer_id"})
    seg_unique = _check_rows(duplicate_values(segments, "customer_id"), {"segments_customer_id_unique": "customer_id"})
    risk = _check_rows(null_counts(risk_mart, ["customer_id"]), {"risk_customer_id_not_null": "customer_id"})
    out = staging.unionByName(seg_null).unionByName(seg_unique).unionByName(risk)
    return out.select("check_name", "failures", (F.col("failures") == 0).alias("passed"))
