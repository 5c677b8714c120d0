"""Declared schemas of the retail tables, and reading and writing stage outputs.

Every schema is declared; nothing is inferred. Parquet is the storage format of
every stage, so later stages get column pruning and predicate pushdown.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger("churnwise")

INVOICE_LINE_SCHEMA = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("unit_price", T.DecimalType(12, 3)),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
])

LIVE_LINE_SCHEMA = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("revenue", T.DecimalType(10, 2)),
    T.StructField("country", T.StringType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("inserted_at", T.TimestampNTZType()),
])

CSV_EXTRACT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("raw", T.BinaryType()),
])

WHAT_IF_SCHEMA = T.StructType([
    T.StructField("profile_id", T.LongType()),
    T.StructField("recency", T.LongType()),
    T.StructField("frequency", T.LongType()),
    T.StructField("monetary", T.DoubleType()),
    T.StructField("avg_order_value", T.DoubleType()),
    T.StructField("unique_products", T.LongType()),
    T.StructField("return_rate", T.DoubleType()),
])

CAMPAIGN_SCENARIO_SCHEMA = T.StructType([
    T.StructField("scenario_id", T.LongType()),
    T.StructField("cost_per_customer", T.DecimalType(10, 2)),
    T.StructField("success_rate", T.DoubleType()),
    T.StructField("target_count", T.LongType()),
])

SCHEMAS = {
    "invoice_lines": INVOICE_LINE_SCHEMA,
    "live_lines": LIVE_LINE_SCHEMA,
    "csv_extract": CSV_EXTRACT_SCHEMA,
    "what_if_profiles": WHAT_IF_SCHEMA,
    "campaign_scenarios": CAMPAIGN_SCENARIO_SCHEMA,
}


def table_path(input_dir: str, name: str) -> str:
    """Location of table ``name`` in an input folder of Parquet tables."""
    return f"{input_dir.rstrip('/')}/{name}.parquet"


# Keep texts as they are: quotes doubled inside quoted fields, which may hold line breaks, and blanks kept.
_CSV = {
    "header": True, "quote": '"', "escape": '"', "multiLine": True,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
_CSV_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read one stored table with its declared schema.

    CSV comes back as ``write_table`` wrote it, but for empty texts, which are missing then.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**_CSV)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a named table of the input folder with its declared schema."""
    return read_table(spark, table_path(input_dir, name), SCHEMAS.get(name))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**_CSV, **_CSV_TIMES)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table.

    Reading back cuts the lineage, so later stages start from the stored file
    rather than recomputing the whole plan.
    """
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
