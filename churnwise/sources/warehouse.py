"""Warehouse tables: publish stage outputs and expose the marts to SQL users.

A warehouse is either a folder of Parquet tables or a JDBC database. Publishing
replaces a table's contents and reports how many rows were written.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("churnwise")


def publish_table(df: DataFrame, name: str, warehouse_dir: str | None = None,
                  jdbc: dict | None = None) -> int:
    """Replace warehouse table ``name`` with ``df`` and return the rows written.

    With ``jdbc`` (``url`` plus driver options) the table goes to a database;
    otherwise it is written as Parquet under ``warehouse_dir``. The row count is
    taken from the stored table, so it reports what was written.
    """
    spark = df.sparkSession
    if jdbc is not None:
        options = dict(jdbc)
        url = options.pop("url")
        df.write.mode("overwrite").jdbc(url, name, properties=options)
        written = spark.read.jdbc(url, name, properties=options).count()
    else:
        if warehouse_dir is None:
            raise ValueError("publish_table needs warehouse_dir or jdbc")
        path = f"{warehouse_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path).count()
    log.info("published %s: %d rows", name, written)
    return written


def read_source(spark: SparkSession, name: str, warehouse_dir: str | None = None,
                jdbc: dict | None = None) -> DataFrame:
    """Scan a published warehouse table."""
    if jdbc is not None:
        options = dict(jdbc)
        url = options.pop("url")
        return spark.read.jdbc(url, name, properties=options)
    if warehouse_dir is None:
        raise ValueError("read_source needs warehouse_dir or jdbc")
    return spark.read.parquet(f"{warehouse_dir.rstrip('/')}/{name}")


def publish_report(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """One row per published table: table_name and row_count."""
    rows = [(name, int(n)) for name, n in counts.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint").select(
        F.col("table_name"), F.col("row_count")
    )


def register_views(views: dict[str, DataFrame]) -> None:
    """Expose DataFrames as temporary views under the given names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
