"""Keep a customer-feature table current from newly arrived invoice lines alone.

What a customer's features are made of can be added up: sums and extremes, and how many
lines name each invoice, product and country. The store keeps these partial results per
delivery. New lines are summarised, their customers' partial results merged, and the
feature rows that come out different are stored; no earlier line is read again.

Every delivery has its own folder, so adding it again replaces the earlier attempt.
Folders are split by a hash of the customer id, so a delivery for a few customers reads
few of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import config
from churnwise.functions.rules import is_sale, ts_literal
from churnwise.operators.features import (
    CORE_COLUMNS,
    FEATURE_COLUMNS,
    assign_country_groups,
    feature_rows,
    line_totals,
    merged_totals,
)
from churnwise.sources.tables import write_and_reload
from churnwise.streaming.live import ChangeLog

_KEY = "customer_id"
_BUCKET = "bucket"
_NAMES = ["invoice_no", "stock_code", "country"]


def name_counts(lines: DataFrame) -> DataFrame:
    """Per customer, how many sale lines until the cutoff name each invoice, product and country."""
    history = lines.where(is_sale() & (F.col("invoice_date") <= ts_literal(config.CUTOFF)))
    names = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("name")) for c in _NAMES]))
    return history.select(_KEY, names.alias("x")).groupBy(_KEY, "x.kind", "x.name").agg(F.count("*").alias("n"))


def _counts(names: DataFrame) -> DataFrame:
    """frequency, unique_products and country from the merged name counts."""
    merged = names.groupBy(_KEY, "kind", "name").agg(F.sum("n").alias("n")).where("name is not null")
    kind = lambda name: F.col("kind") == name
    # A missing country leaves NULL; of countries on as many lines the smaller one counts.
    country = F.min_by(F.when(kind("country"), F.col("name")), F.when(kind("country"), F.struct(-F.col("n"), F.col("name"))))
    return merged.groupBy(_KEY).agg(
        F.count_if(kind("invoice_no")).alias("frequency"), F.count_if(kind("stock_code")).alias("unique_products"),
        country.alias("country"),
    )


class FeatureStore:
    """Customer features under ``path``, kept current delivery by delivery.

    ``buckets`` is the number of folders per delivery and must stay the same; 64 suit
    some ten million customers.
    """

    def __init__(self, path: str, buckets: int = 64):
        self.totals, self.names, self.rows = (ChangeLog(f"{path}/{name}") for name in ("totals", "names", "rows"))
        self.scratch = f"{path}/changes"
        self.bucket = F.pmod(F.xxhash64(_KEY), F.lit(buckets)).cast("int").alias(_BUCKET)

    def add(self, lines: DataFrame, delivery: int) -> None:
        """Add new lines. Deliveries are numbered from 0 in their order; only the latest may be added again."""
        spark = lines.sparkSession
        self.totals.write(line_totals(lines).select("*", self.bucket), delivery, _BUCKET)
        self.names.write(name_counts(lines).select("*", self.bucket), delivery, _BUCKET)
        touched = self.totals.read(spark).where(F.col("batch") == delivery).select(_KEY, _BUCKET)
        buckets = [row[0] for row in touched.select(_BUCKET).distinct().collect()]
        parts = [
            log.read(spark, before=delivery + 1).where(F.col(_BUCKET).isin(buckets))
            .join(touched.select(_KEY), _KEY, "left_semi").drop("batch", _BUCKET)
            for log in (self.totals, self.names)
        ]
        changed = feature_rows(merged_totals(parts[0]), _counts(parts[1]))
        changed = write_and_reload(changed, f"{self.scratch}/delivery={delivery}")

        before = self.rows.latest(spark, [_KEY], before=delivery)
        if before is None:
            before = spark.createDataFrame([], changed.withColumn("country_group", F.lit("")).schema)
        # The top countries depend on all customers, so a delivery may move others to another group.
        table = before.join(changed, _KEY, "left_anti").select(*CORE_COLUMNS).unionByName(changed)
        table = assign_country_groups(table).select(_KEY, F.struct(*FEATURE_COLUMNS).alias("now"))
        old = before.select(_KEY, F.struct(*FEATURE_COLUMNS).alias("old"))
        new = table.join(old, _KEY, "left").where(~F.col("now").eqNullSafe(F.col("old"))).select("now.*")
        self.rows.write(new, delivery)

    def current(self, spark: SparkSession) -> DataFrame:
        """The features as of the latest delivery."""
        return self.rows.latest(spark, [_KEY]).select(*FEATURE_COLUMNS)
