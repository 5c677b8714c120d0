"""The live sales feed: sampling in the feed's schema and audits of its deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.rules import ts_literal
from churnwise.operators.ranking import global_row_number
from churnwise.sources.tables import LIVE_LINE_SCHEMA

LIVE_CONTENT = [
    "invoice_no", "customer_id", "stock_code", "quantity", "unit_price",
    "revenue", "country", "invoice_date",
]


def to_live_schema(sales: DataFrame) -> DataFrame:
    """Clean sales in the live table's layout: no description, money at two places."""
    return sales.select(
        "invoice_no", "customer_id", "stock_code", "quantity",
        F.round("unit_price", 2).cast("decimal(10,2)").alias("unit_price"),
        F.round("revenue", 2).cast("decimal(10,2)").alias("revenue"),
        "country", "invoice_date",
    )


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, reproducible for a seed.

    Each row's rank is a seeded 64-bit hash of its content, so the draw does not
    depend on partitioning; ``orderBy().limit()`` keeps only ``n`` rows per task.
    Equal rows share a hash, and since they are equal, which copy is taken does
    not change the result.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return df.orderBy(key, *df.columns).limit(n)


def sample_batch(sales: DataFrame, n: int, seed: int) -> DataFrame:
    """A seeded sample of ``n`` clean sales in the live table's layout, as one feed delivery."""
    return sample_rows(to_live_schema(sales), n, seed)


def ingest_audit(live: DataFrame) -> DataFrame:
    """One row per delivery batch (distinct ``inserted_at``), numbered in arrival order."""
    batches = live.groupBy("inserted_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("invoice_date").alias("first_event"),
        F.max("invoice_date").alias("last_event"),
    )
    numbered = global_row_number(batches, [F.asc("inserted_at")], "batch_number")
    return numbered.select("batch_number", "inserted_at", "rows", "first_event", "last_event")


# Structured Streaming -----------------------------------------------------------------------


def live_stream(spark, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The live feed as a stream of Parquet files with the declared live schema."""
    reader = spark.readStream.schema(LIVE_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def with_ingest_time(stream: DataFrame) -> DataFrame:
    """Add ``ingested_at``: the processing time of the micro-batch, zone-less."""
    return stream.withColumn("ingested_at", F.current_timestamp().cast("timestamp_ntz"))


def start_append(stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None):
    """Append every micro-batch to a Parquet table; the file sink with a checkpoint is exactly-once."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(table_path)


def ingest_live(stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None):
    """Append the live feed, stamped with its ingestion time, to the live table.

    Rows are kept whatever their event time; a restart resumes from the
    checkpoint, so nothing is lost or written twice.
    """
    return start_append(with_ingest_time(stream), table_path, checkpoint, trigger)


def late_lines(lines: DataFrame, lateness_minutes: int = 60) -> DataFrame:
    """Lines that arrived more than ``lateness_minutes`` after their invoice time, with the delay."""
    gap = F.col("inserted_at") - F.col("invoice_date")
    minutes = (
        F.extract(F.lit("DAY"), gap).cast("bigint") * 1440
        + F.extract(F.lit("HOUR"), gap).cast("bigint") * 60
        + F.extract(F.lit("MINUTE"), gap).cast("bigint")
    )
    late = F.col("inserted_at") > F.col("invoice_date") + F.expr(f"INTERVAL {lateness_minutes} MINUTES")
    return lines.where(late).withColumn("delay_minutes", minutes)


class ChangeLog:
    """An append-only table of per-micro-batch results under ``path/batch=<id>``.

    Each micro-batch overwrites only its own folder, so a replayed batch (the
    at-least-once retry of ``foreachBatch``) replaces its earlier attempt and
    nothing is counted twice. Readers merge the batches on read. ``compact``
    stores the merged rows up to the last batch as a snapshot beside the log;
    later reads take the newest snapshot plus only the batches after it, so
    reading stays cheap however long the stream runs. Batches are never removed.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.snapshots = f"{self.path}_snapshot"

    def write(self, df: DataFrame, batch_id: int, *folders: str) -> None:
        """Store one micro-batch's rows, replacing an earlier attempt of the same batch.

        Rows are put into folders by the columns named in ``folders``, by which readers can prune.
        """
        if folders:
            df = df.repartition(*folders)  # one file in each folder
        df.write.mode("overwrite").partitionBy(*folders).parquet(f"{self.path}/batch={batch_id}")

    @staticmethod
    def _try_read(spark, path: str) -> DataFrame | None:
        try:
            return spark.read.parquet(path)
        except AnalysisException:  # nothing written yet
            return None

    def read(self, spark, before: int | None = None) -> DataFrame | None:
        """Rows with their ``batch``: the newest snapshot (as its last batch) and the batches after it.

        With ``before`` only batches before it are read, from the full log.
        """
        log = self._try_read(spark, self.path)
        if log is None:
            return None
        if before is not None:
            return log.where(F.col("batch") < before)
        snaps = self._try_read(spark, self.snapshots)
        if snaps is None:
            return log
        at = snaps.agg(F.max("at")).first()[0]
        snapshot = snaps.where(F.col("at") == at).withColumnRenamed("at", "batch")
        return snapshot.unionByName(log.where(F.col("batch") > at))

    def latest(self, spark, key: list[str], before: int | None = None) -> DataFrame | None:
        """For each key, the row from the most recent batch."""
        log = self.read(spark, before)
        if log is None:
            return None
        cols = [c for c in log.columns if c not in key and c != "batch"]
        newest = log.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_row"))
        return newest.select(*key, *[F.col(f"_row.{c}").alias(c) for c in cols])

    def compact(self, spark, merged: DataFrame) -> None:
        """Store ``merged`` (the current rows, read from this log) as the snapshot at the last batch."""
        log = self._try_read(spark, self.path)
        if log is None:
            return
        last = log.agg(F.max("batch")).first()[0]
        snaps = self._try_read(spark, self.snapshots)
        if snaps is not None and snaps.agg(F.max("at")).first()[0] == last:
            return  # no batch since; writing would replace the files that ``merged`` reads
        merged.write.mode("overwrite").parquet(f"{self.snapshots}/at={last}")


def dedup_changes(stream: DataFrame) -> DataFrame:
    """Streaming de-duplication state: per distinct line, the earliest arrival so far.

    Lines are equal when all content columns agree (NULLs equal). In update
    mode every micro-batch emits the lines it added or made earlier.
    """
    return stream.groupBy(*LIVE_CONTENT).agg(F.min("inserted_at").alias("inserted_at"))


def deduplicated(log: DataFrame) -> DataFrame:
    """Read side of the de-duplication log: one row per line with its earliest arrival."""
    return log.groupBy(*LIVE_CONTENT).agg(F.min("inserted_at").alias("inserted_at")).select(
        *LIVE_CONTENT, "inserted_at"
    )


def hourly_changes(stream: DataFrame) -> DataFrame:
    """Streaming lines and revenue per event-time hour over distinct lines.

    No watermark: a line counts however late it arrives, and its hour is
    updated then. The state is one row per hour plus the de-duplication keys.
    """
    distinct = stream.dropDuplicates(LIVE_CONTENT)
    agg = distinct.groupBy(F.window("invoice_date", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue")
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "lines", F.col("revenue").cast("decimal(28,2)").alias("revenue"),
    )


def start_change_log(changes: DataFrame, log: ChangeLog, checkpoint: str, trigger: dict | None = None):
    """Run a stateful streaming result in update mode into a change log."""
    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda df, batch_id: log.write(df, batch_id))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def invoice_changes(stream: DataFrame, since: dt.datetime) -> DataFrame:
    """Streaming purchases per customer and invoice over distinct lines dated at or after ``since``.

    No watermark: a line counts however late it arrives, and its invoice is updated then.
    """
    bought = (F.col("quantity") > 0) & (F.col("invoice_date") >= ts_literal(since))
    return stream.where(bought).dropDuplicates(LIVE_CONTENT).groupBy("customer_id", "invoice_no").agg(
        F.min("invoice_date").alias("first_purchase"), F.max("invoice_date").alias("last_purchase"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    )


def winbacks(invoices: DataFrame, churned: DataFrame) -> DataFrame:
    """The customers counted as churned who bought again, with what they have brought in since.

    ``invoices`` has one row per customer and invoice (``invoice_changes``, newest rows), ``churned``
    the customers counted as churned with their churn_probability. The invoices cover all
    customers, so the result is right whoever counts as churned when it is read.
    """
    bought = invoices.groupBy("customer_id").agg(
        F.min("first_purchase").alias("first_purchase"), F.max("last_purchase").alias("last_purchase"),
        F.count("*").alias("invoices"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    )
    return bought.join(churned.select("customer_id", "churn_probability"), "customer_id")


def visits(lines: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each customer's shopping visits: lines at most ``gap_minutes`` after the one before belong together.

    Only a customer's distinct times are put in order, so lines and invoices can be many.
    """
    times, order = lines.select("customer_id", "invoice_date").distinct(), Window.partitionBy("customer_id").orderBy("invoice_date")
    before = F.lag("invoice_date").over(order)
    begins = before.isNull() | (F.col("invoice_date") > before + F.expr(f"INTERVAL {gap_minutes} MINUTES"))
    times = times.withColumn("begin", F.when(begins, F.col("invoice_date"))).select(
        "customer_id", "invoice_date", F.last("begin", ignorenulls=True).over(order).alias("visit_start")
    )
    return lines.join(times, ["customer_id", "invoice_date"]).groupBy("customer_id", "visit_start").agg(
        F.max("invoice_date").alias("visit_end"), F.count_distinct("invoice_no").alias("invoices"),
        F.count_distinct("stock_code").alias("products"), F.count("*").alias("lines"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    )


class VisitLog:
    """Shopping visits kept current from the live feed.

    A late line may extend a visit or join two into one. So each micro-batch stores its new lines,
    and rewrites all visits of the customers that have any; a customer's visits are those of the
    newest batch that names them. The stream's state remembers the distinct lines.
    """

    def __init__(self, path: str, gap_minutes: int = 30, buckets: int = 64):
        self.lines, self.visits = ChangeLog(f"{path}/lines"), ChangeLog(f"{path}/visits")
        self.gap, self.buckets = gap_minutes, buckets

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Store new lines and the visits that they change; a repeated batch replaces its earlier attempt."""
        spark = lines.sparkSession
        bucket = F.pmod(F.xxhash64("customer_id"), F.lit(self.buckets)).cast("int").alias("bucket")
        self.lines.write(lines.select("customer_id", "invoice_date", "invoice_no", "stock_code", "revenue", bucket), batch_id, "bucket")
        known = self.lines.read(spark, before=batch_id + 1)
        touched = known.where(F.col("batch") == batch_id).select("customer_id", "bucket").distinct()
        # Only folders that hold one of these customers are read.
        folders = [row[0] for row in touched.select("bucket").distinct().collect()]
        own = known.where(F.col("bucket").isin(folders)).join(touched.select("customer_id"), "customer_id", "left_semi")
        self.visits.write(visits(own, self.gap), batch_id)

    def start(self, feed: DataFrame, checkpoint: str, trigger: dict | None = None):
        """Keep the visits current until the feed is caught up, or as ``trigger`` says."""
        writer = feed.dropDuplicates(LIVE_CONTENT).writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.add)
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def current(self, spark) -> DataFrame:
        """All visits now."""
        found = self.visits.read(spark)
        newest = found.groupBy("customer_id").agg(F.max("batch").alias("batch"))
        return found.join(newest, ["customer_id", "batch"]).drop("batch")


def customer_summary(sales: DataFrame) -> DataFrame:
    """Per customer: last purchase, distinct invoices, lines and revenue."""
    return sales.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("revenue").cast("decimal(28,3)").alias("revenue"),
    )


class CustomerUpsert:
    """Keeps a per-customer purchase summary current from history plus the live feed.

    Two streaming aggregations hold the summary in Structured Streaming state:
    running totals (last purchase, lines, revenue) over history sales and
    distinct live lines, and the count of distinct (customer, invoice) pairs.
    History is written once as a seed table and streamed in ahead of the feed,
    so it seeds the state; after that every micro-batch costs work in
    proportion to its own lines. Each micro-batch upserts the customers it
    touched into a change log keyed by customer id; the current summary is each
    customer's newest row of the two logs, joined.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.seed_path = f"{self.path}/seed_lines"
        self.totals = ChangeLog(f"{self.path}/totals")
        self.invoices = ChangeLog(f"{self.path}/invoices")

    def seed(self, sales: DataFrame) -> None:
        """Store the history of clean sales the summary starts from."""
        sales.select(
            "customer_id", "invoice_no", "invoice_date", F.col("revenue").cast("decimal(18,3)").alias("revenue")
        ).write.mode("overwrite").parquet(self.seed_path)

    def seeded(self, spark) -> bool:
        """Whether the history seed has been stored."""
        try:
            spark.read.parquet(self.seed_path)
        except AnalysisException:  # not written yet
            return False
        return True

    def _history_stream(self, spark) -> DataFrame:
        schema = "customer_id bigint, invoice_no string, invoice_date timestamp_ntz, revenue decimal(18,3)"
        return spark.readStream.schema(schema).parquet(self.seed_path)

    def start(self, feed: DataFrame, checkpoint: str, trigger: dict | None = None) -> list:
        """Start both aggregations over history followed by the de-duplicated feed."""
        spark = feed.sparkSession
        history = self._history_stream(spark)
        live = feed.dropDuplicates(LIVE_CONTENT).select(
            "customer_id", "invoice_no", "invoice_date", F.col("revenue").cast("decimal(18,3)").alias("revenue")
        )
        lines = history.unionByName(live)
        totals = lines.groupBy("customer_id").agg(
            F.max("invoice_date").alias("last_purchase"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("revenue").cast("decimal(28,3)").alias("revenue"),
        )
        pairs = lines.select("customer_id", "invoice_no").dropDuplicates(["customer_id", "invoice_no"])
        invoices = pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("invoices"))
        return [
            start_change_log(totals, self.totals, f"{checkpoint}/totals", trigger),
            start_change_log(invoices, self.invoices, f"{checkpoint}/invoices", trigger),
        ]

    def compact(self, spark) -> None:
        """Snapshot both change logs so later reads skip the batches already merged."""
        for log in (self.totals, self.invoices):
            current = log.latest(spark, ["customer_id"])
            if current is not None:
                log.compact(spark, current)

    def current(self, spark) -> DataFrame:
        """The summary now: each customer's newest totals and invoice count."""
        totals = self.totals.latest(spark, ["customer_id"])
        invoices = self.invoices.latest(spark, ["customer_id"])
        return totals.join(invoices, "customer_id").select(
            "customer_id", "last_purchase", F.col("invoices").cast("bigint").alias("invoices"),
            F.col("lines").cast("bigint").alias("lines"), "revenue",
        )


def feed_freshness(live: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per delivery batch: rows, and the median, 90th percentile and maximum arrival lag in minutes.

    The lag is the time from a line's invoice to its delivery. Percentiles are
    approximate (``percentile_approx``), so each batch's state stays small
    however many lines it holds.
    """
    gap = F.col("inserted_at") - F.col("invoice_date")
    minutes = (
        F.extract(F.lit("DAY"), gap).cast("bigint") * 1440
        + F.extract(F.lit("HOUR"), gap).cast("bigint") * 60
        + F.extract(F.lit("MINUTE"), gap).cast("bigint")
    )
    per_batch = live.withColumn("_lag", minutes.cast("double")).groupBy("inserted_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("_lag", [0.5, 0.9], accuracy).alias("_q"),
        F.max("_lag").cast("bigint").alias("max_lag_minutes"),
    )
    numbered = global_row_number(per_batch, [F.asc("inserted_at")], "batch_number")
    return numbered.select(
        "batch_number", "inserted_at", "rows",
        F.col("_q")[0].cast("bigint").alias("median_lag_minutes"),
        F.col("_q")[1].cast("bigint").alias("p90_lag_minutes"),
        "max_lag_minutes",
    )
