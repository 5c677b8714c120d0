"""Live-feed jobs: each runs a Structured Streaming query over the feed until it is
caught up (``availableNow``) and returns the resulting table.

Streams read ``live_lines.parquet`` from the input folder; their checkpoints and
tables live in the workspace, so running a job again resumes where the previous
run stopped and adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import config
from churnwise.operators import activity, campaigns, cleaning
from churnwise.plans.batch import retention_offers
from churnwise.plans.modelling import current_churn_scores, stored_features, stored_scores
from churnwise.sources.tables import read_input, write_and_reload
from churnwise.streaming import live


def _stream_dir(spark: SparkSession, input_dir: str, name: str) -> str:
    """Folder holding one stream's checkpoint and tables."""
    return f"{config.workspace(spark, input_dir)}/streams/{name}"


def _feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """The live feed of the input folder as a stream."""
    # A pattern matches the table whether it is one file or a folder of files.
    return live.live_stream(spark, f"{input_dir}/live_lines.parque[t]")


def live_ingest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Append the live feed to the live table and return the table."""
    base = _stream_dir(spark, input_dir, "live_ingest")
    live.ingest_live(_feed(spark, input_dir), f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/table")


def live_late_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the lines that arrived more than an hour after their invoice time."""
    base = _stream_dir(spark, input_dir, "live_late_lines")
    late = live.late_lines(_feed(spark, input_dir))
    live.start_append(late, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/table")


def live_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct live lines with their first arrival, kept by streaming state."""
    base = _stream_dir(spark, input_dir, "live_dedup")
    log = live.ChangeLog(f"{base}/log")
    live.start_change_log(live.dedup_changes(_feed(spark, input_dir)), log, f"{base}/checkpoint").awaitTermination()
    log.compact(spark, live.deduplicated(log.read(spark)))
    return live.deduplicated(log.read(spark))


def live_hourly_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lines and revenue per event-time hour over distinct live lines, late lines included."""
    base = _stream_dir(spark, input_dir, "live_hourly_revenue")
    log = live.ChangeLog(f"{base}/log")
    live.start_change_log(live.hourly_changes(_feed(spark, input_dir)), log, f"{base}/checkpoint").awaitTermination()
    log.compact(spark, log.latest(spark, ["window_start"]))
    return log.latest(spark, ["window_start"]).select("window_start", "window_end", "lines", "revenue")


def live_customer_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per-customer purchase summary seeded from history and upserted from the live feed."""
    base = _stream_dir(spark, input_dir, "live_customer_upsert")
    upsert = live.CustomerUpsert(f"{base}/tables")
    if not upsert.seeded(spark):
        upsert.seed(cleaning.clean_sales(read_input(spark, input_dir, "invoice_lines")))
    for query in upsert.start(_feed(spark, input_dir), f"{base}/checkpoint"):
        query.awaitTermination()
    upsert.compact(spark)
    return upsert.current(spark)


def live_winbacks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Customers counted as churned who buy again in the live feed, with their score and new revenue."""
    base = _stream_dir(spark, input_dir, "live_winbacks")
    log = live.ChangeLog(f"{base}/log")
    changes = live.invoice_changes(_feed(spark, input_dir), config.LABEL_START)
    live.start_change_log(changes, log, f"{base}/checkpoint").awaitTermination()
    invoices = log.latest(spark, ["customer_id", "invoice_no"])
    log.compact(spark, invoices)
    features = stored_features(spark, input_dir)
    churned = features.where("churned = 1").select("customer_id")
    churned = stored_scores(spark, input_dir, features).select("customer_id", "churn_probability").join(churned, "customer_id")
    return live.winbacks(log.latest(spark, ["customer_id", "invoice_no"]), churned)


def call_list(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whom to call today and what to offer them; replaces the stored call list.

    Starts from everybody's score as of today and leaves out customers whom the live feed
    shows to be won back.
    """
    won_back = live_winbacks(spark, input_dir).select("customer_id")
    at_risk = current_churn_scores(spark, input_dir).join(won_back, "customer_id", "left_anti")
    calls = campaigns.call_list(at_risk, retention_offers(spark, input_dir))
    return write_and_reload(calls, f"{config.workspace(spark, input_dir)}/call_list")


def live_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each customer's shopping visits in the live feed, corrected when late lines arrive."""
    base = _stream_dir(spark, input_dir, "live_sessions")
    log = live.VisitLog(f"{base}/tables")
    log.start(_feed(spark, input_dir), f"{base}/checkpoint").awaitTermination()
    return log.current(spark)


def active_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Customers active in the last 1, 7, 30 and 90 days, for each day, from stored daily summaries."""
    summaries = activity.DailyActivity(f"{config.workspace(spark, input_dir)}/daily_activity")
    summaries.add(cleaning.clean_sales(read_input(spark, input_dir, "invoice_lines")), 0)
    summaries.add(read_input(spark, input_dir, "live_lines").where("quantity > 0"), 1)
    return summaries.active_customers(spark)


def live_ingest_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows and event-time range per delivery batch of the live feed, in arrival order."""
    return live.ingest_audit(read_input(spark, input_dir, "live_lines"))


def live_lines_at_rest(spark: SparkSession, input_dir: str) -> DataFrame:
    """The live feed read as a table (for checks against the streaming results)."""
    return read_input(spark, input_dir, "live_lines").select(*live.LIVE_CONTENT, F.col("inserted_at"))


def live_feed_freshness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Arrival-lag percentiles per delivery batch of the live feed, in arrival order."""
    return live.feed_freshness(read_input(spark, input_dir, "live_lines"))
