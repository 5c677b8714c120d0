"""Batch jobs over a folder of input tables: cleaning, features, marts, reports.

Each job takes the Spark session and the folder holding the Parquet input tables
(``invoice_lines.parquet`` and friends) and returns its result as a DataFrame.
Jobs that publish a stage write it under the session's workspace (see
``churnwise.config.workspace``) and return the stored table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import config
from churnwise.operators import baskets, cleaning, features, incremental, lifetimes, marts, quality, reports
from churnwise.sources import csv_extract, warehouse
from churnwise.streaming import live
from churnwise.sources.tables import read_input, write_and_reload

log = logging.getLogger("churnwise")


def invoice_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """The raw invoice lines of the input folder, with their declared schema."""
    return read_input(spark, input_dir, "invoice_lines")


def _stage_path(spark: SparkSession, input_dir: str, name: str) -> str:
    """Location of a published stage table (replaced on every run) in the workspace."""
    return f"{config.workspace(spark, input_dir)}/{name}"


# Cleaning ---------------------------------------------------------------------------------


def clean_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """The cleaning job: store clean sales and return rates, report line counts, return the sales."""
    lines = invoice_lines(spark, input_dir)
    counts = cleaning.line_counts(lines)
    log.info("invoice lines: %(raw)d raw, %(sales)d sales, %(returns)d returns", counts)
    write_and_reload(features.return_rates(lines), _stage_path(spark, input_dir, "return_rates"))
    return write_and_reload(cleaning.clean_sales(lines), _stage_path(spark, input_dir, "clean_sales"))


def return_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Customer return lines with their value."""
    return cleaning.extract_returns(invoice_lines(spark, input_dir))


def matched_returns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return lines with the purchase behind each and the days in between."""
    return cleaning.match_returns(invoice_lines(spark, input_dir))


def bought_together(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each product, the five products most often bought with it."""
    return baskets.bought_together(cleaning.clean_sales(invoice_lines(spark, input_dir)))


def retention_offers(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each customer, up to three products to offer that go with what they buy."""
    sales = sales_of(spark, input_dir)
    return baskets.retention_offers(sales, baskets.bought_together(sales))


def return_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Units sold and returned and the return rate per customer, all history."""
    return features.return_rates(invoice_lines(spark, input_dir))


def return_rates_until_cutoff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return rates from lines at or before the feature cutoff only."""
    return features.return_rates(invoice_lines(spark, input_dir), until=config.CUTOFF)


def data_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Type, null count and row count of every invoice-line column."""
    return quality.profile_table(invoice_lines(spark, input_dir))


def table_preview(spark: SparkSession, input_dir: str) -> DataFrame:
    """A quick look at five raw invoice lines."""
    return reports.preview(invoice_lines(spark, input_dir), 5)


# Features ---------------------------------------------------------------------------------


def features_of(spark: SparkSession, input_dir: str, leak_free: bool = False) -> DataFrame:
    """Labelled customer features (not stored)."""
    until = config.CUTOFF if leak_free else None
    return features.customer_features(invoice_lines(spark, input_dir), return_until=until)


def customer_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """The feature job: store the labelled features, report the class balance, return the table."""
    stored = write_and_reload(features_of(spark, input_dir), _stage_path(spark, input_dir, "customer_features"))
    balance = reports.class_balance(stored).first()
    log.info("customer features: %d customers, %d churned, %d active",
             balance["customers"], balance["churned"], balance["active"])
    return stored


def customer_features_leak_free(spark: SparkSession, input_dir: str) -> DataFrame:
    """Customer features whose return rate uses only lines up to the cutoff."""
    return features_of(spark, input_dir, leak_free=True)


def class_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Churned and active customers and the churn rate."""
    return reports.class_balance(features_of(spark, input_dir))


def top_countries(spark: SparkSession, input_dir: str) -> DataFrame:
    """The five countries with the most featured customers."""
    return features.top_categories(features_of(spark, input_dir), "country", config.TOP_COUNTRIES)


# Warehouse --------------------------------------------------------------------------------


def staged_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Typed staging view of clean sales."""
    return cleaning.stage_transactions(invoice_lines(spark, input_dir))


def segments_of(spark: SparkSession, input_dir: str) -> DataFrame:
    """The RFM segment mart as of the mart date (not registered as views)."""
    return marts.customer_segments(staged_transactions(spark, input_dir), config.MART_AS_OF)


def risk_mart_of(spark: SparkSession, input_dir: str) -> DataFrame:
    """The flat revenue-at-risk mart built from the segment mart and the features."""
    return marts.revenue_at_risk_mart(segments_of(spark, input_dir), features_of(spark, input_dir))


def customer_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """The RFM segment mart; staging and both marts are exposed as SQL views."""
    staged = staged_transactions(spark, input_dir)
    segments = marts.customer_segments(staged, config.MART_AS_OF)
    risk = marts.revenue_at_risk_mart(segments, features_of(spark, input_dir))
    warehouse.register_views({
        "stg_transactions": staged, "customer_segments": segments, "revenue_at_risk": risk,
    })
    return segments


def revenue_at_risk_mart(spark: SparkSession, input_dir: str) -> DataFrame:
    """Segments joined to churn labels with a flat 35% revenue at risk."""
    return risk_mart_of(spark, input_dir)


def top_flat_risk_by_segment(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 20 customers with the most flat revenue at risk, with their segment."""
    return marts.top_flat_risk(risk_mart_of(spark, input_dir), 20)


def mart_segment_churn(spark: SparkSession, input_dir: str) -> DataFrame:
    """Churn rate and flat revenue at risk per warehouse segment."""
    return marts.segment_churn(risk_mart_of(spark, input_dir))


def warehouse_data_tests(spark: SparkSession, input_dir: str) -> DataFrame:
    """The seven declared warehouse tests with failure counts."""
    staged = staged_transactions(spark, input_dir)
    segments = marts.customer_segments(staged, config.MART_AS_OF)
    risk = marts.revenue_at_risk_mart(segments, features_of(spark, input_dir))
    return quality.warehouse_data_tests(staged, segments, risk)


def publish_warehouse(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace the warehouse's raw_transactions and customer_features tables; report rows written."""
    lines = invoice_lines(spark, input_dir)
    target = _stage_path(spark, input_dir, "warehouse")
    counts = {
        "raw_transactions": warehouse.publish_table(cleaning.clean_sales(lines), "raw_transactions", target),
        "customer_features": warehouse.publish_table(features.customer_features(lines), "customer_features", target),
    }
    return warehouse.publish_report(spark, counts)


# Reports ----------------------------------------------------------------------------------


def sales_of(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean sales of the input folder (not stored)."""
    return cleaning.clean_sales(invoice_lines(spark, input_dir))


def monthly_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sales revenue per calendar month."""
    return reports.monthly_revenue(sales_of(spark, input_dir))


def behaviour_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Behaviour segment of every featured customer."""
    return reports.behaviour_segments(features_of(spark, input_dir))


def churn_by_behaviour_segment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Churn rate per behaviour segment, highest first."""
    return reports.churn_by_segment(features_of(spark, input_dir))


def return_value_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return rate against monetary value, tagged active or churned."""
    return reports.return_value_points(features_of(spark, input_dir))


def cohort_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct buying customers per cohort month and age."""
    return reports.cohort_counts(sales_of(spark, input_dir))


def cohort_counts_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cohort activity with approximate distinct counts."""
    return reports.cohort_counts_approx(sales_of(spark, input_dir))


def cohort_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Share of each cohort still buying at each age."""
    return reports.cohort_retention(reports.cohort_counts(sales_of(spark, input_dir)))


def cohort_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cohort retention pivoted to ages 0 to 11."""
    return reports.cohort_matrix(reports.cohort_retention(reports.cohort_counts(sales_of(spark, input_dir))))


def live_sample_batch(spark: SparkSession, input_dir: str) -> DataFrame:
    """An exact-size seeded sample of ten clean sales in the live-feed schema."""
    return live.sample_batch(sales_of(spark, input_dir), 10, config.SEED)


# Raw CSV extract --------------------------------------------------------------------------


def parsed_extract(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the raw extract once and store every line with its outcome.

    The stored table is partitioned by outcome, so typed lines and rejects are
    each read back with partition pruning and the parse runs a single time.
    """
    parsed = csv_extract.parse_extract(read_input(spark, input_dir, "csv_extract"))
    path = config.scratch_path(spark, input_dir, "extract_parsed")
    parsed.write.mode("overwrite").partitionBy("outcome").parquet(path)
    stored = spark.read.schema(parsed.schema).parquet(path)
    counts = {r["outcome"]: r["n"] for r in stored.groupBy("outcome").count().withColumnRenamed("count", "n").collect()}
    log.info("extract lines: %s", counts)
    return stored


def extract_ingest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Typed invoice lines from the raw extract, stored; invalid lines are quarantined alongside."""
    parsed = parsed_extract(spark, input_dir)
    write_and_reload(csv_extract.rejected_lines(parsed), _stage_path(spark, input_dir, "extract_rejects"))
    return write_and_reload(csv_extract.typed_lines(parsed), _stage_path(spark, input_dir, "extract_lines"))


def extract_rejects(spark: SparkSession, input_dir: str) -> DataFrame:
    """The extract lines that failed parsing or validation, with the reason."""
    return csv_extract.rejected_lines(parsed_extract(spark, input_dir))


def extract_to_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """From raw CSV lines to stored rejects, clean sales, return rates and labelled features."""
    parsed = parsed_extract(spark, input_dir)
    write_and_reload(csv_extract.rejected_lines(parsed), _stage_path(spark, input_dir, "extract_rejects"))
    lines = csv_extract.typed_lines(parsed).drop("file_name", "line_no")
    write_and_reload(cleaning.clean_sales(lines), _stage_path(spark, input_dir, "extract_clean_sales"))
    write_and_reload(features.return_rates(lines), _stage_path(spark, input_dir, "extract_return_rates"))
    return write_and_reload(features.customer_features(lines), _stage_path(spark, input_dir, "extract_features"))


# Incremental refresh ----------------------------------------------------------------------

REFRESH_SPLIT = "2011-07-01 00:00:00"


def incremental_features_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store features of the lines before the split date, then add all later lines to them."""
    lines = invoice_lines(spark, input_dir)
    split = F.lit(REFRESH_SPLIT).cast("timestamp_ntz")
    store = incremental.FeatureStore(config.scratch_path(spark, input_dir, "incremental_features"), buckets=16)
    store.add(lines.where(F.col("invoice_date") < split), 0)
    store.add(lines.where(F.col("invoice_date") >= split), 1)
    return store.current(spark)


def repurchase_curves(spark: SparkSession, input_dir: str) -> DataFrame:
    """How long customers take to buy again, by the number of purchases made so far."""
    return lifetimes.repurchase_curves(cleaning.clean_sales(invoice_lines(spark, input_dir)))


def expected_customer_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Purchases and revenue to expect from every customer in the three months after the feature cutoff."""
    return lifetimes.expected_customer_value(cleaning.clean_sales(invoice_lines(spark, input_dir)), config.CUTOFF)


def rfm_quintiles_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """RFM quintile scores from approximate tile boundaries, with segment labels."""
    rfm = marts.rfm_base(staged_transactions(spark, input_dir), config.MART_AS_OF)
    scored = marts.label_segments(marts.approximate_rfm_scores(rfm))
    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score", "segment_label"
    )


def segment_migration(spark: SparkSession, input_dir: str) -> DataFrame:
    """How customers moved between RFM segments from the feature cutoff to the mart date."""
    return marts.segment_migration(
        staged_transactions(spark, input_dir), config.CUTOFF.date(), config.MART_AS_OF
    )
