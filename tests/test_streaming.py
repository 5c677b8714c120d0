"""Streaming jobs: results equal the feed at rest, and restarts neither lose nor repeat rows."""

import datetime as dt

from pyspark.sql import functions as F

from churnwise.sources.tables import read_input
from churnwise.streaming import live


def _feed_files(spark, small_dir, folder, parts=3, only=None):
    rows = read_input(spark, small_dir, "live_lines").withColumn("_part", F.pmod(F.xxhash64("invoice_no"), F.lit(parts)))
    for p in range(parts) if only is None else only:
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{p}")
    return rows.drop("_part")


def test_ingest_survives_restart(spark, small_dir, scratch):
    feed, table, checkpoint = f"{scratch}/feed", f"{scratch}/table", f"{scratch}/checkpoint"

    def run():
        stream = live.live_stream(spark, f"{feed}/*", max_files_per_trigger=1)
        live.ingest_live(stream, table, checkpoint).awaitTermination()

    # The first delivery is ingested, the job stops; two more files arrive and the job resumes twice.
    _feed_files(spark, small_dir, feed, only=[0])
    run()
    first = spark.read.parquet(table).count()
    rest = _feed_files(spark, small_dir, feed, only=[1, 2])
    run()
    run()
    assert 0 < first < rest.count()
    got = spark.read.parquet(table).drop("ingested_at")
    assert got.exceptAll(rest).count() == 0 and rest.exceptAll(got).count() == 0
    assert spark.read.parquet(table).select("ingested_at").distinct().count() >= 2


def test_dedup_state_across_micro_batches(spark, small_dir, scratch):
    rest = _feed_files(spark, small_dir, f"{scratch}/feed")
    log = live.ChangeLog(f"{scratch}/log")
    stream = live.live_stream(spark, f"{scratch}/feed/*", max_files_per_trigger=1)
    live.start_change_log(live.dedup_changes(stream), log, f"{scratch}/checkpoint").awaitTermination()
    got = live.deduplicated(log.read(spark))
    want = rest.groupBy(*live.LIVE_CONTENT).agg(F.min("inserted_at").alias("inserted_at"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_late_lines_delay(spark):
    import datetime as dt

    # Made-up feed lines for the test: on time, just over an hour late, and days late.
    rows = [("1", 1, "A", 1, None, None, "UK", dt.datetime(2011, 12, 10, 10, 0), dt.datetime(2011, 12, 10, 11, 0)),
            ("2", 1, "A", 1, None, None, "UK", dt.datetime(2011, 12, 10, 10, 0), dt.datetime(2011, 12, 10, 11, 0, 30)),
            ("3", 1, "A", 1, None, None, "UK", dt.datetime(2011, 12, 1, 10, 0), dt.datetime(2011, 12, 10, 11, 59, 59))]
    from churnwise.sources.tables import LIVE_LINE_SCHEMA

    df = spark.createDataFrame(rows, LIVE_LINE_SCHEMA)
    got = {r["invoice_no"]: r["delay_minutes"] for r in live.late_lines(df).collect()}
    assert got == {"2": 60, "3": 9 * 1440 + 119}


def test_feed_freshness_percentiles(spark, small_dir):
    rest = read_input(spark, small_dir, "live_lines")
    got = {r["inserted_at"]: r for r in live.feed_freshness(rest).collect()}
    lags = {}
    for r in rest.collect():
        lags.setdefault(r["inserted_at"], []).append((r["inserted_at"] - r["invoice_date"]).total_seconds() // 60)
    assert set(got) == set(lags)
    numbers = sorted(r["batch_number"] for r in got.values())
    assert numbers == list(range(1, len(numbers) + 1))
    for batch, values in lags.items():
        row = got[batch]
        assert row["rows"] == len(values) and row["max_lag_minutes"] == max(values)
        for q, col in ((0.5, "median_lag_minutes"), (0.9, "p90_lag_minutes")):
            v = row[col]
            assert v in values
            assert sum(x <= v for x in values) >= q * len(values)
            assert sum(x < v for x in values) < q * len(values) or v == min(values)


def test_customer_upsert_across_restarts(spark, small_dir, scratch):
    from churnwise.operators import cleaning

    feed = f"{scratch}/feed"
    sales = cleaning.clean_sales(read_input(spark, small_dir, "invoice_lines"))
    upsert = live.CustomerUpsert(f"{scratch}/tables")
    upsert.seed(sales)

    def run():
        for query in upsert.start(live.live_stream(spark, f"{feed}/*", max_files_per_trigger=1), f"{scratch}/cp"):
            query.awaitTermination()

    _feed_files(spark, small_dir, feed, only=[0])
    run()
    rest = _feed_files(spark, small_dir, feed, only=[1, 2])
    run()
    run()
    fed = rest.dropDuplicates(live.LIVE_CONTENT).select(
        "customer_id", "invoice_no", "invoice_date", F.col("revenue").cast("decimal(18,3)").alias("revenue"))
    history = sales.select("customer_id", "invoice_no", "invoice_date", "revenue")
    want = live.customer_summary(history.unionByName(fed)).select("customer_id", "last_purchase", "invoices", "lines", "revenue")
    got = upsert.current(spark)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_sample_batch_is_exact_and_reproducible(spark, small_dir):
    from churnwise.operators import cleaning

    sales = cleaning.clean_sales(read_input(spark, small_dir, "invoice_lines"))
    a = live.sample_batch(sales, 10, 42).collect()
    b = live.sample_batch(sales.repartition(7), 10, 42).collect()
    c = live.sample_batch(sales, 10, 43).collect()
    assert len(a) == 10 and sorted(a) == sorted(b) and sorted(a) != sorted(c)
    assert live.sample_batch(sales.limit(3), 10, 42).count() == 3
    assert all(r["unit_price"].as_tuple().exponent == -2 for r in a)


def test_compacted_logs_stay_exact_across_runs(spark, small_dir, scratch):
    feed, log = f"{scratch}/feed", live.ChangeLog(f"{scratch}/hourly")
    checkpoint = f"{scratch}/checkpoint"

    def run():
        stream = live.live_stream(spark, f"{feed}/*", max_files_per_trigger=1)
        live.start_change_log(live.hourly_changes(stream), log, checkpoint).awaitTermination()
        log.compact(spark, log.latest(spark, ["window_start"]))

    _feed_files(spark, small_dir, feed, only=[0])
    run()
    rest = _feed_files(spark, small_dir, feed, only=[1, 2])
    run()
    got = log.latest(spark, ["window_start"]).select("window_start", "window_end", "lines", "revenue")
    want = live.hourly_changes(rest)  # the same aggregation over the feed at rest
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert spark.read.parquet(log.snapshots).select("at").distinct().count() == 2


def test_winbacks_and_visits_across_restarts(spark, small_dir, scratch):
    feed, log, visits = f"{scratch}/feed", live.ChangeLog(f"{scratch}/invoices"), live.VisitLog(f"{scratch}/visits", buckets=4)

    def run():
        stream = live.live_stream(spark, f"{feed}/*", max_files_per_trigger=1)
        live.start_change_log(live.invoice_changes(stream, dt.datetime(2011, 12, 10)), log, f"{scratch}/cp1").awaitTermination()
        visits.start(stream, f"{scratch}/cp2").awaitTermination()

    _feed_files(spark, small_dir, feed, only=[0])
    run()
    rest = _feed_files(spark, small_dir, feed, only=[1, 2])
    run()
    run()
    lines = {tuple(r) for r in rest.select(*live.LIVE_CONTENT).collect()}  # distinct lines of the whole feed
    place = {name: i for i, name in enumerate(live.LIVE_CONTENT)}
    bought = {}
    for line in lines:
        if line[place["quantity"]] > 0 and line[place["invoice_date"]] >= dt.datetime(2011, 12, 10):
            bought.setdefault(line[place["customer_id"]], []).append(line)
    churned = sorted(bought)[::2]
    table = spark.createDataFrame([(c, 0.5) for c in [*churned, -1]], "customer_id long, churn_probability double")
    found = live.winbacks(log.latest(spark, ["customer_id", "invoice_no"]), table).collect()
    of = lambda c, name: [line[place[name]] for line in bought[c]]
    assert {tuple(r) for r in found} == {
        (c, min(of(c, "invoice_date")), max(of(c, "invoice_date")), len(set(of(c, "invoice_no"))), sum(of(c, "revenue")), 0.5) for c in churned
    }
    want = live.visits(rest.select(*live.LIVE_CONTENT).distinct())
    got = visits.current(spark).select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_late_line_joins_two_visits(spark, scratch):
    # Made-up feed lines: half past follows the full hour at once, eleven comes too late, until a line in between arrives.
    line = lambda hour, minute: ("1", 1, "A", 1, None, 2, "UK", dt.datetime(2011, 12, 10, hour, minute), dt.datetime(2011, 12, 11))
    log = live.VisitLog(f"{scratch}/visits")
    table = lambda *times: spark.createDataFrame([line(*t) for t in times], ", ".join(f"{c} {t}" for c, t in zip(
        [*live.LIVE_CONTENT, "inserted_at"], ["string", "long", "string", "long", "int", "int", "string", "timestamp_ntz", "timestamp_ntz"])))
    log.add(table((10, 0), (10, 30), (11, 1)), 0)
    assert sorted(r.lines for r in log.current(spark).collect()) == [1, 2]
    for _ in range(2):  # the batch is tried twice
        log.add(table((10, 45)), 1)
        assert [(r.visit_start.hour, r.visit_end.minute, r.lines, r.invoices) for r in log.current(spark).collect()] == [(10, 1, 4, 1)]


def test_active_customers_from_daily_summaries(spark, small_dir, odd_dir):
    from churnwise.plans import live as jobs, live_sql
    from tests.helpers import duckdb_frame

    for folder in (small_dir, odd_dir):
        want = {r.day.date(): r[1:] for r in duckdb_frame(live_sql.ACTIVE_CUSTOMERS_SQL, folder).itertuples(index=False)}
        got = {r.day: r[1:] for r in jobs.active_customers(spark, folder).collect()}
        assert got.keys() == want.keys()
        for day, counts in want.items():
            assert all(abs(x - y) <= (0.05 * y if y >= 20 else 0) for x, y in zip(got[day], counts))
