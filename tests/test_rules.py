import datetime as dt

from pyspark.sql import functions as F

from churnwise.functions import (
    behaviour_segment,
    campaign_segment,
    elapsed_days,
    flat_revenue_at_risk,
    format_count,
    format_money,
    format_percent,
    ntile_of_rank,
    quintile_segment,
    risk_action,
    risk_tier,
    season,
)

PAIRS = [(30, 5), (31, 5), (30, 2), (121, 3), (181, 2), (180, 2)]


def test_behaviour_segments(spark):
    df = spark.createDataFrame(PAIRS, "r int, f int")
    got = [r[0] for r in df.select(behaviour_segment("r", "f")).collect()]
    assert got == ["Champion", "Loyal", "New Customer", "At Risk", "Lost", "Potential Loyalist"]


def test_campaign_segments(spark):
    df = spark.createDataFrame(PAIRS, "r int, f int")
    got = [r[0] for r in df.select(campaign_segment("r", "f")).collect()]
    assert got == ["Champion", "Loyal", "Other", "At Risk", "At Risk", "At Risk"]


def test_quintile_segments(spark):
    cases = [(4, 4, "Champion"), (5, 3, "Loyal Customer"), (4, 1, "New Customer"), (3, 3, "Potential Loyalist"),
             (2, 5, "At Risk"), (3, 2, "Lost Customer"), (1, 1, "Lost Customer")]
    df = spark.createDataFrame([c[:2] for c in cases], "r int, f int")
    assert [r[0] for r in df.select(quintile_segment("r", "f")).collect()] == [c[2] for c in cases]


def test_elapsed_days_ignores_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2011, 3, 13, 2, 30), dt.datetime(2011, 3, 14, 3, 0))], "a timestamp_ntz, b timestamp_ntz"
        )
        assert df.select(elapsed_days("a", "b")).first()[0] == 1
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_elapsed_days_counts_whole_periods(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2011, 9, 29, 10), dt.datetime(2011, 9, 30)), (dt.datetime(2011, 1, 10, 9), dt.datetime(2011, 9, 29, 10))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(elapsed_days("a", "b")).collect()] == [0, 262]


def test_season(spark):
    df = spark.range(1, 13).select(season(F.col("id")).alias("s"))
    assert [r[0] for r in df.collect()] == [0, 0, 1, 1, 1, 2, 2, 2, 3, 3, 3, 0]


def test_flat_revenue_at_risk_uses_decimal_rounding(spark):
    df = spark.createDataFrame([("0.100",), ("1000.005",)], "m string").select(F.col("m").cast("decimal(18,3)").alias("m"))
    got = [r[0] for r in df.select(flat_revenue_at_risk("m")).collect()]
    assert [str(v) for v in got] == ["0.04", "350.00"]


def test_risk_tiers_are_strict(spark):
    df = spark.createDataFrame([(0.4,), (0.7,), (0.71,)], "p double")
    rows = df.select(risk_tier("p"), risk_action("p")).collect()
    assert [tuple(r) for r in rows] == [
        ("low", "no action"), ("moderate", "re-engagement email"), ("high", "retention offer")
    ]


def test_ntile_matches_sql(spark):
    n = 7
    df = spark.range(1, n + 1).select(ntile_of_rank(F.col("id"), F.lit(n), 5).alias("t"))
    assert [r[0] for r in df.collect()] == [1, 1, 2, 2, 3, 4, 5]
    for total in range(1, 23):
        mine = [r[0] for r in spark.range(1, total + 1).select(ntile_of_rank(F.col("id"), F.lit(total), 5)).collect()]
        sql = [r[0] for r in spark.sql(f"SELECT ntile(5) OVER (ORDER BY id) FROM range(1, {total + 1})").collect()]
        assert mine == sql


def test_display_formats(spark):
    df = spark.createDataFrame([(1234567, 1234567.5, 0.2345), (0, 0.5, 0.0)], "n bigint, money double, share double")
    rows = df.select(format_count("n"), format_money("money"), format_percent("share")).collect()
    assert tuple(rows[0]) == ("1,234,567", "£1,234,568", f"{0.2345:.1%}")
    assert tuple(rows[1]) == ("0", "£0", "0.0%")
