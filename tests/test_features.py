import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnwise import config
from churnwise.operators import cleaning, features, marts
from churnwise.sources.tables import INVOICE_LINE_SCHEMA

# Made-up invoice lines for the test; each description says what the row exercises.
EDGE_LINES = [
    ("1001", "A1", "first line of an invoice", 2, "2011-01-10 09:00:00", "5.00", 1, "United Kingdom"),
    ("1001", "B2", "second line of that invoice", 4, "2011-01-10 09:00:00", "2.50", 1, "United Kingdom"),
    ("1002", "A1", "14 hours before the cutoff", 4, "2011-09-29 10:00:00", "5.00", 1, "United Kingdom"),
    ("1003", "A1", "exactly at label start", 1, "2011-10-01 00:00:00", "5.00", 1, "United Kingdom"),
    ("C1004", "A1", "return after the cutoff", -4, "2011-11-05 12:00:00", "5.00", 1, "United Kingdom"),
    ("1005", "C3", "country tie", 10, "2011-03-01 15:00:00", "1.20", 2, "Germany"),
    ("1006", "C3", "42 hours later", 5, "2011-03-03 09:00:00", "1.20", 2, "France"),
    ("1007", "C3", "between the windows", 5, "2011-09-30 11:00:00", "1.20", 2, "Germany"),
    ("1008", "D4", "duplicate", 3, "2010-12-15 08:30:00", "10.00", 3, "Spain"),
    ("1008", "D4", "duplicate", 3, "2010-12-15 08:30:00", "10.00", 3, "Spain"),
    ("1009", "D4", "after label end", 1, "2011-12-31 10:00:00", "10.00", 3, "Spain"),
    ("C1010", "D4", "free return", -2, "2011-01-05 10:00:00", "0.00", 3, "Spain"),
    ("1011", "E5", "sub-penny price at the cutoff", 1, "2011-09-30 00:00:00", "0.001", 4, "United Kingdom"),
    ("1012", "A1", "first seen after the cutoff", 6, "2011-11-20 14:00:00", "5.00", 5, "France"),
    ("C1013", "B2", "customer with only a return", -1, "2011-05-05 10:00:00", "2.50", 6, "Spain"),
    ("1014", "A1", "no customer", 2, "2011-06-01 10:00:00", "5.00", None, "United Kingdom"),
    ("1015", "A1", "zero quantity", 0, "2011-06-01 10:00:00", "5.00", 1, "United Kingdom"),
    ("1016", "A1", "zero price", 7, "2011-06-01 10:00:00", "0.00", 1, "United Kingdom"),
]

EXPECTED = {
    1: (0, 2, "40", 13.333333, 2, 10, 262, "United Kingdom", 3, 0.266667, 0),
    2: (210, 2, "18", 9.0, 1, 15, 1, "France", 1, 0.0, 1),
    3: (288, 1, "60", 30.0, 1, 6, 0, "Spain", 0, 0.222222, 1),
    4: (0, 1, "0.001", 0.001, 1, 1, 0, "United Kingdom", 3, 0.0, 1),
}


@pytest.fixture()
def edge_lines(spark):
    rows = [
        (a, b, c, q, dt.datetime.fromisoformat(d), Decimal(p), cid, country)
        for a, b, c, q, d, p, cid, country in EDGE_LINES
    ]
    return spark.createDataFrame(rows, INVOICE_LINE_SCHEMA)


def test_split_counts(edge_lines):
    counts = cleaning.line_counts(edge_lines)
    assert counts == {"raw": 18, "sales": 12, "returns": 3}
    assert cleaning.clean_sales(edge_lines).count() == 12
    assert cleaning.extract_returns(edge_lines).count() == 3


def test_features_match_hand_derived_values(edge_lines):
    rows = {r["customer_id"]: r for r in features.customer_features(edge_lines).collect()}
    assert set(rows) == set(EXPECTED)
    for cid, (rec, freq, mon, aov, uniq, items, ten, country, seas, rr, churned) in EXPECTED.items():
        r = rows[cid]
        assert (r["recency"], r["frequency"], r["unique_products"], r["total_items"], r["tenure"]) == (
            rec, freq, uniq, items, ten)
        assert r["monetary"] == Decimal(mon)
        assert r["avg_order_value"] == pytest.approx(aov, abs=1e-6)
        assert r["country"] == country and r["season"] == seas and r["churned"] == churned
        assert r["return_rate"] == pytest.approx(rr, abs=1e-6)
        assert r["country_group"] == country  # fewer than six countries: all keep their own group


def test_leak_free_return_rate(edge_lines):
    rows = {r["customer_id"]: r for r in features.customer_features(edge_lines, return_until=config.CUTOFF).collect()}
    assert rows[1]["return_rate"] == 0.0
    assert rows[3]["return_rate"] == pytest.approx(0.25)  # the December sale falls after the cutoff


def test_features_of_several_cutoffs_equal_those_of_each(spark, edge_lines):
    odd = [  # made up for the test: no invoice number, product or country, and a tie between countries later on
        (None, None, "nothing known", 3, dt.datetime(2011, 2, 1), Decimal("1.00"), 7, None),
        ("1017", "C3", "second French line", 1, dt.datetime(2011, 6, 15), Decimal("1.20"), 2, "France"),
    ]
    lines = edge_lines.unionByName(spark.createDataFrame(odd, INVOICE_LINE_SCHEMA))
    windows = [
        (dt.datetime(2011, 3, 1), dt.datetime(2011, 3, 2), dt.datetime(2011, 6, 30)),
        (config.CUTOFF, config.LABEL_START, config.LABEL_END),
        (dt.datetime(2000, 1, 31), dt.datetime(2000, 2, 1), dt.datetime(2000, 4, 30)),
    ]
    tables = features.customer_features_at(lines, windows)
    for table, (cutoff, start, end) in zip(tables, windows, strict=True):
        alone = features.customer_features(lines, cutoff, start, end, return_until=cutoff)
        assert table.dtypes == alone.dtypes
        assert sorted(map(repr, table.collect())) == sorted(map(repr, alone.collect()))
    assert [table.count() for table in tables] == [3, 5, 0]


def test_return_rates_skip_return_only_customers(edge_lines):
    rates = {r["customer_id"]: r for r in features.return_rates(edge_lines).collect()}
    assert 6 not in rates
    assert (rates[1]["units_sold"], rates[1]["units_returned"]) == (11, 4)


def test_staging_rounds_price_but_not_revenue(edge_lines):
    staged = cleaning.stage_transactions(edge_lines).where(F.col("customer_id") == 4).first()
    assert staged["unit_price"] == Decimal("0.00") and staged["revenue"] == Decimal("0.001")


def test_risk_mart_keeps_unlabelled_customers(spark, edge_lines):
    staged = cleaning.stage_transactions(edge_lines)
    segments = marts.customer_segments(staged, dt.date(2011, 12, 10))
    mart = {r["customer_id"]: r for r in marts.revenue_at_risk_mart(segments, features.customer_features(edge_lines)).collect()}
    assert set(mart) == {1, 2, 3, 4, 5}
    assert mart[5]["return_rate"] is None and mart[5]["churned"] is None
    assert mart[4]["estimated_revenue_at_risk"] == Decimal("0.00")
    assert mart[3]["estimated_revenue_at_risk"] == Decimal("24.50")  # 70.000 x 0.35 over all history


def test_top_categories_ties_go_to_smaller_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "country string")
    got = [tuple(r) for r in features.top_categories(df, "country", 2).collect()]
    assert got == [(1, "c", 2), (2, "a", 1)]


def test_step_by_step_blocks_agree_with_the_feature_job(edge_lines):
    sales, returns = cleaning.clean_sales(edge_lines), cleaning.extract_returns(edge_lines)
    sold = {r["customer_id"]: r["units_sold"] for r in features.units_sold(sales).collect()}
    returned = {r["customer_id"]: r["units_returned"] for r in features.units_returned(returns).collect()}
    rates = {r["customer_id"]: r for r in features.return_rates(edge_lines).collect()}
    for cid, r in rates.items():
        assert r["units_sold"] == sold[cid] and r["units_returned"] == returned.get(cid, 0)

    history, outcome = cleaning.split_by_time(sales, config.CUTOFF, config.LABEL_START, config.LABEL_END)
    assert history.count() == 8 and outcome.count() == 2  # of 12 sales, one falls between the windows, one after
    job = {r["customer_id"]: r for r in features.customer_features(edge_lines).collect()}
    base = history.select("customer_id").distinct()
    labelled = {r["customer_id"]: r["churned"] for r in features.label_churn(base, outcome).collect()}
    assert labelled == {cid: r["churned"] for cid, r in job.items()}
    with_rates = features.attach_return_rate(base, features.return_rates(edge_lines))
    assert {r["customer_id"]: round(r["return_rate"], 6) for r in with_rates.collect()} == {
        cid: round(r["return_rate"], 6) for cid, r in job.items()}
