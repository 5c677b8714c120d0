import datetime as dt

import numpy as np
import pytest

from churnwise.operators import lifetimes

SALES = "customer_id long, invoice_date timestamp_ntz, revenue decimal(18,3)"


def sales(spark, days):
    """Made-up sales: (customer, day of January 2011) pairs."""
    return spark.createDataFrame([(c, dt.datetime(2011, 1, 1, 9) + dt.timedelta(d), 2) for c, d in days], SALES.replace("decimal(18,3)", "int"))


def test_curves_count_open_waits(spark):
    # First waits: ended after 2 and 5 days, and open for 3. The second ones are open.
    rows = lifetimes.repurchase_curves(sales(spark, [(1, 1), (1, 1), (1, 3), (2, 2), (2, 7), (3, 4)])).collect()
    assert [tuple(r)[:4] for r in rows] == [(1, 2, 3, 1), (1, 5, 1, 1)]
    assert [r.waiting_share for r in rows] == pytest.approx([2 / 3, 0])
    assert lifetimes.repurchase_curves(sales(spark, [(1, 1)])).count() == 0


def test_expected_purchases_match_the_published_example():
    model = lifetimes.PurchaseModel(0.243, 4.414, 0.793, 2.426)
    found = model.expected_purchases(np.array([2]), np.array([30.43]), np.array([38.86]), 39)
    assert found == pytest.approx([1.226], abs=5e-4)


def test_fit_finds_the_model_that_made_the_purchases(spark):
    pick, rows = np.random.default_rng(7), []
    for customer in range(6000):
        rate, stop, known = pick.gamma(0.8, 1 / 15), pick.beta(0.9, 4), int(pick.integers(50, 300))
        day, last, repeats = 0.0, 0, 0
        while pick.random() > stop * (repeats > 0) and (day := day + pick.exponential(1 / rate)) < known:
            last, repeats = int(day), repeats + 1
        rows.append((repeats, last, known))
    model = lifetimes.fit_purchase_model(spark.createDataFrame(rows, "repeat_purchases long, active_days long, known_days long"))
    best = np.array([model.r, model.alpha, model.a, model.b])
    assert best[:2] == pytest.approx([0.8, 15], rel=0.2)
    value = lambda point: lifetimes.log_likelihoods(np.array([point]), *np.array(rows).T).sum()
    for i in range(4):
        for factor in (0.999, 1.001):
            assert value(best) >= value(np.where(np.arange(4) == i, factor * best, best))


def test_expected_value_of_every_customer(spark):
    table = sales(spark, [(1, 1), (1, 1), (1, 5), (1, 9), (2, 3), (3, 40), (4, 2), (4, 3)])
    rows = {r.customer_id: r for r in lifetimes.expected_customer_value(table, dt.datetime(2011, 1, 31)).collect()}
    assert {c: tuple(r)[1:5] for c, r in rows.items()} == {1: (2, 8, 29, 8 / 3), 2: (0, 0, 27, 2), 4: (1, 1, 28, 2)}
    assert all(r.expected_purchases >= 0 and r.expected_revenue == pytest.approx(r.expected_purchases * r.purchase_value) for r in rows.values())
    assert lifetimes.expected_customer_value(table.limit(0), dt.datetime(2011, 1, 31)).count() == 0
