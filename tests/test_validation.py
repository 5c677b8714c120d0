"""Class weights, the logistic model and cross-validation, on small rows made for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.operators import metrics, models, preparation, reports, resampling, uncertainty
from churnwise.plans import modelling


@pytest.fixture(scope="module")
def rows():
    pick = np.random.default_rng(3)
    x = pick.normal(size=(160, 3))
    y = (x @ [1.5, -1, 0] + pick.logistic(size=160) > 1).astype(float)
    return x, y


@pytest.fixture(scope="module")
def train(spark, rows):
    data = [(i, [float(v) for v in x], float(y)) for i, (x, y) in enumerate(zip(*rows))]
    return spark.createDataFrame(data, "customer_id long, scaled array<double>, label double")


def test_class_weights_balance(train, rows):
    found = {r["label"]: (r["rows"], r["weight"]) for r in preparation.class_weights(train).collect()}
    n = {label: int((rows[1] == label).sum()) for label in (0.0, 1.0)}
    assert found == {label: (n[label], pytest.approx(160 / (2 * n[label]))) for label in n}


def test_logistic_coefficients_match_a_direct_solve(train, rows):
    x, y = np.hstack([rows[0], np.ones((160, 1))]), rows[1]
    weights = np.where(y == 1, 160 / (2 * y.sum()), 160 / (2 * (1 - y).sum()))
    penalty, solved = np.diag([1.0, 1, 1, 0]), np.zeros(4)
    for _ in range(50):  # Newton steps on 0.1 * weighted loss + half the squared coefficients
        p = 1 / (1 + np.exp(-x @ solved))
        slope = 0.1 * x.T @ (weights * (p - y)) + penalty @ solved
        solved -= np.linalg.solve(0.1 * (x.T * (weights * p * (1 - p))) @ x + penalty, slope)
    model = models.train_logistic(train, c=0.1)
    assert [*model.coefficients, model.intercept] == pytest.approx(solved.tolist(), abs=1e-4)


def test_cross_validation_holds_every_row_out_once(train, monkeypatch):
    held = []

    def score(kind, fit_rows, test_rows, *args):
        ids = lambda df: {r[0] for r in df.select("customer_id").collect()}
        assert not ids(fit_rows) & ids(test_rows)
        held.append(sorted(ids(test_rows)))
        return test_rows.withColumn("probability", F.col("scaled")[0])

    monkeypatch.setattr(models, "fit_and_score", score)
    found = models.cross_validate(train, models=("logistic",), folds=4, key="customer_id")
    assert sorted(i for fold in held for i in fold) == list(range(160))
    assert len(found["logistic"]) == 4 and all(0.5 < auc <= 1 for auc in found["logistic"])


def test_no_held_out_row_reaches_scaler_or_oversampling(spark, small_dir, monkeypatch):
    fitted, sampled, held = {}, {}, {}
    ids = lambda df: frozenset(r[0] for r in df.select("customer_id").collect())
    fit, smote = preparation.fit_scaler, resampling.smote

    def fit_scaler(df, *args):
        scaler = fit(df, *args)
        fitted[id(scaler)] = (scaler, ids(df))
        return scaler

    def oversample(df, *args, **kw):
        sampled[ids(df)] = True
        return df

    def score(kind, fit_rows, test_rows, *args):
        held.setdefault(ids(test_rows), set()).add(ids(fit_rows))
        return test_rows.withColumn("probability", F.col("scaled")[0])

    monkeypatch.setattr(preparation, "fit_scaler", fit_scaler)
    monkeypatch.setattr(resampling, "smote", oversample)
    monkeypatch.setattr(models, "fit_and_score", score)
    assert modelling.leak_free_cross_validation(spark, small_dir).count() == 2
    scaled = {rows for _, rows in fitted.values()}
    assert len(held) == 5
    for test, fits in held.items():
        for rows in fits:
            assert not rows & test and rows in sampled and rows in scaled


def test_preview_returns_whole_rows(train):
    rows = {r["customer_id"]: r for r in train.collect()}
    found = reports.preview(train, 5).collect()
    assert len(found) == 5 and all(rows[r["customer_id"]] == r for r in found)
    assert reports.preview(train, 500).count() == 160


def test_intervals_match_plain_resampling(spark):
    pick = np.random.default_rng(5)
    score = np.round(pick.beta(2, 2, 150), 3)
    label = (pick.random(150) < score).astype(int)
    money = np.round(pick.gamma(1.2, 90, 150), 2)
    table = spark.createDataFrame(
        [(i, int(y), float(p), float(m)) for i, (y, p, m) in enumerate(zip(label, score, money))],
        "customer_id long, y_true int, prob double, monetary double",
    )
    found = {r["item"]: r for r in uncertainty.holdout_uncertainty(table.repartition(3), resamples=2000).collect()}

    def auc(y, p):
        above = (p[y == 1][:, None] > p[y == 0]) + 0.5 * (p[y == 1][:, None] == p[y == 0])
        return above.mean()

    grid = np.arange(10, 91) / 100
    profit = lambda p, m: np.array([(0.25 * m * p - 15)[p >= t].sum() for t in grid])
    draws = [pick.integers(0, 150, 150) for _ in range(2000)]
    aucs, profits = [auc(label[d], score[d]) for d in draws], np.array([profit(score[d], money[d]) for d in draws])
    best = np.bincount(profits.argmax(axis=1), minlength=81) / 2000
    assert found["roc_auc"]["estimate"] == pytest.approx(auc(label, score))
    assert found["roc_auc"]["estimate"] == pytest.approx(metrics.roc_auc(table, "prob", "y_true").first()[0])
    assert sum(r["best_share"] or 0 for r in found.values()) == pytest.approx(1)
    for name, values in [("roc_auc", np.array(aucs))] + [(f"{t:.2f}", profits[:, i]) for i, t in enumerate(grid)]:
        if name not in found:
            assert (score < float(name)).all()
            continue
        row, (low, high) = found[name], np.quantile(values, [0.025, 0.975])
        if row["customers"] >= 20:
            assert abs(row["lower"] - low) <= 0.1 * (high - low) and abs(row["upper"] - high) <= 0.1 * (high - low)
        if name != "roc_auc":
            assert row["estimate"] == pytest.approx(profit(score, money)[round(float(name) * 100) - 10])
            assert abs(row["best_share"] - best[round(float(name) * 100) - 10]) <= 0.05
    one = uncertainty.holdout_uncertainty(table.where("y_true = 1"), resamples=50).where("item = 'roc_auc'").first()
    assert one["estimate"] is None and one["lower"] is None
    assert uncertainty.holdout_uncertainty(table.limit(0), resamples=50).count() == 1
