import pytest
from pyspark.sql import functions as F

from churnwise.operators import campaigns, metrics


def test_roc_and_pr_auc_small_example(spark):
    # Made-up scores and labels for the test.
    df = spark.createDataFrame([(0.9, 1), (0.9, 0), (0.5, 1), (0.1, 0)], "score double, y int")
    assert metrics.roc_auc(df).first()[0] == pytest.approx(0.625)
    assert metrics.pr_auc(df).first()[0] == pytest.approx(2 / 3)
    assert metrics.roc_auc_binned(df).first()[0] == pytest.approx(0.625)
    curve = {r["threshold"]: r for r in metrics.pr_curve(df).collect()}
    assert curve[0.9]["selected"] == 2 and curve[0.9]["precision"] == 0.5 and curve[0.9]["recall"] == 0.5


def test_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([(0.9, 1), (0.5, 1)], "score double, y int")
    assert metrics.roc_auc(df).first()[0] is None
    assert metrics.pr_auc(spark.createDataFrame([(0.9, 0)], "score double, y int")).first()[0] is None


def test_classification_report(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0)], "y int, predicted int")
    rows = {r["label"]: r for r in metrics.classification_report(df).collect()}
    assert rows["1"]["precision"] == 1.0 and rows["1"]["recall"] == 0.5 and rows["1"]["support"] == 2
    assert rows["0"]["precision"] == pytest.approx(2 / 3) and rows["accuracy"]["f1"] == 0.75
    assert rows["weighted avg"]["support"] == 4


def _two_customers(spark):
    # Two made-up scored customers for the test.
    return spark.createDataFrame(
        [(1, 1000.0, 0.8, 800.0), (2, 100.0, 0.3, 30.0)],
        "customer_id long, monetary double, churn_probability double, revenue_at_risk double",
    )


def test_threshold_sweep_example(spark):
    sweep = {round(r["threshold"], 2): r for r in campaigns.threshold_profit(_two_customers(spark)).collect()}
    assert len(sweep) == 71
    assert sweep[0.3]["profit"] == pytest.approx(177.5) and sweep[0.31]["profit"] == pytest.approx(185.0)
    assert sweep[0.8]["profit"] == pytest.approx(185.0) and 0.81 not in sweep
    best = campaigns.best_thresholds(campaigns.threshold_profit(_two_customers(spark)), 1).first()
    assert best["threshold"] == pytest.approx(0.31) and best["rank"] == 1


def test_campaign_roi_example(spark):
    # Made-up campaign scenarios for the test.
    scenarios = spark.createDataFrame([(1, "15.00", 0.25, 2), (2, "0.00", 0.5, None), (3, "5.00", 0.5, 0)],
                                      "scenario_id long, cost_per_customer string, success_rate double, target_count long")
    scenarios = scenarios.withColumn("cost_per_customer", F.col("cost_per_customer").cast("decimal(10,2)"))
    rows = {r["scenario_id"]: r for r in campaigns.campaign_roi(_two_customers(spark), scenarios).collect()}
    assert (rows[1]["revenue_saved"], rows[1]["spend"], rows[1]["net"]) == (207.5, 30.0, 177.5)
    assert rows[1]["roi_pct"] == pytest.approx(591.6667, abs=1e-3)
    assert rows[2]["n"] == 1 and rows[2]["roi_pct"] == 0.0  # default n = high-risk count; no spend
    assert rows[3]["n"] == 0 and rows[3]["revenue_saved"] == 0.0


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.7,), (1.0,), (0.0,), (0.1,)], "churn_probability double")
    bins = {r["bin"]: r["customers"] for r in campaigns.probability_histogram(df).collect()}
    assert bins == {22: 1, 30: 1, 1: 1, 4: 1}


def test_summary_of_no_customers(spark):
    empty = _two_customers(spark).where("customer_id < 0")
    row = campaigns.executive_summary(empty).first()
    assert (row["customers"], row["high_risk"], row["high_risk_share"], row["revenue_at_risk"]) == (0, 0, None, None)
