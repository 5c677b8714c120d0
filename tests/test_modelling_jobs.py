"""The modelling jobs end to end on the small tables, checked by their laws."""

import datetime as dt
from functools import partial

import pytest
from pyspark.sql import functions as F

from churnwise.operators import drift, models, preparation
from churnwise.operators.models import ModelBundle
from churnwise.plans import batch, live, live_sql, modelling, modelling_sql
from churnwise.sources.tables import read_input
from tests.helpers import duckdb_frame, same_rows


@pytest.fixture(scope="module")
def workspace(spark):
    import tempfile

    spark.conf.set("spark.churnwise.workspace", tempfile.mkdtemp(prefix="churnwise-jobs-"))
    yield
    spark.conf.unset("spark.churnwise.workspace")


def test_what_if_scoring_laws(spark, small_dir, workspace):
    rows = modelling.what_if_scoring(spark, small_dir).collect()
    profiles = {r["profile_id"]: r for r in spark.read.parquet(f"{small_dir}/what_if_profiles.parquet").collect()}
    assert {r["profile_id"] for r in rows} == set(profiles)
    for r in rows:
        p = r["churn_probability"]
        assert 0.0 <= p <= 1.0
        assert r["tier"] == ("high" if p > 0.7 else "moderate" if p > 0.4 else "low")
        assert r["action"] == {"high": "retention offer", "moderate": "re-engagement email", "low": "no action"}[r["tier"]]
        monetary = profiles[r["profile_id"]]["monetary"]
        assert (r["revenue_at_risk"] is None) if monetary is None else r["revenue_at_risk"] == pytest.approx(monetary * p)


def test_scored_customers_are_consistent(spark, small_dir, workspace):
    scored = modelling.score_customers(spark, small_dir)
    bad = scored.where(
        (F.abs(F.col("revenue_at_risk") - F.col("monetary").cast("double") * F.col("churn_probability")) > 1e-6)
        | (F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)
    )
    assert bad.count() == 0
    assert scored.count() == scored.select("customer_id").distinct().count()


def test_holdout_frame_and_roundtrip(spark, small_dir, workspace):
    frame = modelling.holdout_evaluation_frame(spark, small_dir)
    assert frame.where((F.col("prob") > 0.5) != (F.col("predicted") == 1)).count() == 0
    split = modelling.stratified_split(spark, small_dir).where("split = 'test'")
    assert frame.count() == split.count()
    trip = modelling.model_roundtrip(spark, small_dir)
    assert trip.where(~F.col("prob_before").eqNullSafe(F.col("prob_after"))).count() == 0


def test_attributions_add_up_through_the_jobs(spark, small_dir, workspace):
    attributions = modelling.feature_attributions(spark, small_dir)
    scored = modelling.score_customers(spark, small_dir).select("customer_id", "churn_probability")
    sums = attributions.groupBy("customer_id").agg(F.sum("value").alias("s"), F.first("base_value").alias("b"))
    gap = sums.join(scored, "customer_id").select(F.max(F.abs(F.col("s") + F.col("b") - F.col("churn_probability"))))
    assert gap.first()[0] < 1e-6
    impact = modelling.feature_impact(spark, small_dir).collect()
    assert [r["rank"] for r in impact] == list(range(1, len(impact) + 1))


@pytest.mark.parametrize("job", [modelling.feature_impact, modelling.calibrated_revenue_at_risk, live.live_winbacks])
def test_a_first_run_works_out_the_features_once(spark, small_dir, workspace, monkeypatch, scratch, job):
    runs = []
    monkeypatch.setattr(modelling, "_path", lambda spark, input_dir, name: f"{scratch}/{name}")  # nothing stored yet
    monkeypatch.setattr(modelling, "features_of", lambda *given: runs.append(given) or batch.features_of(*given))
    monkeypatch.setattr(models, "train_forest", partial(models.train_forest, trees=5))
    assert job(spark, small_dir).count() > 0
    assert len(runs) == 1


def test_a_damaged_save_shows_in_the_roundtrip(spark, small_dir, workspace, monkeypatch):
    save = ModelBundle.save

    def lossy(bundle, path):
        scaler = preparation.Scaler([0.0] * len(bundle.scaler.means), bundle.scaler.scales)
        save(ModelBundle(bundle.forest, scaler, bundle.names, bundle.levels), path)

    monkeypatch.setattr(ModelBundle, "save", lossy)
    assert modelling.model_roundtrip(spark, small_dir).where("prob_before != prob_after").count() > 0


def test_drift_is_measured_against_the_rows_of_the_fit(spark, small_dir, workspace):
    assert {r["drift"] for r in modelling.model_drift_report(spark, small_dir).collect()} <= {"stable", "moderate"}
    bundle = modelling.ensure_bundle(spark, small_dir)
    later = modelling.stored_features(spark, small_dir).withColumn("recency", F.col("recency") + 200)
    rows = drift.population_stability(bundle.profile, preparation.feature_matrix(later, bundle.levels), bundle.names)
    assert {r["feature"]: r["drift"] for r in rows.collect()}["recency"] == "significant"


def test_retention_report_adds_up(spark, small_dir, workspace):
    report = modelling.retention_report(spark, small_dir).collect()
    scored = modelling.stored_scores(spark, small_dir)
    parts = lambda section: [r for r in report if r["section"] == section]
    everyone = next(r for r in parts("total") if r["item"] == "all")
    assert everyone["customers"] == scored.count() and everyone["customer_share"] == 1.0
    for section in ("segment", "probability"):
        assert sum(r["customers"] for r in parts(section)) == everyone["customers"]
        assert sum(r["revenue_at_risk"] for r in parts(section)) == pytest.approx(everyone["revenue_at_risk"])
    ranked = sorted(scored.collect(), key=lambda r: (-r["revenue_at_risk"], r["customer_id"]))
    first = sorted(parts("priority"), key=lambda r: int(r["item"]))
    assert [r["customer_id"] for r in first] == [r["customer_id"] for r in ranked[:20]]
    scenarios = {str(r["scenario_id"]): r for r in read_input(spark, small_dir, "campaign_scenarios").collect()}
    assert len(parts("scenario")) == len(scenarios)
    for r in parts("scenario"):
        group = ranked[: r["customers"]]
        assert r["revenue_at_risk"] == pytest.approx(sum(x["revenue_at_risk"] for x in group))
        assert r["revenue_saved"] == pytest.approx(r["revenue_at_risk"] * scenarios[r["item"]]["success_rate"])
        if group:
            assert r["mean_probability"] == pytest.approx(sum(x["churn_probability"] for x in group) / len(group))
        else:
            assert r["mean_probability"] is None


def test_holdout_report_laws(spark, small_dir, workspace):
    rows = modelling.holdout_report(spark, small_dir).collect()
    test = modelling.stratified_split(spark, small_dir).where("split = 'test'").groupBy("label").count().collect()
    for model in ("forest", "logistic"):
        support = {r["item"]: r["customers"] for r in rows if r["model"] == model and r["section"] == "report"}
        assert {float(k): support[k] for k in ("0", "1") if support[k]} == {r["label"]: r["count"] for r in test}
    sweep = sorted((r for r in rows if r["section"] == "threshold"), key=lambda r: r["item"])
    assert sweep and all(a["customers"] >= b["customers"] for a, b in zip(sweep, sweep[1:]))
    assert all(r["profit"] == pytest.approx(r["revenue_saved"] - 15 * r["customers"]) for r in sweep)


def test_calibration_keeps_order_and_mean(spark, small_dir, workspace):
    rows = sorted(modelling.calibrated_revenue_at_risk(spark, small_dir).collect(), key=lambda r: r["churn_probability"])
    assert all(a["calibrated_probability"] <= b["calibrated_probability"] + 1e-12 for a, b in zip(rows, rows[1:]))
    churned = {r["customer_id"]: r["churned"] for r in modelling.stored_features(spark, small_dir).collect()}
    test = [r for r in rows if r["split"] == "test"]
    assert sum(r["calibrated_probability"] for r in test) == pytest.approx(sum(churned[r["customer_id"]] for r in test))


def test_backtest_sees_only_what_was_known(spark, small_dir, workspace):
    rows = modelling.churn_backtest(spark, small_dir, (dt.date(2011, 9, 30), dt.date(2000, 1, 31))).collect()
    last, before_all = rows
    features = batch.customer_features_leak_free(spark, small_dir)
    assert (last["train_date"], last["customers"]) == (dt.date(2011, 6, 30), features.count())
    assert last["churned"] == features.where("churned = 1").count()
    assert last["train_customers"] < last["customers"] and 0 <= last["forest_auc"] <= 1
    # Nobody had bought anything by the other date.
    assert before_all[1:] == (dt.date(1999, 10, 31), 0, 0, 0, None, None)


def test_current_scores_cover_history_and_the_feed(spark, small_dir, workspace):
    scored = modelling.current_churn_scores(spark, small_dir)
    known = scored.select("customer_id", "recency", "frequency", "monetary", "return_rate")
    ok, message = same_rows(known.toPandas(), duckdb_frame(modelling_sql.CURRENT_CUSTOMERS_SQL, small_dir))
    assert ok, message
    assert scored.where("churn_probability BETWEEN 0 AND 1").count() == scored.count()
    # As of the feature cutoff, customers get the scores of the regular scoring job.
    at_cutoff = modelling.current_churn_scores(spark, small_dir, dt.datetime(2011, 9, 30))
    usual = modelling.score_features(modelling.ensure_bundle(spark, small_dir), batch.customer_features_leak_free(spark, small_dir))
    pairs = at_cutoff.alias("x").join(usual.alias("y"), "customer_id")
    assert pairs.count() == usual.count()
    # Only late live lines of the time before may move a customer.
    assert pairs.where("x.monetary = y.monetary AND abs(x.churn_probability - y.churn_probability) > 1e-9").count() == 0


def test_winbacks_carry_the_stored_scores(spark, small_dir, workspace):
    for _ in range(2):  # the second run finds nothing new
        found = live.live_winbacks(spark, small_dir)
        ok, message = same_rows(found.drop("churn_probability").toPandas(), duckdb_frame(live_sql.LIVE_WINBACKS_SQL, small_dir))
        assert ok, message
    scores = modelling.stored_scores(spark, small_dir)
    assert found.join(scores, ["customer_id", "churn_probability"]).count() == found.count() > 0


def test_call_list_holds_everyone_whom_contact_pays(spark, small_dir, workspace):
    calls = sorted(live.call_list(spark, small_dir).collect(), key=lambda r: r["rank"])
    won_back = {r["customer_id"] for r in live.live_winbacks(spark, small_dir).collect()}
    scores = {r["customer_id"]: r for r in modelling.current_churn_scores(spark, small_dir).collect()}
    profit = {c: 0.25 * r["revenue_at_risk"] - 15 for c, r in scores.items()}
    expected = {c for c, r in scores.items() if r["churn_probability"] > 0.4 and profit[c] > 0} - won_back
    assert won_back & set(scores) and expected
    assert [r["customer_id"] for r in calls] == sorted(expected, key=lambda c: (-profit[c], c))
    assert [r["rank"] for r in calls] == list(range(1, len(calls) + 1))
    offers = {}
    for r in sorted(batch.retention_offers(spark, small_dir).collect(), key=lambda r: r["rank"]):
        offers.setdefault(r["customer_id"], []).append(r["stock_code"])
    for r in calls:
        assert r["expected_profit"] == pytest.approx(profit[r["customer_id"]])
        assert r["offer"] == offers.get(r["customer_id"], [])
        assert (r["segment"], r["tier"]) == (scores[r["customer_id"]]["segment"], "high" if r["churn_probability"] > 0.7 else "moderate")
