"""Modelling jobs: prepare features, split, oversample, fit, validate, save, score and explain.

Every job takes the session and the input folder. The preparation chain
(features -> vectors -> scaler -> stratified split -> oversampled training rows)
is deterministic for a seed, and its results are written to the workspace, so
later steps start from stored tables instead of re-running a deep plan. The
scoring bundle (forest, scaler, feature order) is stored in the workspace by
``train_churn_model``; scoring jobs load it, fitting one first if none is stored.
"""

from __future__ import annotations

import datetime as dt
import logging
from calendar import monthrange
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import config
from churnwise.functions.rules import (
    expected_revenue_at_risk, is_return, is_sale, line_revenue, risk_action, risk_tier, ts_literal,
)
from churnwise.operators import campaigns, drift, explain, features, metrics, models, preparation, reports, resampling, uncertainty
from churnwise.operators.models import ModelBundle
from churnwise.plans.batch import features_of
from churnwise.sources.tables import read_input, write_and_reload
from churnwise.streaming import live

log = logging.getLogger("churnwise")


@dataclass
class Prepared:
    """Everything a modelling job starts from, derived from the input folder."""

    features: DataFrame
    levels: list[str]
    names: list[str]
    matrix: DataFrame
    scaler: preparation.Scaler
    standardized: DataFrame  # customer_id, scaled, label
    split: DataFrame  # customer_id, label, split
    train: DataFrame  # customer_id, scaled, label (train rows)
    test: DataFrame  # customer_id, scaled, label (test rows)


def _path(spark: SparkSession, input_dir: str, name: str) -> str:
    """Location of a stored result (bundle, scored table) in the workspace."""
    return f"{config.workspace(spark, input_dir)}/{name}"


def _scratch(spark: SparkSession, input_dir: str, name: str) -> str:
    """A new folder for an intermediate table of this run."""
    return config.scratch_path(spark, input_dir, name)


def stored_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Labelled features, written once so the several actions of a job read a small table."""
    return write_and_reload(features_of(spark, input_dir), _scratch(spark, input_dir, "model_features"))


def prepare(spark: SparkSession, input_dir: str, features: DataFrame | None = None) -> Prepared:
    """Features (unless given), vectors, a scaler fitted on all rows, and the stratified split (stored)."""
    features = stored_features(spark, input_dir) if features is None else features
    levels = preparation.country_levels(features)
    names = preparation.feature_names(levels)
    matrix = preparation.feature_matrix(features, levels)
    scaler = preparation.fit_scaler(matrix)
    standardized = preparation.standardized_features(matrix, scaler)
    split = preparation.stratified_split(matrix)
    rows = write_and_reload(
        standardized.join(split.select("customer_id", "split"), "customer_id"),
        _scratch(spark, input_dir, "model_rows"),
    )
    train = rows.where(F.col("split") == "train").drop("split")
    test = rows.where(F.col("split") == "test").drop("split")
    return Prepared(features, levels, names, matrix, scaler, standardized, split, train, test)


def oversampled(spark: SparkSession, input_dir: str, prep: Prepared, approximate: bool = False) -> DataFrame:
    """SMOTE rows for the training split, stored in the workspace."""
    name = "smote_rows_approx" if approximate else "smote_rows"
    return write_and_reload(resampling.smote(prep.train, approximate=approximate), _scratch(spark, input_dir, name))


# Preparation queries ------------------------------------------------------------------------


def feature_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fixed-order feature vectors with country flags and the label, per customer."""
    return preparation.feature_matrix(stored_features(spark, input_dir))


def standardized_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Feature vectors centred and scaled by population deviation over all customers."""
    return preparation.standardized_features(preparation.feature_matrix(stored_features(spark, input_dir)))


def stratified_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Seeded 80/20 split that keeps the churn ratio."""
    return preparation.stratified_split(preparation.feature_matrix(stored_features(spark, input_dir)))


def class_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Balanced class weights of the training rows."""
    return preparation.class_weights(prepare(spark, input_dir).train)


def _smote_output(rows: DataFrame) -> DataFrame:
    """The oversampled rows in their published columns."""
    return rows.select("source", "customer_id", "scaled", "label")


def smote_oversample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Training rows plus synthetic minority rows from exact 5 nearest neighbours."""
    return _smote_output(oversampled(spark, input_dir, prepare(spark, input_dir)))


def smote_oversample_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Training rows plus synthetic minority rows from approximate neighbours."""
    return _smote_output(oversampled(spark, input_dir, prepare(spark, input_dir), approximate=True))


def fit_bundle(prep: Prepared, rows: DataFrame) -> ModelBundle:
    """The scoring bundle of a forest fitted on the (oversampled) ``rows``."""
    training = prep.matrix.join(prep.train.select("customer_id"), "customer_id")
    return ModelBundle(models.train_forest(rows), prep.scaler, prep.names, prep.levels, drift.profile(training))


# Fitting and validation -------------------------------------------------------------------


def train_forest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit the churn forest on oversampled rows and report its holdout ROC-AUC."""
    prep = prepare(spark, input_dir)
    rows = oversampled(spark, input_dir, prep)
    bundle = fit_bundle(prep, rows)
    bundle.save(_path(spark, input_dir, "model_bundle"))
    auc = models.auc_of(models.forest_probability(bundle.forest, prep.test))
    return spark.createDataFrame(
        [(config.FOREST_TREES, config.FOREST_DEPTH, len(prep.names), int(rows.count()), auc)],
        "trees int, max_depth int, features int, train_rows bigint, holdout_roc_auc double",
    )


def train_logistic(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit the comparison logistic regression; one row per coefficient."""
    prep = prepare(spark, input_dir)
    model = models.train_logistic(oversampled(spark, input_dir, prep))
    return models.logistic_coefficients(spark, model, prep.names)


def cross_validated_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Five-fold ROC-AUC of both models on the oversampled rows (folds drawn after oversampling)."""
    prep = prepare(spark, input_dir)
    return models.cv_summary(spark, models.cross_validate(oversampled(spark, input_dir, prep)))


def leak_free_cross_validation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Five-fold ROC-AUC with the scaler and oversampling fitted inside each fold."""
    prep = prepare(spark, input_dir)
    train_ids = prep.train.select("customer_id")
    rows = prep.matrix.join(train_ids, "customer_id")
    folded = preparation.stratified_folds(rows, config.FOLDS, config.SEED).persist()

    def fold(f: int) -> dict[str, float | None]:
        fit_rows = folded.where(F.col("fold") != f)
        held = folded.where(F.col("fold") == f)
        scaler = preparation.fit_scaler(fit_rows)
        fit_scaled = scaler.transform(fit_rows).select("customer_id", "scaled", "label")
        held_scaled = scaler.transform(held).select("customer_id", "scaled", "label")
        fold_rows = write_and_reload(resampling.smote(fit_scaled), _scratch(spark, input_dir, f"leak_free_fold_{f}"))
        return {kind: models.auc_of(models.fit_and_score(kind, fold_rows, held_scaled)) for kind in ("forest", "logistic")}

    # Folds are independent Spark jobs; running them together keeps small folds from idling the cluster.
    with ThreadPoolExecutor(max_workers=3) as pool:
        per_fold = list(pool.map(fold, range(config.FOLDS)))
    folded.unpersist()
    return models.cv_summary(spark, {kind: [r[kind] for r in per_fold] for kind in ("forest", "logistic")})


def ensure_bundle(spark: SparkSession, input_dir: str, features: DataFrame | None = None) -> ModelBundle:
    """The stored scoring bundle, fitting and storing one first if there is none.

    A job that has stored the labelled features already passes them, so that fitting doesn't work them out again.
    """
    path = _path(spark, input_dir, "model_bundle")
    try:
        return ModelBundle.load(spark, path)
    except AnalysisException:  # no stored bundle yet: fit one
        log.info("no model bundle at %s; fitting one", path)
    prep = prepare(spark, input_dir, features)
    fit_bundle(prep, oversampled(spark, input_dir, prep)).save(path)
    return ModelBundle.load(spark, path)


def holdout_evaluation_frame(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each holdout customer's label, forest probability, hard prediction and unscaled monetary value."""
    features = stored_features(spark, input_dir)
    bundle = ensure_bundle(spark, input_dir, features)
    prep = prepare(spark, input_dir, features)
    held_out = prep.features.join(prep.test.select("customer_id", "label"), "customer_id")
    # The bundle's own levels and scaler: the forest knows no others.
    scored = bundle.score(held_out.withColumn("features", preparation.feature_vector(bundle.levels)), "prob")
    return scored.select(
        "customer_id", F.col("label").cast("int").alias("y_true"), "prob",
        F.when(F.col("prob") > 0.5, 1).otherwise(0).alias("predicted"), "monetary",
    )


def score_features(bundle: ModelBundle, features: DataFrame) -> DataFrame:
    """Scored customers from labelled features with a bundle (its own levels and scaler)."""
    scored = bundle.score(features.withColumn("features", preparation.feature_vector(bundle.levels)), "_probability")
    return campaigns.score_frame(scored, "_probability")


SCORED_COLUMNS = [
    "customer_id", "monetary", "recency", "frequency", "return_rate",
    "churn_probability", "revenue_at_risk", "segment",
]


def score_customers(spark: SparkSession, input_dir: str, features: DataFrame | None = None) -> DataFrame:
    """Score every featured customer with the stored bundle; store and return the scored table."""
    features = stored_features(spark, input_dir) if features is None else features
    scored = score_features(ensure_bundle(spark, input_dir, features), features).select(*SCORED_COLUMNS)
    return write_and_reload(scored, _path(spark, input_dir, "scored_customers"))


CURRENT_COLUMNS = [
    "customer_id", "recency", "frequency", "monetary", "return_rate",
    "churn_probability", "revenue_at_risk", "segment",
]


def current_lines(spark: SparkSession, input_dir: str, until: dt.datetime) -> DataFrame:
    """Sale and return lines of history and the sales of the live feed, up to a time.

    Live lines count once however often they were delivered. Positive quantities are sales
    throughout, and ``revenue`` is what the line earned.
    """
    history = read_input(spark, input_dir, "invoice_lines").where(is_sale() | is_return())
    feed = live.deduplicated(read_input(spark, input_dir, "live_lines")).where("quantity > 0")
    columns = ["customer_id", "invoice_no", "stock_code", "country", "invoice_date", "quantity", "revenue"]
    lines = history.withColumn("revenue", line_revenue("quantity", "unit_price")).select(*columns).unionByName(
        feed.withColumn("revenue", F.col("revenue").cast("decimal(18,3)")).select(*columns)
    )
    return lines.where(F.col("invoice_date") <= ts_literal(until))


def current_churn_scores(spark: SparkSession, input_dir: str, as_of: dt.datetime = config.TODAY) -> DataFrame:
    """Score every customer as of today, from history and the live feed, with the stored bundle.

    Replaces the stored table of current scores. Countries that the bundle has no group for count as 'Other'.
    """
    bundle = ensure_bundle(spark, input_dir)
    rows = features.customer_feature_core(
        current_lines(spark, input_dir, as_of), cutoff=as_of, sale=F.col("quantity") > 0, revenue=F.col("revenue")
    )
    group = F.when(F.col("country").isin(bundle.levels), F.col("country")).otherwise("Other")
    scored = score_features(bundle, rows.withColumn("country_group", group)).select(*CURRENT_COLUMNS)
    return write_and_reload(scored, _path(spark, input_dir, "current_churn_scores"))


def _holdout_profit(prep: Prepared, scored: DataFrame) -> DataFrame:
    """Campaign profit per threshold over scored test rows."""
    return campaigns.threshold_profit(scored.join(prep.features.select("customer_id", "monetary"), "customer_id").select(
        "customer_id", "monetary", F.col("probability").alias(campaigns.P),
        expected_revenue_at_risk("monetary", "probability").alias(campaigns.RAR),
    ))


def holdout_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Both models on the customers held out of training, and the forest's profit at every threshold."""
    prep = prepare(spark, input_dir)
    rows = oversampled(spark, input_dir, prep)
    sections = []
    for kind in ("forest", "logistic"):
        scored = write_and_reload(models.fit_and_score(kind, rows, prep.test), _scratch(spark, input_dir, f"holdout_{kind}"))
        predicted = scored.withColumn("predicted", (F.col("probability") > 0.5).cast("int"))
        report = metrics.classification_report(predicted, "label", "predicted").withColumnsRenamed(
            {"label": "item", "support": "customers"}
        )
        sections.append(report.select(F.lit(kind).alias("model"), F.lit("report").alias("section"), "*"))
        if kind == "forest":
            sweep = _holdout_profit(prep, scored).withColumn("item", F.format_number("threshold", 2)).drop("threshold")
            sections.append(sweep.select(F.lit(kind).alias("model"), F.lit("threshold").alias("section"), "*"))
    report = sections[0]
    for section in sections[1:]:
        report = report.unionByName(section, allowMissingColumns=True)
    return report.select(
        "model", "section", "item", "precision", "recall", "f1", "customers", "revenue_saved", "cost", "profit"
    )


def holdout_uncertainty(spark: SparkSession, input_dir: str) -> DataFrame:
    """How far the forest's holdout AUC and campaign profit could be luck."""
    frame = write_and_reload(holdout_evaluation_frame(spark, input_dir), _scratch(spark, input_dir, "holdout_frame"))
    return uncertainty.holdout_uncertainty(frame)


def stored_scores(spark: SparkSession, input_dir: str, features: DataFrame | None = None) -> DataFrame:
    """The scored customers that ``score_customers`` stored last, scoring them first if there are none."""
    try:
        return spark.read.parquet(_path(spark, input_dir, "scored_customers"))
    except AnalysisException:  # nothing scored yet
        return score_customers(spark, input_dir, features)


def retention_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """The stored scores at a glance: totals, segments, distribution, whom to call first and what campaigns return."""
    return campaigns.retention_report(stored_scores(spark, input_dir), read_input(spark, input_dir, "campaign_scenarios"))


def calibrated_revenue_at_risk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Revenue at risk with probabilities corrected to the churn observed among held-out customers.

    Training on balanced classes makes the forest overstate one class. An isotonic
    regression on the test rows maps its scores to churn shares without changing their order.
    """
    features = stored_features(spark, input_dir)
    scored = stored_scores(spark, input_dir, features).select("customer_id", "monetary", "churn_probability")
    split = preparation.stratified_split(preparation.feature_matrix(features))
    rows = write_and_reload(scored.join(split, "customer_id"), _scratch(spark, input_dir, "calibration_rows"))
    isotonic = IsotonicRegression(
        featuresCol="churn_probability", labelCol="label", predictionCol="calibrated_probability"
    ).fit(rows.where("split = 'test'"))
    return isotonic.transform(rows).select(
        "customer_id", "split", "churn_probability", "calibrated_probability",
        expected_revenue_at_risk("monetary", "calibrated_probability").alias("revenue_at_risk"),
    )


def _month_end(day: dt.date, months: int) -> dt.date:
    """The last day of the month that lies ``months`` after that of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return dt.date(year, month + 1, monthrange(year, month + 1)[1])


def _known_at(spark: SparkSession, input_dir: str, days: list[dt.date]) -> dict[dt.date, DataFrame]:
    """For each day, features from the lines until then, with churn over the three months after it (stored)."""
    midnight = lambda day: dt.datetime.combine(day, dt.time())
    windows = [(midnight(day), midnight(day) + dt.timedelta(days=1), midnight(_month_end(day, 3))) for day in days]
    tables = features.customer_features_at(read_input(spark, input_dir, "invoice_lines"), windows)
    return {
        day: write_and_reload(table, _scratch(spark, input_dir, f"known_at_{day}")) for day, table in zip(days, tables)
    }


def churn_backtest(
    spark: SparkSession, input_dir: str, test_dates: tuple[dt.date, ...] = config.BACKTEST_DATES
) -> DataFrame:
    """How well the forest would have ranked customers at past month ends.

    For each date the forest learns from the customers of three months earlier, whose
    outcome was known by then. Recency alone is ranked as well, as the figure to beat.
    The forest has no figure where one of the two tables lacks churned or active customers.
    """
    train_dates = {day: _month_end(day, -3) for day in test_dates}
    tables = _known_at(spark, input_dir, sorted({*train_dates, *train_dates.values()}))
    balance = {day: reports.class_balance(table).first() for day, table in tables.items()}

    def test(day: dt.date) -> tuple:
        start = train_dates[day]
        forest_auc = None
        if all(balance[d]["churned"] and balance[d]["active"] for d in (start, day)):
            levels = preparation.country_levels(tables[start])
            train, held = (preparation.feature_matrix(tables[d], levels) for d in (start, day))
            scaler = preparation.fit_scaler(train)
            rows = resampling.smote(scaler.transform(train).select("customer_id", "scaled", "label"))
            rows = write_and_reload(rows, _scratch(spark, input_dir, f"backtest_{day}"))
            forest_auc = models.auc_of(models.fit_and_score("forest", rows, scaler.transform(held)))
        recency_auc = metrics.roc_auc(tables[day], "recency", "churned").first()["roc_auc"]
        found = balance[day]
        return day, start, balance[start]["customers"], found["customers"], found["churned"] or 0, recency_auc, forest_auc

    # The dates are independent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(test_dates)) as pool:
        results = list(pool.map(test, test_dates))
    return spark.createDataFrame(
        results, "test_date date, train_date date, train_customers bigint, customers bigint, churned bigint, "
        "recency_auc double, forest_auc double"
    )


def train_churn_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """The whole modelling job; one row of validation figures per model."""
    prep = prepare(spark, input_dir)
    before = reports.class_balance(prep.train.withColumn("churned", F.col("label"))).first()
    rows = oversampled(spark, input_dir, prep)
    after = reports.class_balance(rows.withColumn("churned", F.col("label"))).first()
    log.info("class balance before oversampling: %s; after: %s", before.asDict(), after.asDict())

    bundle = fit_bundle(prep, rows)
    logistic = models.train_logistic(rows)
    cv = models.cross_validate(rows)

    results = []
    holdout = {
        "forest": models.forest_probability(bundle.forest, prep.test),
        "logistic": models.logistic_probability(logistic, prep.test),
    }
    for kind, scored in holdout.items():
        roc = models.auc_of(scored)
        pr = metrics.pr_auc(scored, "probability", "label").first()["pr_auc"]
        mean = sum(cv[kind]) / len(cv[kind])
        std = (sum((a - mean) ** 2 for a in cv[kind]) / len(cv[kind])) ** 0.5
        results.append((kind, float(mean), float(std), roc, pr))

    best = campaigns.best_thresholds(_holdout_profit(prep, holdout["forest"]), 1).first()
    if best is not None:
        log.info("most profitable holdout threshold %.2f: %d customers, profit %.2f",
                 best["threshold"], best["customers"], best["profit"])

    bundle.save(_path(spark, input_dir, "model_bundle"))
    scored = score_features(bundle, prep.features).select(*SCORED_COLUMNS)
    write_and_reload(scored, _path(spark, input_dir, "scored_customers"))
    return spark.createDataFrame(
        results, "model string, cv_mean_auc double, cv_std_auc double, holdout_roc_auc double, holdout_pr_auc double"
    )


def what_if_scoring(spark: SparkSession, input_dir: str, home_country: str = "United Kingdom") -> DataFrame:
    """Score hypothetical customer profiles with the stored bundle."""
    bundle = ensure_bundle(spark, input_dir)
    profiles = read_input(spark, input_dir, "what_if_profiles")
    matrix = preparation.what_if_matrix(profiles, bundle.levels, home_country)
    scored = bundle.score(matrix)
    p = F.col("churn_probability")
    return scored.select(
        "profile_id", "churn_probability",
        expected_revenue_at_risk("monetary", p).alias("revenue_at_risk"),
        risk_tier(p).alias("tier"), risk_action(p).alias("action"),
    )


def model_roundtrip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a bundle and score with it, save it, reload it in a new session and score again."""
    prep = prepare(spark, input_dir)
    bundle = fit_bundle(prep, oversampled(spark, input_dir, prep))
    matrix = preparation.feature_matrix(prep.features, bundle.levels)
    before = bundle.score(matrix, "prob_before").select("customer_id", "prob_before")
    before = write_and_reload(before, _scratch(spark, input_dir, "roundtrip_before"))
    path = _scratch(spark, input_dir, "roundtrip_bundle")
    bundle.save(path)
    fresh = spark.newSession()
    reloaded = ModelBundle.load(fresh, path)
    fresh_features = features_of(fresh, input_dir)
    after = reloaded.score(preparation.feature_matrix(fresh_features, reloaded.levels), "prob_after")
    after = write_and_reload(after.select("customer_id", "prob_after"), _scratch(spark, input_dir, "roundtrip_after"))
    return before.join(after, "customer_id", "full").select("customer_id", "prob_before", "prob_after")


# Explanations -----------------------------------------------------------------------------


def attributions_of(spark: SparkSession, input_dir: str) -> DataFrame:
    """TreeSHAP attributions of every featured customer under the stored bundle (not stored)."""
    features = stored_features(spark, input_dir)
    bundle = ensure_bundle(spark, input_dir, features)
    rows = bundle.scaler.transform(preparation.feature_matrix(features, bundle.levels)).select("customer_id", "scaled")
    return explain.explain(spark, rows, bundle.forest_path, bundle.names)


def feature_attributions(spark: SparkSession, input_dir: str) -> DataFrame:
    """TreeSHAP value of every feature for every featured customer; stored and returned."""
    return write_and_reload(attributions_of(spark, input_dir), _scratch(spark, input_dir, "feature_attributions"))


def feature_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Features ranked by mean absolute attribution over all customers."""
    return explain.feature_impact(feature_attributions(spark, input_dir))


# Monitoring -------------------------------------------------------------------------------


def model_drift_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Feature drift between the stored bundle's training rows and every customer scored now."""
    features = stored_features(spark, input_dir)
    bundle = ensure_bundle(spark, input_dir, features)
    current = preparation.feature_matrix(features, bundle.levels)
    return drift.population_stability(bundle.profile, current, bundle.names)
