"""Churn models: a random forest of regression trees and an L2 logistic regression.

The forest is fitted with MLlib's ``RandomForestRegressor`` on the 0/1 label.
A regression tree's leaf predicts the mean label of its training rows, which is
its churn share, and variance reduction on a 0/1 label ranks splits exactly as
Gini impurity does; so the forest's mean prediction is the class-1 probability
that revenue at risk needs. (MLlib's classifier merges sibling leaves that
predict the same class, which flattens those shares.)

The logistic regression minimises the weighted sum of log-losses plus
|w|^2 / (2C), the intercept unpenalised; in MLlib's scaling that is
``regParam = 1 / (C x sum of weights)`` with standardisation off.
"""

from __future__ import annotations

import json
import math
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import config
from churnwise.operators import metrics
from churnwise.operators.preparation import Scaler, class_weights, stratified_folds

_VEC = "_features_vec"
#: A task of a fit holds about this many rows. Each takes some kilobytes, as it carries its place in every tree.
ROWS_PER_TASK = 25_000


def _with_vectors(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(_VEC, array_to_vector(F.col(column)))


def spread(rows: DataFrame) -> DataFrame:
    """``rows`` in even parts of at most about ``ROWS_PER_TASK``.

    A stored table of vectors is small on disk, so it is read in few, uneven parts.
    """
    parts = math.ceil(rows.count() / ROWS_PER_TASK)
    return rows.repartition(parts) if parts > 1 else rows


def train_forest(train: DataFrame, trees: int = config.FOREST_TREES, depth: int = config.FOREST_DEPTH,
                 seed: int = config.SEED, vector: str = "scaled", label: str = "label",
                 bootstrap: bool = True, subset: str = "sqrt") -> RandomForestRegressionModel:
    """Bootstrap forest of regression trees with about sqrt(features) candidates per split.

    Node ids are cached with the rows and more trees are grown per pass over the
    data (``maxMemoryInMB``), which cuts the passes a 200-tree forest needs.
    """
    labels = {r[0] for r in train.select(label).distinct().collect()}
    if len(labels) < 2:
        raise ValueError("training rows hold a single class; a churn model needs both")
    rf = RandomForestRegressor(
        featuresCol=_VEC, labelCol=label, predictionCol="_forest_p", numTrees=trees, maxDepth=depth,
        featureSubsetStrategy=subset, subsamplingRate=1.0, bootstrap=bootstrap, seed=seed,
        cacheNodeIds=True, maxMemoryInMB=1024,
    )
    return rf.fit(_with_vectors(spread(train.select(vector, label)), vector))


def forest_probability(model: RandomForestRegressionModel, df: DataFrame, vector: str = "scaled",
                       out: str = "probability") -> DataFrame:
    """Add the forest's class-1 probability (mean tree prediction, within [0, 1])."""
    scored = model.transform(_with_vectors(df, vector))
    p = F.least(F.greatest(F.col("_forest_p"), F.lit(0.0)), F.lit(1.0))
    return scored.withColumn(out, p).drop("_forest_p", _VEC)


def train_logistic(train: DataFrame, c: float = config.LOGISTIC_C, max_iter: int = config.LOGISTIC_MAX_ITER,
                   vector: str = "scaled", label: str = "label") -> LogisticRegressionModel:
    """L2 logistic regression with balanced class weights."""
    weights = class_weights(train, label)
    rows = weights.collect()
    if len(rows) < 2:
        raise ValueError("training rows hold a single class; a churn model needs both")
    total_weight = sum(r["rows"] * r["weight"] for r in rows)
    weighted = train.join(F.broadcast(weights.select(F.col("label").alias(label), F.col("weight").alias("_w"))), label)
    lr = LogisticRegression(
        featuresCol=_VEC, labelCol=label, weightCol="_w", predictionCol="_lr_class",
        probabilityCol="_lr_prob", rawPredictionCol="_lr_raw",
        regParam=1.0 / (c * total_weight), elasticNetParam=0.0, standardization=False,
        maxIter=max_iter, tol=1e-9, fitIntercept=True,
    )
    return lr.fit(_with_vectors(spread(weighted.select(vector, label, "_w")), vector))


def logistic_probability(model: LogisticRegressionModel, df: DataFrame, vector: str = "scaled",
                         out: str = "probability") -> DataFrame:
    """Add the logistic model's class-1 probability."""
    scored = model.transform(_with_vectors(df, vector))
    return scored.withColumn(out, vector_to_array("_lr_prob")[1]).drop("_lr_class", "_lr_prob", "_lr_raw", _VEC)


def logistic_coefficients(spark: SparkSession, model: LogisticRegressionModel, names: list[str]) -> DataFrame:
    """One row per feature position and one for the intercept."""
    rows = [(n, float(v)) for n, v in zip(names, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def fit_and_score(kind: str, train: DataFrame, test: DataFrame, vector: str = "scaled",
                  label: str = "label", trees: int = config.FOREST_TREES) -> DataFrame:
    """Fit model ``kind`` ('forest' or 'logistic') on ``train`` and add ``probability`` to ``test``."""
    if kind == "forest":
        return forest_probability(train_forest(train, trees=trees, vector=vector, label=label), test, vector)
    if kind == "logistic":
        return logistic_probability(train_logistic(train, vector=vector, label=label), test, vector)
    raise ValueError(f"unknown model kind {kind!r}")


def auc_of(scored: DataFrame, score: str = "probability", label: str = "label") -> float | None:
    """Exact ROC-AUC as a Python number (one small row)."""
    return metrics.roc_auc(scored, score, label).first()["roc_auc"]


def cv_summary(spark: SparkSession, results: dict[str, list[float]]) -> DataFrame:
    """``model``, ``fold_auc``, ``mean_auc`` and population ``std_auc`` per model."""
    rows = []
    for model, aucs in results.items():
        mean = sum(aucs) / len(aucs)
        std = math.sqrt(sum((a - mean) ** 2 for a in aucs) / len(aucs))
        rows.append((model, [float(a) for a in aucs], float(mean), float(std)))
    return spark.createDataFrame(rows, "model string, fold_auc array<double>, mean_auc double, std_auc double")


def cross_validate(rows: DataFrame, models: tuple[str, ...] = ("forest", "logistic"), folds: int = config.FOLDS,
                   seed: int = config.SEED, vector: str = "scaled", label: str = "label", key: str = "row_key",
                   trees: int = config.FOREST_TREES, parallelism: int = 4) -> dict[str, list[float]]:
    """Stratified k-fold ROC-AUC of each model on already prepared rows."""
    folded = stratified_folds(rows.select(key, vector, label), folds, seed, key=key).persist()

    def one(task: tuple[str, int]) -> float | None:
        m, f = task
        train = folded.where(F.col("fold") != f)
        test = folded.where(F.col("fold") == f)
        return auc_of(fit_and_score(m, train, test, vector, label, trees), "probability", label)

    tasks = [(m, f) for m in models for f in range(folds)]
    # The fits are independent Spark jobs; submitting them together keeps the
    # cluster busy when one fold's data is too small to fill it.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        aucs = list(pool.map(one, tasks))
    folded.unpersist()
    return {m: [a for (mm, _), a in zip(tasks, aucs) if mm == m] for m in models}


@dataclass
class ModelBundle:
    """The scoring bundle: forest, scaler, ordered feature names and levels, and what it was trained on.

    ``profile`` describes the training rows (see ``churnwise.operators.drift``);
    ``forest_path`` is where a loaded bundle's forest is stored.
    """

    forest: RandomForestRegressionModel
    scaler: Scaler
    names: list[str]
    levels: list[str]
    profile: list[dict] | None = None
    forest_path: str | None = None

    def save(self, path: str) -> None:
        """Store the bundle under ``path`` (any Hadoop file system) and make it the current one.

        The forest gets a folder of its own. One row, written last, names that folder and
        holds everything else, so a reader sees either the old bundle or the new one.
        """
        spark = SparkSession.getActiveSession()
        folder = f"forest-{uuid.uuid4().hex}"
        self.forest.write().save(f"{path}/{folder}")
        meta = json.dumps({
            "names": self.names, "levels": self.levels,
            "means": self.scaler.means, "scales": self.scaler.scales, "profile": self.profile, "forest": folder,
        })
        saved = spark.createDataFrame([(time.time(), meta)], "saved_at double, meta string")
        saved.coalesce(1).write.mode("append").parquet(f"{path}/bundles")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ModelBundle":
        """Read the bundle that ``save`` stored last."""
        meta = json.loads(spark.read.parquet(f"{path}/bundles").orderBy(F.desc("saved_at")).first()["meta"])
        stored = f"{path}/{meta['forest']}"
        return ModelBundle(RandomForestRegressionModel.load(stored), Scaler(meta["means"], meta["scales"]),
                           meta["names"], meta["levels"], meta["profile"], stored)

    def score(self, matrix: DataFrame, out: str = "churn_probability") -> DataFrame:
        """Scale a feature matrix (``features`` column) and add the forest probability."""
        return forest_probability(self.forest, self.scaler.transform(matrix), "scaled", out)
