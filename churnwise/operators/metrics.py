"""Classifier quality: classification report, exact and binned ROC-AUC, PR curve and PR-AUC.

Scores are grouped by distinct value first, so the work after the first
aggregation scales with the number of distinct scores, not rows. Exact curves
use distributed running sums (no single-partition window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.rules import probability_decimal
from churnwise.operators.ranking import running_sums


def classification_report(predictions: DataFrame, label: str = "y", predicted: str = "predicted") -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means.

    Empty denominators give 0. All five rows come from one aggregation.
    """
    y, yhat = F.col(label).cast("int"), F.col(predicted).cast("int")
    c = predictions.agg(
        F.count_if((y == 1) & (yhat == 1)).alias("tp"),
        F.count_if((y == 0) & (yhat == 1)).alias("fp"),
        F.count_if((y == 1) & (yhat == 0)).alias("fn"),
        F.count_if((y == 0) & (yhat == 0)).alias("tn"),
    )

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    f1_1 = ratio(2 * p1 * r1, p1 + r1)
    f1_0 = ratio(2 * p0 * r0, p0 + r0)
    s1, s0 = (tp + fn), (tn + fp)
    acc = ratio(tp + tn, n)
    def w(a, b):
        return ratio(a * s0.cast("double") + b * s1.cast("double"), n)

    def row(name, precision, recall, f1, support):
        return F.struct(
            F.lit(name).alias("label"), precision.alias("precision"), recall.alias("recall"),
            f1.alias("f1"), support.cast("bigint").alias("support"),
        )

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", acc, acc, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", w(p0, p1), w(r0, r1), w(f1_0, f1_1), n),
    )
    return c.select(F.inline(rows)).select(
        "label", "precision", "recall", "f1", F.col("support").cast("bigint").alias("support")
    )


def _score_counts(scored: DataFrame, score: str, label: str) -> DataFrame:
    y = F.col(label).cast("int")
    return scored.where(F.col(score).isNotNull() & y.isNotNull()).groupBy(F.col(score).alias("_s")).agg(
        F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg")
    )


def roc_auc(scored: DataFrame, score: str = "score", label: str = "y") -> DataFrame:
    """Exact area under the ROC curve; tied scores count one half. NULL when a class is empty.

    AUC = sum over scores s of pos(s) x (neg below s + neg(s) / 2) / (P x N),
    with integer arithmetic in decimals until the final division.
    """
    counts = _score_counts(scored, score, label)
    cum = running_sums(counts, [F.asc("_s")], {"_neg_upto": "_neg"})
    big = "decimal(38,0)"
    below = (F.col("_neg_upto") - F.col("_neg")).cast(big)
    agg = cum.agg(
        F.sum(F.col("_pos").cast(big) * below * 2 + F.col("_pos").cast(big) * F.col("_neg").cast(big)).alias("_num"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    )
    denom = F.col("_p").cast(big) * F.col("_n").cast(big) * 2
    return agg.select(
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_num").cast("double") / denom.cast("double"))
        .cast("double").alias("roc_auc")
    )


def roc_auc_binned(scored: DataFrame, score: str = "score", label: str = "y", bins: int = 1000) -> DataFrame:
    """ROC-AUC from at most ``bins`` equal-width score bins on [0, 1].

    Scores within one bin count as tied, so the error is at most the share of
    positive-negative pairs that share a bin, halved. The work after one
    aggregation is bounded by ``bins``.
    """
    b = F.least(F.greatest(F.floor(probability_decimal(score) * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    y = F.col(label).cast("int")
    counts = scored.where(F.col(score).isNotNull() & y.isNotNull()).groupBy(b.alias("_b")).agg(
        F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg")
    )
    # At most ``bins`` rows: a single ordered window is bounded.
    below = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    cum = counts.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    agg = cum.agg(
        F.sum(F.col("_pos").cast("double") * (F.col("_neg_below") + F.col("_neg") * 0.5)).alias("_num"),
        F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"),
    )
    return agg.select(
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_num") / (F.col("_p").cast("double") * F.col("_n")))
        .alias("roc_auc")
    )


def pr_points(scored: DataFrame, score: str = "score", label: str = "y") -> DataFrame:
    """Per distinct score s (descending): rows and positives at s, and at or above s."""
    counts = _score_counts(scored, score, label).withColumn("_cnt", F.col("_pos") + F.col("_neg"))
    return running_sums(counts, [F.desc("_s")], {"_selected": "_cnt", "_tp": "_pos"})


def _positives(scored: DataFrame, label: str) -> int:
    return int(scored.agg(F.count_if(F.col(label).cast("int") == 1).alias("p")).first()["p"])


def pr_curve(scored: DataFrame, score: str = "score", label: str = "y") -> DataFrame:
    """Precision and recall at every distinct score threshold (rows with score >= s)."""
    positives = _positives(scored, label)
    pts = pr_points(scored, score, label)
    recall = F.col("_tp").cast("double") / positives if positives > 0 else F.lit(None).cast("double")
    return pts.select(
        F.col("_s").cast("double").alias("threshold"),
        F.col("_selected").cast("bigint").alias("selected"),
        (F.col("_tp").cast("double") / F.col("_selected")).alias("precision"),
        recall.alias("recall"),
    )


def pr_auc(scored: DataFrame, score: str = "score", label: str = "y") -> DataFrame:
    """Trapezoid area under the PR curve, anchored at (recall 0, precision 1).

    Each point's predecessor (the next higher threshold) is recovered from the
    point's own counts, so the sum is one aggregation with no ordering.
    """
    positives = _positives(scored, label)
    pts = pr_points(scored, score, label)
    if positives == 0:
        return pts.agg(F.lit(None).cast("double").alias("pr_auc"))
    prec = F.col("_tp").cast("double") / F.col("_selected")
    prev_sel = F.col("_selected") - F.col("_cnt")
    prev_prec = F.when(prev_sel == 0, F.lit(1.0)).otherwise((F.col("_tp") - F.col("_pos")).cast("double") / prev_sel)
    area = (F.col("_pos").cast("double") / positives) * (prec + prev_prec) / 2
    return pts.agg(F.coalesce(F.sum(area), F.lit(0.0)).alias("pr_auc"))
