"""Model inputs: feature vectors, standardisation, stratified splits, folds and class weights.

Vectors are ``ARRAY<DOUBLE>`` columns in a fixed feature order. Only bounded
things reach the driver: the sorted country-group levels, per-position means and
deviations, and per-label counts. Splits and folds are exact (each label's test
count is its rounded share) and depend only on the seed and customer ids, never
on partitioning, because rows are ranked by a seeded hash with distributed
global ranks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise import config
from churnwise.operators.ranking import global_row_number

NUMERIC_FEATURES = [
    "recency", "frequency", "monetary", "avg_order_value", "unique_products",
    "total_items", "tenure", "return_rate", "season",
]


def country_levels(features: DataFrame, column: str = "country_group") -> list[str]:
    """Sorted distinct country groups (the top countries plus 'Other': a handful)."""
    return sorted(r[0] for r in features.select(column).distinct().collect() if r[0] is not None)


def feature_names(levels: list[str], prefix: str = "country") -> list[str]:
    """Names of the vector positions: the numeric features, then one flag per level."""
    return NUMERIC_FEATURES + [f"{prefix}_{level}" for level in levels]


def feature_vector(levels: list[str], column: str = "country_group") -> Column:
    """The feature vector: numeric features as doubles (NULL as 0), then 0/1 level flags."""
    numeric = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC_FEATURES]
    flags = [F.when(F.col(column) == level, 1.0).otherwise(0.0) for level in levels]
    return F.array(*numeric, *flags)


def feature_matrix(features: DataFrame, levels: list[str] | None = None) -> DataFrame:
    """``customer_id``, ``features`` (fixed order) and ``label`` (churned as a double)."""
    levels = country_levels(features) if levels is None else levels
    return features.select(
        "customer_id", feature_vector(levels).alias("features"), F.col("churned").cast("double").alias("label")
    )


@dataclass(frozen=True)
class Scaler:
    """Per-position mean and population standard deviation (1 where constant)."""

    means: list[float]
    scales: list[float]

    def transform(self, df: DataFrame, column: str = "features", out: str = "scaled") -> DataFrame:
        """Add ``out``: every position of ``column`` centred and scaled."""
        means = F.array(*[F.lit(float(m)) for m in self.means])
        scales = F.array(*[F.lit(float(s)) for s in self.scales])
        scaled = F.transform(F.col(column), lambda x, i: (x - F.element_at(means, i + 1)) / F.element_at(scales, i + 1))
        return df.withColumn(out, scaled)


def fit_scaler(matrix: DataFrame, column: str = "features") -> Scaler:
    """Fit means and population deviations of every vector position in one aggregation."""
    width = len(matrix.select(column).first()[0])
    aggs = []
    for j in range(width):
        v = F.col(column)[j]
        aggs += [F.avg(v).alias(f"m{j}"), F.stddev_pop(v).alias(f"s{j}")]
    row = matrix.agg(*aggs).first()
    means = [float(row[f"m{j}"]) for j in range(width)]
    scales = [float(row[f"s{j}"]) if row[f"s{j}"] else 1.0 for j in range(width)]
    return Scaler(means, scales)


def standardized_features(matrix: DataFrame, scaler: Scaler | None = None) -> DataFrame:
    """``customer_id``, ``scaled`` and ``label``; the scaler is fitted on all rows unless given."""
    scaler = fit_scaler(matrix) if scaler is None else scaler
    return scaler.transform(matrix).select("customer_id", "scaled", "label")


def _within_label_rank(df: DataFrame, seed: int, label: str = "label", key: str = "customer_id") -> tuple[DataFrame, dict]:
    """Rank rows inside each label by a seeded hash of the key (1-based), plus label counts."""
    counts = {r[0]: int(r[1]) for r in df.groupBy(label).count().collect()}
    h = F.xxhash64(F.lit(seed), F.col(key))
    ranked = global_row_number(df.withColumn("_h", h), [F.asc(label), F.asc("_h"), F.asc(key)], "_global")
    offset, offsets = 0, {}
    for value in sorted(counts):
        offsets[value] = offset
        offset += counts[value]
    start = F.lit(0)
    for value, off in offsets.items():
        start = F.when(F.col(label) == value, F.lit(off)).otherwise(start)
    return ranked.withColumn("_label_rank", F.col("_global") - start).drop("_global", "_h"), counts


def stratified_split(matrix: DataFrame, test_share: float = config.TEST_SHARE, seed: int = config.SEED) -> DataFrame:
    """``customer_id``, ``label`` and ``split`` ('train' or 'test').

    Each label's test count is round(test_share x its rows); which customers is
    decided by a seeded hash of the customer id.
    """
    ranked, counts = _within_label_rank(matrix.select("customer_id", "label"), seed)
    quota = F.lit(0)
    for value, n in counts.items():
        quota = F.when(F.col("label") == value, F.lit(int(test_share * n + 0.5))).otherwise(quota)
    return ranked.select(
        "customer_id", "label", F.when(F.col("_label_rank") <= quota, "test").otherwise("train").alias("split")
    )


def stratified_folds(df: DataFrame, folds: int = config.FOLDS, seed: int = config.SEED,
                     key: str = "customer_id") -> DataFrame:
    """Add ``fold`` (0 to folds-1) so that every label is spread evenly over the folds."""
    ranked, _ = _within_label_rank(df, seed, key=key)
    return ranked.withColumn("fold", ((F.col("_label_rank") - 1) % folds).cast("int")).drop("_label_rank")


def class_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Per label present: rows and the balanced weight total / (2 x rows)."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = int(train.count())
    return counts.select(
        F.col(label).cast("double").alias("label"), "rows",
        (F.lit(float(total)) / (2.0 * F.col("rows"))).alias("weight"),
    )


def what_if_matrix(profiles: DataFrame, levels: list[str], home_country: str = "United Kingdom",
                   key: str = "profile_id") -> DataFrame:
    """Feature vectors for hypothetical customers described by a few headline numbers.

    Recency, frequency, monetary value, average order value, distinct products
    and return rate are taken as given (NULL as 0); total items are assumed to
    be 3 x frequency, tenure max(1, 365 - recency), the season summer (2), and
    the country the home country when that is one of the fitted levels.
    """
    numeric = {
        "recency": F.col("recency"), "frequency": F.col("frequency"), "monetary": F.col("monetary"),
        "avg_order_value": F.col("avg_order_value"), "unique_products": F.col("unique_products"),
        "total_items": 3 * F.col("frequency"), "tenure": F.greatest(F.lit(1), 365 - F.col("recency")),
        "return_rate": F.col("return_rate"), "season": F.lit(2),
    }
    values = [F.coalesce(numeric[n].cast("double"), F.lit(0.0)) for n in NUMERIC_FEATURES]
    flags = [F.lit(1.0 if level == home_country else 0.0) for level in levels]
    return profiles.select(key, "monetary", F.array(*values, *flags).alias("features"))
