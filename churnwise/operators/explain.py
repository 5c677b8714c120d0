"""Path-dependent TreeSHAP attributions for the churn forest (Lundberg et al., 2020).

With covers taken from training, the forest's expected output when only the
features in S are known is, for each leaf l with value v_l,

    v_l x product over the leaf's path features j of (o_j if j in S else z_j)

where o_j is 1 when the row satisfies every split on j along the path and z_j is
the product of the cover ratios of those splits. A leaf therefore is a small
product game over its d path features (d <= depth), and the Shapley value of
feature i in it is

    v_l x (o_i - z_i) x sum_k  k! (d-k-1)! / d!  x  e_k

with e_k the coefficient of t^k in the product over j != i of (z_j + o_j t).
Because k! (d-k-1)! / d! is the Beta integral of t^k (1-t)^(d-k-1) over [0, 1],
that sum equals the integral over [0, 1] of the product over j != i of
(z_j (1-t) + o_j t), a polynomial of degree d-1, which Gauss-Legendre
quadrature with ceil(d/2) nodes evaluates exactly. Summing over leaves and averaging over trees gives exact attributions whose sum
plus the base value (the cover-weighted mean of the leaves) equals the forest's
prediction.

A row matters to a leaf only through its o_j, so the lower parts of a tree have few
distinct outcomes. Each task works them out once, as a table per subtree, and then adds
up table rows for all its customers, tree by tree.

The forest is read from its saved form (a table of nodes with children, split,
prediction and cover) and broadcast; its size is set by the model's parameters.
Rows are attributed in vectorised NumPy inside ``mapInPandas``.
"""

from __future__ import annotations

from collections import defaultdict
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A subtree gets a table if its outcomes fit into this many bits.
TABLE_BITS = 8


def forest_leaves(spark: SparkSession, forest_path: str) -> dict:
    """The nodes of a saved forest's ``trees`` and its ``base`` value, the cover-weighted mean of the leaves."""
    nodes = spark.read.parquet(f"{forest_path}/data").select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.get(F.col("nodeData.impurityStats"), 0).alias("cover"),
        F.col("nodeData.leftChild").alias("leftChild"),
        F.col("nodeData.rightChild").alias("rightChild"),
        F.col("nodeData.split.featureIndex").alias("featureIndex"),
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"),
    ).collect()
    trees: dict[int, dict[int, dict]] = defaultdict(dict)
    for r in nodes:
        trees[r["treeID"]][r["id"]] = r.asDict()
    for tree in trees.values():
        for node_id in sorted(tree, reverse=True):  # a child's id is higher than its parent's
            node = tree[node_id]
            leaf = node["leftChild"] < 0
            node["splits"] = 0 if leaf else 1 + tree[node["leftChild"]]["splits"] + tree[node["rightChild"]]["splits"]

    def mean(tree: dict[int, dict], node_id: int) -> float:
        if tree[node_id]["leftChild"] < 0:
            return tree[node_id]["prediction"]
        return sum(share * mean(tree, child) for child, share in _children(tree, node_id))

    return {"trees": list(trees.values()), "base": sum(mean(tree, 0) for tree in trees.values()) / len(trees)}


def _children(tree: dict[int, dict], node_id: int) -> list[tuple[int, float]]:
    """The left and the right child of a split, with their shares of its cover."""
    node = tree[node_id]
    children = [node["leftChild"], node["rightChild"]]
    return [(c, tree[c]["cover"] / node["cover"] if node["cover"] > 0 else 0.0) for c in children]


@cache
def _quadrature(d: int) -> tuple[np.ndarray, np.ndarray]:
    nodes, weights = np.polynomial.legendre.leggauss((d + 1) // 2)
    return ((nodes + 1) / 2)[:, None, None], weights / 2


def _leaf_values(met: np.ndarray, z: np.ndarray, value: float) -> np.ndarray:
    """Shapley values of a leaf's path features; ``met`` tells per row which features' splits lead to it."""
    t, weights = _quadrature(len(z))
    factors = z * (1.0 - t) + met * t  # 0 only where z and met are, and such a feature has no value
    others = factors.prod(axis=2, keepdims=True) / np.where(factors > 0, factors, 1.0)
    return value * (met - z) * np.tensordot(weights, others, 1)


def _table(tree: dict[int, dict], node_id: int, path: dict[int, float], n_features: int) -> tuple[list, np.ndarray]:
    """A subtree's splits, and the summed values of its leaves for every outcome of the path and these splits."""
    outcomes = np.arange(1 << (len(path) + tree[node_id]["splits"]))
    splits: list[tuple[int, float]] = []
    table = np.zeros((len(outcomes), n_features))
    stack = [(node_id, {f: (outcomes >> i & 1, z) for i, (f, z) in enumerate(path.items())})]
    while stack:
        at, known = stack.pop()
        node = tree[at]
        if node["leftChild"] < 0:
            if known:
                met, z = zip(*known.values())
                table[:, list(known)] += _leaf_values(np.stack(met, axis=1), np.array(z), node["prediction"])
            continue
        right = outcomes >> (len(path) + len(splits)) & 1
        splits.append((node["featureIndex"], node["threshold"]))
        for (child, share), taken in zip(_children(tree, at), (1 - right, right)):
            met, z = known.get(node["featureIndex"], (1, 1.0))
            stack.append((child, known | {node["featureIndex"]: (met & taken, z * share)}))
    return splits, table


def _add_tree(tree: dict[int, dict], columns: np.ndarray, phi: np.ndarray, rows_at_once: int = 4096) -> None:
    """Add one tree's values to ``phi`` (rows x features) for the rows whose features are ``columns``."""
    blocks = [slice(at, at + rows_at_once) for at in range(0, len(phi), rows_at_once)]

    def visit(node_id: int, path: dict[int, float], met: list[np.ndarray]) -> None:
        """``path`` has the cover share of each feature above; bit i of ``met`` tells if a row meets the i-th one's splits."""
        node = tree[node_id]
        if len(path) + node["splits"] <= TABLE_BITS:
            splits, table = _table(tree, node_id, path, phi.shape[1])
            for block, outcome in zip(blocks, met):
                for i, (feature, threshold) in enumerate(splits, len(path)):
                    outcome = outcome | (columns[feature, block] > threshold).astype(np.int64) << i
                phi[block] += table.take(outcome, axis=0)
        elif node["leftChild"] < 0:
            for block, outcome in zip(blocks, met):
                bits = outcome[:, None] >> np.arange(len(path)) & 1
                phi[block, list(path)] += _leaf_values(bits, np.array(list(path.values())), node["prediction"])
        else:
            feature = node["featureIndex"]
            i = list(path).index(feature) if feature in path else len(path)
            right = [(columns[feature, block] > node["threshold"]).astype(np.int64) << i for block in blocks]
            above = met if feature in path else [outcome | 1 << i for outcome in met]
            (left_child, left_share), (right_child, right_share) = _children(tree, node_id)
            z = path.get(feature, 1.0)
            visit(left_child, path | {feature: z * left_share}, [a & ~r for a, r in zip(above, right)])
            visit(right_child, path | {feature: z * right_share}, [a & (r | ~(1 << i)) for a, r in zip(above, right)])

    visit(0, {}, [np.zeros(len(phi[block]), np.int64) for block in blocks])


def attributions(x: np.ndarray, leaves: dict, n_features: int) -> np.ndarray:
    """TreeSHAP values (rows x features) of the forest for the rows of ``x``."""
    phi = np.zeros((len(x), n_features))
    columns = np.ascontiguousarray(x.T)
    for tree in leaves["trees"]:
        _add_tree(tree, columns, phi)
    return phi / len(leaves["trees"])


def explain(spark: SparkSession, rows: DataFrame, forest_path: str, names: list[str],
            key: str = "customer_id", vector: str = "scaled", rows_per_task: int = 40_000) -> DataFrame:
    """Long table of attributions: ``customer_id``, ``feature``, ``value``, ``base_value``.

    Every row of ``rows`` is explained; the work is spread over the rows'
    partitions, each working out the forest's tables once for all its rows.
    """
    leaves = forest_leaves(spark, forest_path)
    shared = spark.sparkContext.broadcast(leaves)
    n_features = len(names)
    base = float(leaves["base"])

    def attribute(batches):
        ids, vectors = [], []
        for pdf in batches:
            ids.append(pdf[key].to_numpy())
            vectors.extend(pdf[vector])
        if not vectors:
            return
        phi, keys = attributions(np.stack(vectors), shared.value, n_features), np.concatenate(ids)
        for start in range(0, len(phi), 1000):
            part = phi[start:start + 1000]
            yield pd.DataFrame({
                key: np.repeat(keys[start:start + 1000], n_features),
                "feature": np.tile(np.asarray(names, dtype=object), len(part)),
                "value": part.reshape(-1),
                "base_value": base,
            })

    schema = f"{key} bigint, feature string, value double, base_value double"
    # Spread rows over enough tasks: the input is often a small, coalesced table.
    n_rows = rows.count()
    parts = max(min(spark.sparkContext.defaultParallelism, n_rows // 500), -(-n_rows // rows_per_task), 1)
    return rows.select(key, vector).repartition(parts).mapInPandas(attribute, schema)


def feature_impact(attributions_df: DataFrame) -> DataFrame:
    """Features ranked by mean absolute attribution (ties by name), from 1."""
    agg = attributions_df.groupBy("feature").agg(F.avg(F.abs("value")).alias("mean_abs"))
    # One row per feature: a bounded ranking.
    order = Window.orderBy(F.desc("mean_abs"), F.asc("feature"))
    return agg.select(F.row_number().over(order).cast("int").alias("rank"), "feature", "mean_abs")
