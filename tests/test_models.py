import itertools
import math
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.operators import explain, models, preparation, resampling
from churnwise.operators.neighbours import approximate_knn, certify_neighbours, exact_knn, pack_cells, reached_cells
from churnwise.plans import batch


def _points(spark, n=80, dim=4, seed=3):
    rnd = random.Random(seed)
    pts = [[rnd.gauss(0, 1) for _ in range(dim)] for _ in range(n)]
    pts += [list(pts[0]) for _ in range(3)]  # exact duplicates
    pts += [[0.0] * dim, [1e-12] * dim]  # near-identical pair
    return [(i, p) for i, p in enumerate(pts)]


def _brute_knn(points, k):
    out = {}
    for i, p in points:
        d = sorted((math.dist(p, q), j) for j, q in points if j != i)
        out[i] = [j for _, j in d[:k]]
    return out


def test_exact_knn_matches_brute_force(spark):
    pts = _points(spark)
    df = spark.createDataFrame(pts, "id long, vector array<double>")
    got = exact_knn(df, 5, seed=11).collect()
    mine = {}
    for r in sorted(got, key=lambda r: (r["id"], r["rank"])):
        mine.setdefault(r["id"], []).append(r["neighbour_id"])
    want = _brute_knn(pts, 5)
    dist = dict(pts)
    for i in want:  # equal distances may order differently; compare distances
        assert [round(math.dist(dist[i], dist[j]), 9) for j in mine[i]] == [
            round(math.dist(dist[i], dist[j]), 9) for j in want[i]]


def test_exact_knn_with_a_large_group_of_copies(spark):
    rnd = random.Random(4)
    pts = [(i, [1.0, 2.0, 3.0]) for i in range(60)]  # many identical points
    pts += [(100 + i, [rnd.gauss(1, 0.5), rnd.gauss(2, 0.5), rnd.gauss(3, 0.5)]) for i in range(90)]
    df = spark.createDataFrame(pts, "id long, vector array<double>")
    got = {}
    for r in exact_knn(df, 5).collect():
        got.setdefault(r["id"], {})[r["rank"]] = r["neighbour_id"]
    vec = dict(pts)
    for i, p in pts:
        want = [j for _, j in sorted((math.dist(p, q), j) for j, q in pts if j != i)[:5]]
        assert [got[i][rank] for rank in range(1, 6)] == want


def test_exact_knn_over_many_cells_meets_few_of_them(spark):
    rng = np.random.default_rng(8)
    # Made-up points: skewed values, a rare flag, some copies and a few far outliers.
    x = np.column_stack([rng.exponential(1, (6000, 2)), rng.normal(0, 1, 6000), rng.random(6000) < 0.02])
    x[:50], x[50:55] = x[60], x[50:55] * 100
    df = spark.createDataFrame(list(enumerate(x.tolist())), "id long, vector array<double>")
    found = exact_knn(df, 5).toPandas().sort_values(["id", "rank"])
    assert len(found) == 5 * len(x) and (found["id"] != found["neighbour_id"]).all()
    for i in [*range(0, 120), *range(120, 6000, 40)]:
        others = np.delete(np.sqrt(((x - x[i]) ** 2).sum(axis=1)), i)
        mine = found["neighbour_id"].to_numpy()[5 * i : 5 * i + 5]
        assert np.allclose(np.sqrt(((x[mine] - x[i]) ** 2).sum(axis=1)), np.sort(others)[:5])
    vectors = df.groupBy(F.col("vector").alias("_vec")).agg(F.array(F.min("id")).alias("_ids"))
    cells = pack_cells(vectors, 4, 1)
    met = reached_cells(cells, 4, 6).join(cells, "_cell").agg(F.sum(F.length("_seeds") / 8 * F.length("_counts") / 8)).first()[0]
    assert cells.count() >= 16 and met < 0.5 * len(x) ** 2


def test_pairs_of_cells_grow_no_faster_than_the_points(spark):
    # Made-up points without any clusters, so that almost every cell reaches every other.
    vectors = spark.range(40_000).select(F.array(*[F.randn(i) for i in range(8)]).alias("_vec"), F.array("id").alias("_ids"))
    assert reached_cells(pack_cells(vectors, 8, 1), 8, 6).count() <= 40_000 / 4


def test_approximate_knn_returns_k_other_points(spark):
    pts = _points(spark)
    df = spark.createDataFrame(pts, "id long, vector array<double>")
    rows = approximate_knn(df, 5).collect()
    per = {}
    for r in rows:
        assert r["id"] != r["neighbour_id"]
        per.setdefault(r["id"], set()).add(r["neighbour_id"])
    assert all(len(v) == 5 for v in per.values()) and len(per) == len(pts)


def test_smote_counts_and_interpolation(spark):
    rnd = random.Random(5)
    # Made-up training vectors: 40 majority rows and 12 minority rows.
    rows = [(i, [rnd.gauss(0, 1), rnd.gauss(0, 1), rnd.gauss(0, 1)], 0.0) for i in range(40)]
    rows += [(100 + i, [rnd.gauss(2, 1), rnd.gauss(2, 1), rnd.gauss(2, 1)], 1.0) for i in range(12)]
    train = spark.createDataFrame(rows, "customer_id long, scaled array<double>, label double")
    out = resampling.smote(train, k=5, seed=42).collect()
    synth = [r for r in out if r["source"] == "synthetic"]
    assert len(synth) == 28 and all(r["customer_id"] is None and r["label"] == 1.0 for r in synth)
    assert sum(r["label"] == 1.0 for r in out) == sum(r["label"] == 0.0 for r in out) == 40
    minority = [(cid, v) for cid, v, label in rows if label == 1.0]
    knn = _brute_knn(minority, 5)
    vec = dict(minority)
    for s in synth:
        found = False
        for x, neigh in knn.items():
            for y in neigh:
                a, b, p = np.array(vec[x]), np.array(vec[y]), np.array(s["scaled"])
                u = (p - a) @ (b - a) / ((b - a) @ (b - a))
                if 0 <= u < 1 and np.allclose(a + u * (b - a), p, atol=1e-9):
                    found = True
        assert found


def test_smote_is_independent_of_partitioning(spark):
    rows = [(i, [float(i % 7), float(i % 3)], 1.0 if i % 4 == 0 else 0.0) for i in range(60)]
    train = spark.createDataFrame(rows, "customer_id long, scaled array<double>, label double")
    a = sorted(map(tuple, resampling.smote(train.repartition(1)).select("row_key", "scaled").collect()))
    b = sorted(map(tuple, resampling.smote(train.repartition(7)).select("row_key", "scaled").collect()))
    assert a == b


def test_stratified_split_is_exact_and_stable(spark, small_dir):
    matrix = preparation.feature_matrix(batch.features_of(spark, small_dir))
    split = preparation.stratified_split(matrix)
    counts = {(r["label"], r["split"]): r["count"] for r in split.groupBy("label", "split").count().collect()}
    for label in (0.0, 1.0):
        n = counts.get((label, "test"), 0) + counts.get((label, "train"), 0)
        assert abs(counts.get((label, "test"), 0) - 0.2 * n) <= 1
    again = preparation.stratified_split(matrix.repartition(5))
    assert sorted(split.collect()) == sorted(again.collect())


def test_scaler_standardizes(spark, small_dir):
    matrix = preparation.feature_matrix(batch.features_of(spark, small_dir))
    scaled = np.array([r["scaled"] for r in preparation.standardized_features(matrix).collect()])
    assert np.allclose(scaled.mean(axis=0), 0, atol=1e-9)
    std = scaled.std(axis=0)
    assert np.all((np.abs(std - 1) < 1e-9) | (std == 0))


def test_forest_leaves_keep_churn_shares(spark):
    rows = [(0.0, 1.0 if i < 5 else 0.0) for i in range(100)] + [(1.0, 1.0 if i < 45 else 0.0) for i in range(100)]
    df = spark.createDataFrame([([x], y) for x, y in rows], "scaled array<double>, label double")
    forest = models.train_forest(df, trees=1, depth=3, bootstrap=False, subset="all")
    probs = sorted({round(r["probability"], 9) for r in models.forest_probability(forest, df).collect()})
    assert probs == [0.05, 0.45]


def test_fits_start_from_even_parts(spark, monkeypatch):
    monkeypatch.setattr(models, "ROWS_PER_TASK", 100)
    sizes = [len(part) for part in models.spread(spark.range(1000).coalesce(1)).rdd.glom().collect()]
    assert len(sizes) == 10 and sum(sizes) == 1000 and max(sizes) <= 150


def test_single_class_training_raises(spark):
    df = spark.createDataFrame([([0.0], 1.0), ([1.0], 1.0)], "scaled array<double>, label double")
    with pytest.raises(ValueError):
        models.train_forest(df, trees=2)


def test_forest_recovers_planted_signal(spark, small_dir):
    feats = batch.features_of(spark, small_dir).withColumn("churned", (F.col("recency") > 180).cast("int"))
    matrix = preparation.feature_matrix(feats)
    rows = preparation.standardized_features(matrix).join(preparation.stratified_split(matrix).select("customer_id", "split"), "customer_id")
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    forest = models.train_forest(train, trees=30)
    assert models.auc_of(models.forest_probability(forest, test)) > 0.95


def _brute_shapley(tree_nodes, x, n_features):
    """Path-dependent expectations over every feature subset, then the Shapley formula."""
    def expect(node_id, known):
        node = tree_nodes[node_id]
        if node["leftChild"] < 0:
            return node["prediction"]
        left, right = tree_nodes[node["leftChild"]], tree_nodes[node["rightChild"]]
        f = node["featureIndex"]
        if f in known:
            return expect(node["leftChild"] if x[f] <= node["threshold"] else node["rightChild"], known)
        return (left["cover"] * expect(node["leftChild"], known) + right["cover"] * expect(node["rightChild"], known)) / node["cover"]

    phi = np.zeros(n_features)
    players = range(n_features)
    for i in players:
        others = [j for j in players if j != i]
        for size in range(len(others) + 1):
            for subset in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(n_features - size - 1) / math.factorial(n_features)
                phi[i] += w * (expect(0, set(subset) | {i}) - expect(0, set(subset)))
    return phi


def test_tree_shap_matches_brute_force_and_adds_up(spark, scratch):
    rnd = random.Random(9)
    rows = []
    for _ in range(300):
        x = [rnd.gauss(0, 1) for _ in range(4)]
        rows.append((x, 1.0 if x[0] + 0.5 * x[1] * x[2] > 0.2 else 0.0))
    df = spark.createDataFrame(rows, "scaled array<double>, label double")
    forest = models.train_forest(df, trees=3, depth=3, subset="all")
    forest.write().overwrite().save(f"{scratch}/forest")
    leaves = explain.forest_leaves(spark, f"{scratch}/forest")
    x = np.array([r[0] for r in rows[:20]])
    phi = explain.attributions(x, leaves, 4)
    probs = [r["probability"] for r in models.forest_probability(forest, spark.createDataFrame(rows[:20], df.schema)).collect()]
    assert np.allclose(phi.sum(axis=1) + leaves["base"], probs, atol=1e-9)

    nodes = spark.read.parquet(f"{scratch}/forest/data").collect()
    trees = {}
    for r in nodes:
        d = r["nodeData"]
        trees.setdefault(r["treeID"], {})[d["id"]] = {
            "prediction": d["prediction"], "cover": d["impurityStats"][0], "leftChild": d["leftChild"],
            "rightChild": d["rightChild"], "featureIndex": d["split"]["featureIndex"],
            "threshold": (d["split"]["leftCategoriesOrThreshold"] or [None])[0],
        }
    for row in range(5):
        brute = sum(_brute_shapley(t, x[row], 4) for t in trees.values()) / len(trees)
        assert np.allclose(brute, phi[row], atol=1e-9)


def test_bundle_roundtrip(spark, small_dir, scratch):
    feats = batch.features_of(spark, small_dir)
    levels = preparation.country_levels(feats)
    matrix = preparation.feature_matrix(feats, levels)
    scaler = preparation.fit_scaler(matrix)
    forest = models.train_forest(preparation.standardized_features(matrix, scaler), trees=10)
    bundle = models.ModelBundle(forest, scaler, preparation.feature_names(levels), levels)
    before = {r["customer_id"]: r["churn_probability"] for r in bundle.score(matrix).collect()}
    bundle.save(f"{scratch}/bundle")
    fresh = spark.newSession()
    after = models.ModelBundle.load(fresh, f"{scratch}/bundle")
    assert after.names == bundle.names and after.levels == levels
    got = {r["customer_id"]: r["churn_probability"] for r in after.score(matrix).collect()}
    assert got == before


def test_what_if_vector_of_the_default_profile(spark):
    # A made-up profile with the form's default values.
    profile = spark.createDataFrame([(1, 45, 8, 800.0, 100.0, 20, 0.05)],
                                    "profile_id long, recency long, frequency long, monetary double, "
                                    "avg_order_value double, unique_products long, return_rate double")
    row = preparation.what_if_matrix(profile, ["France", "Other", "United Kingdom"]).first()
    names = preparation.feature_names(["France", "Other", "United Kingdom"])
    vec = dict(zip(names, row["features"]))
    assert (vec["total_items"], vec["tenure"], vec["season"]) == (24.0, 320.0, 2.0)
    assert (vec["country_United Kingdom"], vec["country_France"], vec["country_Other"]) == (1.0, 0.0, 0.0)
    nulls = spark.createDataFrame([(2, 400, 1, None, 5.0, 1, None)], profile.schema)
    vec = dict(zip(names, preparation.what_if_matrix(nulls, ["Other"]).first()["features"]))
    assert vec["monetary"] == 0.0 and vec["return_rate"] == 0.0 and vec["tenure"] == 1.0


def test_certify_neighbours_against_brute_force(spark):
    pts = _points(spark, n=70)
    df = spark.createDataFrame(pts, "id long, vector array<double>")
    vec = dict(pts)
    rnd = random.Random(8)
    # Proposals made up for the test: some near, some deliberately far.
    proposals = [(i, rnd.choice([j for j, _ in pts if j != i]), rnd.randint(1, 5)) for i, _ in pts]
    pairs = spark.createDataFrame(proposals, "id long, neighbour_id long, rank int")
    got = {(r["id"], r["rank"]): r for r in certify_neighbours(df, pairs, 6, 5).collect()}
    for i, j, rank in proposals:
        d = math.dist(vec[i], vec[j])
        closer = sum(1 for q, v in pts if q != i and math.dist(vec[i], v) < d)
        row = got[(i, rank)]
        assert row["certified"] == (closer < 6)
        if row["certified"]:
            assert row["neighbour_id"] == j
        else:
            ranked = sorted((math.dist(vec[i], v), q) for q, v in pts if q != i)
            assert row["neighbour_id"] == ranked[rank - 1][1]


def test_approximate_smote_keeps_its_neighbour_bound(spark):
    rnd = random.Random(12)
    # Made-up training vectors in eight dimensions: 90 majority rows and 30 minority rows.
    rows = [(i, [rnd.gauss(0, 1) for _ in range(8)], 0.0) for i in range(90)]
    rows += [(500 + i, [rnd.gauss(1, 1) for _ in range(8)], 1.0) for i in range(30)]
    train = spark.createDataFrame(rows, "customer_id long, scaled array<double>, label double")
    out = resampling.smote(train, k=5, seed=3, approximate=True, approximate_bound=6).collect()
    synth = [r for r in out if r["source"] == "synthetic"]
    assert len(synth) == 60
    minority = {cid: np.array(v) for cid, v, label in rows if label == 1.0}
    for s in synth:
        p = np.array(s["scaled"])
        explained = False
        for x, a in minority.items():
            dists = sorted((np.linalg.norm(b - a), y) for y, b in minority.items() if y != x)
            bound = dists[5][0]
            for d, y in dists:
                if d > bound + 1e-12:
                    break
                b = minority[y]
                u = (p - a) @ (b - a) / ((b - a) @ (b - a))
                if 0 <= u < 1 and np.allclose(a + u * (b - a), p, atol=1e-9):
                    explained = True
        assert explained


def _fitted_leaves(spark, scratch, features, depth):
    """A forest on made-up rows that uses all of its features, and some of these rows."""
    x = np.random.default_rng(4).normal(size=(3000, features))
    rows = [(row.tolist(), float(row.sum() > 0)) for row in x]
    df = spark.createDataFrame(rows, "scaled array<double>, label double")
    forest = models.train_forest(df, trees=4, depth=depth)
    forest.write().save(f"{scratch}/forest")
    probabilities = [r["probability"] for r in models.forest_probability(forest, df.limit(200)).collect()]
    return x, probabilities, explain.forest_leaves(spark, f"{scratch}/forest")


def test_attributions_add_up_where_paths_use_many_features(spark, scratch):
    x, probabilities, leaves = _fitted_leaves(spark, scratch, features=14, depth=11)
    assert np.allclose(explain.attributions(x[:200], leaves, 14).sum(axis=1) + leaves["base"], probabilities, atol=1e-9)


def test_most_attribution_work_is_shared_by_all_rows(spark, scratch):
    x, _, leaves = _fitted_leaves(spark, scratch, features=14, depth=8)

    def seconds(rows):
        start = time.process_time()
        explain.attributions(rows, leaves, 14)
        return time.process_time() - start

    few, many = x[:50], np.concatenate([x, x])
    seconds(few)
    assert seconds(many) < 30 * seconds(few)  # for 120 times the rows
