import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from churnwise.operators.ranking import global_row_number, ntile, ntiles, running_sums


def _data(spark, n=500, seed=7):
    rnd = random.Random(seed)
    rows = [(i, rnd.randint(0, 20), rnd.random()) for i in range(n)]  # many ties in k
    return spark.createDataFrame(rows, "id long, k int, v double")


def test_global_row_number_matches_window(spark):
    df = _data(spark)
    mine = global_row_number(df, [F.desc("k"), F.asc("id")], "rn", partitions=7)
    ref = df.withColumn("rn", F.row_number().over(Window.orderBy(F.desc("k"), F.asc("id"))))
    assert sorted(mine.select("id", "rn").collect()) == sorted(ref.select("id", "rn").collect())


def test_running_sums_match_window(spark):
    df = _data(spark)
    mine = running_sums(df, [F.asc("k"), F.asc("id")], {"cum": "v"}, row_number="rn", partitions=5)
    w = Window.orderBy(F.asc("k"), F.asc("id")).rowsBetween(Window.unboundedPreceding, 0)
    ref = df.withColumn("cum", F.sum("v").over(w)).withColumn("rn", F.row_number().over(Window.orderBy("k", "id")))
    got = {r["id"]: (r["rn"], r["cum"]) for r in mine.collect()}
    for r in ref.collect():
        rn, cum = got[r["id"]]
        assert rn == r["rn"] and abs(cum - r["cum"]) < 1e-9


def test_ntile_matches_sql_ntile(spark):
    df = _data(spark, n=333)
    mine = ntile(df, [F.asc("k"), F.asc("id")], 5, "t", partitions=4)
    df.createOrReplaceTempView("ranking_data")
    ref = spark.sql("SELECT id, ntile(5) OVER (ORDER BY k, id) AS t FROM ranking_data")
    assert sorted(mine.select("id", "t").collect()) == sorted(ref.collect())


def test_empty_input_gives_empty_result(spark):
    df = _data(spark).where("k < 0")
    assert global_row_number(df, ["id"], "rn").count() == 0
    assert "rn" in global_row_number(df, ["id"], "rn").columns


def test_approximate_quintiles_stay_near_boundaries(spark):
    from churnwise.operators.marts import _tile_ends, approximate_rfm_scores, rfm_scores

    n = 50_000
    # Made-up customers: few distinct recencies and frequencies (heavy ties), spread monetary values.
    rfm = spark.range(n).select(
        F.col("id").alias("customer_id"),
        (F.col("id") * 7919 % 400).cast("int").alias("recency_days"),
        (F.col("id") * 104729 % 37 + 1).alias("frequency"),
        ((F.col("id") * 2654435761) % 1000003 / 100).cast("decimal(18,3)").alias("monetary"),
    )
    approx = {r["customer_id"]: r for r in approximate_rfm_scores(rfm).collect()}
    exact = rfm_scores(rfm, partitions=6)
    orders = {"r_score": [F.desc("recency_days"), F.asc("customer_id")],
              "f_score": [F.asc("frequency"), F.asc("customer_id")],
              "m_score": [F.asc("monetary"), F.asc("customer_id")]}
    ends = _tile_ends(n, 5)
    for score, order in orders.items():
        positions = exact.withColumn("_pos", F.row_number().over(Window.orderBy(*order)))
        for r in positions.select("customer_id", score, "_pos").collect():
            diff = abs(approx[r["customer_id"]][score] - r[score])
            assert diff <= 1
            if diff:
                assert min(abs(r["_pos"] - e) for e in ends) <= 0.01 * n


def test_stacked_ntiles_match_sql(spark):
    df = _data(spark, n=412).withColumn("d", (F.col("v") * 1000).cast("decimal(18,3)"))
    mine = ntiles(df, {"a": ("k", True), "b": ("d", False)}, 5, "id", partitions=3)
    df.createOrReplaceTempView("stacked_data")
    ref = spark.sql(
        "SELECT id, ntile(5) OVER (ORDER BY k DESC, id) AS a, ntile(5) OVER (ORDER BY d, id) AS b FROM stacked_data"
    )
    assert sorted(mine.select("id", "a", "b").collect()) == sorted(ref.collect())
