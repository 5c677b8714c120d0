from pyspark.sql import functions as F

from churnwise.operators import features, incremental
from churnwise.sources.tables import read_input


def same(left, right):
    return left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_refresh_equals_rebuild_and_reads_new_lines_only(spark, small_dir, odd_dir, scratch):
    for folder in (small_dir, odd_dir):
        lines = read_input(spark, folder, "invoice_lines").withColumn("part", F.pmod(F.xxhash64("invoice_no", "stock_code"), F.lit(3)))
        store = incremental.FeatureStore(f"{scratch}/{len(folder)}", buckets=4)
        for delivery in (0, 1, 1, 2):  # one of them is added again
            store.add(lines.where(F.col("part") == delivery), delivery)
        assert same(store.current(spark), features.customer_features(lines))


def test_only_changed_rows_are_written(spark, small_dir, scratch):
    lines = read_input(spark, small_dir, "invoice_lines")
    store = incremental.FeatureStore(f"{scratch}/features", buckets=4)
    store.add(lines, 0)
    customer = store.current(spark).agg(F.min("customer_id")).first()[0]
    line = lines.where((F.col("customer_id") == customer) & (F.col("quantity") > 0) & (F.col("unit_price") > 0)
                       & (F.col("invoice_date") < "2011-09-30")).limit(1)
    store.add(line, 1)
    written = store.rows.read(spark).where("batch = 1")
    assert [r.customer_id for r in written.collect()] == [customer]
    assert same(store.current(spark), features.customer_features(lines.union(line)))
    store.add(lines.limit(0), 2)
    assert store.rows.read(spark).where("batch = 2").count() == 0
