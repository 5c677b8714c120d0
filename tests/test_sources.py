import datetime as dt

from churnwise.sources import warehouse
from churnwise.sources.tables import INVOICE_LINE_SCHEMA, read_input, read_table, write_table


def test_publish_replaces_and_reports_rows(spark, small_dir, scratch):
    lines = read_input(spark, small_dir, "invoice_lines")
    first = warehouse.publish_table(lines, "raw_transactions", scratch)
    assert first == lines.count()
    second = warehouse.publish_table(lines.limit(10), "raw_transactions", scratch)
    assert second == 10
    stored = warehouse.read_source(spark, "raw_transactions", scratch)
    assert stored.count() == 10 and stored.schema == lines.schema
    report = {r["table_name"]: r["row_count"] for r in warehouse.publish_report(spark, {"raw_transactions": 10}).collect()}
    assert report == {"raw_transactions": 10}


def test_views_and_csv_round_trip(spark, small_dir, scratch):
    lines = read_input(spark, small_dir, "invoice_lines")
    warehouse.register_views({"lines_view": lines})
    assert spark.sql("SELECT COUNT(*) FROM lines_view").first()[0] == lines.count()
    write_table(lines, f"{scratch}/csv", fmt="csv")
    back = read_table(spark, f"{scratch}/csv", INVOICE_LINE_SCHEMA, fmt="csv")
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0
    parquet = read_table(spark, f"{small_dir}/invoice_lines.parquet", INVOICE_LINE_SCHEMA)
    assert parquet.schema == INVOICE_LINE_SCHEMA


def test_csv_keeps_texts_as_they_are(spark, scratch):
    # Made-up texts that CSV readers and writers like to change.
    texts = [' two  blanks ', 'say "hi"', '"', 'a,b', 'line\nbreak', 'line\r\nbreak', 'back\\slash\\', None, '\t', "'", '#1', 'é"\n"']
    rows = [(i, text, dt.datetime(2011, 1, 2, 3, 4, 5, 678901)) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "n int, text string, at timestamp_ntz")
    write_table(table, f"{scratch}/texts", fmt="csv")
    assert sorted(map(tuple, read_table(spark, f"{scratch}/texts", table.schema, fmt="csv").collect())) == rows
    write_table(table.selectExpr("n", "'' AS text", "at"), f"{scratch}/empty", fmt="csv")
    assert read_table(spark, f"{scratch}/empty", table.schema, fmt="csv").where("text IS NULL").count() == len(rows)
