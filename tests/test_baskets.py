"""Products bought together, on small baskets worked out by hand."""

from churnwise.operators.baskets import bought_together, retention_offers


def test_companions_by_shared_baskets(spark):
    # Made-up invoices: {A, B}, {A, B, C} and {C}; one line is repeated, and D is always bought alone.
    lines = [("1", "A"), ("1", "B"), ("1", "B"), ("2", "A"), ("2", "B"), ("2", "C"), ("3", "C"), ("4", "D")]
    found = bought_together(spark.createDataFrame(lines, "invoice_no string, stock_code string"))
    rows = {(r["stock_code"], r["rank"]): (r["companion"], r["baskets"], r["share"], r["lift"]) for r in found.collect()}
    assert rows == {
        ("A", 1): ("B", 2, 1.0, 2.0), ("A", 2): ("C", 1, 0.5, 1.0),
        ("B", 1): ("A", 2, 1.0, 2.0), ("B", 2): ("C", 1, 0.5, 1.0),
        ("C", 1): ("A", 1, 0.5, 1.0), ("C", 2): ("B", 1, 0.5, 1.0),
    }


def test_without_sales(spark):
    assert bought_together(spark.createDataFrame([], "invoice_no string, stock_code string")).count() == 0


def test_offers_are_new_to_the_customer(spark):
    # Made-up products: 1 and 2 both go with 3, but 3 shares more baskets with fee F; 4 goes with 2 alone.
    companions = spark.createDataFrame(
        [("1", "3", 5), ("1", "F", 9), ("1", "2", 7), ("2", "3", 1), ("2", "4", 8), ("2", "5", 8)],
        "stock_code string, companion string, baskets long",
    )
    sales = spark.createDataFrame([(1, "1"), (1, "2"), (1, "2"), (2, "1"), (3, "9")], "customer_id long, stock_code string")
    assert sorted(map(tuple, retention_offers(sales, companions, 2).collect())) == [
        (1, 1, "3", 2, 6), (1, 2, "4", 1, 8), (2, 1, "2", 1, 7), (2, 2, "3", 1, 5),
    ]
