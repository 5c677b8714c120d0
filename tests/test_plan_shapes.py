"""What jobs cost: how often they read their input, and which steps they do without."""

from churnwise.operators import cleaning, features, reports
from churnwise.sources.tables import read_input


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_features_read_the_lines_at_most_four_times(spark, small_dir):
    lines = read_input(spark, small_dir, "invoice_lines")
    assert _plan(features.customer_feature_core(lines)).count("FileScan parquet") <= 4
    # The finished table starts from the stored features.
    assert "FileScan parquet" not in _plan(features.customer_features(lines))


def test_approximate_cohorts_are_close_without_exact_distinct_steps(spark, small_dir):
    sales = cleaning.clean_sales(read_input(spark, small_dir, "invoice_lines"))
    approximate = reports.cohort_counts_approx(sales)
    exact = {(r["cohort_month"], r["age"]): r["customers"] for r in reports.cohort_counts(sales).collect()}
    found = {(r["cohort_month"], r["age"]): r["customers"] for r in approximate.collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[cell] - exact[cell]) <= 0.05 * exact[cell] for cell in exact)
    assert "keys=[customer_id#" in _plan(approximate) and "month#" not in _plan(approximate).split("keys=[customer_id#")[1].split("]")[0]


def test_approximate_cohorts_do_not_sort_the_lines(spark, small_dir):
    sales = cleaning.clean_sales(read_input(spark, small_dir, "invoice_lines"))
    assert "ShuffledHashJoin" in _plan(reports.cohort_counts_approx(sales))
