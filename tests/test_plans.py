"""Relational jobs run entirely as JVM operators: no Python UDFs or pandas steps in their plans."""

import contextlib
import io

import pytest

from churnwise.plans import batch, live

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JOBS = [
    batch.return_rates, batch.customer_features_leak_free, batch.customer_segments, batch.revenue_at_risk_mart,
    batch.warehouse_data_tests, batch.cohort_matrix, batch.monthly_revenue, batch.churn_by_behaviour_segment,
    batch.extract_rejects, batch.segment_migration, live.live_ingest_audit, live.live_feed_freshness,
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_relational_plans(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not [op for op in PYTHON_OPERATORS if op in plan]


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(batch.return_rates(spark, small_dir))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "description" not in schema and "country" not in schema and "invoice_no" not in schema
