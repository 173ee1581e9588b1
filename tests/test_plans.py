"""Physical plans: no Python evaluation, pushed filters, pruned scans, one scan per rollup."""

import pytest

from tidewatch.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["flatten_events", "detect_anomalies", "message_rollups", "region_revenue",
                                  "rollup_drift", "replayed_rollups", "statistical_detection"])
def test_no_python_evaluation(spark, small_tables, name):
    plan = _plan(getattr(jobs, name)(spark, small_tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_lookback_filter_reaches_the_scan(spark, small_tables):
    plan = _plan(jobs.region_revenue(spark, small_tables))
    assert "PushedFilters: [IsNotNull(event_type), IsNotNull(event_time), EqualTo(event_type,transaction)" in plan \
        or ("EqualTo(event_type,transaction)" in plan and "GreaterThan(event_time" in plan)
    assert "ReadSchema: struct<event_type:string,event_time:timestamp,region:string,amount_usd:double,status:string>" in plan


def test_backfill_rollup_is_one_scan_and_one_aggregation(spark, small_tables):
    plan = _plan(jobs.recomputed_rollups(spark, small_tables))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") <= 1
