"""Physical plan checks: predicates reach the scan, ordered series stay spread out."""

from quotewise.plans import rollup_jobs, series_jobs, trade_queries


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_is_pushed_into_the_scan(spark, sf001):
    plan = _plan(trade_queries.closed_hours(spark, sf001))
    assert "PushedFilters" in plan and "currenttimestamp" in plan.split("PushedFilters")[1][:400]


def test_rollup_hour_filter_is_pushed_before_dedupe(spark, sf001):
    plan = _plan(rollup_jobs.transaction_counts(spark, sf001))
    assert "hour_start" in plan.split("PushedFilters")[1][:400]


def test_ordered_series_do_not_use_a_single_partition(spark, sf001):
    for job in (series_jobs.rolling_mean, series_jobs.interarrival_by_symbol, series_jobs.pareto_curve):
        plan = _plan(job(spark, sf001))
        assert "Exchange SinglePartition" not in plan
