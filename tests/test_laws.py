"""Invariants: round trips, idempotent writes, sums that must agree, and
results that do not depend on how the data is partitioned."""

import math
import os

import pandas as pd
from pyspark.sql import functions as F

from quotewise.operators import distributions, ordered, rollups, series
from quotewise.operators.replay import encode_trades
from quotewise.operators.trades import dedupe_trades
from quotewise.plans import distribution_jobs, rollup_jobs, series_jobs
from quotewise.sources import sinks, tables


def test_rollup_sums_equal_raw_sums(spark, sf001):
    trades = dedupe_trades(tables.trades(spark, sf001))
    rolled = rollups.hourly_rollup(trades).agg(F.sum("transaction_count"), F.sum("total_trade_volume")).first()
    raw = trades.agg(F.count(F.lit(1)), F.sum("trade_volume")).first()
    assert rolled[0] == raw[0] and math.isclose(rolled[1], raw[1], rel_tol=1e-9)


def test_histogram_counts_sum_to_n(spark, sf001):
    n = dedupe_trades(tables.trades(spark, sf001)).count()
    hist = distribution_jobs.volume_histogram(spark, sf001)
    assert hist.agg(F.sum("count")).first()[0] == n and hist.count() == 50


def test_lorenz_rises_to_one(spark, sf001):
    curve = series_jobs.lorenz_curve(spark, sf001)
    last = curve.groupBy("symbol").agg(F.max_by("y", "i").alias("y"), F.max("x").alias("x"))
    assert all(r["y"] == 1.0 and r["x"] == 1.0 for r in last.collect() if r["y"] is not None)
    assert curve.where("y > x + 1e-12").count() == 0


def test_dedupe_is_idempotent(spark, sf001):
    once = dedupe_trades(tables.trades(spark, sf001))
    assert dedupe_trades(once).count() == once.count() == once.select("trade_id").distinct().count()


def test_positions_do_not_depend_on_partition_count(spark, sf001):
    trades = dedupe_trades(tables.trades(spark, sf001))
    a, n = ordered.number_rows(trades, ["currenttimestamp", "trade_id"], partitions=3)
    b, _ = ordered.number_rows(trades.repartition(11), ["currenttimestamp", "trade_id"], partitions=13)
    pa = {r["trade_id"]: r["position"] for r in a.select("trade_id", "position").collect()}
    pb = {r["trade_id"]: r["position"] for r in b.select("trade_id", "position").collect()}
    assert pa == pb and sorted(pa.values()) == list(range(1, n + 1))


def test_ordered_lag_equals_pandas(spark, sf001):
    got = series.interarrival_by_symbol(dedupe_trades(tables.trades(spark, sf001))).toPandas()
    df = pd.read_parquet(os.path.join(sf001, "historical_trades.parquet")).drop_duplicates("trade_id")
    df = df.sort_values(["symbol", "currenttimestamp", "trade_id"])
    df["want"] = df.groupby("symbol")["currenttimestamp"].diff().dt.total_seconds()
    merged = got.merge(df[["trade_id", "want"]], on="trade_id")
    assert len(merged) == len(df)
    both = merged.dropna(subset=["time_diff", "want"])
    assert merged["time_diff"].isna().sum() == merged["want"].isna().sum()
    assert ((both["time_diff"] - both["want"]).abs() < 1e-6).all()


def _rank_ok(values, q, p, n):
    """Some rank r the value occupies satisfies |r - ceil(p n)| <= 0.01 n."""
    s = sorted(values)
    target = math.ceil(p * n)
    lo = s.index(q) + 1
    hi = len(s) - s[::-1].index(q)
    return lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_quantiles_within_rank_error(spark, sf001):
    q = distribution_jobs.approx_volume_quantiles(spark, sf001).toPandas()
    df = pd.read_parquet(os.path.join(sf001, "historical_trades.parquet")).drop_duplicates("trade_id")
    groups = {s: g["trade_volume"].tolist() for s, g in df.groupby("symbol")}
    assert set(q["symbol"]) == set(groups)
    for row in q.itertuples():
        vals = groups[row.symbol]
        assert _rank_ok(vals, row.value, row.p, len(vals)), row
    box = distribution_jobs.approx_box_stats(spark, sf001).toPandas()
    for row in box.itertuples():
        vals = groups[row.symbol]
        assert row.n == len(vals)
        for p, v in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert _rank_ok(vals, v, p, len(vals))


def test_backfill_twice_leaves_the_same_table(spark, sf001, tmp_path):
    target = str(tmp_path / "rollup")
    rollup_jobs.hourly_rollup_backfill(spark, sf001, target=target)
    first = sorted(map(tuple, sinks.read_hourly_stats(spark, target).collect()))
    rollup_jobs.hourly_rollup_backfill(spark, sf001, target=target)
    second = sorted(map(tuple, sinks.read_hourly_stats(spark, target).collect()))
    assert first == second and len(first) > 0


def test_hourly_job_rerun_replaces_its_hour(spark, sf001, tmp_path):
    target = str(tmp_path / "hourly")
    a = rollup_jobs.hourly_rollup_job(spark, sf001, target=target).collect()
    b = rollup_jobs.hourly_rollup_job(spark, sf001, target=target).collect()
    assert sorted(a) == sorted(b) and sinks.read_hourly_stats(spark, target).count() == len(a)


def test_kernel_density_equals_direct_sum(spark):
    vals = [0.0, 0.0, 1.5, 2.0, 10.0, 250.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = distributions.kernel_density(df, "v", points=7).orderBy("point").collect()
    n, mean = len(vals), sum(vals) / len(vals)
    sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / (n - 1))
    h = sd * n ** (-1 / 5)
    for r in got:
        want = sum(math.exp(-((r["x"] - v) / h) ** 2 / 2) for v in vals) / (n * h * math.sqrt(2 * math.pi))
        assert math.isclose(r["density"], want, rel_tol=1e-12, abs_tol=1e-300)
