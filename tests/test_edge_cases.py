"""Hand-made rows with known answers: boundaries, ties, nulls and bad messages."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from quotewise import schemas
from quotewise.functions.timeparts import local_wall_clock, shift_hours
from quotewise.operators import distributions, rollups, series
from quotewise.operators.throttle import throttle

D = dt.datetime
AS_OF = D(2024, 1, 15, 12, 0, 30)

# Trades on 2024-01-15 around the hour boundaries (made up for the test).
TRADES = [
    ("t1", "XBTUSDT", 100.0, D(2024, 1, 15, 10, 0, 0)),
    ("t3", "ETHUSDT", 30.0, D(2024, 1, 15, 10, 30, 0)),
    ("t2", "XBTUSDT", 50.0, D(2024, 1, 15, 10, 59, 59, 999000)),
    ("t4", "XBTUSDT", 800.0, D(2024, 1, 15, 11, 0, 0)),
    ("t5", "ETHUSDT", 10.0, D(2024, 1, 15, 11, 59, 0)),
    ("t6", "SOLUSDT", 10.0, D(2024, 1, 15, 12, 0, 10)),
]


@pytest.fixture()
def trades(spark):
    return spark.createDataFrame(TRADES, schemas.TRADES)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_last_closed_hour(trades):
    out = rollups.last_closed_hour(trades, AS_OF)
    assert rows(out, "symbol", "transaction_count", "total_trade_volume", "hour_start") == [
        ("ETHUSDT", 1, 10.0, D(2024, 1, 15, 11)), ("XBTUSDT", 1, 800.0, D(2024, 1, 15, 11))]


def test_six_hour_totals_from_rollup(trades):
    stats = rollups.hourly_rollup(trades).withColumn("id", F.lit(1))
    totals = rollups.rollup_totals(rollups.closed_hour_stats(stats, AS_OF, 6))
    assert rows(totals, "symbol", "total_transaction_count", "total_trade_volume") == [
        ("ETHUSDT", 2, 40.0), ("XBTUSDT", 3, 950.0)]


def test_rerun_with_greater_id_wins(spark):
    stats = spark.createDataFrame(
        [(1, "XBTUSDT", 5, 50.0, D(2024, 1, 15, 10)), (2, "XBTUSDT", 3, 30.0, D(2024, 1, 15, 10))],
        "id bigint, symbol string, transaction_count bigint, total_trade_volume double, hour_start timestamp")
    assert rows(rollups.latest_rollup_rows(stats), "transaction_count") == [(3,)]


def test_negative_hours_is_an_error(trades):
    with pytest.raises(ValueError):
        rollups.closed_hour_stats(trades, AS_OF, -1)


def test_interarrival_and_rolling_mean(trades):
    gaps = series.interarrival_times(trades).orderBy("position").collect()
    expected = [None, 1800, 1799.999, 0.001, 3540, 70]
    for got, want in zip([r["time_diff"] for r in gaps], expected):
        assert (got is None and want is None) or math.isclose(got, want, abs_tol=1e-9)
    means = [r["rolling_mean"] for r in series.rolling_mean(trades, 3).orderBy("position").collect()]
    assert means[:2] == [None, None]
    for got, want in zip(means[2:], [60, 880 / 3, 860 / 3, 820 / 3]):
        assert math.isclose(got, want)


def test_lorenz_and_pareto(trades):
    xbt = series.lorenz_curve(trades).where("symbol = 'XBTUSDT'").orderBy("i").collect()
    assert [(r["i"], round(r["x"], 6), round(r["y"], 6)) for r in xbt] == [
        (1, round(1 / 3, 6), round(50 / 950, 6)), (2, round(2 / 3, 6), round(150 / 950, 6)), (3, 1.0, 1.0)]
    cut = series.pareto_cutoff(trades).first()
    # The first share is exactly 0.8, which does not count.
    assert (cut["pareto_idx"], cut["trades_needed"], cut["n_trades"]) == (1, 2, 6)
    assert math.isclose(cut["pareto_percent"], 100 / 6)


def test_quartiles_and_histogram(trades):
    described = {r["stat"]: r["trade_volume"] for r in distributions.describe(trades).collect()}
    assert (described["25%"], described["50%"], described["75%"]) == (15.0, 40.0, 87.5)
    hist = distributions.histogram(trades.where("symbol = 'XBTUSDT' or trade_id = 't3'"), "trade_volume", 5)
    assert [r["count"] for r in hist.orderBy("bin").collect()] == [3, 0, 0, 0, 1]


def test_constant_histogram_widens_and_empty_gives_nothing(spark):
    one = spark.createDataFrame([(7.0,), (7.0,)], "v double")
    out = distributions.histogram(one, "v", 2).orderBy("bin").collect()
    assert [(r["bin_start"], r["bin_end"], r["count"]) for r in out] == [(6.5, 7.0, 0), (7.0, 7.5, 2)]
    assert distributions.histogram(one.where("v < 0"), "v").count() == 0
    assert distributions.kernel_density(one, "v").count() == 0


def test_density_integrates_to_about_one(trades):
    dens = distributions.kernel_density(trades, "trade_volume").orderBy("point").collect()
    assert len(dens) == 200
    step = dens[1]["x"] - dens[0]["x"]
    assert 0.5 < sum(r["density"] for r in dens) * step <= 1.0


def test_time_zone_and_shift(spark):
    df = spark.createDataFrame([(D(2024, 1, 15, 10),), (D(2024, 7, 15, 10),)], "t timestamp")
    out = df.select(local_wall_clock(F.col("t"), "Europe/Kyiv").alias("local"),
                    shift_hours(F.col("t"), 2).alias("shifted")).collect()
    assert [r["local"] for r in out] == [D(2024, 1, 15, 12), D(2024, 7, 15, 13)]
    assert [r["shifted"] for r in out] == [D(2024, 1, 15, 12), D(2024, 7, 15, 12)]


def test_throttle_keeps_gap_from_last_kept_point(spark):
    base = D(2024, 1, 15, 10)
    pts = [("XBTUSDT", 1.0, 1.0, base + dt.timedelta(seconds=s)) for s in (0, 0.3, 0.6, 0.9, 1.1)]
    out = throttle(spark.createDataFrame(pts, schemas.PRICES), 0.5)
    assert [r["currenttimestamp"] for r in out.orderBy("currenttimestamp").collect()] == [
        base, base + dt.timedelta(seconds=0.6), base + dt.timedelta(seconds=1.1)]


def _record(offset, value):
    raw = value if isinstance(value, bytes) else json.dumps(value).encode()
    return (None, raw, "trades", 0, offset, D(2024, 1, 15, 10), 0)


TRADE = {"timestamp": "2024-01-15T10:00:00.000Z", "symbol": "XBTUSDT", "side": "Buy", "size": 2500,
         "price": 40000.0, "tickDirection": "PlusTick", "trdMatchID": "t1", "grossValue": 100000000,
         "homeNotional": 0.0025, "foreignNotional": 100.0, "trdType": "Regular"}


def test_response_shapes(spark):
    from quotewise.operators import reports
    top = spark.createDataFrame([("SOLUSDT", 295.58, 1), ("LINKUSDT", 105.12, 2)],
                                "symbol string, total_volume double, rank int")
    doc = json.loads(reports.top_symbols_response(top).first()["response"])
    assert doc == {"top_symbols": [{"symbol": "SOLUSDT", "total_volume": 295.58},
                                   {"symbol": "LINKUSDT", "total_volume": 105.12}]}
    one = spark.createDataFrame([("SOLUSDT", 61)], "symbol string, number_of_trades bigint")
    assert json.loads(reports.flat_response(one).first()["response"]) == {
        "symbol": "SOLUSDT", "number_of_trades": 61}
    empty = reports.counts_response(spark.createDataFrame([], "symbol string, total_transaction_count bigint"))
    assert json.loads(empty.first()["response"]) == {"count": {}}


def test_trade_csv_file_round_trip(spark, sf001, tmp_path):
    from quotewise.operators import tradefile
    from quotewise.sources import tables
    rows = tables.trade_csv_rows(spark, sf001)
    folder = str(tmp_path / "csv")
    rows.write.option("header", "true").csv(folder)
    from_file = tradefile.accepted(tradefile.check_rows(tables.read_trades_csv(spark, folder)))
    from_table = tradefile.accepted(tradefile.check_rows(rows))
    assert sorted(map(tuple, from_file.collect())) == sorted(map(tuple, from_table.collect()))


def test_throttle_dense_symbol_across_partitions(spark):
    import random
    rng = random.Random(7)
    base = D(2024, 1, 15)
    pts, t = [], 0.0
    for _ in range(4000):  # one busy symbol: gaps mostly well under the throttle
        t += rng.choice([0.05, 0.1, 0.2, 0.45, 0.5, 0.7])
        pts.append(("XBTUSDT", 1.0, 1.0, base + dt.timedelta(seconds=round(t, 3))))
    pts += [("ETHUSDT", 2.0, 2.0, base + dt.timedelta(seconds=s)) for s in (0, 0.2, 0.5, 0.9, 5)]
    want, last = set(), {}
    for s, _, _, ts in sorted(pts, key=lambda p: (p[0], p[3])):
        if s not in last or (ts - last[s]).total_seconds() >= 0.5:
            want.add((s, ts))
            last[s] = ts
    df = spark.createDataFrame(pts, schemas.PRICES)
    for parts in (1, 5, 37):
        got = {(r["symbol"], r["currenttimestamp"]) for r in throttle(df, 0.5, parts).collect()}
        assert got == want, parts
