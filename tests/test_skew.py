"""A symbol holding most of the rows is spread over tasks like any other range."""

import datetime as dt
import random

from pyspark.sql import functions as F

from quotewise import schemas
from quotewise.operators import ordered, series


def _skewed(spark, n=20000, hot_share=0.7):
    # Made-up trades: one symbol takes most rows, often at the same instant.
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 15)
    rows = []
    for i in range(n):
        symbol = "XBTUSDT" if rng.random() < hot_share else rng.choice(["ETHUSDT", "SOLUSDT", "XRPUSDT"])
        ts = base + dt.timedelta(milliseconds=rng.randrange(0, 3_600_000) // 250 * 250)
        rows.append((f"t{i:06d}", symbol, float(rng.randrange(1, 1000)), ts))
    return spark.createDataFrame(rows, schemas.TRADES)


def test_range_numbering_balances_a_hot_symbol(spark):
    trades = _skewed(spark)
    numbered, total = ordered.number_rows(trades, ["symbol", "currenttimestamp", "trade_id"], partitions=8)
    sizes = [r["count"] for r in numbered.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert total == 20000 and len(sizes) == 8
    assert max(sizes) <= 2 * (total / 8)


def test_by_symbol_series_on_hot_symbol_equal_plain_windows(spark):
    from pyspark.sql import Window
    trades = _skewed(spark, n=6000)
    got = {r["trade_id"]: (r["position"], r["rolling_mean"]) for r in
           series.rolling_mean_by_symbol(trades, 50).collect()}
    w = Window.partitionBy("symbol").orderBy("currenttimestamp", "trade_id")
    plain = trades.select("trade_id", F.row_number().over(w).alias("p"),
                          F.when(F.row_number().over(w) >= 50,
                                 F.avg("trade_volume").over(w.rowsBetween(-49, 0))).alias("m"))
    for r in plain.collect():
        position, mean = got[r["trade_id"]]
        assert position == r["p"]
        assert (mean is None and r["m"] is None) or abs(mean - r["m"]) < 1e-9
