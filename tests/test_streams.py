"""Streams equal batch, also when stopped and restarted from the checkpoint."""

import datetime as dt
import os

from pyspark.sql import functions as F
from quotewise.sources import tables
from quotewise.streaming import history

ONCE = {"availableNow": True}


def _split(spark, sf001, name, folder, parts=3):
    """Write a stored feed table as several files, in offset order."""
    records = tables.read_table(spark, sf001, name)
    bounds = records.agg(F.min("offset"), F.max("offset")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    paths = []
    for i in range(parts):
        lo, hi = bounds[0] + i * step, bounds[0] + (i + 1) * step
        path = os.path.join(folder, f"part{i}")
        records.where((F.col("offset") >= lo) & (F.col("offset") < hi)).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, src, dst):
    """Publish one prepared file set into the watched folder."""
    spark.read.parquet(src).coalesce(1).write.mode("append").parquet(dst)


def test_price_history_starts_anew_at_a_reset(spark):
    """Quotes and resets are made up for the test."""
    def at(seconds):
        return dt.datetime(2024, 1, 15, 10) + dt.timedelta(seconds=seconds)

    schema = "symbol string, sellprice double, buyprice double, currenttimestamp timestamp, reset boolean"
    held = spark.createDataFrame([(s, i + 1, at(i), 1.0, 1.0) for s in ("XBTUSDT", "ETHUSDT", "SOLUSDT", "XRPUSDT") for i in range(3)],
                                 history.HISTORY)
    batch = spark.createDataFrame([
        ("XBTUSDT", None, None, at(4), True), ("XBTUSDT", 1.0, 1.0, at(3.9), False), ("XBTUSDT", 2.0, 2.0, at(4), False),
        ("XBTUSDT", 2.0, 2.0, at(4.2), False), ("ETHUSDT", None, None, None, True), ("ETHUSDT", 2.0, 2.0, at(3), False),
        ("SOLUSDT", None, None, at(2), True), ("SOLUSDT", None, None, at(1), True), ("SOLUSDT", None, None, at(2), True),
        ("ADAUSDT", None, None, at(2), True), ("XRPUSDT", 2.0, 2.0, at(3), None)], schema)
    found = {}
    for r in history.apply_batch(held, batch).orderBy("position").collect():
        found.setdefault(r.symbol, []).append((r.currenttimestamp, r.sellprice))
    assert found == {"XBTUSDT": [(at(4), 2.0)], "ETHUSDT": [(at(3), 2.0)], "SOLUSDT": [(at(2), 1.0)],
                     "XRPUSDT": [(at(0), 1.0), (at(1), 1.0), (at(2), 1.0), (at(3), 2.0)]}
