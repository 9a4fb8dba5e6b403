"""Hourly rollup of trades and the reports read from it.

The rollup is a hand-made partial aggregate: count and volume per symbol and
hour.  Reports over several hours sum the rollup instead of raw trades.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.functions.timeparts import closed_bounds, local_wall_clock, ts_lit
from quotewise.operators.timeframes import between_half_open

STAT_COLUMNS = ("symbol", "hour_start", "transaction_count", "total_trade_volume")


def hourly_rollup(trades: DataFrame, ts: str = "currenttimestamp") -> DataFrame:
    """Count and volume per symbol and UTC hour; idle hours get no row.

    Partial aggregation runs map-side, so only one row per task, symbol and
    hour is shuffled however busy a symbol is.
    """
    return (trades
            .groupBy("symbol", F.date_trunc("hour", F.col(ts)).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.sum("trade_volume").alias("total_trade_volume")))


def late_corrections(trades: DataFrame) -> DataFrame:
    """Figures per symbol and hour: those that a job at the end of the hour saw, and the final ones.

    `trades` has the broker's time of arrival as `arrived`; `complete_at` is that of the last trade.
    """
    hour = F.date_trunc("hour", "currenttimestamp")
    seen = F.col("arrived") < hour + F.expr("interval 1 hour")
    volume = F.col("trade_volume")
    return trades.groupBy("symbol", hour.alias("hour_start")).agg(
        F.count_if(seen).alias("first_count"), F.coalesce(F.sum(F.when(seen, volume)), F.lit(0.0)).alias("first_volume"),
        F.count(F.lit(1)).alias("final_count"), F.sum(volume).alias("final_volume"), F.max("arrived").alias("complete_at"))


def last_closed_hour(trades: DataFrame, as_of: dt.datetime,
                     ts: str = "currenttimestamp") -> DataFrame:
    """The rollup of [H - 1 hour, H), H = as_of cut to the hour."""
    lo, hi = closed_bounds(as_of, "hour", 1)
    window = between_half_open(trades, ts, lo, hi)
    return (window.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.sum("trade_volume").alias("total_trade_volume"))
            .select("symbol", ts_lit(lo).alias("hour_start"),
                    "transaction_count", "total_trade_volume"))


def local_hourly_rollup(trades: DataFrame, zone: str, ts: str = "currenttimestamp") -> DataFrame:
    """Count and volume per symbol and wall-clock hour in `zone`."""
    local_hour = F.date_trunc("hour", local_wall_clock(F.col(ts), zone)).cast("timestamp_ntz")
    return (trades
            .groupBy("symbol", local_hour.alias("hour_start_local"))
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.sum("trade_volume").alias("total_trade_volume")))


def latest_rollup_rows(stats: DataFrame) -> DataFrame:
    """One row per (symbol, hour_start): the one appended last (greatest id).

    Reruns of the hourly job append a second row for the same hour; the
    newest one holds the figures to trust.
    """
    newest = F.max_by(F.struct("transaction_count", "total_trade_volume"), F.col("id"))
    return (stats.groupBy("symbol", "hour_start")
            .agg(newest.alias("_row"))
            .select("symbol", "hour_start", "_row.transaction_count", "_row.total_trade_volume"))


def closed_hour_stats(stats: DataFrame, as_of: dt.datetime, n_hours: int) -> DataFrame:
    """Latest rollup rows with hour_start in the last n closed hours.

    The hour filter is on a grouping key, so Catalyst applies it in the scan,
    before the per-hour de-duplication.
    """
    lo, hi = closed_bounds(as_of, "hour", n_hours)
    return latest_rollup_rows(between_half_open(stats, "hour_start", lo, hi))


def rollup_totals(stats: DataFrame) -> DataFrame:
    """Per symbol sums of count and volume over the given rollup rows."""
    return (stats.groupBy("symbol")
            .agg(F.sum("transaction_count").cast("bigint").alias("total_transaction_count"),
                 F.sum("total_trade_volume").alias("total_trade_volume")))


def reconcile(stored: DataFrame, recomputed: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Symbol-hours where the stored rollup and a recomputed one disagree."""
    s = stored.select("symbol", "hour_start",
                      F.col("transaction_count").alias("stored_count"),
                      F.col("total_trade_volume").alias("stored_volume"))
    r = recomputed.select("symbol", "hour_start",
                          F.col("transaction_count").alias("raw_count"),
                          F.col("total_trade_volume").alias("raw_volume"))
    both = s.join(r, ["symbol", "hour_start"], "full_outer")
    scale = F.greatest(F.abs("stored_volume"), F.abs("raw_volume"))
    differs = (F.col("stored_count").isNull() | F.col("raw_count").isNull()
               | (F.col("stored_count") != F.col("raw_count"))
               | (F.abs(F.col("stored_volume") - F.col("raw_volume")) > F.lit(tolerance) * scale))
    return both.where(differs).select("symbol", "hour_start", "stored_count", "stored_volume",
                                      "raw_count", "raw_volume")
