"""Order-dependent series over the trade table.

All of them order trades by (time, trade_id) globally or by (symbol, time,
trade_id) within symbols, and run on the range-partitioned numbering of
`quotewise.operators.ordered`, so neither a global order nor a busy symbol
puts the table into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewise.operators.exact_sums import as_double, exact_parts, exceeds_share, part_exponents
from quotewise.operators.joins import join_small
from quotewise.operators.ordered import (lag_by_position, number_rows,
                                         rolling_mean_by_position, running_sums)

TIME_ORDER = ("currenttimestamp", "trade_id")
SYMBOL_TIME_ORDER = ("symbol", "currenttimestamp", "trade_id")


def trades_by_time(trades: DataFrame) -> tuple[DataFrame, int]:
    """Trades numbered from 1 by (time, trade_id); returns the row count too."""
    return number_rows(trades, list(TIME_ORDER))


def _symbol_starts(numbered: DataFrame) -> DataFrame:
    return numbered.groupBy("symbol").agg(F.min("position").alias("_first"),
                                          F.count(F.lit(1)).alias("_n"))


def numbered_within_symbol(trades: DataFrame, order=SYMBOL_TIME_ORDER) -> tuple[DataFrame, int]:
    """Global numbering in (symbol, ...) order plus `sym_position` from 1 per symbol.

    The per-symbol start table has one row per symbol and is broadcast
    after a size check (`join_small`).
    """
    numbered, total = number_rows(trades, list(order))
    starts = _symbol_starts(numbered)
    out = (join_small(numbered, starts, "symbol")
           .withColumn("sym_position", F.col("position") - F.col("_first") + F.lit(1)))
    return out, total


def seconds_between(later: str, earlier: str) -> F.Column:
    return (F.col(later) - F.col(earlier)) / F.lit(1_000_000.0)


def interarrival_times(trades: DataFrame) -> DataFrame:
    """Seconds since the previous trade of any symbol; null for the first."""
    numbered, total = trades_by_time(trades.select("trade_id", "currenttimestamp", F.unix_micros("currenttimestamp").alias("_us")))
    lagged = lag_by_position(numbered, total, ["_us"])
    return lagged.select("trade_id", "position", "currenttimestamp",
                         seconds_between("_us", "prev__us").alias("time_diff"))


def interarrival_by_symbol(trades: DataFrame) -> DataFrame:
    """Seconds since the previous trade of the same symbol; null for its first."""
    with_us = trades.select("trade_id", "symbol", "currenttimestamp", F.unix_micros("currenttimestamp").alias("_us"))
    numbered, total = numbered_within_symbol(with_us)
    lagged = lag_by_position(numbered, total, ["_us"])
    gap = F.when(F.col("sym_position") > 1, seconds_between("_us", "prev__us"))
    return lagged.select("trade_id", "symbol", F.col("sym_position").alias("position"),
                         "currenttimestamp", gap.alias("time_diff"))


def rolling_mean(trades: DataFrame, n: int = 50) -> DataFrame:
    """Mean volume of each trade and the n - 1 before it (any symbol)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    numbered, total = trades_by_time(trades)
    out = rolling_mean_by_position(numbered, total, "trade_volume", n, "rolling_mean")
    return out.select("trade_id", "position", "trade_volume", "rolling_mean")


def rolling_mean_by_symbol(trades: DataFrame, n: int = 50) -> DataFrame:
    """Mean volume of each trade and the n - 1 before it in the same symbol.

    In (symbol, time) order the n rows ending at a trade all belong to its
    symbol exactly when it is at least the n-th trade of the symbol.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    numbered, total = numbered_within_symbol(trades)
    out = rolling_mean_by_position(numbered, total, "trade_volume", n, "_mean")
    return out.select("trade_id", "symbol", F.col("sym_position").alias("position"),
                      F.when(F.col("sym_position") >= n, F.col("_mean")).alias("rolling_mean"))


def _volume_parts(trades: DataFrame) -> dict[str, F.Column]:
    """Columns that hold the exact parts of each volume; shares of their sums reach exactly 1."""
    parts = exact_parts("trade_volume", part_exponents(trades, "trade_volume"))
    return {f"_part{i}": part for i, part in enumerate(parts)}


def lorenz_curve(trades: DataFrame) -> DataFrame:
    """Per symbol, x = i / n against y = share of volume in the i smallest trades.

    One running sum runs over all trades in (symbol, volume) order; each
    symbol's curve subtracts the volume of the symbols before it, taken from
    a small table with one row per symbol.  Volumes that are null, NaN or
    infinite count as 0.
    """
    numbered, total = number_rows(trades.select("symbol", "trade_volume", "trade_id"), ["symbol", "trade_volume", "trade_id"])
    parts = _volume_parts(numbered)
    earlier = Window.orderBy("symbol").rowsBetween(Window.unboundedPreceding, -1)
    per_symbol = (numbered.groupBy("symbol")
                  .agg(F.min("position").alias("_first"), F.count(F.lit(1)).alias("_n"),
                       *(F.sum(part).alias(f"_total{p}") for p, part in parts.items()))
                  .withColumns({f"_base{p}": F.coalesce(F.sum(f"_total{p}").over(earlier), F.lit(0)) for p in parts}))
    joined = join_small(running_sums(numbered, total, parts), per_symbol, "symbol")
    i = F.col("position") - F.col("_first") + F.lit(1)
    whole = as_double([F.col(f"_total{p}") for p in parts])
    share = F.when(whole != 0, as_double([F.col(p) - F.col(f"_base{p}") for p in parts]) / whole)
    return joined.select("symbol", i.alias("i"), (i / F.col("_n")).alias("x"), share.alias("y"))


def _largest_first(trades: DataFrame) -> tuple[DataFrame, int, list[int]]:
    """Trades from largest to smallest with the running sums of their volume's parts, their count and the parts' totals."""
    numbered, total = number_rows(trades.select("trade_volume", "trade_id"), [F.col("trade_volume").desc(), F.col("trade_id").asc()])
    parts = _volume_parts(numbered)
    totals = [int(s or 0) for s in numbered.agg(*(F.sum(part) for part in parts.values())).first()]
    return running_sums(numbered, total, parts).withColumn("idx", F.col("position") - F.lit(1)), total, totals


def pareto_curve(trades: DataFrame) -> DataFrame:
    """Cumulative share of volume (idx from 0, cum_share), trades taken from largest to smallest."""
    running, _, totals = _largest_first(trades)
    whole = as_double([F.lit(str(t)).cast("decimal(38,0)") for t in totals])
    share = F.when(whole != 0, as_double([F.col(f"_part{i}") for i in range(len(totals))]) / whole)
    return running.select("idx", share.alias("cum_share"))


def pareto_cutoff(trades: DataFrame, share: float = 0.8) -> DataFrame:
    """First 0-based index whose cumulative share is strictly above `share`."""
    running, n, totals = _largest_first(trades)
    above = exceeds_share([F.col(f"_part{i}") for i in range(len(totals))], totals, share) if any(totals) else F.lit(False)
    found = running.where(above).agg(F.min("idx").alias("pareto_idx"))
    return found.select(
        "pareto_idx",
        (F.col("pareto_idx") / F.lit(n) * F.lit(100.0)).alias("pareto_percent") if n
        else F.lit(None).cast("double").alias("pareto_percent"),
        (F.col("pareto_idx") + F.lit(1)).alias("trades_needed"),
        F.lit(n).cast("bigint").alias("n_trades"))
