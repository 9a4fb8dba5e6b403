"""Time-ordered series and concentration measures over distinct trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotewise.operators import distributions, series
from quotewise.operators.trades import dedupe_trades
from quotewise.sources import tables

DISTINCT_TRADES = "(SELECT DISTINCT ON (trade_id) * FROM historical_trades)"


def _distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_trades(tables.trades(spark, tables_dir))


def trades_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trades numbered in chronological order (ties by trade id)."""
    numbered, _ = series.trades_by_time(_distinct(spark, tables_dir))
    return numbered.select("trade_id", "symbol", "trade_volume", "currenttimestamp", "position")


TRADES_BY_TIME_SQL = f"""
SELECT trade_id, symbol, trade_volume, currenttimestamp,
       row_number() OVER (ORDER BY currenttimestamp, trade_id)::BIGINT AS position
FROM {DISTINCT_TRADES}
"""


def interarrival_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds since the previous trade of any symbol, in time order."""
    return series.interarrival_times(_distinct(spark, tables_dir))


INTERARRIVAL_TIMES_SQL = f"""
SELECT trade_id, row_number() OVER w::BIGINT AS position, currenttimestamp,
       (epoch_us(currenttimestamp) - lag(epoch_us(currenttimestamp)) OVER w) / 1000000.0 AS time_diff
FROM {DISTINCT_TRADES}
WINDOW w AS (ORDER BY currenttimestamp, trade_id)
"""


def interarrival_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds since the previous trade of the same symbol."""
    return series.interarrival_by_symbol(_distinct(spark, tables_dir))


INTERARRIVAL_BY_SYMBOL_SQL = f"""
SELECT trade_id, symbol, row_number() OVER w::BIGINT AS position, currenttimestamp,
       (epoch_us(currenttimestamp) - lag(epoch_us(currenttimestamp)) OVER w) / 1000000.0 AS time_diff
FROM {DISTINCT_TRADES}
WINDOW w AS (PARTITION BY symbol ORDER BY currenttimestamp, trade_id)
"""


def rolling_mean(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """Mean volume over the last n trades of any symbol."""
    return series.rolling_mean(_distinct(spark, tables_dir), n)


ROLLING_MEAN_SQL = f"""
SELECT trade_id, row_number() OVER w::BIGINT AS position, trade_volume,
       CASE WHEN row_number() OVER w >= 50
            THEN avg(trade_volume) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS rolling_mean
FROM {DISTINCT_TRADES}
WINDOW w AS (ORDER BY currenttimestamp, trade_id)
"""


def rolling_mean_by_symbol(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """Mean volume over the last n trades of the same symbol."""
    return series.rolling_mean_by_symbol(_distinct(spark, tables_dir), n)


ROLLING_MEAN_BY_SYMBOL_SQL = f"""
SELECT trade_id, symbol, row_number() OVER w::BIGINT AS position,
       CASE WHEN row_number() OVER w >= 50
            THEN avg(trade_volume) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS rolling_mean
FROM {DISTINCT_TRADES}
WINDOW w AS (PARTITION BY symbol ORDER BY currenttimestamp, trade_id)
"""


def lorenz_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol Lorenz curve of volume concentration."""
    return series.lorenz_curve(_distinct(spark, tables_dir))


LORENZ_CURVE_SQL = f"""
SELECT symbol, row_number() OVER w::BIGINT AS i,
       row_number() OVER w / count(*) OVER (PARTITION BY symbol) AS x,
       CASE WHEN sum(trade_volume) OVER (PARTITION BY symbol) <> 0 THEN
         sum(trade_volume) OVER (w ROWS UNBOUNDED PRECEDING) / sum(trade_volume) OVER (PARTITION BY symbol) END AS y
FROM {DISTINCT_TRADES}
WINDOW w AS (PARTITION BY symbol ORDER BY trade_volume, trade_id)
"""


def pareto_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative volume share, trades from largest to smallest."""
    return series.pareto_curve(_distinct(spark, tables_dir))


PARETO_CURVE_SQL = f"""
SELECT (row_number() OVER w - 1)::BIGINT AS idx,
       CASE WHEN sum(trade_volume) OVER () <> 0 THEN
         sum(trade_volume) OVER (w ROWS UNBOUNDED PRECEDING) / sum(trade_volume) OVER () END AS cum_share
FROM {DISTINCT_TRADES}
WINDOW w AS (ORDER BY trade_volume DESC, trade_id)
"""


def pareto_cutoff(spark: SparkSession, tables_dir: str, share: float = 0.8) -> DataFrame:
    """Share of trades making up `share` of total volume (0-based index rule)."""
    return series.pareto_cutoff(_distinct(spark, tables_dir), share)


PARETO_CUTOFF_SQL = f"""
WITH c AS (
  SELECT (row_number() OVER w - 1)::BIGINT AS idx,
         sum(trade_volume::DECIMAL(38,10)) OVER (w ROWS UNBOUNDED PRECEDING) AS cum,
         sum(trade_volume::DECIMAL(38,10)) OVER () AS total
  FROM {DISTINCT_TRADES} WINDOW w AS (ORDER BY trade_volume DESC, trade_id)),
n AS (SELECT count(*)::BIGINT AS n FROM {DISTINCT_TRADES}),
f AS (SELECT min(idx) AS pareto_idx FROM c WHERE total <> 0 AND cum > total * 0.8)
SELECT pareto_idx, pareto_idx / n * 100.0 AS pareto_percent, pareto_idx + 1 AS trades_needed, n AS n_trades
FROM f, n
"""


def resample_volume(spark: SparkSession, tables_dir: str, every_seconds: int = 60) -> DataFrame:
    """Volume and trade count per minute across all symbols, empty minutes as zero."""
    return distributions.resample(_distinct(spark, tables_dir), every_seconds)


RESAMPLE_VOLUME_SQL = f"""
WITH t AS (SELECT epoch_us(currenttimestamp) // 60000000 AS slot, trade_volume FROM {DISTINCT_TRADES}),
per AS (SELECT slot, sum(trade_volume) AS vol, count(*) AS cnt FROM t GROUP BY slot),
g AS (SELECT range AS slot FROM range((SELECT min(slot) FROM per), (SELECT max(slot) FROM per) + 1))
SELECT make_timestamptz(g.slot * 60000000) AS minute_start, coalesce(vol, 0.0) AS total_trade_volume,
       coalesce(cnt, 0)::BIGINT AS trade_count
FROM g LEFT JOIN per USING (slot)
"""
