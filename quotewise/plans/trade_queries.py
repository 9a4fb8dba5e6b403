"""Queries over the raw trades table: windows, rankings, profiles, formats."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise import schemas
from quotewise.constants import (DEFAULT_AS_OF, FALLBACK_SYMBOLS, LEGACY_SHIFT_HOURS,
                                 SUBSCRIBED_SYMBOLS)
from quotewise.functions import timeparts as tp
from quotewise.operators import profile, reports
from quotewise.operators import timeframes as tf
from quotewise.operators.trades import dedupe_trades as distinct_trades
from quotewise.operators.trades import filter_symbols as keep_symbols
from quotewise.session import new_work_dir
from quotewise.sources import sinks, snapshots, tables

DISTINCT_TRADES = "(SELECT DISTINCT ON (trade_id) * FROM historical_trades)"


def closed_hours(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                 n: int = 6) -> DataFrame:
    """Trades of the last n closed hours; the running hour is excluded."""
    return tf.closed_hours(tables.trades(spark, tables_dir), as_of, n)


CLOSED_HOURS_SQL = """
SELECT * FROM historical_trades
WHERE currenttimestamp >= TIMESTAMPTZ '2024-01-30 06:00:00+00' AND currenttimestamp < TIMESTAMPTZ '2024-01-30 12:00:00+00'
"""


def closed_minutes(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                   n: int = 5) -> DataFrame:
    """Trades of the last n closed minutes; the running minute is excluded."""
    return tf.closed_minutes(tables.trades(spark, tables_dir), as_of, n)


CLOSED_MINUTES_SQL = """
SELECT * FROM historical_trades
WHERE currenttimestamp >= TIMESTAMPTZ '2024-01-30 12:29:00+00' AND currenttimestamp < TIMESTAMPTZ '2024-01-30 12:34:00+00'
"""


def trailing_window(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    hours: float = 1) -> DataFrame:
    """Trades in [as_of - hours, as_of], not aligned to clock hours."""
    return tf.trailing_window(tables.trades(spark, tables_dir), as_of, hours)


TRAILING_WINDOW_SQL = """
SELECT * FROM historical_trades
WHERE currenttimestamp >= TIMESTAMPTZ '2024-01-30 11:34:56+00' AND currenttimestamp <= TIMESTAMPTZ '2024-01-30 12:34:56+00'
"""


def trades_in_last_minutes(spark: SparkSession, tables_dir: str, symbol: str = "XBTUSDT",
                           n_minutes: int = 5, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Distinct trades of one symbol in the last n closed minutes; always one row."""
    if not 1 <= n_minutes <= 1440:
        raise ValueError("n_minutes must be between 1 and 1440")
    window = tf.closed_minutes(tables.trades(spark, tables_dir), as_of, n_minutes)
    mine = window.where(F.col("symbol") == F.lit(symbol))
    return mine.agg(F.count_distinct("trade_id").alias("number_of_trades")).select(
        F.lit(symbol).alias("symbol"), "number_of_trades")


TRADES_IN_LAST_MINUTES_SQL = """
SELECT 'XBTUSDT' AS symbol, count(DISTINCT trade_id)::BIGINT AS number_of_trades
FROM historical_trades
WHERE symbol = 'XBTUSDT'
  AND currenttimestamp >= TIMESTAMPTZ '2024-01-30 12:29:00+00' AND currenttimestamp < TIMESTAMPTZ '2024-01-30 12:34:00+00'
"""


def top_symbols(spark: SparkSession, tables_dir: str, top_n: int = 3,
                as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Symbols with the most volume in the trailing hour, largest first."""
    if top_n < 1:
        raise ValueError("top_n must be at least 1")
    window = distinct_trades(tf.trailing_window(tables.trades(spark, tables_dir), as_of, 1))
    return profile.top_by_volume(window, top_n).select("symbol", "total_volume", "rank")


TOP_SYMBOLS_SQL = f"""
SELECT symbol, total_volume, rank FROM (
  SELECT symbol, sum(trade_volume) AS total_volume,
         (row_number() OVER (ORDER BY sum(trade_volume) DESC, symbol))::INTEGER AS rank
  FROM {DISTINCT_TRADES}
  WHERE currenttimestamp >= TIMESTAMPTZ '2024-01-30 11:34:56+00' AND currenttimestamp <= TIMESTAMPTZ '2024-01-30 12:34:56+00'
  GROUP BY symbol)
WHERE rank <= 3
"""


def active_symbols(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                   limit: int = 50, fallback: Sequence[str] = FALLBACK_SYMBOLS) -> DataFrame:
    """The dashboard's symbol list; position 1 is the default symbol.

    When nothing traded in the trailing hour the fixed fallback list stands in.
    """
    window = distinct_trades(tf.trailing_window(tables.trades(spark, tables_dir), as_of, 1))
    ranked = profile.top_by_volume(window, limit).select(
        "symbol", F.col("rank").alias("position"))
    if not ranked.isEmpty():
        return ranked
    rows = [(s, i + 1) for i, s in enumerate(fallback)]
    return spark.createDataFrame(rows, "symbol string, position int")


ACTIVE_SYMBOLS_SQL = f"""
WITH ranked AS (
  SELECT symbol, position FROM (
    SELECT symbol, (row_number() OVER (ORDER BY sum(trade_volume) DESC, symbol))::INTEGER AS position
    FROM {DISTINCT_TRADES}
    WHERE currenttimestamp >= TIMESTAMPTZ '2024-01-30 11:34:56+00' AND currenttimestamp <= TIMESTAMPTZ '2024-01-30 12:34:56+00'
    GROUP BY symbol)
  WHERE position <= 50)
SELECT * FROM ranked
UNION ALL
SELECT symbol, position FROM (VALUES {", ".join(f"('{s}', {i + 1})" for i, s in enumerate(FALLBACK_SYMBOLS))})
  AS fallback(symbol, position)
WHERE NOT EXISTS (SELECT 1 FROM ranked)
"""


def dedupe_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct trade id, all symbols and times kept."""
    return distinct_trades(tables.trades(spark, tables_dir))


DEDUPE_TRADES_SQL = f"SELECT * FROM {DISTINCT_TRADES}"


def filter_symbols(spark: SparkSession, tables_dir: str,
                   symbols: Sequence[str] = SUBSCRIBED_SYMBOLS) -> DataFrame:
    """Trades of the subscribed symbols, repeats kept."""
    return keep_symbols(tables.trades(spark, tables_dir), symbols)


FILTER_SYMBOLS_SQL = """
SELECT * FROM historical_trades WHERE symbol IN ('XBTUSDT', 'ETHUSDT', 'SOLUSDT', 'XRPUSDT', 'LINKUSDT')
"""


def shift_trade_times(spark: SparkSession, tables_dir: str,
                      hours: int = LEGACY_SHIFT_HOURS) -> DataFrame:
    """Distinct trades with the legacy fixed shift added to their time."""
    trades = distinct_trades(tables.trades(spark, tables_dir))
    return trades.withColumn("currenttimestamp", tp.shift_hours(F.col("currenttimestamp"), hours))


SHIFT_TRADE_TIMES_SQL = f"""
SELECT trade_id, symbol, trade_volume, currenttimestamp + INTERVAL 2 HOUR AS currenttimestamp
FROM {DISTINCT_TRADES}
"""


def format_trade_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO text, hour label and clock time of each distinct trade (UTC)."""
    trades = distinct_trades(tables.trades(spark, tables_dir))
    ts = F.col("currenttimestamp")
    return trades.select("trade_id", tp.format_iso(ts).alias("iso"),
                         tp.format_hour_label(ts).alias("hour_label"),
                         tp.format_clock(ts).alias("clock"))


FORMAT_TRADE_TIMES_SQL = f"""
SELECT trade_id, strftime(timezone('UTC', currenttimestamp), '%Y-%m-%dT%H:%M:%S') AS iso,
       strftime(timezone('UTC', currenttimestamp), '%Y-%m-%d %H:00') AS hour_label,
       strftime(timezone('UTC', currenttimestamp), '%H:%M:%S') AS clock
FROM {DISTINCT_TRADES}
"""


def symbol_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trades per symbol, most traded first."""
    return profile.symbol_counts(distinct_trades(tables.trades(spark, tables_dir)))


SYMBOL_COUNTS_SQL = f"""
SELECT symbol, count(*)::BIGINT AS trade_count,
       (row_number() OVER (ORDER BY count(*) DESC, symbol))::INTEGER AS rank
FROM {DISTINCT_TRADES} GROUP BY symbol
"""


def symbol_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol count, mean, sum, min and max of trade volume."""
    return profile.symbol_stats(distinct_trades(tables.trades(spark, tables_dir)))


SYMBOL_STATS_SQL = f"""
SELECT symbol, count(*)::BIGINT AS count, avg(trade_volume) AS mean, sum(trade_volume) AS sum,
       min(trade_volume) AS min, max(trade_volume) AS max
FROM {DISTINCT_TRADES} GROUP BY symbol
"""


def volume_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time volume per symbol, largest first."""
    return profile.volume_by_symbol(distinct_trades(tables.trades(spark, tables_dir)))


VOLUME_BY_SYMBOL_SQL = f"""
SELECT symbol, sum(trade_volume) AS total_trade_volume,
       (row_number() OVER (ORDER BY sum(trade_volume) DESC, symbol))::INTEGER AS rank
FROM {DISTINCT_TRADES} GROUP BY symbol
"""


def distinct_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct symbols in order of their first trade."""
    return profile.distinct_symbols(tables.trades(spark, tables_dir))


DISTINCT_SYMBOLS_SQL = """
SELECT symbol, min(currenttimestamp) AS first_seen,
       (row_number() OVER (ORDER BY min(currenttimestamp), symbol))::INTEGER AS position
FROM historical_trades GROUP BY symbol
"""


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and non-null count of each trade-table column, with the row count."""
    return profile.column_profile(tables.read_table(spark, tables_dir, tables.TRADES))


COLUMN_PROFILE_SQL = """
SELECT * FROM (VALUES
  ('trade_id', 1, 'string', (SELECT count(trade_id) FROM historical_trades)::BIGINT, (SELECT count(*) FROM historical_trades)::BIGINT),
  ('symbol', 2, 'string', (SELECT count(symbol) FROM historical_trades)::BIGINT, (SELECT count(*) FROM historical_trades)::BIGINT),
  ('trade_volume', 3, 'double', (SELECT count(trade_volume) FROM historical_trades)::BIGINT, (SELECT count(*) FROM historical_trades)::BIGINT),
  ('currenttimestamp', 4, 'timestamp', (SELECT count(currenttimestamp) FROM historical_trades)::BIGINT, (SELECT count(*) FROM historical_trades)::BIGINT)
) AS t("column", position, data_type, non_null, "rows")
"""


def whale_trades(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n largest distinct trades, labelled with symbol and clock time."""
    return profile.whale_trades(distinct_trades(tables.trades(spark, tables_dir)), n)


WHALE_TRADES_SQL = f"""
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY trade_volume DESC, currenttimestamp, trade_id))::INTEGER AS rank,
         trade_id, symbol, trade_volume, currenttimestamp,
         symbol || ' (' || strftime(timezone('UTC', currenttimestamp), '%H:%M:%S') || ')' AS label
  FROM {DISTINCT_TRADES})
WHERE rank <= 10
"""


def top_symbols_response(spark: SparkSession, tables_dir: str, top_n: int = 3,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The API's JSON of the top symbols by trailing-hour volume, in rank order."""
    return reports.top_symbols_response(top_symbols(spark, tables_dir, top_n, as_of))


def trades_in_last_minutes_response(spark: SparkSession, tables_dir: str, symbol: str = "XBTUSDT",
                                    n_minutes: int = 5, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The API's flat JSON answer {"symbol", "number_of_trades"}."""
    return reports.flat_response(trades_in_last_minutes(spark, tables_dir, symbol, n_minutes, as_of))


TRADES_IN_LAST_MINUTES_RESPONSE_SQL = """
SELECT '{"symbol":"XBTUSDT","number_of_trades":' || count(DISTINCT trade_id)::VARCHAR || '}' AS response
FROM historical_trades
WHERE symbol = 'XBTUSDT'
  AND currenttimestamp >= TIMESTAMPTZ '2024-01-30 12:29:00+00' AND currenttimestamp < TIMESTAMPTZ '2024-01-30 12:34:00+00'
"""


def archive_trades(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, retention_days: int = 14,
                   table: str | None = None, archive: str | None = None) -> DataFrame:
    """Store each trade once, move the days before the retention period to the archive, and report what is stored per day.

    The first run takes the stored trades, later ones the compacted table.  Old
    days reach the archive before a new version of the table is published without
    them: readers see one version or the other, and an interrupted run loses
    nothing.  A run that finds nothing to do writes nothing.
    """
    table, archive = table or new_work_dir(spark, "trades"), archive or new_work_dir(spark, "trades_archive")
    cutoff = tp.floor_to(as_of, "hour").replace(hour=0) - dt.timedelta(days=retention_days)
    version = snapshots.latest_version(spark, table)
    stored = tables.trades(spark, tables_dir) if version is None else snapshots.read_version(spark, table, version, schemas.TRADES)
    columns = schemas.TRADES.fieldNames()
    counted = sinks.fixed(stored.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")))
    old = F.col("currenttimestamp") < tp.ts_lit(cutoff)
    found = counted.agg(F.count_if(old).alias("old"), F.sum(F.col("copies") - 1).alias("repeats")).first()
    if found["old"]:
        sinks.archive_trades(counted.where(old), archive)
    if version is None or found["old"] or found["repeats"]:
        kept = counted.where(~old).select(*columns).withColumn("day", F.to_date("currenttimestamp"))
        snapshots.write_version(kept.hint("rebalance", "day").drop("day"), table, (version or 0) + 1)

    day = F.to_date("currenttimestamp").alias("day")
    now = snapshots.read_version(spark, table, snapshots.latest_version(spark, table), schemas.TRADES)
    both = now.select(day, F.lit(False).alias("archived"), "trade_volume").union(
        sinks.read_archive(spark, archive).select(day, F.lit(True), "trade_volume"))
    repeats = counted.groupBy(day).agg(F.sum(F.col("copies") - 1).alias("repeats_removed"))
    return (both.groupBy("day").agg(F.max("archived").alias("archived"), F.count(F.lit(1)).alias("trades"),
                                    F.sum("trade_volume").alias("total_trade_volume"))
            .join(repeats, "day", "left")
            .select("day", "archived", "trades", F.coalesce("repeats_removed", F.lit(0)).alias("repeats_removed"), "total_trade_volume"))


ARCHIVE_TRADES_SQL = """
SELECT timezone('UTC', currenttimestamp)::DATE AS day, timezone('UTC', currenttimestamp)::DATE < DATE '2024-01-16' AS archived,
       count(*)::BIGINT AS trades, sum(copies - 1)::BIGINT AS repeats_removed, sum(trade_volume) AS total_trade_volume
FROM (SELECT trade_id, any_value(trade_volume) AS trade_volume, any_value(currenttimestamp) AS currenttimestamp, count(*) AS copies
      FROM historical_trades GROUP BY trade_id)
GROUP BY ALL
"""
