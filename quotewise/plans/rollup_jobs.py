"""Jobs that build the hourly rollup and answer the rollup-based queries.

Each job takes the Spark session and the folder holding the stored tables,
and returns a lazy DataFrame.  The *_SQL constants state the same result in
DuckDB SQL over the tables registered as views; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quotewise.constants import DEFAULT_AS_OF, LOCAL_ZONE
from quotewise.functions.timeparts import closed_bounds
from quotewise.operators import rollups
from quotewise.operators.timeframes import closed_hours
from quotewise.operators.trades import dedupe_trades
from quotewise.session import new_work_dir, shared_root
from quotewise.sources import sinks, tables


def hourly_rollup_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      target: str | None = None) -> DataFrame:
    """The hourly job: roll up the last closed hour and store it by hour.

    Rows already held for that hour are replaced, so a rerun (for instance
    at start-up) leaves the table unchanged.  Returns the stored rows of the
    hour, read back from the table.
    """
    window = closed_hours(tables.trades(spark, tables_dir), as_of, 1)
    rows = rollups.last_closed_hour(dedupe_trades(window), as_of)
    target = target or new_work_dir(spark, "hourly_rollup")
    hour = closed_bounds(as_of, "hour", 1)[0].strftime("%Y-%m-%dT%H")
    sinks.replace_hour(rows, target, hour)
    return (sinks.read_hourly_stats(spark, target, hour=hour)
            .select(*rollups.STAT_COLUMNS))


HOURLY_ROLLUP_JOB_SQL = """
SELECT symbol, TIMESTAMPTZ '2024-01-30 11:00:00+00' AS hour_start,
       count(*)::BIGINT AS transaction_count, sum(trade_volume) AS total_trade_volume
FROM (SELECT DISTINCT ON (trade_id) * FROM historical_trades)
WHERE currenttimestamp >= TIMESTAMPTZ '2024-01-30 11:00:00+00'
  AND currenttimestamp <  TIMESTAMPTZ '2024-01-30 12:00:00+00'
GROUP BY symbol
"""


def hourly_rollup_backfill(spark: SparkSession, tables_dir: str,
                           target: str | None = None) -> DataFrame:
    """Rebuild the rollup for every hour of the trade table.

    Late-landed trades count in their own hour and missed hours are filled.
    Written partitioned by hour with only the produced hours overwritten,
    so running it twice leaves the same table.  Returns the rows written.
    """
    shared_root(spark)
    # The rollup is small; kept once, it is written and returned without a second scan of the trades.
    rows = rollups.hourly_rollup(dedupe_trades(tables.trades(spark, tables_dir))).checkpoint()
    target = target or new_work_dir(spark, "hourly_backfill")
    sinks.write_hourly_stats(rows, target)
    return rows.select(*rollups.STAT_COLUMNS)


HOURLY_ROLLUP_BACKFILL_SQL = """
SELECT symbol, timezone('UTC', date_trunc('hour', timezone('UTC', currenttimestamp))) AS hour_start,
       count(*)::BIGINT AS transaction_count, sum(trade_volume) AS total_trade_volume
FROM (SELECT DISTINCT ON (trade_id) * FROM historical_trades)
GROUP BY ALL
"""


def transaction_counts(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                       n_hours: int = 6) -> DataFrame:
    """Transactions per symbol over the last n closed hours, from the rollup."""
    stats = rollups.closed_hour_stats(tables.hourly_stats(spark, tables_dir), as_of, n_hours)
    return rollups.rollup_totals(stats).select("symbol", "total_transaction_count")


# Latest rollup row per (symbol, hour_start): reruns append a row with a greater id.
LATEST_STATS_CTE = """
latest AS (
  SELECT symbol, hour_start, arg_max(transaction_count, id) AS transaction_count,
         arg_max(total_trade_volume, id) AS total_trade_volume
  FROM symbol_stats_last_hour GROUP BY symbol, hour_start
)"""

TRANSACTION_COUNTS_SQL = f"""
WITH {LATEST_STATS_CTE}
SELECT symbol, sum(transaction_count)::BIGINT AS total_transaction_count
FROM latest
WHERE hour_start >= TIMESTAMPTZ '2024-01-30 06:00:00+00' AND hour_start < TIMESTAMPTZ '2024-01-30 12:00:00+00'
GROUP BY symbol
"""


def trade_volumes(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                  n_hours: int = 6) -> DataFrame:
    """Trade volume per symbol over the last n closed hours, from the rollup."""
    stats = rollups.closed_hour_stats(tables.hourly_stats(spark, tables_dir), as_of, n_hours)
    return rollups.rollup_totals(stats).select("symbol", "total_trade_volume")


TRADE_VOLUMES_SQL = f"""
WITH {LATEST_STATS_CTE}
SELECT symbol, sum(total_trade_volume) AS total_trade_volume
FROM latest
WHERE hour_start >= TIMESTAMPTZ '2024-01-30 06:00:00+00' AND hour_start < TIMESTAMPTZ '2024-01-30 12:00:00+00'
GROUP BY symbol
"""


def hourly_stats(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                 n_hours: int = 12) -> DataFrame:
    """Rollup rows of the last n closed hours, unchanged and not gap-filled."""
    stats = rollups.closed_hour_stats(tables.hourly_stats(spark, tables_dir), as_of, n_hours)
    return stats.select(*rollups.STAT_COLUMNS)


HOURLY_STATS_SQL = f"""
WITH {LATEST_STATS_CTE}
SELECT symbol, hour_start, transaction_count, total_trade_volume
FROM latest
WHERE hour_start >= TIMESTAMPTZ '2024-01-30 00:00:00+00' AND hour_start < TIMESTAMPTZ '2024-01-30 12:00:00+00'
"""


def local_hourly_rollup(spark: SparkSession, tables_dir: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Count and volume per symbol by wall-clock hour in `zone` (DST aware)."""
    return rollups.local_hourly_rollup(dedupe_trades(tables.trades(spark, tables_dir)), zone)


LOCAL_HOURLY_ROLLUP_SQL = """
SELECT symbol, date_trunc('hour', timezone('Europe/Kyiv', currenttimestamp)) AS hour_start_local,
       count(*)::BIGINT AS transaction_count, sum(trade_volume) AS total_trade_volume
FROM (SELECT DISTINCT ON (trade_id) * FROM historical_trades)
GROUP BY ALL
"""


def rollup_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol-hours where the stored rollup and one recomputed from trades disagree."""
    stored = rollups.latest_rollup_rows(tables.hourly_stats(spark, tables_dir))
    raw = rollups.hourly_rollup(dedupe_trades(tables.trades(spark, tables_dir)))
    return rollups.reconcile(stored, raw)


ROLLUP_RECONCILIATION_SQL = f"""
WITH {LATEST_STATS_CTE},
raw AS (
  SELECT symbol, timezone('UTC', date_trunc('hour', timezone('UTC', currenttimestamp))) AS hour_start,
         count(*)::BIGINT AS raw_count, sum(trade_volume) AS raw_volume
  FROM (SELECT DISTINCT ON (trade_id) * FROM historical_trades) GROUP BY ALL
)
SELECT coalesce(s.symbol, r.symbol) AS symbol, coalesce(s.hour_start, r.hour_start) AS hour_start,
       s.transaction_count AS stored_count, s.total_trade_volume AS stored_volume,
       r.raw_count, r.raw_volume
FROM latest s FULL OUTER JOIN raw r ON s.symbol = r.symbol AND s.hour_start = r.hour_start
WHERE s.symbol IS NULL OR r.symbol IS NULL OR s.transaction_count <> r.raw_count
   OR abs(s.total_trade_volume - r.raw_volume) > 1e-6 * greatest(abs(s.total_trade_volume), abs(r.raw_volume))
"""
