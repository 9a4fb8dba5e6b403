"""Readers for the stored tables.

Every table is columnar Parquet.  Readers return lazy DataFrames; callers
select and filter before any action so Catalyst prunes columns and pushes
time predicates into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise import schemas
from quotewise.session import prepare

TRADE_FEED = "trade_feed"
QUOTE_FEED = "quote_feed"
QUOTE_FEED_SPLIT = "quote_feed_split"
HISTORY_RESETS = "history_resets"
TRADES = "historical_trades"
PRICE_UPDATES = "price_updates"
HOURLY_STATS = "symbol_stats_last_hour"
TRADE_CSV = "trade_csv"
CURRENT_PRICE = "current_price"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one stored table of the tables folder."""
    prepare(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRADES).select(*schemas.TRADES.fieldNames())


def hourly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored hourly rollup, including its surrogate `id`."""
    return read_table(spark, tables_dir, HOURLY_STATS)


def price_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PRICE_UPDATES).select(*schemas.PRICES.fieldNames())


def current_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CURRENT_PRICE).select(*schemas.PRICES.fieldNames())


def trade_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRADE_FEED)


def quote_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, QUOTE_FEED)


def trade_csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported trade file as all-text columns."""
    cols = [F.col(f.name).cast("string").alias(f.name) for f in schemas.TRADE_CSV.fields]
    return read_table(spark, tables_dir, TRADE_CSV).select(*cols)


def read_trades_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported trade file: a header row and all-text columns.

    Nothing is inferred; `quotewise.operators.tradefile.check_rows` types
    and validates the cells.
    """
    prepare(spark)
    return (spark.read.option("header", "true").option("mode", "PERMISSIVE")
            .schema(schemas.TRADE_CSV).csv(path))


def read_jdbc_trades(spark: SparkSession, url: str, table: str, lower: str, upper: str,
                     partitions: int, properties: dict | None = None) -> DataFrame:
    """Scan a trades table over JDBC in `partitions` parallel time ranges.

    `lower` and `upper` bound the event time (ISO text) used to split the
    scan; rows outside them are still read, by the first and last ranges.
    """
    prepare(spark)
    return spark.read.jdbc(url, table, column="currenttimestamp", lowerBound=lower,
                           upperBound=upper, numPartitions=partitions,
                           properties=dict(properties or {}))
