"""Sinks: partitioned table writes, snapshot versions and report files.

Writes are idempotent: a rerun for the same hours or the same batch leaves
the stored table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotewise import schemas
from quotewise.operators import feeds
from quotewise.session import shared_root, shuffle_partitions

HOUR_PARTITION = "hour"
DATE_PARTITION = "date"


def write_hourly_stats(stats: DataFrame, target: str) -> None:
    """Store rollup rows partitioned by hour, replacing only the hours written.

    Dynamic partition overwrite makes a rerun for an hour (at start-up, or a
    backfill) replace that hour instead of appending a second copy.  Rows
    are spread over a fixed number of writer tasks by hour (a fixed count,
    so adaptive execution does not merge the small rollup into one writer),
    giving one file per hour.
    """
    writers = shuffle_partitions(stats.sparkSession)
    (stats.withColumn(HOUR_PARTITION, F.date_format("hour_start", HOUR_FORMAT))
     .repartition(writers, HOUR_PARTITION)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(HOUR_PARTITION)
     .parquet(target))


def fixed(rows: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared folder."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def correct_hourly_stats(corrections: DataFrame, target: str) -> None:
    """Replace the rows held for some symbols and hours; other hours aren't written, other symbols keep their rows."""
    corrections = fixed(corrections)
    keys = ["symbol", "hour_start"]
    held = read_hourly_stats(corrections.sparkSession, target)
    touched = held.join(corrections.select("hour_start").distinct(), "hour_start", "left_semi").join(corrections, keys, "left_anti")
    write_hourly_stats(fixed(touched.select(*corrections.columns).unionByName(corrections)), target)


HOUR_FORMAT = "yyyy-MM-dd'T'HH"


def replace_hour(stats: DataFrame, target: str, hour: str) -> None:
    """Store the rollup rows of one hour (yyyy-MM-ddTHH) in place of those held for it, even if there are none."""
    stats.write.mode("overwrite").parquet(f"{target}/{HOUR_PARTITION}={hour}")


def read_hourly_stats(spark: SparkSession, target: str, hour: str | None = None) -> DataFrame:
    """The stored rollup; with `hour` (as yyyy-MM-ddTHH), only that hour's
    partition folder is read."""
    schema = T.StructType(list(schemas.HOURLY_STATS.fields)
                          + [T.StructField(HOUR_PARTITION, T.StringType())])
    stored = spark.read.schema(schema).parquet(target)
    if hour is not None:
        stored = stored.where(F.col(HOUR_PARTITION) == F.lit(hour))
    return stored.drop(HOUR_PARTITION)


def append_trades(trades: DataFrame, target: str) -> None:
    """Append trades to the fact table, partitioned by event date."""
    (trades.withColumn(DATE_PARTITION, F.to_date("currenttimestamp"))
     .write.mode("append").partitionBy(DATE_PARTITION).parquet(target))


def archive_trades(trades: DataFrame, archive: str) -> None:
    """Add trades to an archive with a folder per day; those that it holds already are left out.

    Nothing in the archive is replaced, so an interrupted run can simply be repeated.
    """
    dated = trades.select(*schemas.TRADES.fieldNames(), F.to_date("currenttimestamp").alias(DATE_PARTITION))
    days = [row[0] for row in dated.select(DATE_PARTITION).distinct().collect()]
    held = read_archive(trades.sparkSession, archive).where(F.col(DATE_PARTITION).isin(days)) if days else None
    if held is not None:
        new = dated.join(held.select(DATE_PARTITION, "trade_id"), [DATE_PARTITION, "trade_id"], "left_anti")
        # Full files for busy days, one file for others.
        new.hint("rebalance", DATE_PARTITION).write.mode("append").partitionBy(DATE_PARTITION).parquet(archive)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archived trades with their `date`; a filter on it reads the folders of those days only."""
    return read_parquet_or_empty(spark, archive, T.StructType([*schemas.TRADES.fields, T.StructField(DATE_PARTITION, T.DateType())]))


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows stored at `path` with a declared schema; empty when nothing was written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


# Each stored trade keeps its place in the feed.
TRADES_TABLE = T.StructType([*schemas.TRADES.fields, *schemas.FEED_PLACE.fields, T.StructField(DATE_PARTITION, T.DateType())])


def read_trades_table(spark: SparkSession, target: str) -> DataFrame:
    """One row per trade id: of several stored copies, the first in the feed.

    Batches append without looking at what is stored, so the answer doesn't
    depend on how the feed was split into batches or on a replayed batch.
    """
    return feeds.first_copy_per_trade(read_parquet_or_empty(spark, target, TRADES_TABLE).drop(DATE_PARTITION))


def write_single_csv(lines: DataFrame, folder: str) -> None:
    """Write already-rendered text lines as one file, in `line_no` order.

    Used for reports, whose size is bounded by the hours and symbols they
    cover, so one writer task is enough.
    """
    (lines.repartition(1).sortWithinPartitions("line_no").select("line")
     .write.mode("overwrite").option("encoding", "UTF-8").text(folder))


def append_trades_jdbc(trades: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append trades to a database table (at-least-once; de-duplicate first)."""
    trades.write.mode("append").jdbc(url, table, properties=dict(properties or {}))


def publish_messages(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish encoded messages (`value` column) to a broker topic."""
    (messages.select("value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
