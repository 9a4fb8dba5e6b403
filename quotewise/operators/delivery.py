"""How reliably a feed was delivered: lost, re-sent and late records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewise.operators import feeds
from quotewise.operators.ordered import ensure_checkpoint_dir
from quotewise.operators.selection import values_at_ranks
from quotewise.functions.timeparts import parse_instant

#: Offsets that differ in so many low bits only are compared in one group.
OFFSET_BITS = 16


def _day(timestamp: Column | str) -> Column:
    return F.to_date(timestamp)


def lost_offsets(records: DataFrame) -> DataFrame:
    """Per topic and day, the offsets missing between a record and the one before it in its partition.

    `records` holds topic, partition, offset and timestamp.  Gaps are found within
    blocks of offsets; a small table with the ends of each block gives those between blocks.
    """
    spread = records.select("topic", "partition", "offset", _day("timestamp").alias("day"),
                            F.shiftright("offset", OFFSET_BITS).alias("block"))
    before = F.lag("offset").over(Window.partitionBy("topic", "partition", "block").orderBy("offset"))
    inside = spread.select("topic", "day", (F.col("offset") - before - 1).alias("lost"))
    ends = spread.groupBy("topic", "partition", "block").agg(
        F.min(F.struct("offset", "day")).alias("first"), F.max("offset").alias("last"))
    earlier = F.lag("last").over(Window.partitionBy("topic", "partition").orderBy("block"))
    between = ends.select("topic", "first.day", (F.col("first.offset") - earlier - 1).alias("lost"))
    return inside.union(between).where("lost > 0").groupBy("topic", "day").agg(F.sum("lost").alias("lost_offsets"))


def delivery_report(records: DataFrame) -> DataFrame:
    """Per topic and UTC day of the broker time: records, unreadable ones, re-sent messages, lost offsets and delays.

    A message is a readable record with an action other than "partial" and a
    non-empty data array.  It counts as re-sent if an earlier one of its topic
    has the same bytes.  Delays are the seconds from an element's own time to the
    broker's, over the elements of messages that are not re-sent: the median and
    the 99th percentile, both values that occur.
    """
    parsed = feeds.parse_envelopes(records)
    action, data = F.col("env.action"), F.col("env.data")
    is_message = F.coalesce((action != "partial") & (F.size(data) > 0), F.lit(False))
    times = F.transform(data, lambda el: F.unix_micros(parse_instant(feeds.member(el, "$.timestamp"))))
    ensure_checkpoint_dir(records)
    read = parsed.select(
        "topic", "partition", "offset", "timestamp", "readable",
        F.when(is_message, F.sha2("value", 256)).alias("digest"),
        F.when(is_message, F.filter(times, lambda t: t.isNotNull())).alias("times")).checkpoint()

    # Equal messages meet by digest after each task has kept its first one.
    place = F.struct("timestamp", "partition", "offset")
    firsts = read.where("digest is not null").groupBy("topic", "digest").agg(
        F.min(place).alias("place"), F.first("times").alias("times")).select("topic", "place.timestamp", "times")
    counts = read.groupBy("topic", _day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(~F.col("readable")).alias("unreadable"), F.count("digest").alias("messages"))
    fresh = firsts.groupBy("topic", _day("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("fresh"))
    delays = firsts.select("topic", _day("timestamp").alias("day"), F.unix_micros("timestamp").alias("sent"),
                           F.explode("times").alias("time")).select(
        "topic", "day", ((F.col("sent") - F.col("time")) / F.lit(1_000_000.0)).alias("delay"))
    slow = values_at_ranks(delays, ["topic", "day"], "delay", {
        "delay_p50": (0.5, lambda n: F.floor((n + 1) / 2)), "delay_p99": (0.99, lambda n: F.floor((99 * n + 99) / 100))})
    keys = ["topic", "day"]
    return (counts.join(fresh, keys, "left").join(lost_offsets(read), keys, "left").join(slow.drop("n"), keys, "left")
            .select(*keys, "records", "unreadable", (F.col("messages") - F.coalesce("fresh", F.lit(0))).alias("resent"),
                    F.coalesce("lost_offsets", F.lit(0)).cast("bigint").alias("lost_offsets"), "delay_p50", "delay_p99"))
