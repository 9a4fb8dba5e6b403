"""Encode stored rows as feed envelope messages for a bulk replay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewise.operators.trades import dedupe_trades

_LOCAL_BITS = 33
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def encode_envelopes(rows: DataFrame, element: Column, table: str, action: str = "insert",
                     per_message: int = 100) -> DataFrame:
    """One JSON message (`value`) {table, action, data[]} per group of at most
    `per_message` rows, each row becoming one element.

    Messages group neighbouring rows of the same task, so the grouping
    shuffle moves bounded groups, never a whole symbol or hour.  Rows are sorted
    within tasks first: a task that runs again builds the same messages.
    """
    if per_message < 1:
        raise ValueError("per_message must be at least 1")
    rid = F.monotonically_increasing_id()
    keyed = rows.sortWithinPartitions(*rows.columns).select(
        F.shiftright(rid, _LOCAL_BITS).alias("_task"),
        F.floor(rid.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)) / F.lit(per_message)).alias("_slot"),
        element.alias("el"))
    grouped = keyed.groupBy("_task", "_slot").agg(F.collect_list("el").alias("data"))
    envelope = F.struct(F.lit(table).alias("table"), F.lit(action).alias("action"), F.col("data"))
    return grouped.select(F.to_json(envelope).alias("value"))


def encode_trades(trades: DataFrame, per_message: int = 100) -> DataFrame:
    """Insert messages of the trade topic; each distinct trade in exactly one element."""
    element = F.struct(
        F.date_format("currenttimestamp", ISO_MICROS).alias("timestamp"),
        F.col("symbol"), F.col("trade_id").alias("trdMatchID"),
        F.col("trade_volume").alias("foreignNotional"))
    return encode_envelopes(dedupe_trades(trades), element, "trade", "insert", per_message)


def encode_quotes(quotes: DataFrame, per_message: int = 100) -> DataFrame:
    """Insert messages of the quote topic: ask as askPrice, bid as bidPrice."""
    element = F.struct(
        F.date_format("currenttimestamp", ISO_MICROS).alias("timestamp"),
        F.col("symbol"), F.col("buyprice").alias("bidPrice"), F.col("sellprice").alias("askPrice"))
    return encode_envelopes(quotes.where(F.col("currenttimestamp").isNotNull()), element,
                            "quote", "insert", per_message)
