"""Declared schemas of the feed records, elements and stored tables.

Each schema is declared once here and used by readers, parsers and sinks.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One trade inside a trade message.  `timestamp` is kept as text so the
# parser can tell an impossible instant from a missing one; `size` is a
# bigint because the feed sends sizes beyond the 32-bit range.
TRADE_ELEMENT = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("tickDirection", T.StringType()),
    T.StructField("trdMatchID", T.StringType()),
    T.StructField("grossValue", T.LongType()),
    T.StructField("homeNotional", T.DoubleType()),
    T.StructField("foreignNotional", T.DoubleType()),
    T.StructField("trdType", T.StringType()),
])

# One best bid/ask quote inside a quote message.
QUOTE_ELEMENT = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("bidSize", T.LongType()),
    T.StructField("bidPrice", T.DoubleType()),
    T.StructField("askPrice", T.DoubleType()),
    T.StructField("askSize", T.LongType()),
])


# Raw broker records, as a Kafka source delivers them.
FEED_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The trades fact table: one row per trade.
TRADES = T.StructType([
    T.StructField("trade_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_volume", T.DoubleType()),
    T.StructField("currenttimestamp", T.TimestampType()),
])

# The hourly rollup, keyed by (symbol, hour_start).
HOURLY_STATS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("transaction_count", T.LongType()),
    T.StructField("total_trade_volume", T.DoubleType()),
])

# Normalized quotes and the current price snapshot share this shape.
PRICES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("sellprice", T.DoubleType()),
    T.StructField("buyprice", T.DoubleType()),
    T.StructField("currenttimestamp", T.TimestampType()),
])

# When a symbol's price history was cleared.
HISTORY_RESETS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("currenttimestamp", T.TimestampType()),
])

# The exported trade file: every column is text.
TRADE_CSV = T.StructType([
    T.StructField("trade_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_volume", T.StringType()),
    T.StructField("currenttimestamp", T.StringType()),
])

# Place of an element in its feed: broker partition, offset and position in the message.
FEED_PLACE = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("position", T.IntegerType()),
])
