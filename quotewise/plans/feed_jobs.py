"""Batch jobs over the raw broker records of the trade and quote topics,
and over the exported trade file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotewise.constants import SUBSCRIBED_SYMBOLS
from quotewise.operators import feeds, rollups
from quotewise.operators import replay as replay_ops
from quotewise.operators import tradefile
from quotewise.session import new_work_dir
from quotewise.sources import sinks, tables


def parse_trade_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope fields of every trade record, marking unreadable ones."""
    return feeds.envelope_fields(tables.trade_feed(spark, tables_dir))


# Readable records: valid UTF-8 text of one JSON object; `action` is the member if it is text.
READABLE_CTE = """
r AS (SELECT *, try(decode(value)) AS txt FROM {table}),
j AS (SELECT *, coalesce(json_valid(txt) AND try(json_type(txt)) = 'OBJECT', false) AS readable FROM r),
p AS (SELECT *, CASE WHEN readable AND json_type(txt, '$.action') = 'VARCHAR' THEN json_extract_string(txt, '$.action') END AS action
      FROM j)"""

PARSE_TRADE_ENVELOPES_SQL = f"""
WITH {READABLE_CTE.format(table="trade_feed")}
SELECT partition, "offset", readable AS parsed,
       CASE WHEN readable AND json_type(txt, '$.table') = 'VARCHAR' THEN json_extract_string(txt, '$.table') END AS "table", action,
       CASE WHEN readable AND json_type(txt, '$.data') = 'ARRAY' THEN json_array_length(txt, '$.data')::INTEGER END AS n_elements
FROM p
"""


def filter_trade_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade records whose message action is exactly "insert"."""
    parsed = feeds.parse_envelopes(tables.trade_feed(spark, tables_dir))
    return feeds.insert_messages(parsed).select("partition", "offset", "value")


FILTER_TRADE_MESSAGES_SQL = f"""
WITH {READABLE_CTE.format(table="trade_feed")}
SELECT partition, "offset", value FROM p
WHERE action = 'insert'
"""


def filter_quote_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote records with an action other than partial (updates and deletes pass)."""
    parsed = feeds.parse_envelopes(tables.quote_feed(spark, tables_dir))
    return feeds.kept_quote_messages(parsed).select("partition", "offset",
                                                    F.col("env.action").alias("action"), "value")


FILTER_QUOTE_MESSAGES_SQL = f"""
WITH {READABLE_CTE.format(table="quote_feed")}
SELECT partition, "offset", action, value FROM p WHERE action <> 'partial'
"""


def explode_trade_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per element of every readable trade message, any action."""
    parsed = feeds.parse_envelopes(tables.trade_feed(spark, tables_dir))
    return feeds.typed_trade_elements(parsed.where(F.col("readable")))


# Elements of the data array of readable messages, numbered from 0.
ELEMENTS_CTE = """
e AS (SELECT partition, "offset", txt, unnest(json_extract(txt, '$.data[*]')) AS el,
             unnest(range(json_array_length(txt, '$.data')::BIGINT))::INTEGER AS position
      FROM p WHERE readable AND json_type(txt, '$.data') = 'ARRAY' {where})"""

# Text times without an offset are UTC, whatever the session's zone.
ISO_SQL = r"""CASE WHEN json_type(el, '$.timestamp') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.timestamp'),
      '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
    THEN try_cast(CASE WHEN regexp_matches(json_extract_string(el, '$.timestamp'), '(Z|[+-]\d{2}:\d{2})$')
                       THEN json_extract_string(el, '$.timestamp')
                       ELSE json_extract_string(el, '$.timestamp') || '+00:00' END AS TIMESTAMPTZ) END"""


def _num(field: str, kind: str) -> str:
    types = "('BIGINT','UBIGINT')" if kind == "BIGINT" else "('BIGINT','UBIGINT','DOUBLE')"
    return f"CASE WHEN json_type(el, '$.{field}') IN {types} THEN try_cast(json_extract(el, '$.{field}') AS {kind}) END"


def _str(field: str) -> str:
    return f"CASE WHEN json_type(el, '$.{field}') = 'VARCHAR' THEN json_extract_string(el, '$.{field}') END"


EXPLODE_TRADE_ELEMENTS_SQL = f"""
WITH {READABLE_CTE.format(table="trade_feed")}, {ELEMENTS_CTE.format(where="")}
SELECT partition, "offset", position, {ISO_SQL} AS "timestamp", {_str('symbol')} AS symbol, {_str('side')} AS side,
       {_num('size', 'BIGINT')} AS size, {_num('price', 'DOUBLE')} AS price, {_str('tickDirection')} AS tickDirection,
       {_str('trdMatchID')} AS trdMatchID, {_num('grossValue', 'BIGINT')} AS grossValue,
       {_num('homeNotional', 'DOUBLE')} AS homeNotional, {_num('foreignNotional', 'DOUBLE')} AS foreignNotional,
       {_str('trdType')} AS trdType
FROM e
"""


def normalize_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade elements of insert messages mapped to the trades columns, unvalidated."""
    parsed = feeds.parse_envelopes(tables.trade_feed(spark, tables_dir))
    return feeds.normalize_trades(feeds.insert_messages(parsed)).drop("price")


INSERT_ONLY = "AND action = 'insert'"
NORMALIZED_TRADES = f"""
SELECT partition, "offset", position, {_str('trdMatchID')} AS trade_id, {_str('symbol')} AS symbol,
       {_num('foreignNotional', 'DOUBLE')} AS trade_volume, {ISO_SQL} AS currenttimestamp
FROM e"""

NORMALIZE_TRADES_SQL = f"""
WITH {READABLE_CTE.format(table="trade_feed")}, {ELEMENTS_CTE.format(where=INSERT_ONLY)}
{NORMALIZED_TRADES}
"""


def normalize_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote elements of kept quote messages as symbol, sell (ask), buy (bid), time."""
    parsed = feeds.parse_envelopes(tables.quote_feed(spark, tables_dir))
    return feeds.normalize_quotes(feeds.kept_quote_messages(parsed))


KEPT_QUOTES = "AND action <> 'partial'"
NORMALIZED_QUOTES = f"""
SELECT partition, "offset", position, {_str('symbol')} AS symbol, {_num('askPrice', 'DOUBLE')} AS sellprice,
       {_num('bidPrice', 'DOUBLE')} AS buyprice, date_trunc('millisecond', {ISO_SQL}) AS currenttimestamp
FROM e"""

NORMALIZE_QUOTES_SQL = f"""
WITH {READABLE_CTE.format(table="quote_feed")}, {ELEMENTS_CTE.format(where=KEPT_QUOTES)}
{NORMALIZED_QUOTES}
"""


def validate_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized insert-message trade elements with validity and the first failing check."""
    parsed = feeds.parse_envelopes(tables.trade_feed(spark, tables_dir))
    checked = feeds.trade_rejection(feeds.normalize_trades(feeds.insert_messages(parsed)))
    return checked.select("partition", "offset", "position", "trade_id", "valid", "reason")


VALIDATE_TRADES_SQL = f"""
WITH {READABLE_CTE.format(table="trade_feed")}, {ELEMENTS_CTE.format(where=INSERT_ONLY)},
n AS ({NORMALIZED_TRADES}),
v AS (SELECT *, CASE WHEN currenttimestamp IS NULL THEN 'no_timestamp' WHEN symbol IS NULL THEN 'no_symbol'
                     WHEN trade_id IS NULL THEN 'no_trade_id' WHEN trade_volume IS NULL THEN 'no_volume' END AS reason FROM n)
SELECT partition, "offset", position, trade_id, reason IS NULL AS valid, reason FROM v
"""


def quarantine_feed_records(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Unreadable records of both topics with a reason, stored in a quarantine folder."""
    rejected = feeds.quarantine(tables.trade_feed(spark, tables_dir)).unionByName(
        feeds.quarantine(tables.quote_feed(spark, tables_dir)))
    folder = folder or new_work_dir(spark, "quarantine")
    rejected.write.mode("overwrite").partitionBy("topic").parquet(folder)
    stored = sinks.read_parquet_or_empty(spark, folder, QUARANTINE)
    return stored.select("topic", "partition", "offset", "reason", "raw")


QUARANTINE = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("reason", T.StringType()), T.StructField("raw", T.BinaryType()),
    T.StructField("topic", T.StringType()),
])


def _quarantine_sql(table: str) -> str:
    return f"""
SELECT * FROM (
  WITH {READABLE_CTE.format(table=table)}
  SELECT topic, partition, "offset",
         CASE WHEN NOT readable THEN 'not_json'
              WHEN json_type(txt, '$.data') IS NOT NULL AND json_type(txt, '$.data') NOT IN ('ARRAY', 'NULL') THEN 'bad_data'
         END AS reason, value AS raw
  FROM p) WHERE reason IS NOT NULL"""


QUARANTINE_FEED_RECORDS_SQL = _quarantine_sql("trade_feed") + "\nUNION ALL" + _quarantine_sql("quote_feed")


def feed_hourly_rollup(spark: SparkSession, tables_dir: str,
                       symbols: Sequence[str] = SUBSCRIBED_SYMBOLS) -> DataFrame:
    """Raw trade feed replayed in batch straight into hourly counts and volumes."""
    return rollups.hourly_rollup(feeds.clean_trades(tables.trade_feed(spark, tables_dir), symbols))


CLEAN_TRADES = f"""
WITH {READABLE_CTE.format(table="trade_feed")}, {ELEMENTS_CTE.format(where=INSERT_ONLY)},
n AS ({NORMALIZED_TRADES}),
ok AS (SELECT * FROM n WHERE currenttimestamp IS NOT NULL AND symbol IS NOT NULL AND trade_id IS NOT NULL
         AND trade_volume IS NOT NULL AND symbol IN ('XBTUSDT', 'ETHUSDT', 'SOLUSDT', 'XRPUSDT', 'LINKUSDT')),
clean AS (SELECT trade_id, symbol, trade_volume, currenttimestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY partition, "offset", position) AS r FROM ok) WHERE r = 1)"""

FEED_HOURLY_ROLLUP_SQL = f"""
{CLEAN_TRADES}
SELECT symbol, timezone('UTC', date_trunc('hour', timezone('UTC', currenttimestamp))) AS hour_start,
       count(*)::BIGINT AS transaction_count, sum(trade_volume) AS total_trade_volume
FROM clean GROUP BY ALL
"""


def replay_trades_feed(spark: SparkSession, tables_dir: str, folder: str | None = None,
                       per_message: int = 100) -> DataFrame:
    """Encode distinct stored trades as insert messages and write them as text."""
    messages = replay_ops.encode_trades(tables.trades(spark, tables_dir), per_message)
    folder = folder or new_work_dir(spark, "replay")
    messages.write.mode("overwrite").text(folder)
    return spark.read.text(folder)


def replay_quotes_feed(spark: SparkSession, tables_dir: str, folder: str | None = None,
                       per_message: int = 100) -> DataFrame:
    """Encode the stored quote history as quote insert messages and write them as text."""
    messages = replay_ops.encode_quotes(tables.price_updates(spark, tables_dir), per_message)
    folder = folder or new_work_dir(spark, "replay_quotes")
    messages.write.mode("overwrite").text(folder)
    return spark.read.text(folder)


def load_trades_csv(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Typed, accepted rows of the exported trade file; rejected rows are
    quarantined with the failing column."""
    checked = tradefile.check_rows(tables.trade_csv_rows(spark, tables_dir))
    folder = folder or new_work_dir(spark, "trade_csv_rejects")
    tradefile.rejected(checked).write.mode("overwrite").parquet(folder)
    return tradefile.accepted(checked)


LOAD_TRADES_CSV_SQL = r"""
WITH t AS (SELECT trim(trade_id) AS trade_id, trim(symbol) AS symbol, trim(trade_volume) AS v, trim(currenttimestamp) AS ts
           FROM trade_csv),
c AS (SELECT trade_id, symbol,
             CASE WHEN regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(v AS DOUBLE) END AS trade_volume,
             CASE WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                  THEN try_cast(CASE WHEN regexp_matches(ts, '(Z|[+-]\d{2}:\d{2})$') THEN ts ELSE ts || '+00:00' END
                                AS TIMESTAMPTZ) END AS currenttimestamp
      FROM t)
SELECT DISTINCT trade_id, symbol, trade_volume, currenttimestamp FROM c
WHERE symbol IS NOT NULL AND symbol <> '' AND trade_volume IS NOT NULL AND currenttimestamp IS NOT NULL
"""
