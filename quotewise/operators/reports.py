"""Dashboard and API shaping of rollup results: ordered tables, CSV lines,
log scale, display text and nested JSON responses.

Report inputs are rollup rows of a bounded number of closed hours, one row
per symbol and hour, so ordering windows here span report rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotewise.functions.numbers import format_amount, log_scale, plain_double_text, zero_if_null
from quotewise.functions.timeparts import format_hour_label, format_iso


def hourly_table(stats: DataFrame) -> DataFrame:
    """Detailed hourly table: newest hour first, then symbol; numbered from 1."""
    order = Window.orderBy(F.col("hour_start").desc(), F.col("symbol").asc())
    return stats.select(F.row_number().over(order).alias("position"), "symbol",
                        format_hour_label(F.col("hour_start")).alias("hour"),
                        "transaction_count", "total_trade_volume", "hour_start")


def totals_table(totals: DataFrame) -> DataFrame:
    """Count and volume totals with a rank for each, largest first, ties by symbol."""
    by_count = Window.orderBy(F.col("total_transaction_count").desc(), F.col("symbol").asc())
    by_volume = Window.orderBy(F.col("total_trade_volume").desc(), F.col("symbol").asc())
    return totals.select("symbol", "total_transaction_count", "total_trade_volume",
                         F.row_number().over(by_count).alias("count_position"),
                         F.row_number().over(by_volume).alias("volume_position"))


def csv_lines(table: DataFrame, header: Sequence[str]) -> DataFrame:
    """(line_no, line) of a CSV export: header first, then rows in position order.

    Numbers are unformatted: counts as integers, volumes as the shortest
    text that reads back as the same double.  Fields are not quoted.
    """
    head = table.sparkSession.createDataFrame([(1, ",".join(header))], "line_no int, line string")
    body = table.select(
        (F.col("position") + F.lit(1)).cast("int").alias("line_no"),
        F.concat_ws(",", F.col("symbol"), F.col("hour"),
                    F.col("transaction_count").cast("string"),
                    plain_double_text(F.col("total_trade_volume"))).alias("line"))
    return head.unionByName(body)


def log_scaled(stats: DataFrame) -> DataFrame:
    return stats.select("symbol", "hour_start", "transaction_count", "total_trade_volume",
                        log_scale(F.col("transaction_count")).alias("log_count"),
                        log_scale(F.col("total_trade_volume")).alias("log_volume"))


def formatted(stats: DataFrame) -> DataFrame:
    return stats.select("symbol", "hour_start",
                        format_amount(F.col("total_trade_volume"), 2).alias("volume_text"),
                        format_amount(F.col("transaction_count"), 0).alias("count_text"))


def _per_symbol_response(totals: DataFrame, measure: str, type_name: str) -> DataFrame:
    entry = F.struct(F.col("symbol").alias("key"),
                     F.struct(zero_if_null(F.col(measure), type_name).alias(measure)).alias("value"))
    doc = F.map_from_entries(F.array_sort(F.collect_list(entry)))
    return totals.agg(doc.alias("count")).select(F.to_json(F.struct("count")).alias("response"))


def counts_response(totals: DataFrame) -> DataFrame:
    """One row: {"count": {SYMBOL: {"total_transaction_count": N}, ...}} as JSON text."""
    return _per_symbol_response(totals, "total_transaction_count", "bigint")


def volumes_response(totals: DataFrame) -> DataFrame:
    """One row: {"count": {SYMBOL: {"total_trade_volume": V}, ...}}; the API keeps
    the "count" member name for volumes too."""
    return _per_symbol_response(totals, "total_trade_volume", "double")


def ranked_csv_lines(totals: DataFrame, measure: str, header: Sequence[str]) -> DataFrame:
    """(line_no, line) of a two-column export ranked by `measure`, largest first."""
    order = Window.orderBy(F.col(measure).desc(), F.col("symbol").asc())
    value = (F.col(measure).cast("string") if dict(totals.dtypes)[measure] != "double"
             else plain_double_text(F.col(measure)))
    body = totals.select((F.row_number().over(order) + F.lit(1)).cast("int").alias("line_no"),
                         F.concat_ws(",", F.col("symbol"), value).alias("line"))
    head = totals.sparkSession.createDataFrame([(1, ",".join(header))], "line_no int, line string")
    return head.unionByName(body)


def top_symbols_response(top: DataFrame) -> DataFrame:
    """One row: {"top_symbols": [{"symbol", "total_volume"}, ...]} in rank order."""
    entries = F.transform(F.array_sort(F.collect_list(F.struct("rank", "symbol", "total_volume"))),
                          lambda e: F.struct(e["symbol"].alias("symbol"),
                                             e["total_volume"].alias("total_volume")))
    return top.agg(entries.alias("top_symbols")).select(
        F.to_json(F.struct("top_symbols")).alias("response"))


def flat_response(row: DataFrame) -> DataFrame:
    """Each row as a flat JSON object of its columns (single-value answers)."""
    return row.select(F.to_json(F.struct(*row.columns)).alias("response"))


HOURLY_ENTRY = T.StructType([
    T.StructField("hour_start", T.StringType()),
    T.StructField("transaction_count", T.LongType()),
    T.StructField("total_trade_volume", T.DoubleType()),
])
STATS_RESPONSE = T.StructType([
    T.StructField("stats", T.MapType(T.StringType(), T.ArrayType(HOURLY_ENTRY))),
])


def stats_response(stats: DataFrame) -> DataFrame:
    """One row: {"stats": {SYMBOL: [{hour_start, transaction_count, total_trade_volume}, ...]}}.

    Hours are listed oldest first within each symbol.
    """
    per_symbol = (stats.groupBy("symbol")
                  .agg(F.array_sort(F.collect_list(F.struct(
                      format_iso(F.col("hour_start")).alias("hour_start"),
                      F.col("transaction_count"), F.col("total_trade_volume")))).alias("hours")))
    entry = F.struct(F.col("symbol").alias("key"), F.col("hours").alias("value"))
    doc = F.map_from_entries(F.array_sort(F.collect_list(entry)))
    return per_symbol.agg(doc.alias("stats")).select(F.to_json(F.struct("stats")).alias("response"))


def flatten_stats_response(responses: DataFrame) -> DataFrame:
    """One row per symbol and listed hour; a missing or null total becomes 0."""
    parsed = responses.select(F.from_json("response", STATS_RESPONSE).alias("doc"))
    per_symbol = parsed.select(F.explode("doc.stats").alias("symbol", "hours"))
    rows = per_symbol.select("symbol", F.explode("hours").alias("h"))
    return rows.select(
        "symbol", F.to_timestamp("h.hour_start").alias("hour_start"),
        zero_if_null(F.col("h.transaction_count"), "bigint").alias("transaction_count"),
        zero_if_null(F.col("h.total_trade_volume"), "double").alias("total_trade_volume"))


COUNTS_RESPONSE = T.StructType([
    T.StructField("count", T.MapType(T.StringType(), T.StructType([
        T.StructField("total_transaction_count", T.LongType()),
        T.StructField("total_trade_volume", T.DoubleType())]))),
])


def flatten_totals_response(responses: DataFrame) -> DataFrame:
    """One row per symbol of a {"count": {SYMBOL: {...}}} response; the count
    and volume members that are missing or null become 0."""
    parsed = responses.select(F.from_json("response", COUNTS_RESPONSE).alias("doc"))
    rows = parsed.select(F.explode("doc.count").alias("symbol", "t"))
    return rows.select(
        "symbol",
        zero_if_null(F.col("t.total_transaction_count"), "bigint").alias("total_transaction_count"),
        zero_if_null(F.col("t.total_trade_volume"), "double").alias("total_trade_volume"))


def peak_hours(stats: DataFrame) -> DataFrame:
    """Per symbol, the UTC hour of day with the most summed volume (ties: earliest)."""
    by_hour = (stats.groupBy("symbol", F.hour("hour_start").alias("hod"))
               .agg(F.sum("total_trade_volume").alias("v"), F.sum("transaction_count").alias("c")))
    best = F.max_by(F.struct("hod", "v", "c"), F.struct(F.col("v"), -F.col("hod")))
    return by_hour.groupBy("symbol").agg(best.alias("_b")).select(
        "symbol", F.col("_b.hod").alias("peak_hour"), F.col("_b.v").alias("total_trade_volume"),
        F.col("_b.c").cast("bigint").alias("transaction_count"))
