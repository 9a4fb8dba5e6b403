"""Profiles and rankings of the trade table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewise.functions.numbers import trade_label


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, Spark SQL type, non-null count, table rows.

    All counts come from a single aggregation pass over the table.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    per_column = F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_nn{i}").alias("non_null"))
        for i, f in enumerate(fields)])
    return (counts.select(F.col("_rows").alias("rows"), F.inline(per_column))
            .select("column", "position", "data_type", "non_null", "rows"))


def ranked(df: DataFrame, measure: str, key: str = "symbol", out: str = "rank") -> DataFrame:
    """Add a dense 1-based rank by `measure` descending, ties by `key`.

    Used on per-symbol aggregates, so the ordering window spans one row per
    symbol, not the fact table.
    """
    spec = Window.orderBy(F.col(measure).desc(), F.col(key).asc())
    return df.withColumn(out, F.row_number().over(spec))


def symbol_counts(trades: DataFrame) -> DataFrame:
    counts = trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("trade_count"))
    return ranked(counts, "trade_count")


def symbol_stats(trades: DataFrame) -> DataFrame:
    return trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("count"), F.avg("trade_volume").alias("mean"),
        F.sum("trade_volume").alias("sum"), F.min("trade_volume").alias("min"),
        F.max("trade_volume").alias("max"))


def volume_by_symbol(trades: DataFrame) -> DataFrame:
    totals = trades.groupBy("symbol").agg(F.sum("trade_volume").alias("total_trade_volume"))
    return ranked(totals, "total_trade_volume")


def distinct_symbols(trades: DataFrame) -> DataFrame:
    """Symbols in order of their first trade (by event time, not storage order)."""
    first = trades.groupBy("symbol").agg(F.min("currenttimestamp").alias("first_seen"))
    spec = Window.orderBy(F.col("first_seen").asc(), F.col("symbol").asc())
    return first.withColumn("position", F.row_number().over(spec))


def whale_trades(trades: DataFrame, n: int = 10) -> DataFrame:
    """The n largest trades; ties go to the earlier trade, then the smaller id.

    `orderBy(...).limit(n)` plans as a per-partition top-n merged once, so no
    full sort of the table happens.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    order = [F.col("trade_volume").desc(), F.col("currenttimestamp").asc(), F.col("trade_id").asc()]
    top = trades.orderBy(*order).limit(n)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select("rank", "trade_id", "symbol", "trade_volume", "currenttimestamp",
                    trade_label(F.col("symbol"), F.col("currenttimestamp")).alias("label")))


def top_by_volume(trades: DataFrame, limit: int, measure: str = "total_volume") -> DataFrame:
    """Symbols ranked by summed volume, at most `limit` of them."""
    totals = trades.groupBy("symbol").agg(F.sum("trade_volume").alias(measure))
    return ranked(totals, measure).where(F.col("rank") <= F.lit(limit))
