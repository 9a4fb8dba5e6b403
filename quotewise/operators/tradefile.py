"""Checks for the exported trade file: all-text cells to typed trades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.functions.timeparts import FILE_TIMESTAMP, parse_instant

# A decimal number in plain or exponent form.
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def check_rows(rows: DataFrame) -> DataFrame:
    """Trim every cell, type the accepted values and name the first failing column."""
    t = {c: F.regexp_replace(c, r"^\s+|\s+$", "") for c in ("trade_id", "symbol", "trade_volume", "currenttimestamp")}
    volume = F.when(t["trade_volume"].rlike(NUMBER), t["trade_volume"].try_cast("double"))
    ts = parse_instant(t["currenttimestamp"], FILE_TIMESTAMP)
    typed = rows.select(t["trade_id"].alias("trade_id"), t["symbol"].alias("symbol"),
                        volume.alias("trade_volume"), ts.alias("currenttimestamp"),
                        F.struct(*[F.col(c) for c in t]).alias("raw"))
    failing = (F.when(F.col("symbol").isNull() | (F.col("symbol") == ""), F.lit("symbol"))
               .when(F.col("trade_volume").isNull(), F.lit("trade_volume"))
               .when(F.col("currenttimestamp").isNull(), F.lit("currenttimestamp")))
    return typed.withColumn("failing_column", failing)


def accepted(checked: DataFrame) -> DataFrame:
    """Accepted rows, exact repeats once."""
    return (checked.where(F.col("failing_column").isNull())
            .select("trade_id", "symbol", "trade_volume", "currenttimestamp").distinct())


def rejected(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("failing_column").isNotNull()).select("raw.*", "failing_column")
