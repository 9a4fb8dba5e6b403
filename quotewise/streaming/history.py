"""Price history per symbol, maintained batch by batch as a versioned table.

The history of a symbol is its newest `n` throttled points.  Each
micro-batch continues every symbol's throttle from its last kept point: that
point is put in front of the batch's new quotes as the symbol's first point,
so the distributed throttle (`quotewise.operators.throttle`) keeps it and
continues exactly as an uninterrupted run would.  Quotes no later than the
last kept point are ignored.  A row with `reset` true clears its symbol's
history: what is older than the row goes, and the first quote from its time on
starts anew.  A reset without a time clears all that was held.  The merged history is cut to the
newest `n` points per symbol with a per-partition group limit and written as
version batch_id + 1, so a replayed batch rewrites the same version.

Nothing here gathers a symbol's batch rows in one task: the throttle runs
over range partitions of (symbol, time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotewise.operators.joins import join_small
from quotewise.operators.prices import PRICE_COLUMNS, price_history
from quotewise.operators.throttle import throttle
from quotewise.sources import snapshots

HISTORY = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("currenttimestamp", T.TimestampType()),
    T.StructField("sellprice", T.DoubleType()),
    T.StructField("buyprice", T.DoubleType()),
])


def apply_batch(held: DataFrame, batch: DataFrame, n: int = 300, min_gap_seconds: float = 0.5) -> DataFrame:
    """The histories after one batch of quotes (`reset` column optional)."""
    if "reset" in batch.columns:
        reset = F.coalesce(F.col("reset"), F.lit(False))
        resets = batch.where(reset).groupBy("symbol").agg(F.max("currenttimestamp").alias("_cleared"), F.lit(True).alias("_reset"))
        since = F.col("currenttimestamp") >= F.col("_cleared")
        held = join_small(held, resets, "symbol", "left").where(F.col("_reset").isNull() | since)
        batch = join_small(batch.where(~reset), resets, "symbol", "left").where(F.col("_cleared").isNull() | since)
    quotes = batch.select(*PRICE_COLUMNS).where(F.col("currenttimestamp").isNotNull())
    last = (held.groupBy("symbol")
            .agg(F.max_by(F.struct(*PRICE_COLUMNS[1:]), F.col("position")).alias("_p"))
            .select("symbol", "_p.*"))
    fresh = (quotes.join(last.select("symbol", F.col("currenttimestamp").alias("_last")), "symbol", "left")
             .where(F.col("_last").isNull() | (F.col("currenttimestamp") > F.col("_last")))
             .select(*PRICE_COLUMNS))
    kept = throttle(last.select(*PRICE_COLUMNS).unionByName(fresh), min_gap_seconds)
    points = held.select(*PRICE_COLUMNS).unionByName(kept).distinct()
    return price_history(points, n).select(*HISTORY.fieldNames())


def upsert_history_batch(batch: DataFrame, batch_id: int, root: str, n: int = 300,
                         min_gap_seconds: float = 0.5) -> None:
    spark = batch.sparkSession
    held = snapshots.read_latest(spark, root, HISTORY, at_most=batch_id)
    snapshots.write_version(apply_batch(held, batch, n, min_gap_seconds), root, batch_id + 1)
