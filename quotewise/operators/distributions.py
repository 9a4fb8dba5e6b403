"""Distributions of trade volume and inter-arrival gaps.

Exact quartiles are selected between the values that a sketch gives, so no
table is sorted for them; approximate ones are the values of the sketch.  Histograms and kernel
densities read three scalars (count, min, max) once and then aggregate
counts per bin or grid point, so only those small tables are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.operators.joins import join_small
from quotewise.operators.selection import interpolated_quantiles

QUARTILES = (0.25, 0.5, 0.75)


def fences(values: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Per symbol q1, median, q3 and the box-plot fences."""
    q = interpolated_quantiles(values, ["symbol"], "trade_volume", QUARTILES)
    iqr = F.col("q_2") - F.col("q_0")
    return q.select("symbol", F.col("q_0").alias("q1"), F.col("q_1").alias("median"),
                    F.col("q_2").alias("q3"),
                    (F.col("q_0") - F.lit(whisker) * iqr).alias("lower_fence"),
                    (F.col("q_2") + F.lit(whisker) * iqr).alias("upper_fence"))


def box_stats(trades: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (extreme observations inside the fences) and outliers.

    The per-symbol fence table has one row per symbol and is broadcast after
    a size check (`join_small`), so trades are not shuffled by symbol.
    """
    f = fences(trades, whisker)
    v, lo, hi = F.col("trade_volume"), F.col("lower_fence"), F.col("upper_fence")
    per = (join_small(trades.select("symbol", "trade_volume"),
                      f.select("symbol", "lower_fence", "upper_fence"), "symbol")
           .groupBy("symbol")
           .agg(F.min(F.when(v >= lo, v)).alias("lower_whisker"),
                F.max(F.when(v <= hi, v)).alias("upper_whisker"),
                F.count(F.when((v < lo) | (v > hi), F.lit(1))).alias("n_outliers")))
    return join_small(f, per, "symbol").select("symbol", "q1", "median", "q3", "lower_whisker",
                                        "upper_whisker", "n_outliers")


def volume_outliers(trades: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Trades strictly below the lower or above the upper fence of their symbol."""
    f = fences(trades, whisker).select("symbol", "lower_fence", "upper_fence")
    v = F.col("trade_volume")
    side = (F.when(v < F.col("lower_fence"), F.lit("low"))
            .when(v > F.col("upper_fence"), F.lit("high")))
    return (join_small(trades, f, "symbol").withColumn("side", side).where(F.col("side").isNotNull())
            .select("trade_id", "symbol", "trade_volume", "currenttimestamp", "side"))


def approx_quantiles(trades: DataFrame, ps: Sequence[float], accuracy: int = 10_000,
                     value: str = "trade_volume") -> DataFrame:
    """Per symbol: n and sketch quantiles (rank error at most n / accuracy)."""
    return trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, list(ps), accuracy).alias("_qs"))


def describe(values: DataFrame, value: str = "trade_volume", ts: str = "currenttimestamp") -> DataFrame:
    """count, mean, std, min, 25%, 50%, 75%, max of a volume and a time column.

    Time statistics are computed on microseconds since the epoch and cut
    down to whole microseconds; count and std are null for the time column.
    """
    spark = values.sparkSession
    stats = values.agg(F.count(value).alias("n"), F.avg(value).alias("mean"),
                       F.stddev_samp(value).alias("std"), F.min(value).alias("min"),
                       F.max(value).alias("max"),
                       F.avg(F.unix_micros(ts).cast("decimal(38,0)")).alias("tmean"),
                       F.min(ts).alias("tmin"), F.max(ts).alias("tmax")).first()
    n = stats["n"]
    # Both columns as one column of numbers; doubles hold these microseconds exactly.
    measured = values.select(F.posexplode(F.array(F.col(value), F.unix_micros(ts).cast("double"))).alias("measure", "value"))
    found = {r["measure"]: r for r in interpolated_quantiles(measured, ["measure"], "value", QUARTILES).collect()}
    vq, tq = ([found[m][f"q_{i}"] if m in found else None for i in range(len(QUARTILES))] for m in (0, 1))

    def micros(x):
        return None if x is None else int(math.floor(x))

    rows = [
        ("count", float(n), None),
        ("mean", stats["mean"], micros(stats["tmean"])),
        ("std", stats["std"] if n and n >= 2 else None, None),
        ("min", stats["min"], None), ("25%", vq[0], micros(tq[0])),
        ("50%", vq[1], micros(tq[1])), ("75%", vq[2], micros(tq[2])),
        ("max", stats["max"], None),
    ]
    out = spark.createDataFrame(rows, "stat string, trade_volume double, _us bigint")
    out = out.withColumn(ts, F.timestamp_micros("_us"))
    extremes = {"min": stats["tmin"], "max": stats["tmax"]}
    for k, v in extremes.items():
        if v is not None:
            out = out.withColumn(ts, F.when(F.col("stat") == k, F.lit(v)).otherwise(F.col(ts)))
    return out.select("stat", "trade_volume", ts)


def histogram(values: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width bins over [min, max]; the last bin includes the maximum.

    A constant column is widened by 0.5 on each side.  Empty bins are kept
    with count 0; no values give no rows.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    spark = values.sparkSession
    x = F.col(col)
    present = values.where(x.isNotNull())
    s = present.agg(F.count(x).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    if not s["n"]:
        return spark.createDataFrame([], "bin int, bin_start double, bin_end double, count bigint")
    lo, hi = float(s["lo"]), float(s["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    b = F.least(F.floor((x.cast("double") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = present.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_start"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("bin_end"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


# exp(-z^2 / 2) is exactly 0.0 in double precision once |z| exceeds about 38.6.
_KERNEL_REACH = 40.0


def kernel_density(values: DataFrame, col: str, points: int = 200, bins: int = 50) -> DataFrame:
    """Gaussian kernel density on `points` evenly spaced grid points over [min, max].

    Bandwidth h = stddev_samp * n^(-1/5).  Equal values are counted once
    with their multiplicity, and each distinct value only visits the grid
    points within 40 bandwidths, beyond which its kernel is exactly zero, so
    the sum equals the full one.  `scaled` puts the curve on the count scale
    of a `bins`-bin histogram.
    """
    spark = values.sparkSession
    x = F.col(col).cast("double")
    present = values.where(F.col(col).isNotNull()).select(x.alias("v"))
    s = present.agg(F.count("v").alias("n"), F.stddev_samp("v").alias("sd"),
                    F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n, sd = s["n"], s["sd"]
    empty = "point int, x double, density double, scaled double"
    if not n or n < 2 or sd is None or not sd > 0:
        return spark.createDataFrame([], empty)
    lo, hi = float(s["lo"]), float(s["hi"])
    h = sd * n ** (-1 / 5)
    step = (hi - lo) / (points - 1)
    norm = n * h * math.sqrt(2 * math.pi)
    first = F.greatest(F.lit(0), F.ceil((F.col("v") - F.lit(_KERNEL_REACH * h) - F.lit(lo)) / F.lit(step)))
    last = F.least(F.lit(points - 1), F.floor((F.col("v") + F.lit(_KERNEL_REACH * h) - F.lit(lo)) / F.lit(step)))
    reach = present.select("v", F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("point"))
    grid_x = F.when(F.col("point") == points - 1, F.lit(hi)).otherwise(F.lit(lo) + F.col("point") * F.lit(step))
    z = (grid_x - F.col("v")) / F.lit(h)
    sums = reach.groupBy("point").agg(F.sum(F.exp(-z * z / F.lit(2.0))).alias("_k"))
    grid = spark.range(points).select(F.col("id").cast("int").alias("point"))
    dens = F.coalesce(F.col("_k"), F.lit(0.0)) / F.lit(norm)
    return (grid.join(sums, "point", "left")
            .select("point", grid_x.alias("x"), dens.alias("density"),
                    (dens * F.lit(n * (hi - lo) / bins)).alias("scaled")))


def resample(trades: DataFrame, every_seconds: int = 60) -> DataFrame:
    """Volume and trade count per epoch-aligned interval, empty intervals as zero.

    The interval grid is generated by `spark.range`, split across tasks like
    any other table, from the interval of the earliest trade to that of the
    latest.
    """
    spark = trades.sparkSession
    step = int(every_seconds) * 1_000_000
    if step <= 0:
        raise ValueError("every must be positive")
    slot = F.floor(F.unix_micros("currenttimestamp") / F.lit(step)).cast("bigint")
    per = trades.groupBy(slot.alias("_slot")).agg(
        F.sum("trade_volume").alias("_vol"), F.count(F.lit(1)).alias("_cnt"))
    bounds = per.agg(F.min("_slot").alias("a"), F.max("_slot").alias("b")).first()
    if bounds["a"] is None:
        return spark.createDataFrame([], "minute_start timestamp, total_trade_volume double, trade_count bigint")
    grid = spark.range(bounds["a"], bounds["b"] + 1).withColumnRenamed("id", "_slot")
    return (grid.join(per, "_slot", "left")
            .select(F.timestamp_micros(F.col("_slot") * F.lit(step)).alias("minute_start"),
                    F.coalesce(F.col("_vol"), F.lit(0.0)).alias("total_trade_volume"),
                    F.coalesce(F.col("_cnt"), F.lit(0)).cast("bigint").alias("trade_count")))
