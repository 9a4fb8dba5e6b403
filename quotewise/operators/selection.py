"""Exact order statistics without sorting the table.

A mergeable sketch first brackets each wanted rank between two values.  Only
the values inside the brackets are then counted one by one; everything between
brackets is counted as a whole.  A running count over these few rows finds the
value at each rank exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The sketch is off by at most 1 / ACCURACY of the rows; a bracket reaches twice as far to both sides.
ACCURACY = 10_000
REACH = 2 / ACCURACY
#: In groups of up to so many rows, where that is less than a few ranks, all values are inside.
SMALL_GROUP = 10 * ACCURACY

#: Quantile and 1-based rank, given the number of values; they may lie two ranks apart.
Rank = tuple[float, Callable[[Column], Column]]


def values_at_ranks(rows: DataFrame, by: Sequence[str], value: str, ranks: Mapping[str, Rank]) -> DataFrame:
    """Per group the number of non-null values, `n`, and the value at each rank in ascending order.

    A rank outside 1 to n gives null; groups without values have no row.
    """
    held = rows.where(F.col(value).isNotNull())
    ends = [min(max(q + side * REACH, 0.0), 1.0) for q, _ in ranks.values() for side in (-1, 1)]
    sketch = held.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.min(value).alias("_min"), F.max(value).alias("_max"),
        F.percentile_approx(value, ends, ACCURACY).alias("_ends"))
    small = F.col("n") <= SMALL_GROUP
    lows = [F.when(small, F.col("_min")).otherwise(F.col("_ends")[2 * i]) for i in range(len(ranks))]
    highs = [F.when(small, F.col("_max")).otherwise(F.col("_ends")[2 * i + 1]) for i in range(len(ranks))]
    brackets = sketch.select(*by, "n", F.array(*lows).alias("_lows"), F.array(*highs).alias("_highs"))

    v, every = F.col(value), range(len(ranks))
    # The stretch of values between two ends of brackets; it rises with the value.
    stretch = sum((v >= F.col("_lows")[i]).cast("int") + (v > F.col("_highs")[i]).cast("int") for i in every)
    inside = F.greatest(*[((v >= F.col("_lows")[i]) & (v <= F.col("_highs")[i])) for i in every], F.lit(False))
    counts = (held.join(brackets, list(by))
              .groupBy(*by, stretch.alias("_stretch"), F.when(inside, v).alias("_value"))
              .agg(F.count(F.lit(1)).alias("_count"), F.first("n").alias("n")))
    upto = F.sum("_count").over(Window.partitionBy(*by).orderBy("_stretch", "_value"))
    placed = counts.withColumn("_upto", upto)

    def picked(rank: Column) -> Column:
        return F.max(F.when((F.col("_upto") >= rank) & (F.col("_upto") - F.col("_count") < rank), F.col("_value")))

    return placed.groupBy(*by).agg(F.first("n").alias("n"), *[picked(rank(F.col("n"))).alias(name) for name, (_, rank) in ranks.items()])


def interpolated_quantiles(rows: DataFrame, by: Sequence[str], value: str, quantiles: Sequence[float]) -> DataFrame:
    """Per group `n` and the quantiles q_0, q_1, ..., interpolated at the 0-based position q * (n - 1)."""
    ranks: dict[str, Rank] = {}
    for i, q in enumerate(quantiles):
        below = lambda n, q=q: F.floor(F.lit(q) * (n - 1)) + 1
        ranks[f"_low_{i}"] = (q, below)
        ranks[f"_high_{i}"] = (q, lambda n, below=below: F.least(below(n) + 1, n))
    found = values_at_ranks(rows, by, value, ranks)
    at = [F.lit(q) * (F.col("n") - 1) for q in quantiles]
    return found.select(*by, "n", *[
        (F.col(f"_low_{i}") + (h - F.floor(h)) * (F.col(f"_high_{i}") - F.col(f"_low_{i}"))).alias(f"q_{i}")
        for i, h in enumerate(at)])
