"""As-of join: each row with the latest row of another table at or before its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.operators.ordered import carry_forward, number_rows


def asof_join(left: DataFrame, right: DataFrame, by: str, at: str, values: Sequence[str]) -> DataFrame:
    """All rows of `left`, with `values` of the latest row of `right` that has the
    same `by` and a time `at` no later than theirs; null if there is none.

    Of several right rows at one time, the one with the largest values counts,
    compared in the order given.  Right rows without `by` or `at` match nothing;
    left rows without them stay, with nulls.

    Both tables are merged in one order of (by, at) and cut into ranges, so one
    busy key is spread over many tasks; the last right row of each range is
    carried into the next.
    """
    ours = left.select(F.col(by).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_side"), F.struct("*").alias("_row"))
    theirs = right.where(F.col(by).isNotNull() & F.col(at).isNotNull()).select(
        F.col(by).alias("_key"), F.col(at).alias("_at"), F.lit(0).alias("_side"), F.struct(*values).alias("_value"))
    merged = ours.unionByName(theirs, allowMissingColumns=True)
    numbered, total = number_rows(merged, ["_key", "_at", "_side", "_value"], "_position")
    filled = carry_forward(numbered, total, "_key", "_value", "_latest", "_position").where("_side = 1")
    timed = F.col("_at").isNotNull() & F.col("_key").isNotNull()
    return filled.select("_row.*", *[F.when(timed, F.col("_latest")[v]).alias(v) for v in values])
