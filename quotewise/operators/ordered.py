"""Globally ordered scans that never collapse into one task.

A plain `Window.orderBy(...)` without a partition key moves every row into a
single task.  The helpers here keep the work spread out:

1. `number_rows` range-partitions the rows on the order key (Spark samples
   the key to pick splitters, so a busy symbol or hour is split like any
   other range), sorts each partition, and checkpoints the result so its
   partitions are fixed even if executors are lost.  The row count of each
   partition (one small row per partition) gives its starting offset, and
   `offset + index within partition` is the global position.
2. `over_position_buckets` groups rows into equal buckets of consecutive
   positions and copies the last `lookback` rows of each bucket into the
   next one (and the first `lookahead` rows into the previous one), so a
   window that reaches a bounded number of rows back or ahead (a lag, a
   lead, a 50-row mean) runs per bucket and equals the global window.
3. `running_sums` adds, to a per-bucket running sum, the sum of all earlier
   buckets, taken from a table with one row per bucket.

Running sums are of whole numbers, so they are exact.

Every broadcast table here has one row per partition or bucket, a bound
fixed by the partition count, not by the data.
"""

from __future__ import annotations

import decimal
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewise.session import shared_root, shuffle_partitions

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def ensure_checkpoint_dir(df: DataFrame) -> None:
    """Point RDD checkpoints at the shared root when the session names none."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def number_rows(df: DataFrame, order: Sequence[str | Column], position: str = "position",
                partitions: int | None = None) -> tuple[DataFrame, int]:
    """Add a 1-based global `position` in `order`; return it with the row count.

    `order` must make rows unique (add an id as the last key), so positions
    are deterministic.
    """
    spark = df.sparkSession
    parts = partitions or shuffle_partitions(spark)
    ensure_checkpoint_dir(df)
    ranged = (df.repartitionByRange(parts, *order)
              .sortWithinPartitions(*order)
              .checkpoint(eager=True))
    tagged = (ranged
              .withColumn("_rid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_rid", _LOCAL_BITS).cast("int"))
              .withColumn("_local", F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    sizes = sorted(
        (r["_part"], r["_rows"])
        for r in tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows")).collect()
    )
    starts, total = [], 0
    for part, rows in sizes:
        starts.append((part, total))
        total += rows
    start_df = spark.createDataFrame(starts or [(0, 0)], "_part int, _start bigint")
    numbered = (tagged.join(F.broadcast(start_df), "_part")
                .withColumn(position, F.col("_start") + F.col("_local") + F.lit(1))
                .drop("_rid", "_part", "_local", "_start"))
    return numbered, total


def bucket_rows(total: int, lookback: int, partitions: int) -> int:
    """Positions per bucket: about total / partitions, never below lookback + 1."""
    return max(lookback + 1, -(-total // max(1, partitions)), 1)


def over_position_buckets(numbered: DataFrame, lookback: int, total: int,
                          position: str = "position", partitions: int | None = None,
                          lookahead: int = 0) -> tuple[DataFrame, Window]:
    """Rows tagged with `_bucket`, plus halo copies (`_copy` true) of the
    `lookback` rows before and the `lookahead` rows after each bucket; and
    the window to use over them.

    Apply windows with the returned spec, then keep `~_copy` rows.
    """
    parts = partitions or shuffle_partitions(numbered.sparkSession)
    size = bucket_rows(total, max(lookback, lookahead), parts)
    idx = F.col(position) - F.lit(1)
    bucket = F.floor(idx / F.lit(size)).cast("bigint")
    offset = idx % F.lit(size)
    targets = F.array(bucket)
    if lookback > 0:
        targets = F.when(offset >= F.lit(size - lookback),
                         F.concat(targets, F.array(bucket + F.lit(1)))).otherwise(targets)
    if lookahead > 0:
        targets = F.when((offset < F.lit(lookahead)) & (bucket > 0),
                         F.concat(targets, F.array(bucket - F.lit(1)))).otherwise(targets)
    spread = (numbered
              .withColumn("_home", bucket)
              .withColumn("_bucket", F.explode(targets))
              .withColumn("_copy", F.col("_bucket") != F.col("_home"))
              .drop("_home"))
    spec = Window.partitionBy("_bucket").orderBy(position)
    return spread, spec


def lag_by_position(numbered: DataFrame, total: int, cols: Sequence[str],
                    position: str = "position", lead: bool = False) -> DataFrame:
    """Add `prev_<col>` for each column: its value on the previous position;
    with `lead`, also `next_<col>`, its value on the next position."""
    spread, spec = over_position_buckets(numbered, 1, total, position, lookahead=1 if lead else 0)
    for c in cols:
        spread = spread.withColumn(f"prev_{c}", F.lag(c).over(spec))
        if lead:
            spread = spread.withColumn(f"next_{c}", F.lead(c).over(spec))
    return spread.where(~F.col("_copy")).drop("_bucket", "_copy")


def rolling_mean_by_position(numbered: DataFrame, total: int, value: str, n: int,
                             out: str, position: str = "position",
                             extra_lag: Sequence[str] = ()) -> DataFrame:
    """Mean of `value` over this row and the n - 1 before it (null until the
    window is full), plus the values `n - 1` rows back for `extra_lag`."""
    spread, spec = over_position_buckets(numbered, max(n - 1, 0), total, position)
    frame = spec.rowsBetween(-(n - 1), Window.currentRow)
    full = F.count(F.lit(1)).over(frame) == F.lit(n)
    spread = spread.withColumn(out, F.when(full, F.avg(value).over(frame)))
    for c in extra_lag:
        spread = spread.withColumn(f"back_{c}", F.lag(c, n - 1).over(spec))
    return spread.where(~F.col("_copy")).drop("_bucket", "_copy")


def running_sums(numbered: DataFrame, total: int, values: dict[str, Column],
                 position: str = "position", partitions: int | None = None) -> DataFrame:
    """Cumulative sums of whole numbers in position order, one column per entry of `values`.

    Each bucket of consecutive positions sums its own rows with a window;
    the sums of all earlier buckets come from one small row per bucket,
    added up on the driver and broadcast back.
    """
    spark = numbered.sparkSession
    size = bucket_rows(total, 0, partitions or shuffle_partitions(spark))
    with_bucket = (numbered.withColumns(values)
                   .withColumn("_bucket", F.floor((F.col(position) - 1) / F.lit(size)).cast("bigint")))
    per_bucket = with_bucket.groupBy("_bucket").agg(*(F.sum(name).alias(name) for name in values))
    before, so_far = [], [0] * len(values)
    for bucket, *sums in sorted(per_bucket.collect()):
        before.append((bucket, *map(decimal.Decimal, so_far)))
        so_far = [a + int(b or 0) for a, b in zip(so_far, sums)]
    prefix = spark.createDataFrame(before, "_bucket bigint" + "".join(f", _before_{name} decimal(38,0)" for name in values))
    spec = (Window.partitionBy("_bucket").orderBy(position)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (with_bucket.join(F.broadcast(prefix), "_bucket")
            .withColumns({name: F.col(f"_before_{name}") + F.sum(name).over(spec) for name in values})
            .drop("_bucket", *prefix.columns))


def carry_forward(numbered: DataFrame, total: int, by: str, value: str, out: str,
                  position: str = "position", partitions: int | None = None) -> DataFrame:
    """The last non-null `value` at or before each row, among rows with the same `by`.

    Rows with the same `by` must follow each other in position order.  Each
    bucket of consecutive positions fills its own rows; what it has to hand on,
    its last row with a value, is one small row per bucket, carried over the
    buckets on the driver and broadcast back.
    """
    spark = numbered.sparkSession
    size = bucket_rows(total, 0, partitions or shuffle_partitions(spark))
    bucketed = numbered.withColumn("_bucket", F.floor((F.col(position) - 1) / F.lit(size)).cast("bigint"))
    ends = (bucketed.where(F.col(value).isNotNull()).groupBy("_bucket")
            .agg(F.max_by(F.struct(F.col(by).alias("_by"), F.col(value).alias("_held")), position).alias("_end"))
            .select("_bucket", "_end.*"))
    last = {row["_bucket"]: row for row in ends.collect()}
    handed, before = [], None
    for bucket in range(-(-total // size)):
        if before is not None:
            handed.append((bucket, before["_by"], before["_held"]))
        before = last.get(bucket, before)
    spec = (Window.partitionBy("_bucket", by).orderBy(position)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = bucketed.join(F.broadcast(spark.createDataFrame(handed, ends.schema)), "_bucket", "left")
    own = F.last(value, ignorenulls=True).over(spec)
    handed_on = F.when(F.col("_by").eqNullSafe(F.col(by)), F.col("_held"))
    return joined.withColumn(out, F.coalesce(own, handed_on)).drop("_bucket", "_by", "_held")
