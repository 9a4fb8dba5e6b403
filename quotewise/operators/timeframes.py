"""Time-range filters with the three boundary rules the reports use.

* closed hours:   [H - n hours, H), H = as_of cut to the hour
* closed minutes: [M - n minutes, M), M = as_of cut to the minute
* trailing:       [as_of - hours, as_of], both ends included

The column itself is compared with literal bounds, never shifted, so the
predicate is pushed into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from pyspark.sql import functions as F

from quotewise.functions.timeparts import closed_bounds, trailing_bounds, ts_lit


def between_half_open(df: DataFrame, ts: str, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    return df.where((F.col(ts) >= ts_lit(lo)) & (F.col(ts) < ts_lit(hi)))


def closed_hours(df: DataFrame, as_of: dt.datetime, n: int = 6,
                 ts: str = "currenttimestamp") -> DataFrame:
    lo, hi = closed_bounds(as_of, "hour", n)
    return between_half_open(df, ts, lo, hi)


def closed_minutes(df: DataFrame, as_of: dt.datetime, n: int = 5,
                   ts: str = "currenttimestamp") -> DataFrame:
    lo, hi = closed_bounds(as_of, "minute", n)
    return between_half_open(df, ts, lo, hi)


def trailing_window(df: DataFrame, as_of: dt.datetime, hours: float = 1,
                    ts: str = "currenttimestamp") -> DataFrame:
    lo, hi = trailing_bounds(as_of, hours)
    return df.where((F.col(ts) >= ts_lit(lo)) & (F.col(ts) <= ts_lit(hi)))
