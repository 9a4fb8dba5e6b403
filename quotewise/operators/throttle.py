"""Throttle a quote series: keep a point only when it is at least `min_gap`
after the previous *kept* point of its symbol.

The rule is sequential, so it runs as two passes over the series
range-partitioned by (symbol, time), each task streaming one partition in
order, with no group of any size gathered in one place:

1. For each partition, only its first symbol segment can depend on earlier
   partitions (a symbol that starts inside the partition starts fresh: its
   first point is kept).  Given the last kept time L carried in, the first
   kept point of that segment is the first point at or after L + min_gap;
   since L is earlier than the segment's first point, that is one of the
   points within min_gap of the segment start or the first one after.  Pass
   one folds the segment from each such candidate (folds that meet a common
   kept point continue as one) and reports, per candidate, the segment's
   last kept time, plus the last kept time of the partition's last segment.
   That summary is a few rows per partition.
2. The driver walks the partitions in range order, resolving each carried
   state from the previous partition's summary, and pass two folds every
   partition from its resolved state.

Same-instant rows are first reduced to one (larger ask, then larger bid).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.operators.ordered import ensure_checkpoint_dir
from quotewise.operators.prices import PRICE_COLUMNS, one_per_instant
from quotewise.session import shuffle_partitions

_KEPT_SCHEMA = "symbol string, sellprice double, buyprice double, currenttimestamp timestamp"
_SUMMARY_SCHEMA = ("part int, first_symbol string, last_symbol string, several boolean, "
                   "last_exit bigint, cand bigint, cand_exit bigint")


def _summarize(gap: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = first_symbol = symbol = None
        t0 = None
        groups: list[dict] = []      # folds of the first segment: {"last", "cands"}
        pending: list[int] = []      # candidates not reached yet, in time order
        cands_open = True            # still collecting candidates
        several = False
        seg_last = None              # last kept time of the current later segment
        for batch in batches:
            if batch.empty:
                continue
            syms = batch["symbol"].to_numpy()
            times = batch["_us"].to_numpy()
            if part is None:
                part = int(batch["_part"].iloc[0])
                first_symbol = symbol = syms[0]
                t0 = int(times[0])
            for s, t in zip(syms, times):
                t = int(t)
                if s != symbol:
                    several = True
                    symbol, seg_last = s, t
                    continue
                if several:
                    if t >= seg_last + gap:
                        seg_last = t
                    continue
                # first segment: advance every fold, then start a new one here
                if cands_open:
                    pending.append(t)
                    if t >= t0 + gap:
                        cands_open = False
                kept_by = None
                for g in groups:
                    if t >= g["last"] + gap:
                        g["last"] = t
                        if kept_by is None:
                            kept_by = g
                        else:  # two folds keep the same point: from here they agree
                            kept_by["cands"].extend(g["cands"])
                            g["cands"] = []
                groups = [g for g in groups if g["cands"]]
                if pending and pending[0] == t:
                    pending.pop(0)
                    if kept_by is not None:
                        kept_by["cands"].append(t)
                    else:
                        groups.append({"last": t, "cands": [t]})
        if part is None:
            return
        rows = [(part, first_symbol, symbol, several, seg_last if several else None, c, g["last"])
                for g in groups for c in g["cands"]]
        yield pd.DataFrame(rows, columns=["part", "first_symbol", "last_symbol", "several",
                                          "last_exit", "cand", "cand_exit"])
    return run


def _resolve(summary: list, gap: int) -> dict[int, int | None]:
    """Carried last-kept time entering each partition (None: start fresh)."""
    by_part: dict[int, dict] = {}
    for r in summary:
        info = by_part.setdefault(r["part"], {"first": r["first_symbol"], "last": r["last_symbol"],
                                              "several": r["several"], "last_exit": r["last_exit"],
                                              "cands": []})
        info["cands"].append((r["cand"], r["cand_exit"]))
    carried: dict[int, int | None] = {}
    state_symbol, state_last = None, None
    for part in sorted(by_part):
        info = by_part[part]
        cands = sorted(info["cands"])
        if state_symbol is not None and state_symbol == info["first"]:
            carried[part] = state_last
            entry = next((c for c in cands if c[0] >= state_last + gap), None)
            segment_exit = entry[1] if entry else state_last
        else:
            carried[part] = None
            segment_exit = cands[0][1]
        if info["several"]:
            state_symbol, state_last = info["last"], info["last_exit"]
        else:
            state_symbol, state_last = info["first"], segment_exit
    return carried


def _fold(gap: int, carried: dict[int, int | None]):
    """Pass two: fold each partition from its carried state.

    The helpers are defined inside so the function shipped to Python
    workers carries them with it.
    """
    def chain(times: np.ndarray, last: int | None) -> tuple[np.ndarray, int | None]:
        # Kept mask of one symbol's sorted times, continuing from `last`.  Each
        # point's successor (first point at least `gap` later) comes from one
        # vectorised search, so the loop only visits kept points.
        keep = np.zeros(len(times), dtype=bool)
        successor = np.searchsorted(times, times + gap, side="left")
        i = 0 if last is None else int(np.searchsorted(times, last + gap, side="left"))
        while i < len(times):
            keep[i] = True
            last = int(times[i])
            i = int(successor[i])
        return keep, last

    def segments(symbols: np.ndarray) -> list[tuple[int, int]]:
        # [start, end) of each run of equal symbols in a sorted batch.
        cuts = np.flatnonzero(symbols[1:] != symbols[:-1]) + 1
        bounds = [0, *cuts.tolist(), len(symbols)]
        return list(zip(bounds[:-1], bounds[1:]))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbol = last = None
        started = False
        for batch in batches:
            if batch.empty:
                continue
            syms = batch["symbol"].to_numpy()
            times = batch["_us"].to_numpy(dtype=np.int64)
            if not started:
                started = True
                symbol, last = syms[0], carried.get(int(batch["_part"].iloc[0]))
            keep = np.zeros(len(batch), dtype=bool)
            for a, b in segments(syms):
                if syms[a] != symbol:
                    symbol, last = syms[a], None
                keep[a:b], last = chain(times[a:b], last)
            yield batch.loc[keep, list(PRICE_COLUMNS)]
    return run


def throttle(quotes: DataFrame, min_gap_seconds: float = 0.5, partitions: int | None = None) -> DataFrame:
    """Per symbol, the points at least `min_gap_seconds` after the previous kept point."""
    gap = int(round(min_gap_seconds * 1_000_000))
    if gap <= 0:
        raise ValueError("min_gap must be positive")
    spark = quotes.sparkSession
    ensure_checkpoint_dir(quotes)
    points = one_per_instant(quotes).withColumn("_us", F.unix_micros("currenttimestamp"))
    ranged = (points.repartitionByRange(partitions or shuffle_partitions(spark), "symbol", "_us")
              .sortWithinPartitions("symbol", "_us")
              .checkpoint(eager=True)
              .withColumn("_part", F.spark_partition_id()))
    summary = ranged.select("_part", "symbol", "_us").mapInPandas(_summarize(gap), _SUMMARY_SCHEMA).collect()
    carried = _resolve(summary, gap)
    return ranged.mapInPandas(_fold(gap, carried), _KEPT_SCHEMA)
