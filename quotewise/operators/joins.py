"""Joining a fact table with a small derived table (one row per symbol, per
fence, ...) without shuffling the fact side by the join key.

The small side is checked, not assumed: it is checkpointed to the shared
folder (so it is computed once) and counted; with no more than `max_rows`
rows it is broadcast and the fact side stays where it is.  Beyond that the
join falls back to a shuffle join, where adaptive execution splits skewed
keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.operators.ordered import ensure_checkpoint_dir

# Rows a broadcast side may hold: small enough for every executor's memory.
DEFAULT_MAX_BROADCAST_ROWS = 200_000


def join_small(big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "inner",
               max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    ensure_checkpoint_dir(small)
    fixed = small.checkpoint(eager=True)
    if fixed.count() <= max_rows:
        return big.join(F.broadcast(fixed), on, how)
    return big.join(fixed, on, how)
