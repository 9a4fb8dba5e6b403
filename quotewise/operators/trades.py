"""Trade-table operators: de-duplication and symbol filter."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.constants import SUBSCRIBED_SYMBOLS


def dedupe_trades(trades: DataFrame, key: str = "trade_id", identical_copies: bool = True) -> DataFrame:
    """One row per trade id.

    Stored copies of a trade are identical, so de-duplicating whole rows is
    exact and runs as a hash aggregate on the row, merged map-side first: a
    trade re-sent millions of times reaches the shuffle at most once per
    task.  With `identical_copies=False`, any one copy per id is kept.
    """
    if identical_copies:
        return trades.distinct()
    return trades.dropDuplicates([key])


def filter_symbols(df: DataFrame, symbols: Iterable[str] = SUBSCRIBED_SYMBOLS,
                   col: str = "symbol") -> DataFrame:
    """Rows whose symbol is one of `symbols`, compared exactly."""
    return df.where(F.col(col).isin(list(symbols)))
