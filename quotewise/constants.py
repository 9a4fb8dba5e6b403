"""Values the analytics share: subscribed symbols, defaults, display labels."""

from __future__ import annotations

import datetime as _dt

# The five pairs the feeds subscribe to, in subscription order.
SUBSCRIBED_SYMBOLS: tuple[str, ...] = ("XBTUSDT", "ETHUSDT", "SOLUSDT", "XRPUSDT", "LINKUSDT")

# Symbol list the dashboard shows when no symbol traded in the trailing hour, in display order.
FALLBACK_SYMBOLS: tuple[str, ...] = (
    "XBTUSD", "ETHUSD", "ADAUSD", "SOLUSD", "DOGEUSD", "XRPUSD", "LINKUSD",
)

# Default evaluation instant of the time-window reports (UTC).
DEFAULT_AS_OF = _dt.datetime(2024, 1, 30, 12, 34, 56)

# Header of the exported hourly report: symbol, hour, number of transactions, trading volume.
HOURLY_CSV_HEADER: tuple[str, ...] = ("Символ", "Година", "Кількість транзакцій", "Обсяг торгівлі")

# Headers of the exported six-hour tables: symbol with number of transactions, symbol with trading volume.
COUNTS_CSV_HEADER: tuple[str, ...] = ("Символ", "Кількість транзакцій")
VOLUMES_CSV_HEADER: tuple[str, ...] = ("Символ", "Обсяг торгівлі")

# Member names of the current-price API answer: symbol, ask, bid.
CURRENT_PRICE_KEYS: tuple[str, str, str] = ("Symbol", "Sell price", "Buy price")

# Zone the readers of the hourly rollup use for wall-clock hours.
LOCAL_ZONE = "Europe/Kyiv"

# Fixed shift the legacy ingest added to event times, in hours.
LEGACY_SHIFT_HOURS = 2
