"""Readers for the event log, the exchange-rate list and raw JSON-lines deliveries."""

from questlog.sources.events import flatten_events, read_event_log
from questlog.sources.rates import (
    DuplicateRateError,
    parse_exchange_rates,
    read_exchange_rates,
    usable_rates,
)

__all__ = [
    "DuplicateRateError",
    "flatten_events",
    "parse_exchange_rates",
    "read_event_log",
    "read_exchange_rates",
    "usable_rates",
]
