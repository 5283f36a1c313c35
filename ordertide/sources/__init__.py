"""Readers for landed order records, lookups and curated tables."""

from ordertide.sources.files import (
    read_lookup_csv,
    read_order_docs,
    read_orders_json_array,
    read_orders_json_lines,
    read_table,
    spread,
)
from ordertide.sources.curated import read_fact, scan_fact_day

__all__ = [
    "read_fact",
    "read_lookup_csv",
    "read_order_docs",
    "read_orders_json_array",
    "read_orders_json_lines",
    "read_table",
    "scan_fact_day",
    "spread",
]
