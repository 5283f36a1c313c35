"""ordertide: a Spark-native batch and streaming ETL for e-commerce order data.

Landed order documents are parsed, validated, quarantined, deduplicated to the
latest version of each order and turned into a star schema (``dim_user``,
``dim_product`` and a date-partitioned ``fact_order``), with reports and data
quality checks on top.  Every operator is a function from DataFrames to a
DataFrame; only :mod:`ordertide.sources`, :mod:`ordertide.plans` and
:mod:`ordertide.streaming` do I/O.
"""

from ordertide.session import ensure_utc

__all__ = ["ensure_utc"]
