"""Layout of a warehouse target folder and run identifiers.

::

    <target>/raw/run_id=<id>/                 every landed record of each run
    <target>/quarantine/received_month=<m>/   rejected records
    <target>/curated/dim_user/                user dimension (SCD type 1)
    <target>/curated/dim_product/             product dimension (SCD type 1)
    <target>/curated/fact_order/order_date=<d>/   order-line fact
    <target>/curated/fact_order_snapshot/     unpartitioned export of the fact
    <target>/state/run_state/                 high-water marks, one row per run
    <target>/state/run_metrics/               run metrics, rows per run
    <target>/state/processed_files/           landing files already ingested
    <target>/state/order_versions/            current version of each order
    <target>/staging/<run_id>/...             per-run intermediate tables
    <target>/raw_copies/<run_id>/             an archived run while it is rewritten
    <target>/rejected_rows/<table>/           curated rows that the last database load refused

All paths are plain folders of Parquet files, so the target may live on any
Hadoop-compatible shared file system.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass


@dataclass(frozen=True)
class Warehouse:
    root: str

    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def raw(self) -> str:
        return self._p("raw")

    @property
    def quarantine(self) -> str:
        return self._p("quarantine")

    @property
    def dim_user(self) -> str:
        return self._p("curated", "dim_user")

    @property
    def dim_product(self) -> str:
        return self._p("curated", "dim_product")

    @property
    def fact_order(self) -> str:
        return self._p("curated", "fact_order")

    @property
    def fact_snapshot(self) -> str:
        return self._p("curated", "fact_order_snapshot")

    @property
    def run_state(self) -> str:
        return self._p("state", "run_state")

    @property
    def run_metrics(self) -> str:
        return self._p("state", "run_metrics")

    @property
    def processed_files(self) -> str:
        return self._p("state", "processed_files")

    @property
    def order_versions(self) -> str:
        return self._p("state", "order_versions")

    @property
    def archive_copies(self) -> str:
        return self._p("raw_copies")

    def archive_copy(self, run_id: str) -> str:
        return self._p("raw_copies", run_id)

    def rejected_rows(self, table: str) -> str:
        return self._p("rejected_rows", table)

    @property
    def staging_root(self) -> str:
        return self._p("staging")

    def staging(self, run_id: str, name: str) -> str:
        return self._p("staging", run_id, name)

    def run_staging(self, run_id: str) -> str:
        return self._p("staging", run_id)


def new_run_id(now: dt.datetime | None = None) -> str:
    """A unique, sortable run id: UTC time plus a random suffix."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
