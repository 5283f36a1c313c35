"""Input tables made from plain rows."""

from __future__ import annotations

import datetime as dt
import json

from ordertide.schemas import ORDER_DOCS, PRODUCT_LOOKUP, USER_LOOKUP

T0 = dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)


def docs_frame(spark, bodies, received=None, source="landing/test.json"):
    """Landed records from a list of bodies (dicts become JSON text)."""
    rows = []
    for i, b in enumerate(bodies):
        text = b if isinstance(b, str) else json.dumps(b)
        when = received[i] if received else T0 + dt.timedelta(minutes=i)
        rows.append((i + 1, source, i, when, text))
    return spark.createDataFrame(rows, ORDER_DOCS)


def users_frame(spark, rows):
    return spark.createDataFrame(rows, USER_LOOKUP)


def products_frame(spark, rows):
    return spark.createDataFrame(rows, PRODUCT_LOOKUP)
