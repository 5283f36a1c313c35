"""Seven landed orders of an invented tea shop, with its users and products.

Made up for the tests, to cover in a few records: an order of several lines
with shipping in its amount, an exact re-delivery, an order without a date, and
an order that states neither amount nor price.
"""

from __future__ import annotations


def order(number, user, created, amount, *items, **metadata):
    return {
        "order_id": f"o_{number}", "user_id": f"u_{user}", "amount": amount, "currency": "EUR",
        "created_at": created,
        "items": [{"sku": sku, "qty": qty, "price": price} for sku, qty, price in items],
        "metadata": metadata,
    }


TEAPOT = order(502, 32, "2025-03-03T19:30:00Z", 12.0, ("p_12", 1, 12.0), source="shop")

SAMPLE_ORDERS = [
    order(501, 31, "2025-03-03T08:00:00Z", 30.0, ("p_10", 3, 8.0), ("p_11", 1, 4.5), promo="SPRING"),
    TEAPOT,
    order(503, 33, "2025-03-04T06:10:00Z", 9.0, ("p_11", 2, 4.5)),
    order(504, 35, None, 3.2, ("p_13", 1, 3.2)),
    order(505, 31, "2025-03-05T12:00:00Z", None, ("p_13", 5, None)),
    TEAPOT,
    order(506, 34, "2025-03-05T21:45:00Z", 44.0, ("p_10", 4, 8.0), ("p_12", 1, 12.0)),
]

SAMPLE_USERS = [
    ("u_31", "ida@example.org", "2023-11-02", "DE"),
    ("u_32", "olaf@example.org", "2024-06-30", "DE"),
    ("u_33", "noor@example.org", "2025-01-09", "FR"),
    ("u_34", "tane@example.org", "2025-02-14", "NZ"),
    ("u_35", "yuki@example.org", "2025-02-28", "JP"),
]

SAMPLE_PRODUCTS = [
    ("p_10", "Sencha", "Tea", "8.00"),
    ("p_11", "Cup", "Ware", "4.50"),
    ("p_12", "Teapot", "Ware", "12.00"),
    ("p_13", "Biscuits", "Food", "3.20"),
]
