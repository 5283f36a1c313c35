"""Star schema: ``fact_order``, ``dim_user`` and ``dim_product``.

All three are built from one shared input, the latest version of each order
(:func:`ordertide.operators.orders.latest_orders`).  The fact carries the
order header through the explode, so no line is ever joined back to its own
header.  Both dimensions start from the distinct keys of the orders (a
partial aggregate, so a hot user or sku is combined map-side) and left-join
their lookup; AQE picks a broadcast when a side is small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.missing import null_if_missing
from ordertide.functions.money import WIDE_MONEY, plain_decimal_to_cents, to_cents
from ordertide.functions.timeparse import parse_instant
from ordertide.schemas import DIM_PRODUCT, DIM_USER, FACT_ORDER, column_names

UNKNOWN_EMAIL = "unknown@example.com"
UNKNOWN_COUNTRY = "UNKNOWN"
UNKNOWN_PRODUCT = "Unknown Product"
UNKNOWN_CATEGORY = "UNKNOWN"


def order_lines(latest: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per item of each order version, keeping the item position."""
    return latest.select(
        *carry,
        "order_id",
        "user_id",
        "amount",
        "currency",
        "created_at",
        "promo_code",
        F.posexplode("items").alias("line_no_in_order", "item"),
    )


def fact_order(latest: DataFrame) -> DataFrame:
    """The order-line fact in its declared types (see :func:`fact_order_uncast`)."""
    return conform(fact_order_uncast(latest), FACT_ORDER)


def fact_order_uncast(
    latest: DataFrame, with_flags: bool = False, carry: tuple[str, ...] = ()
) -> DataFrame:
    """The order-line fact: one row per item with a sku, 14 declared columns.

    ``qty`` and ``price`` are the item's (a missing price is 0), ``line_total``
    is ``qty x price`` (NULL with a NULL qty), money is rounded half away from
    zero to cents, and the calendar columns are the UTC parts of the order's
    ``created_at``.  A sku repeated within an order gives two rows.
    """
    lines = order_lines(latest, carry).where(F.coalesce(F.col("item.sku"), F.lit("")) != "")
    price = F.col("item.price")
    qty = F.col("item.qty")
    return lines.select(
        "order_id",
        "user_id",
        F.col("item.sku").alias("sku"),
        qty.alias("qty"),
        to_cents(price, WIDE_MONEY).alias("price"),
        to_cents(F.try_multiply(qty, price), WIDE_MONEY).alias("line_total"),
        to_cents(F.col("amount"), WIDE_MONEY).alias("amount"),
        "currency",
        F.to_date("created_at").alias("order_date"),
        F.year("created_at").alias("order_year"),
        F.month("created_at").alias("order_month"),
        F.dayofmonth("created_at").alias("order_day"),
        "created_at",
        "promo_code",
        *([F.col("item.price_defaulted").alias("price_defaulted")] if with_flags else []),
        *carry,
    )


def lookup_users(user_lookup: DataFrame) -> DataFrame:
    """The user lookup with missing-value tokens turned into NULL."""
    return user_lookup.select(
        *[null_if_missing(F.col(c)).alias(c) for c in ("user_id", "email", "created_at", "country")]
    )


def lookup_products(product_lookup: DataFrame) -> DataFrame:
    """The product lookup with missing-value tokens turned into NULL."""
    return product_lookup.select(
        *[null_if_missing(F.col(c)).alias(c) for c in ("sku", "name", "category", "price")]
    )


def first_orders(latest: DataFrame) -> DataFrame:
    """Each ordering user's earliest order time among latest versions."""
    return latest.groupBy("user_id").agg(F.min("created_at").alias("first_order_date"))


def dim_user(latest: DataFrame, user_lookup: DataFrame) -> DataFrame:
    """The user dimension in its declared types."""
    return conform(dim_user_uncast(latest, user_lookup), DIM_USER)


def dim_user_uncast(latest: DataFrame, user_lookup: DataFrame) -> DataFrame:
    """One row per lookup row of each ordering user, or one default row.

    Users with no valid order are absent.  Missing email and country take
    defaults; the signup text is parsed with the order instant forms, and
    other text becomes NULL.  ``first_order_date`` counts orders that yield no
    fact line.
    """
    users = lookup_users(user_lookup)
    joined = first_orders(latest).join(users, "user_id", "left")
    return joined.select(
        "user_id",
        F.coalesce(F.col("email"), F.lit(UNKNOWN_EMAIL)).alias("email"),
        parse_instant(F.col("created_at")).alias("created_at"),
        F.coalesce(F.col("country"), F.lit(UNKNOWN_COUNTRY)).alias("country"),
        "first_order_date",
    )


def dim_product(fact: DataFrame, product_lookup: DataFrame) -> DataFrame:
    """The product dimension in its declared types."""
    return conform(dim_product_uncast(fact, product_lookup), DIM_PRODUCT)


def dim_product_uncast(fact: DataFrame, product_lookup: DataFrame) -> DataFrame:
    """One row per catalogue row of each ordered sku, or one default row.

    The price is the catalogue's list price when it is a plain decimal number
    (rounded to cents), else 0.00; it is never the price on the order.
    """
    products = lookup_products(product_lookup)
    skus = fact.select("sku").distinct()
    joined = skus.join(products, "sku", "left")
    return joined.select(
        "sku",
        F.coalesce(F.col("name"), F.lit(UNKNOWN_PRODUCT)).alias("name"),
        F.coalesce(F.col("category"), F.lit(UNKNOWN_CATEGORY)).alias("category"),
        plain_decimal_to_cents(F.col("price"), dtype=WIDE_MONEY).alias("price"),
    )


def conform(df: DataFrame, schema, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project ``df`` to the declared column order and types (plus ``keep``)."""
    return df.select(
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields], *keep
    )


__all__ = [
    "DIM_PRODUCT",
    "DIM_USER",
    "FACT_ORDER",
    "column_names",
    "conform",
    "dim_product",
    "dim_product_uncast",
    "dim_user",
    "dim_user_uncast",
    "fact_order",
    "fact_order_uncast",
    "first_orders",
    "lookup_products",
    "lookup_users",
    "order_lines",
]
