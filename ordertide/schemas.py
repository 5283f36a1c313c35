"""Declared schemas: landed records, lookups and the warehouse tables.

Column order is part of each contract.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ORDER_DOCS = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("source_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("received_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

USER_LOOKUP = StructType(
    [StructField(c, StringType()) for c in ("user_id", "email", "created_at", "country")]
)
USER_DELIVERIES = StructType(
    [StructField("row_id", LongType()), StructField("delivered_at", TimestampType()), *USER_LOOKUP.fields]
)
PRODUCT_LOOKUP = StructType(
    [StructField(c, StringType()) for c in ("sku", "name", "category", "price")]
)

DIM_USER = StructType(
    [
        StructField("user_id", StringType()),
        StructField("email", StringType()),
        StructField("created_at", TimestampType()),
        StructField("country", StringType()),
        StructField("first_order_date", TimestampType()),
    ]
)

DIM_PRODUCT = StructType(
    [
        StructField("sku", StringType()),
        StructField("name", StringType()),
        StructField("category", StringType()),
        StructField("price", DecimalType(12, 2)),
    ]
)

FACT_ORDER = StructType(
    [
        StructField("order_id", StringType()),
        StructField("user_id", StringType()),
        StructField("sku", StringType()),
        StructField("qty", IntegerType()),
        StructField("price", DecimalType(12, 2)),
        StructField("line_total", DecimalType(12, 2)),
        StructField("amount", DecimalType(12, 2)),
        StructField("currency", StringType()),
        StructField("order_date", DateType()),
        StructField("order_year", IntegerType()),
        StructField("order_month", IntegerType()),
        StructField("order_day", IntegerType()),
        StructField("created_at", TimestampType()),
        StructField("promo_code", StringType()),
    ]
)

REJECTED_ORDERS = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("order_id", StringType()),
        StructField("reject_reason", StringType()),
        StructField("body", StringType()),
        StructField("received_at", TimestampType()),
    ]
)

# Quarantined records as stored, by month of landing.
QUARANTINE = StructType(
    [
        *REJECTED_ORDERS.fields,
        StructField("source_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("received_month", StringType()),
    ]
)

# The stored version of each order, by order date.
ORDER_VERSIONS = StructType(
    [
        StructField("order_id", StringType()),
        StructField("user_id", StringType()),
        StructField("created_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("source_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("doc_id", LongType()),
        StructField("order_date", DateType()),
    ]
)

RUN_STATE = StructType(
    [
        StructField("last_processed_date", DateType()),
        StructField("last_run", TimestampType()),
        StructField("run_id", StringType()),
    ]
)

RUN_METRICS = StructType(
    [
        StructField("run_id", StringType()),
        StructField("metric", StringType()),
        StructField("value", LongType()),
    ]
)

# Warehouse tables and their declared schemas.
WAREHOUSE = {"dim_user": DIM_USER, "dim_product": DIM_PRODUCT, "fact_order": FACT_ORDER}

# Declared maximum text lengths of warehouse columns.
TEXT_LIMITS = {
    "user_id": 64,
    "sku": 64,
    "order_id": 64,
    "email": 255,
    "name": 255,
    "category": 100,
    "promo_code": 100,
    "country": 8,
    "currency": 8,
}

# Declared primary keys, references and not-null columns.
PRIMARY_KEYS = {"dim_user": ("user_id",), "dim_product": ("sku",), "fact_order": ("order_id", "sku")}
NOT_NULL = {
    "dim_user": ("user_id",),
    "dim_product": ("sku",),
    "fact_order": ("order_id", "user_id", "sku"),
}

BOOLEAN = BooleanType()


def column_names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
