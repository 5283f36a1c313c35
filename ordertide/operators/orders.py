"""Order documents: parse, validate, quarantine and keep the latest version.

A landed record (``doc_id, source_file, line_no, received_at, body``) holds
one JSON text.  Bodies are parsed once into a VARIANT, so that an absent key
(SQL NULL) and an explicit JSON ``null`` stay distinguishable: an absent
``currency`` defaults to USD while a null one stays null, and an absent item
``qty`` is 0 while a null one is unusable when the amount must be rebuilt.

Each record gets at most one reject reason, decided by the first failed check
in this order:

1. ``malformed``            the body is not a JSON object;
2. ``missing_id``           ``order_id`` or ``user_id`` absent, null or empty;
3. ``missing_created_at``   ``created_at`` absent, null or empty;
4. ``invalid_created_at``   ``created_at`` in no accepted form
                            (:mod:`ordertide.functions.timeparse`);
5. ``no_items``             ``items`` absent, null or empty;
6. ``malformed``            ``items`` is not an array, an item is not an
                            object, a ``qty`` is not a whole number, a
                            ``price`` is not a number or numeric text, or the
                            amount must be rebuilt from items with a null
                            ``qty``.

Everything here is a narrow, row-local projection (no shuffle) except
:func:`latest_orders`, which shuffles once on ``order_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.barrier import evaluate_once
from ordertide.functions.money import WORK
from ordertide.functions.timeparse import parse_instant

REJECT_REASONS = (
    "malformed",
    "missing_id",
    "missing_created_at",
    "invalid_created_at",
    "no_items",
)

LANDING_COLUMNS = ("doc_id", "source_file", "line_no", "received_at")
REJECT_COLUMNS = ("doc_id", "order_id", "reject_reason", "body", "received_at", "source_file", "line_no")

_ORDER_STRUCT = (
    "struct<order_id:variant,user_id:variant,amount:variant,currency:variant,"
    "created_at:variant,items:variant,metadata:variant>"
)
_ITEM_STRUCT = "struct<sku:variant,qty:variant,price:variant>"
_WORK = WORK.simpleString()
# Usual quantities and prices fit in a long, which is much faster than the wide working type.
_USUAL_ITEMS = "array<struct<sku:string,qty:decimal(17,6),price:decimal(17,6)>>"
# Stated amounts stay whole until the warehouse cast, which reports what it loses.
_AMOUNT = "decimal(38,6)"

# Landing order of records: later landings win ties between versions.
LANDING_ORDER = ("received_at", "source_file", "line_no", "doc_id")


def _present(v: str) -> str:
    """SQL: the variant field is present and not JSON null."""
    return f"({v} IS NOT NULL AND NOT is_variant_null({v}))"


def parse_order_docs(
    docs: DataFrame, formats: Sequence[str] = (), columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse each landed record's body into typed order fields.

    Returns the landing columns plus ``body``, ``order_id``, ``user_id``,
    ``created_at_text``, ``created_at``, ``currency``, ``amount``, ``items``
    (array of ``struct<sku, qty, price, price_defaulted>``), ``promo_code``
    and ``reject_reason`` (NULL for a valid record).  ``formats`` are patterns of
    ``created_at`` that are accepted besides the usual forms.  With ``columns`` only
    these are worked out and returned; later selections can't save that work.
    """
    # Of a key that an object repeats, the last value counts.
    docs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    o = F.expr(f"try_variant_get(try_parse_json(body), '$', '{_ORDER_STRUCT}')")
    stage1 = docs.select(*LANDING_COLUMNS, "body", o.alias("_o"))

    stage2 = stage1.select(
        *LANDING_COLUMNS,
        "body",
        F.col("_o").isNotNull().alias("_is_object"),
        F.expr("try_variant_get(_o.order_id, '$', 'string')").alias("order_id"),
        F.expr("try_variant_get(_o.user_id, '$', 'string')").alias("user_id"),
        F.expr("try_variant_get(_o.created_at, '$', 'string')").alias("created_at_text"),
        # Absent currency defaults to USD; an explicit null stays null.
        F.expr(
            "CASE WHEN _o.currency IS NULL THEN 'USD' "
            "ELSE try_variant_get(_o.currency, '$', 'string') END"
        ).alias("currency"),
        F.expr(f"try_variant_get(_o.amount, '$', '{_AMOUNT}')").alias("_amount_given"),
        # Any numeric amount counts as given, also one too large for the type.
        F.expr("try_variant_get(_o.amount, '$', 'double') IS NOT NULL").alias("_amount_stated"),
        F.expr(_present("_o.items")).alias("_items_present"),
        F.col("_o.items").alias("_items_v"),
        # NULL if the items are no array; values that do not fit are NULL in it.
        F.expr(f"try_variant_get(_o.items, '$', '{_USUAL_ITEMS}')").alias("_usual"),
        F.expr("try_variant_get(_o.metadata, '$.promo', 'string')").alias("promo_code"),
    )

    # Most records state an amount, and a whole quantity and a price for every item.
    # Only the items of the others need the closer look below.
    is_usual = F.col("_amount_stated") & F.coalesce(
        F.forall("_usual", lambda e: (e["qty"] == F.floor(e["qty"])) & e["price"].isNotNull()), F.lit(False)
    )
    item = F.expr(
        "transform(transform(try_variant_get(_items_v, '$', 'array<variant>'), "
        f"x -> try_variant_get(x, '$', '{_ITEM_STRUCT}')), e -> named_struct("
        "'is_object', e IS NOT NULL,"
        "'sku', try_variant_get(e.sku, '$', 'string'),"
        "'qty_absent', e IS NOT NULL AND e.qty IS NULL,"
        f"'qty_num', try_variant_get(e.qty, '$', '{_WORK}'),"
        f"'qty_given', {_present('e.qty')},"
        f"'price_num', try_variant_get(e.price, '$', '{_WORK}'),"
        f"'price_given', {_present('e.price')}))"
    )
    stage3 = stage2.withColumn("_is_usual", is_usual).withColumn("_it", F.when(~F.col("_is_usual"), item))

    created_at = parse_instant(F.col("created_at_text"), formats)
    is_array = F.col("_usual").isNotNull()
    # An item value that cannot be used: not an object, a qty that is not a
    # whole number, or a price that is neither a number nor numeric text.
    bad_item = F.exists(
        "_it",
        lambda e: (~e["is_object"])
        | (e["qty_given"] & (e["qty_num"].isNull() | (e["qty_num"] != F.floor(e["qty_num"]))))
        | (e["price_given"] & e["price_num"].isNull()),
    )
    null_qty = F.exists("_it", lambda e: e["is_object"] & ~e["qty_absent"] & ~e["qty_given"])
    needs_backfill = ~F.col("_amount_stated")

    empty_items = (
        ~F.col("_items_present")
        | (is_array & (F.size("_usual") == 0))
        # Only items that are no array are needed as text; writing out arrays is slow.
        | (F.when(~is_array, F.expr("try_variant_get(_items_v, '$', 'string')")) == "")
    )
    reason = (
        F.when(~F.col("_is_object"), "malformed")
        .when(F.coalesce(F.col("order_id"), F.lit("")) == "", "missing_id")
        .when(F.coalesce(F.col("user_id"), F.lit("")) == "", "missing_id")
        .when(F.coalesce(F.col("created_at_text"), F.lit("")) == "", "missing_created_at")
        .when(F.col("created_at").isNull(), "invalid_created_at")
        .when(empty_items, "no_items")
        .when(~is_array, "malformed")
        .when(bad_item, "malformed")
        .when(needs_backfill & null_qty, "malformed")
    )

    usual_items = F.transform(
        "_usual",
        lambda e: F.struct(
            e["sku"].alias("sku"),
            e["qty"].cast("bigint").alias("qty"),
            e["price"].cast(WORK).alias("price"),
            F.lit(False).alias("price_defaulted"),
        ),
    )
    checked_items = F.transform(
        "_it",
        lambda e: F.struct(
            e["sku"].alias("sku"),
            # Wider than the warehouse type, whose cast reports what it loses.
            F.when(e["qty_absent"], F.lit(0))
            .otherwise(e["qty_num"].try_cast("bigint"))
            .alias("qty"),
            F.coalesce(e["price_num"], F.lit(0).cast(WORK)).alias("price"),
            (~e["price_given"]).alias("price_defaulted"),
        ),
    )
    # Amount: trusted when given (even 0 or negative); else the sum of
    # qty x price over all items, and NULL unless that sum is positive and fits.
    backfill = F.aggregate(
        "_it",
        F.lit(0).cast(_AMOUNT),
        lambda acc, e: F.try_add(
            acc,
            F.try_multiply(
                F.when(e["qty_absent"], F.lit(0).cast(WORK)).otherwise(e["qty_num"]),
                F.coalesce(e["price_num"], F.lit(0).cast(WORK)),
            ),
        ).try_cast(_AMOUNT),
    )
    amount = F.when(F.col("_amount_stated"), F.col("_amount_given")).otherwise(
        F.when(backfill > 0, backfill)
    )

    # Filters on the reject reason must not re-run the parse (see evaluate_once).
    parsed = stage3.select(
        *LANDING_COLUMNS,
        "body",
        "order_id",
        "user_id",
        "created_at_text",
        created_at.alias("created_at"),
        "currency",
        amount.alias("amount"),
        F.when(F.col("_is_usual"), usual_items).otherwise(checked_items).alias("items"),
        "promo_code",
        reason.alias("reject_reason"),
    )
    return evaluate_once(parsed if columns is None else parsed.select(*columns))


def rejected_orders(parsed: DataFrame) -> DataFrame:
    """The quarantine: one row per rejected record with its reason."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS)


def normalize_orders(parsed: DataFrame, since: Column | None = None) -> DataFrame:
    """Valid records, typed; optionally only those created at or after ``since``.

    Records cut by ``since`` are valid, so they are neither kept nor rejects.
    """
    valid = parsed.where(F.col("reject_reason").isNull())
    if since is not None:
        valid = valid.where(F.col("created_at") >= since)
    return valid.select(
        *LANDING_COLUMNS,
        "order_id",
        "user_id",
        "amount",
        "currency",
        "created_at",
        "items",
        "promo_code",
    )


def version_order(*, descending: bool = True) -> list[Column]:
    """Ordering of versions of one order: created_at, then landing order."""
    cols = ["created_at", *LANDING_ORDER]
    return [F.col(c).desc() if descending else F.col(c).asc() for c in cols]


def latest_orders(normalized: DataFrame) -> DataFrame:
    """Keep each order's latest version.

    The latest version has the greatest ``created_at``; among equal times the
    record that landed last (``received_at``, ``source_file``, ``line_no``)
    wins, so exact re-deliveries and same-second restatements resolve
    deterministically.  Planned as a row_number top-1, which Spark limits on
    both sides of the shuffle (``WindowGroupLimit``), so a hot ``order_id``
    ships at most one row per map task.
    """
    w = Window.partitionBy("order_id").orderBy(*version_order())
    return (
        normalized.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )
