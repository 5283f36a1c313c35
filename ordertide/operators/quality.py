"""Data quality: schema conformance, declared constraints, lookup coverage,
feed profiles and reject and lateness monitoring.

Checks over whole tables are written as one pass with conditional counts
(``count_if``), which Spark evaluates as a partial aggregate in every task
and a tiny final merge, so they cost one scan regardless of table size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide.functions.barrier import evaluate_once
from ordertide.functions.money import MONEY_SUM
from ordertide.schemas import NOT_NULL, PRIMARY_KEYS, TEXT_LIMITS

# Reject rate above which a landing day is flagged.
REJECT_ALERT_RATE = 0.10

# Top-level keys of an order record and the JSON kind each should have.
ORDER_FIELD_KINDS = (
    ("order_id", "string"),
    ("user_id", "string"),
    ("amount", "number"),
    ("currency", "string"),
    ("created_at", "string"),
    ("items", "array"),
    ("metadata", "object"),
)
KNOWN_ORDER_KEYS = tuple(name for name, _ in ORDER_FIELD_KINDS)


def _unpivot_one_row(row: DataFrame, names: list[str], key: str, value: str) -> DataFrame:
    """Turn a one-row frame of named counts into (key, value) rows."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return row.selectExpr(f"stack({len(names)}, {pairs}) as ({key}, {value})")


def conform_report(table_name: str, uncast: DataFrame, schema: StructType) -> DataFrame:
    """Per declared column: how many non-NULL values the declared cast turns NULL."""
    aggs = [
        F.count_if(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()).alias(
            f.name
        )
        for f in schema.fields
    ]
    counts = _unpivot_one_row(uncast.agg(*aggs), [f.name for f in schema.fields], "column_name", "nulls_from_cast")
    types = uncast.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString(), i) for i, f in enumerate(schema.fields)],
        "column_name string, declared_type string, position int",
    )
    return (
        counts.join(F.broadcast(types), "column_name")
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "declared_type",
            F.col("nulls_from_cast").cast("bigint"),
            "position",
        )
    )


def conform_schema(tables: dict[str, tuple[DataFrame, StructType]]) -> DataFrame:
    """:func:`conform_report` for several tables, in declared column order."""
    parts = [conform_report(name, df, schema) for name, (df, schema) in tables.items()]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name", "position").drop("position")


def _pk_violations(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row: the number of rows whose key occurs more than once."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("v")
    )


def constraint_audit(dim_user: DataFrame, dim_product: DataFrame, fact: DataFrame) -> DataFrame:
    """Violations of declared keys, references, not-null rules and text lengths.

    ``pk`` counts rows whose key occurs more than once; ``fk_*`` counts fact
    rows with no matching dimension row (the fact is first reduced to one row
    per key, so the anti join moves keys, not lines).
    """
    tables = {"dim_user": dim_user, "dim_product": dim_product, "fact_order": fact}
    parts: list[DataFrame] = []
    for name, df in tables.items():
        checks = [
            F.count_if(F.col(c).isNull()).alias(f"not_null_{c}") for c in NOT_NULL[name]
        ] + [
            F.count_if(F.length(c) > n).alias(f"length_{c}")
            for c, n in TEXT_LIMITS.items()
            if c in df.columns
        ]
        names = [f"not_null_{c}" for c in NOT_NULL[name]] + [
            f"length_{c}" for c in TEXT_LIMITS if c in df.columns
        ]
        scalar = _unpivot_one_row(df.agg(*checks), names, "check_name", "violations")
        pk = _pk_violations(df, PRIMARY_KEYS[name]).select(
            F.lit("pk").alias("check_name"), F.col("v").alias("violations")
        )
        parts.append(
            scalar.unionByName(pk).select(
                F.lit(name).alias("table_name"), "check_name", F.col("violations").cast("bigint")
            )
        )
    for key, dim in (("user_id", dim_user), ("sku", dim_product)):
        per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        orphans = per_key.join(dim.select(key).distinct(), key, "left_anti")
        parts.append(
            orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")).select(
                F.lit("fact_order").alias("table_name"), F.lit(f"fk_{key}").alias("check_name"), "violations"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def unknown_lookup_keys(
    latest: DataFrame, fact: DataFrame, user_lookup: DataFrame, product_lookup: DataFrame
) -> DataFrame:
    """Ordering users and ordered skus with no lookup row, with their reference counts.

    ``refs`` is the number of latest orders of the user, or of fact lines of
    the sku.  Keys match exactly.
    """
    users = (
        latest.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("refs"))
        .join(user_lookup.select("user_id").distinct(), "user_id", "left_anti")
        .select(F.lit("user").alias("kind"), F.col("user_id").alias("key_value"), "refs")
    )
    skus = (
        fact.groupBy("sku")
        .agg(F.count(F.lit(1)).alias("refs"))
        .join(product_lookup.select("sku").distinct(), "sku", "left_anti")
        .select(F.lit("sku").alias("kind"), F.col("sku").alias("key_value"), "refs")
    )
    return users.unionByName(skus)


def duplicate_lookup_keys(user_lookup: DataFrame, product_lookup: DataFrame) -> DataFrame:
    """Lookup keys delivered on more than one row: plain repeats or conflicts.

    ``n_versions`` counts distinct rows, two NULLs comparing equal (grouping
    semantics).
    """

    def one(name: str, df: DataFrame, key: str) -> DataFrame:
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        return (
            versions.groupBy(key)
            .agg(F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_versions"))
            .where(F.col("n_rows") > 1)
            .select(
                F.lit(name).alias("table_name"),
                F.col(key).alias("key_value"),
                "n_rows",
                "n_versions",
                (F.col("n_versions") > 1).alias("conflicting"),
            )
        )

    return one("user_lookup", user_lookup, "user_id").unionByName(
        one("product_lookup", product_lookup, "sku")
    )


def price_vs_catalogue(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Line prices against each positive catalogue price of the sku.

    The fact is reduced to (sku, line price, lines) before pairing, so the
    join moves distinct prices rather than lines.
    """
    prices = fact.groupBy("sku", "price").agg(F.count(F.lit(1)).alias("_n"))
    lists = dim_product.where(F.col("price") > 0).select("sku", F.col("price").alias("list_price"))
    paired = prices.join(lists, "sku")
    n = F.col("_n")
    return paired.groupBy("sku", "list_price").agg(
        F.sum(n).cast("bigint").alias("lines"),
        F.sum(F.when(F.col("price") < F.col("list_price"), n).otherwise(0)).cast("bigint").alias("below"),
        F.sum(F.when(F.col("price") == F.col("list_price"), n).otherwise(0)).cast("bigint").alias("equal"),
        F.sum(F.when(F.col("price") > F.col("list_price"), n).otherwise(0)).cast("bigint").alias("above"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def amount_line_gap(fact: DataFrame) -> DataFrame:
    """Per order with an amount: stated amount, sum of line totals and the gap."""
    per_order = fact.groupBy("order_id").agg(
        F.max("amount").alias("amount"),
        F.sum("line_total").cast(MONEY_SUM).alias("lines_total"),
    )
    return per_order.where(F.col("amount").isNotNull()).select(
        "order_id",
        "amount",
        "lines_total",
        (F.col("amount") - F.col("lines_total")).cast(MONEY_SUM).alias("gap"),
    )


def reject_rate_alert(parsed: DataFrame, threshold: float = REJECT_ALERT_RATE) -> DataFrame:
    """Daily reject rate of landed records by UTC landing date, with an alert flag.

    Uses the per-record reject reason, so no join back to the quarantine.
    """
    daily = parsed.groupBy(F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
    )
    rate = F.col("rejected") / F.col("records")
    return daily.select(
        "received_date",
        F.col("records").cast("bigint"),
        F.col("rejected").cast("bigint"),
        rate.cast("double").alias("reject_rate"),
        (rate > F.lit(threshold)).alias("alert"),
    )


def _json_kind(v: str) -> str:
    """SQL for the JSON kind of a variant field: array, object, string, number,
    boolean or null; NULL when the key is absent."""
    return (
        f"CASE WHEN {v} IS NULL THEN NULL "
        f"WHEN is_variant_null({v}) THEN 'null' "
        f"WHEN try_variant_get({v}, '$', 'array<variant>') IS NOT NULL THEN 'array' "
        f"WHEN try_variant_get({v}, '$', 'map<string,variant>') IS NOT NULL THEN 'object' "
        f"WHEN schema_of_variant({v}) = 'STRING' THEN 'string' "
        f"WHEN schema_of_variant({v}) = 'BOOLEAN' THEN 'boolean' "
        f"ELSE 'number' END"
    )


def field_quality_profile(docs: DataFrame) -> DataFrame:
    """How often each order field is absent, null, empty or of another kind.

    Considers records whose body is a JSON object; one scan, one row per field.
    """
    struct = ",".join(f"{n}:variant" for n, _ in ORDER_FIELD_KINDS)
    objs = evaluate_once(
        docs.select(
            F.expr(f"try_variant_get(try_parse_json(body), '$', 'struct<{struct}>')").alias("o")
        )
    ).where(F.col("o").isNotNull())
    kinds = objs.select(
        *[F.expr(_json_kind(f"o.{n}")).alias(f"k_{n}") for n, _ in ORDER_FIELD_KINDS],
        *[
            F.expr(
                f"(try_variant_get(o.{n}, '$', 'string') = '' AND schema_of_variant(o.{n}) = 'STRING') "
                f"OR size(try_variant_get(o.{n}, '$', 'array<variant>')) = 0"
            ).alias(f"e_{n}")
            for n, _ in ORDER_FIELD_KINDS
        ],
    )
    aggs = [F.count(F.lit(1)).alias("objects")]
    for n, kind in ORDER_FIELD_KINDS:
        k = F.col(f"k_{n}")
        aggs += [
            F.count_if(k.isNull()).alias(f"{n}__absent"),
            F.count_if(k == "null").alias(f"{n}__null_value"),
            F.count_if(F.coalesce(F.col(f"e_{n}"), F.lit(False))).alias(f"{n}__empty"),
            F.count_if(k.isNotNull() & (k != "null") & (k != kind)).alias(f"{n}__other_kind"),
        ]
    row = kinds.agg(*aggs)
    rows = [
        F.struct(
            F.lit(n).alias("field"),
            F.col("objects").alias("objects"),
            F.col(f"{n}__absent").alias("absent"),
            F.col(f"{n}__null_value").alias("null_value"),
            F.col(f"{n}__empty").alias("empty"),
            F.col(f"{n}__other_kind").alias("other_kind"),
        )
        for n, _ in ORDER_FIELD_KINDS
    ]
    out = row.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.select("field", *[F.col(c).cast("bigint") for c in ("objects", "absent", "null_value", "empty", "other_kind")])


def schema_drift_keys(docs: DataFrame, known: tuple[str, ...] = KNOWN_ORDER_KEYS) -> DataFrame:
    """Top-level keys outside the declared schema, per landing month (UTC).

    ``first_seen`` is the key's earliest landing over all months.
    """
    keys = evaluate_once(
        docs.select("received_at", F.array_distinct(F.json_object_keys("body")).alias("keys"))
    ).where(F.col("keys").isNotNull())
    extra = keys.select(
        "received_at",
        F.explode(F.array_except("keys", F.array(*[F.lit(k) for k in known]))).alias("key_name"),
    )
    monthly = extra.groupBy("key_name", F.date_format("received_at", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.min("received_at").alias("_first"),
    )
    first = monthly.groupBy("key_name").agg(F.min("_first").alias("first_seen"))
    return monthly.join(first, "key_name").select("key_name", "month", "records", "first_seen")


def late_arrivals(normalized: DataFrame) -> DataFrame:
    """How late valid records land after creation, per UTC creation date."""
    hours = (F.unix_micros("received_at") - F.unix_micros("created_at")).cast("double") / 3.6e9
    rows = normalized.select(
        F.to_date("created_at").alias("created_date"),
        hours.alias("lateness"),
        (F.to_date("received_at") > F.to_date("created_at")).alias("after_day"),
    )
    daily = rows.groupBy("created_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_if(F.col("lateness") > 24).cast("bigint").alias("late_1d"),
        F.count_if("after_day").cast("bigint").alias("late_after_day"),
        F.max("lateness").alias("max_lateness_hours"),
    )
    return daily.withColumn("p_late_1d", (F.col("late_1d") / F.col("records")).cast("double"))
