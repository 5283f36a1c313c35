import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ordertide.functions import null_if_missing, parse_instant, plain_decimal_to_cents, to_cents

UTC = dt.timezone.utc


def test_missing_tokens_exact_match(spark):
    df = spark.createDataFrame(
        [("NA",), ("na",), (" NA",), ("",), ("null",), ("NULL",), ("nan",), ("US",), (None,), ("n/a",)],
        "v string",
    )
    got = [r[0] for r in df.select(null_if_missing(F.col("v"))).collect()]
    assert got == [None, "na", " NA", None, None, None, None, "US", None, None]


def test_instant_forms(spark):
    texts = [
        "2025-01-01T00:13:04Z",
        "2025-01-01T13:01:42.592Z",
        "2025-01-01T06:18:41-05:00",
        "2025-01-01 08:07:59",
        "2025-01-01T10:00:19+02:00",
        "2025-01-01T21:00:54.950121+00:00",
        "2025-01-03",
        "2024-03-05T23:30:00-05:00",
        "NaT",
        "yesterday",
        "04/11/2025 07:16",
        "2025-13-45T25:61:00Z",
        "2025-02-30",
        "",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_instant(F.col("t"))).collect()]
    expected = [
        dt.datetime(2025, 1, 1, 0, 13, 4),
        dt.datetime(2025, 1, 1, 13, 1, 42, 592000),
        dt.datetime(2025, 1, 1, 11, 18, 41),
        dt.datetime(2025, 1, 1, 8, 7, 59),
        dt.datetime(2025, 1, 1, 8, 0, 19),
        dt.datetime(2025, 1, 1, 21, 0, 54, 950121),
        dt.datetime(2025, 1, 3),
        dt.datetime(2024, 3, 6, 4, 30),
        None, None, None, None, None, None, None,
    ]
    assert got == expected


def test_instant_parse_ignores_session_zone(spark):
    df = spark.createDataFrame([("2025-01-01 08:07:59",), ("2025-01-03",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
    try:
        got = [r[0] for r in df.select(F.unix_seconds(parse_instant(F.col("t")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [
        int(dt.datetime(2025, 1, 1, 8, 7, 59, tzinfo=UTC).timestamp()),
        int(dt.datetime(2025, 1, 3, tzinfo=UTC).timestamp()),
    ]


def test_cents_round_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("2.675"),), (Decimal("-2.675"),), (Decimal("0.005"),), (Decimal("1.004"),), (None,)],
        "v decimal(20,6)",
    )
    got = [r[0] for r in df.select(to_cents(F.col("v"))).collect()]
    assert got == [Decimal("2.68"), Decimal("-2.68"), Decimal("0.01"), Decimal("1.00"), None]


def test_cents_overflow_is_null(spark):
    df = spark.createDataFrame([(Decimal("12345678901.00"),)], "v decimal(20,2)")
    assert df.select(to_cents(F.col("v"))).first()[0] is None


def test_plain_decimal_prices(spark):
    texts = ["60.00", "60", "19,99", "$19.99", "N/A", "", None, "-3.5", "1e2", "12.345", " 5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(plain_decimal_to_cents(F.col("t"))).collect()]
    assert got == [
        Decimal("60.00"), Decimal("60.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"),
        Decimal("0.00"), Decimal("0.00"), Decimal("-3.50"), Decimal("100.00"), Decimal("12.35"),
        Decimal("0.00"),
    ]
