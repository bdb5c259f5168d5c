"""Coercion of time text and number text, including rejected forms."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.functions import integer_from_text, number_from_text, parse_time_text

TIMES = [
    ("2024-03-01", dt.datetime(2024, 3, 1)),
    ("2024-03-01 10:00:00.123", dt.datetime(2024, 3, 1, 10, 0, 0, 123000)),
    ("2024-03-01T10:00:00Z", dt.datetime(2024, 3, 1, 10)),
    ("2024-03-01T10:00:00-05:00", dt.datetime(2024, 3, 1, 10)),
    ("2024-03-01T10:00", dt.datetime(2024, 3, 1, 10)),
    ("2024-03-01T10:00:00.123456", dt.datetime(2024, 3, 1, 10, 0, 0, 123456)),
    ("1709287200", dt.datetime(2024, 3, 1, 10)),
    ("0", dt.datetime(1970, 1, 1)),
    ("2024-3-1", None),
    ("01/03/2024", None),
    ("10:00:00", None),
    ("", None),
    (" 2024-03-01", None),
    ("2024-03-01 ", None),
    ("2024-03-01\n", None),
    ("2024-03-01 10:00\n", None),
    ("1709287200\n", None),
    ("0000-01-01", None),
    ("0001-01-01", dt.datetime(1, 1, 1)),
    ("9999-12-31T23:59:59.999999", dt.datetime(9999, 12, 31, 23, 59, 59, 999999)),
    ("253402300799", dt.datetime(9999, 12, 31, 23, 59, 59)),
    ("253402300800", None),
    ("\uff11\uff12\uff13", None),
    ("2024-02-30", None),
    ("2024-03-01T25:00:00", None),
    ("2024-03-01T10:00:60", None),
    ("2024-03-01T10:00:00.1234567", None),
    ("2024-03-01t10:00:00", None),
    ("99999999999999999999", None),
    ("ayer", None),
]


def test_time_text(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "t string")
    got = dict(df.select("t", parse_time_text("t").alias("p")).collect())
    assert got == dict(TIMES)


def test_time_text_ignores_session_zone(spark):
    df = spark.createDataFrame([("1709287200",), ("2024-03-01T10:00:00-05:00",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = [r.p for r in df.select(parse_time_text("t").alias("p")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2024, 3, 1, 10)] * 2


@pytest.mark.parametrize(
    "text,integer,number",
    [
        ("3", 3, 3.0),
        (" 3 ", 3, 3.0),
        ("-1", -1, -1.0),
        ("3.0", 3, 3.0),
        ("3.5", None, 3.5),
        ("1e3", None, 1000.0),
        ("", None, None),
        ("true", None, None),
        ("99999999999999999999", None, 1e20),
        ("12", 12, 12.0),
        ("1.5d", None, None),
        ("2f", None, None),
        ("0x1p3", None, None),
        ("inf", None, float("inf")),
        ("-Infinity", None, float("-inf")),
        ("+inf", None, float("inf")),
        ("+5", 5, 5.0),
        ("-0.0\t", 0, -0.0),
        ("\t3.00\n", 3, 3.0),
    ],
)
def test_number_text(spark, text, integer, number):
    row = spark.createDataFrame([(text,)], "t string").select(
        integer_from_text(F.col("t")).alias("i"), number_from_text(F.col("t")).alias("d")
    ).first()
    assert row.i == integer
    assert row.d == number


@pytest.mark.parametrize("text", ["nan", "NaN", "+nan", "-NAN", " nan "])
def test_nan_text(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(number_from_text(F.col("t")).alias("d")).first()
    assert row.d != row.d


def test_money_total_is_exact_for_prices(spark):
    from marquee.functions import money_total

    prices = [0.1, 0.2, 0.3, None, 19.99]
    df = spark.createDataFrame([(p,) for p in prices], "p double").repartition(3)
    assert df.agg(money_total("p")).first()[0] == 20.59
    assert spark.createDataFrame([(None,)], "p double").agg(money_total("p")).first()[0] is None


@pytest.mark.parametrize(
    "prices,want",
    [
        ([1.0, float("nan")], "nan"),
        ([1.0, float("inf")], float("inf")),
        ([float("-inf"), 2.5], float("-inf")),
        ([float("inf"), float("-inf")], "nan"),
        ([1e30, 1.0], 1e30 + 1.0),
    ],
)
def test_money_total_falls_back_for_unfit_values(spark, prices, want):
    """Values no money decimal holds give the floating sum instead of an error."""
    import math

    from marquee.functions import money_total

    got = spark.createDataFrame([(p,) for p in prices], "p double").agg(money_total("p")).first()[0]
    assert math.isnan(got) if want == "nan" else got == want


@pytest.mark.parametrize("fan_out", [True, False])
def test_revenue_is_the_exact_decimal_sum(spark, fan_out):
    """Made-up totals: tiny, huge and mixed ones, against sums of Python decimals."""
    from decimal import Decimal, localcontext

    from marquee.plans import reports as R
    from marquee.schemas import LAKE_DDL

    totals = {"T1": [1e-7], "T2": [1e15, 0.1], "T3": [1.23e23, 2.5], "T4": [0.1] * 7 + [999999.99, -3.33, 1e6 + 0.01], "T5": [None], "T6": [1e17, 0.3, -1e17], "T7": [-0.01, -12.345]}
    times = 3 if fan_out else 1
    res = spark.createDataFrame([(f"R{k}", "a@x", t, None, None, None, 1) for t in totals for k in range(3)], LAKE_DDL["reservas"])
    ords = spark.createDataFrame([("O", "a@x", t, None, p, []) for t, prices in totals.items() for p in prices], LAKE_DDL["ordenes"])
    got = {r.reservation_tenant: r.total_revenue for r in R.tenant_reservation_revenue(res, ords, fan_out).collect()}
    with localcontext(prec=80):
        want = {t: float(sum(Decimal(repr(p)) for p in prices) * times) if prices != [None] else None for t, prices in totals.items()}
    assert got == want


def test_revenue_report_with_unfit_total(spark):
    from marquee.plans import reports as R
    from marquee.schemas import LAKE_DDL

    res = spark.createDataFrame(
        [("R1", "a@x", "T1", None, None, "S1", 1), ("R2", "b@x", "T2", None, None, "S1", 1)], LAKE_DDL["reservas"]
    )
    ords = spark.createDataFrame(
        [("O1", "a@x", "T1", None, float("inf"), []), ("O2", "a@x", "T1", None, 2.0, []), ("O3", "b@x", "T2", None, 2.25, [])],
        LAKE_DDL["ordenes"],
    )
    got = {r[0]: (r[1], r[2]) for r in R.tenant_reservation_revenue(res, ords).collect()}
    assert got == {"T1": (2, float("inf")), "T2": (1, 2.25)}


@pytest.mark.parametrize("prices,total", [([4e-7] * 5, 2e-6), ([0.1] * 10 + [1e22, -1e22], 1.0), ([1e23, 1.5], 1e23), ([None], None)])
def test_money_totals_keep_small_decimals_beside_large_values(spark, prices, total):
    from marquee.functions.money import money_total

    rows = spark.createDataFrame([(p,) for p in prices], "price double")
    assert rows.agg(money_total("price")).first()[0] == total
