"""Properties checked on generated rows against brute-force Python statements."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marquee.operators.split import split_children
from marquee.plans import reports as R
from marquee.schemas import LAKE_DDL
from tests.conftest import data_folder

EMAILS = st.sampled_from(["a@x", "b@x", "A@x", "a@x "])
TENANTS = st.sampled_from(["T1", "T2"])
PRICES = st.one_of(st.none(), st.integers(0, 5000).map(lambda c: c / 100))

reservation = st.tuples(st.one_of(st.none(), st.sampled_from(["R1", "R2", "R3"])), EMAILS, TENANTS)
order = st.tuples(st.sampled_from(["O1", "O2"]), EMAILS, TENANTS, PRICES)
SETTINGS = settings(max_examples=25, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])


def pairs_by_tenant(reservations, orders, fan_out=True):
    """The revenue report by forming every pair (or qualifying row) in Python."""
    out = defaultdict(lambda: [0, None])
    for rid, email, tenant in reservations:
        for _, o_email, o_tenant, price in orders:
            if (email, tenant) == (o_email, o_tenant):
                row = out[tenant]
                row[0] += rid is not None
                if price is not None:
                    row[1] = (row[1] or Decimal(0)) + Decimal(repr(price))
    if not fan_out:
        out = defaultdict(lambda: [0, None])
        both = {(e, t) for _, e, t in reservations} & {(e, t) for _, e, t, _ in orders}
        for rid, email, tenant in reservations:
            if (email, tenant) in both:
                out[tenant][0] += rid is not None
        for _, email, tenant, price in orders:
            if (email, tenant) in both:
                out[tenant]
                if price is not None:
                    out[tenant][1] = (out[tenant][1] or Decimal(0)) + Decimal(repr(price))
    return {t: (n, None if s is None else float(s)) for t, (n, s) in out.items()}


@SETTINGS
@given(st.lists(reservation, max_size=8), st.lists(order, max_size=8), st.booleans())
def test_revenue_without_pairs_equals_pairs(spark, reservations, orders, fan_out):
    res = spark.createDataFrame(
        [(rid, e, t, None, None, "S1", 1) for rid, e, t in reservations], LAKE_DDL["reservas"]
    )
    ords = spark.createDataFrame([(oid, e, t, None, p, []) for oid, e, t, p in orders], LAKE_DDL["ordenes"])
    got = {r[0]: (r[1], r[2]) for r in R.tenant_reservation_revenue(res, ords, fan_out=fan_out).collect()}
    assert got == pairs_by_tenant(reservations, orders, fan_out)


element = st.one_of(st.none(), st.tuples(st.one_of(st.none(), st.sampled_from(["P1", "P2"])), st.just("n"), PRICES))
products = st.one_of(st.none(), st.lists(element, max_size=4))


@SETTINGS
@given(st.lists(products, max_size=6))
def test_children_and_sales_follow_array_sizes(spark, arrays):
    ords = spark.createDataFrame([(f"O{i}", "a@x", "T1", None, 1.0, a) for i, a in enumerate(arrays)], LAKE_DDL["ordenes"])
    non_null = sum(sum(e is not None for e in a) for a in arrays if a)
    all_elements = sum(len(a) for a in arrays if a)
    assert split_children(ords, "order_id", "products").count() == non_null
    assert R.order_details(ords).count() == all_elements
    sales = R.product_sales(ords).collect()
    assert sum(r.cantidad_vendida for r in sales) == all_elements


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize(
    "job",
    [
        R.run_order_details,
        R.run_product_sales,
        R.run_best_selling_products,
        R.run_reservations_with_movies,
        R.run_user_purchase_history,
        R.run_showing_availability,
        R.run_tenant_reservation_revenue,
        R.run_showing_occupancy,
        R.run_guest_orders,
        R.run_daily_tenant_sales,
    ],
    ids=lambda j: j.__name__,
)
def test_report_plans_stay_in_the_jvm(spark, job):
    plan = job(spark, data_folder("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)
    # Stages compiled by whole-stage code generation print as "*(n)".
    assert "*(" in plan or "AdaptiveSparkPlan" in plan


PIECES = st.sampled_from(
    ["2024", "0000", "1970", "9999", "-", "02", "13", "29", "31", "00", "T", " ", ":", "59", "60", "24", ".", "5",
     "123456", "1234567", "Z", "+05:00", "-5:00", "\n", "1709287200", "7"]
)


def plain_time(text):
    """The time-text rule restated with Python's datetime, digits ASCII only."""
    import datetime as dt
    import re

    m = re.fullmatch(
        r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(?:Z|[+-]\d{2}:\d{2})?)?", text, re.ASCII
    )
    if m:
        y, mo, d, h, mi, s, f = m.groups()
        try:
            return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), int((f or "0").ljust(6, "0")))
        except ValueError:
            return None
    if re.fullmatch(r"\d+", text, re.ASCII) and int(text) <= 253402300799:
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(text))
    return None


@settings(max_examples=10, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(PIECES, min_size=1, max_size=9).map("".join), min_size=50, max_size=200))
def test_time_rule_on_generated_text(spark, texts):
    import duckdb

    from marquee.functions.time_text import duckdb_time_text, parse_time_text

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_time_text("t").alias("p")).collect()]
    con = duckdb.connect()
    duck = [r[0] for r in con.execute(f"SELECT {duckdb_time_text('t')} FROM (SELECT unnest(?) AS t)", [texts]).fetchall()]
    assert got == [plain_time(t) for t in texts]
    assert sorted(map(str, duck)) == sorted(map(str, got))


def _tagged_text(value):
    """A made-up tagged value for a plain text value (None as the NULL tag)."""
    return {"NULL": True} if value is None else {"S": value}


NUMBER_TEXT = st.one_of(
    st.integers(-10**6, 10**6).map(str),
    st.integers(0, 10**5).map(lambda c: f"{c / 100}"),
    st.integers(1, 99).map(lambda m: f"{m / 10}E+1"),
)
ELEMENT = st.one_of(
    st.just({"NULL": True}),
    st.fixed_dictionaries(
        {"product_id": st.one_of(st.none(), st.sampled_from(["P1", "P2"])).map(_tagged_text), "price": NUMBER_TEXT.map(lambda n: {"N": n})},
        optional={"name": st.sampled_from(["Popcorn", "Té", ""]).map(_tagged_text), "extra": st.just({"SS": ["a"]})},
    ).map(lambda m: {"M": m}),
)
ORDER_ITEM = st.fixed_dictionaries(
    {"order_id": st.sampled_from(["O1", "O2"]).map(_tagged_text)},
    optional={
        "email": st.one_of(st.none(), st.just("a@x")).map(_tagged_text),
        "total_price": NUMBER_TEXT.map(lambda n: {"N": n}),
        "products": st.lists(ELEMENT, max_size=4).map(lambda xs: {"L": xs}),
        "note": st.just({"B": "AAE="}),
    },
)


@settings(max_examples=10, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ORDER_ITEM, min_size=1, max_size=30))
def test_typed_decoding_agrees_with_plain_decoding(spark, orders):
    """Typed order columns equal the members of the plain decoding of the same items."""
    import json

    from marquee.operators.tagged import decode_typed, plain_item
    from marquee.schemas import lake_schema

    texts = [json.dumps(o, ensure_ascii=False) for o in orders]
    items = spark.createDataFrame([("ordenes-prod", 0, t) for t in texts], "table_name string, segment int, item string")
    typed = [r.asDict(recursive=True) for r in decode_typed(items, lake_schema("ordenes")).collect()]
    for t, text in zip(typed, texts):
        plain = json.loads(plain_item(text))
        assert t["order_id"] == plain.get("order_id")
        assert t["email"] == plain.get("email")
        assert t["total_price"] == (None if plain.get("total_price") is None else float(plain["total_price"]))
        want = plain.get("products")
        if want is not None:
            want = [
                None if e is None else {"product_id": e.get("product_id"), "name": e.get("name"), "price": float(e["price"])}
                for e in want
            ]
        assert t["products"] == want


def test_hot_account_is_split_and_counted_once(spark):
    """One made-up box-office account holds a third of the orders.

    With broadcasting off and a low skew threshold, adaptive execution
    splits the hot partition of the purchase-history join; the revenue
    report reduces the hot account to one row per side before joining, and
    both give the brute-force results.
    """
    from pyspark.sql import functions as F

    orders = spark.range(30000).select(
        F.concat(F.lit("O"), F.col("id").cast("string")).alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.lit("box@office")).otherwise(F.concat(F.lit("u"), (F.col("id") % 997).cast("string"), F.lit("@x"))).alias("email"),
        F.lit("T1").alias("tenant_id"),
        F.lit(None).cast("string").alias("created_at"),
        (F.col("id") % 50 + 0.25).alias("total_price"),
        F.array().cast("array<struct<product_id:string,name:string,price:double>>").alias("products"),
    ).repartition(8)
    users = spark.createDataFrame([("box@office", "T1", "Box", None)] + [(f"u{i}@x", "T1", "U", None) for i in range(997)], LAKE_DDL["usuarios"])
    reservations = spark.createDataFrame([("R1", "box@office", "T1", None, None, "S1", 1), ("R2", "u1@x", "T1", None, None, "S1", 1)], LAKE_DDL["reservas"])
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        history = R.user_purchase_history(users, orders)
        assert len(history.collect()) == 30000
        plan = history._jdf.queryExecution().executedPlan().toString()
        assert "isSkewJoin=true" in plan or "skew=true" in plan
        revenue = {r[0]: (r[1], r[2]) for r in R.tenant_reservation_revenue(reservations, orders).collect()}
        rows = [(r.email, r.total_price) for r in orders.select("email", "total_price").collect()]
        hot = [p for e, p in rows if e == "box@office"]
        one = [p for e, p in rows if e == "u1@x"]
        total = sum(Decimal(repr(p)) for p in hot + one)
        assert revenue == {"T1": (len(hot) + len(one), float(total))}
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


NUMBER_PIECES = st.sampled_from(
    [" ", "\t", "+", "-", "0", "3", "12", "007", ".", "0", "00", "5", "e", "E", "+", "-", "2", "nan", "inf", "Infinity",
     "d", "f", "x", "9223372036854775807", "9223372036854775808"]
)


def plain_integer(text):
    """Integer text rule restated: spaces, sign, digits, an all-zero fraction; 64 bits."""
    import re

    m = re.fullmatch(r"[ \t\n\r\f\v]*([+-]?\d+)(\.0+)?[ \t\n\r\f\v]*", text, re.ASCII)
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2**63) <= value < 2**63 else None


def plain_number(text):
    """Number text rule restated: decimal or exponent form, nan and inf words."""
    import re

    body = r"[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|nan|inf|infinity)"
    if not re.fullmatch(rf"[ \t\n\r\f\v]*{body}[ \t\n\r\f\v]*", text, re.ASCII | re.IGNORECASE):
        return None
    return float(text.strip())


@settings(max_examples=10, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(NUMBER_PIECES, min_size=1, max_size=5).map("".join), min_size=50, max_size=200))
def test_number_rules_on_generated_text(spark, texts):
    import math

    from pyspark.sql import functions as F

    from marquee.functions import integer_from_text, number_from_text

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(integer_from_text(F.col("t")).alias("i"), number_from_text(F.col("t")).alias("d")).collect()
    for text, row in zip(texts, rows):
        assert row.i == plain_integer(text), text
        want = plain_number(text)
        assert (row.d is None and want is None) or (math.isnan(want) and math.isnan(row.d)) or row.d == want, text


TEXTS = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('aZé"\\\n\t,{}[]: ñ€😀')), max_size=6))
JSON_PRICES = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))
JSON_ELEMENT = st.one_of(st.none(), st.tuples(TEXTS, TEXTS, JSON_PRICES))


@settings(max_examples=15, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.lists(JSON_ELEMENT, max_size=4)), min_size=1, max_size=20))
def test_products_json_text_round_trip(spark, arrays):
    """Arrays without null elements come back from their JSON text unchanged; others parse to null."""
    from marquee.operators.nested import parse_json_objects, to_json_text
    from marquee.schemas import PRODUCT_ELEMENT

    df = spark.createDataFrame([(i, a) for i, a in enumerate(arrays)], "i int, products array<struct<product_id:string,name:string,price:double>>")
    back = dict(
        (r.i, r.p)
        for r in df.select("i", parse_json_objects(to_json_text("products"), PRODUCT_ELEMENT).alias("p")).collect()
    )
    for i, a in enumerate(arrays):
        got = back[i]
        if a is None or any(e is None for e in a):
            assert got is None
        else:
            assert [tuple(e) for e in got] == [tuple(e) for e in a]
