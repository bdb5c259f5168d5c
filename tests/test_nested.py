"""Nested products to JSON text and back, and the parent/child split."""

from __future__ import annotations

import json

from marquee.operators.nested import parse_json_objects, to_json_text
from marquee.operators.split import split_children
from marquee.schemas import LAKE_DDL, PRODUCT_ELEMENT

PARSED = [
    ('[{"product_id":"P1","name":"x","price":2.5}]', [("P1", "x", 2.5)]),
    ("[]", []),
    ("{}", []),
    ("", []),
    ('[{"product_id":"P1"},{"product_id":"P1","order_id":"X"}]', [("P1", None, None), ("P1", None, None)]),
    ('[{"product_id":"P1","price":1E+3}]', [("P1", None, 1000.0)]),
    ('[{"name":"x"}]', [(None, "x", None)]),
    ('{"product_id":"P1"}', None),
    ('[["P1"]]', None),
    ("[null]", None),
    ('[{"product_id":7}]', None),
    ('[{"product_id":"P1","price":"2"}]', None),
    ("null", None),
    ("[{", None),
    (None, None),
]


def test_parse_json_objects(spark):
    df = spark.createDataFrame([(t,) for t, _ in PARSED], "t string")
    rows = df.select("t", parse_json_objects("t", PRODUCT_ELEMENT).alias("p")).collect()
    got = {r.t: None if r.p is None else [tuple(e) for e in r.p] for r in rows}
    assert got == dict(PARSED)


def test_json_text_keeps_nulls_and_objects(spark):
    # Made-up orders for the test: a null element, a null field, an empty and a null array.
    orders = spark.createDataFrame(
        [("O1", "a", "T1", None, 1.0, [("P1", "Café", None), None]), ("O2", "b", "T1", None, 0.0, []), ("O3", "c", "T1", None, 0.0, None)],
        LAKE_DDL["ordenes"],
    )
    rows = dict(orders.select("order_id", to_json_text("products").alias("j")).collect())
    assert json.loads(rows["O1"]) == [{"product_id": "P1", "name": "Café", "price": None}, None]
    assert rows["O2"] == "[]"
    assert rows["O3"] is None
    back = orders.select("order_id", parse_json_objects(to_json_text("products"), PRODUCT_ELEMENT).alias("p"))
    got = {r.order_id: r.p for r in back.collect()}
    assert got["O2"] == [] and got["O3"] is None
    # A null element does not make an array of objects.
    assert got["O1"] is None


def test_split_children(spark):
    # Made-up orders for the test, with a repeated element, a null element and empty arrays.
    orders = spark.createDataFrame(
        [
            ("O1", "a", "T1", None, 1.0, [("P1", "x", 1.0), ("P1", "x", 1.0), None]),
            ("O2", "a", "T1", None, 1.0, []),
            ("O3", "a", "T1", None, 1.0, None),
            ("O1", "a", "T1", None, 1.0, [("P2", None, None)]),
        ],
        LAKE_DDL["ordenes"],
    )
    rows = sorted(tuple(r) for r in split_children(orders, "order_id", "products").collect())
    assert rows == [("O1", "P1", "x", 1.0), ("O1", "P1", "x", 1.0), ("O1", "P2", None, None)]


def test_split_overwrites_child_key(spark):
    df = spark.createDataFrame(
        [("O1", [("X", "P1")])], "order_id string, products array<struct<order_id:string,product_id:string>>"
    )
    assert [tuple(r) for r in split_children(df, "order_id", "products").collect()] == [("O1", "P1")]


def test_split_is_narrow(spark):
    df = spark.createDataFrame([("O1", [("P1", "x", 1.0)])], "order_id string, products " + LAKE_DDL["ordenes"].split("products ")[1])
    plan = split_children(df, "order_id", "products")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
