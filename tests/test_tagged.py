"""Decoding tagged items: the value table, and typed decoding against plain decoding."""

from __future__ import annotations

import json

import pytest

from marquee.operators.tagged import decode_typed, plain_item, plain_value
from marquee.plans import tagged_jobs as TJ
from marquee.schemas import lake_schema
from marquee.sources.tagged import scan_items
from tests.conftest import data_folder

VALUES = [
    ({"S": "Acción"}, "Acción"),
    ({"S": ""}, ""),
    ({"N": "-3"}, -3),
    ({"N": "10.0"}, 10.0),
    ({"N": "1E+3"}, 1000.0),
    ({"BOOL": False}, False),
    ({"NULL": True}, None),
    ({"NULL": False}, None),
    ({"L": []}, []),
    ({"M": {}}, {}),
    ({"L": [{"M": {"price": {"N": "2.5"}}}, {"NULL": True}]}, [{"price": 2.5}, None]),
    ({"L": [{"S": "a"}, {"N": "1"}]}, ["a", 1]),
    ({"M": {"S": {"S": "x"}}}, {"S": "x"}),
    ({"SS": ["a", "b"]}, {"SS": ["a", "b"]}),
    ({"NS": ["1"]}, {"NS": ["1"]}),
    ({"B": "AQI="}, {"B": "AQI="}),
]


@pytest.mark.parametrize("tagged,plain", VALUES)
def test_plain_value(tagged, plain):
    assert plain_value(tagged) == plain
    assert json.loads(plain_item(json.dumps({"a": tagged}))) == {"a": plain}


def test_undecodable_item_is_null():
    assert plain_item('{"a": {"N": "abc"}}') is None
    assert plain_item("not json") is None
    assert plain_item("[1]") is None


def test_typed_decode_of_exponents_and_nulls(spark):
    # Made-up reservation items for the test.
    items = spark.createDataFrame(
        [
            ("reservas-prod", 0, '{"reservation_id": {"S": "R1"}, "seats": {"N": "3E+0"}, "extra": {"S": "x"}}'),
            ("reservas-prod", 1, '{"reservation_id": {"NULL": false}, "seats": {"N": "2.5"}}'),
            ("reservas-dev", 1, '{"reservation_id": {"S": "R9"}, "seats": {"N": "1"}}'),
        ],
        "table_name string, segment int, item string",
    )
    rows = [tuple(r) for r in TJ.decode_entity(items, "reservas").collect()]
    assert rows == [("R1", None, None, None, None, None, 3), (None, None, None, None, None, None, None)]


@pytest.mark.parametrize("entity", ["ordenes", "reservas", "usuarios", "horarios"])
def test_typed_decode_agrees_with_plain_decode(spark, entity):
    """On every item, the typed columns equal the plain JSON's members."""
    items = spark.read.parquet(f"{data_folder('sf0.01')}/tagged_items.parquet")
    selected = scan_items(items, "prod", [entity]).orderBy("segment", "item")
    schema = lake_schema(entity)
    typed = [r.asDict(recursive=True) for r in decode_typed(selected, schema).collect()]
    plain = [json.loads(plain_item(r.item)) for r in selected.select("item").collect()]
    assert len(typed) == len(plain) > 0
    for t, p in zip(typed, plain):
        for f in schema.fields:
            want = p.get(f.name)
            if f.name == "products" and want is not None:
                want = [None if e is None else {k: e.get(k) for k in ("product_id", "name", "price")} for e in want]
            if f.dataType.simpleString() == "bigint" and isinstance(want, float):
                want = int(want) if want.is_integer() else None
            assert t[f.name] == want, (f.name, t, p)


def test_scan_selects_stage_and_entities(spark):
    rows = TJ.run_scan_typed_items(spark, data_folder("sf0.01"), stage="dev", entities=["ordenes"]).collect()
    assert rows and {r.table_name for r in rows} == {"ordenes-dev"}
    assert TJ.run_scan_typed_items(spark, data_folder("sf0.01"), stage="none").count() == 0


def test_listed_entities_are_trimmed(spark):
    from marquee.sources.tagged import source_names

    assert source_names("prod", [" ordenes ", "usuarios"]) == ["ordenes-prod", "usuarios-prod"]
    rows = TJ.run_scan_typed_items(spark, data_folder("sf0.01"), entities=[" ordenes "]).count()
    assert rows == TJ.run_scan_typed_items(spark, data_folder("sf0.01"), entities=["ordenes"]).count() > 0


def test_half_a_surrogate_pair_is_undecodable():
    from marquee.operators.tagged import plain_item

    assert plain_item('{"a": {"S": "\\ud83d"}}') is None
