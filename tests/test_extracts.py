"""Extracts, JSON text of nested columns and tagged-item jobs against DuckDB statements."""

from __future__ import annotations

import json

import pytest

from marquee.plans import extracts as X
from marquee.plans import lake_jobs as L
from marquee.plans import reports as R
from marquee.plans import tagged_jobs as TJ
from tests.conftest import assert_same_rows

CASES = [
    (X.run_extract_users, X.EXTRACT_USERS_SQL),
    (X.run_extract_products, X.EXTRACT_PRODUCTS_SQL),
    (X.run_extract_movies, X.EXTRACT_MOVIES_SQL),
    (X.run_extract_showings, X.EXTRACT_SHOWINGS_SQL),
    (X.run_extract_reservations, X.EXTRACT_RESERVATIONS_SQL),
    (X.run_split_parent_child, X.SPLIT_PARENT_CHILD_SQL),
    (X.run_parse_json_column, X.PARSE_JSON_COLUMN_SQL),
    (L.run_scan_lake_table, L.SCAN_LAKE_TABLE_SQL),
    (TJ.run_scan_typed_items, TJ.SCAN_TYPED_ITEMS_SQL),
    (TJ.run_decode_typed_reservations, TJ.DECODE_TYPED_RESERVATIONS_SQL),
    (TJ.run_decode_typed_items, TJ.DECODE_TYPED_ITEMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, lake, job, sql):
    folder, con = lake
    assert_same_rows(job(spark, folder), con.execute(sql).fetchall())


def _parsed(text):
    return None if text is None else json.loads(text)


def _stored(products):
    if products is None:
        return None
    return [None if e is None else {"product_id": e[0], "name": e[1], "price": float(e[2]) if e[2] is not None else None} for e in products]


def test_json_text_parses_to_stored_arrays(spark, lake):
    """nested_to_json and extract_orders write every element as an object with explicit nulls."""
    folder, con = lake
    want = {}
    for oid, products in con.execute(
        "SELECT order_id, list_transform(products, lambda e: row(e.product_id, e.name, e.price)) FROM ordenes"
    ).fetchall():
        want.setdefault(oid, []).append(_stored(products))
    got = {}
    for r in X.run_nested_to_json(spark, folder).collect():
        got.setdefault(r.order_id, []).append(_parsed(r.products))
    key = json.dumps
    assert {k: sorted(map(key, v)) for k, v in got.items()} == {k: sorted(map(key, v)) for k, v in want.items()}
    extract = X.run_extract_orders(spark, folder)
    assert extract.columns == ["order_id", "tenant_id", "email", "total_price", "created_at", "products"]
    assert sorted(key(_parsed(r.products)) for r in extract.collect()) == sorted(key(p) for v in want.values() for p in v)


def test_tagged_best_sellers_equal_decoded_report(spark, lake):
    """Best sellers straight from tagged items equal the report over the decoded tables."""
    folder, _ = lake
    items = spark.read.parquet(f"{folder}/tagged_items.parquet")
    orders = TJ.decode_entity(items, "ordenes")
    catalog = TJ.decode_entity(items, "productos")
    assert_same_rows(
        TJ.run_tagged_to_best_sellers(spark, folder),
        R.best_selling_products(R.product_sales(orders), catalog).collect(),
    )
