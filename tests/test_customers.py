"""Jobs across tables against their DuckDB statements, and on small made-up rows."""

from __future__ import annotations

import itertools
import random

import pytest

from marquee.plans import customers as C
from marquee.plans import references as B
from marquee.schemas import LAKE_DDL
from tests.conftest import assert_same_rows

CASES = [
    (C.run_customer_profiles, C.CUSTOMER_PROFILES_SQL),
    (C.run_order_revenue_by_showing, C.ORDER_REVENUE_BY_SHOWING_SQL),
    (B.run_broken_references, B.BROKEN_REFERENCES_SQL),
    (B.run_products_bought_together, B.PRODUCTS_BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, lake, job, sql):
    folder, con = lake
    assert_same_rows(job(spark, folder), con.execute(sql).fetchall())


def test_orders_go_with_the_next_showing(spark):
    """Made-up times: ties, the same moment, later days and nothing ahead."""
    shown = [("S9", "2024-03-01T20:00"), ("S2", "2024-03-01T20:00"), ("S1", "2024-03-05"), ("S3", "not a time"), (None, "2024-03-02")]
    res = spark.createDataFrame([("R", "a", "T", t, None, s, 1) for s, t in shown] * 2, LAKE_DDL["reservas"])
    made = ["2024-03-01T20:00", "2024-03-01", "2024-03-01T20:01", "2024-03-04T23:00", "2024-03-05T00:00:01", "2023-01-01", None]
    ords = spark.createDataFrame([("O", "a", "T", t, 0.1, []) for t in made] + [("O", "b", "T", made[0], 1.0, [])], LAKE_DDL["ordenes"])
    got = sorted(map(tuple, C.order_revenue_by_showing(ords, res).collect()))
    assert got == [("T", "S1", 2, 0, 0.2), ("T", "S2", 3, 2, 0.3)]


def test_pairs_of_large_orders_are_all_found(spark):
    draws = random.Random(1)
    orders = [[f"p{draws.randrange(40)}" for _ in range(n)] for n in (1, 2, 9, 30, 60, 60)]
    rows = spark.createDataFrame([("O", "a", None, None, 1.0, [(p, None, None) for p in o]) for o in orders], LAKE_DDL["ordenes"])
    want = {}
    for order in orders:
        for pair in itertools.combinations(sorted(set(order)), 2):
            want[pair] = want.get(pair, 0) + 1
    got = B.products_bought_together(rows, block=4).collect()
    assert {(r.product_a, r.product_b): r.orders_together for r in got} == want and len(got) == len(want)


def test_references_between_empty_tables(spark):
    empty = {e: spark.createDataFrame([], ddl) for e, ddl in LAKE_DDL.items()}
    assert sorted(map(tuple, B.broken_references(empty).collect())) == sorted((r, 0, 0, 0, 0, 0, 0) for r in B.REFERENCES)
