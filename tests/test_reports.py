"""Reports against their DuckDB statements, over whole test tables."""

from __future__ import annotations

import pytest

from marquee.plans import reports as R
from tests.conftest import assert_same_rows

CASES = [
    (R.run_daily_tenant_sales, R.DAILY_TENANT_SALES_SQL),
    (R.run_showing_occupancy, R.SHOWING_OCCUPANCY_SQL),
    (R.run_guest_orders, R.GUEST_ORDERS_SQL),
    (R.run_tenant_price_drift, R.TENANT_PRICE_DRIFT_SQL),
    (R.run_monthly_best_sellers, R.MONTHLY_BEST_SELLERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, lake, job, sql):
    folder, con = lake
    assert_same_rows(job(spark, folder), con.execute(sql).fetchall())


def test_best_sellers_sorted_by_tenant_then_units(spark, lake):
    folder, _ = lake
    rows = R.run_best_selling_products(spark, folder).collect()
    keys = [(r.tenant_id is None, r.tenant_id or "", -r.cantidad_vendida) for r in rows]
    assert keys == sorted(keys)


def test_revenue_never_forms_pairs(spark):
    """The fan-out report joins one row per user and tenant on each side."""
    from tests.conftest import data_folder

    df = R.run_tenant_reservation_revenue(spark, data_folder("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert plan.count("HashAggregate") >= 3


def test_price_drift_on_odd_rows(spark):
    """Made-up orders and catalog: repeated listings, unlisted and unpriced products."""
    from marquee.schemas import LAKE_DDL

    ords = spark.createDataFrame(
        [
            ("O1", "a@x", "T1", None, 1.0, [("P1", "n", 9.0), ("P1", "n", 10.0), ("P2", "n", None), None]),
            ("O2", "a@x", "T1", None, 1.0, [("P1", "n", 12.5), ("P9", "n", 1.0), (None, "n", 3.0)]),
            ("O3", "b@x", "T2", None, 1.0, [("P1", "n", 10.0)]),
        ],
        LAKE_DDL["ordenes"],
    )
    catalog = spark.createDataFrame(
        [("P1", "T1", "d", "n", 10.0), ("P1", "T1", "d", "n", 11.0), ("P2", "T1", "d", "n", 4.0), ("P1", "T3", "d", "n", 1.0)],
        LAKE_DDL["productos"],
    )
    got = {(r.tenant_id, r.product_id): tuple(r)[2:] for r in R.tenant_price_drift(ords, catalog).collect()}
    assert got == {
        ("T1", "P1"): (3, 3, 31.5, 10.0, 30.0, 1.5, 1, 1),
        ("T1", "P2"): (1, 0, 0.0, 4.0, 0.0, 0.0, 0, 0),
    }


def test_monthly_ranks_share_ties(spark):
    from marquee.schemas import LAKE_DDL

    ords = spark.createDataFrame(
        [
            ("O1", "a@x", "T1", "2024-03-05", 1.0, [("P1", "n", 1.0), ("P2", "n", 2.0)]),
            ("O2", "a@x", "T1", "2024-03-20T10:00:00Z", 1.0, [("P3", "n", 1.0), ("P3", "n", 1.0)]),
            ("O3", "a@x", "T1", "not a time", 1.0, [("P1", "n", 1.0)]),
        ],
        LAKE_DDL["ordenes"],
    )
    got = {(str(r.order_month), r.product_id): (r.units, r.sales_rank) for r in R.monthly_best_sellers(ords).collect()}
    assert got == {
        ("2024-03-01", "P3"): (2, 1),
        ("2024-03-01", "P1"): (1, 2),
        ("2024-03-01", "P2"): (1, 2),
        ("None", "P1"): (1, 1),
    }
