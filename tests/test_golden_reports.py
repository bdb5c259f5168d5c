"""Reports over a small hand-made lake whose answers were worked out by hand.

The rows are made up for the test: two tenants share a user email, a
product id and a movie id; a showing, a reservation and an order point at
nothing; a user has no orders and an order has no user.
"""

from __future__ import annotations

import pytest

from marquee.plans import reports as R
from marquee.schemas import LAKE_DDL
from tests.conftest import assert_same_rows

D0, D1, D2 = "2024-01-01T09:00:00", "2024-03-01T18:00:00", "2024-03-02T20:00:00"
A, B, C, Z = "a@example.com", "b@example.com", "c@example.com", "z@example.com"


@pytest.fixture(scope="module")
def golden(spark):
    def frame(name, rows):
        return spark.createDataFrame(rows, LAKE_DDL[name])

    return {
        "usuarios": frame(
            "usuarios",
            [(A, "T1", "Ana", D0), (A, "T2", "Ana", D0), (B, "T1", "Íñigo", D0), (C, "T3", "Cris", D0)],
        ),
        "productos": frame(
            "productos",
            [
                ("P1", "T1", "Large", "Popcorn", 6.0),
                ("P1", "T2", "Large", "Canchita", 7.0),
                ("P2", "T1", "Cold", "Soda", 3.0),
                ("P3", "T1", "Hot", "Nachos", 8.0),
            ],
        ),
        "peliculas": frame(
            "peliculas",
            [
                ("M1", "T1", D0, "Plot", "Drama", D0, "Alfa"),
                ("M1", "T2", None, None, "Acción", D0, "Beta"),
                ("M2", "T1", D0, None, "Drama", D0, "Gamma"),
            ],
        ),
        "horarios": frame(
            "horarios", [("S1", "M1", "T1", 50, D1), ("S2", "M2", "T1", 0, D2), ("S3", "M9", "T2", 10, D2)]
        ),
        "reservas": frame(
            "reservas",
            [
                ("R1", A, "T1", D1, "Old", "S1", 2),
                ("R2", A, "T1", None, None, "S2", 1),
                ("R3", A, "T2", D2, None, "S3", 4),
                ("R4", C, "T3", D2, None, "S9", 3),
            ],
        ),
        "ordenes": frame(
            "ordenes",
            [
                ("O1", A, "T1", D0, 13.0, [("P1", "Popcorn", 5.0), ("P1", "Popcorn", 5.0), ("P2", "Soda", 3.0)]),
                ("O2", A, "T1", None, 4.5, [("P9", "Gone", 4.5)]),
                ("O3", A, "T2", D0, 7.0, [("P1", "Canchita", 7.0)]),
                ("O4", B, "T1", D0, 0.0, []),
                ("O5", Z, "T1", D0, 3.0, [("P2", "Soda", 3.0)]),
            ],
        ),
    }


def test_order_details(golden):
    assert_same_rows(
        R.order_details(golden["ordenes"]),
        [
            ("O1", "T1", A, "Popcorn", 5.0, 13.0, D0),
            ("O1", "T1", A, "Popcorn", 5.0, 13.0, D0),
            ("O1", "T1", A, "Soda", 3.0, 13.0, D0),
            ("O2", "T1", A, "Gone", 4.5, 4.5, None),
            ("O3", "T2", A, "Canchita", 7.0, 7.0, D0),
            ("O5", "T1", Z, "Soda", 3.0, 3.0, D0),
        ],
    )


def test_reservations_with_movies(golden):
    g = golden
    assert_same_rows(
        R.reservations_with_movies(g["reservas"], g["horarios"], g["peliculas"]),
        [("R1", "T1", "Alfa", D1, 2), ("R1", "T1", "Beta", D1, 2), ("R2", "T1", "Gamma", None, 1)],
    )
    assert_same_rows(
        R.reservations_with_movies(g["reservas"], g["horarios"], g["peliculas"], scoped=True),
        [("R1", "T1", "Alfa", D1, 2), ("R2", "T1", "Gamma", None, 1)],
    )


def test_product_sales_and_best_sellers(golden):
    sales = R.product_sales(golden["ordenes"])
    assert_same_rows(sales, [("P1", "T1", 2, 10.0), ("P2", "T1", 2, 6.0), ("P9", "T1", 1, 4.5), ("P1", "T2", 1, 7.0)])
    rows = [tuple(r) for r in R.best_selling_products(sales, golden["productos"]).collect()]
    assert sorted(rows[:2]) == sorted([("P1", "Popcorn", "T1", 2, 10.0), ("P2", "Soda", "T1", 2, 6.0)])
    assert rows[2:] == [
        ("P1", "Popcorn", "T1", 1, 7.0),
        ("P1", "Canchita", "T2", 2, 10.0),
        ("P1", "Canchita", "T2", 1, 7.0),
    ]
    scoped = [tuple(r) for r in R.best_selling_products(sales, golden["productos"], scoped=True).collect()]
    assert sorted(scoped[:2]) == sorted([("P1", "Popcorn", "T1", 2, 10.0), ("P2", "Soda", "T1", 2, 6.0)])
    assert scoped[2:] == [("P1", "Canchita", "T2", 1, 7.0)]


def test_user_purchase_history(golden):
    assert_same_rows(
        R.user_purchase_history(golden["usuarios"], golden["ordenes"]),
        [(A, "T1", "O1", 13.0, D0), (A, "T1", "O2", 4.5, None), (A, "T2", "O3", 7.0, D0), (B, "T1", "O4", 0.0, D0)],
    )


def test_showing_availability(golden):
    g = golden
    assert_same_rows(
        R.showing_availability(g["horarios"], g["peliculas"]),
        [("Alfa", D1, 50, "T1"), ("Beta", D1, 50, "T1"), ("Gamma", D2, 0, "T1")],
    )
    assert_same_rows(
        R.showing_availability(g["horarios"], g["peliculas"], scoped=True),
        [("Alfa", D1, 50, "T1"), ("Gamma", D2, 0, "T1")],
    )


def test_tenant_reservation_revenue(golden, spark):
    g = golden
    assert_same_rows(R.tenant_reservation_revenue(g["reservas"], g["ordenes"]), [("T1", 4, 35.0), ("T2", 1, 7.0)])
    assert_same_rows(
        R.tenant_reservation_revenue(g["reservas"], g["ordenes"], fan_out=False), [("T1", 2, 17.5), ("T2", 1, 7.0)]
    )
    # A reservation without an id adds revenue but is not counted.
    extra = spark.createDataFrame([(None, A, "T1", None, None, "S1", 1)], LAKE_DDL["reservas"])
    assert_same_rows(
        R.tenant_reservation_revenue(g["reservas"].unionByName(extra), g["ordenes"]), [("T1", 4, 52.5), ("T2", 1, 7.0)]
    )
