"""Repairs, recommendations and forecasts against their DuckDB statements, and on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date

import pytest

from marquee.plans import repairs as R
from marquee.plans import suggestions as S
from marquee.schemas import LAKE_DDL
from tests.conftest import assert_same_rows, data_folder

CASES = [
    (R.run_repair_reservations, R.REPAIR_RESERVATIONS_SQL),
    (S.run_recommend_movies, S.RECOMMEND_MOVIES_SQL),
    (S.run_forecast_product_units, S.PRODUCT_UNIT_FORECASTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, lake, job, sql):
    folder, con = lake
    assert_same_rows(job(spark, folder), con.execute(sql).fetchall())


def test_repaired_table_keeps_every_reservation(spark):
    """Made-up showings: one fits, two fit, none fits, and a reservation that is not broken."""
    at = "2024-03-01T20:00"
    shown = [("S1", "M1", " T", 5, at), ("S2", "M2", "t", 5, "2024-03-01 20:00:59"), ("S3", "M1", "other", 5, at)]
    movies = [("M1", "t", None, None, None, None, "Luz"), ("M2", "T", None, None, None, None, "Sol (II)")]
    booked = [("a", at, "LUZ (doblada)", "gone"), ("b", at, "sol (ii)", None), ("c", at, None, "gone"), ("d", "?", None, "S3"), ("e", None, "Luz", "S2")]
    rows = spark.createDataFrame([(i, "x", "t", d, m, s, 1) for i, d, m, s in booked] * 2, LAKE_DDL["reservas"])
    out = R.repaired_reservations(rows, spark.createDataFrame(shown, LAKE_DDL["horarios"]), spark.createDataFrame(movies, LAKE_DDL["peliculas"]))
    got = sorted((r.reservation_id, r.schedule_id, r.candidates) for r in out.collect())
    assert got == sorted([("a", "S1", 1), ("b", "S2", 1), ("c", "gone", 2), ("d", "S3", 0), ("e", "S2", None)] * 2)


def test_forecasts_beat_repeating_the_last_weeks(spark):
    found = S.run_forecast_product_units(spark, data_folder("sf0.1")).toPandas()
    # Forecasts for the four weeks before list what was sold in them.
    earlier = S.product_unit_forecasts(S.read_table(spark, data_folder("sf0.1"), "ordenes"), date(2024, 11, 4)).toPandas()
    both = found.merge(earlier, on=["tenant_id", "product_id", "week"], suffixes=("", "_before"))
    assert len(both) > 0.9 * len(found)
    assert (both.forecast - both.units).abs().sum() <= 0.9 * (both.units_before - both.units).abs().sum()


def test_few_movies_are_scored_and_none_of_the_best_is_missed(spark):
    """Made-up bookings in which some movies are far more popular than others."""
    draws, top = random.Random(5), 3
    names = [f"M{k:02}" for k in range(60)]
    bookings = Counter(tuple(sorted(set(draws.choices(names, [1 / (k + 1) for k in range(60)], k=draws.randint(1, 6))))) for _ in range(900))
    both = Counter()
    for held, n in bookings.items():
        both.update({(a, b): n for a in held for b in held if a != b})
    best, scored = set(), 0
    for held in bookings:
        scores = {m: sum(both[a, m] for a in held) for m in names if m not in held}
        ranked = sorted((-s, m) for m, s in scores.items() if s)
        scored += len(ranked)
        best |= {(str(held), m) for _, m in ranked[:top]}
    each = spark.createDataFrame([("t", str(h), len(h), m) for h in bookings for m in h], "tenant string, like string, size int, movie string")
    together = spark.createDataFrame([("t", a, b, n) for (a, b), n in both.items()], "tenant string, movie string, movie_id string, both long")
    found = [(r.like, r.movie_id) for r in S._contenders(each, together, top).collect()]
    assert best <= set(found) and len(found) == len(set(found)) < scored / 3
