"""Warehouse loads, stored results and report views."""

from __future__ import annotations

import datetime as dt

import pytest

from marquee.plans import entities as E
from marquee.plans import loads as LD
from marquee.plans import pipelines as P
from marquee.plans import reports as R
from marquee.plans.extracts import run_extract_users
from marquee.plans.views import create_views
from marquee.schemas import LAKE_DDL
from marquee.session import work_dir
from marquee.sources import files
from marquee.sources.results import read_result, write_result
from marquee.sources.warehouse import Warehouse
from tests.conftest import assert_same_rows, data_folder, rows_of

D0 = "2024-01-01T09:00:00"


def _lake(spark, bad_movie=False):
    # A made-up lake for the test; optionally one movie has no title.
    frames = {
        "usuarios": [("a@x", "T1", "Ana", D0)],
        "productos": [("P1", "T1", "Large", "Popcorn", 6.0)],
        "peliculas": [("M1", "T1", None, None, "Drama", D0, None if bad_movie else "Alfa")],
        "horarios": [("S1", "M1", "T1", 50, D0)],
        "reservas": [("R1", "a@x", "T1", None, None, "S1", 2)],
        "ordenes": [("O1", "a@x", "T1", D0, 11.0, [("P1", "Popcorn", 5.0), ("P1", "Popcorn", 6.0)]), ("O2", "a@x", "T1", None, 0.0, [])],
    }
    return {k: spark.createDataFrame(v, LAKE_DDL[k]) for k, v in frames.items()}


def _wh(spark):
    return Warehouse(spark, f"{work_dir(spark, 'test')}/warehouse")


def test_strict_load_isolates_a_failed_entity(spark):
    wh = _wh(spark)
    report = {r.table_name: (r.status, r.rows_extracted, r.rows_loaded) for r in LD.load_strict(spark, _lake(spark, True), wh).collect()}
    assert report == {
        "Usuarios": ("loaded", 1, 1),
        "Productos": ("loaded", 1, 1),
        "Peliculas": ("failed", 1, 0),
        "Horarios": ("loaded", 1, 1),
        "Reservas": ("loaded", 1, 1),
        "Ordenes": ("loaded", 2, 2),
        "OrdenesProductos": ("loaded", 2, 2),
    }
    assert not wh.exists("Peliculas")
    assert sorted(tuple(r) for r in wh.read("OrdenesProductos").collect()) == [("O1", "P1"), ("O1", "P1")]
    assert wh.read("Usuarios").first().created_at == dt.datetime(2024, 1, 1, 9)
    assert not [n for n in files.list_names(spark, f"{wh.root}/_staging") if n.startswith("checked-")]


def test_bridge_table_skipped_when_empty(spark):
    lake = _lake(spark)
    lake["ordenes"] = spark.createDataFrame([("O2", "a@x", "T1", None, 0.0, [])], LAKE_DDL["ordenes"])
    wh = _wh(spark)
    report = {r.table_name: r.status for r in LD.load_strict(spark, lake, wh, entities=["ordenes"]).collect()}
    assert report == {"Ordenes": "loaded", "OrdenesProductos": "empty"}
    assert not wh.exists("OrdenesProductos")


def test_restarted_load_has_one_copy(spark):
    folder = data_folder("sf0.01")
    sizes = {r.table_name: r.rows_in_table for r in LD.run_etl_restart(spark, folder).collect()}
    loaded = {r.table_name: r.rows_loaded for r in LD.run_etl_load(spark, folder).collect()}
    assert sizes == loaded


def test_append_twice_and_replace_twice(spark):
    folder = data_folder("sf0.01")
    once = rows_of(E.run_etl_products(spark, folder))
    assert rows_of(LD.run_append_to_table(spark, folder)) == once + once
    assert rows_of(LD.run_load_overwrite(spark, folder)) == once


def test_orders_and_bridge_added_together(spark):
    folder = data_folder("odd")
    added = dict(LD.run_load_orders_atomic(spark, folder).collect())
    assert added == {
        "Ordenes": E.run_etl_orders_lenient(spark, folder).count(),
        "OrdenesProductos": E.run_etl_order_products_lenient(spark, folder).count(),
    }


def test_lenient_load_leaves_no_checked_copy(spark):
    wh = _wh(spark)
    LD.load_lenient(spark, _lake(spark, True), wh)
    assert wh.row_count("Quarantine") == 1
    assert not [n for n in files.list_names(spark, f"{wh.root}/_staging") if n.startswith("checked-")]


def test_lenient_load_counts(spark):
    folder = data_folder("odd")
    report = {r.table_name: (r.rows_extracted, r.rows_loaded, r.rows_rejected) for r in LD.run_etl_lenient_load(spark, folder).collect()}
    summary = {r.table_name: (r.rows_checked, r.rows_invalid) for r in E.run_validate_strict(spark, folder).collect()}
    assert report["Usuarios"] == (summary["usuarios"][0], summary["usuarios"][0] - summary["usuarios"][1], summary["usuarios"][1])
    assert report["OrdenesProductos"][1] == E.run_etl_order_products_lenient(spark, folder).count()


def test_results_keep_every_value(spark):
    # Made-up text cells for the test: null, empty, spaces, newline, quote, comma, accents.
    values = [None, "", " a ", "x\ny", 'q"uote', "a,b", "Íñigo  ", "\\"]
    df = spark.createDataFrame([(v, v) for v in values], "first string, last string")
    path = f"{work_dir(spark, 'test')}/result"
    assert write_result(df, path) == len(values)
    back = read_result(spark, path)
    assert back.columns == ["first", "last"]
    assert rows_of(back) == rows_of(df)


def test_stored_users_read_back_exactly(spark):
    folder = data_folder("odd")
    assert rows_of(P.run_read_query_result(spark, folder)) == rows_of(run_extract_users(spark, folder))


def test_load_via_results_equals_load(spark):
    folder = data_folder("odd")
    via = sorted(tuple(r) for r in P.run_etl_load_via_results(spark, folder).collect())
    direct = sorted(tuple(r) for r in LD.run_etl_load(spark, folder).collect())
    assert via == direct


VIEW_REPORTS = {
    "vista_detalle_ordenes": R.run_order_details,
    "vista_reservas_por_tenant": R.run_reservations_with_movies,
    "vista_ventas_productos": R.run_product_sales,
    "vista_ingresos_productos": R.run_best_selling_products,
    "vista_historial_usuarios": R.run_user_purchase_history,
    "vista_disponibilidad_funciones": R.run_showing_availability,
    "vista_reservas_ingresos": R.run_tenant_reservation_revenue,
}


def test_views_return_the_reports(spark, lake):
    folder, _ = lake
    first = {r.view_name: r.row_count for r in P.run_report_views(spark, folder).collect()}
    second = {r.view_name: r.row_count for r in P.run_report_views(spark, folder).collect()}
    assert first == second
    for view, report in VIEW_REPORTS.items():
        want = report(spark, folder)
        got = spark.table(view)
        assert got.columns == want.columns, view
        assert rows_of(got) == rows_of(want), view
    best = spark.table("vista_ingresos_productos").collect()
    keys = [(r.tenant_id is None, r.tenant_id or "", -r.cantidad_vendida) for r in best]
    assert keys == sorted(keys)


def test_views_read_the_current_snapshot(spark):
    """A table replaced after the views were made is what the views read."""
    folder = data_folder("sf0.01")
    base = work_dir(spark, "test")
    for name in ("ordenes", "reservas", "horarios", "peliculas", "productos", "usuarios"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    P.create_report_views(spark, base)
    before = spark.table("vista_detalle_ordenes").count()
    orders = spark.read.parquet(f"{folder}/ordenes.parquet")
    orders.unionByName(orders).write.parquet(f"{base}/next-ordenes")
    files.rename(spark, f"{base}/ordenes.parquet", f"{base}/old-ordenes")
    files.rename(spark, f"{base}/next-ordenes", f"{base}/ordenes.parquet")
    assert spark.table("vista_detalle_ordenes").count() == 2 * before


def test_exports_count_rows(spark):
    folder = data_folder("sf0.01")
    counts = dict(P.run_report_exports(spark, folder).collect())
    assert counts["order_details"] == R.run_order_details(spark, folder).count()
    assert counts["tenant_reservation_revenue"] == R.run_tenant_reservation_revenue(spark, folder).count()


def test_stored_best_sellers_keep_their_order(spark, tmp_path):
    """A sorted result stored in parts of falling size reads back sorted."""
    numbers = spark.range(0, 1000, 1, 8).where("id < 200 or id % 50 = 0").orderBy("id")
    write_result(numbers, f"{tmp_path}/numbers")
    assert [int(r.id) for r in read_result(spark, f"{tmp_path}/numbers", ordered=True).collect()] == [r.id for r in numbers.collect()]

    folder = data_folder("sf0.01")
    best = R.run_best_selling_products(spark, folder)
    write_result(best, f"{tmp_path}/best")
    keys = [(r.tenant_id, -int(r.cantidad_vendida)) for r in read_result(spark, f"{tmp_path}/best", ordered=True).collect()]
    assert len(keys) > 100 and keys == sorted(keys)


def test_sales_view_sums_exactly(spark, tmp_path):
    """Made-up prices that six decimals or a floating-point sum would lose."""
    prices = {"small": [0.0000004] * 5, "wide": [0.1] * 10 + [1e22, -1e22], "none": [None]}
    rows = [(f"O{p}", "a@x", "T", None, 1.0, [(p, "n", v) for v in values]) for p, values in prices.items()]
    tables = {e: f"made_up_{e}" for e in LAKE_DDL}
    for entity, view in tables.items():
        spark.createDataFrame(rows if entity == "ordenes" else [], LAKE_DDL[entity]).createOrReplaceTempView(view)
    create_views(spark, tables)
    got = {r.product_id: r.ingresos_totales for r in spark.table("vista_ventas_productos").collect()}
    assert got == {"small": 0.000002, "wide": 1.0, "none": None}


STATEMENTS = [
    (LD.run_etl_load, LD.ETL_LOAD_SQL),
    (LD.run_etl_lenient_load, LD.ETL_LENIENT_LOAD_SQL),
    (LD.run_etl_restart, LD.ETL_RESTART_SQL),
    (LD.run_append_to_table, LD.APPEND_TO_TABLE_SQL),
    (LD.run_load_overwrite, LD.LOAD_OVERWRITE_SQL),
    (LD.run_load_orders_atomic, LD.LOAD_ORDERS_ATOMIC_SQL),
]


@pytest.mark.parametrize("job,sql", STATEMENTS, ids=[j.__name__ for j, _ in STATEMENTS])
def test_load_matches_sql(spark, lake, job, sql):
    folder, con = lake
    assert_same_rows(job(spark, folder), con.execute(sql).fetchall())


def test_load_stopped_at_its_commit_is_tried_again(spark, monkeypatch):
    wh, rename = _wh(spark), files.rename

    def broken(session, src, dst):
        if dst.endswith("-ordenes"):
            raise OSError("made up for the test")
        rename(session, src, dst)

    monkeypatch.setattr(files, "rename", broken)
    report = LD.load_strict(spark, _lake(spark), wh, ["ordenes"], run_id="run").collect()
    assert {r.status for r in report} == {"failed"}
    assert not wh.exists("Ordenes") and not wh.exists("OrdenesProductos")
    monkeypatch.undo()
    for _ in range(2):
        LD.load_strict(spark, _lake(spark), wh, ["ordenes"], run_id="run")
    assert (wh.row_count("Ordenes"), wh.row_count("OrdenesProductos")) == (2, 2)
