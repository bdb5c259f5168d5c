"""Runs with failures, synchronised orders, tenant exports and daily sales, on made-up rows and the test tables."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from marquee.operators.validate import lenient
from marquee.plans import entities as E
from marquee.plans import exports, ingest, order_sync, reports, runs
from marquee.plans.loads import fresh_warehouse
from marquee.schemas import ENTITIES, LAKE_DDL, ORDENES
from marquee.session import work_dir
from marquee.sources.warehouse import Warehouse
from marquee.streaming import jobs as S
from tests.conftest import assert_same_rows, data_folder, rows_of


def loaded(spark, orders):
    wh, rows = fresh_warehouse(spark), lenient(orders, ORDENES)
    wh.commit({"Ordenes": rows.valid(), "OrdenesProductos": rows.valid_children()})
    return wh


def test_synced_orders_equal_the_snapshot(spark):
    product = [("P", "n", 1.0)]
    before = [("same", "a", "T", None, 1.0, product), ("twice", "a", "T", None, 1.0, []), ("gone", "a", "T", None, 1.0, []), ("more", "a", "T", None, 1.0, product), ("bad", "a", "T", None, 1.0, [])]
    after = [before[0], before[1], before[1], ("more", "a", "T", None, 1.0, product * 2), ("new", "b", "T", "2024-01-01", None, []), ("fresh", "b", "T", "2024-01-01", 2.0, []), ("bad", "a", "T", "no time", 1.0, [])]
    snapshot = spark.createDataFrame(after, LAKE_DDL["ordenes"])
    wh = loaded(spark, spark.createDataFrame(before, LAKE_DDL["ordenes"]))
    assert_same_rows(order_sync.sync_orders(wh, snapshot), [("twice", "updated", 1, 2), ("gone", "deleted", 1, 0), ("more", "updated", 1, 1), ("fresh", "inserted", 0, 1), ("bad", "deleted", 1, 0)])
    want = lenient(snapshot, ORDENES)
    assert rows_of(wh.read("Ordenes")) == rows_of(want.valid()) and rows_of(wh.read("OrdenesProductos")) == rows_of(want.valid_children())
    assert order_sync.sync_orders(wh, snapshot).collect() == []
    assert wh.read(order_sync.CHANGES).count() == 5
    wh.append("Ordenes", want.valid())
    assert wh.row_count("Ordenes") == 2 * want.valid().count()


def test_a_stopped_sync_changes_neither_table(spark, monkeypatch):
    folder = data_folder("odd")
    orders = E.lake_tables(spark, folder, ["ordenes"])["ordenes"]
    wh = loaded(spark, orders)
    before = rows_of(wh.read("Ordenes")), rows_of(wh.read("OrdenesProductos"))
    rename = order_sync.files.rename

    def stop(spark, source, target):
        if "/commits/" in target:
            raise OSError("stopped")
        rename(spark, source, target)

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(order_sync.files, "rename", stop)
        order_sync.sync_orders(wh, orders.where("total_price > 10"))
    assert (rows_of(wh.read("Ordenes")), rows_of(wh.read("OrdenesProductos"))) == before


def test_exports_hold_each_tenants_rows(spark):
    lake = E.lake_tables(spark, data_folder("odd"))
    odd = [("x", t, "n", None) for t in ("a/b=%+c", " A/B=%+C ", "", "  ", "7", None)]
    lake["usuarios"] = lake["usuarios"].union(spark.createDataFrame(odd, LAKE_DDL["usuarios"]))
    root = f"{work_dir(spark, 'test')}/exports"
    exports.export_tenants(spark, {"usuarios": lake["usuarios"].limit(3)}, root)
    got = {(r.tenant, r.table_name): r.row_count for r in exports.export_tenants(spark, lake, root).collect()}
    want = {}
    for table, rows in lake.items():
        for r in rows.groupBy(F.lower(F.trim("tenant_id")).alias("t")).count().collect():
            want[r.t, table] = r["count"]
    assert got == {(t, e): want.get((t, e), 0) for t in {t for t, _ in want} for e in ENTITIES}
    for table, rows in lake.items():
        assert rows_of(spark.read.parquet(f"{root}/current/{table}").drop("tenant")) == rows_of(rows)
    empty = spark.read.parquet(f"{root}/current/ordenes/tenant=t-7")
    assert empty.schema == lake["ordenes"].schema and empty.count() == 0


def test_a_failed_export_keeps_the_one_before(spark):
    users = E.lake_tables(spark, data_folder("odd"), ["usuarios"])["usuarios"]
    root = f"{work_dir(spark, 'test')}/exports"
    exports.export_tenants(spark, {"usuarios": users}, root)
    broken = users.withColumn("nombre", F.expr("raise_error('stopped')").cast("string"))
    with pytest.raises(Exception, match="stopped"):
        exports.export_tenants(spark, {"usuarios": broken}, root)
    assert spark.read.parquet(f"{root}/current/usuarios").count() == users.count()


def test_runs_are_logged_with_reasons(spark):
    folder = data_folder("odd")
    lake = E.lake_tables(spark, folder)
    lake["productos"] = spark.createDataFrame([("P1", "T", "d", "n", 1.0)], LAKE_DDL["productos"])
    items = spark.createDataFrame([("usuarios-prod", 0, '{"email": {"S": "a"}}'), ("reservas-prod", 0, "no item")], "table_name string, segment int, item string")
    base = work_dir(spark, "test")
    log = Warehouse(spark, f"{base}/log")
    for times in (1, 2):
        got = {(r.job, r.entity): r for r in runs.logged_run(spark, items, lake, f"{base}/lake", fresh_warehouse(spark), log).collect()}
        assert len(got) == 12 and log.row_count(runs.LOG_TABLE) == 12 * times
    fields = {}
    for r in E.error_counts(E.quarantine(lake)).collect():
        fields.setdefault(r.table_name, []).append(r.field)
    for (job, entity), r in got.items():
        failed = entity in fields if job == "load" else entity == "reservas"
        assert (r.status, r.failed_fields) == ("failed" if failed else "ok", sorted(fields.get(entity, [])) if job == "load" else [])
        assert (r.reason is not None) == failed and r.started_at <= r.finished_at
        assert not (failed and job == "load") or r.failed_fields[0] in r.reason


def test_one_failed_write_leaves_other_tables_published(spark):
    """A made-up item whose decoding stops the job, as a damaged file would."""
    rows = spark.createDataFrame([("usuarios-prod", 0, '{"email": {"S": "a"}}'), ("ordenes-prod", 0, "broken")], "table_name string, segment int, item string")
    items = rows.withColumn("item", F.when(F.col("item") == "broken", F.expr("raise_error('damaged')").cast("string")).otherwise(F.col("item")))
    root = f"{work_dir(spark, 'test')}/lake"
    got = {r.source_table: (r.status, r.rows_written) for r in ingest.ingest(spark, items, root, entities=["usuarios", "ordenes"]).collect()}
    assert got == {"usuarios-prod": ("ok", 1), "ordenes-prod": ("failed", 0)}


def test_daily_sales_do_not_depend_on_batches(spark, monkeypatch):
    monkeypatch.setattr(S, "BATCHES_PER_BASE", 3)
    orders = E.lake_tables(spark, data_folder("odd"), ["ordenes"])["ordenes"]
    base = work_dir(spark, "test")
    schema = orders.schema
    for wave in range(2):
        part = orders.where(F.pmod(F.xxhash64("order_id", "email"), F.lit(2)) == wave)
        part.repartition(4).write.mode("append").parquet(f"{base}/in")
        # Each wave is a run of its own that goes on where the last one stopped.
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/in")
        S.stream_daily_sales(stream, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    got = S.daily_sales_result(spark, f"{base}/out")
    assert rows_of(got.drop("settled")) == rows_of(reports.daily_tenant_sales(orders))
    settled = {r.order_day: r.settled for r in got.collect()}
    last = max(d for d in settled if d)
    assert all(s == (d is not None and d < last - datetime.timedelta(days=2)) for d, s in settled.items())
