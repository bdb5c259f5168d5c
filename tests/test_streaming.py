"""Streaming jobs end where the batch jobs end, and restarts neither lose nor repeat rows."""

from __future__ import annotations

from marquee.plans import entities as E
from marquee.plans import reports as R
from marquee.session import work_dir
from marquee.sources.tables import stream_table
from marquee.sources.warehouse import Warehouse
from marquee.streaming import jobs as S
from tests.conftest import data_folder, rows_of


def test_order_details_stream_restart(spark):
    folder = data_folder("odd")
    base = work_dir(spark, "test")
    rows = R.order_details(stream_table(spark, folder, "ordenes"))
    S.stream_rows(rows, f"{base}/out", f"{base}/ck").awaitTermination()
    S.stream_rows(R.order_details(stream_table(spark, folder, "ordenes")), f"{base}/out", f"{base}/ck").awaitTermination()
    assert rows_of(spark.read.parquet(f"{base}/out")) == rows_of(R.run_order_details(spark, folder))


def test_product_sales_stream(spark):
    folder = data_folder("odd")
    base = work_dir(spark, "test")
    for _ in range(2):
        S.stream_product_sales(stream_table(spark, folder, "ordenes"), f"{base}/out", f"{base}/ck").awaitTermination()
    assert rows_of(S.product_sales_result(spark, f"{base}/out")) == rows_of(R.run_product_sales(spark, folder))


def test_revenue_stream(spark):
    folder = data_folder("odd")
    assert rows_of(S.run_stream_tenant_reservation_revenue(spark, folder)) == rows_of(
        R.run_tenant_reservation_revenue(spark, folder)
    )


def test_enrichment_stream(spark):
    folder = data_folder("odd")
    assert rows_of(S.run_stream_reservations_with_movies(spark, folder)) == rows_of(
        R.run_reservations_with_movies(spark, folder)
    )


def test_validation_stream_restart(spark):
    folder = data_folder("odd")
    base = work_dir(spark, "test")
    wh = Warehouse(spark, f"{base}/warehouse")
    for _ in range(2):
        S.stream_validate_orders(stream_table(spark, folder, "ordenes"), wh, f"{base}/ck").awaitTermination()
    assert rows_of(wh.read("Ordenes")) == rows_of(E.run_etl_orders_lenient(spark, folder))
    assert rows_of(wh.read("OrdenesProductos")) == rows_of(E.run_etl_order_products_lenient(spark, folder))
    quarantined = E.quarantine({"ordenes": E.lake_tables(spark, folder, ["ordenes"])["ordenes"]})
    assert rows_of(wh.read("Quarantine")) == rows_of(quarantined)


def test_revenue_stream_across_arrivals(spark):
    """Rows arriving in two waves, and a batch that is replayed, give the batch result."""
    from pyspark.sql import functions as F

    from marquee.schemas import lake_schema

    folder = data_folder("odd")
    base = work_dir(spark, "test")
    res = spark.read.parquet(f"{folder}/reservas.parquet")
    ords = spark.read.parquet(f"{folder}/ordenes.parquet")
    wave = F.abs(F.xxhash64("email")) % 3 == 0
    res.where(wave).write.parquet(f"{base}/in/reservas/w1")
    ords.where(~wave).write.parquet(f"{base}/in/ordenes/w1")

    def run():
        S.stream_tenant_revenue(
            spark.readStream.schema(lake_schema("reservas")).option("recursiveFileLookup", "true").parquet(f"{base}/in/reservas"),
            spark.readStream.schema(lake_schema("ordenes")).option("recursiveFileLookup", "true").parquet(f"{base}/in/ordenes"),
            f"{base}/out",
            f"{base}/ck",
        ).awaitTermination()

    run()
    res.where(~wave).write.parquet(f"{base}/in/reservas/w2")
    ords.where(wave).write.parquet(f"{base}/in/ordenes/w2")
    run()
    run()
    assert rows_of(S.tenant_revenue_result(spark, f"{base}/out")) == rows_of(R.tenant_reservation_revenue(res, ords))


def test_backlog_in_bounded_batches(spark):
    """A backlog of many files, taken a few files per batch, ends as the batch reports."""
    from pyspark.sql import functions as F

    folder = data_folder("odd")
    base = work_dir(spark, "test")
    for name in ("ordenes", "reservas"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        table.repartition(6, F.xxhash64(*table.columns)).write.parquet(f"{base}/in/{name}.parquet")
    orders = stream_table(spark, f"{base}/in", "ordenes", files_per_batch=2)
    S.stream_product_sales(orders, f"{base}/sales", f"{base}/ck1").awaitTermination()
    assert rows_of(S.product_sales_result(spark, f"{base}/sales")) == rows_of(R.run_product_sales(spark, folder))
    S.stream_tenant_revenue(
        stream_table(spark, f"{base}/in", "reservas", files_per_batch=2),
        stream_table(spark, f"{base}/in", "ordenes", files_per_batch=2),
        f"{base}/revenue",
        f"{base}/ck2",
    ).awaitTermination()
    assert rows_of(S.tenant_revenue_result(spark, f"{base}/revenue")) == rows_of(
        R.run_tenant_reservation_revenue(spark, folder)
    )
    batches = [n for n in spark.read.text(f"{base}/ck1/commits").inputFiles()]
    assert len(batches) >= 3


def test_revenue_stream_with_unfit_totals(spark):
    """Made-up orders with NaN and infinite totals end as the batch report does."""
    import math

    from marquee.schemas import LAKE_DDL

    base = work_dir(spark, "test")
    spark.createDataFrame(
        [("R1", "a@x", "T1", None, None, "S1", 1), ("R2", "b@x", "T2", None, None, "S1", 1),
         ("R3", "c@x", "T3", None, None, "S1", 1), ("R4", "d@x", "T4", None, None, "S1", 1)],
        LAKE_DDL["reservas"],
    ).write.parquet(f"{base}/in/reservas.parquet")
    spark.createDataFrame(
        [("O1", "a@x", "T1", None, float("inf"), []), ("O2", "a@x", "T1", None, 2.0, []),
         ("O3", "b@x", "T2", None, float("nan"), []), ("O4", "c@x", "T3", None, None, []),
         ("O5", "d@x", "T4", None, 2.25, [])],
        LAKE_DDL["ordenes"],
    ).write.parquet(f"{base}/in/ordenes.parquet")
    S.stream_tenant_revenue(
        stream_table(spark, f"{base}/in", "reservas"), stream_table(spark, f"{base}/in", "ordenes"),
        f"{base}/out", f"{base}/ck",
    ).awaitTermination()
    got = {r[0]: (r[1], "nan" if r[2] is not None and math.isnan(r[2]) else r[2]) for r in S.tenant_revenue_result(spark, f"{base}/out").collect()}
    assert got == {"T1": (2, float("inf")), "T2": (1, "nan"), "T3": (1, None), "T4": (1, 2.25)}
    batch = R.run_tenant_reservation_revenue(spark, f"{base}/in")
    want = {r[0]: (r[1], "nan" if r[2] is not None and math.isnan(r[2]) else r[2]) for r in batch.collect()}
    assert got == want


def test_ingest_stream_equals_batch_lines(spark):
    """Streamed lines parse to the batch decoder's values; a rerun adds nothing; bad items are kept apart."""
    import json

    from pyspark.sql import functions as F

    from marquee.plans import tagged_jobs as TJ
    from marquee.sources import files

    folder = data_folder("odd")
    base = work_dir(spark, "test")
    items = spark.read.parquet(f"{folder}/tagged_items.parquet")
    # A made-up item that is not JSON, to check it is kept rather than lost.
    broken = spark.createDataFrame([("ordenes-prod", 0, "{not json")], items.schema)
    items.unionByName(broken).write.parquet(f"{base}/in/tagged_items.parquet")
    for _ in range(2):
        S.stream_ingest(stream_table(spark, f"{base}/in", "tagged_items"), f"{base}/lake", "prod", f"{base}/ck").awaitTermination()
    got = sorted((r.table_name, json.dumps(json.loads(r.value), sort_keys=True)) for r in S.streamed_lines(spark, f"{base}/lake").collect())
    want = sorted(
        (r.table_name, json.dumps(json.loads(r.value), sort_keys=True))
        for r in TJ.decode_all(items).where(F.col("table_name").endswith("-prod")).collect()
        if r.value is not None
    )
    assert got == want
    rejected = spark.read.option("recursiveFileLookup", "true").text(f"{base}/lake-prod/_rejected/ordenes_prod")
    assert [r.value for r in rejected.collect()] == ["{not json"]
    assert not files.list_names(spark, f"{base}/lake-prod/_staging")


def test_latest_version_across_groups(spark):
    from marquee.sources import files

    versions = f"{work_dir(spark, 'test')}/versions"
    for batch in (3, 999, 1000, 2500):
        files.make_dirs(spark, S._version_path(versions, batch))

    def latest(before):
        return S._latest_version(spark, versions, before)

    assert latest(0) is None
    assert latest(4).endswith("/000000000/000000000003")
    assert latest(1000).endswith("/000000000/000000000999")
    assert latest(2000).endswith("/000000001/000000001000")
    assert latest(1 << 62).endswith("/000000002/000000002500")


def test_two_streams_into_one_target_keep_all_rows(spark):
    from marquee.plans.ingest import snapshot_report

    folder, base = data_folder("odd"), work_dir(spark, "test")
    wh = Warehouse(spark, f"{base}/warehouse")
    for k in range(2):
        S.stream_validate_orders(stream_table(spark, folder, "ordenes"), wh, f"{base}/orders{k}").awaitTermination()
        S.stream_ingest(stream_table(spark, folder, "tagged_items"), f"{base}/lake", "prod", f"{base}/items{k}").awaitTermination()
    assert wh.row_count("Ordenes") == 2 * E.run_etl_orders_lenient(spark, folder).count()
    items = spark.read.parquet(f"{folder}/tagged_items.parquet").where("table_name = 'ordenes-prod'").count()
    assert {r.source_table: r.rows for r in snapshot_report(spark, f"{base}/lake").collect()}["ordenes-prod"] == 2 * items


def test_a_busy_user_reaches_its_state_as_one_row_a_batch():
    import pandas as pd

    prices = [0.1, float("inf"), float("nan"), 2.5] * 500
    events = pd.DataFrame({"email": "a", "tenant_id": "t", "r_row": 0, "r_id": 0, "o_row": 1, "total_price": prices, "o_nan": [0, 0, 1, 0] * 500})
    got = [tuple(row) for sums in S._user_sums([events, events[:1]]) for row in sums[[c.split()[0] for c in S.USER_SUMS.split(", ")]].to_numpy()]
    assert got == [("a", "t", 0, 0, 2000, 2000, 500, 500, 0, str(1300 * 10**18)), ("a", "t", 0, 0, 1, 1, 0, 0, 0, str(10**17))]


def test_revenue_stream_is_exact_for_tiny_and_huge_totals(spark):
    """Made-up orders whose totals have few or very many digits."""
    from marquee.schemas import LAKE_DDL

    base = work_dir(spark, "test")
    totals = {"T1": [1e-7, 2e-7], "T2": [1e15, 0.1], "T3": [1e23], "T4": [-0.01, 0.03]}
    res = spark.createDataFrame([("R", "a@x", t, None, None, None, 1) for t in totals], LAKE_DDL["reservas"])
    ords = spark.createDataFrame([("O", "a@x", t, None, p, []) for t, prices in totals.items() for p in prices], LAKE_DDL["ordenes"])
    res.write.parquet(f"{base}/in/reservas.parquet")
    ords.write.parquet(f"{base}/in/ordenes.parquet")
    got = {r.reservation_tenant: r.total_revenue for r in S.run_stream_tenant_reservation_revenue(spark, f"{base}/in").collect()}
    assert got == {"T1": 3e-7, "T2": 1e15 + 0.1, "T3": 1e23, "T4": 0.02}


def test_revenue_stream_keeps_users_together(spark):
    """Made-up customers, far more than parts: the state has an entry for each part, not for each of them."""
    from marquee.schemas import LAKE_DDL

    base = work_dir(spark, "test")
    users = [f"u{k}@x" for k in range(1500)]
    spark.createDataFrame([("R", u, "T", None, None, None, 1) for u in users], LAKE_DDL["reservas"]).write.parquet(f"{base}/in/reservas.parquet")
    spark.createDataFrame([("O", u, "T", None, 0.1, []) for u in users[500:]], LAKE_DDL["ordenes"]).write.parquet(f"{base}/in/ordenes.parquet")
    query = S.stream_tenant_revenue(
        stream_table(spark, f"{base}/in", "reservas"), stream_table(spark, f"{base}/in", "ordenes"), f"{base}/out", f"{base}/ck"
    )
    query.awaitTermination()
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) <= 512
    assert [tuple(r) for r in S.tenant_revenue_result(spark, f"{base}/out").collect()] == [("T", 1000, 100.0)]
