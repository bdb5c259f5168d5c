"""Lake snapshots: publishing, replacing, failure isolation and resuming."""

from __future__ import annotations

import json

import pytest

from marquee.plans import ingest as I
from marquee.plans import lake_jobs as L
from marquee.plans import loads as LD
from marquee.plans import pipelines as P
from marquee.plans import tagged_jobs as TJ
from marquee.schemas import lake_schema
from marquee.session import work_dir
from marquee.sources import files
from marquee.sources.lake import read_snapshot, snapshot_path
from tests.conftest import assert_same_rows, data_folder, rows_of


def _items(spark):
    return spark.read.parquet(f"{data_folder('sf0.01')}/tagged_items.parquet")


def _report(df):
    return {r.source_table: (r.status, r.items_scanned, r.rows_written) for r in df.collect()}


def test_second_publish_replaces_first(spark):
    root = f"{work_dir(spark, 'test')}/lake"
    first = _report(I.ingest(spark, _items(spark), root))
    second = _report(I.ingest(spark, _items(spark), root))
    assert first == second
    assert all(status == "ok" and scanned == written for status, scanned, written in second.values())
    sizes = {r.source_table: r.rows for r in I.snapshot_report(spark, root).collect()}
    assert sizes == {k: v[2] for k, v in second.items()}


def test_failed_table_keeps_old_snapshot(spark):
    root = f"{work_dir(spark, 'test')}/lake"
    # Made-up items for the test: a valid user and a product whose number cannot be read.
    good = spark.createDataFrame(
        [("usuarios-prod", 0, '{"email": {"S": "a@x"}}'), ("productos-prod", 0, '{"price": {"N": "1"}}')],
        "table_name string, segment int, item string",
    )
    I.ingest(spark, good, root, entities=["usuarios", "productos"])
    broken = spark.createDataFrame(
        [("usuarios-prod", 0, '{"email": {"S": "b@x"}}'), ("usuarios-prod", 1, '{"email": {"S": "c@x"}}'),
         ("productos-prod", 0, '{"price": {"N": "abc"}}')],
        "table_name string, segment int, item string",
    )
    report = _report(I.ingest(spark, broken, root, entities=["usuarios", "productos"]))
    assert report == {"usuarios-prod": ("ok", 2, 2), "productos-prod": ("failed", 1, 1)}
    lines = [json.loads(r.line) for r in I.lake_lines(spark, root, entities=["productos"]).collect()]
    assert lines == [{"price": 1}]
    assert not files.list_names(spark, f"{root}-prod/_staging")


def test_restarted_ingest_equals_clean_run(spark):
    folder = data_folder("sf0.01")
    assert _report(I.run_ingest_restart(spark, folder)) == _report(I.run_ingest_snapshot(spark, folder))


def test_entity_without_items_gets_empty_snapshot(spark):
    root = f"{work_dir(spark, 'test')}/lake"
    items = spark.createDataFrame([], "table_name string, segment int, item string")
    assert _report(I.ingest(spark, items, root, entities=["peliculas"])) == {"peliculas-prod": ("ok", 0, 0)}
    df = read_snapshot(spark, snapshot_path(root, "prod", "peliculas-prod"), lake_schema("peliculas"))
    assert df.count() == 0 and df.columns == lake_schema("peliculas").fieldNames()


def test_lines_are_plain_json_utf8(spark):
    folder = data_folder("sf0.01")
    lines = I.run_write_jsonl(spark, folder).collect()
    decoded = TJ.run_decode_dynamic_items(spark, folder).where("table_name like '%-prod'").collect()
    assert sorted((r.table_name, json.dumps(json.loads(r.line), sort_keys=True)) for r in lines) == sorted(
        (r.table_name, json.dumps(json.loads(r.value), sort_keys=True)) for r in decoded
    )
    text = "\n".join(r.line for r in lines)
    assert "\\u00" not in text and any(ord(c) > 127 for c in text)
    assert all("\n" not in r.line for r in lines)
    assert any(": null" in r.line for r in lines)


def test_lake_table_round_trip_and_catalog(spark):
    folder = data_folder("odd")
    assert rows_of(L.run_scan_lake_table(spark, folder)) == rows_of(spark.read.parquet(f"{folder}/ordenes.parquet"))
    counts = {r.table_name: r.row_count for r in L.run_register_lake_catalog(spark, folder).collect()}
    assert counts["ordenes_prod_data"] == spark.read.parquet(f"{folder}/ordenes.parquet").count()
    assert spark.table("ordenes_prod_data").count() == counts["ordenes_prod_data"]


def test_inferred_kinds(spark):
    kinds = {(r.table_name, r.column_name): r.kind for r in L.run_infer_snapshot_schema(spark, data_folder("odd")).collect()}
    assert kinds[("ordenes", "total_price")] == "double"
    assert kinds[("ordenes", "products")] == "array"
    assert kinds[("reservas", "seats")] == "bigint"
    assert kinds[("productos", "price")] == "double"
    assert kinds[("usuarios", "created_at")] == "string"



STATEMENTS = [
    (I.run_ingest_snapshot, I.INGEST_SNAPSHOT_SQL),
    (I.run_ingest_restart, I.INGEST_SNAPSHOT_SQL),
    (I.run_publish_snapshot, I.PUBLISH_SNAPSHOT_SQL),
    (P.run_audit_row_counts, P.AUDIT_ROW_COUNTS_SQL),
    (P.run_etl_load_via_results, LD.ETL_LOAD_SQL),
    (P.run_write_query_result, P.WRITE_QUERY_RESULT_SQL),
    (P.run_read_query_result, P.READ_QUERY_RESULT_SQL),
    (L.run_register_lake_catalog, L.REGISTER_LAKE_CATALOG_SQL),
    (L.run_infer_snapshot_schema, L.INFER_SNAPSHOT_SCHEMA_SQL),
    (P.run_ingest_and_load, P.INGEST_AND_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", STATEMENTS, ids=[j.__name__ for j, _ in STATEMENTS])
def test_pipeline_matches_sql(spark, lake, job, sql):
    folder, con = lake
    assert_same_rows(job(spark, folder), con.execute(sql).fetchall())


def test_catalog_name_sees_a_replaced_snapshot(spark):
    """A snapshot published after registration is what the catalog name returns."""
    from marquee.sources.lake import catalog_name, register_snapshot

    root = f"{work_dir(spark, 'test')}/lake"
    # Made-up user items for the test.
    first = spark.createDataFrame([("usuarios-prod", 0, '{"email": {"S": "a@x"}}')], "table_name string, segment int, item string")
    I.ingest(spark, first, root, entities=["usuarios"])
    name = catalog_name("usuarios", "prod")
    register_snapshot(spark, name, snapshot_path(root, "prod", "usuarios-prod"), lake_schema("usuarios"))
    assert spark.table(name).count() == 1
    second = spark.createDataFrame(
        [("usuarios-prod", 0, '{"email": {"S": "b@x"}}'), ("usuarios-prod", 1, '{"email": {"S": "c@x"}}')],
        "table_name string, segment int, item string",
    )
    I.ingest(spark, second, root, entities=["usuarios"])
    assert sorted(r.email for r in spark.table(name).collect()) == ["b@x", "c@x"]
