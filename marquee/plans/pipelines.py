"""End-to-end jobs: stored extracts, report views and exports, audits.

* :func:`store_extracts` runs the six extracts and stores each result.
* :func:`load_via_results` is the load as first built: extracts stored as
  text, read back, coerced and validated by the same contracts, loaded.
* :func:`create_report_views` registers the seven report views.
* :func:`export_reports` stores every report result with a header.
* :func:`audit_counts` reports the rows of each stage of ingest and load.
* :func:`ingest_and_load` decodes a stage's tagged items, publishes the
  lake snapshot and loads it leniently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.tagged import decode_typed
from marquee.plans import reports as R
from marquee.plans.entities import duckdb_checked, validation_summary
from marquee.plans.extracts import EXTRACT_COLUMNS, EXTRACT_NAMES, extract
from marquee.plans.ingest import ingest
from marquee.plans.loads import ETL_LENIENT_LOAD_SQL, load_lenient, load_strict
from marquee.plans.views import create_views
from marquee.schemas import CONTRACTS, ENTITIES, NUMBER, TEXT, TIME, lake_schema
from marquee.session import work_dir
from marquee.sources.lake import publish_table, read_snapshot
from marquee.sources.results import read_result, write_result
from marquee.sources.tables import read_table, table_path
from marquee.sources.tagged import scan_items
from marquee.sources.warehouse import Warehouse


def store_extracts(lake: dict[str, DataFrame], out: str) -> DataFrame:
    """Store each entity's extract under ``out/<extract name>``; rows and header per extract."""
    rows = []
    for entity, df in lake.items():
        name = EXTRACT_NAMES[entity]
        stored = write_result(extract(df, entity), f"{out}/{name}", name)
        rows.append((name, stored, ",".join(EXTRACT_COLUMNS[entity])))
    spark = next(iter(lake.values())).sparkSession
    return spark.createDataFrame(rows, "extract_name string, row_count bigint, header string")


def load_via_results(spark: SparkSession, lake: dict[str, DataFrame], out: str, wh: Warehouse) -> DataFrame:
    """Store the extracts, read them back as text, and load them strictly."""
    store_extracts(lake, out)
    texts = {e: read_result(spark, f"{out}/{EXTRACT_NAMES[e]}") for e in lake}
    return load_strict(spark, texts, wh, entities=list(lake))


def report_frames(spark: SparkSession, lake: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven reports over the lake tables, keyed by report name."""
    sales = R.product_sales(lake["ordenes"])
    return {
        "order_details": R.order_details(lake["ordenes"]),
        "reservations_with_movies": R.reservations_with_movies(lake["reservas"], lake["horarios"], lake["peliculas"]),
        "product_sales": sales,
        "best_selling_products": R.best_selling_products(sales, lake["productos"]),
        "user_purchase_history": R.user_purchase_history(lake["usuarios"], lake["ordenes"]),
        "showing_availability": R.showing_availability(lake["horarios"], lake["peliculas"]),
        "tenant_reservation_revenue": R.tenant_reservation_revenue(lake["reservas"], lake["ordenes"]),
    }


def create_report_views(spark: SparkSession, folder: str) -> DataFrame:
    """Create or replace the seven report views over the lake tables in ``folder``; rows each returns now.

    The views are SQL text over the tables' locations, so each query of a
    view lists and reads the tables' current files.  The best-seller view
    is defined over the sales view.
    """
    tables = {e: f"parquet.`{table_path(folder, e)}`" for e in ENTITIES}
    return create_views(spark, tables)


def export_reports(spark: SparkSession, lake: dict[str, DataFrame], out: str) -> DataFrame:
    """Store every report under ``out/<report>``, header first; rows stored per report."""
    rows = [(name, write_result(df, f"{out}/{name}", name)) for name, df in report_frames(spark, lake).items()]
    return spark.createDataFrame(rows, "report_name string, row_count bigint")


def audit_counts(spark: SparkSession, items: DataFrame, lake: dict[str, DataFrame], root: str, stage: str = "prod") -> DataFrame:
    """Rows at each stage per entity: scanned, written, extracted, valid.

    Scanned and written items come from the observation of the ingest job;
    extracted and valid rows from the validation pass over the lake.
    """
    ingested = ingest(spark, items, root, stage).select(
        F.col("source_table").substr(F.lit(1), F.length("source_table") - len(f"-{stage}")).alias("entity"), "items_scanned", "rows_written"
    )
    checked = validation_summary(lake).select(
        F.col("table_name").alias("entity"),
        F.col("rows_checked").alias("rows_extracted"),
        (F.col("rows_checked") - F.col("rows_invalid")).alias("rows_valid"),
    )
    return ingested.join(checked, "entity", "left")


def ingest_and_load(spark: SparkSession, items: DataFrame, root: str, wh: Warehouse, stage: str = "prod") -> DataFrame:
    """Decode each entity's items, publish the lake snapshot, load it leniently."""
    lake = {}
    for entity in ENTITIES:
        decoded = decode_typed(scan_items(items, stage, [entity]), lake_schema(entity))
        path = publish_table(spark, decoded, root, stage, entity)
        lake[entity] = read_snapshot(spark, path, lake_schema(entity))
    report = load_lenient(spark, lake, wh)
    return report.select("table_name", "rows_loaded", "rows_rejected")


# Jobs over a folder of lake tables; output goes to fresh folders below the
# session's checkpoint folder.


def _lake(spark, folder: str) -> dict[str, DataFrame]:
    return {e: read_table(spark, folder, e) for e in ENTITIES}


def run_write_query_result(spark, folder: str) -> DataFrame:
    return store_extracts(_lake(spark, folder), f"{work_dir(spark, 'results')}/results")


def run_read_query_result(spark, folder: str) -> DataFrame:
    out = f"{work_dir(spark, 'results')}/results"
    write_result(extract(read_table(spark, folder, "usuarios"), "usuarios"), f"{out}/extract_users")
    return read_result(spark, f"{out}/extract_users")


def run_etl_load_via_results(spark, folder: str) -> DataFrame:
    base = work_dir(spark, "results")
    return load_via_results(spark, _lake(spark, folder), f"{base}/results", Warehouse(spark, f"{base}/warehouse"))


def run_report_views(spark, folder: str) -> DataFrame:
    return create_report_views(spark, folder)


def run_report_exports(spark, folder: str) -> DataFrame:
    return export_reports(spark, _lake(spark, folder), f"{work_dir(spark, 'reports')}/reports")


def run_audit_row_counts(spark, folder: str, stage: str = "prod") -> DataFrame:
    items = read_table(spark, folder, "tagged_items")
    return audit_counts(spark, items, _lake(spark, folder), f"{work_dir(spark, 'audit')}/lake", stage)


def run_ingest_and_load(spark, folder: str, stage: str = "prod") -> DataFrame:
    base = work_dir(spark, "ingest-load")
    items = read_table(spark, folder, "tagged_items")
    return ingest_and_load(spark, items, f"{base}/lake", Warehouse(spark, f"{base}/warehouse"), stage)


# DuckDB statement of the audit: items per source table, lines written for
# them, lake rows and the rows passing each entity contract.
AUDIT_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{e}' AS entity, "
    f"(SELECT count(*) FROM tagged_items WHERE table_name = '{e}-prod') AS items_scanned, "
    f"(SELECT count(*) FROM tagged_items WHERE table_name = '{e}-prod') AS rows_written, "
    "count(*) AS rows_extracted, count(*) FILTER (WHERE NOT bad) AS rows_valid "
    f"FROM ({duckdb_checked(CONTRACTS[e])})"
    for e in ENTITIES
)

# Stored extracts: one row per extract with its data rows and header.
WRITE_QUERY_RESULT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{EXTRACT_NAMES[e]}' AS extract_name, count(*) AS row_count, "
    f"'{','.join(EXTRACT_COLUMNS[e])}' AS header FROM {e}"
    for e in ENTITIES
)
# A stored user extract reads back as the extract itself.
READ_QUERY_RESULT_SQL = "SELECT email, tenant_id, nombre, created_at FROM usuarios"


def _decoded_sql(entity: str) -> str:
    """DuckDB statement decoding one entity's tagged items of the prod stage into its lake columns."""
    contract = CONTRACTS[entity]
    cols = []
    for f in contract.fields:
        if f.kind in (TEXT, TIME):
            cols.append(f"json_extract_string(item, '$.{f.name}.S') AS {f.name}")
        elif f.kind == NUMBER:
            cols.append(f"TRY_CAST(json_extract_string(item, '$.{f.name}.N') AS DOUBLE) AS {f.name}")
        else:
            n = f"TRY_CAST(json_extract_string(item, '$.{f.name}.N') AS DECIMAL(38,10))"
            cols.append(f"CASE WHEN {n} = floor({n}) THEN TRY_CAST({n} AS BIGINT) END AS {f.name}")
    if contract.children:
        cols.append(
            "list_transform(CAST(json_extract(item, '$.products.L') AS JSON[]), lambda e: "
            "CASE WHEN json_type(e, '$.M') = 'OBJECT' THEN {"
            "'product_id': json_extract_string(e, '$.M.product_id.S'), "
            "'name': json_extract_string(e, '$.M.name.S'), "
            "'price': TRY_CAST(json_extract_string(e, '$.M.price.N') AS DOUBLE)} END) AS products"
        )
    return f"SELECT {', '.join(cols)} FROM tagged_items WHERE table_name = '{entity}-prod'"


# Items decoded under the lake tables' names, then the lenient load report.
INGEST_AND_LOAD_SQL = (
    "WITH "
    + ", ".join(f"{e} AS ({_decoded_sql(e)})" for e in ENTITIES)
    + f" SELECT table_name, rows_loaded, rows_rejected FROM ({ETL_LENIENT_LOAD_SQL})"
)
