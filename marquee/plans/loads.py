"""Loading the lake into the relational warehouse.

Strict load (:func:`load_strict`): the six entities in order, each all or
nothing.  An entity is checked in one pass: its checked rows are staged
while an observation counts rows, invalid rows and product elements; only
when nothing is invalid are headers (and bridge rows) cut from the staged
rows and moved into the tables.  Order
headers and their bridge rows are published together, bridge rows only
when there are any.  A failed entity is reported and the run goes on.

Lenient load (:func:`load_lenient`): every valid row is loaded, and every
invalid row goes to the ``Quarantine`` table with its reasons; all three
outputs are cut from one checked pass.

Runs have ids.  What an entity adds is one commit, named by run and entity,
and holds the entity's report.  Rerunning with the same id skips entities
that have a commit, so a restarted load never holds a second copy of any row
nor order headers without their bridge rows.  Failed validation is final and
leaves a commit without rows; any other failure is noted under ``_failures``
and tried again by the next run.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.operators.validate import ERRORS, Checked, check, is_valid, quarantine_rows
from marquee.plans.entities import (
    ETL_ORDER_PRODUCTS_LENIENT_SQL,
    ETL_ORDERS_LENIENT_SQL,
    ETL_PRODUCTS_SQL,
    duckdb_checked,
)
from marquee.schemas import CONTRACTS, ENTITIES, TARGET_TABLES, Contract
from marquee.sources import files
from marquee.sources.warehouse import Warehouse

LOAD_REPORT = "table_name string, status string, rows_extracted bigint, rows_loaded bigint"
LENIENT_REPORT = "table_name string, rows_extracted bigint, rows_loaded bigint, rows_rejected bigint"
QUARANTINE = "Quarantine"


class LoadStopped(Exception):
    """Raised to stop a load part-way; a rerun with the same id resumes it."""


def _elements(contract: Contract) -> F.Column:
    """Elements of the non-null child arrays (null elements included)."""
    kids = F.col(contract.children)
    return F.coalesce(F.sum(F.when(kids.isNotNull(), F.size(kids))), F.lit(0))


def _counts(checked: DataFrame, contract: Contract, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    metrics = [F.count(F.lit(1)).alias("rows"), F.count_if(F.size(ERRORS) > 0).alias("invalid")]
    if contract.children:
        metrics.append(_elements(contract).alias("elements"))
    return checked.observe(obs, *metrics), obs


def _check_once(wh: Warehouse, df: DataFrame, contract: Contract, keep_raw: bool) -> tuple[Checked, dict, str]:
    """Check an entity in one pass and stage the checked rows; (checked rows, counts, staged folder).

    Parsing and validation run once.  Headers, bridge rows and quarantine
    rows are then cut from the staged, columnar result, which also cuts the
    lineage back to the lake.  The stored row is kept only for rejected
    rows.  The caller removes the staged folder once its outputs are
    published.
    """
    rows = check(df, contract, keep_raw=keep_raw)
    if keep_raw:
        rows = rows.withColumn("_raw", F.when(~is_valid(), F.col("_raw")))
    counted, obs = _counts(rows, contract, f"check-{contract.entity}-{uuid.uuid4().hex[:6]}")
    path = f"{wh.root}/_staging/checked-{contract.entity}-{uuid.uuid4().hex}"
    counted.write.parquet(path)
    return Checked(wh.spark.read.parquet(path), contract), obs.get, path


@dataclass
class EntityLoad:
    """How the load of one entity ended; ``report`` has a row for each of its tables."""

    entity: str
    report: list
    failed_fields: list[str]
    reason: str | None
    started_at: datetime | None = None
    finished_at: datetime | None = None


def _validation_failure(checked: Checked, entity: str) -> tuple[list[str], str]:
    """The fields on which rows fail, and one of them with the key of such a row."""
    key = checked.contract.key
    found = checked.invalid().select(F.explode(ERRORS).alias("field"), key).groupBy("field").agg(F.min(key).alias("key")).orderBy("field").collect()
    return [r.field for r in found], f"{entity} has invalid rows: {found[0].field} fails where {key} is {found[0].key}"


def load_entity_strict(wh: Warehouse, df: DataFrame, contract: Contract, commit_id: str) -> EntityLoad:
    """Validate one entity and commit it with its bridge rows."""
    checked, m, checked_path = _check_once(wh, df, contract, keep_raw=False)
    report = [[contract.table, "loaded", m["rows"], m["rows"]]]
    if contract.children:
        report.append([contract.child_table, "loaded" if m["elements"] else "empty", m["elements"], m["elements"]])
    tables = {contract.table: checked.valid()}
    if contract.children and m["elements"]:
        tables[contract.child_table] = checked.valid_children()
    failed_fields, reason = [], None
    if m["invalid"]:
        tables, report = {}, [[t, "failed", n, 0] for t, _, n, _ in report]
        failed_fields, reason = _validation_failure(checked, contract.entity)
    done = EntityLoad(contract.entity, report, failed_fields, reason)
    wh.commit(tables, commit_id, json.dumps([done.entity, done.report, done.failed_fields, done.reason]))
    files.remove_own_staging(wh.spark, checked_path)
    return done


def load_entities(
    spark: SparkSession,
    lake: dict[str, DataFrame],
    wh: Warehouse,
    entities=ENTITIES,
    run_id: str | None = None,
    after_entity: Callable[[str], None] | None = None,
) -> list[EntityLoad]:
    """Load the entities in order; says for each how that ended."""
    run_id = run_id or uuid.uuid4().hex
    loads = []
    for entity in entities:
        contract, commit_id, started_at = CONTRACTS[entity], f"{run_id}-{entity}", datetime.now()
        note = wh.note(commit_id)
        try:
            done = EntityLoad(*json.loads(note)) if note else load_entity_strict(wh, lake[entity], contract, commit_id)
        except Exception as problem:
            reason = f"{type(problem).__name__}: {problem}"
            files.write_text_file(spark, f"{wh.root}/_failures/{commit_id}-{uuid.uuid4().hex[:8]}.txt", reason)
            done = EntityLoad(entity, [[t, "failed", 0, 0] for t in (contract.table, contract.child_table) if t], [], reason)
        loads.append(replace(done, started_at=started_at, finished_at=datetime.now()))
        if after_entity:
            after_entity(entity)
    return loads


def load_strict(
    spark: SparkSession,
    lake: dict[str, DataFrame],
    wh: Warehouse,
    entities=ENTITIES,
    run_id: str | None = None,
    after_entity: Callable[[str], None] | None = None,
) -> DataFrame:
    """The same load as :func:`load_entities`, as a report with one row per target table."""
    loads = load_entities(spark, lake, wh, entities, run_id, after_entity)
    return spark.createDataFrame([tuple(r) for done in loads for r in done.report], LOAD_REPORT)


def load_lenient(spark: SparkSession, lake: dict[str, DataFrame], wh: Warehouse, entities=ENTITIES) -> DataFrame:
    """Load every valid row and quarantine the rest; counts per target table."""
    rows = []
    for entity in entities:
        contract = CONTRACTS[entity]
        checked, m, checked_path = _check_once(wh, lake[entity], contract, keep_raw=True)
        tables = {contract.table: checked.valid(), QUARANTINE: quarantine_rows(checked, entity)}
        if contract.children:
            tables[contract.child_table] = checked.valid_children()
        folder = wh.commit(tables)
        files.remove_own_staging(spark, checked_path)
        rows.append((contract.table, m["rows"], m["rows"] - m["invalid"], m["invalid"]))
        if contract.children:
            loaded = spark.read.parquet(f"{folder}/{contract.child_table}").count()
            rows.append((contract.child_table, m["elements"], loaded, m["elements"] - loaded))
    order = {t: i for i, t in enumerate(TARGET_TABLES)}
    rows.sort(key=lambda r: order.get(r[0], len(order)))
    return spark.createDataFrame(rows, LENIENT_REPORT)


def table_sizes(spark: SparkSession, wh: Warehouse, tables=TARGET_TABLES) -> DataFrame:
    """Rows each warehouse table holds (0 for tables never written)."""
    return spark.createDataFrame([(t, wh.row_count(t)) for t in tables], "table_name string, rows_in_table bigint")


# Jobs over a folder of lake tables; each writes a fresh warehouse below the
# session's checkpoint folder.


def fresh_warehouse(spark) -> Warehouse:
    from marquee.session import work_dir

    return Warehouse(spark, f"{work_dir(spark, 'warehouse')}/warehouse")


def _lake(spark, folder: str) -> dict[str, DataFrame]:
    from marquee.sources.tables import read_table

    return {e: read_table(spark, folder, e) for e in ENTITIES}


def run_etl_load(spark, folder: str) -> DataFrame:
    return load_strict(spark, _lake(spark, folder), fresh_warehouse(spark))


def run_etl_lenient_load(spark, folder: str) -> DataFrame:
    return load_lenient(spark, _lake(spark, folder), fresh_warehouse(spark))


def run_etl_restart(spark, folder: str) -> DataFrame:
    """A load stopped after three entities, restarted with the same run id."""
    wh = fresh_warehouse(spark)
    lake = _lake(spark, folder)
    run_id = uuid.uuid4().hex

    def stop_after_third(entity: str) -> None:
        if entity == ENTITIES[2]:
            raise LoadStopped(f"stopped after {entity}")

    try:
        load_strict(spark, lake, wh, run_id=run_id, after_entity=stop_after_third)
    except LoadStopped:
        pass
    load_strict(spark, lake, wh, run_id=run_id)
    return table_sizes(spark, wh)


def _valid_products(spark, folder: str) -> DataFrame:
    from marquee.plans.entities import strict_rows
    from marquee.sources.tables import read_table

    return strict_rows(read_table(spark, folder, "productos"), CONTRACTS["productos"])


def run_append_to_table(spark, folder: str) -> DataFrame:
    """Appends the valid product catalog twice to an existing empty table."""
    wh = fresh_warehouse(spark)
    rows = _valid_products(spark, folder)
    wh.create("Productos", rows.schema)
    wh.append("Productos", rows)
    wh.append("Productos", rows)
    return wh.read("Productos")


def run_load_overwrite(spark, folder: str) -> DataFrame:
    """Replaces the product table with the valid catalog twice; one copy remains."""
    wh = fresh_warehouse(spark)
    rows = _valid_products(spark, folder)
    wh.replace("Productos", rows)
    wh.replace("Productos", rows)
    return wh.read("Productos")


def run_load_orders_atomic(spark, folder: str) -> DataFrame:
    """Valid order headers and their bridge rows appended as one unit."""
    from marquee.operators.validate import lenient
    from marquee.sources.tables import read_table

    checked = lenient(read_table(spark, folder, "ordenes"), CONTRACTS["ordenes"])
    added = fresh_warehouse(spark).append_together(
        {"Ordenes": checked.valid(), "OrdenesProductos": checked.valid_children()}
    )
    return spark.createDataFrame(list(added.items()), "table_name string, rows_added bigint")


# DuckDB statements of the load reports, from the same entity rules as the
# entity jobs' statements.


def _load_report_sql() -> str:
    parts = []
    for entity in ENTITIES:
        c = CONTRACTS[entity]
        parts.append(
            f"SELECT '{c.table}' AS table_name, "
            "CASE WHEN count(*) FILTER (WHERE bad) = 0 THEN 'loaded' ELSE 'failed' END AS status, "
            "count(*) AS rows_extracted, "
            "CASE WHEN count(*) FILTER (WHERE bad) = 0 THEN count(*) ELSE 0 END AS rows_loaded "
            f"FROM ({duckdb_checked(c)})"
        )
    o = CONTRACTS["ordenes"]
    parts.append(
        f"SELECT '{o.child_table}', "
        "CASE WHEN count(*) FILTER (WHERE bad) > 0 THEN 'failed' "
        "WHEN coalesce(sum(len(products)), 0) = 0 THEN 'empty' ELSE 'loaded' END, "
        "coalesce(sum(len(products)), 0), "
        "CASE WHEN count(*) FILTER (WHERE bad) = 0 THEN coalesce(sum(len(products)), 0) ELSE 0 END "
        f"FROM ({duckdb_checked(o)})"
    )
    return "\nUNION ALL\n".join(parts)


def _lenient_report_sql() -> str:
    parts = [
        f"SELECT '{CONTRACTS[e].table}' AS table_name, count(*) AS rows_extracted, "
        "count(*) FILTER (WHERE NOT bad) AS rows_loaded, count(*) FILTER (WHERE bad) AS rows_rejected "
        f"FROM ({duckdb_checked(CONTRACTS[e])})"
        for e in ENTITIES
    ]
    o = CONTRACTS["ordenes"]
    parts.append(
        f"SELECT '{o.child_table}', coalesce(sum(len(products)), 0), "
        "coalesce(sum(len(products)) FILTER (WHERE NOT bad), 0), "
        "coalesce(sum(len(products)), 0) - coalesce(sum(len(products)) FILTER (WHERE NOT bad), 0) "
        f"FROM ({duckdb_checked(o)})"
    )
    return "\nUNION ALL\n".join(parts)


ETL_LOAD_SQL = _load_report_sql()
ETL_LENIENT_LOAD_SQL = _lenient_report_sql()
ETL_RESTART_SQL = f"SELECT table_name, rows_loaded AS rows_in_table FROM ({ETL_LOAD_SQL})"
APPEND_TO_TABLE_SQL = f"SELECT * FROM ({ETL_PRODUCTS_SQL}) UNION ALL SELECT * FROM ({ETL_PRODUCTS_SQL})"
LOAD_OVERWRITE_SQL = ETL_PRODUCTS_SQL
LOAD_ORDERS_ATOMIC_SQL = (
    f"SELECT 'Ordenes' AS table_name, count(*) AS rows_added FROM ({ETL_ORDERS_LENIENT_SQL}) "
    f"UNION ALL SELECT 'OrdenesProductos', count(*) FROM ({ETL_ORDER_PRODUCTS_LENIENT_SQL})"
)
