"""A whole run of ingest and load, with a lasting log of how every table ended."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.ingest import ingest_tables
from marquee.plans.loads import fresh_warehouse, load_entities
from marquee.schemas import ENTITIES
from marquee.session import checkpoint_root, work_dir
from marquee.sources.tables import read_table
from marquee.sources.warehouse import Warehouse

LOG_TABLE = "Ejecuciones"
LOG_ROW = "job string, entity string, status string, failed_fields array<string>, reason string, started_at timestamp, finished_at timestamp"


def logged_run(spark: SparkSession, items: DataFrame, lake: dict[str, DataFrame], lake_root: str, wh: Warehouse, log: Warehouse, stage: str = "prod") -> DataFrame:
    """Ingest a stage's items, load the lake tables, and log one row per job and entity.

    A failed table is logged with its reason and stops no other.  The rows of
    this run are returned as the log holds them; rows of earlier runs stay there.
    """
    run_id = uuid.uuid4().hex
    rows = [
        (run_id, "ingest", entity, r.status, [], r.reason, r.started_at, r.finished_at)
        for entity, r in zip(ENTITIES, ingest_tables(spark, items, lake_root, stage, run_id=run_id))
    ]
    for done in load_entities(spark, lake, wh, run_id=run_id):
        status = "failed" if done.report[0][1] == "failed" else "ok"
        rows.append((run_id, "load", done.entity, status, done.failed_fields, done.reason, done.started_at, done.finished_at))
    log.append(LOG_TABLE, spark.createDataFrame(rows, f"run_id string, {LOG_ROW}").coalesce(1))
    return log.read(LOG_TABLE).where(f"run_id = '{run_id}'").drop("run_id")


def run_logged_run(spark: SparkSession, folder: str, stage: str = "prod") -> DataFrame:
    """Ingest and load into fresh folders; the log is kept for all runs below the checkpoint folder."""
    lake = {e: read_table(spark, folder, e) for e in ENTITIES}
    log = Warehouse(spark, f"{checkpoint_root(spark)}/run-log")
    return logged_run(spark, read_table(spark, folder, "tagged_items"), lake, f"{work_dir(spark, 'run')}/lake", fresh_warehouse(spark), log, stage)
