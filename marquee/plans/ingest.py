"""Ingest: snapshot the tagged source tables of a stage into the JSON Lines lake.

One distributed job scans the listed source tables, decodes every item to
plain JSON and writes each table's lines to its own staging folder, while
an observation counts items and undecodable items per table.  Should that job
fail, each table is written by a job of its own.  Each table
is then published on its own: a table with undecodable items, or whose
publish fails, keeps its old snapshot, the reason is noted under
``_failures``, and the others go on.

A run has an id.  Each published table leaves a marker under
``_runs/<id>/``; rerunning with the same id skips the tables already
published, so an interrupted run resumes without publishing a table twice.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.operators.tagged import plain_json
from marquee.schemas import ENTITIES
from marquee.sources import files
from marquee.sources.lake import (
    catalog_name,
    line_count,
    snapshot_folder,
    snapshot_path,
    stage_root,
    staging_path,
    swap_in,
)
from marquee.sources.tagged import scan_items, source_names

class RunStopped(Exception):
    """Raised to stop a run part-way; a rerun with the same id resumes it."""


INGEST_REPORT = "source_table string, status string, items_scanned bigint, rows_written bigint"


def _marker(root: str, stage: str, run_id: str, source: str) -> str:
    return f"{stage_root(root, stage)}/_runs/{run_id}/{snapshot_folder(source)}.done"


def _read_marker(spark: SparkSession, path: str) -> dict | None:
    if not files.exists(spark, path):
        return None
    return json.loads(files.read_text_file(spark, path))


@dataclass
class TableRun:
    """How the ingest of one source table ended."""

    source: str
    status: str
    items_scanned: int
    rows_written: int
    reason: str | None
    started_at: datetime
    finished_at: datetime


def ingest_tables(
    spark: SparkSession,
    items: DataFrame,
    root: str,
    stage: str = "prod",
    entities=ENTITIES,
    run_id: str | None = None,
    before_publish: Callable[[str], None] | None = None,
) -> list[TableRun]:
    """Snapshot the listed entities of a stage; says for each source table how that ended.

    ``before_publish`` is called with each source name just before its
    snapshot is swapped in.  Raising :class:`RunStopped` there stops the
    run; a rerun with the same ``run_id`` resumes it.  Any other failure of
    a table marks that table failed and the run goes on.
    """
    run_id = run_id or uuid.uuid4().hex
    sources = dict(zip(source_names(stage, entities), entities))
    done: dict[str, TableRun] = {}
    for source in sources:
        marked = _read_marker(spark, _marker(root, stage, run_id, source))
        if marked:
            done[source] = TableRun(source, "ok", marked["items_scanned"], marked["rows_written"], None, datetime.now(), datetime.now())
    todo = [s for s in sources if s not in done]
    begun = datetime.now()
    written = _written(spark, items, root, stage, {s: sources[s] for s in todo}, run_id) if todo else {}
    for source in todo:
        target, lines = snapshot_path(root, stage, source), written[source]
        try:
            if lines.problem:
                raise lines.problem
            if lines.undecodable:
                raise ValueError(f"{lines.undecodable} items of {source} could not be decoded")
            if not files.exists(spark, lines.folder):
                spark.createDataFrame([], "value string").write.text(lines.folder)
            if before_publish:
                before_publish(source)
            swap_in(spark, lines.folder, target, catalog_name(sources[source], stage))
            report = {"items_scanned": lines.scanned, "rows_written": lines.written}
            files.write_text_file(spark, _marker(root, stage, run_id, source), json.dumps(report))
            done[source] = TableRun(source, "ok", lines.scanned, lines.written, None, begun, datetime.now())
        except RunStopped:
            raise
        except Exception as problem:
            reason = f"{type(problem).__name__}: {problem}"
            files.write_text_file(spark, f"{stage_root(root, stage)}/_failures/{run_id}-{snapshot_folder(source)}-{uuid.uuid4().hex[:8]}.txt", reason)
            done[source] = TableRun(source, "failed", lines.scanned, line_count(spark, target), reason, begun, datetime.now())
    # Published parts were moved out; what is left are parts of failed tables.
    for staged in {w.staged for w in written.values() if files.exists(spark, w.staged)}:
        files.remove_own_staging(spark, staged)
    return [done[s] for s in sources]


@dataclass
class _Lines:
    """What one table's items became: decoded lines in a staging folder, or the problem that stopped them."""

    staged: str
    folder: str
    scanned: int = 0
    undecodable: int = 0
    written: int = 0
    problem: Exception | None = None


def _written(spark: SparkSession, items: DataFrame, root: str, stage: str, sources: dict[str, str], run_id: str) -> dict[str, _Lines]:
    """Decode and write the lines of all the tables in one pass; if that fails, of each table on its own."""
    staged = staging_path(root, stage, f"run-{run_id}")
    lines = {s: _Lines(staged, f"{staged}/folder={snapshot_folder(s)}") for s in sources}
    decoded = scan_items(items, stage, list(sources.values())).select("table_name", plain_json("item").alias("value"))
    metrics = []
    for i, source in enumerate(sources):
        mine = F.col("table_name") == source
        metrics += [F.count_if(mine).alias(f"n{i}"), F.count_if(mine & F.col("value").isNull()).alias(f"bad{i}")]
    scanned, kept = Observation(f"ingest-{uuid.uuid4().hex}"), Observation(f"written-{uuid.uuid4().hex}")
    try:
        (
            decoded.observe(scanned, *metrics)
            .where(F.col("value").isNotNull())
            .select(F.regexp_replace("table_name", "-", "_").alias("folder"), "value")
            .observe(kept, *[F.count_if(F.col("folder") == snapshot_folder(s)).alias(f"n{i}") for i, s in enumerate(sources)])
            .write.partitionBy("folder")
            .text(staged)
        )
    except Exception as problem:
        if len(sources) > 1:
            return {s: _written(spark, items, root, stage, {s: e}, run_id)[s] for s, e in sources.items()}
        return {s: replace(line, problem=problem) for s, line in lines.items()}
    for i, line in enumerate(lines.values()):
        line.scanned, line.undecodable, line.written = scanned.get[f"n{i}"], scanned.get[f"bad{i}"], kept.get[f"n{i}"]
    return lines


def ingest(
    spark: SparkSession,
    items: DataFrame,
    root: str,
    stage: str = "prod",
    entities=ENTITIES,
    run_id: str | None = None,
    before_publish: Callable[[str], None] | None = None,
) -> DataFrame:
    """The same run as :func:`ingest_tables`, as a report with one row per source table."""
    runs = ingest_tables(spark, items, root, stage, entities, run_id, before_publish)
    return spark.createDataFrame([(r.source, r.status, r.items_scanned, r.rows_written) for r in runs], INGEST_REPORT)


def lake_lines(spark: SparkSession, root: str, stage: str = "prod", entities=ENTITIES) -> DataFrame:
    """The published lines of each source table: ``(table_name, line)``."""
    parts = []
    for e in entities:
        source = f"{e}-{stage}"
        path = snapshot_path(root, stage, source)
        if files.exists(spark, path):
            parts.append(spark.read.option("recursiveFileLookup", "true").text(path).select(F.lit(source).alias("table_name"), F.col("value").alias("line")))
    if not parts:
        return spark.createDataFrame([], "table_name string, line string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_report(spark: SparkSession, root: str, stage: str = "prod", entities=ENTITIES) -> DataFrame:
    """Per source table: its snapshot folder and the lines it now holds."""
    rows = []
    for e in entities:
        source = f"{e}-{stage}"
        rows.append((source, snapshot_folder(source), line_count(spark, snapshot_path(root, stage, source))))
    return spark.createDataFrame(rows, "source_table string, folder string, rows bigint")


# Jobs over a folder of lake tables; output goes to a fresh lake below the
# session's checkpoint folder.


def _fresh_root(spark) -> str:
    from marquee.session import work_dir

    return f"{work_dir(spark, 'ingest')}/lake"


def run_ingest_snapshot(spark, folder: str, stage: str = "prod", entities=ENTITIES) -> DataFrame:
    from marquee.sources.tables import read_table

    return ingest(spark, read_table(spark, folder, "tagged_items"), _fresh_root(spark), stage, entities)


def run_ingest_restart(spark, folder: str, stage: str = "prod", entities=ENTITIES) -> DataFrame:
    """An ingest stopped after two tables are published, then resumed.

    The resumed run skips the published tables and finishes the rest; the
    lake ends as after one uninterrupted run.
    """
    from marquee.sources.tables import read_table

    items = read_table(spark, folder, "tagged_items")
    root = _fresh_root(spark)
    run_id = uuid.uuid4().hex
    published: list[str] = []

    def stop_at_third(source: str) -> None:
        if len(published) == 2:
            raise RunStopped(f"stopped before publishing {source}")
        published.append(source)

    try:
        ingest(spark, items, root, stage, entities, run_id=run_id, before_publish=stop_at_third)
    except RunStopped:
        pass
    return ingest(spark, items, root, stage, entities, run_id=run_id)


def run_write_jsonl(spark, folder: str, stage: str = "prod", entities=ENTITIES) -> DataFrame:
    """Writes each source table's decoded items as JSON Lines and reads the lines back."""
    from marquee.sources.tables import read_table

    root = _fresh_root(spark)
    ingest(spark, read_table(spark, folder, "tagged_items"), root, stage, entities)
    return lake_lines(spark, root, stage, entities)


def run_publish_snapshot(spark, folder: str, stage: str = "prod", entities=ENTITIES) -> DataFrame:
    from marquee.sources.tables import read_table

    root = _fresh_root(spark)
    ingest(spark, read_table(spark, folder, "tagged_items"), root, stage, entities)
    return snapshot_report(spark, root, stage, entities)


# DuckDB statements of the ingest reports: every listed table of the stage is
# published whole, so each snapshot holds one line per item.
_STAGE_ITEMS = """
WITH listed(entity, pos) AS (VALUES ('usuarios', 1), ('productos', 2), ('peliculas', 3),
                                    ('horarios', 4), ('reservas', 5), ('ordenes', 6)),
counts AS (
  SELECT l.entity, l.entity || '-prod' AS source_table, count(t.item) AS items
  FROM listed l LEFT JOIN tagged_items t ON t.table_name = l.entity || '-prod'
  GROUP BY l.entity
)
"""
INGEST_SNAPSHOT_SQL = _STAGE_ITEMS + "SELECT source_table, 'ok' AS status, items AS items_scanned, items AS rows_written FROM counts"
PUBLISH_SNAPSHOT_SQL = _STAGE_ITEMS + "SELECT source_table, replace(source_table, '-', '_') AS folder, items AS rows FROM counts"
