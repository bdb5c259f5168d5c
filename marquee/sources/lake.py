"""The JSON Lines lake: snapshots of each source table of a stage.

Layout: the snapshot of source table ``<entity>-<stage>`` lives in folder
``<root>-<stage>/<entity>_<stage>/`` (the source name with hyphens made
underscores), as UTF-8 JSON Lines part files with explicit nulls and
literal non-ASCII text.

Publishing never exposes a partial snapshot: new lines are written to a
staging folder beside the old snapshot by one distributed job, and the
finished folder is swapped in by renaming.  A failed write leaves the old
snapshot in place.  Replaced snapshots move to ``_retired``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.sources import files


def stage_root(root: str, stage: str) -> str:
    return f"{root.rstrip('/')}-{stage}"


def snapshot_folder(source_table: str) -> str:
    """Folder name of a source table's snapshot."""
    return source_table.replace("-", "_")


def snapshot_path(root: str, stage: str, source_table: str) -> str:
    return f"{stage_root(root, stage)}/{snapshot_folder(source_table)}"


def staging_path(root: str, stage: str, label: str) -> str:
    return f"{stage_root(root, stage)}/_staging/{label}-{uuid.uuid4().hex}"


def swap_in(spark: SparkSession, staged: str, target: str, table: str | None = None) -> str | None:
    """Make a finished staged folder the live one, retiring the old; says where that went.

    ``table`` names the catalog table registered over ``target``, if any:
    its cached file listing is dropped, so the next query through the name
    reads the new snapshot rather than the retired files.
    """
    retired = None
    if files.exists(spark, target):
        parent, name = target.rsplit("/", 1)
        retired = f"{parent}/_retired/{name}-{uuid.uuid4().hex}"
        files.rename(spark, target, retired)
    try:
        files.rename(spark, staged, target)
    except Exception:
        if retired:
            files.rename(spark, retired, target)
        raise
    _forget_files(spark, table)
    return retired


def _forget_files(spark: SparkSession, table: str | None) -> None:
    if table and spark.catalog.tableExists(f"`{table}`"):
        spark.catalog.refreshTable(f"`{table}`")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column DataFrame of JSON text as JSON Lines part files."""
    lines.write.text(path)


def write_json_table(df: DataFrame, path: str) -> None:
    """Write a DataFrame as JSON Lines with explicit null members."""
    df.write.option("ignoreNullFields", "false").json(path)


def publish_table(spark: SparkSession, df: DataFrame, root: str, stage: str, entity: str) -> str:
    """Publish a DataFrame as the lake snapshot of ``<entity>-<stage>``."""
    source = f"{entity}-{stage}"
    staged = staging_path(root, stage, snapshot_folder(source))
    write_json_table(df, staged)
    target = snapshot_path(root, stage, source)
    swap_in(spark, staged, target, catalog_name(entity, stage))
    return target


def publish_together(spark: SparkSession, tables: dict[str, DataFrame], root: str, stage: str) -> None:
    """Publish the snapshots of several entities; if one of them fails, every old one stays.

    All are written before the first is swapped in, and a failed swap is
    undone for those before it.
    """
    staged = staging_path(root, stage, "together")
    swapped: list[tuple[str, str | None]] = []
    try:
        for entity, df in tables.items():
            write_json_table(df, f"{staged}/{entity}")
        for entity in tables:
            target = snapshot_path(root, stage, f"{entity}-{stage}")
            swapped.append((entity, swap_in(spark, f"{staged}/{entity}", target, catalog_name(entity, stage))))
    except Exception:
        for entity, retired in swapped:
            target = snapshot_path(root, stage, f"{entity}-{stage}")
            files.rename(spark, target, f"{staged}/{entity}")
            if retired:
                files.rename(spark, retired, target)
            _forget_files(spark, catalog_name(entity, stage))
        raise
    finally:
        files.remove_own_staging(spark, staged)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A snapshot folder as a DataFrame: with the given schema, or inferred."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def line_count(spark: SparkSession, path: str) -> int:
    return spark.read.option("recursiveFileLookup", "true").text(path).count() if files.exists(spark, path) else 0


def register_snapshot(spark: SparkSession, name: str, path: str, schema: T.StructType) -> DataFrame:
    """Register a snapshot folder as a catalog table, replacing an earlier one.

    The table is external: dropping or replacing the registration never
    touches the snapshot files.
    """
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.catalog.createTable(f"`{name}`", path=path, source="json", schema=schema, recursiveFileLookup="true")
    return spark.table(f"`{name}`")


def catalog_name(entity: str, stage: str) -> str:
    """Catalog table name of an entity's snapshot (no hyphens allowed there)."""
    return f"{entity}_{stage}_data"
