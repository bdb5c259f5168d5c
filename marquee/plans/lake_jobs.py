"""Jobs on lake snapshots: publish tables, register them, and find their schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.plans.extracts import EXTRACT_COLUMNS
from marquee.schemas import ENTITIES, lake_schema
from marquee.session import work_dir
from marquee.sources.lake import catalog_name, publish_table, read_snapshot, register_snapshot
from marquee.sources.tables import read_table

# Kind reported for each inferred Spark type.
KINDS = (
    (T.LongType, "bigint"),
    (T.IntegerType, "bigint"),
    (T.DoubleType, "double"),
    (T.BooleanType, "boolean"),
    (T.StringType, "string"),
    (T.ArrayType, "array"),
    (T.StructType, "struct"),
)


def kind_of(dt: T.DataType) -> str:
    for cls, kind in KINDS:
        if isinstance(dt, cls):
            return kind
    return "string"


def snapshot_kinds(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Column kinds of each snapshot, inferred from every line (no sampling)."""
    rows = []
    for table, path in paths.items():
        schema = read_snapshot(spark, path).schema
        rows.extend((table, f.name, kind_of(f.dataType)) for f in schema.fields)
    return spark.createDataFrame(rows, "table_name string, column_name string, kind string")


def register_lake(spark: SparkSession, paths: dict[str, str], stage: str = "prod") -> DataFrame:
    """Register each entity's snapshot as ``<entity>_<stage>_data``; rows per table."""
    rows = []
    for entity, path in paths.items():
        name = catalog_name(entity, stage)
        table = register_snapshot(spark, name, path, lake_schema(entity))
        rows.append((name, table.count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def publish_lake(spark: SparkSession, folder: str, root: str, stage: str = "prod", entities=ENTITIES) -> dict[str, str]:
    """Publish the lake tables of a folder as JSON Lines snapshots; paths by entity."""
    return {e: publish_table(spark, read_table(spark, folder, e), root, stage, e) for e in entities}


# Jobs over a folder of lake tables; snapshots go to a fresh lake below the
# session's checkpoint folder.


def run_scan_lake_table(spark, folder: str, stage: str = "prod") -> DataFrame:
    root = f"{work_dir(spark, 'lake')}/lake"
    path = publish_lake(spark, folder, root, stage, ["ordenes"])["ordenes"]
    return register_snapshot(spark, catalog_name("ordenes", stage), path, lake_schema("ordenes"))


def run_infer_snapshot_schema(spark, folder: str) -> DataFrame:
    root = f"{work_dir(spark, 'lake')}/lake"
    return snapshot_kinds(spark, publish_lake(spark, folder, root))


def run_register_lake_catalog(spark, folder: str, stage: str = "prod") -> DataFrame:
    root = f"{work_dir(spark, 'lake')}/lake"
    return register_lake(spark, publish_lake(spark, folder, root, stage), stage)


# The registered snapshot holds the stored orders, value for value; elements
# are unnamed rows (product_id, name, price).
SCAN_LAKE_TABLE_SQL = """
SELECT order_id, email, tenant_id, created_at, total_price,
       list_transform(products, lambda e: CASE WHEN e IS NOT NULL THEN row(e.product_id, e.name, e.price) END) AS products
FROM ordenes
"""

# Registered snapshots return the lake tables' rows.
REGISTER_LAKE_CATALOG_SQL = "\nUNION ALL\n".join(
    f"SELECT '{e}_prod_data' AS table_name, count(*) AS row_count FROM {e}" for e in ENTITIES
)


# Snapshot column kinds: the kind of the stored values' type, or string when
# every value is null.  The extracts name every lake column.
INFER_SNAPSHOT_SCHEMA_SQL = "\nUNION ALL\n".join(
    f"SELECT '{e}' AS table_name, '{c}' AS column_name, CASE "
    f"WHEN count({c}) = 0 THEN 'string' "
    f"WHEN typeof(any_value({c})) LIKE '%[]' THEN 'array' "
    f"WHEN typeof(any_value({c})) LIKE 'STRUCT%' THEN 'struct' "
    f"WHEN typeof(any_value({c})) IN ('BIGINT', 'DOUBLE', 'BOOLEAN') THEN lower(typeof(any_value({c}))) "
    f"ELSE 'string' END AS kind FROM {e}"
    for e in ENTITIES
    for c in EXTRACT_COLUMNS[e]
)
