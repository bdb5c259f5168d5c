"""Reading the lake tables that the jobs start from.

Tables are Parquet datasets named after the entity inside one folder
(``<folder>/<entity>.parquet``).  Reads project to the lake schema so that
extra stored columns never leak into a job and Spark prunes the rest at
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schemas import LAKE_DDL, TAGGED_ITEMS_DDL, lake_schema
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A lake table projected to its schema (column order and types)."""
    if name == "tagged_items":
        schema = T.StructType.fromDDL(TAGGED_ITEMS_DDL)
    elif name in LAKE_DDL:
        schema = lake_schema(name)
    else:
        return spark.read.parquet(table_path(folder, name))
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


# Files taken per micro-batch: a backlog (a first run, or a restart after a
# long stop) is worked off in bounded batches rather than one huge one, so
# state updates and result merges stay sized to the batch.
FILES_PER_BATCH = 1000


def stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A lake table read as a stream of its files, in file order.

    A table stored as one file is streamed from its folder through a file
    name filter; a table stored as a folder of parts is streamed directly.
    """
    from marquee.sources import files

    schema = T.StructType.fromDDL(TAGGED_ITEMS_DDL) if name == "tagged_items" else lake_schema(name)
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if files.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))
