"""The lake's current orders, kept up to date from a feed of single changes.

A change has the columns of an order, a ``version`` and an ``op``: ``put`` sets
the order to the given row, ``delete`` removes it and needs only its id.  The
newest version of an order counts, whenever it arrives.  So changes may come in
any order and repeatedly; deletes are remembered, and an older change never
brings an order back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.schemas import LAKE_DDL
from marquee.sources import files
from marquee.streaming import jobs

#: Columns of a change.
CHANGE = f"{LAKE_DDL['ordenes']}, version long, op string"


def newest_changes(changes: DataFrame) -> DataFrame:
    """The change that counts for each order id.

    It has the highest version.  Of several with that version a put counts
    before a delete, then the highest total, null being lowest; further ties
    go by the other columns, so that the result never depends on the order of
    arrival.
    """
    rest = [c for c in changes.columns if c not in ("order_id", "version", "op", "total_price")]
    newest = F.max(F.struct("version", (F.col("op") == "put").alias("put"), "total_price", *rest)).alias("newest")
    kept = changes.groupBy("order_id").agg(newest).select("order_id", "newest.*")
    return kept.withColumn("op", F.when(F.col("put"), "put").otherwise("delete")).select(*changes.columns)


def stream_order_changes(changes: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Apply arriving changes to the orders kept below ``out``.

    Every micro-batch adds one small table with its newest change of each
    order, so its work grows with the batch and not with the orders kept; now
    and then those tables are merged into a base.  A table is named by its
    batch and appears by one rename, and a batch that is replayed after a
    restart finds it.
    """
    spark = changes.sparkSession

    def add(batch: DataFrame, batch_id: int) -> None:
        if files.exists(spark, jobs._version_path(f"{out}/changes", batch_id)):
            return
        if batch_id and batch_id % jobs.BATCHES_PER_BASE == 0 and not files.exists(spark, jobs._version_path(f"{out}/bases", batch_id - 1)):
            merged = newest_changes(spark.read.schema(CHANGE).parquet(*jobs.changes_below(spark, out, batch_id)))
            jobs._publish_version(spark, merged, f"{out}/bases", batch_id - 1)
        jobs._publish_version(spark, newest_changes(batch), f"{out}/changes", batch_id)

    return changes.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def current_orders(spark: SparkSession, out: str) -> DataFrame:
    """The orders that exist after all changes so far, with their versions."""
    paths = jobs.changes_below(spark, out, 1 << 62)
    changes = spark.read.schema(CHANGE).parquet(*paths) if paths else spark.createDataFrame([], CHANGE)
    return newest_changes(changes).where("op = 'put'").drop("op")
