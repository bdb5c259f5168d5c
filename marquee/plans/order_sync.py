"""Bringing the warehouse's orders in line with a newer full snapshot."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.validate import Checked, check
from marquee.schemas import ORDENES
from marquee.sources import files
from marquee.sources.warehouse import Warehouse

#: Table that keeps what every synchronisation changed.
CHANGES = "OrdenesCambios"


def order_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """One row per order id whose rows in any of the tables differ: ``order_id``, ``change``, ``rows_before`` and ``rows_after``.

    Each different row is counted on both sides, so repeated rows are compared
    by their number and their order does not matter.  The row counts are those
    of the order table.
    """
    sides = [
        rows.withColumns({"table": F.lit(table), "old": F.lit(old), "new": F.lit(1 - old)})
        for frames, old in ((before, 1), (after, 0)) for table, rows in frames.items()
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sides)
    each = together.groupBy(*[c for c in together.columns if c not in ("old", "new")]).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    headers = lambda side: F.sum(F.when(F.col("table") == ORDENES.table, F.col(side)).otherwise(0))
    ids = each.groupBy(ORDENES.parent_key).agg(headers("old").alias("rows_before"), headers("new").alias("rows_after"), F.bool_or(F.col("old") != F.col("new")).alias("differs"))
    change = F.when(F.col("rows_before") == 0, "inserted").when(F.col("rows_after") == 0, "deleted").otherwise("updated")
    return ids.where("differs").select(ORDENES.parent_key, change.alias("change"), "rows_before", "rows_after")


def sync_orders(wh: Warehouse, snapshot: DataFrame) -> DataFrame:
    """Make the order tables hold what the snapshot's valid orders give, and return what changed.

    Orders that the snapshot lacks go.  Both tables change by one commit, which
    also keeps the list of changes.  A snapshot that changes nothing leaves the
    tables untouched and gives no rows.
    """
    spark, staging = wh.spark, f"{wh.root}/_staging/sync-{uuid.uuid4().hex}"
    check(snapshot, ORDENES).write.parquet(f"{staging}/checked")
    checked = Checked(spark.read.parquet(f"{staging}/checked"), ORDENES)
    after = {ORDENES.table: checked.valid(), ORDENES.child_table: checked.valid_children()}
    before = {table: wh.read(table) if wh.exists(table) else rows.where(F.lit(False)) for table, rows in after.items()}
    order_changes(before, after).write.parquet(f"{staging}/changes")
    changes = spark.read.parquet(f"{staging}/changes")
    if changes.isEmpty():
        changes = spark.createDataFrame([], changes.schema)
    else:
        changes = spark.read.parquet(f"{wh.replace_together(after, {CHANGES: changes})}/{CHANGES}")
    files.remove_own_staging(spark, staging)
    return changes
