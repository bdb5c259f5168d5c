"""Complete sets of lake tables for single tenants.

An export has one folder per lake table and in it one per tenant,
``<root>/current/<table>/tenant=t-<name>``.  Every such folder is a Parquet data
set of its own with the table's columns.  The prefix keeps a tenant without a
name apart from rows without a tenant, which are under ``tenant=none``.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.customers import plain_key
from marquee.schemas import ENTITIES
from marquee.session import work_dir
from marquee.sources import files
from marquee.sources.lake import swap_in
from marquee.sources.tables import read_table


def _folder_name() -> Column:
    return F.coalesce(F.concat(F.lit("t-"), plain_key("tenant_id")), F.lit("none"))


def export_tenants(spark: SparkSession, lake: dict[str, DataFrame], root: str) -> DataFrame:
    """Write one data set per tenant and table, and count their rows as written.

    Tenants are told apart without regard to case and surrounding spaces; rows
    stay as they are.  The export appears as a whole and replaces the one
    before, which stays if anything fails.  A tenant without rows in a table
    gets an empty data set with the table's columns.  Tenants with very many
    rows are written by several tasks, and those with few share one.
    """
    staged = f"{root}/_staging/export-{uuid.uuid4().hex}"
    for table, rows in lake.items():
        placed = rows.withColumn("tenant", _folder_name())
        placed.hint("rebalance", "tenant").write.partitionBy("tenant").parquet(f"{staged}/{table}")
    found = {table: {n.removeprefix("tenant=") for n in files.list_names(spark, f"{staged}/{table}") if n.startswith("tenant=")} for table in lake}
    for table, rows in lake.items():
        empty = spark.createDataFrame([], rows.schema).coalesce(1)
        for name in sorted(set().union(*found.values()) - found[table]):
            empty.write.parquet(f"{staged}/{table}/tenant={name}")
    swap_in(spark, staged, f"{root}/current")
    return export_counts(spark, root, list(lake))


def export_counts(spark: SparkSession, root: str, tables: list[str]) -> DataFrame:
    """Rows of every data set of the current export: ``tenant``, ``table_name`` and ``row_count``."""
    names = [(n.removeprefix("tenant="), t) for t in tables for n in files.list_names(spark, f"{root}/current/{t}") if n.startswith("tenant=")]
    # In folder names Spark writes some characters as %XX.
    sets = spark.createDataFrame(names, "tenant string, table_name string").withColumn("tenant", F.url_decode(F.replace("tenant", F.lit("+"), F.lit("%2B"))))
    counts = [
        spark.read.parquet(f"{root}/current/{t}").groupBy("tenant").agg(F.count("*").alias("row_count")).withColumn("table_name", F.lit(t))
        for t in tables if any(t == x for _, x in names)
    ]
    if not counts:
        return spark.createDataFrame([], "tenant string, table_name string, row_count long")
    tenant = F.when(F.col("tenant") != "none", F.expr("substring(tenant, 3)"))
    return sets.join(reduce(DataFrame.unionByName, counts), ["tenant", "table_name"], "left").select(tenant.alias("tenant"), "table_name", F.coalesce("row_count", F.lit(0)).alias("row_count"))


def run_tenant_exports(spark: SparkSession, folder: str) -> DataFrame:
    return export_tenants(spark, {e: read_table(spark, folder, e) for e in ENTITIES}, f"{work_dir(spark, 'exports')}/tenants")
