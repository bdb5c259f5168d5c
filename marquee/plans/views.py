"""The seven named report views.

A view created from a DataFrame keeps the file listing made when it was
created, so a snapshot swapped in later is not seen (or its old files are
gone).  These views are SQL text over table names instead, made from the
reports' definitions: Spark parses and plans them again each time they are
queried, so they always read the tables' current files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.definitions import VIEWS


def create_views(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Create or replace the seven views; one row per view with the rows it returns now.

    ``tables`` maps each lake table to a relation Spark SQL can name: a
    catalog table, a view, or a path such as ``parquet.`/lake/ordenes```.
    """
    tables = tables | {"ventas": "vista_ventas_productos"}
    for view, sql in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {view} AS {sql.format(**tables)}")
    return spark.createDataFrame([(view, spark.table(view).count()) for view in VIEWS], "view_name string, row_count bigint")
