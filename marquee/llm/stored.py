"""Tables that a job keeps between its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.session import work_dir


class Stored:
    """Writes tables into one fresh folder below the session's checkpoint folder.

    A stored table cuts the lineage, so a lost executor never causes more
    than the current step to run again, and steps that read a table twice
    compute it once.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = work_dir(spark, job)
        self.count = 0

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count:02d}-{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
