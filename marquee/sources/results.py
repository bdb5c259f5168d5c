"""Stored query results: delimited text with a header, every value kept.

A result is written by one distributed job as CSV part files, each with
the header line.  Reading gives text columns named by the header.  The
options make the round trip exact: a null cell is written bare and reads
as null, empty text is written quoted and reads as empty text, and
surrounding spaces, quotes, commas, newlines and non-ASCII text survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_COMMON = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_result(df: DataFrame, path: str, name: str = "result") -> int:
    """Store a result at ``path``; returns the data rows stored."""
    obs = Observation(f"{name}-rows")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.options(**_COMMON).option("emptyValue", '""').csv(path)
    return obs.get["rows"]


def read_result(spark: SparkSession, path: str, ordered: bool = False) -> DataFrame:
    """A stored result as text columns named by its header.

    With ``ordered`` the rows come in the order in which they were stored,
    which costs a sort; without it, in any order.
    """
    # No text stands for null on reading: only a bare empty cell is null,
    # while a quoted empty cell is empty text.
    reader = spark.read.options(**_COMMON).option("multiLine", "true").option("emptyValue", "")
    stored = reader.option("nullValue", None).csv(path)
    if not ordered:
        return stored
    # Parts are numbered in order, and one task reads a whole part from its start.
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")
    placed = stored.select("*", part.alias("_part"), F.monotonically_increasing_id().alias("_row"))
    return placed.orderBy("_part", "_row").drop("_part", "_row")
