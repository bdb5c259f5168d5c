"""Splitting a parent row and its array of children into two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_children(df: DataFrame, parent_key: str, children: str) -> DataFrame:
    """One row per non-null element of each parent's ``children`` array.

    Each row carries the parent's ``parent_key``; an element's own field of
    that name, if any, is overwritten.  Null and empty arrays and null
    elements give no rows; repeated elements and parents stay repeated.
    The split is a narrow transformation: no shuffle.
    """
    element = df.schema[children].dataType.elementType
    fields = [f.name for f in element.fields if f.name != parent_key]
    return (
        df.select(F.col(parent_key), F.explode(children).alias("_child"))
        .where(F.col("_child").isNotNull())
        .select(parent_key, *[F.col(f"_child.{f}").alias(f) for f in fields])
    )
