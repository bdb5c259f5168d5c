"""Scanning the tagged source items of a stage.

Source tables are named ``<entity>-<stage>``.  The items of every scan
segment are one table of ``(table_name, segment, item)`` rows; a scan
selects the listed source tables with a predicate that reaches the file
scan, and every item comes out exactly once, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.schemas import ENTITIES


def source_names(stage: str = "prod", entities=ENTITIES) -> list[str]:
    """Source table names of the entities for a stage, each entity trimmed of spaces."""
    return [f"{e.strip()}-{stage.strip()}" for e in entities]


def scan_items(items: DataFrame, stage: str = "prod", entities=ENTITIES) -> DataFrame:
    """Every item of the listed source tables of one stage, unfiltered otherwise."""
    return items.where(F.col("table_name").isin(source_names(stage, entities))).select(
        "table_name", "segment", "item"
    )
