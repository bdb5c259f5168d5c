"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.stored import Stored

#: Links that a task connects at a time.
LINKS_AT_ONCE = 1 << 20


def hung_under_smallest(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links but the smallest of each component, and that smallest node."""
    nodes, ends = np.unique(np.concatenate([high, low]), return_inverse=True)
    a, b = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while a.size:
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    hung = root != np.arange(len(nodes))
    return nodes[hung], nodes[root[hung]]


def _hung_in_tasks(links: DataFrame) -> DataFrame:
    """Links that connect the same nodes; each task hangs the nodes it sees under the smallest one."""

    def hang(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= LINKS_AT_ONCE:
                yield connect(held)
                held, rows = [], 0
        if rows:
            yield connect(held)

    def connect(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        high, low = hung_under_smallest(*(np.concatenate([batch.column(k).to_numpy() for batch in held]) for k in (0, 1)))
        return pa.RecordBatch.from_arrays([pa.array(high), pa.array(low)], ["high", "low"])

    return links.mapInArrow(hang, "high long, low long")


def _state(edges: DataFrame) -> tuple[bool, int]:
    """Whether every node has only larger neighbours or a single one, and how many tasks the links are enough for."""
    ends = edges.union(edges.select("low", "high")).toDF("node", "other")
    seen = ends.groupBy("node").agg(F.min("other").alias("least"), F.max("other").alias("most"), F.count("*").alias("ends"))
    torn, rows = seen.agg(F.count(F.when(F.expr("least < node and least < most"), 1)), F.coalesce(F.sum("ends"), F.lit(0))).first()
    return torn == 0, max(edges.sparkSession.sparkContext.defaultParallelism, rows // LINKS_AT_ONCE)


def smallest_reachable(links: DataFrame, store: Stored) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node its links reach.

    ``links`` has two integer columns; nodes without a link to another node
    are left out.  Tasks first connect the links they hold.  Every round then
    hangs each node's larger neighbours, then its smaller ones, under the
    smallest node seen, which at least halves long paths, until all hang
    under their component's smallest node.  A node with very many links only
    ever costs a minimum and a join that Spark can split.  Links never become
    more, so few of them are kept in few files.
    """
    a, b = (F.col(f"`{c}`").cast("long") for c in links.columns)
    edges = store(_hung_in_tasks(store(links.where(a != b).select(a.alias("high"), b.alias("low")), "links")), "hung")
    while True:
        done, tasks = _state(edges)
        if done:
            break
        ends = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = ends.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("least"))
        upper = edges.join(least, edges.low == least.node).select("high", F.col("least").alias("low"))
        root = upper.groupBy("high").agg(F.min("low").alias("root"))
        moved = upper.join(root, "high").where("low != root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        edges = store(_hung_in_tasks(moved.union(root).coalesce(tasks)), "hung")
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return store(edges.toDF("node", "component").union(roots).distinct().coalesce(tasks), "components")
