"""Mixing sources of documents to target weights.

Sources share the corpus's words by weight, but none repeats more than a
fixed number of times: a source whose share exceeds that is held there, and
the excess goes to the others by weight until no share is above its limit.
A source then takes every document as often as its target holds the source
whole, and a seeded sample of its documents once more for the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.stored import Stored
from marquee.sources.tables import read_table

#: Cells into which a source's documents fall by their random number, so that no task sorts a whole source.
CELLS = 4096


def word_count(text: str) -> Column:
    """Words between white space: everything but space, tab, line feed, vertical tab, form feed and return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_repeats: float) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target``.

    Weights repeat over the sources in code point order, null last.  Sources
    reach their limit in order of limit by weight, so the held ones are those
    whose limit lies below what the level of the ones after them would give.
    """
    place = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(place) - 1, len(weights)) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most_repeats))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", level).withColumn("held", F.col("limit") <= F.col("level") * F.col("weight"))
    # The first source in this order that is not held sets the level of all after it; sources may tie in their ratio.
    rows = rows.withColumn("rank", F.row_number().over(order))
    free = F.min(F.when(~F.col("held"), F.struct("rank", "level"))).over(everything)
    target = F.when(F.col("held"), F.col("limit")).otherwise(free.getField("level") * F.col("weight"))
    return rows.withColumn("target", target).select("source", "source_size", "target")


def _taken_again() -> Column:
    """Whether a document's random number lies before its source's edge; false where the source has none."""
    inside = (F.col("cell") == F.col("edge_cell")) & (F.col("draw") <= F.col("last_draw"))
    return F.coalesce(F.col("cell") < F.col("edge_cell"), F.lit(False)) | F.coalesce(inside, F.lit(False))


def mixed(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: float = 3.0, seed: int = 17) -> DataFrame:
    """The documents with ``size``, ``source_size``, ``target`` and ``times``, how often the mix takes each.

    ``docs`` has ``doc_id``, ``text`` and ``source``; columns of the same
    names as the new ones are replaced.  A null source is a source of its
    own.  Null and empty texts have size 0 and are taken as often as the
    rest of their source.  Repeated rows count each.  Runs agree for a seed.
    """
    store = Stored(docs.sparkSession, "mixing")
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"))
    cell = F.shiftrightunsigned(draw, 64 - CELLS.bit_length() + 1)
    slim = store(docs.select("source", word_count("text").alias("size"), draw.alias("draw"), cell.alias("cell")), "sizes")

    sums = store(slim.groupBy("source", "cell").agg(F.sum("size").alias("cell_size")), "cells")
    sizes = sums.groupBy("source").agg(F.sum("cell_size").alias("source_size"))
    targets = source_targets(sizes, weights, most_repeats)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # A share that rounding left a hair below a whole number is that number.
    whole = F.floor(share + 1e-9)
    targets = store(targets.withColumn("whole", whole).withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - whole * F.col("source_size"))), "targets")

    # The cell in which the running size of a source passes the rest, and within it the last document taken.
    t = targets.select(F.col("source").alias("of"), "rest")
    along = Window.partitionBy("source").orderBy("cell")
    running = sums.withColumn("until", F.sum("cell_size").over(along)).withColumn("before", F.col("until") - F.col("cell_size"))
    edge = running.join(t, F.col("source").eqNullSafe(F.col("of"))).where("before < rest and until >= rest")
    edge = edge.select("of", F.col("cell").alias("edge_cell"), "before", "rest")
    inside = slim.join(edge, F.col("source").eqNullSafe(F.col("of")) & (F.col("cell") == F.col("edge_cell")))
    sized = inside.groupBy("source", "draw", "before", "rest").agg(F.sum("size").alias("size"))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    taken = sized.withColumn("upto", upto).where("upto <= rest")
    last = taken.groupBy("source").agg(F.max("draw").alias("last_draw"), F.max("upto").alias("upto"))
    edges = store(edge.join(last, F.col("of").eqNullSafe(F.col("source")), "left").select(
        F.col("of").alias("edge_of"), "edge_cell", "last_draw", (F.col("rest") - F.coalesce("upto", "before")).alias("gap")), "edges")

    # One more document may close the gap that is left, if one brings the source nearer to its target.
    others = slim.join(edges, F.col("source").eqNullSafe(F.col("edge_of"))).where(~_taken_again()).groupBy("source", "draw", "gap")
    others = others.agg(F.sum("size").alias("size")).where("abs(size - gap) < gap")
    closing = others.groupBy("source").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "draw")).alias("best"))
    closing = closing.select(F.col("source").alias("closing_of"), F.col("best.draw").alias("closing_draw"))
    edges = edges.join(closing, F.col("edge_of").eqNullSafe(F.col("closing_of")), "left")
    plan = targets.join(edges, F.col("source").eqNullSafe(F.col("edge_of")), "left").select(
        F.col("source").alias("plan_source"), "source_size", "target", "whole", "edge_cell", "last_draw", "closing_draw")

    new = ["size", "source_size", "target", "times"]
    inner = ["draw", "cell", "plan_source", "whole", "edge_cell", "last_draw", "closing_draw"]
    clashing = {c: f"_own_{c}" for c in docs.columns if c in inner}
    known = docs.drop(*new).withColumnsRenamed(clashing).join(store(plan, "plan"), F.col("source").eqNullSafe(F.col("plan_source")), "left")
    known = known.withColumns({"size": word_count("text"), "draw": draw, "cell": cell})
    again = _taken_again() | F.coalesce(F.col("draw") == F.col("closing_draw"), F.lit(False))
    known = known.withColumn("times", (F.col("whole") + again.cast("int")).cast("int"))
    own = [F.col(f"`{clashing.get(c, c)}`").alias(c) for c in docs.columns if c not in new]
    return known.select(*own, *new)


def run_mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    taken = (F.col("size") * F.col("times")).alias("taken")
    return mixed(docs).select("doc_id", "size", "source_size", "target", taken)
