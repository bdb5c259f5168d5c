"""Exact copies of texts, whatever their white space.

Two texts are equal when they are identical without the characters
``[\\x20\\x09-\\x0D]``.  Documents are told apart step by step, by what costs
least to move and compare:

1. by the length of that bare text;
2. documents of one length by the hash of its beginning;
3. documents that still look alike by the SHA-256 of all of it.

The first pass over the texts leaves a few numbers for each document, from
which the groups of the first two steps follow.  The second pass hashes whole
texts of the groups left.  Which groups those are reaches the tasks as a table
of at most ``CELLS`` hash cells, so no text is ever shuffled; a document that
shares a cell by chance is hashed too and then stands alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.stored import Stored
from marquee.sources.tables import read_table

#: Characters of the bare text whose hash tells documents of one length apart.
BEGINNING = 256
#: Cells into which the groups left fall by hash; bounds what every task is sent.
CELLS = 1 << 20


def bare(text: str) -> Column:
    """The text without white space; a null text counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", "")


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", every_digest: bool = False) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the most code points in its original text
    stays, then the one with the smallest id (none counts as the largest);
    ``keep_id`` is its id.  Exactly one row of every group is ``kept``, also
    where rows or ids are repeated.  Null and empty texts and texts of white
    space are equal.  ``text_sha256`` is the digest of the bare text in UTF-8;
    documents told apart earlier have one only with ``every_digest``.
    """
    store = Stored(docs.sparkSession, "exact-copies")
    alike = ["length", "beginning"]
    sketched = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.length(F.coalesce(F.col(text_column), F.lit(""))).alias("n_chars"), bare(text_column).alias("bare"))
    sketched = sketched.withColumns({"length": F.length("bare"), "beginning": F.xxhash64(F.substring("bare", 1, BEGINNING))})
    cell = F.pmod(F.xxhash64(*alike), F.lit(CELLS)).cast("int")

    # A group of one length falls apart by beginnings in the same aggregation.
    left = sketched.groupBy(*alike).agg(F.count("*").alias("rows")).where("rows > 1").select(cell.alias("left_cell")).distinct()
    left = store(left, "cells-left")

    hashed = sketched.join(F.broadcast(left), cell == F.col("left_cell"), "left").withColumn("shared", F.col("left_cell").isNotNull())
    digest = F.sha2("bare", 256)
    hashed = hashed.withColumn("text_sha256", digest if every_digest else F.when(F.col("shared"), digest))
    # Stored, so that every later read sees the same row numbers.
    rows = store(hashed.select("doc_id", "n_chars", "shared", "text_sha256", F.monotonically_increasing_id().alias("row")), "rows")

    first = F.min(F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    groups = rows.where("shared").groupBy("text_sha256").agg(F.count("*").alias("group_size"), first).where("group_size > 1")
    groups = groups.select("text_sha256", "group_size", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row"))
    alone = F.col("group_size").isNull()
    return rows.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        "text_sha256",
    )


def run_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that differ in white space at most, with the digest of every text."""
    return exact_copies(read_table(spark, folder, "documents"), every_digest=True)
