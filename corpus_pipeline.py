"""From raw documents to token files for training.

``STAGES`` are applied in order.  Each takes the documents that the one
before has kept, written and read again, and the folder of the other tables;
all but the last return documents with the same columns.

1. Toxic documents go.
2. Of every group of near-duplicate documents, one row with the smallest id
   stays, also where rows or ids are repeated: five-word shingles, similarity
   of 0.8 or more.
3. Documents with a benchmark passage go.
4. Sources are mixed to their weights: a document appears as often as the mix
   takes it.
5. Token ids are written to seekable files; the result lists every document's
   place in them.

Rows without an id are judged by their text where that is possible and stay
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import leaks, mixing, shingle_join, token_files, toxicity
from marquee.llm.stored import Stored
from marquee.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    machine = toxicity.learned_machine(docs, read_table(spark, folder, "labels"))
    return toxicity.toxicity(docs, machine).where("toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    # Stored, so that every later read sees the same row numbers.
    rows = Stored(spark, "corpus-rows")(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")
    classes = shingle_join.near_duplicates(rows, words=5, percent=80, id_column="row").select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    kept = rows.select("row", "doc_id").join(classes, "row").groupBy("component_id").agg(first).select("first.row")
    return rows.join(kept, "row", "left_semi").select(*docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    found = leaks.leaked_passages(docs, read_table(spark, folder, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    taken = mixing.mixed(docs).where("times > 0")
    return taken.withColumn("times", F.explode(F.sequence(F.lit(1), "times"))).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return token_files.tokenized(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_leaked),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    store = Stored(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
