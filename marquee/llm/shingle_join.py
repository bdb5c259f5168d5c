"""Near-duplicate documents by the exact Jaccard similarity of their word shingles.

Two documents link when their sets of ``words``-word shingles have a Jaccard
similarity of at least ``percent`` in a hundred.  No link is missed:

1. Every text becomes a set of hashed shingles, a 256-bit signature holding
   the parity of the shingles hashed to each bit, and a prefix: its rarest
   shingles, so many that two sets which link must share one.  Rare means
   rare in a fixed-size table of counts over the whole corpus.
2. Equal sets collapse to one.  The rest meet in tiles, one for each shared
   prefix shingle and size band; a set only meets its own band and the next.
   Bits that differ between two signatures are shingles that only one of the
   sets has, so their count bounds the overlap from above and drops nearly
   all pairs that do not link.
3. Pairs left are checked on the whole sorted sets.  Only connections count,
   so first every set is checked against its closest candidate, then every
   two components by their closest candidates, and last all candidate pairs
   that still lie in different components and share enough of their prefixes.  A large group of near copies thus
   costs about one check for each document instead of one for each pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import smallest_reachable
from marquee.llm.stored import Stored
from marquee.llm.tiles import TILE, cut_into_tiles, meeting_pairs, whole_groups
from marquee.llm.words import SPACED, gram_hashes, text_batches, word_hashes
from marquee.sources.tables import read_table

#: Size of the table of shingle counts.
COUNT_BITS = 20
#: Signature bits, kept as 64-bit integers.
SIGNATURE = ["bits0", "bits1", "bits2", "bits3"]
#: Sets of one tile that a task compares at a time.
BLOCK_ROWS = 4096

SETS = "doc_id long, n_shingles long, key1 long, key2 long, bits array<long>, prefix array<long>"


def _grams_of_texts(batch: pa.RecordBatch, column: int, words: int) -> Iterator[np.ndarray]:
    hashes, first = word_hashes(batch.column(column), SPACED)
    for a, b in zip(first[:-1], first[1:]):
        yield gram_hashes(hashes[a:b], words)


def _shingle_counts(texts: DataFrame, words: int) -> np.ndarray:
    """How many shingles of the corpus fall in each of ``2 ** COUNT_BITS`` cells."""
    slices = 64

    def count(batches):
        cells = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in text_batches(batches):
            grams = np.concatenate([np.empty(0, np.uint64), *_grams_of_texts(batch, 0, words)])
            cells += np.bincount((grams >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=cells.size)
        counts = pa.array(list(cells.reshape(slices, -1)), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(slices)), counts], ["slice", "counts"])

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[k] = sums.get(k, 0) + counts.values.to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(list(sums.values()), pa.list_(pa.int64()))], ["slice", "counts"])

    kind = "slice long, counts array<long>"
    total = texts.mapInArrow(count, kind).repartition(slices, "slice").mapInArrow(add, kind).toArrow().sort_by("slice")
    if not total.num_rows:
        return np.zeros(1 << COUNT_BITS, np.int32)
    cells = total["counts"].combine_chunks().flatten().to_numpy()
    return np.minimum(cells, np.iinfo(np.int32).max).astype(np.int32)


def _shingle_sets(docs: DataFrame, words: int, percent: int, cells: np.ndarray) -> DataFrame:
    def describe(batches):
        for batch in text_batches(batches):
            rows = []
            for doc_id, grams in zip(batch.column(0).to_pylist(), _grams_of_texts(batch, 1, words)):
                grams = np.unique(grams)
                n = grams.size
                needed = n - -(-percent * n // 100) + 1 if n else 0
                rarest = np.argsort(cells[grams >> np.uint64(64 - COUNT_BITS)], kind="stable")[:needed]
                parity = np.bincount((grams & np.uint64(255)).astype(np.int64), minlength=256) & 1
                bits = np.packbits(parity.astype(np.uint8)).view(np.int64)
                keys = np.array([grams.sum(dtype=np.uint64), (grams * (grams | np.uint64(1))).sum(dtype=np.uint64)]).view(np.int64)
                rows.append((doc_id, n, *keys.tolist(), bits, grams[rarest].view(np.int64)))
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64()] * 4 + [pa.list_(pa.int64())] * 2
            names = ["doc_id", "n_shingles", "key1", "key2", "bits", "prefix"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.mapInArrow(describe, SETS)


def _candidates(tiles: DataFrame, percent: int, closest: bool) -> DataFrame:
    """Pairs of sets in different components that may link: all, or each set's closest earlier one in a tile.

    With ``closest``, sets that were an earlier one also come paired with themselves.
    """
    keys = ["shingle", "band", *TILE]

    def compare(frames):
        for frame in whole_groups(frames, keys):
            size, part, home = (frame[c].to_numpy() for c in ("n_shingles", "component", "home"))
            doc, bits = frame["doc_id"].to_numpy(), frame[SIGNATURE].to_numpy(np.int64).view(np.uint64)
            least = np.full(len(frame), np.iinfo(np.int64).max)
            partner = np.full(len(frame), -1)
            earlier = np.zeros(len(frame), bool)
            for a, b in meeting_pairs(frame, keys):
                kept = (part[a] != part[b]) & (home[a] | home[b]) & (100 * size[a] >= percent * size[b])
                a, b = a[kept], b[kept]
                differ = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64)
                kept = (100 + percent) * differ <= (100 - percent) * (size[a] + size[b])
                a, b, differ = a[kept], b[kept], differ[kept]
                if closest:
                    nearer = differ < least[b]
                    least[b[nearer]], partner[b[nearer]] = differ[nearer], a[nearer]
                    earlier[a] = True
                elif a.size:
                    yield _pairs(doc, part, size, a, b, differ)
            b = np.flatnonzero(partner >= 0)
            yield _pairs(doc, part, size, partner[b], b, least[b])
            same = np.flatnonzero(earlier)
            yield _pairs(doc, part, size, same, same, least[same])

    placed = tiles.repartition(*keys).sortWithinPartitions(*keys, "n_shingles", "doc_id")
    return placed.mapInPandas(compare, "differ long, a long, b long, part_a long, part_b long, size_a long, size_b long")


def _pairs(doc, part, size, a, b, differ) -> pd.DataFrame:
    return pd.DataFrame({"differ": differ, "a": doc[a], "b": doc[b], "part_a": part[a], "part_b": part[b], "size_a": size[a], "size_b": size[b]})


def _counted(pairs: DataFrame) -> DataFrame:
    """Each pair once, with the number of prefix shingles at which it was found."""
    sizes = [F.first(c).alias(c) for c in ("part_a", "part_b", "size_a", "size_b")]
    return pairs.where("a <> b").groupBy("a", "b").agg(F.count("*").alias("met"), F.min("differ").alias("differ"), *sizes)


def _enough_met(percent: int) -> Column:
    """Whether a pair shares as many prefix shingles as sets that link must.

    All shared shingles outside the one prefix that ends first lie among the
    rest of its set, which is one short of ``percent`` of it.
    """
    least = F.ceil(percent * (F.col("size_a") + F.col("size_b")) / (100 + percent))
    return F.col("met") >= least - F.ceil(percent * F.greatest("size_a", "size_b") / 100) + 1


def _linked(pairs: DataFrame, docs: DataFrame, words: int, percent: int, store: Stored) -> DataFrame:
    """The pairs whose whole sets link.

    Texts take less room than their sets, so texts are brought together and
    only those of the pairs; the sets are made where they are compared.
    """

    def compare(batches):
        for batch in text_batches(batches):
            links = []
            for x, y in zip(_grams_of_texts(batch, 2, words), _grams_of_texts(batch, 3, words)):
                x, y = np.unique(x), np.unique(y)
                shared = np.intersect1d(x, y, assume_unique=True).size
                links.append((100 + percent) * shared >= percent * (x.size + y.size))
            yield batch.select(["a", "b"]).filter(pa.array(links, pa.bool_()))

    pairs = store(pairs.select("a", "b"), "pairs")
    needed = store(pairs.select("a").union(pairs.select("b")).distinct().toDF("doc_id"), "needed")
    texts = docs.join(needed, "doc_id", "left_semi")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links reach, the document's own
    included.  Words are split at white space and A-Z is lower-cased; a text
    of fewer words than a shingle has is one shingle.  Null and empty texts
    have no shingles and link with nothing.  Repeated rows are equal sets and
    share a component.  A row without an id has the component of its text.
    """
    store = Stored(docs.sparkSession, "shingle-join")
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    cells = _shingle_counts(docs.select("text"), words)
    sets = store(_shingle_sets(docs, words, percent, cells), "sets")

    keys = ["key1", "key2", "n_shingles"]
    copies = sets.where("n_shingles > 0").groupBy(*keys).agg(F.min("doc_id").alias("first_id"))
    members = sets.select("doc_id", *keys).join(copies, keys, "left").select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id"))
    members = store(members, "members")
    firsts = members.where("doc_id = first_id and n_shingles > 0").select("doc_id").distinct()
    firsts = store(sets.join(firsts, "doc_id").dropDuplicates(["doc_id", *keys]).drop("key1", "key2"), "distinct-sets")

    prefixes = firsts.select("doc_id", F.explode("prefix").alias("shingle"))
    shared = prefixes.join(prefixes.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1"), "shingle")
    signed = firsts.select("doc_id", "n_shingles", *[F.col("bits")[k].alias(name) for k, name in enumerate(SIGNATURE)])
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / math.log(100 / percent) + 1e-9).cast("int")
    tiles = cut_into_tiles(shared, "doc_id", F.col("holders"), block_rows).join(signed, "doc_id").drop("holders")
    tiles = tiles.withColumn("step", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("band", band + F.col("step"))
    tiles = store(tiles.withColumn("home", F.col("step") == 0).drop("step"), "tiles")

    # Sets without a candidate link with nothing.
    first = store(_candidates(tiles.withColumn("component", F.col("doc_id")), percent, closest=True), "candidates")
    partners = store(first.select("a").union(first.select("b")).distinct().toDF("doc_id"), "partners")
    tiles = tiles.join(partners, "doc_id", "left_semi")
    # The first two rounds only save work for the last, so they leave out pairs that met at too few shingles to be likely.
    likely = F.col("met") * 100 >= F.least("size_a", "size_b")
    first = _counted(first).where(likely).groupBy("b").agg(F.min(F.struct("differ", "a")).alias("best")).select("best.a", "b")
    found = smallest_reachable(_linked(first, docs, words, percent, store), store)
    for closest in (True, False):
        placed = tiles.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        pairs = _counted(_candidates(placed, percent, closest))
        if closest:
            parts = [F.least("part_a", "part_b"), F.greatest("part_a", "part_b")]
            pairs = pairs.where(likely).groupBy(*parts).agg(F.min(F.struct("differ", "a", "b")).alias("best")).select("best.a", "best.b")
        else:
            pairs = pairs.where(_enough_met(percent))
        found = smallest_reachable(found.union(_linked(pairs, docs, words, percent, store)), store)
    result = members.join(found.withColumnRenamed("node", "first_id"), "first_id", "left")
    return result.select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))


def run_near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near-duplicate documents: four-word shingles, similarity of 0.85 or more."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4, percent=85)
