"""Near-duplicate embeddings within a label, by sorted passes over random projections.

Every pass sorts the vectors by a string of random bits, each the side of a
random plane on which a vector lies.  Vectors at a small angle mostly lie on
the same side, so they often sort close together, and each vector is compared
with the next few.  The number of passes follows from the number of vectors
and the wanted chance to find a pair.  That suffices where vectors are spread
evenly.  Where many point roughly the same way, more of them share their
first bits than a window holds; the passes measure this for every vector, and
all such crowded vectors of a label are compared with each other.  Pairs
found either way join vectors to components; within a component, every vector then counts its links to all
others, also those that no window held.

The passes shuffle a code of one byte for each of a vector's numbers, and how
far the code is off.  That settles nearly every pair; the whole vectors are
fetched only for pairs that lie too close to the similarity to tell.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from marquee.llm.components import smallest_reachable
from marquee.llm.stored import Stored
from marquee.llm.tiles import TILE, cut_into_tiles
from marquee.sources.tables import read_table

#: Bits of a vector's sort key.
KEY_BITS = 62
#: Later vectors that each vector is compared with in a pass.
WINDOW = 48
#: Chance to find a pair that lies just at the similarity.
RECALL = 0.999
#: Passes for few vectors too, as the windows end where a task's share of the order does.
LEAST_PASSES = 8
#: A vector is crowded if the passes miss a pair at the similarity with a higher chance.
MOST_MISSED = 0.002
#: Rows that a task orders at least.
TASK_ROWS = 40 * WINDOW
#: Vectors of one component, or crowded ones of one label, that a task compares at a time.
BLOCK_ROWS = 2048
#: Covers the rounding of 32-bit products, which compare codes.
ROUNDING = 1e-5


def _agreement(similarity: float) -> float:
    """Chance that two vectors at the similarity lie on the same side of a random plane."""
    return 1 - math.acos(similarity) / math.pi


def passes_needed(vectors: int, similarity: float, window: int = WINDOW, recall: float = RECALL) -> int:
    """Passes after which a pair at the similarity has stood within one window with the wanted chance.

    A pair stands close if its first bits agree, as many as leave about half
    a window of vectors with equal ones.
    """
    agree = _agreement(similarity)
    bits = max(0.0, math.log2(max(1, vectors) / (window / 2)))
    return max(LEAST_PASSES, math.ceil(math.log(1 - recall) / math.log(1 - min(agree**bits, 0.999))))


def _units(vectors: pd.Series) -> np.ndarray:
    v = np.stack(vectors.to_numpy()).astype(np.float64)
    v /= np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _codes(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector in whole numbers up to 127, and the distance between the directions of the two."""
    codes = np.rint(units * (127 / np.abs(units).max(axis=1, keepdims=True))).astype(np.int8)
    return codes, np.linalg.norm(units - _directions(codes, np.float64), axis=1)


def _directions(codes: np.ndarray, kind: type) -> np.ndarray:
    v = codes.astype(kind)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _keys(vectors: DataFrame, passes: int) -> DataFrame:
    """Each vector's code once for every pass, with its sort key."""

    def project(frames):
        for frame in frames:
            for size, part in frame.groupby(frame["embedding"].str.len()):
                units = _units(part["embedding"])
                codes, off = _codes(units)
                part = part[["node", "label"]].assign(size=int(size), code=[c.tobytes() for c in codes], off=off)
                for k in range(passes):
                    planes = np.random.default_rng((k, int(size))).normal(size=(int(size), KEY_BITS))
                    bits = (units @ planes > 0) @ (1 << np.arange(KEY_BITS - 1, -1, -1, dtype=np.int64))
                    yield part.assign(round=k, sort_key=bits)

    return vectors.mapInPandas(project, "node long, label long, size int, code binary, off double, round int, sort_key long")


def _log_missed(keys: np.ndarray, window: int, similarity: float, cut_before: bool, cut_after: bool) -> np.ndarray:
    """For each of the sorted keys, the log of the chance that a vector at the similarity stands outside its window.

    Whatever shares more first bits with a key than the window's ends do
    stands within the window.  Where the order is cut off, it ends there.
    """
    at, shared = np.arange(len(keys)), np.full(len(keys), -1)
    for end, cut in ((at - window, cut_before), (at + window, cut_after)):
        inside = np.clip(end, 0, len(keys) - 1)
        bits = KEY_BITS - np.frexp((keys ^ keys[inside]).astype(float))[1]
        shared = np.maximum(shared, np.where((end == inside) | cut, bits, -1))
    return np.log1p(-np.minimum(_agreement(similarity) ** (shared + 1.0), 0.999))


def _close_pairs(keyed: DataFrame, rows: int, similarity: float, window: int) -> DataFrame:
    """Pairs ``a``, ``b`` that join all vectors found alike within the windows of a partition.

    ``sure`` is false where the codes can't tell whether a pair is alike.
    Rows without ``b`` hold ``log_missed`` of vector ``a`` in one pass.
    """
    order = ["round", "label", "size", "sort_key", "node"]

    def compare(frames):
        held = None
        for frame in frames:
            known = 0 if held is None else len(held)
            frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
            held = frame[-window:]
            for _, part in frame.groupby(_runs(frame[["round", "label", "size"]].to_numpy()), sort=False):
                codes = np.frombuffer(b"".join(part["code"]), np.int8).reshape(len(part), -1)
                units, off, ids = _directions(codes, np.float32), part["off"].to_numpy() + ROUNDING, part["node"].to_numpy()
                parent, unsure = np.arange(len(ids)), [np.empty((2, 0), np.int64)]
                for step in range(1, min(window, len(ids) - 1) + 1):
                    above = np.einsum("ij,ij->i", units[:-step], units[step:]) - similarity
                    most_off = off[:-step] + off[step:]
                    near = np.flatnonzero(np.abs(above) < most_off)
                    unsure.append(np.array([near, near + step]))
                    alike = np.flatnonzero(above >= most_off)
                    new = alike[parent[alike] != parent[alike + step]]
                    for a in new.tolist():
                        low, high = sorted((parent[a], parent[a + step]))
                        if low != high:
                            parent[parent == high] = low
                moved = np.flatnonzero(parent != np.arange(len(ids)))
                yield _found(ids[moved], ids[parent[moved]], True)
                a, b = np.concatenate(unsure, axis=1)
                apart = parent[a] != parent[b]
                yield _found(ids[a[apart]], ids[b[apart]], False)
                start = part.index[0]
                missed = _log_missed(part["sort_key"].to_numpy(), window, similarity, start == 0, start + len(part) == len(frame))
                new = slice(max(0, known - start), None)
                yield _found(ids[new], [None] * len(ids[new]), True, missed[new])

    parts = min(int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + rows // TASK_ROWS)
    placed = keyed.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return placed.mapInPandas(compare, "a long, b long, sure boolean, log_missed double")


def _found(a, b, sure: bool, log_missed=np.nan) -> pd.DataFrame:
    return pd.DataFrame({"a": a, "b": pd.array(b, "Int64"), "sure": sure, "log_missed": log_missed})


def _alike(pairs: DataFrame, vectors: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose whole vectors are alike."""

    def compare(frames):
        for frame in frames:
            for _, part in frame.groupby(frame["first"].str.len()):
                cosines = np.einsum("ij,ij->i", _units(part["first"]), _units(part["second"]))
                yield part.loc[cosines >= similarity, ["a", "b"]]

    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    vectors = vectors.select("node", "embedding")
    both = pairs.join(vectors.toDF("a", "first"), "a").join(vectors.toDF("b", "second"), "b")
    return both.mapInPandas(compare, "a long, b long")


def _crowded_pairs(crowded: DataFrame, similarity: float, block_rows: int) -> DataFrame:
    """Links that join all vectors alike among those of one label and length."""
    group = ["label", "size"]
    crowded = crowded.withColumn("size", F.size("embedding"))
    crowded = crowded.join(crowded.groupBy(*group).agg(F.count("*").alias("members")), group)

    def compare(part):
        units, ids, block = _units(part["embedding"]), part["node"].to_numpy(), part["block"].to_numpy()
        low, high = (np.flatnonzero(block == part[side].iloc[0]) for side in TILE)
        alike = units[low] @ units[high].T >= similarity
        # In a block's own tile, every vector is alike to itself.
        links, left = [], alike.sum(axis=1) > int(part[TILE[0]].iloc[0] == part[TILE[1]].iloc[0])
        while left.any():
            first = int(left.argmax())
            rows, reached = np.array([first]), np.zeros(len(high), bool)
            while rows.size:
                left[rows] = False
                new = alike[rows].any(axis=0) & ~reached
                reached |= new
                links += [(ids[low[first]], b) for b in (*ids[low[rows]], *ids[high[new]])]
                rows = np.flatnonzero(left & alike[:, new].any(axis=1))
        return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64).query("a != b").drop_duplicates()

    tiles = cut_into_tiles(crowded, "node", F.col("members"), block_rows)
    return tiles.groupBy(*group, *TILE).applyInPandas(compare, "a long, b long")


def _runs(group: np.ndarray) -> np.ndarray:
    """Numbers the runs of equal rows."""
    return np.concatenate([[0], np.cumsum((group[1:] != group[:-1]).any(axis=1))])


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.93, window: int = WINDOW, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Two vectors link
    if their labels are equal and their cosine is at least ``similarity``.
    Vectors that are null, empty or zero, hold a null or non-finite number or
    have no label link with nothing; vectors of different lengths do not link.
    Equal vectors are compared once and count for each other.  Rows that share
    an id are vectors of their own.
    """
    store = Stored(vectors.sparkSession, "vector-copies")
    kind = vectors.schema["embedding"].dataType
    if not isinstance(kind, ArrayType) or not isinstance(kind.elementType, FloatType):
        kind = "array<double>"
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(kind).alias("embedding"), "label")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    sound = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    vectors = vectors.select("vec_id", F.when(sound, F.col("embedding")).alias("embedding"), F.xxhash64("label").alias("label"))

    node = F.xxhash64("label", "embedding").alias("node")
    firsts = vectors.where("embedding is not null").groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    firsts = store(firsts.select(node, "vec_id", "label", "embedding", "copies"), "distinct-vectors")
    largest, rows = firsts.groupBy("label").count().agg(F.coalesce(F.max("count"), F.lit(0)), F.coalesce(F.sum("count"), F.lit(0))).first()
    passes = passes_needed(largest, similarity, window)
    keyed = _keys(firsts.select("node", "label", "embedding"), passes)
    passed = store(_close_pairs(keyed, rows * passes, similarity, window), "passes")
    missed = passed.where("b is null").groupBy(F.col("a").alias("node")).agg(F.exp(F.sum("log_missed")).alias("missed"))
    crowded = firsts.join(missed.where(F.col("missed") > MOST_MISSED), "node", "left_semi").select("node", "label", "embedding")
    links = passed.where("b is not null and sure").select("a", "b").union(_alike(passed.where("not sure"), firsts, similarity))
    found = smallest_reachable(links.union(_crowded_pairs(crowded, similarity, block_rows)), store)

    joined = firsts.join(found, "node").select("node", "vec_id", "embedding", "copies", "component")
    totals = joined.groupBy("component").agg(F.count("*").alias("members"), F.min("vec_id").alias("component_id"))
    joined = joined.drop("vec_id").join(totals.drop("component_id"), "component")
    tiles = cut_into_tiles(joined, "node", F.col("members"), block_rows)
    keys = ["component", *TILE]

    def count(part):
        units, copies, block = _units(part["embedding"]), part["copies"].to_numpy(), part["block"].to_numpy()
        first, second = int(part["tile_low"].iloc[0]), int(part["tile_high"].iloc[0])
        low, high = np.flatnonzero(block == first), np.flatnonzero(block == second)
        alike = (units[low] @ units[high].T >= similarity).astype(np.int64)
        linked = np.zeros(len(part), np.int64)
        linked[low] = alike @ copies[high]
        if first == second:
            linked[low] -= np.diag(alike) * copies[low]
        else:
            linked[high] = copies[low] @ alike
        return pd.DataFrame({"node": part["node"].to_numpy(), "linked": linked})

    linked = tiles.groupBy(*keys).applyInPandas(count, "node long, linked long")
    linked = linked.groupBy("node").agg(F.sum("linked").alias("linked"))
    components = found.join(totals, "component").select("node", "component_id")
    facts = firsts.select("node", "vec_id", "copies").join(linked, "node", "left").join(components, "node", "left").select(
        "node", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component_id", "vec_id").alias("component"))
    rows = vectors.select("vec_id", F.when(F.col("embedding").isNotNull(), node).alias("node")).join(store(facts, "links"), "node", "left")
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def run_near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.93 or more."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
