"""Benchmark passages inside documents, found under word edits.

The edit distance between two word sequences is hard to search for, the
Hamming distance is not.  A random walk turns the one into the other: it
reads the sequence, and at each step a random bit drawn from the step and the
word under it says whether it goes on to the next word.  Two sequences that
differ by few edits soon walk in step again and read equal words at most
steps.  A few randomly chosen steps therefore often read the same pairs of words
in a passage and its edited copy, and repeating this with other random bits finds
the copy with the wanted probability.

Documents are read at windows of the size of the benchmark's items.  Windows
start at every few words only; items are read at as many offsets, so one of
them always starts where a window does.  Windows with too few of the
benchmark's word pairs for even the most edited copy are left out first.  What
agrees is checked by the exact edit distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.stored import Stored
from marquee.llm.words import LETTERS, gram_hashes, mix, text_batches, word_hashes
from marquee.sources.tables import read_table

#: Steps read for one signature.
SAMPLED = 2
#: Walks, each with its own random bits; REPEATS of them find 95 % of copies with a fifth of the words edited, short ones included.
REPEATS = 18
#: Items with fewer words are no passages and match nothing.
LEAST_WORDS = 5
#: Size of the table that tells windows without any match.
FILTER_BITS = 22
#: Words of windows and items that are compared at a time.
CELLS = 1 << 17

_BITS = np.random.default_rng(29).integers(0, 1 << 63, (REPEATS, 4096), np.uint64) * np.uint64(2) + np.uint64(1)


def _stride(band: int) -> int:
    """Words between windows for items of ``2 ** band`` words and more, up to twice as many."""
    return max(1, 1 << band >> 1)


def _steps(band: int, repeat: int) -> np.ndarray:
    """The steps whose words are kept, in order.

    Every other walk is half as long, so that it ends inside the item from
    wherever it starts and always finds an exact copy.
    """
    length = max(1, min(1 << band, _BITS.shape[1]) >> repeat % 2)
    return np.sort(np.random.default_rng((band, repeat)).choice(length, min(SAMPLED, length), replace=False))


def _pairs_from(words: np.ndarray) -> np.ndarray:
    """A hash for every word and the one after it."""
    return gram_hashes(np.append(words, np.uint64(0)), 2)


def signatures(words: np.ndarray, pairs: np.ndarray, starts: np.ndarray, band: int, repeat: int, known: np.ndarray | None = None,
               reads: list | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Starts of windows and what their walks have read.

    ``known`` is a table of signatures, finished or not, by their first bits;
    windows that match none are dropped on the way.  ``reads`` is given what
    the walks have read after each kept step.
    """
    at, read = starts, np.full(len(starts), band * REPEATS + repeat, np.uint64)
    steps = _steps(band, repeat)
    for step in range(int(steps[-1]) + 1):
        place = np.minimum(at, len(words) - 1)
        under = words[place]
        if step in steps:
            read = mix(read * np.uint64(0x9E3779B97F4A7C15) + pairs[place])
            if reads is not None:
                reads.append(read.view(np.int64))
            if known is not None:
                kept = known[read >> np.uint64(64 - FILTER_BITS)]
                starts, at, read, under = starts[kept], at[kept], read[kept], under[kept]
        at = at + (under * _BITS[repeat, step] >> np.uint64(63)).astype(np.int64)
    return starts, read


def edits(items: list[np.ndarray], windows: list[np.ndarray]) -> np.ndarray:
    """For each item, the fewest word edits that turn it into some run of words of its window.

    Pairs of like length are worked on together, a bounded number of cells at a time.
    """
    lengths, sizes = (np.array([len(x) for x in side], np.int64) for side in (items, windows))
    found, order, done = np.zeros(len(items), np.int64), np.lexsort((sizes, lengths))[::-1], 0
    while done < len(order):
        some = order[done : done + max(1, CELLS // (int(lengths[order[done]]) + int(sizes[order[done:]].max()) + 1))]
        found[some] = _edits_together([items[k] for k in some], [windows[k] for k in some])
        done += len(some)
    return found


def _edits_together(items: list[np.ndarray], windows: list[np.ndarray]) -> np.ndarray:
    """``edits`` of pairs in columns, longest items first."""
    lengths, sizes = (np.array([len(x) for x in side]) for side in (items, windows))
    item, window = (np.zeros((int(n.max()), len(n)), np.int64) for n in (lengths, sizes))
    for k, (x, y) in enumerate(zip(items, windows)):
        item[: len(x), k], window[: len(y), k] = x, y
    # Edits up to each place of the window, less the place, so that leaving out words of the window costs nothing here.
    places = np.arange(len(window) + 1, dtype=np.int32)[:, None]
    row = np.repeat(-places, len(items), axis=1)
    for k, words in enumerate(item):
        # Items that have ended keep their last row.
        going = int(np.count_nonzero(lengths > k))
        before = row[:, :going]
        below = before + np.int32(1)
        np.minimum(below[1:], before[:-1] - (window[:, :going] == words[:going]), out=below[1:])
        row[:, :going] = np.minimum.accumulate(below, axis=0)
    return np.where(places <= sizes, row + places, np.iinfo(np.int32).max).min(axis=0)


def _item_signatures(items: DataFrame) -> DataFrame:
    """A row for each item, offset and repeat, with the unfinished signatures on the way."""

    def read(batches):
        for batch in text_batches(batches):
            hashes, first = word_hashes(batch.column(1), LETTERS)
            rows = []
            for item, a, b in zip(batch.column(0).to_pylist(), first[:-1], first[1:]):
                if b - a < LEAST_WORDS or item is None:
                    continue
                words, band = hashes[a:b], int(b - a).bit_length() - 1
                whole = words.view(np.int64).tolist()
                for repeat in range(REPEATS):
                    reads: list[np.ndarray] = []
                    starts, _ = signatures(words, _pairs_from(words), np.arange(_stride(band)), band, repeat, reads=reads)
                    rows += [(item, band, k, r[-1], r, whole) for k, r in zip(starts.tolist(), np.stack(reads, axis=1).tolist())]
            yield pd.DataFrame(rows, columns=["item_id", "band", "offset", "signature", "reads", "words"])

    def frames(batches):
        for frame in read(batches):
            yield pa.RecordBatch.from_pandas(frame, schema=kinds, preserve_index=False)

    kinds = pa.schema([("item_id", pa.int64()), ("band", pa.int32()), ("offset", pa.int32()), ("signature", pa.int64()),
                       ("reads", pa.list_(pa.int64())), ("words", pa.list_(pa.int64()))])
    return items.mapInArrow(frames, "item_id long, band int, offset int, signature long, reads array<long>, words array<long>")


def _cell_table(hashes: DataFrame) -> np.ndarray:
    """A table of fixed size, packed to bits, of the first bits of all hashes in an array column."""
    cell = F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("cell")
    cells = hashes.select(F.explode(hashes.columns[0]).alias("hash")).select(cell).distinct().toPandas()["cell"]
    table = np.zeros(1 << FILTER_BITS, np.uint8)
    table[cells.to_numpy(np.int64)] = 1
    return np.packbits(table)


def _item_pairs(items: DataFrame) -> DataFrame:
    """Hashes of each item's pairs of neighbouring words."""

    def read(batches):
        for batch in text_batches(batches):
            hashes, first = word_hashes(batch.column(0), LETTERS)
            pairs = [gram_hashes(hashes[a:b], 2).view(np.int64) for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.list_(pa.int64()))], ["pairs"])

    return items.select("text").mapInArrow(read, "pairs array<long>")


def _fewest_pairs(band: int, similarity: float) -> int:
    """Pairs of an item of the band that its most edited copy still has; an edit breaks two at most."""
    return max(0, min(n - 1 - 2 * int(n * (1 - similarity) + 1e-9) for n in range(1 << band, 2 << band)))


def leaked_passages(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: ``doc_id``, ``item_id``, ``edits`` (words changed, left out or
    put in) and ``similarity``, one minus the edits by the item's words.
    Words are letters and digits with A-Z lower-cased.  Null, empty and very
    short items match nothing, as do null and empty documents and rows
    without an id.  Repeated rows give one row.
    """
    store = Stored(docs.sparkSession, "leaks")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    index = store(_item_signatures(items), "items")
    read_cells, pair_cells = _cell_table(index.select("reads")), _cell_table(_item_pairs(items))
    bands = [r.band for r in index.select("band").distinct().orderBy("band").collect()]

    def find(batches):
        known, known_pairs = (np.unpackbits(table).astype(bool) for table in (read_cells, pair_cells))
        for batch in text_batches(batches):
            words, first = word_hashes(batch.column(1), LETTERS)
            if not len(words):
                continue
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            rows = []
            pairs = _pairs_from(words)
            pairs_before = np.concatenate([[0], np.cumsum(known_pairs[pairs >> np.uint64(64 - FILTER_BITS)])])
            for band in bands:
                # A window's words reach over the longest item of the band and its edits on either side.
                room, longest = _stride(band) + (1 << band), 3 << band
                starts = np.arange(0, len(words), _stride(band))
                there = pairs_before[np.minimum(starts + longest, len(words))] - pairs_before[np.maximum(starts - room, 0)]
                likely = starts[there >= _fewest_pairs(band, similarity)]
                for repeat in range(REPEATS):
                    starts, read = signatures(words, pairs, likely, band, repeat, known)
                    owner = np.searchsorted(first, starts, side="right") - 1
                    for k, at, r in zip(owner.tolist(), starts.tolist(), read.view(np.int64).tolist()):
                        begin = max(int(first[k]), at - room)
                        rows.append((ids[k], band, at - int(first[k]), r, at - begin, words[begin : min(int(first[k + 1]), at + longest)].view(np.int64)))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64())]
    names = ["doc_id", "band", "at", "signature", "within", "window"]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    windows = texts.mapInArrow(find, "doc_id long, band int, at long, signature long, within int, window array<long>")

    def check(frames):
        for frame in frames:
            near = []
            for item, window, begin in zip(frame["words"], frame["window"], frame["within"] - frame["offset"]):
                spare = int(len(item) * (1 - similarity) + 1e-9)
                near.append(window[max(0, begin - spare) : begin + len(item) + spare])
            found = edits(frame["words"].tolist(), near)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "item_id": frame["item_id"], "edits": found, "n_words": frame["words"].str.len()})

    met = windows.join(index.drop("reads"), ["band", "signature"]).withColumn("start", F.col("at") - F.col("offset"))
    once = met.groupBy("doc_id", "item_id", "start").agg(F.first(F.struct("within", "offset", "window", "words")).alias("met"))
    checked = once.select("doc_id", "item_id", "met.*").mapInPandas(check, "doc_id long, item_id long, edits long, n_words long")
    alike = (1 - F.col("edits") / F.col("n_words")).alias("similarity")
    close = checked.where(F.col("edits") <= F.col("n_words") * (1 - similarity) + 1e-9)
    return close.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"), F.first("n_words").alias("n_words")).select("doc_id", "item_id", "edits", alike)


def run_leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return leaked_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
