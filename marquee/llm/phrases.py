"""Phrases whose words stand together far more often than chance would have it.

A frequent phrase has only frequent parts, so phrases are counted in order of
length, and one is counted only where its first and its last words were found
frequent.  Every run of words has a Rabin-Karp fingerprint, taken from prefix
polynomials over the words' hashes; fingerprints and counts are all that is
shuffled.  Those found frequent are marked in a bitmap of fixed size that the
next pass reads.  A phrase that shares its bit with another is counted in vain,
but none is missed.

The last pass follows each marked fingerprint to the places where it occurs,
compares the words there, so that phrases which share a fingerprint are told
apart, and writes out each phrase once for half a megabyte of text.  Counts by
those texts are exact.

Tasks are handed a few megabytes of text at a time, which bounds their memory
however long the texts are on average; only a single longer one takes more.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.stored import Stored
from marquee.llm.words import mix, word_hashes
from marquee.session import settings
from marquee.sources.tables import read_table

#: Bits of the bitmap of frequent fingerprints.
MARK_BITS = 27
#: Bytes of text worked on at a time, but for a longer piece.
CHUNK = 1 << 19
#: Bytes of texts that a task is handed at a time, but for a longer text.
BATCH = 4 << 20
#: Parts in which the best phrases of a language are found first.
PARTS = 64

_WORD, _GAP, _END = 0, 1, 2
_KIND = np.array([_GAP if b in b" \t" else _END if b in b".,;:!?\n\v\f\r" else _WORD for b in range(256)], np.uint8)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_BASE = 0x9E3779B97F4A7C15


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    powers = np.ones((2, n), np.uint64)
    powers[0, 1:], powers[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
    powers = np.multiply.accumulate(powers, axis=1)
    return powers[0], powers[1]


@dataclass
class Words:
    """The words of some text in order."""

    #: Each word as its place among the different ones.
    ids: np.ndarray
    different: pa.Array
    #: Words from each one to the end of its piece, itself included.
    left: np.ndarray
    #: Language of each word, as its place among ``languages``.
    language: np.ndarray
    languages: list[str]

    @functools.cached_property
    def _sums(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = word_hashes(self.different, np.ones(256, bool))[0][self.ids]
        powers, inverse = _powers(1 << max(16, self.ids.size.bit_length()))
        seeds = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in self.languages]
        return np.append(np.uint64(0), np.cumsum(hashes * powers[: hashes.size])), inverse, np.array(seeds, np.uint64)[self.language]

    def fingerprints(self, at: np.ndarray, size: int) -> np.ndarray:
        """Fingerprints of the phrases of ``size`` words that begin at the given words."""
        sums, inverse, seeds = self._sums
        return mix((sums[at + size] - sums[at]) * inverse[at] + seeds[at] * np.uint64(size))

    def texts(self, at: np.ndarray, size: int) -> pa.Array:
        return pc.binary_join_element_wise(*[self.different.take(pa.array(self.ids[at + k])) for k in range(size)], pa.scalar(" ", pa.large_string()))


def _ranges(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``CHUNK`` bytes that end where a piece ends."""
    begin, end = int(offsets[0]), int(offsets[-1])
    while begin < end:
        stop = min(begin + CHUNK, end)
        text_end = int(offsets[np.searchsorted(offsets, stop)])
        while stop < text_end and _KIND[data[stop]] != _END:
            ends = np.flatnonzero(_KIND[data[stop : min(stop + 4096, text_end)]] == _END)
            stop = stop + int(ends[0]) if ends.size else min(stop + 4096, text_end)
        yield begin, stop
        begin = stop


def words_of(batch: pa.RecordBatch) -> Iterator[Words]:
    """The words of a batch of texts and their languages, a bounded amount at a time."""
    texts = batch.column(0).cast(pa.large_string())
    languages = batch.column(1).dictionary_encode()
    codes, names = languages.indices.to_numpy(), languages.dictionary.to_pylist()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    for begin, stop in _ranges(data, offsets):
        kind = _KIND[data[begin:stop]]
        inside = kind == _WORD
        edges = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, stop)] - begin
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        first[edges] = inside[edges]
        at = np.flatnonzero(first)
        if not at.size:
            continue
        ends = kind == _END
        ends[edges] = True
        piece = np.cumsum(ends)[at]
        after = np.append(np.flatnonzero(piece[1:] != piece[:-1]) + 1, at.size)
        left = np.repeat(after, np.diff(after, prepend=0)) - np.arange(at.size)

        letters = _LOWER[data[begin:stop][inside]]
        bounds = np.append((np.cumsum(inside) - 1)[at], letters.size)
        words = pa.LargeStringArray.from_buffers(at.size, pa.py_buffer(bounds), pa.py_buffer(letters)).dictionary_encode()
        row = np.searchsorted(offsets, at + begin, side="right") - 1
        yield Words(words.indices.to_numpy(), words.dictionary, left, codes[row], names)


def _marked(marks: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    cell = fingerprints >> np.uint64(64 - MARK_BITS)
    return (marks[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _sparing(spark: SparkSession) -> AbstractContextManager[None]:
    """Hand tasks ``BATCH`` bytes at a time, as executors and Python workers hold whole batches, and keep no shuffle after its job."""
    return settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH), "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"})


def _counted(texts: DataFrame, size: int, sent: Broadcast[np.ndarray]) -> DataFrame:
    """Fingerprints (``fingerprint``, ``n``) of phrases of ``size`` words whose shorter parts are marked."""

    def count(batches):
        marks = sent.value
        for batch in batches:
            for words in words_of(batch):
                at = np.flatnonzero(words.left >= size)
                if size > 1:
                    part = np.zeros(words.ids.size + 1, bool)
                    parts = np.flatnonzero(words.left >= size - 1)
                    part[parts] = _marked(marks, words.fingerprints(parts, size - 1))
                    at = at[part[at] & part[at + 1]]
                found, n = np.unique(words.fingerprints(at, size), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["fingerprint", "n"])

    return texts.mapInArrow(count, "fingerprint long, n long").groupBy("fingerprint").agg(F.sum("n").alias("n"))


def _mark(marks: np.ndarray, frequent: DataFrame) -> np.ndarray:
    """The marks with those of more fingerprints; the bitmap comes to the driver in blocks of 4096 bytes."""
    cell = F.shiftrightunsigned("fingerprint", 64 - MARK_BITS) + 1
    blocks = frequent.groupBy(F.bitmap_bucket_number(cell).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    marks = marks.copy()
    for block, bits in blocks.collect():
        marks[(block - 1) * 4096 : block * 4096] |= np.frombuffer(bits, np.uint8)
    return marks


def _different(words: Words, at: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(a place of each different phrase, how often it occurs); its words are compared at every place."""
    while at.size:
        _, first, group = np.unique(words.fingerprints(at, size), return_index=True, return_inverse=True)
        like = at[first][group]
        same = words.language[at] == words.language[like]
        for k in range(size):
            same &= words.ids[at + k] == words.ids[like + k]
        yield at[first], np.bincount(group[same], minlength=first.size)
        at = at[~same]


def phrase_counts(docs: DataFrame, longest: int = 5, least: int = 100, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """Exact counts (``lang``, ``phrase``, ``size``, ``f``) of all phrases of up to ``longest`` words that occur ``least`` times.

    A-Z is lower-cased, words stand between spaces and tabs, and no phrase
    goes across ``.,;:!?`` or a line's end.  Words are joined by one space.
    The phrase without words counts all words of its language.
    """
    texts = docs.select(F.coalesce(F.col(text_column), F.lit("")).alias("text"), F.coalesce(F.col(language_column), F.lit("und")).alias("lang"))
    marks = np.zeros(1 << (MARK_BITS - 3), np.uint8)
    with _sparing(docs.sparkSession):
        for size in range(1, longest + 1):
            sent = docs.sparkSession.sparkContext.broadcast(marks)
            marks = _mark(marks, _counted(texts, size, sent).where(F.col("n") >= least))
            # Every executor has a copy on its disk.
            sent.destroy()
    sent = docs.sparkSession.sparkContext.broadcast(marks)

    def write(batches):
        marks = sent.value
        for batch in batches:
            for words in words_of(batch):
                totals = np.bincount(words.language, minlength=len(words.languages))
                yield _rows(words.languages, [""] * totals.size, 0, totals)
                for size in range(1, longest + 1):
                    at = np.flatnonzero(words.left >= size)
                    for places, n in _different(words, at[_marked(marks, words.fingerprints(at, size))], size):
                        yield _rows(pa.array(words.languages).take(pa.array(words.language[places])), words.texts(places, size), size, n)

    counts = texts.mapInArrow(write, "lang string, phrase string, size int, f long").groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f"))
    return counts.where((F.col("f") >= least) | (F.col("size") == 0) & (F.col("f") > 0))


def _rows(languages, phrases, size: int, n: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(languages, pa.string()), pa.array(phrases).cast(pa.string()), pa.array(np.full(n.size, size, np.int32)), pa.array(n)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "f"])


def scored(counts: DataFrame) -> DataFrame:
    """Phrases of two words or more with the cut that speaks least for them.

    ``counts`` is what :func:`phrase_counts` gives.  Cut into a first part that
    occurs ``l`` times and a rest that occurs ``r`` times, a phrase found ``a``
    times among ``n`` words scores ``floor(1000 * a * n / (l * r))``.
    """
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    parts = counts.where("size > 0").select("lang", "phrase", "f")
    cuts = counts.where("size > 1").select("lang", "phrase", F.col("f").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', cut)"))
    cuts = cuts.withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    cuts = cuts.join(parts.toDF("lang", "first", "l"), ["lang", "first"]).join(parts.toDF("lang", "rest", "r"), ["lang", "rest"]).join(totals, "lang")
    # Numbers of 38 digits hold the products where 64 bits do not.
    score = F.expr("(1000 * cast(a as decimal(19,0)) * cast(n as decimal(15,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")
    return cuts.groupBy("lang", "phrase", "size", "a", "n").agg(lowest).select("lang", "phrase", "size", "a", "lowest.l", "lowest.r", "n", "lowest.score")


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, inside_percent: int = 100, **columns: str) -> DataFrame:
    """The ``top`` phrases of every language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Phrases count that have two to ``longest`` words and occur ``least`` times.
    One that lies inside a longer one which occurs at least ``inside_percent``
    of a hundred times as often is left out.  A missing language is ``und``, a
    null text is empty, and repeated rows count each.
    """
    store = Stored(docs.sparkSession, "phrases")
    with _sparing(docs.sparkSession):
        counts = store(phrase_counts(docs, longest, least, **columns), "counts")
    # A phrase inside one that is longer by several words is also inside one, as frequent at least, that is longer by one.
    longer = counts.where("size > 2").select("lang", "f", F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = scored(counts).join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True)))

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    ahead = kept.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("place") <= top)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
