"""Documents rearranged so that a model learns to fill in their middle.

A text is cut at two random places into prefix, middle and suffix, which are
written with markers in an order that puts the middle last.  Most documents
tell the prefix first (``psm``), some the suffix (``spm``), and some stay
``plain``.

Cuts fall between units: characters, words or lines.  To find the place of the
k-th unit without listing all of them, a text's UTF-8 bytes are split into
blocks of fixed size, and a Fenwick tree holds how many units and characters
begin in them.  Halving steps down the tree lead to the block of the cut; only
that block is searched for the place itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import text_batches
from marquee.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of a block.
BLOCK = 4096

_CHARACTER = np.array([b & 0xC0 != 0x80 for b in range(256)])
_SPACE = np.array([b in b" \t\n\v\f\r" for b in range(256)])


def unit_starts(data: np.ndarray, unit: str) -> np.ndarray:
    """Whether a unit begins at each byte; a text's first byte always begins one.

    A word holds the white space after it, a line its line feed.
    """
    if unit == "character":
        return _CHARACTER[data]
    starts = np.ones(data.size, bool)
    if unit == "word":
        starts[1:] = _SPACE[data[:-1]] & ~_SPACE[data[1:]]
    elif unit == "line":
        starts[1:] = data[:-1] == ord("\n")
    else:
        raise ValueError(f"unknown unit {unit}")
    return starts


class BlockCounts:
    """Units and characters that begin in the blocks of one text, in a Fenwick tree."""

    def __init__(self, data: np.ndarray, unit: str):
        self.size = data.size
        self.units, self.characters = unit_starts(data, unit), _CHARACTER[data]
        edges = np.arange(0, data.size, BLOCK)
        counts = np.stack([np.add.reduceat(marks, edges, dtype=np.int64) for marks in (self.units, self.characters)], axis=1) if data.size else np.zeros((0, 2), np.int64)
        self.total = counts.sum(axis=0)
        self.tree = [(0, 0), *map(tuple, counts.tolist())]
        for k in range(1, len(self.tree)):
            above = k + (k & -k)
            if above < len(self.tree):
                self.tree[above] = (self.tree[above][0] + self.tree[k][0], self.tree[above][1] + self.tree[k][1])

    def cut_after(self, units: int) -> tuple[int, int]:
        """(bytes, characters) of the text's first ``units`` units."""
        if units >= self.total[0]:
            return self.size, int(self.total[1])
        block, left, characters = 0, units, 0
        for step in (1 << k for k in reversed(range(len(self.tree).bit_length()))):
            if block + step < len(self.tree) and self.tree[block + step][0] <= left:
                block += step
                left -= self.tree[block][0]
                characters += self.tree[block][1]
        begin = block * BLOCK
        place = int(np.flatnonzero(self.units[begin : begin + BLOCK])[left])
        return begin + place, characters + int(np.count_nonzero(self.characters[begin : begin + place]))


def _draws(seed: int, doc_id: int | None) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[k : k + 4]) for k in (0, 4, 8, 12)]


def middle_filled(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", unit: str = "character",
                  plain_percent: int = 10, suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """One row per document: ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``n`` counts the text's units.  Cuts and form follow from seed and id, so
    runs agree, repeated rows come out alike, and rows without an id are drawn
    as if it were empty.  Null texts count as empty.  Empty texts and texts
    that contain a marker stay plain and have no lengths.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                raw = (text.as_buffer() or pa.py_buffer(b"")).to_pybytes()
                counts = BlockCounts(np.frombuffer(raw, np.uint8), unit)
                n = int(counts.total[0])
                one, other, plain, order = _draws(seed, doc_id)
                if not raw or plain % 100 >= 100 - plain_percent or any(m.encode() in raw for m in (PREFIX, SUFFIX, MIDDLE)):
                    rows.append((doc_id, n, "plain", None, None, raw))
                    continue
                (a, before), (b, until) = map(counts.cut_after, sorted((one % (n + 1), other % (n + 1))))
                front, back = PREFIX.encode() + raw[:a], SUFFIX.encode() + raw[b:]
                form, parts = ("spm", (back, front)) if order % 100 < suffix_first_percent else ("psm", (front, back))
                rows.append((doc_id, n, form, before, until - before, b"".join((*parts, MIDDLE.encode(), raw[a:b]))))
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.large_binary()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            arrays[5] = arrays[5].cast(pa.large_string()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return rows.mapInArrow(fill, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that a rearranged document was made from."""
    psm = F.regexp_replace(output, f"(?s)\\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)\\z", "$1$3$2")
    spm = F.regexp_replace(output, f"(?s)\\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)\\z", "$2$3$1")
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(F.col(output))


def run_middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut between characters, with digests of the output and of the text rebuilt from it."""
    filled = middle_filled(read_table(spark, folder, "documents"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256")
    return filled.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
