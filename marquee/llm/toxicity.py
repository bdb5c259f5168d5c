"""Toxic documents, scored by a factorization machine over hashed terms.

Besides a weight for each term, the machine learns a short vector for each,
and the products of the vectors weigh pairs of terms: an insult beside the
mention of a group can count for more than the two apart.  Terms are the
words of a text and the beginnings of its words, so inflected and compound
forms of an insult share a term; each counts once however long the text is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import LETTERS, text_batches, word_hashes
from marquee.sources.tables import read_table

#: Terms fall in this many cells, a power of two.
CELL_BITS = 20
#: Bytes of a word that its beginnings hold.
BEGINNINGS = (4, 5, 6)
#: At most this many labelled documents of each class are fitted, chosen by a hash of their ids.
SAMPLE_ROWS = 3000
#: Texts whose slopes are computed at a time, which bounds memory.
BATCH_TEXTS = 250
#: Least log-likelihood ratio of the terms that get weights.
LEAST_EVIDENCE = 15.0
FACTORS, STEPS, RATE, DECAY = 8, 400, 0.05, 1e-3


def _terms(texts: pa.Array) -> list[np.ndarray]:
    """Distinct cells of each text's terms."""
    kinds = []
    for prefix in (None, *BEGINNINGS):
        hashes, first = word_hashes(texts, LETTERS, prefix)
        kinds.append((hashes + np.uint64(prefix or 0)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - CELL_BITS))
    cells = np.stack(kinds, axis=1).astype(np.int32)
    return [np.unique(cells[a:b]) for a, b in zip(first[:-1], first[1:])]


@dataclass
class Machine:
    """Cells with weights, in ascending order, and what was learned for them."""

    cells: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, terms: list[np.ndarray]) -> np.ndarray:
        """Probability of the toxic class for each list of cells."""
        text, column = _active(terms, self.cells)
        return 1 / (1 + np.exp(-np.clip(self.raw(text, column, len(terms))[0], -30, 30)))

    def raw(self, text: np.ndarray, column: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        sums = np.stack([np.bincount(text, v[column], texts) for v in self.vectors.T], axis=1)
        squares = np.bincount(text, (self.vectors**2).sum(axis=1)[column], texts)
        linear = np.bincount(text, self.weights[column], texts)
        return self.bias + linear + ((sums**2).sum(axis=1) - squares) / 2, sums


def _active(terms: list[np.ndarray], cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (text, place in ``cells``) of the terms that have weights."""
    place = np.full(1 << CELL_BITS, -1, np.int32)
    place[cells] = np.arange(len(cells))
    found = [(p := place[t])[p >= 0] for t in terms]
    return np.repeat(np.arange(len(terms)), [len(p) for p in found]), np.concatenate([*found, np.empty(0, np.int32)])


def _telling_cells(terms: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Cells whose share of texts differs most surely between the classes."""
    n = np.array([(toxic == 0).sum(), toxic.sum()], float)
    with_term = np.zeros((2, 1 << CELL_BITS))
    for cells, k in zip(terms, toxic):
        with_term[k, cells] += 1
    evidence = np.zeros(1 << CELL_BITS)
    share = with_term.sum(axis=0) / n.sum()
    for k in (0, 1):
        for seen, expected in ((with_term[k], n[k] * share), (n[k] - with_term[k], n[k] * (1 - share))):
            evidence += 2 * seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))
    return np.flatnonzero(evidence >= LEAST_EVIDENCE)


def fit_machine(terms: list[np.ndarray], toxic: np.ndarray, seed: int = 17) -> Machine:
    """Logistic loss, both classes weighing the same, fitted by Adam; every step follows the slopes of all texts."""
    if toxic.min(initial=1) == toxic.max(initial=0) or not toxic.size:
        bias = 30.0 if toxic.size and toxic[0] else -30.0
        return Machine(np.empty(0, np.int64), bias, np.empty(0), np.empty((0, FACTORS)))
    cells = _telling_cells(terms, toxic)
    batches = [slice(k, k + BATCH_TEXTS) for k in range(0, len(terms), BATCH_TEXTS)]
    active = [_active(terms[b], cells) for b in batches]
    draws = np.random.default_rng(seed)
    machine = Machine(cells, 0.0, np.zeros(len(cells)), draws.normal(0, 0.01, (len(cells), FACTORS)))
    importance = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (toxic == 0).sum())
    moments = [[0.0, 0.0] for _ in range(3)]
    for step in range(1, STEPS + 1):
        total, own, pulled = 0.0, np.zeros(len(cells)), np.zeros((len(cells), FACTORS))
        for batch, (text, column) in zip(batches, active):
            raw, sums = machine.raw(text, column, len(toxic[batch]))
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - toxic[batch]) * importance[batch]
            by_term = error[text]
            total += error.sum()
            own += np.bincount(column, by_term, len(cells))
            pulled += np.stack([np.bincount(column, by_term * s[text], len(cells)) for s in sums.T], axis=1)
        slopes = [total, own + DECAY * machine.weights / len(cells), pulled - own[:, None] * machine.vectors + DECAY * machine.vectors]
        moves = []
        for m, slope in zip(moments, slopes):
            m[0], m[1] = 0.9 * m[0] + 0.1 * slope, 0.999 * m[1] + 0.001 * slope**2
            moves.append(RATE * m[0] / (1 - 0.9**step) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8))
        machine.bias -= float(moves[0])
        machine.weights, machine.vectors = machine.weights - moves[1], machine.vectors - moves[2]
    return machine


def held_out(id_column: str = "doc_id"):
    """A fifth of the documents, chosen by their ids, from which no label is learned."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def learned_machine(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Machine:
    """Fits the machine to at most ``sample_rows`` labelled documents of each class.

    Rows with a null id or label, and held-out rows, teach nothing.  Without
    documents of both classes every score is that of the one class, or 0.
    """
    known = labels.where("doc_id is not null and toxic is not null").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    draw = F.xxhash64("doc_id")
    picked = [known.where(F.col("toxic") == k).orderBy(draw, "doc_id").limit(sample_rows) for k in (0, 1)]
    # At most twice sample_rows short rows, so they fit every task.
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")

    def read(batches):
        for batch in text_batches(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(_terms(batch.column(1)), pa.list_(pa.int32()))], ["doc_id", "toxic", "terms"])

    def fit(batches):
        rows = sorted((row for b in batches for row in zip(b["doc_id"].to_pylist(), b["toxic"].to_pylist(), (t.values.to_numpy() for t in b["terms"]))), key=lambda r: r[:2])
        machine = fit_machine([r[2] for r in rows], np.array([r[1] for r in rows], np.int64))
        columns = [[machine.cells], [machine.bias], [machine.weights], [machine.vectors.ravel()]]
        kinds = [pa.list_(pa.int64()), pa.float64(), pa.list_(pa.float64()), pa.list_(pa.float64())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["cells", "bias", "weights", "vectors"])

    kind = dict(sample.dtypes)["toxic"]
    terms = sample.mapInArrow(read, f"doc_id {dict(docs.dtypes)['doc_id']}, toxic {kind}, terms array<int>")
    # The sample is bounded, so one task fits it and only the weights come to the driver.
    fitted = terms.repartition(1).mapInArrow(fit, "cells array<long>, bias double, weights array<double>, vectors array<double>").collect()
    if not fitted:
        return fit_machine([], np.empty(0, np.int64))
    fitted = fitted[0]
    return Machine(np.array(fitted.cells, np.int64), fitted.bias, np.array(fitted.weights), np.array(fitted.vectors).reshape(-1, FACTORS))


def toxicity(docs: DataFrame, machine: Machine) -> DataFrame:
    """The documents with ``toxicity``, from 0 to 1, from their texts alone.

    Null and empty texts have no terms and get the score of the bias.
    """
    from pyspark.sql.types import DoubleType, StructType

    docs = docs.drop("toxicity")
    place = docs.columns.index("text")
    schema = StructType([*docs.schema.fields]).add("toxicity", DoubleType())

    def score(batches):
        for batch in text_batches(batches):
            scores = pa.array(machine.scores(_terms(batch.column(place))), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(score, schema)


def run_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels outside the held-out fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity(docs, learned_machine(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
