"""Near-duplicate vectors against comparing all with all, on made-up vectors."""

from __future__ import annotations

from collections import Counter

import numpy as np

from marquee.llm import vector_copies


def brute_force(rows, similarity):
    """(vec_id, links, smallest id reachable) of every row."""
    out = []
    for label in {r[2] for r in rows}:
        part = [r for r in rows if r[2] == label]
        ids = np.array([r[0] for r in part])
        v = np.array([r[1] for r in part])
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        alike = v @ v.T >= similarity
        reached = ids
        while True:
            new = np.where(alike, reached, ids.max()).min(axis=1)
            if (new == reached).all():
                break
            reached = new
        out += zip(ids.tolist(), (alike.sum(axis=1) - 1).tolist(), reached.tolist())
    return Counter(out)


def close_pairs(draws, n, size):
    """Pairs of vectors at cosines from 0.92 to 0.94."""
    one = draws.normal(size=(n, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other = draws.normal(size=(n, size))
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    cosine = draws.uniform(0.92, 0.94, size=(n, 1))
    return np.concatenate([one, cosine * one + np.sqrt(1 - cosine**2) * other])


def test_pairs_close_to_the_similarity_are_told_apart(spark):
    v = close_pairs(np.random.default_rng(1), 200, 32)
    rows = [(k, x, k % 200 % 2) for k, x in enumerate(v.tolist())]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, node string")
    got = vector_copies.near_duplicate_vectors(frame).collect()
    assert Counter((r.vec_id, r.n_links, r.component_id) for r in got) == brute_force(rows, 0.93)


def test_rows_with_one_id_are_vectors_of_their_own(spark):
    rows = [(7, [1.0, 0.0], 1), (7, [0.0, 1.0], 1), (8, [1.0, 0.1], 1), (9, [0.1, 1.0], 1), (9, [0.1, 1.0], 1), (5, [-1.0, 0.0], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = Counter((r.vec_id, r.n_links, r.component_id) for r in vector_copies.near_duplicate_vectors(frame).collect())
    assert got == Counter([(7, 1, 7), (7, 2, 7), (8, 1, 7), (9, 2, 7), (9, 2, 7), (5, 0, 5)])


def test_codes_are_never_further_off_than_stated():
    draws = np.random.default_rng(2)
    for size in (1, 2, 64, 700):
        v = draws.standard_t(2, size=(300, size))
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        codes, off = vector_copies._codes(v)
        near = vector_copies._directions(codes, np.float32)
        bound = off[:, None] + off[None] + 2 * vector_copies.ROUNDING
        assert (np.abs(near @ near.T - v @ v.T) <= bound).all()
        assert off.max() < 0.12


def test_no_vectors(spark):
    assert vector_copies.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
