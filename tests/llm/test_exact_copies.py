"""Exact copies against plain grouping, on made-up rows with nulls, repeats, ties and other columns."""

from __future__ import annotations

import hashlib
import re

import pytest

from marquee.llm import exact_copies

LONG = "ab c" * 200
ROWS = [
    (4, "a b"), (2, "ab"), (3, " ab\n"), (9, "a b"), (5, None), (6, ""), (7, " \t\r\n\x0b\x0c"), (None, "ab "), (None, "ab "),
    (8, LONG + "x"), (1, LONG + "y"), (11, LONG + " x"), (11, LONG + " x"), (12, "\U0001f600 é"), (13, "\U0001f600é"), (14, "alone"), (15, "ba"),
]


@pytest.mark.parametrize("every_digest", [True, False])
def test_groups_equal_plain_grouping(spark, every_digest):
    docs = spark.createDataFrame([(*r, 1, 1) for r in ROWS], "doc_id long, text string, length int, rows int")
    got = exact_copies.exact_copies(docs, every_digest=every_digest).collect()
    groups = {}
    for doc_id, text in ROWS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    want = []
    for text, rows in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        # The text that ends in y is told from the one that ends in x only by its digest.
        hashed = every_digest or len(rows) > 1 or text[-1:] == "y"
        for k, row in enumerate(sorted(rows)):
            want.append((row[3], min(rows)[3], len(rows), k == 0, digest if hashed else None))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_no_rows(spark):
    assert exact_copies.exact_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
