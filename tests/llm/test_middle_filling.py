"""Cuts found through block counts against plain slicing, and texts rebuilt from the output."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import middle_filling

UNITS = {"character": r"(?s).", "word": r"(?s)(?:^[ \t-\r]*)?[^ \t-\r]*[ \t-\r]*", "line": r"[^\n]*\n|[^\n]+"}


def odd_texts():
    draws = random.Random(4)
    long = ["".join(draws.choices("ab é\n中\U0001f600  ", k=n)) for n in (1, 2, 7, 4095, 4096, 4097, 30000)]
    return [None, "", " ", "a", "<P> inside", "half <", "<S", "ends <M", "\n\n", "é" * 5000, *long]


@pytest.mark.parametrize("unit", ["character", "line"])
def test_cuts_equal_plain_slices(unit):
    for text in odd_texts():
        raw = (text or "").encode()
        counts = middle_filling.BlockCounts(np.frombuffer(raw, np.uint8), unit)
        units = re.findall(UNITS[unit], text or "")
        assert counts.total.tolist() == [len(units), len(text or "")]
        for k in {0, 1, len(units) // 3, len(units) - 1, len(units)} - {-1}:
            front = "".join(units[:k])
            assert counts.cut_after(k) == (len(front.encode()), len(front))


def test_words_keep_the_space_after_them():
    raw = np.frombuffer(b" one two\t three\n", np.uint8)
    counts = middle_filling.BlockCounts(raw, "word")
    assert [raw[: counts.cut_after(k)[0]].tobytes() for k in range(5)] == [b"", b" ", b" one ", b" one two\t ", b" one two\t three\n"]


def test_documents_follow_their_draws_and_can_be_rebuilt(spark):
    texts = odd_texts() * 12
    rows = [(k if k % 9 else None, t, "own") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3)
    got = middle_filling.middle_filled(docs).withColumn("back", middle_filling.restored()).collect()
    want, forms = [], set()
    for doc_id, text, _ in rows:
        text = text or ""
        digest, n = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest(), len(text)
        h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        if not text or h[2] % 100 >= 90 or re.search("<[PSM]>", text):
            want.append((doc_id, n, "plain", None, None, text, text))
        elif h[3] % 100 < 20:
            want.append((doc_id, n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", text))
        else:
            want.append((doc_id, n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", text))
        forms.add(want[-1][2])
    assert forms == {"plain", "spm", "psm"}
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_no_rows(spark):
    assert middle_filling.middle_filled(spark.createDataFrame([], "doc_id long, text string")).collect() == []
