"""Phrases against counting every run of words in plain Python, on made-up text."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from marquee.llm import phrases


def counted(rows):
    found = {}
    for text, lang in rows:
        of = found.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            of[""] += len(words)
            for size in range(1, 6):
                for k in range(len(words) - size + 1):
                    of[" ".join(words[k : k + size])] += 1
    return found


def strongest(rows, least, top):
    out = []
    for lang, f in counted(rows).items():
        candidates = {p: a for p, a in f.items() if a >= least and " " in p}
        kept = []
        for p, a in candidates.items():
            if any(f" {p} " in f" {q} " and q != p and b >= a for q, b in candidates.items()):
                continue
            w = p.split(" ")
            cuts = [(1000 * a * f[""] // (f[" ".join(w[:k])] * f[" ".join(w[k:])]), k) for k in range(1, len(w))]
            score, k = min(cuts)
            kept.append((-score, -a, p.encode(), p, f[" ".join(w[:k])], f[" ".join(w[k:])]))
        out += [(lang, rank, p, -a, l, r, f[""], -score) for rank, (score, a, _, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


def made_up_rows():
    draws = random.Random(8)
    words = ["New", "york", "city", "é", "中文", "Ä", "the", "of", " x", "<b>", "\U0001f600"]
    rows = [(None, "en"), ("", None), (" \t ", "en"), (".;,\n", "de"), ("word " * 3000, "en"), ("New York City, the end", None)]
    for k in range(120):
        text = "".join(draws.choice(words) + draws.choice([" ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(draws.randint(1, 60)))
        rows.append((text + " in new YORK city hall", draws.choice(["en", "de", None, ""])))
    return rows + rows[:9]


def test_strongest_phrases_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 0) for r in rows], "text string, lang string, phrase int").repartition(3)
    assert sorted(map(tuple, phrases.collocations(docs, least=6, top=25).collect())) == strongest(rows, 6, 25)


def test_counts_do_not_depend_on_where_texts_are_cut(monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK", 40)
    rows = [(t or "", "und" if g is None else g) for t, g in made_up_rows()]
    found = Counter()
    for words in phrases.words_of(pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["text", "lang"])):
        for size in range(1, 6):
            for at, n in phrases._different(words, np.flatnonzero(words.left >= size), size):
                for place, phrase, times in zip(at, words.texts(at, size).to_pylist(), n):
                    found[words.languages[words.language[place]], phrase] += int(times)
    assert found == {(lang, p): n for lang, f in counted(rows).items() for p, n in f.items() if p}


def test_long_texts_take_little_memory():
    text = " ".join(f"w{k % 50021}" for k in range(700_000))
    batch = pa.RecordBatch.from_pydict({"text": [text.replace("w7 ", "w7. ")], "lang": ["en"]})
    tracemalloc.start()
    try:
        n = sum(words.fingerprints(np.flatnonzero(words.left >= 2), 2).size for words in phrases.words_of(batch))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n == 700_000 - 1 - text.count("w7 ")
    assert peak < 24 << 20


def test_tasks_are_handed_few_texts_at_a_time(spark, monkeypatch):
    key, handed, counted_by = "spark.sql.execution.arrow.maxBytesPerBatch", [], phrases._counted

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    def noted(texts, size, marks):
        handed.extend(x.size for x in texts.mapInArrow(sizes, "size long").collect())
        return counted_by(texts, size, marks)

    monkeypatch.setattr(phrases, "_counted", noted)
    before = spark.conf.get(key)
    docs = spark.range(0, 60, 1, 1).selectExpr("repeat(concat('word', id, ' '), 40000) text", "'en' lang")
    assert phrases.collocations(docs, longest=2).count() == 60
    assert sum(handed) > 30 << 20
    assert max(handed) < 5 << 20
    assert spark.conf.get(key) == before


def test_phrases_with_one_fingerprint_are_told_apart(monkeypatch):
    monkeypatch.setattr(phrases.Words, "fingerprints", lambda self, at, size: np.zeros(at.size, np.uint64))
    (words,) = phrases.words_of(pa.RecordBatch.from_pydict({"text": ["a b a b c b"], "lang": ["en"]}))
    found = {words.texts(at[k : k + 1], 2)[0].as_py(): int(n[k]) for at, n in phrases._different(words, np.flatnonzero(words.left >= 2), 2) for k in range(at.size)}
    assert found == {"a b": 2, "b a": 1, "b c": 1, "c b": 1}


def test_scores_are_exact_beyond_64_bits(spark):
    n, a, b, c = 9 * 10**14 + 7, 3 * 10**13 + 1, 5 * 10**13 + 3, 7 * 10**13 + 9
    counts = spark.createDataFrame([("x", "", 0, n), ("x", "p", 1, b), ("x", "q", 1, c), ("x", "p q", 2, a)], "lang string, phrase string, size int, f long")
    (row,) = phrases.scored(counts).collect()
    assert (row.l, row.r, row.score) == (b, c, 1000 * a * n // (b * c))


def test_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
