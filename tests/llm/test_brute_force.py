"""URL lists and license phrases against plain Python on made-up rows, and operators over empty tables."""

from __future__ import annotations

import datetime
import random
import re
from collections import Counter

import numpy as np
import pytest

from marquee.llm import html_text, leaks, license_scan, mixing, shingle_join, url_lists


def test_captures_are_judged_as_if_changes_were_replayed(spark):
    draws = random.Random(5)
    day = lambda: datetime.date(2024, 1, 1) + datetime.timedelta(days=draws.randrange(25))
    hosts = ["a", "b.a", "c.b.a", "x.c.b.a", "b", "a.b"]
    changes = [(draws.choice(hosts), draws.choice(["block", "allow"]), day(), draws.choice([True, False, None])) for _ in range(90)]
    captures = [(k, f"http://{draws.choice(hosts)}/{k}", day()) for k in range(300)]

    def judged(host, fetched):
        listed = {}
        # Of changes on one day, listing comes last and so counts.
        for name, action, changed, on in sorted(changes, key=lambda c: (c[2], bool(c[3]))):
            if changed <= fetched:
                listed[name, action] = bool(on)
        covering = [(len(n), a == "allow", n) for (n, a), on in listed.items() if on and (host == n or host.endswith(f".{n}"))]
        return (max(covering)[2], not max(covering)[1]) if covering else (None, False)

    got = url_lists.judged_captures(spark.createDataFrame(captures, "page_id long, url string, fetched date"),
                                    spark.createDataFrame(changes, "host string, action string, changed date, listed boolean")).collect()
    want = {k: judged(url.split("/")[2], fetched) for k, url, fetched in captures}
    assert {r.page_id: (r.decided_by, r.blocked) for r in got} == want and len(got) == len(captures)
    assert len(set(want.values())) > 5


def test_license_phrases_equal_a_word_by_word_search(spark):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    draws = random.Random(6)
    words = ["under", "the", "MIT", "license", "Apache", "version", "2", "cc", "by", "NC", "é", "cc by-nc", "Under the MIT License", "apache license, version 2"]
    texts = [None, "", " .", *["".join(draws.choice(words) + draws.choice([" ", "-", ", ", "\n", "_"]) for _ in range(draws.randrange(1, 40))) for _ in range(150)]]
    want = []
    for k, text in enumerate(texts):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(at, label) for phrase, label in phrases.items() for at in range(len(found)) if found[at : at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        want.append((k, len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = license_scan.license_report(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got) == Counter(want)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)


def fewest_edits(item, window):
    row = [0] * (len(window) + 1)
    for k, word in enumerate(item, 1):
        before, row = row, [k]
        for j, other in enumerate(window):
            row.append(min(before[j] + (word != other), before[j + 1] + 1, row[j] + 1))
    return min(row)


@pytest.mark.parametrize("cells", [leaks.CELLS, 100])
def test_edits_of_many_passages_at_once_equal_one_by_one(monkeypatch, cells):
    monkeypatch.setattr(leaks, "CELLS", cells)
    draws = np.random.default_rng(4)
    items = [draws.integers(0, 4, n) for n in draws.integers(1, 40, 300)]
    windows = [draws.integers(0, 4, draws.integers(0, 50)) for _ in items]
    assert leaks.edits(items, windows).tolist() == [fewest_edits(*pair) for pair in zip(items, windows)]


@pytest.mark.parametrize("job", [
    license_scan.license_report, mixing.mixed, shingle_join.near_duplicates, html_text.page_texts,
    lambda rows: leaks.leaked_passages(rows, rows.select("item_id", "text")),
    lambda rows: url_lists.judged_captures(rows, rows.select("host", "action", "changed", "listed")),
])
def test_empty_tables_give_no_rows(spark, job):
    rows = spark.createDataFrame([], "doc_id long, text string, source string, page_id long, url string, html string, item_id long, "
                                     "fetched date, host string, action string, changed date, listed boolean")
    assert job(rows).collect() == []
