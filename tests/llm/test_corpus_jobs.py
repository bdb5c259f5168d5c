"""Corpus jobs on small made-up rows, against plain Python. Odd rows: nulls, empty texts, repeats, other columns."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import html_text, leaks, license_scan, mixing, secret_scan, shingle_join, token_files, toxicity, url_lists, vector_copies

DOCS = "doc_id long, text string, source string, size string"


def invented(seed: int, words: int) -> list[str]:
    draws = random.Random(seed)
    return ["".join(draws.choices("abcdefgh", k=draws.randint(2, 5))) for _ in range(words)]


def documents(spark, texts):
    return spark.createDataFrame([(k, t, f"s{k % 3}" if k % 5 else None, "own") for k, t in enumerate(texts)], DOCS)


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    a, b, c = (" ".join(invented(k, 40)) for k in (11, 12, 13))
    rows = [(5, a), (5, a), (5, a), (3, b), (7, b), (7, c), (None, a), (None, "alone here"), (9, None), (2, "")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(5, a), (3, b), (7, c), (None, "alone here"), (9, None), (2, "")]))


@pytest.mark.parametrize("block_rows", [4096, 3])
def test_near_duplicates_equal_brute_force(spark, block_rows):
    draws, texts = random.Random(5), [None, "", " \t", "One two", "one TWO", "a b c d", "long " * 3000]
    for group in range(4):
        base = invented(group, 60)
        for _ in range(8):
            copy = list(base)
            for _ in range(draws.randint(0, 3)):
                copy[draws.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    smallest = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    smallest[a] = min(smallest[a], smallest[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(documents(spark, texts), 4, 85, block_rows=block_rows).collect()}
    assert got == {k: (len(s), smallest[k]) for k, s in enumerate(sets)}


def capped_targets(sizes, weights, most_repeats):
    """Shares by weight; sources above their limit are held there and the rest is shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    held = {}
    while True:
        left, free = sum(sizes.values()) - sum(held.values()), [s for s in names if s not in held]
        shares = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = [s for s in free if shares[s] > most_repeats * sizes[s]]
        if not above:
            return held | shares
        held |= {s: most_repeats * sizes[s] for s in above}


def test_source_targets_equal_repeated_capping(spark):
    draws = random.Random(2)
    cases = [[1000] * 4, [5000, 2000, 1000], [0, 0, 7], [3], [1000, 1000, 1000, 0, 5000, 5000], [10, 10**9, 10, 10**9, 10], [50, 20, 10, 5, 2, 1, 50]]
    cases += [[draws.choice([0, 1, 10, 100, 100, 1000, draws.randint(1, 10**6)]) for _ in range(draws.randint(1, 9))] for _ in range(12)]
    for case in cases:
        sizes = {(f"s{k}" if k else None): n for k, n in enumerate(case)}
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in mixing.source_targets(rows, (5, 2, 1), 3.0).collect()}
        assert got == pytest.approx(capped_targets(sizes, (5, 2, 1), 3.0))


def test_vectors_link_by_label_and_cosine(spark):
    draws = np.random.default_rng(3)
    centre = draws.normal(size=16)
    rows = [(k, (centre + draws.normal(scale=0.02, size=16)).tolist(), k % 2) for k in range(20)]
    rows += [(20, rows[0][1], 0), (21, None, 0), (22, [0.0] * 16, 0), (23, [float("nan")] * 16, 0), (24, rows[0][1], None), (25, [None] * 16, 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for block_rows in (2048, 4):
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_copies.near_duplicate_vectors(frame, block_rows=block_rows).collect()}
        want = {k: (10 if k % 2 == 0 else 9, k % 2, k < 2) for k in range(20)} | {20: (10, 0, False)} | {k: (0, k, True) for k in range(21, 26)}
        assert got == want


def test_vectors_that_point_the_same_way_find_their_copies(spark):
    # Pairs at a cosine of 0.94 among vectors with a mean cosine of 0.8.
    draws = np.random.default_rng(6)
    units = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    spread = units(draws.normal(size=(2000, 64)))
    turned = units(0.7 * spread + np.sqrt(1 - 0.7**2) * units(draws.normal(size=(2000, 64))))
    v = units(np.concatenate([spread, turned]) + 2 * np.eye(64)[0])
    alike = v @ v.T >= 0.93
    assert abs((v @ v.T).mean() - 0.8) < 0.01 and 1500 < alike[:2000, 2000:].diagonal().sum()
    frame = spark.createDataFrame([(k, x, 0) for k, x in enumerate(v.tolist())], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in vector_copies.near_duplicate_vectors(frame).collect()}
    assert np.mean([got[k] == n - 1 for k, n in enumerate(alike.sum(axis=1).tolist())]) > 0.999


def test_leaks_found_under_edits_and_nowhere_else(spark):
    item = invented(1, 40)
    edited = [*item[:10], "put", "in", *item[10:25], *item[27:]]
    texts = [" ".join(invented(2, 90) + item + invented(3, 50)).upper(), ", ".join(invented(4, 7) + edited), " ".join(item[:20]), None, "", " ".join(invented(5, 300))]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.edits) for r in leaks.leaked_passages(documents(spark, texts), items).collect()} == {(0, 7, 0), (1, 7, 4)}


def test_most_short_passages_are_found_under_many_edits(spark):
    """Made-up passages of 10 to 15 words with a fifth of the words changed, left out or put in."""
    draws, items, texts = random.Random(9), [], []
    for k in range(900):
        item = invented(1000 + k, (10, 12, 15)[k % 3])
        copy = list(item)
        for _ in range(len(item) // 5):
            place = draws.randrange(len(copy))
            copy[place : place + draws.randint(0, 1)] = draws.choice([[], ["new"], [f"word{k}"]])
        items.append((k, " ".join(item)))
        texts.append(" ".join(invented(5000 + k, 30) + copy + invented(9000 + k, 30)))
    found = {(r.doc_id, r.item_id) for r in leaks.leaked_passages(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()}
    for kind in range(3):
        assert sum((k, k) in found for k in range(kind, 900, 3)) >= 0.95 * 300


def test_token_files_round_trip(spark, tmp_path):
    definition = token_files.tokenizer_definition()
    texts = ["Plain words, twice twice.", None, "", "tabs\tand  spaces \n\n here ", "ünïcode word\x1cend"] * 2
    docs = documents(spark, texts)
    manifest = token_files.write_token_files(docs, str(tmp_path), definition).cache()
    from tokenizers import Tokenizer

    plain, start = Tokenizer.from_str(definition), 0
    got = {r.doc_id: r for r in token_files.read_token_files(manifest, str(tmp_path)).collect()}
    for k, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (got[k].start, got[k].n_tokens, got[k].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        path = tmp_path / got[k].file
        with open(path, "rb") as f:
            assert [x.tolist() for x in token_files.FrameReader(f, os.path.getsize(path)).find(k)] == [ids.tolist()]
        start += len(ids)


def test_mix_reaches_its_targets(spark):
    texts = [" ".join(["w"] * (k % 17)) for k in range(300)] + [None]
    rows = mixing.mixed(documents(spark, texts)).collect()
    assert len(rows) == 301 and all(0 <= r.times <= 3 for r in rows)
    by = {}
    for r in rows:
        total = by.setdefault(r.source, [0, 0, r.target])
        total[0], total[1] = total[0] + r.size, total[1] + r.size * r.times
    assert sum(t for _, _, t in by.values()) == pytest.approx(sum(s for s, _, _ in by.values()))
    assert all(abs(taken - target) <= 8 and target <= 3 * size + 1e-6 for size, taken, target in by.values())


def test_license_phrases_and_broken_notices(spark):
    notice = next(t for t, label in license_scan.TEXTS.items() if label == "bsd").split()
    texts = ["Under the MIT license. CC-BY-NC and cc by nc", " ".join(notice[:8] + ["odd", "words"] + notice[8:]), None, "", "the mit license"]
    got = {r.doc_id: r for r in license_scan.license_report(documents(spark, texts)).collect()}
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (3, 0, 8, "cc-by-nc,mit")
    assert (got[1].n_base, got[1].base_labels, got[1].labels) == (0, "", "bsd")
    assert [(got[k].n_words, got[k].labels, got[k].score) for k in (2, 3, 4)] == [(0, "", 0.0), (0, "", 0.0), (3, "", 0.0)]


def test_license_phrases_equal_a_plain_search(spark):
    """Made-up texts of words from the phrases, with repeated and missing ids."""
    draws = random.Random(5)
    vocabulary = [w for phrase in license_scan.PHRASES for w in phrase.split()] + ["MIT", "x"]
    texts = [draws.choice([" ", "-", ", "]).join(draws.choices(vocabulary, k=draws.randrange(60))) for _ in range(300)]
    texts += [f"x {phrase}. {phrase} x" for phrase in license_scan.PHRASES] + ["", None]
    rows = [(None if k % 7 == 0 else k // 2, text) for k, text in enumerate(texts)]
    want = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(k, label) for phrase, label in license_scan.PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        want.append((doc_id, len(words), len(places), min(starts, default=None), ",".join(sorted({label for _, label in places}))))
    found = license_scan.license_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.base_labels) for r in found]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_later_parts_of_licenses_and_related_notices(spark):
    notice = ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
              "as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version.")
    texts = {
        "The software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to the warranties of "
        "merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or copyright holders be liable for "
        "any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection with "
        "the software or the use or other dealings in the software.": "mit",
        "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, "
        "no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display, publicly perform, "
        "sublicense, and distribute the Work and such Derivative Works in Source or Object form.": "apache-2",
        notice.format(""): "gpl", notice.format("Lesser "): "lgpl", notice.format("Affero "): "agpl",
    }
    got = {r.doc_id: r.labels for r in license_scan.license_report(documents(spark, list(texts))).collect()}
    assert got == dict(enumerate(texts.values()))


def test_toxicity_learns_pairs_and_survives_missing_labels(spark):
    # Made-up terms: only both together are toxic, which no sum of weights tells.
    draws = random.Random(8)
    texts = [" ".join(invented(k, 5) + ["xinsult"] * (k & 1) + ["xgroup"] * (k >> 1 & 1)) for k in range(800)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, int(k & 3 == 3)) for k in range(800)] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    scored = toxicity.toxicity(docs, toxicity.learned_machine(docs, labels)).where(toxicity.held_out() & (F.col("doc_id") < 800)).collect()
    assert np.mean([(r.toxicity >= 0.5) == (r.doc_id & 3 == 3) for r in scored]) > 0.95
    assert toxicity.toxicity(docs, toxicity.learned_machine(docs, labels.limit(0))).where("toxicity > 0.01").count() == 0


def test_every_telling_term_gets_a_weight():
    # 800 made-up insults, each in 16 of 1600 toxic texts.
    common = np.arange(5000, 5100)
    toxic = [np.unique([*(8 * k + np.arange(8)) % 800, common[k % 100]]) for k in range(1600)]
    terms = [*toxic, *(common[[k % 100]] for k in range(1600))]
    machine = toxicity.fit_machine(terms, np.repeat([1, 0], 1600))
    assert machine.cells.tolist() == list(range(800))
    assert (machine.scores(toxic) > 0.5).all()


def test_page_texts(spark):
    page = ('<body><nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1><p>First <b>bo</b>ld\n line<p>Second</article>'
            '<div class="comments"><p>A reader writes a long comment here</p></div><script>var t="</p>";</script><footer>&copy; x</footer>')
    pages = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, None, ""), (4, "u", page[:120])], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.page_texts(pages).collect()}
    assert got[1] == ("A & B First bold line Second", 28) and got[2] == got[3] == ("", 0) and got[4][0].startswith("A & B First")


@pytest.mark.parametrize("page", [
    '<div class="content-sidebar-wrap"><main><p>The whole story</p></main><div class="sidebar"><p>Other</p></div></div>',
    '<main class="has-sidebar"><p>The whole story</p></main>',
    '<div class="with-sidebar"><div><article class="post social"><p>The whole story</p></article></div></div>',
    '<div class="comments-open"><main><p>The whole story</p></main></div>',
    '<article><p>The whole story</p></article><div class="sidebar"><article><p>Other</p></article></div>',
    '<main><p>The whole story</p><div class="related"><article><p>Other</p></article></div></main>',
    '<article><p>The whole story</p></article><div class="comments"><article class="comment"><p>Other</p></article></div>',
])
def test_wrappers_named_after_a_sidebar_keep_the_article(page):
    assert html_text.main_text(f"<body>{page}</body>", html_text.example_tree()) == "The whole story"


def test_links_inside_an_article_are_judged_by_their_words():
    story = "<p>" + "A sentence of the story. " * 8 + "</p>"
    link = lambda text: f'<p><a href="/x">{text}</a></p>'
    page = (f"<nav>{link('Home')}</nav><article><h1><a href='/'>A linked headline</a></h1><p>By someone</p>{story}{link('Buy this now')}{story}<p>Short.</p>"
            f"<ul><li>{link('Other news')}<li>{link('More of the same')}<li>{link('Yet another')}</ul></article>")
    text = html_text.main_text(page, html_text.example_tree())
    assert text == " ".join(["A linked headline", "By someone", *["A sentence of the story."] * 16, "Short."])


def test_lists_are_read_as_of_the_fetch(spark):
    changes = spark.sql("""SELECT * FROM VALUES ('bad.example', 'block', DATE'2024-01-10', true), ('bad.example', 'block', DATE'2024-02-10', false),
        ('ok.bad.example', 'allow', DATE'2024-01-01', true), (null, 'block', DATE'2024-01-01', true) AS t(host, action, changed, listed)""")
    captures = spark.sql("""SELECT * FROM VALUES (1, 'http://www.BAD.example:80/x', DATE'2024-01-10'), (2, 'http://bad.example', DATE'2024-02-10'),
        (3, 'https://ok.bad.example/', DATE'2024-01-20'), (4, 'not an address', DATE'2024-01-20'), (5, null, null) AS t(page_id, url, fetched)""")
    assert {r.page_id: (r.decided_by, r.blocked) for r in url_lists.judged_captures(captures, changes).collect()} == {
        1: ("bad.example", True), 2: (None, False), 3: ("ok.bad.example", False), 4: (None, False), 5: (None, False)}


def test_whatever_is_given_to_a_credential_word_is_a_candidate(spark):
    # Made-up credentials.
    texts = {
        'set password = "Tr0ub4dor&3" now': ["Tr0ub4dor&3"],
        "client_secret=abcdefghijklmnopqrst": ["abcdefghijklmnopqrst"],
        "{'clientSecret':'ab','user':'x','pwd':'c,d'}": ["ab", "c,d"],
        'passwd: "four plain words here" and more': ["four plain words here"],
        "Server=a;Password=x;y!;Database=b": ["x;y!"],
        "get /v1?token=0123456789abcdef0&format=json": ["0123456789abcdef0"],
        "password=0123456789abcdef0, then 0123456789abcdef1": ["0123456789abcdef0", "0123456789abcdef1"],
        "monkey: banana, no secret here": [],
        f'password = "{"pass phrase " * 60}end" now': ["pass phrase " * 60 + "end"],
        "AbcdefghijklmnopqrstUvw or x7Rt_90q": ["AbcdefghijklmnopqrstUvw", "x7Rt_90q"],
    }
    docs = documents(spark, list(texts)).withColumn("path", F.lit(None).cast("string"))
    got = secret_scan.candidates(docs).orderBy("doc_id", "word").collect()
    assert [[r.candidate for r in got if r.doc_id == k] for k in range(len(texts))] == list(texts.values())
    assert (got[0].word, got[0].before, got[0].after) == (3, 'password = "', "now")


def test_secret_forest_removes_numbers(spark):
    # Made-up credentials and numbers.
    draws = random.Random(4)
    key = lambda: "".join(draws.choices("0123456789abcdef", k=32))
    texts = [f"set password={key()} now" if k % 2 else f"call {draws.randrange(10**17, 10**18)} now" for k in range(120)] + [None, ""]
    docs = documents(spark, texts).withColumn("path", F.lit(None).cast("string"))
    taught = secret_scan.candidates(docs.where("doc_id < 80")).withColumn("is_secret", F.col("doc_id") % 2 == 1)
    judged = secret_scan.secrets(docs.where("doc_id >= 80"), secret_scan.learned_forest(taught)).collect()
    assert len(judged) == 40 and all(r.is_secret == (r.doc_id % 2 == 1) for r in judged)


@pytest.mark.parametrize("markup", [
    '<svg class="i"/>', '<svg class="i"><path d="M0"/></svg>', "<title-bar>", "<template-x>", "<!-->", "<!--->", "<!-- > --!>", '<p class="a"">', "<p data-x=it's>",
    '<p title="a > b">', '<div class="share-price">', '<div class="search-results">', '<section id="social-history">', '<p data-role="menu">',
])
def test_text_after_common_markup_stays(markup):
    page = f"<body><main><p>First of all this is said.</p>{markup}And then the story goes on at length.<p>It's \"over\" now.</main></body>"
    assert html_text.main_text(page, html_text.example_tree()) == 'First of all this is said. And then the story goes on at length. It\'s "over" now.'


@pytest.mark.parametrize("name", ["ad", "ad-slot-3", "comment-body", "related-articles", "site-footer", "newsletter box", "cookie_banner", "share-buttons"])
def test_furniture_inside_an_article_goes(name):
    page = f'<article><p>The story goes on at length.</p><div class="{name}">Something quite different that is not part of it</div></article>'
    assert html_text.main_text(page, html_text.example_tree()) == "The story goes on at length."
