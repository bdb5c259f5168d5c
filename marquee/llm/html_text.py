"""Main text of web pages.

A page is cut into flat blocks of text.  A decision tree tells main text from
the rest by the words and the share of linked words of a block and of the
blocks before and after it, and by what encloses the block.  The tree is
learned from the small table of labelled blocks below.
"""

from __future__ import annotations

import functools
import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tables import read_table

#: What encloses a block.
FURNITURE, BESIDE, PLAIN, ARTICLE = range(4)
#: The same while a page is read: an element that only a word of an attribute marks as furniture, one that may
#: hold several articles of others, and an article element in the first.
MARKED, LISTING, MARKED_ARTICLE = range(4, 7)

#: Labelled blocks of made-up pages, in page order: what encloses it, words, share of linked words, whether it is main text.
EXAMPLES = [
    # A news page with an article element: menu, banner, headline, paragraphs, sharing links, comments, imprint.
    [(FURNITURE, 1, 1, 0), (FURNITURE, 2, 1, 0), (FURNITURE, 9, 0, 0), (ARTICLE, 8, 0, 1), (ARTICLE, 60, 0, 1), (ARTICLE, 3, 0, 1),
     (ARTICLE, 120, 0.05, 1), (ARTICLE, 1, 0, 1), (FURNITURE, 4, 1, 0), (FURNITURE, 45, 0, 0), (FURNITURE, 12, 0.2, 0)],
    # A post whose only paragraph is short, beside a long column of teasers.
    [(BESIDE, 5, 1, 0), (ARTICLE, 4, 0, 1), (ARTICLE, 7, 0.5, 1), (BESIDE, 30, 0.9, 0), (BESIDE, 80, 0, 0), (BESIDE, 3, 0, 0), (BESIDE, 14, 0, 0)],
    # Articles with a linked headline, a list of links, linked adverts between paragraphs, and a long paragraph made of one link.
    [(FURNITURE, 1, 1, 0), (ARTICLE, 6, 1, 1), (ARTICLE, 70, 0, 1), (ARTICLE, 5, 1, 0), (ARTICLE, 4, 1, 0), (ARTICLE, 7, 1, 0), (ARTICLE, 90, 0.1, 1),
     (BESIDE, 25, 0.1, 0)],
    [(ARTICLE, 3, 1, 1), (ARTICLE, 40, 0, 1), (ARTICLE, 6, 1, 0), (ARTICLE, 55, 0.1, 1), (ARTICLE, 3, 0.9, 0), (ARTICLE, 12, 0, 1), (ARTICLE, 25, 1, 1),
     (ARTICLE, 30, 0.4, 1), (ARTICLE, 2, 1, 0), (ARTICLE, 9, 1, 0), (ARTICLE, 3, 1, 0), (ARTICLE, 12, 1, 0)],
    # The same with short lines of text before the links, which stay.
    [(ARTICLE, 5, 1, 1), (ARTICLE, 120, 0, 1), (ARTICLE, 4, 1, 0), (ARTICLE, 45, 0, 1), (ARTICLE, 8, 1, 0), (ARTICLE, 30, 0.1, 1), (ARTICLE, 2, 0, 1),
     (ARTICLE, 3, 1, 0), (ARTICLE, 6, 1, 0)],
    [(ARTICLE, 9, 1, 1), (ARTICLE, 20, 0, 1), (ARTICLE, 10, 1, 0), (ARTICLE, 150, 0, 1), (ARTICLE, 1, 0, 1), (ARTICLE, 1, 1, 0), (ARTICLE, 2, 1, 0),
     (ARTICLE, 4, 1, 0)],
    [(ARTICLE, 4, 1, 1), (ARTICLE, 80, 0, 1), (ARTICLE, 22, 1, 1), (ARTICLE, 45, 0, 1), (ARTICLE, 5, 0, 1), (ARTICLE, 5, 1, 0), (ARTICLE, 1, 0, 1),
     (ARTICLE, 2, 1, 0)],
    # Linked headlines before a short line with author or date, and long linked paragraphs before short lines or at the end.
    [(ARTICLE, 6, 1, 1), (ARTICLE, 3, 0, 1), (ARTICLE, 60, 0, 1), (ARTICLE, 20, 1, 1), (ARTICLE, 5, 0, 1), (ARTICLE, 3, 1, 0)],
    [(ARTICLE, 3, 1, 1), (ARTICLE, 2, 0, 1), (ARTICLE, 8, 0, 1), (ARTICLE, 18, 1, 1)],
    [(ARTICLE, 10, 1, 1), (ARTICLE, 5, 0.2, 1), (ARTICLE, 35, 0, 1), (ARTICLE, 40, 1, 1)],
    [(ARTICLE, 70, 0.1, 1), (ARTICLE, 30, 1, 1), (ARTICLE, 50, 0.2, 1), (ARTICLE, 17, 1, 1), (ARTICLE, 45, 0.3, 1), (ARTICLE, 6, 1, 0), (ARTICLE, 40, 0.1, 1)],
    # A menu at the head of an article.
    [(ARTICLE, 1, 1, 0), (ARTICLE, 2, 1, 0), (ARTICLE, 1, 1, 0), (ARTICLE, 7, 0, 1), (ARTICLE, 60, 0, 1)],
    # Articles of short lines: a poem, a single sentence, a list of dates between banners.
    [(ARTICLE, 3, 0, 1), (ARTICLE, 1, 0, 1), (ARTICLE, 2, 0, 1), (ARTICLE, 6, 0, 1), (ARTICLE, 2, 0, 1), (ARTICLE, 1, 0, 1), (FURNITURE, 2, 0, 0)],
    [(FURNITURE, 2, 0, 0), (ARTICLE, 9, 0, 1)],
    [(ARTICLE, 5, 0, 1), (FURNITURE, 2, 0, 0), (ARTICLE, 4, 0, 1), (FURNITURE, 1, 0, 0), (ARTICLE, 12, 0, 1), (BESIDE, 1, 0, 0)],
    # A page without any hint: links above, a headline, paragraphs, a short one between, links and a notice below.
    [(PLAIN, 1, 1, 0), (PLAIN, 2, 1, 0), (PLAIN, 3, 1, 0), (PLAIN, 7, 0, 1), (PLAIN, 55, 0, 1), (PLAIN, 4, 0, 1), (PLAIN, 70, 0.1, 1),
     (PLAIN, 35, 0, 1), (PLAIN, 3, 1, 0), (PLAIN, 2, 1, 0), (PLAIN, 5, 0, 0), (PLAIN, 2, 1, 0)],
    # The same with furniture that is marked as such.
    [(FURNITURE, 2, 1, 0), (PLAIN, 5, 0, 1), (PLAIN, 18, 0, 1), (PLAIN, 12, 0.1, 1), (PLAIN, 24, 0.2, 1), (FURNITURE, 40, 0, 0), (FURNITURE, 8, 0.5, 0)],
    # A plain page of one paragraph, and one of links only.
    [(PLAIN, 22, 0, 1)],
    [(PLAIN, 3, 1, 0), (PLAIN, 12, 0.9, 0), (PLAIN, 20, 0.8, 0), (PLAIN, 4, 1, 0)],
]

#: Elements that do not end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without a closing tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never main text.
FURNITURE_TAGS = frozenset("aside button dialog fieldset footer form head label legend menu nav option select".split())
#: Words of class, id and role attributes that mark the same.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
    "footer form gdpr masthead menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo promoted promotion "
    "recommended related replies search share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar widget".split())
#: Those of them that mark articles, or what encloses some, as comments, teasers or adverts.
LISTING_NAMES = frozenset(
    "ad advert advertisement comment comments disqus promo promoted promotion recommended related replies sponsor sponsored teaser".split())
#: Words that only say where or how something is laid out; beside others, as in "share-price", a name of furniture says little.
LAYOUT_NAMES = frozenset(
    "area articles author avatar bar block body bottom box btn buttons card center col column container content count desktop fixed global grid group "
    "header holder icon icons inner item items latest left level line link links list main meta mobile module more news outer page panel popular "
    "position posts primary right row secondary section site slot sticky stories text thread title top unit wrap wrapper zone".split())
#: Elements and attribute words that enclose main text.
ARTICLE_TAGS, ARTICLE_NAMES = frozenset(["article", "main"]), frozenset("article articlebody content entry main post story".split())

# A quote only opens a value right after an equals sign, and only svg elements can close themselves.
_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<svg(?=[\s/])[^>]*(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|object|textarea|title)(?=[\s/>])[^>]*+(?:>.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>|\Z)|\Z)"
    r"""|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?)*+)>"""
    r"|<[a-z/!?][^>]*+(?:>|\Z)",
    re.S | re.I)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none""", re.I)


@dataclass
class Block:
    text: str
    encloses: int
    words: int
    links: float


def _kind(tag: str, rest: str, outer: int) -> int:
    """What an element makes of its content.

    Names made of words for furniture and layout mark furniture; where another
    word joins them, as in "share-price", words and links decide.  A word such
    as "sidebar" can also name a wrapper by what stands beside the article in
    it, so a main or article element inside outweighs the word.
    """
    names, marks = set(), set()
    for m in _NAMES.finditer(rest) if "=" in rest else ():
        for name in "".join(filter(None, m.groups())).lower().split():
            words = {w for w in re.split(r"[^a-z]+", name) if w}
            names |= words
            if words <= FURNITURE_NAMES | LAYOUT_NAMES:
                marks |= words & FURNITURE_NAMES
    if tag in ("body", "html"):
        return outer
    if outer == FURNITURE or tag in FURNITURE_TAGS or (rest and _HIDDEN.search(rest)):
        return FURNITURE
    if tag == "main":
        return ARTICLE
    if tag == "article" and outer != LISTING and not marks & LISTING_NAMES:
        return MARKED_ARTICLE if outer in (MARKED, MARKED_ARTICLE) else ARTICLE
    if marks and outer in (PLAIN, MARKED):
        return LISTING if marks & LISTING_NAMES else MARKED
    if marks and outer != LISTING:
        return FURNITURE
    if outer in (MARKED, LISTING, MARKED_ARTICLE):
        return outer
    if outer != ARTICLE and (tag == "header" or "header" in names):
        return FURNITURE
    return ARTICLE if tag in ARTICLE_TAGS or names & ARTICLE_NAMES else outer


def text_blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, white space made single spaces and character references decoded."""
    blocks: list[Block] = []
    open_elements: list[tuple[str, int]] = []
    pieces: list[str] = []
    linked: list[str] = []
    in_link, at = False, 0

    def end_block():
        words = html.unescape("".join(pieces)).split()
        if words:
            share = len(html.unescape(" ".join(linked)).split()) / len(words)
            blocks.append(Block(" ".join(words), open_elements[-1][1] if open_elements else PLAIN, len(words), min(1.0, share)))
        pieces.clear()
        linked.clear()

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            text = page[at : token.start()]
            pieces.append(text)
            if in_link:
                linked.append(text)
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not token["close"]
        if tag in INLINE:
            continue
        end_block()
        if token["close"]:
            for k in range(len(open_elements) - 1, -1, -1):
                if open_elements[k][0] == tag:
                    del open_elements[k:]
                    break
        elif tag not in VOID:
            if open_elements and open_elements[-1][0] in ("p", "li", "dt", "dd") and (open_elements[-1][0] == "p" or tag == open_elements[-1][0]):
                open_elements.pop()
            open_elements.append((tag, _kind(tag, token["rest"], open_elements[-1][1] if open_elements else PLAIN)))
    pieces.append(page[at:])
    end_block()
    # Articles under a mark are a sidebar's where the page has another one, and else the page's own.
    own = FURNITURE if any(b.encloses == ARTICLE for b in blocks) else ARTICLE
    for b in blocks:
        b.encloses = {MARKED: FURNITURE, LISTING: FURNITURE, MARKED_ARTICLE: own}.get(b.encloses, b.encloses)
    if any(b.encloses == ARTICLE for b in blocks):
        for b in blocks:
            b.encloses = BESIDE if b.encloses == PLAIN else b.encloses
    return blocks


def _features(encloses: np.ndarray, words: np.ndarray, links: np.ndarray) -> np.ndarray:
    """A row per block: its own figures and those of the blocks before and after it, 0 where something else encloses them."""
    same = np.concatenate([[False], encloses[1:] == encloses[:-1], [False]])
    around = [np.concatenate([[0], v, [0]]) for v in (words, links)]
    columns = [c for v in around for c in (v[1:-1], v[:-2] * same[:-1], v[2:] * same[1:])]
    return np.stack([encloses, *columns], axis=1).astype(float)


def grow_tree(rows: np.ndarray, labels: np.ndarray):
    """Nested (feature, threshold, tree up to it, tree above it), or a leaf's label; splits lower the Gini impurity most."""
    if labels.min() == labels.max():
        return bool(labels[0])
    best = None
    for feature, values in enumerate(rows.T):
        for threshold in np.unique(values)[:-1]:
            left = values <= threshold
            impurity = sum(part.size * part.mean() * (1 - part.mean()) for part in (labels[left], labels[~left]))
            if best is None or impurity < best[0] - 1e-12:
                upper = values[~left].min()
                best = impurity, feature, (threshold + upper) / 2, left
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, feature, threshold, left = best
    return feature, threshold, grow_tree(rows[left], labels[left]), grow_tree(rows[~left], labels[~left])


@functools.cache
def example_tree():
    """The tree of the labelled blocks."""
    pages = [np.array(page, float) for page in EXAMPLES]
    return grow_tree(np.concatenate([_features(*p.T[:3]) for p in pages]), np.concatenate([p[:, 3] for p in pages]))


def _is_main(tree, row: np.ndarray) -> bool:
    while not isinstance(tree, bool):
        feature, threshold, low, high = tree
        tree = low if row[feature] <= threshold else high
    return tree


def main_text(page: str | None, tree) -> str:
    """The page's main blocks, joined by single spaces."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    rows = _features(*(np.array([getattr(b, f) for b in blocks]) for f in ("encloses", "words", "links")))
    return " ".join(b.text for b, row in zip(blocks, rows) if _is_main(tree, row))


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Null and empty pages, and pages without main text, have an empty text.
    A page that breaks off is read up to its end.
    """
    tree = example_tree()

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[["page_id", "url"]].assign(text=[main_text(page, tree) for page in frame["html"]])

    kinds = dict(pages.dtypes)
    texts = pages.select("page_id", "url", "html").mapInPandas(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def run_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    return page_texts(read_table(spark, folder, "pages"))
