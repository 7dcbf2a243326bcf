"""Main text of web pages, found by a linear-chain conditional random field.

A page is the sequence of its text blocks, the leaves of its element tree.
Each block is described by its ancestors' tags and names and by its text; the
field, fitted on labelled pages, weighs these and whether the neighbouring
blocks belong to the article, and Viterbi's algorithm finds the likeliest
labelling of the whole page.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import quoted, read_table
from .labelled_pages import ASIDE_MARK, labelled_pages

TRAINING_PAGES, STEPS, RATE, SHRINK = 300, 150, 0.1, 1e-3

# Elements inside a line of text; all others begin a new block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is never read as text of the page.
UNREAD = frozenset("script style title template noscript svg iframe object head select textarea button".split())
# All that a head can hold; anything else ends it, as its end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# Elements that end where the next one of their kind begins.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
NAMES = re.compile(r"[a-z]+")


class Blocks(HTMLParser):
    """Collects a page's text blocks with what surrounds them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        # Where each tag is open, innermost last, and how many open elements have each tag or name.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.around: Counter[str] = Counter()
        self.blocks: list[str] = []
        self.text: list[str] = []
        self.linked = self.links = self.unread = 0
        self.found: list[tuple[str, list[str]]] = []
        self.feed(html)
        self.close()
        self.end_block()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip marks such as ``<![if ...]>``: in a page they are comments up to the next ``>``."""
        return self.rawdata.find(">", i) + 1 or -1

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.found.append((text, self.describe(text)))
        self.text, self.linked = [], 0

    def describe(self, text: str) -> list[str]:
        own, size = self.blocks[-1] if self.blocks else "none", len(text)
        return ["always", *sorted(f"in {part}" for part in self.around), f"own {own}", f"size {min(9, size.bit_length())}",
                f"links {min(3, 4 * self.linked // size)}", f"ends {text[-1] in '.!?:'}", f"copyright {'©' in text}"]

    def end_head(self, whatever_is_open: bool = False) -> None:
        """Close an open head, by default only if no element in it is still open."""
        if self.places["head"] and (whatever_is_open or self.places["head"][0] == len(self.open) - 1):
            self.drop(self.places["head"][0])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unread and tag not in IN_HEAD:
            self.end_head(tag == "body")
        if tag not in INLINE:
            self.end_block()
        elif tag == "br":
            self.text.append(" ")
        if tag in EMPTY:
            return
        if tag in SELF_CLOSING:
            same = max((self.places[t][-1] for t in SELF_CLOSING[tag] if self.places[t]), default=-1)
            if same > max((self.places[t][-1] for t in ("ul", "ol", "dl", "table") if self.places[t]), default=-1):
                self.drop(same)
        elif tag not in INLINE and self.places["p"]:  # a paragraph ends where a block begins
            self.drop(self.places["p"][0])
        names = tuple(n for k, v in attrs if k in ("class", "id", "role") and v for n in NAMES.findall(v.lower()))
        self.places[tag].append(len(self.open))
        self.open.append((tag, tuple(f".{n}" for n in names)))
        self.around.update((tag, *self.open[-1][1]))
        if tag not in INLINE:
            self.blocks.append(tag)
        self.unread += tag in UNREAD
        self.links += tag == "a"

    def drop(self, at: int) -> None:
        """Close the element at this place and all that is open in it."""
        while len(self.open) > at:
            tag, names = self.open.pop()
            self.places[tag].pop()
            for part in (tag, *names):
                self.around[part] -= 1
                if not self.around[part]:
                    del self.around[part]
            if tag not in INLINE:
                self.blocks.pop()
            self.unread -= tag in UNREAD
            self.links -= tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.places[tag]:
            self.drop(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if self.unread and data.strip():
            self.end_head()
        if not self.unread:
            self.text.append(data)
            if self.links:
                self.linked += len(data.strip())


class ArticleField:
    """Weights of the features and of the steps between labels (0 aside, 1 article)."""

    def __init__(self, pages: list[tuple[list[list[str]], list[int]]]):
        """Fit by gradient steps on the likelihood of whole labellings, all pages side by side."""
        names = sorted({f for blocks, _ in pages for block in blocks for f in block})
        index = {f: i for i, f in enumerate(names)}
        longest = max(len(blocks) for blocks, _ in pages)
        where = np.array([(p, t, index[f]) for p, (blocks, _) in enumerate(pages) for t, b in enumerate(blocks) for f in b])
        real = np.zeros((len(pages), longest), dtype=bool)
        truth = np.zeros((len(pages), longest), dtype=np.int64)
        for p, (blocks, labels) in enumerate(pages):
            real[p, :len(blocks)], truth[p, :len(blocks)] = True, labels
        weights, steps = np.zeros(len(names)), np.zeros((2, 2))
        moments = [np.zeros(len(names)), np.zeros((2, 2)), np.zeros(len(names)), np.zeros((2, 2))]
        joined = real[:, 1:]
        true_steps = np.zeros((2, 2))
        np.add.at(true_steps, (truth[:, :-1][joined], truth[:, 1:][joined]), 1)
        for n in range(1, STEPS + 1):
            score = np.zeros((len(pages), longest, 2))
            np.add.at(score[:, :, 1], (where[:, 0], where[:, 1]), weights[where[:, 2]])
            chance, pairs = self._marginals(score, steps, real)
            error = np.where(real, truth - chance, 0)
            slopes = [np.bincount(where[:, 2], error[where[:, 0], where[:, 1]], len(names)) / len(pages) - SHRINK * weights,
                      (true_steps - pairs) / len(pages) - SHRINK * steps]
            for i, (value, slope) in enumerate(zip((weights, steps), slopes)):
                moments[i] = 0.9 * moments[i] + 0.1 * slope
                moments[i + 2] = 0.99 * moments[i + 2] + 0.01 * slope ** 2
                value += RATE * (moments[i] / (1 - 0.9 ** n)) / (np.sqrt(moments[i + 2] / (1 - 0.99 ** n)) + 1e-8)
        self.weights = {f: float(w) for f, w in zip(names, weights)}
        self.steps = steps.tolist()

    @staticmethod
    def _marginals(score: np.ndarray, steps: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of label 1 for each block, and expected steps between labels, by forward and backward sums."""
        ahead, back = score.copy(), np.zeros_like(score)
        last = score.shape[1] - 1
        for t in range(1, last + 1):
            moved = np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, axis=1)
            ahead[:, t] = np.where(real[:, t, None], score[:, t] + moved, ahead[:, t - 1])
        total = np.logaddexp.reduce(ahead[:, last], axis=1)
        pairs = np.zeros((2, 2))
        for t in range(last - 1, -1, -1):
            onward = score[:, t + 1] + back[:, t + 1]
            both = ahead[:, t, :, None] + steps + onward[:, None, :] - total[:, None, None]
            pairs += np.exp(both[real[:, t + 1]]).sum(axis=0)
            back[:, t] = np.where(real[:, t + 1, None], np.logaddexp.reduce(steps + onward[:, None, :], axis=2), 0)
        return np.exp(ahead[:, :, 1] + back[:, :, 1] - total[:, None]), pairs

    def decode(self, blocks: list[list[str]]) -> list[int]:
        """The likeliest labels of a page's blocks together."""
        (stay, begin), (end, go_on) = self.steps
        aside = article = 0.0
        came: list[tuple[int, int]] = []
        for i, block in enumerate(blocks):
            fit = sum(self.weights.get(f, 0.0) for f in block)
            if i:
                from_aside, from_article = (aside + stay, article + end), (aside + begin, article + go_on)
                came.append((int(from_aside[1] > from_aside[0]), int(from_article[1] > from_article[0])))
                aside, article = max(from_aside), max(from_article) + fit
            else:
                article = fit
        labels = [int(article > aside)] if blocks else []
        for step in reversed(came):
            labels.append(step[labels[-1]])
        return labels[::-1]

    def main_text(self, html: str | None) -> str:
        blocks = Blocks(html or "").found
        labels = self.decode([features for _, features in blocks])
        return "\n".join(text for (text, _), label in zip(blocks, labels) if label)


@lru_cache(maxsize=1)
def fitted_field() -> ArticleField:
    """The field fitted on the labelled pages of this library."""
    pages = []
    for page in labelled_pages(TRAINING_PAGES):
        blocks = Blocks(page).found
        pages.append(([features for _, features in blocks], [int(ASIDE_MARK not in text) for text, _ in blocks]))
    return ArticleField(pages)


def extract_text(pages: DataFrame, field: ArticleField | None = None, html_col: str = "html") -> DataFrame:
    """Adds ``text`` and ``n_chars``, the article of each page, to the rows of ``pages``.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments
    are left out.  Blocks are trimmed, their white space becomes single
    spaces, and a line feed joins them.  Null or empty pages, and pages
    without an article, give an empty text.  Columns named text or n_chars
    are replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(field or fitted_field())

    @F.pandas_udf("string")
    def article(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.main_text(html) for html in batch], dtype=object)

    kept = [quoted(c) for c in pages.columns if c.lower() not in ("text", "n_chars")]
    return (pages.select(*kept, article(quoted(html_col)).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of ``pages``."""
    return extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html")).drop("html")
