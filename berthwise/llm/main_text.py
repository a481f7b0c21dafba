"""Main text of web pages: boosted trees score every DOM node, a tree-wide decision keeps or drops it.

The trees learn from pages put together out of a bounded sample's own text blocks: an article in
one of many usual wrappers, with menus, adverts, notices, forms, comments and the like around and
inside it. For each page the most likely set of kept nodes is chosen in which nothing inside a
dropped element is kept and every kept node's ancestors are kept.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import escape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthwise.llm import columnar
from berthwise.llm.dom import FEATURES, Page

# The classifier learns from the text of so many pages, the ones with the smallest hashed ids.
SAMPLE_PAGES = 300
# Made-up layouts per sampled page.
_LAYOUTS = 6
_ROUNDS, _DEPTH, _RATE, _BINS = 40, 4, 0.3, 32

_ARTICLES = (
    ("article", ""),
    ("article", "post"),
    ("main", ""),
    ("main", "page-content"),
    ("div", "content"),
    ("div", "entry-content"),
    ("div", "story-body"),
    ("div", "article-text"),
    ("section", "main"),
    ("section", ""),
    ("div", ""),
    ("td", ""),
)
_FURNITURE = (
    ("nav", "", "links"),
    ("nav", "breadcrumb", "links"),
    ("div", "menu", "links"),
    ("ul", "main-nav", "links"),
    ("header", "", "short"),
    ("header", "site-header", "links"),
    ("div", "masthead", "short"),
    ("footer", "", "short"),
    ("footer", "site-footer", "links"),
    ("div", "footer", "prose"),
    ("aside", "", "prose"),
    ("aside", "related", "links"),
    ("div", "sidebar", "prose"),
    ("div", "sidebar-widget", "links"),
    ("div", "ad", "short"),
    ("div", "advertisement", "prose"),
    ("div", "sponsored promo", "short"),
    ("div", "cookie-notice", "short"),
    ("div", "consent-banner", "prose"),
    ("div", "notice", "short"),
    ("form", "", "short"),
    ("form", "newsletter-signup", "short"),
    ("div", "search", "short"),
    ("div", "share-buttons", "links"),
    ("div", "comments", "prose"),
    ("section", "comment-list", "prose"),
    ("ol", "comments", "items"),
    ("section", "reader-comments", "items"),
    ("div", "login-form", "short"),
    ("div", "popup-modal", "short"),
)
_PLAIN = ("", "", "", "row", "wrap", "col-8", "c12", "container", "inner")


def _element(tag: str, names: str, inside: str, rng: random.Random, keep: bool = False) -> str:
    """One element, its names as a class or an id."""
    how = f' {rng.choice(("class", "class", "id"))}="{names}"' if names else ""
    return f"<{tag}{how}{' data-keep' if keep else ''}>{inside}</{tag}>"


def training_page(texts: list[str], rng: random.Random) -> str:
    """A made-up page around some text blocks; its article is marked with ``data-keep``."""

    def some(most: int, words: int) -> list[str]:
        return [escape(" ".join(rng.choice(texts).split()[:words])) for _ in range(rng.randint(1, most))]

    def furniture() -> str:
        tag, names, kind = rng.choice(_FURNITURE)
        if kind == "links":
            inside = "".join(f'<li><a href="/">{t}</a></li>' for t in some(8, 3))
            inside = inside if tag == "ul" else f"<ul>{inside}</ul>"
        elif kind == "items":
            inside = "".join(f"<li><b>{t.split(' ')[0]}</b><p>{t}</p></li>" for t in some(6, 80))
        else:
            parts = some(1, 15) if kind == "short" else some(5, 100)
            inside = parts[0] if len(parts) == 1 and rng.random() < 0.6 else "".join(f"<p>{t}</p>" for t in parts)
        return _element(tag, names, inside, rng)

    body = [f"<{h}>{some(1, 12)[0]}</{h}>" for h in ("h1",) if rng.random() < 0.8]
    for text in some(12, 400) if rng.random() < 0.8 else some(2, 12):
        form = rng.random()
        ends = "" if rng.random() < 0.2 else "</p>"
        if form < 0.8:
            body.append(f"<p>{'<b>' if rng.random() < 0.1 else ''}{text}{ends}")
        elif form < 0.9:
            body.append(f"<h2>{' '.join(text.split(' ')[:6])}</h2><p>{text}{ends}")
        else:
            body.append("<ul>" + "".join(f"<li>{t}</li>" for t in some(4, 12)) + "</ul>")
    # Furniture inside the article is not part of the main text, so only the blocks are marked.
    marked = [
        f"<div data-keep>{b}</div>" if rng.random() < 0.1 else re.sub("<(h1|h2|p|ul)>", r"<\1 data-keep>", b) for b in body
    ]
    for _ in range(rng.choice((0, 0, 1, 2))):
        marked.insert(rng.randint(0, len(marked)), furniture())
    article = _element(*rng.choice(_ARTICLES), "".join(marked), rng)
    around = [furniture() for _ in range(rng.randint(1, 6))]
    around.insert(rng.randint(0, len(around)), article)
    page = "".join(around)
    for _ in range(rng.randint(0, 2)):
        page = _element("div", rng.choice(_PLAIN), page, rng)
    return f"<html><body>{page}</body></html>"


def _labels(page: Page) -> np.ndarray:
    """1 for marked nodes and for everything that holds one."""
    keep = list(page.keep)
    for i in range(len(keep) - 1, 0, -1):
        keep[page.parents[i]] |= keep[i]
    return np.array(keep, np.float32)


@dataclass
class BoostedTrees:
    """Binary classifier: complete trees of one depth, stored level by level."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Gradient boosting on the log-loss with second-order leaf values and binned splits."""
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, _BINS + 1)[1:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T, strict=True)])
        feature = np.zeros((_ROUNDS, 2**_DEPTH - 1), np.int64)
        threshold = np.full(feature.shape, np.inf)
        leaf, score = np.zeros((_ROUNDS, 2**_DEPTH)), np.zeros(len(y))
        for r in range(_ROUNDS):
            p = 1 / (1 + np.exp(-score))
            slope, curve, node = y - p, p * (1 - p) + 1e-6, np.zeros(len(y), np.int64)
            for level in range(_DEPTH):
                width, best = 1 << level, np.full(1 << level, 1e-3)
                for f, column in enumerate(binned):
                    cell = node * _BINS + column
                    g = np.bincount(cell, slope, width * _BINS).reshape(width, _BINS).cumsum(axis=1)
                    h = np.bincount(cell, curve, width * _BINS).reshape(width, _BINS).cumsum(axis=1)
                    all_g, all_h = g[:, -1:], h[:, -1:]
                    gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
                    gain = gain[:, : len(edges[f])]
                    if not gain.shape[1]:
                        continue
                    cut = gain.argmax(axis=1)
                    value = gain[np.arange(width), cut]
                    better = np.flatnonzero(value > best)
                    best[better] = value[better]
                    feature[r, width - 1 + better] = f
                    threshold[r, width - 1 + better] = edges[f][cut[better]]
                at = width - 1 + node
                node = 2 * node + (x[np.arange(len(y)), feature[r, at]] > threshold[r, at])
            weight = np.bincount(node, curve, 2**_DEPTH)
            leaf[r] = _RATE * np.bincount(node, slope, 2**_DEPTH) / (weight + 1)
            score += leaf[r, node]
        return cls(feature, threshold, leaf)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of each row."""
        out, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for level in range(_DEPTH):
                at = (1 << level) - 1 + node
                node = 2 * node + (x[rows, feature[at]] > threshold[at])
            out += leaf[node]
        return out


def decode(parents: list[int], odds: list[float]) -> list[bool]:
    """The likeliest choice of kept nodes in which every kept node's parent is kept."""
    kept, gain = [False] * len(odds), list(odds)
    for i in range(len(odds) - 1, 0, -1):
        if gain[i] > 0:
            gain[parents[i]] += gain[i]
    for i, g in enumerate(gain):
        kept[i] = g > 0 and (i == 0 or kept[parents[i]])
    return kept


def fit_extractor(pages: DataFrame, sample: int = SAMPLE_PAGES) -> BoostedTrees:
    """Train on layouts made from the text of at most ``sample`` pages (``page_id, html``)."""
    usable = pages.where(F.col("html").isNotNull())
    chosen = usable.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in columnar.slices(batches, "html"):
            for page_id, html in zip(*(batch.column(c).to_pylist() for c in ("page_id", "html")), strict=True):
                texts = [t for t in Page(html).texts if t]
                rng = random.Random(page_id)
                made = [Page(training_page(texts, rng)) for _ in range(_LAYOUTS)] if texts else []
                x = [np.column_stack([p.features(), _labels(p)]) for p in made]
                flat = pa.array(np.concatenate(x).ravel() if x else np.zeros(0, np.float32), pa.float32())
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(flat)], flat)], ["x"])

    picked = usable.select("page_id", "html").join(F.broadcast(chosen.distinct()), "page_id")
    found = picked.mapInArrow(rows, "x array<float>").toPandas()["x"]
    table = np.concatenate([np.zeros(0, np.float32), *found]).reshape(-1, FEATURES + 1)
    return BoostedTrees.fit(table[:, :-1], table[:, -1]) if len(table) else BoostedTrees.fit(np.zeros((1, FEATURES)), np.ones(1))


def extract_main_text(pages: DataFrame, trees: BoostedTrees) -> DataFrame:
    """Per page: ``page_id``, ``url``, the main ``text`` and ``n_chars``, its length in code points.

    Blocks keep page order and are joined by an empty line; white space inside a block is one
    space. A null or empty page, or one without main text, gives an empty text. Repeated rows are
    all kept.
    """
    learned = pages.sparkSession.sparkContext.broadcast(vars(trees))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = BoostedTrees(**learned.value)
        for batch in columnar.slices(batches, "html"):
            parsed = [Page(h) for h in batch.column("html").to_pylist()]
            odds = model.score(np.concatenate([p.features() for p in parsed])).tolist()
            texts, at = [], 0
            for page in parsed:
                keep = decode(page.parents, odds[at : at + len(page.tags)])
                at += len(page.tags)
                texts.append("\n\n".join(t for t, k in zip(page.texts, keep, strict=True) if k and t))
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])

    narrow = pages.select(F.col("page_id").cast("long"), "url", "html")
    found = narrow.mapInArrow(extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
