"""The main text of web pages, by a probabilistic model of their element trees.

Every block element and text block of a page is a node that is main text or not.
Node potentials weigh what a node looks like: its tag, what its class and id call
it, how long its text is and how much of it is links. Edge potentials say how
likely a node takes after the element around it. Passing messages from the leaves
to the root and back gives each node's probability given the whole page
(sum-product on a tree, which is exact). Both kinds of potentials are learned
from labelled pages by maximum likelihood.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeroom.llm.batches import map_batches, utf8_values
from storeroom.llm.labelled_pages import labelled_pages
from storeroom.llm.page_blocks import Block, page_blocks

# Words in tag names, classes, ids and roles that say what an element is for.
HINTS = {
    "main": ("article", "articlebody", "story", "post", "entry", "content", "main", "body", "text", "hentry"),
    "menu": ("nav", "navigation", "navbar", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "toolbar", "tabs"),
    "head": ("header", "masthead", "topbar", "banner"),
    "foot": ("footer", "copyright", "legal", "imprint", "colophon", "contentinfo"),
    "side": ("aside", "sidebar", "widget", "rail", "complementary"),
    "advert": ("ad", "ads", "adslot", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion"),
    "notice": ("cookie", "cookies", "consent", "notice", "alert", "gdpr", "dialog", "modal", "popup", "overlay", "hidden"),
    "form": ("form", "button", "fieldset", "newsletter", "subscribe", "subscription", "signup", "login", "search"),
    "reader": ("comment", "comments", "disqus", "reply", "replies", "respond", "reviews"),
    "onward": ("share", "sharing", "social", "related", "recommended", "recommendations", "trending", "popular", "more"),
}
_HINT_OF = {word: place for place, words in enumerate(HINTS.values()) for word in words}
FEATURES = (*HINTS, "bias", "element", "paragraph", "heading", "list", "text_size", "short", "long", "link_share", "sentence")
# Kinds of edges with potentials of their own: to an element with a hint, to any other element, to a text.
EDGES = 3

_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LABEL = re.compile(r"""data-main\s*=\s*["']?([01])""")

TRAINING_PAGES = 300
PENALTY = 1.0


@dataclass(frozen=True)
class Trees:
    """Nodes of many pages: parents (-1 for roots), depths, kinds of the edges to their parents, and features."""

    parent: np.ndarray
    depth: np.ndarray
    edge: np.ndarray
    features: np.ndarray


def _hints(block: Block) -> set[int]:
    named = " ".join([block.name, *_NAMES.findall(block.attributes)]) if block.attributes else block.name
    words = {w.lower() for w in _WORDS.findall(named)} if block.attributes else {named}
    return {_HINT_OF[w] for w in words if w in _HINT_OF}


def page_trees(pages: Sequence[list[Block]]) -> Trees:
    """The trees of ``pages`` with the features of their nodes."""
    blocks = [block for page in pages for block in page]
    starts = np.repeat(np.cumsum([0] + [len(page) for page in pages[:-1]]), [len(page) for page in pages])
    parent = np.array([b.parent for b in blocks])
    parent = np.where(parent < 0, -1, parent + starts)
    depth = np.array([b.depth for b in blocks])
    size = np.array([len(b.text or "") for b in blocks], dtype=float)
    linked = np.array([b.linked for b in blocks], dtype=float)
    for level in range(depth.max(initial=0), 0, -1):  # an element has the text of all inside
        here = np.flatnonzero(depth == level)
        np.add.at(size, parent[here], size[here])
        np.add.at(linked, parent[here], linked[here])
    features = np.zeros((len(blocks), len(FEATURES)))
    column = {name: place for place, name in enumerate(FEATURES)}
    is_text = np.array([b.text is not None for b in blocks])
    names = np.array([b.name for b in blocks])
    for row, block in enumerate(blocks):
        if block.text is None:
            features[row, list(_hints(block))] = 1
        else:
            features[row, column["sentence"]] = block.text[-1] in ".!?…。"
    hinted = features[:, : len(HINTS)].any(axis=1)
    features[:, column["bias"]] = 1
    features[:, column["element"]] = ~is_text
    features[:, column["paragraph"]] = np.isin(names, ("p", "blockquote", "pre"))
    features[:, column["heading"]] = np.isin(names, ("h1", "h2", "h3", "h4", "h5", "h6"))
    features[:, column["list"]] = np.isin(names, ("ul", "ol", "li", "menu"))
    features[:, column["text_size"]] = np.log1p(np.minimum(size, 5000)) / 8
    features[:, column["short"]] = is_text & (size < 40)
    features[:, column["long"]] = is_text & (size > 200)
    features[:, column["link_share"]] = linked / np.maximum(size, 1)
    return Trees(parent, depth, np.where(is_text, 2, np.where(hinted, 0, 1)), features)


@dataclass(frozen=True)
class LayoutModel:
    """Weights of the features for being main text, and per kind of edge the log potentials of (parent, child) states."""

    weights: np.ndarray
    edges: np.ndarray

    def marginals(self, trees: Trees) -> tuple[np.ndarray, np.ndarray]:
        """Each node's probability to be main text, and of each pair of states with its parent.

        Roots are never main text themselves.
        """
        count = len(trees.parent)
        below = np.zeros((count, 2))  # what a node's own look and all nodes inside say
        below[:, 1] = trees.features @ self.weights
        below[trees.parent < 0, 1] = -1e9
        potential = self.edges[trees.edge]
        upward, around = np.zeros((count, 2)), np.zeros((count, 2))
        levels = [np.flatnonzero(trees.depth == level) for level in range(trees.depth.max(initial=0) + 1)]
        for here in reversed(levels[1:]):
            upward[here] = np.logaddexp.reduce(below[here][:, None, :] + potential[here], axis=2)
            np.add.at(below, trees.parent[here], upward[here])
        for here in levels[1:]:  # what all nodes outside say of the parent
            above = trees.parent[here]
            outside = below[above] - upward[here] + around[above]
            outside -= outside.max(axis=1, keepdims=True)
            upward[here] = outside
            around[here] = np.logaddexp.reduce(outside[:, :, None] + potential[here], axis=1)
        joint = upward[:, :, None] + potential + below[:, None, :]
        joint -= joint.max(axis=(1, 2), keepdims=True)
        joint = np.exp(joint)
        joint /= joint.sum(axis=(1, 2), keepdims=True)
        belief = below + around
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), joint


def learn_layout(pages: Sequence[str] | None = None) -> LayoutModel:
    """Fit the model to HTML ``pages`` whose elements say in ``data-main`` what is main text (1) and what is not (0).

    Without pages of your own, ``TRAINING_PAGES`` made-up ones in many layouts are used.
    """
    parsed = [page_blocks(html) for html in (pages or labelled_pages(TRAINING_PAGES))]
    trees = page_trees(parsed)
    truth = np.zeros(len(trees.parent), dtype=int)
    for row, block in enumerate(block for page in parsed for block in page):
        said = _LABEL.search(block.attributes)
        truth[row] = int(said[1]) if said else truth[trees.parent[row]] if trees.parent[row] >= 0 else 0
    child = trees.parent >= 0
    seen = np.zeros((EDGES, 2, 2))
    np.add.at(seen, (trees.edge[child], truth[trees.parent[child]], truth[child]), 1)
    wanted = np.concatenate([trees.features.T @ truth, seen.ravel()])
    point = np.zeros(len(wanted))
    mean, spread = np.zeros_like(point), np.zeros_like(point)
    width = trees.features.shape[1]
    for step in range(1, 201):  # Adam on the likelihood, whose slope is what was seen less what the model expects
        model = LayoutModel(point[:width], point[width:].reshape(EDGES, 2, 2))
        probable, joint = model.marginals(trees)
        expected = np.zeros((EDGES, 2, 2))
        np.add.at(expected, trees.edge[child], joint[child])
        slope = (wanted - np.concatenate([trees.features.T @ probable, expected.ravel()]) - PENALTY * point) / len(truth)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        point = point + 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
    return LayoutModel(point[:width], point[width:].reshape(EDGES, 2, 2))


def main_texts(pages: Sequence[str], model: LayoutModel) -> list[str]:
    """The main text of each page: its text blocks that are more likely main text than not, one to a line."""
    parsed = [page_blocks(html) for html in pages]
    probable = model.marginals(page_trees(parsed))[0] if parsed else np.array([])
    texts, start = [], 0
    for page in parsed:
        kept = probable[start: start + len(page)] >= 0.5
        texts.append("\n".join(block.text for block, keep in zip(page, kept, strict=True) if keep and block.text))
        start += len(page)
    return texts


def page_texts(pages: DataFrame, model: LayoutModel | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every row of ``pages``.

    The whole ``html`` is read; null counts as empty, and a page without main text has an empty one.
    """
    model = model or learn_layout()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = main_texts([html.decode() for html in utf8_values(batch.column(2))], model)
        return pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                          ["page_id", "url", "text", "n_chars"])

    return map_batches(pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")), run,
                       "page_id long, url string, text string, n_chars long")
