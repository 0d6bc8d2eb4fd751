"""The main text of web pages, by a conditional random field over their blocks.

A page is cut into leaf blocks: stretches of text without a block element
between them.  Each is the article's or not.  What speaks for either are the tags
and class names around the block, its own tag, its length, its links, and the
labels of its neighbours, which a linear chain ties together.  The weights come
from labelled pages, the labels of a page from the Viterbi algorithm.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.line_quality import marginals
from churnlens.llm.page_layouts import Layout, labelled_pages
from churnlens.llm.texts import map_texts

TRAINING_PAGES = 400
STEPS = 100
STEP_SIZE = 0.2
PENALTY = 1e-3

#: What a part of a page is, by its tag or a word of its class, id or role.  Of several, the first one here counts.
ROLES = {
    "comments": "comment comments replies reply respond discussion disqus",
    "advert": "ad ads adslot advert adverts advertisement sponsor sponsored promo promotion",
    "share": "share sharing social follow",
    "menu": "nav navbar menu navigation breadcrumb breadcrumbs pagination pager",
    "form": "form button label fieldset newsletter subscribe signup login search",
    "notice": "notice cookie cookies consent gdpr alert popup modal dialog",
    "side": "aside sidebar side widget related recommended trending complementary",
    "footer": "footer bottom copyright contentinfo colophon",
    "main": "article main post entry story content",
    "header": "header masthead head banner",
}
ROLE_OF = {word: number for number, words in enumerate(ROLES.values()) for word in words.split()}
MAIN = [*ROLES].index("main")

#: Elements that start a block of their own, by what they hold.
BLOCKS = (
    "h1 h2 h3 h4 h5 h6", "p", "li dt dd", "td th caption", "blockquote pre figcaption",
    "address article aside body button center details dialog dir div dl fieldset figure footer form header hgroup hr html label legend main menu nav ol "
    "option section summary table tbody tfoot thead tr ul",
)
KIND_OF = {tag: kind for kind, tags in enumerate(BLOCKS) for tag in tags.split()}
#: Elements without an end tag, and elements whose content isn't text of the page.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
DROPPED = frozenset("script style noscript template iframe textarea title select svg object".split())
#: What an opening tag closes, if it is the innermost open block.
CLOSES = {"li": "li p", "dt": "dt dd p", "dd": "dt dd p", "td": "td th p", "th": "td th p", "tr": "td th tr p", "option": "option"}

TAG = re.compile(r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Element(NamedTuple):
    tag: str
    roles: int
    """Bits of the roles of this element and all around it."""
    role: int
    """The role of the innermost element that has one, or -1."""


class Block(NamedTuple):
    text: str
    element: Element
    linked: int
    """How many of the characters are in links, white space included."""


def element(tag: str, attributes: str, outer: Element) -> Element:
    words = [tag]
    for values in NAMES.findall(attributes) if attributes else ():
        words += [part.lower() for part in NAME_PART.findall("".join(values))]
    own = min([ROLE_OF[word] for word in words if word in ROLE_OF], default=-1)
    return Element(tag, outer.roles, outer.role) if own < 0 else Element(tag, outer.roles | 1 << own, own)


def leaf_blocks(page: str) -> list[Block]:
    """The blocks of a page that have text, in page order; their texts are decoded, with single spaces."""
    found: list[Block] = []
    stack, opened = [Element("", 0, -1)], Counter()
    parts: list[str] = []
    links = linked = at = 0

    def close() -> None:
        nonlocal linked
        if parts and (text := " ".join("".join(parts).split())):
            found.append(Block(text, stack[-1], linked))
        parts.clear()
        linked = 0

    while at < len(page):
        start = page.find("<", at)
        start = len(page) if start < 0 else start
        if start > at:
            text = page[at:start]
            parts.append(html.unescape(text) if "&" in text else text)
            linked += len(parts[-1]) if links else 0
        at = start
        tag = TAG.match(page, at)
        if tag is None:
            if page.startswith("<!--", at):
                end = page.find("-->", at + 2)  # "<!-->" is a whole comment
                at = end + 3 if end >= 0 else len(page)
            elif re.match(r"<[A-Za-z/!?]", page[at : at + 2]):
                end = page.find(">", at)
                at = end + 1 if end >= 0 else len(page)
            elif at < len(page):
                parts.append("<")
                at += 1
            continue
        at, closing, name = tag.end(), tag[1] == "/", tag[2].lower()
        if name in DROPPED:
            if not closing:
                end = re.compile(rf"(?i)</{name}\b[^>]*>?").search(page, at)
                at = end.end() if end else len(page)
        elif name == "a":
            links = 0 if closing else 1
        elif name == "br":
            parts.append(" ")
        elif name in KIND_OF:
            close()
            if not closing:
                ended = CLOSES.get(name, "p").split()
                while stack[-1].tag in ended:
                    opened[stack.pop().tag] -= 1
                if name not in VOID:
                    stack.append(element(name, tag[3], stack[-1]))
                    opened[name] += 1
            elif opened[name]:
                while True:
                    last = stack.pop().tag
                    opened[last] -= 1
                    if last == name:
                        break
    close()
    return found


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row for each block: roles around it, its own tag, its text and links, and those of its neighbours."""
    count, roles = len(blocks), len(ROLES)
    around = np.array([b.element.roles for b in blocks])[:, None] >> np.arange(roles) & 1
    inner = np.eye(roles + 1)[[b.element.role for b in blocks]]  # -1 is the last row: no role
    kinds = np.eye(len(BLOCKS) + 1)[[KIND_OF.get(b.element.tag, -1) for b in blocks]]
    sizes = np.array([len(b.text) for b in blocks], float)
    linked = np.minimum(1, np.array([b.linked for b in blocks]) / sizes)
    ended = np.array([b.text[-1] in ".!?:…\"”»" for b in blocks], float)
    own = np.column_stack([np.minimum(1, sizes / 200), sizes < 25, linked, ended])
    edge = np.vstack([own[:1], own, own[-1:]])
    outside = (around[:, MAIN] == 0) & around[:, MAIN].any()  # while the page names its article
    return np.column_stack([around, inner, kinds, own, (edge[:-2] + edge[2:]) / 2, outside, np.ones(count)])


class PageModel(NamedTuple):
    """Weights of the features, then what two neighbours inside and two outside the article add."""

    weights: np.ndarray
    main_pair: float
    other_pair: float


def train(pages: list[Layout]) -> PageModel:
    """Weights that make the labels of the pages' blocks likely."""
    labelled = []
    for page in pages:
        if blocks := leaf_blocks(page.html):
            labelled.append((block_features(blocks), np.array([b.text in page.main for b in blocks], float)))
    features, labels = np.vstack([f for f, _ in labelled]), np.concatenate([y for _, y in labelled])
    ends = np.cumsum([len(y) for _, y in labelled])
    both = np.array([(y[1:] @ y[:-1], (1 - y[1:]) @ (1 - y[:-1])) for _, y in labelled]).sum(axis=0)
    weights, pace = np.zeros(features.shape[1] + 2), np.full(features.shape[1] + 2, 1e-8)
    for _ in range(STEPS):
        scores = (features @ weights[:-2]).tolist()
        found = [marginals(scores[end - len(y) : end], weights[-2], weights[-1]) for end, (_, y) in zip(ends, labelled, strict=True)]
        chances = np.concatenate([f[0] for f in found])
        pairs = both - np.array([f[1:] for f in found]).sum(axis=0)
        slope = np.concatenate([features.T @ (labels - chances), pairs]) / len(labelled) - PENALTY * weights
        pace = 0.9 * pace + 0.1 * slope**2
        weights = weights + STEP_SIZE * slope / np.sqrt(pace + 1e-8)
        weights[-2:] = np.clip(weights[-2:], 0, 3)  # neighbours attract each other, within limits
    return PageModel(weights[:-2], float(weights[-2]), float(weights[-1]))


def most_likely(scores: list[float], main_pair: float, other_pair: float) -> list[bool]:
    """The most likely labels of a chain of blocks, by the Viterbi algorithm; ``scores`` are log odds of True."""
    inside, outside, steps = scores[0], 0.0, []
    for score in scores[1:]:
        stays_in, stays_out = inside + main_pair >= outside, outside + other_pair >= inside
        steps.append((stays_in, not stays_out))  # the label before True, and before False
        inside, outside = score + (inside + main_pair if stays_in else outside), outside + other_pair if stays_out else inside
    labels = [inside >= outside]
    for before_true, before_false in reversed(steps):
        labels.append(before_true if labels[-1] else before_false)
    return labels[::-1]


def main_text(page: str, model: PageModel) -> str:
    """The article's blocks, two line breaks between them."""
    blocks = leaf_blocks(page)
    if not blocks:
        return ""
    labels = most_likely((block_features(blocks) @ model.weights).tolist(), model.main_pair, model.other_pair)
    return "\n\n".join([block.text for block, main in zip(blocks, labels, strict=True) if main])


@lru_cache(maxsize=1)
def page_model(pages: int = TRAINING_PAGES) -> PageModel:
    """A model learned from ``pages`` labelled example pages."""
    return train(labelled_pages(pages))


def extract_pages(pages: DataFrame, model: PageModel, keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """``keep`` and the main ``text`` of every row's whole ``html``; empty for a null or empty page and one without an article.

    Rows are handled one by one: repeated rows give repeated results, other
    columns are ignored, and an empty table gives an empty one.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)  # a few dozen numbers
    renamed = pages.select(*keep, F.col("html").alias("text"))
    return map_texts(renamed, lambda found: ([main_text(page, shared.value) for page in found],), "main_text string", keep).withColumnRenamed("main_text", "text")


def extracted_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page, and its length in characters."""
    texts = extract_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"), page_model())
    return texts.select("*", F.length("text").cast("long").alias("n_chars"))
