"""Labelled example pages that the page extractor learns from.

No public set of labelled pages comes with the library, so layouts are drawn at
random: the usual parts of web pages, in the markup that sites use for them, from
semantic tags to meaningless class names.  The words are invented; only markup,
lengths and link shares carry over to real pages.
"""

from __future__ import annotations

import random
from typing import NamedTuple

SYLLABLES = "ba de fi go lu ma ne ri so tu va ke".split()
#: How sites mark each part of a page: tags, and words of classes and ids.  Empty text stands for plain markup.
MARKUP = {
    "article": (("article", "main", "div", "section"), ("", "post", "article-body", "entry-content", "content", "story", "main-content", "post-text")),
    "menu": (("nav", "div", "ul"), ("", "menu", "navbar", "main-nav", "breadcrumbs", "navigation")),
    "header": (("header", "div"), ("", "header", "site-header", "masthead", "page-head")),
    "footer": (("footer", "div"), ("", "footer", "site-footer", "page-bottom", "copyright")),
    "side": (("aside", "div"), ("", "sidebar", "widget", "related-posts", "recommended", "side-column")),
    "notice": (("div", "section"), ("cookie-notice", "notice", "consent", "alert", "gdpr-popup")),
    "advert": (("div", "aside", "section"), ("ad", "ads", "advert", "sponsored", "promo-box", "ad-slot")),
    "form": (("form", "div"), ("", "newsletter-signup", "login", "search-form", "contact-form")),
    "comments": (("div", "section", "ol"), ("comments", "comment-list", "post-comments", "replies", "discussion")),
    "share": (("div", "ul"), ("share", "social-links", "share-buttons")),
}


class Layout(NamedTuple):
    html: str
    main: frozenset[str]
    """The texts of the blocks that belong to the article."""


class _Page:
    """Writes one random page, and notes which texts are the article's."""

    def __init__(self, rng: random.Random):
        self.rng, self.main = rng, set()

    def words(self, least: int, most: int) -> str:
        rng = self.rng
        return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(least, most))).capitalize()

    def prose(self, most: int = 6) -> str:
        return " ".join(self.words(1, 18) + self.rng.choice("....!?") for _ in range(self.rng.randint(1, most)))

    def block(self, tag: str, text: str, main: bool, link: bool = False) -> str:
        if main:
            self.main.add(text)
        if link:
            text = f'<a href="/x">{text}</a>'
        elif " " in text and self.rng.random() < 0.2:
            head, tail = text.rsplit(" ", 1)
            text = f'{head} <a href="/y">{tail}</a>'
        return f"<{tag}>{text}</{tag}>"

    def part(self, kind: str, inner: str) -> str:
        tags, names = MARKUP[kind]
        tag, name = self.rng.choice(tags), self.rng.choice(names)
        if name == "" and tag in ("div", "section", "ul"):
            name = f"c{self.rng.randrange(10**6)}"  # says nothing
        return f'<{tag} {self.rng.choice(("class", "id"))}="{name}">{inner}</{tag}>' if name else f"<{tag}>{inner}</{tag}>"

    def links(self, least: int = 2, most: int = 9) -> str:
        return "<ul>" + "".join(self.block("li", self.words(1, 4), False, link=True) for _ in range(self.rng.randint(least, most))) + "</ul>"

    def article(self) -> str:
        rng = self.rng
        made = [self.block(rng.choice(("h1", "h1", "h2")), self.words(1, 12), True)] if rng.random() < 0.9 else []
        if rng.random() < 0.2:
            made = [f"<header>{''.join(made)}</header>"]
        for _ in range(rng.randint(1, 12)):
            kind = rng.random()
            if kind < 0.68:
                made.append(self.block(rng.choice(("p", "p", "p", "p", "div")), self.prose(), True))
            elif kind < 0.76:
                made.append(self.block(rng.choice(("h2", "h3")), self.words(1, 8), True))
            elif kind < 0.84:
                items = [self.block("li", self.words(1, 15), True, link=rng.random() < 0.1) for _ in range(rng.randint(1, 6))]
                made.append(f"<ul>{''.join(items)}</ul>")
            elif kind < 0.89:
                made.append("<table><tr>" + "".join(self.block("td", self.words(1, 4), True) for _ in range(4)) + "</tr></table>")
            elif kind < 0.94:
                made.append(self.block(rng.choice(("blockquote", "pre", "figcaption")), self.prose(2), True))
            else:
                made.append(self.aside(rng.choice(("advert", "share", "form", "side"))))
        return "".join(made)

    def aside(self, kind: str) -> str:
        """A part of the page that isn't the article."""
        rng = self.rng
        if kind == "menu":
            inner = self.links()
        elif kind == "header":
            inner = self.block("div", self.words(1, 3), False, link=rng.random() < 0.5) + self.block("p", self.words(2, 8), False)
            inner += self.aside("menu") if rng.random() < 0.4 else ""
        elif kind == "footer":
            inner = (self.links(1, 5) if rng.random() < 0.5 else "") + f"&copy; {self.prose(2)}"
        elif kind == "side":
            inner = self.block("h3", self.words(1, 4), False) + (self.links(1, 6) if rng.random() < 0.6 else self.block("p", self.prose(2), False))
        elif kind == "form":
            inner = self.block("label", self.words(1, 4), False) + '<input name="q">' + self.block("button", self.words(1, 2), False)
            inner = (self.block("p", self.prose(2), False) if rng.random() < 0.5 else "") + inner
        elif kind == "comments":
            one = lambda: self.block("h4", self.words(1, 3), False) + self.block("p", self.prose(4), False)
            inner = "".join(f'<div class="comment">{one()}</div>' for _ in range(rng.randint(1, 6)))
        elif kind == "share":
            inner = self.links(1, 4)
        else:
            inner = self.prose(3) if rng.random() < 0.5 else self.block("p", self.prose(3), False)
        return self.part(kind, inner)


def labelled_pages(count: int, seed: int = 1) -> list[Layout]:
    """``count`` random pages with known articles, the same for equal arguments."""
    pages = []
    for number in range(count):
        page = _Page(rng := random.Random(seed * 1_000_003 + number))
        before = [page.aside(k) for k, chance in (("header", 0.6), ("menu", 0.8), ("notice", 0.3), ("advert", 0.5), ("side", 0.2)) if rng.random() < chance]
        inner = page.article()
        inner += page.aside("comments") if rng.random() < 0.2 else ""
        article = page.part("article", inner)
        after = [page.aside(k) for k, chance in (("share", 0.3), ("comments", 0.4), ("side", 0.5), ("form", 0.3), ("advert", 0.3), ("footer", 0.8)) if rng.random() < chance]
        body = "".join([*before, article, *after])
        wrapped = f'<div class="{rng.choice(("page", "wrapper", "container has-sidebar", "layout"))}">{body}</div>' if rng.random() < 0.5 else body
        pages.append(Layout(f"<html><body>{wrapped}</body></html>", frozenset(page.main)))
    return pages
