"""Made-up web pages in common layouts whose main text is marked, to train on.

Every page is put together from parts that real sites have, with element and
class names in general use and words without meaning.  A run of main text
starts with :data:`MARK`; pages marked by hand in the same way can be added.
"""

from __future__ import annotations

import random

MARK = "\ue000"  # a character for private use, which pages do not hold

MAIN_NAMES = ("content", "main content", "article", "article-body", "post", "post-content", "entry-content", "story",
              "story-body", "text", "body-copy", "page-content", "blog-post", "single-post", "prose", "")
WRAPPER_NAMES = ("page", "wrapper", "container", "row", "layout", "site", "column", "inner", "app", "grid", "")
# Parts around the main text: usual elements, usual names, and what they hold.
PARTS = {
    "menu": (("nav", "div", "ul", "header"), ("nav", "menu", "navbar", "main-menu", "top-nav", "navigation", "breadcrumbs"), "links"),
    "header": (("header", "div"), ("header", "site-header", "masthead", "top-bar", "logo", "branding", "hero banner"), "short"),
    "footer": (("footer", "div"), ("footer", "site-footer", "copyright", "colophon", "legal", "bottom", "credits"), "short"),
    "sidebar": (("aside", "div", "section"), ("sidebar", "side", "widget", "widget-area", "secondary", "rail", "right-column"), "mixed"),
    "notice": (("div", "section", "p", "aside", "dialog"), ("cookie", "cookie-notice", "consent", "gdpr", "alert", "notice", "popup",
                                               "modal", "overlay", "paywall", "disclaimer", "message", "warning"), "sentences"),
    "advert": (("div", "aside", "section", "p"), ("ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "promotion",
                                        "banner", "adsense", "ad-slot"), "sentences"),
    "form": (("form", "div", "section"), ("search", "login", "signup", "newsletter", "subscribe", "subscription", "contact-form", "form",
                                "register"), "form"),
    "comments": (("section", "div", "ol"), ("comments", "comment-list", "comment", "disqus", "replies", "reply", "discussion",
                                     "responses", "reader-comments", "respond", "feedback", "reviews"), "comments"),
    "related": (("div", "section", "aside", "ul"), ("related", "related-posts", "recommended", "recommendations", "more-stories", "popular",
                                              "trending", "see-also", "tags", "pagination", "pager"), "links"),
    "share": (("div", "ul", "p"), ("share", "share-buttons", "social", "follow", "sharing", "tools", "toolbar", "print"), "links"),
}
_BEFORE = ("menu", "header", "notice", "advert", "form", "share")
_AFTER = ("footer", "sidebar", "comments", "related", "notice", "advert", "form", "share", "menu")
_WITHIN = ("advert", "share", "related", "notice", "form")


def _vocabulary(size: int = 4_000) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices("etaoinshrdluäéñ", k=rng.randint(1, 11))) for _ in range(size)]


class _Page:
    def __init__(self, seed: int, vocabulary: list[str]):
        self.rng, self.vocabulary = random.Random(seed), vocabulary
        self.plain = self.rng.random() < 0.2  # a site that names nothing but its parts
        self.unclosed = self.rng.random() < 0.3
        self.lines = self.rng.choice(["", "\n", "\n  "])

    def words(self, low: int, high: int) -> str:
        rng = self.rng
        out = rng.choices(self.vocabulary, k=rng.randint(low, high))
        return " ".join(w + rng.choice([".", ".", ",", "!", "?"]) if rng.random() < 0.12 else w for w in out).capitalize()

    def sentences(self, most: int) -> str:
        return self.words(1, most) + self.rng.choice([".", ".", "", "&amp;", "!"])

    def element(self, tag: str, inner: str, names: str = "") -> str:
        how = self.rng.choice(["class", "class", "id"])
        attributes = f' {how}="{names}"' if names else ""
        end = "" if self.unclosed and tag in ("p", "li") and self.rng.random() < 0.5 else f"</{tag}>"
        return f"<{tag}{attributes}>{inner}{end}{self.lines}"

    def links(self, low: int = 2, high: int = 12) -> str:
        link = lambda: f'<a href="/{self.rng.randint(1, 999)}">{self.words(1, self.rng.choice([1, 2, 9]))}</a>'
        items = [link() for _ in range(self.rng.randint(low, high))]
        if self.rng.random() < 0.7:
            return self.element("ul", "".join(self.element("li", i) for i in items))
        return self.rng.choice([" ", " | ", "<br>"]).join(items)

    def part(self, kind: str) -> str:
        rng = self.rng
        tags, names, holds = PARTS[kind]
        tag, name = rng.choice(tags), rng.choice(names)
        if tag in ("nav", "header", "footer", "aside", "form") and rng.random() < 0.5:
            name = ""
        if holds == "links":
            inner = self.links()
        elif holds == "short":
            inner = rng.choice(["&copy; ", "", ""]) + self.words(1, 25)
            inner = rng.choice([inner, self.element("p", inner), self.element("h1", self.words(1, 4)) + inner, inner + self.links()])
        elif holds == "mixed":
            inner = "".join(rng.choice([self.element("h3", self.words(1, 4)), self.links(), self.element("p", self.sentences(60))])
                            for _ in range(rng.randint(1, 6)))
        elif holds == "form":
            inner = f'{self.element("label", self.words(1, 6))}<input name="q"><button>Go</button>'
            inner = rng.choice([inner, self.element("p", self.sentences(30)) + inner])
            inner = self.element("form", inner) if tag != "form" else inner
        elif holds == "comments":
            one = lambda: rng.choice(["", self.element("h4", self.words(1, 3)), self.words(1, 3)]) + "".join(
                self.element("p", self.sentences(90)) for _ in range(rng.randint(1, 3)))
            inner = rng.choice(["", self.element("h2", self.words(1, 3))]) + "".join(
                self.element("li" if tag == "ol" else "div", one(), rng.choice(["", "comment", "reply"])) for _ in range(rng.randint(1, 12)))
        else:
            inner = rng.choice([self.sentences(60), self.element("p", self.sentences(60))])
        if tag == "p":
            inner = self.sentences(60)
        return self.element(tag, inner, name)

    def main_block(self) -> str:
        rng = self.rng
        text = lambda most: MARK + self.sentences(most)
        kind = rng.random()
        if kind < 0.72:
            body = text(rng.choice([6, 40, 120]))
            if rng.random() < 0.25:
                body = rng.choice([f"{MARK}<b>{self.words(1, 12)}<br>", f'{body} <a href="/x">{self.words(1, 5)}</a> {self.words(1, 20)}',
                                   f"{body} <em>{self.words(1, 5)}</em>."])
            return self.element(rng.choice(["p", "p", "p", "p", "div"]), body)
        if kind < 0.82:
            return self.element(rng.choice(["h2", "h3"]), text(9))
        if kind < 0.90:
            return self.element(rng.choice(["ul", "ol"]), "".join(self.element("li", text(25)) for _ in range(rng.randint(1, 8))))
        if kind < 0.95:
            return self.element(rng.choice(["blockquote", "pre"]), text(50))
        if kind < 0.97:
            return self.element("figure", '<img src="i.png">' + self.element("figcaption", text(20)))
        cells = lambda: "".join(self.element("td", text(4)) for _ in range(3))
        return self.element("table", "".join(self.element("tr", cells()) for _ in range(rng.randint(1, 5))))

    def main_text(self) -> str:
        rng = self.rng
        blocks = [self.main_block() for _ in range(rng.choice([0, 1, 2, 4, 8, 16, 40]))]
        for _ in range(rng.choice([0, 0, 0, 1, 2])):
            blocks.insert(rng.randint(0, len(blocks)), self.part(rng.choice(_WITHIN)))
        if rng.random() < 0.8 or not blocks:
            blocks.insert(0, self.element("h1", MARK + self.words(1, 12)))
        if rng.random() < 0.15:
            blocks = [self.element(rng.choice(["div", "section"]), "".join(blocks), rng.choice(MAIN_NAMES))]
        tag = rng.choice(["article", "article", "main", "div", "div", "section"])
        return self.element(tag, "".join(blocks), rng.choice(MAIN_NAMES) if tag in ("div", "section") or rng.random() < 0.3 else "")

    def html(self) -> str:
        rng = self.rng
        before = [self.part(k) for k in rng.sample(_BEFORE, rng.randint(0, 4))]
        after = [self.part(k) for k in rng.sample(_AFTER, rng.randint(0, 5))]
        body = self.main_text()
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            near = [after.pop(0)] if after and rng.random() < 0.5 else []
            near_before = [before.pop()] if before and rng.random() < 0.3 else []
            body = self.element("div", "".join([*near_before, body, *near]), "" if self.plain else rng.choice(WRAPPER_NAMES))
        body = "".join([*before, body, *after])
        return (f"<!DOCTYPE html><html><head><title>{self.words(1, 9)}</title><style>p{{margin:0}}</style></head>"
                f"<body>{self.lines}{body}</body></html>")


def marked_pages(count: int, seed: int = 0) -> list[str]:
    """So many made-up pages, the same ones for the same seed."""
    vocabulary = _vocabulary()
    return [_Page(seed * 1_000_003 + i, vocabulary).html() for i in range(count)]
