"""Web pages as flat trees of blocks, and features of their nodes.

Nodes are the block elements of a page and the runs of text directly in them,
in page order, so a node's subtree is a stretch of the node list and sums over
subtrees are differences of running sums.  Inline markup only shapes the text.
Broken markup is read as browsers do in common cases: a new paragraph, list
item or table cell ends the open one, and missing end tags end with their parent.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import numpy as np

TEXT = "#text"
PAGE = "#page"
# Groups of tags that take the same part in a page; each is one feature.
TAG_GROUPS = {
    PAGE: (PAGE, "body", "html"), TEXT: (TEXT,), "article": ("article", "main"), "section": ("section",), "div": ("div", "center"),
    "p": ("p",), "heading": ("h1", "h2", "h3", "h4", "h5", "h6", "hgroup"), "list": ("ul", "ol", "dl", "menu"),
    "item": ("li", "dt", "dd"), "nav": ("nav",), "header": ("header",), "footer": ("footer",), "aside": ("aside",),
    "form": ("form", "fieldset", "label", "legend", "dialog"), "quote": ("blockquote", "pre", "address", "details", "summary"),
    "figure": ("figure", "figcaption"), "table": ("table", "thead", "tbody", "tfoot", "tr", "caption"), "cell": ("td", "th"),
}
_GROUP = {tag: i for i, tags in enumerate(TAG_GROUPS.values()) for tag in tags}
# An open element that a new one of the same kind ends, and the elements it is not looked for beyond.
_ENDS = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
         "td": (("td", "th"), ("table", "tr")), "th": (("td", "th"), ("table", "tr")), "tr": (("tr",), ("table",))}
_HIDDEN = "script|style|template|noscript|iframe|object|svg|select|textarea|button|title"
_ATTRIBUTES = r"""((?:[^"'>]++|"[^"]*+"|'[^']*+')*+)"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})(?![^\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*){_ATTRIBUTES}>|<[/!?a-z][^>]*(?:>|\Z)", re.I | re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_NAME_PART = re.compile(r"[A-Za-z][a-z]+")
_STEM = 5
_ENDING = re.compile(r"[.!?…。]")


@dataclass
class PageTree:
    """Parallel lists with an entry for each node; ``end`` is the node after its subtree."""

    parent: list[int]
    end: list[int]
    depth: list[int]
    group: list[int]
    names: list[tuple[str, ...]]
    text: list[str]
    linked: list[int]


def _name_stems(attributes: str) -> tuple[str, ...]:
    """The first letters of the words in an element's class, id and role."""
    if "=" not in attributes:
        return ()
    return tuple({part.lower()[:_STEM] for names in _NAMES.findall(attributes) for part in _NAME_PART.findall(names)})


def parse_page(html: str) -> PageTree:
    tree = PageTree([-1], [0], [0], [_GROUP[PAGE]], [()], [""], [0])
    opened, tags = [0], [PAGE]  # open elements: node and tag
    pieces: list[str] = []
    linked, in_link, last = 0, False, 0

    def add(group: int, names: tuple[str, ...], text: str, links: int) -> int:
        tree.parent.append(opened[-1])
        tree.depth.append(len(opened))
        tree.group.append(group)
        tree.names.append(names)
        tree.text.append(text)
        tree.linked.append(links)
        tree.end.append(len(tree.parent))
        return len(tree.parent) - 1

    def end_run() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            add(_GROUP[TEXT], (), text, min(linked, len(text)))
        pieces.clear()
        linked = 0

    def close(at: int) -> None:
        while len(opened) > at:
            tree.end[opened.pop()] = len(tree.parent)
            tags.pop()

    def take(text: str) -> None:
        nonlocal linked
        if text:
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            linked += len(text) if in_link else 0

    for token in _TOKEN.finditer(html):
        take(html[last:token.start()])
        last = token.end()
        slash, tag, attributes = token.group(3, 4, 5)
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not slash
        elif tag in ("br", "hr"):
            pieces.append(" ")
        elif tag in _GROUP:
            end_run()
            if slash:
                if tag in tags[1:]:
                    close(len(tags) - 1 - tags[::-1].index(tag))
                continue
            if tags[-1] == "p":
                close(len(opened) - 1)
            same, within = _ENDS.get(tag, ((), ()))
            for at in range(len(tags) - 1, 0, -1) if same else ():
                if tags[at] in within:
                    break
                if tags[at] in same:
                    close(at)
                    break
            node = add(_GROUP[tag], _name_stems(attributes), "", 0)
            opened.append(node)
            tags.append(tag)
    take(html[last:])
    end_run()
    close(0)
    return tree


NUMBERS = ("depth", "characters", "linked", "characters_a_node", "sentence_ends", "paragraphs", "headings", "children",
           "siblings", "place", "share_of_parent", "share_of_page", "largest_sibling", "before", "after", "linked_in_parent",
           "names")


class Forest:
    """The trees of several pages in one set of arrays."""

    def __init__(self, trees: list[PageTree]):
        sizes = np.array([len(t.parent) for t in trees])
        self.begins = np.concatenate([[0], np.cumsum(sizes)])
        shift = np.repeat(self.begins[:-1], sizes)
        flat = lambda name: np.concatenate([np.asarray(getattr(t, name), np.int64) for t in trees])
        parent = flat("parent")
        self.root = parent < 0
        self.parent = np.where(self.root, np.arange(len(parent)), parent + shift)
        self.end, self.depth, self.group, self.linked = flat("end") + shift, flat("depth"), flat("group"), flat("linked")
        self.names = [n for t in trees for n in t.names]
        self.text = [s for t in trees for s in t.text]

    def subtree_sum(self, values: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(values)])
        return running[self.end] - running[:-1]

    def along_path(self, values: np.ndarray) -> np.ndarray:
        """The sum of ``values`` over each node and its ancestors."""
        change = np.concatenate([values, [0.0]])
        np.subtract.at(change, self.end, values)
        return np.cumsum(change)[:-1]

    def features(self, names: dict[str, int]) -> np.ndarray:
        """A row for each node: :data:`NUMBERS`, its tag's group and which of ``names`` it carries."""
        n, nodes, own = len(self.parent), np.arange(len(self.parent)), ~self.root
        is_text = self.group == _GROUP[TEXT]
        length = np.fromiter(map(len, self.text), np.int64, n)
        chars, linked = self.subtree_sum(length), self.subtree_sum(self.linked)
        ends = self.subtree_sum(np.fromiter((len(_ENDING.findall(t)) if t else 0 for t in self.text), np.int64, n))
        elements = self.subtree_sum(~is_text)
        children = np.bincount(self.parent[own], minlength=n)
        order = np.lexsort((nodes, self.parent, self.root))  # siblings next to each other
        family = self.parent[order]
        first = np.concatenate([[True], family[1:] != family[:-1]])
        place = np.empty(n, np.int64)
        place[order] = nodes - np.maximum.accumulate(np.where(first, nodes, 0))
        before, after = np.zeros(n), np.zeros(n)
        log = np.log1p(chars)
        before[order[1:]] = np.where(first[1:], 0, log[order[:-1]])
        after[order[:-1]] = np.where(first[1:], 0, log[order[1:]])
        largest = np.zeros(n)
        np.maximum.at(largest, self.parent[own], chars[own])
        page = np.repeat(chars[self.begins[:-1]], np.diff(self.begins))
        some = np.maximum(chars, 1)
        out = np.zeros((n, len(NUMBERS) + len(TAG_GROUPS) + len(names)), np.float32)
        out[:, :len(NUMBERS)] = np.stack([
            self.depth, log, linked / some, np.log1p(chars / np.maximum(elements, 1)), 100 * ends / some,
            np.log1p(self.subtree_sum(self.group == _GROUP["p"])), self.subtree_sum(self.group == _GROUP["h1"]),
            children, children[self.parent], place / np.maximum(children[self.parent], 1),
            chars / np.maximum(chars[self.parent], 1), chars / np.maximum(page, 1),
            largest[self.parent] / np.maximum(chars[self.parent], 1), before, after,
            linked[self.parent] / np.maximum(chars[self.parent], 1), np.fromiter(map(len, self.names), np.int64, n)], axis=1)
        out[nodes, len(NUMBERS) + self.group] = 1
        flags = [(i, names[s]) for i, stems in enumerate(self.names) if stems for s in stems if s in names]
        if flags:
            rows, columns = np.array(flags).T
            out[rows, len(NUMBERS) + len(TAG_GROUPS) + columns] = 1
        return out

    def only_child_text(self) -> np.ndarray:
        """Text that is all its element holds; it shares the element's fate."""
        children = np.bincount(self.parent[~self.root], minlength=len(self.parent))
        return (self.group == _GROUP[TEXT]) & (children[self.parent] == 1)
