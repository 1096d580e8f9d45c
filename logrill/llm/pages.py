"""Main text of web pages, by a linear-chain conditional random field.

A page is read as a row of leaf blocks: stretches of text that no block-level
tag interrupts.  Each block has features from the tags around it (names and the
words of ``class``, ``id`` and ``role``) and from its text.  The field scores
blocks as main text or not, together with each pair of neighbours, and Viterbi's
algorithm picks the best labels for the whole page.

It is trained on labelled pages: pages in which the elements that hold main
text carry the attribute ``data-main="1"``, and those inside them that don't
carry ``data-main="0"``.  ``sample_pages`` writes such pages in many common
layouts; own ones can be passed instead.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from logrill.session import ship_to_executors

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Nothing inside these is markup; it ends at their closing tag.
RAW = frozenset("iframe noscript script style template textarea title xmp".split())
# Graphics and form controls, whose text isn't part of a page's own.
UNSEEN = frozenset("audio button canvas datalist object select svg video".split())
# An opening tag of these ends an open one of the same kind.
CLOSED_BY_NEXT = frozenset("dd dt li option p td th tr".split())
# Tags that say what a part of the page is for, as names in attributes do.
PARTS = frozenset("article aside button footer form header main nav section".split())

OPENING = re.compile(r"<(?:!--|[!?]|(/?)([a-z][a-z0-9:-]*))", re.I)
QUOTE_OR_END = re.compile("[>\"']")
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role|style|data-main|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""",
                       re.I)
INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
SPACE = re.compile(r"[ \t\n\r\f\v ]+")


@dataclass
class Block:
    """A leaf block: its text, the features of the tags around it, the share of
    its text in links, and its label where the page has one."""

    text: str
    around: frozenset[str]
    linked: float = 0.0
    main: bool = False


@dataclass
class _Open:
    tag: str
    features: frozenset[str]
    main: bool
    unseen: bool = False


def tags(page: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Start, end, name, whether it is a closing tag, and attributes of each tag.

    Comments and elements with raw contents come as one tag without a name.  A
    quotation mark that is never closed doesn't hide the end of its tag.  What is
    searched for in vain once isn't searched for again, so the time grows with
    the page alone.
    """
    missing = set()

    def after(what: str, at: int) -> int:
        """The end of the next ``what``; -1 if there is none."""
        found = None if what in missing else re.compile(re.escape(what), re.I).search(page, at)
        if not found:
            missing.add(what)
        return found.end() if found else -1

    end = 0
    while opening := OPENING.search(page, end):
        start, end = opening.span()
        closing, name = bool(opening[1]), (opening[2] or "").lower()
        if opening[0] == "<!--":
            end = after("-->", end)
        else:
            while (mark := QUOTE_OR_END.search(page, end)) and mark[0] != ">":
                end = max(after(mark[0], mark.end()), mark.end())
            end = mark.end() if mark else -1
        rest = page[opening.end():end - 1] if name and end > 0 else ""
        if name in RAW and not closing and end > 0:
            end = after(f"</{name}", end)
            end = after(">", end) if end > 0 else -1
            name = ""
        if end < 0:
            end = len(page)
            name = ""
        yield start, end, name, closing, rest


def _attributes(rest: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(rest)}


def leaf_blocks(page: str) -> list[Block]:
    """The leaf blocks of a page with any text, in order.

    Tags that are never closed, or closed but never opened, do no harm.  White
    space inside a block becomes one space; blocks are trimmed.
    """
    blocks: list[Block] = []
    stack = [_Open("", frozenset(), False)]
    parts: list[str] = []
    linked = in_link = 0

    def flush() -> None:
        nonlocal linked
        text = SPACE.sub(" ", "".join(parts)).strip(" ")
        if text:
            blocks.append(Block(text, stack[-1].features, min(1.0, linked / len(text)), stack[-1].main))
        parts.clear()
        linked = 0

    def read(text: str) -> None:
        nonlocal linked
        if text and not stack[-1].unseen:
            parts.append(html.unescape(text))
            linked += len(parts[-1]) * bool(in_link)

    at, open_tags = 0, Counter()
    for start, end, tag, closing, rest in tags(page):
        read(page[at:start])
        at = end
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
            continue
        if not tag:
            continue
        flush()
        if tag in EMPTY:
            continue
        if closing:
            while open_tags[tag]:
                last = stack.pop().tag
                open_tags[last] -= 1
                if last == tag:
                    break
            continue
        if tag in CLOSED_BY_NEXT and stack[-1].tag == tag:
            open_tags[stack.pop().tag] -= 1
        attributes = _attributes(rest) if rest else {}
        names = re.findall(r"[a-z]{2,}", " ".join(attributes.get(k, "") for k in ("class", "id", "role")).lower())
        around = stack[-1].features
        own = {f"<{tag}>", *names}
        if names or tag in PARTS:
            # The innermost part of the page counts for itself as well.
            around = {f for f in around if f[:3] != "in "} | {f"in {name}" for name in own}
        unseen = (stack[-1].unseen or tag in UNSEEN or "hidden" in attributes
                  or attributes.get("aria-hidden", "").lower() == "true" or bool(INVISIBLE.search(attributes.get("style", ""))))
        label = attributes.get("data-main")
        stack.append(_Open(tag, frozenset(around | own), stack[-1].main if label is None else label == "1", unseen))
        open_tags[tag] += 1
    read(page[at:])
    flush()
    return blocks


def text_features(block: Block) -> list[str]:
    words = block.text.count(" ") + 1
    features = ["any", f"words {min(6, words.bit_length())}", f"linked {round(3 * block.linked)}"]
    if block.text[-1] in ".!?:;\"'”»…。":
        features.append("ends a sentence")
    if "©" in block.text:
        features.append("copyright sign")
    return features


@dataclass
class PageModel:
    """Weights of features for "main text", and of each pair of neighbouring labels."""

    weights: dict[str, float] = field(default_factory=dict)
    pairs: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def score(self, block: Block) -> float:
        get = self.weights.get
        return sum(get(f, 0.0) for f in block.around) + sum(get(f, 0.0) for f in text_features(block))

    def labels(self, blocks: list[Block]) -> list[bool]:
        """The best row of labels, by Viterbi's algorithm."""
        (oo, om), (mo, mm) = self.pairs.tolist()
        other = main = 0.0
        back: list[tuple[bool, bool]] = []
        for i, block in enumerate(blocks):
            if i:
                back.append((bool(main + mo > other + oo), bool(main + mm > other + om)))
                other, main = max(other + oo, main + mo), max(other + om, main + mm)
            main += self.score(block)
        label = bool(main > other)
        labels = [label] if blocks else []
        for choice in reversed(back):
            label = choice[label]
            labels.append(label)
        return labels[::-1]

    def main_text(self, page: str | None) -> str:
        """The main blocks in page order, joined by single spaces."""
        blocks = leaf_blocks(page or "")
        return " ".join(b.text for b, main in zip(blocks, self.labels(blocks)) if main)


def train(pages: Iterable[str], rounds: int = 200, rate: float = 0.5, decay: float = 1e-5) -> PageModel:
    """Fit the field to labelled pages by gradient ascent on the likelihood."""
    rows = [blocks for blocks in map(leaf_blocks, pages) if blocks]
    number: dict[str, int] = defaultdict(lambda: len(number))
    coded = [[number[f] for f in (*sorted(block.around), *text_features(block))] for blocks in rows for block in blocks]
    flat, owner = np.concatenate(coded).astype(int), np.repeat(np.arange(len(coded)), [len(c) for c in coded])
    lengths = np.array([len(blocks) for blocks in rows])
    # All pages side by side, one block of each at a time; ``real`` tells blocks from padding.
    real = np.arange(lengths.max()) < lengths[:, None]
    truth = np.zeros(real.shape, int)
    truth[real] = [block.main for blocks in rows for block in blocks]
    linked = real[:, 1:]
    counted = np.zeros((2, 2))
    np.add.at(counted, (truth[:, :-1][linked], truth[:, 1:][linked]), 1)
    weights, pairs, seen = np.zeros(len(number)), np.zeros((2, 2)), np.full(len(number), 1e-8)
    for _ in range(rounds):
        emit, factor = np.ones((*real.shape, 2)), np.exp(pairs)
        emit[real, 1] = np.exp(np.clip(np.bincount(owner, weights[flat], len(coded)), -30, 30))
        forward, backward = emit.copy(), np.ones_like(emit)
        for i in range(real.shape[1]):
            if i:
                forward[:, i] *= forward[:, i - 1] @ factor
            forward[:, i] /= forward[:, i].sum(1, keepdims=True)
        for i in range(real.shape[1] - 2, -1, -1):
            ahead = (emit[:, i + 1] * backward[:, i + 1]) @ factor.T
            backward[:, i] = np.where(linked[:, i, None], ahead / ahead.sum(1, keepdims=True), 1.0)
        both = forward * backward
        chance = both[..., 1] / both.sum(-1)
        joint = forward[:, :-1, :, None] * factor * (emit * backward)[:, 1:, None, :]
        expected = (joint / joint.sum((2, 3), keepdims=True))[linked].sum(0)
        slope = np.bincount(flat, (truth - chance)[real][owner], len(number)) - decay * len(coded) * weights
        seen += slope ** 2
        weights += rate * slope / np.sqrt(seen)
        pairs += rate * (counted - expected) / len(coded)
    return PageModel({name: float(weights[i]) for name, i in number.items()}, pairs)


# How pages name their parts.
MAIN_PARTS = ("article", "main", "div.content", "div.article-body", "div.post", "div.entry-content", "div#main", "div.story",
              "section.post-content", "div.article", "div.text", "div.page-content", "td.content", "section")
OTHER_PARTS = ("nav", "header", "footer", "aside", "form", "div.menu", "div.navbar", "div.nav", "ul.menu", "div.sidebar",
               "div.widget", "div.ad", "div.ads", "div.advert", "div.advertisement", "div.banner", "div.promo",
               "div.sponsored", "div.cookie", "div.cookie-notice", "div.notice", "div.consent", "div.alert", "div.popup",
               "div.comments", "section.comments", "div#comments", "ol.comment-list", "div.comment", "div.reply",
               "div.share", "div.social", "div.related", "div.recommended", "div.newsletter", "div.subscribe",
               "div.breadcrumb", "div.pagination", "div.copyright", "div.footer", "div.header", "div.login", "div.search",
               "div.tags", "button", "div.disclaimer")


def sample_pages(count: int = 600, seed: int = 1, plain_share: float = 0.3) -> Iterator[str]:
    """Labelled pages of made-up words in common layouts.  ``plain_share`` of them
    have no names that tell what a part is for.
    """
    pick = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(pick.choice("aeiounrstl") for _ in range(pick.randint(2, 9)))
                        for _ in range(pick.randint(low, high)))

    def part(name: str, label: int, inner: str) -> str:
        tag, kind, value = re.fullmatch(r"(\w+)([.#]?)(.*)", name).groups()
        if plain and tag not in ("ul", "nav", "form", "aside", "footer"):
            # Nothing but its contents tells what this part is.
            return f'<{pick.choice(("div", "section", "td", "center"))} data-main="{label}">{inner}</div></section></td></center>'
        attribute = {"": "", ".": f' class="{value}"', "#": f' id="{value}"'}[kind]
        return f'<{tag}{attribute} data-main="{label}">{inner}</{tag}>'

    def paragraph() -> str:
        text = words(1, 90) + pick.choice((".", ".", ".", ""))
        if pick.random() < 0.2:
            text = f"<a href=x>{words(1, 6)}</a> {text}"
        return pick.choice((f"<p>{text}</p>", f"<p>{text}</p>", f"{text}<br>", f"<ul><li>{text}</li></ul>",
                            f"<blockquote>{text}</blockquote>", f"<h2>{words(1, 8)}</h2><p>{text}</p>"))

    def other() -> str:
        links = "".join(f"<li><a href=x>{words(1, 3)}</a></li>" for _ in range(pick.randint(1, 7)))
        inner = pick.choice((f"<ul>{links}</ul>", f"<p>{words(3, 40)}.</p>", f"{words(2, 30)}.",
                             f"&copy; {words(1, 12)}.", f"<h3>{words(1, 4)}</h3><p>{words(2, 50)}.</p>"))
        if plain:
            inner = pick.choice((f"<ul>{links}</ul>", links.replace("li>", "span> "), f"&copy; {words(1, 12)}.", words(1, 5)))
        return part(pick.choice(OTHER_PARTS), 0, inner)

    def comments() -> str:
        tag = pick.choice(("article", "div", "div", "div"))
        said = "".join(f'<li class="comment"><{tag}><b>{words(1, 2)}</b><p>{words(2, 40)}.</p></{tag}></li>'
                       for _ in range(pick.randint(1, 4)))
        name = pick.choice(('id="comments"', 'class="comments"', 'id="comments" class="comments-area"', 'class="responses"'))
        return f'<{pick.choice(("div", "section"))} {name} data-main="0"><h2>{words(1, 4)}</h2><ol>{said}</ol></div></section>'

    plain = False
    for _ in range(count):
        plain = pick.random() < plain_share
        heading = f"<h1>{words(2, 9)}</h1>"
        body = [pick.choice((heading, heading, heading, f"<header>{heading}<p>{words(1, 5)}</p></header>", ""))]
        for _ in range(pick.randint(1, 9)):
            body.append(other() if pick.random() < 0.15 else paragraph())
        if pick.random() < 0.2:
            body.append(comments())
        bare = plain and pick.random() < 0.4    # the main text stands in the body itself
        inner = "".join(body) if bare else part(pick.choice(MAIN_PARTS), 1, "".join(body))
        if pick.random() < 0.3:
            inner = f'<div class="{pick.choice(("container", "wrapper", "page", "row"))}">{inner}</div>'
        before, after = ("".join(other() for _ in range(pick.randint(0, 5))) for _ in range(2))
        if pick.random() < 0.2:
            after = comments() + after
        yield f"<html><head><title>{words(1, 9)}</title></head><body data-main={int(bare)}>{before}{inner}{after}</body></html>"


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    """The field trained on :func:`sample_pages`."""
    return train(sample_pages())


def extract_main_text(pages: DataFrame, model: PageModel | None = None, html_col: str = "html") -> DataFrame:
    """``pages`` with their main text: the struct ``page`` holds the row, ``main_text`` the text.

    It is empty for NULL and empty pages and for those without main text.
    """
    ship_to_executors(pages.sparkSession)
    model = model or default_model()
    kept = pages.select(F.struct(*[F.col(c) for c in pages.columns if c != html_col]).alias("page"),
                        F.col(html_col).alias("html"))

    @F.pandas_udf("string")
    def main_text(column):
        return column.map(model.main_text)

    return kept.select("page", main_text("html").alias("main_text"))
