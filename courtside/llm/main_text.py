"""Take the main text out of web pages.

The content region is the maximum-scoring run of a page's words and tags: words
score positive and tags negative.  The weights come from labelled pages.  An
element's name, classes, id and role tell how much of the labelled text under
them was main text.  Where that was almost none (menus, adverts, comments), the
element is left out, also within the region.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from courtside.llm.labelled_pages import LABELLED_PAGES

BORDER = 40.0  # words that the tag of an element is worth which always holds the whole main text
INNER = 0.01  # words that any other tag costs
HOLDER = 10.0  # weight of a word in an element that tends to hold most of the main text; 1 elsewhere
LEFT_OUT, PART_OUT = -1.0, -1.5  # log odds of main text below which an element is left out; for a word within a class name

_TOKEN = re.compile(r"""<!--(?:.*?--!?>|.*\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+(?:>|\Z))|<[!?/][^>]*+(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_LABEL = re.compile(r"\bdata-(main|other)\b")
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())  # their text holds no tags
NEVER = frozenset("head template svg math button select option object audio video canvas".split())  # never hold main text
SIBLINGS = frozenset("li dt dd tr td th option p".split())  # end where the next one begins


def runs(page: str, top: Any, enter: Callable[[str, str, Any], Any]) -> Iterator[tuple[str, Any, bool, list[tuple[str, Any, Any]]]]:
    """Give each text between tags with its element's state.

    ``enter(name, attributes, parent's state)`` makes the state of an element; None skips its text.  With each
    text come whether a new block began, and the tags since the last text as (name, own state, parent's state).
    """
    stack, crossed, block, at = [("", top)], [], True, 0
    while token := _TOKEN.search(page, at):
        if token.start() > at and stack[-1][1] is not None:
            yield page[at : token.start()], stack[-1][1], block, crossed
            crossed, block = [], False
        at = token.end()
        if token[2] is None:
            continue
        name = token[2].lower()
        if name in RAW and not token[1]:
            end = re.compile(rf"</{name}\b", re.I).search(page, at)
            at = end.start() if end else len(page)
            continue
        block = block or name not in INLINE | RAW
        if token[1]:
            depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d][0] == name), 0)
            if depth:
                crossed.append((name, stack[depth][1], stack[depth - 1][1]))
                del stack[depth:]
        elif name not in VOID:
            if name not in INLINE:
                while stack[-1][0] == "p" or (stack[-1][0] == name and name in SIBLINGS):
                    stack.pop()
            parent = stack[-1][1]
            own = None if parent is None or name in NEVER else enter(name, token[3], parent)
            crossed.append((name, own, parent))
            if name not in INLINE or own != parent:
                stack.append((name, own))
    if at < len(page) and stack[-1][1] is not None:
        yield page[at:], stack[-1][1], block, crossed


def signs(name: str, attributes: str) -> list[list[str]]:
    """What tells an element's purpose: its name, and each ``.class``, id or role with the ``~words`` in it."""
    found = [] if name in INLINE else [[name]]
    for values in _NAMES.findall(attributes):
        for value in "".join(values).split():
            found.append(["." + value.lower(), *("~" + part.lower() for part in _PART.findall(value))])
    return found


@dataclass
class Weights:
    """What the labelled pages teach about an element's signs and tags."""

    odds: dict[str, float] = field(default_factory=dict)  # log odds that such an element has main text
    held: dict[str, float] = field(default_factory=dict)  # share of the page's main text in it, where that is all it has
    tag: dict[str, float] = field(default_factory=dict)  # cost in words

    def of(self, name: str, attributes: str) -> tuple[float, float]:
        """Lowest log odds and highest share among an element's signs."""
        lowest, held = 0.0, 0.0
        for whole, *parts in signs(name, attributes):
            known = self.odds[whole] if whole in self.odds else min((self.odds.get(s, 0.0) for s in parts), default=0.0)
            if whole in self.odds or known < PART_OUT:
                lowest = min(lowest, known)
            held = max(held, self.held.get(whole, 0.0))
        return lowest, held


@dataclass
class _Element:
    """An element of a labelled page with the words in it."""

    name: str
    signs: set[str]
    main: bool
    above: _Element | None
    words: list[int] = field(default_factory=lambda: [0, 0])  # other, main


def learn(pages: Iterable[str]) -> Weights:
    """Learn the weights from pages whose main text is marked by ``data-main`` and ``data-other``."""
    having, held, borders, seen, tags = Counter(), Counter(), Counter(), Counter(), Counter()
    for page in pages:
        elements = [_Element("", set(), False, None)]

        def enter(name: str, attributes: str, parent: _Element) -> _Element:
            label = _LABEL.search(attributes)
            own = {s for found in signs(name, attributes) for s in found}
            if len(own) > 1:  # the class explains the element, not its name
                own.discard(name)
            elements.append(_Element(name, own, label[1] == "main" if label else parent.main, parent))
            return elements[-1]

        for text, element, _, _ in runs(page, elements[0], enter):
            main = element.main
            while element:
                element.words[main] += len(text.split())
                element = element.above
        whole = elements[0].words[True]
        for e in elements[1:]:
            if e.above.words[True] and sum(e.words):  # in a menu, even a paragraph tells nothing about paragraphs
                tags[e.name] += 1
                borders[e.name] += e.main and not e.above.main
                for sign in e.signs:
                    seen[sign] += 1
                    having[sign] += e.words[True] > 0
                    held[sign] += e.words[True] / whole if e.main else 0
    return Weights({s: math.log((having[s] + 0.5) / (n - having[s] + 0.5)) for s, n in seen.items()},
                   {s: held[s] / n for s, n in seen.items()},
                   {name: max(INNER, BORDER * borders[name] / n) for name, n in tags.items()})


def content(page: str, weights: Weights, seen: dict) -> str:
    """The text of the best region: blocks joined by one space.

    ``seen`` remembers the weights of elements between calls.
    """
    def enter(name: str, attributes: str, parent: float) -> float | None:
        key = name, attributes if "=" in attributes else ""
        if key not in seen:
            if len(seen) > 100_000:
                seen.clear()
            seen[key] = weights.of(*key)
        odds, held = seen[key]
        if name in ("html", "body"):
            return parent
        return None if odds < LEFT_OUT else max(parent, HOLDER) if held > 0.5 else parent

    best = start = end = first = 0
    score, kept = 0.0, []
    for text, weight, block, crossed in runs(page, 1.0, enter):
        for name, _, parent in crossed:
            if parent is not None:
                score -= weights.tag.get(name, INNER) if parent == 1 else INNER
        if score <= 0:
            score, first = 0.0, len(kept)
        kept.append(" " + text if block else text)
        score += weight * len(html.unescape(text).split())
        if score > best:
            best, start, end = score, first, len(kept)
    return " ".join(html.unescape("".join(kept[start:end])).split())


@lru_cache(maxsize=1)
def default_weights() -> Weights:
    """Weights learned from the labelled pages of this package."""
    return learn(LABELLED_PAGES)


def extract(pages: DataFrame, weights: Weights | None = None) -> DataFrame:
    """Main text of each row's ``html``: page_id, url, text and n_chars (its code points).

    Character references are decoded and white space becomes one space.  A
    NULL or empty page, and one without text, gives an empty text.  Repeated rows are
    treated alike, other columns are ignored, and an empty table gives no rows.
    """
    weights = weights or default_weights()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {}
        for batch in batches:
            texts = [content(page, weights, seen) if page else "" for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    rows = pages.selectExpr("CAST(page_id AS long) page_id", "CAST(url AS string) url", "CAST(html AS string) html")
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark, root: str) -> DataFrame:
    """Main text of every row of ``{root}/pages.parquet``."""
    return extract(spark.read.parquet(f"{root}/pages.parquet"))
