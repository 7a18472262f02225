"""Main text of web pages as the maximum-scoring run of words and tags.

A page is read as a sequence of words and tags.  Every item gets a weight,
the log odds that such an item lies in the main text, learned from pages
whose markup names their main text.  One linear scan finds the contiguous
run with the highest sum.  Inside that run, elements that are never part of
an article (forms, adverts, comments of readers and the like) are left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrare.tables import read_table

# Attributes up to a tag's end.  A quote only opens a value right after "=".  No part gives back what
# it took, and an unclosed quote or tag reaches to the end of the page, so any page is read in linear time.
_ATTRIBUTES = r"""(?:[^>"'=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>]*+)|["'])*+"""
_ITEM = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|select|button|object|title)\b" + _ATTRIBUTES
    + r"(?:>|\Z).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)(" + _ATTRIBUTES + r")(?:>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"|[^<]+|<", re.S | re.I)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s>]++)))?""")
_NO_DISPLAY = re.compile(r"(?:^|;)\s*display\s*:\s*none\b")

# Elements that end a run of running text; others stand inside a line.
BLOCKS = frozenset("""address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option
p pre search section summary table tbody td tfoot th thead tr ul""".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that never hold main text, and words in class, id or role with the same meaning.
OUTSIDE = frozenset("nav footer aside form menu dialog header search head".split())
OUTSIDE_NAMES = frozenset("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies disqus footer form gdpr menu nav navbar navigation newsletter notice
popup promo promoted related responses search share sharing sidebar signup social sponsor sponsored subscribe
toolbar widget""".split())
# Parts of a name that tell how a page is laid out or what it allows: "no-sidebar", "comments-open".
LAYOUT_NAMES = frozenset("""closed disabled enabled free has have hidden hide layout no non not off on open page show
template theme visible with without""".split())
# A header inside the main text holds its headline.
MAIN = frozenset(("article", "main"))
_MAIN_TAG = re.compile(r"<(?:article|main)\b", re.I)
_KNOWN_TAGS = BLOCKS | EMPTY | frozenset("a abbr b cite code em font i label mark q s small span strong sub sup time u".split())
_NO_CLOSE = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
             "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
# What one page may add at most to the weight of one kind of item.
_PRIOR = 1.0
# In a marked main text every word weighs at least the first, and a tag the second: no markup parts it.
_MARKED_WORD, _MARKED_TAG = 1.0, -1e-6


@lru_cache(10_000)
def names_outside(name: str) -> bool:
    """Whether a single class, id or role names something that never holds main text."""
    parts = set(re.split(r"[^a-z]+", name.lower()))
    return bool(parts & OUTSIDE_NAMES) and not parts & LAYOUT_NAMES


def read_attributes(attributes: str, main: bool = False) -> tuple[bool, bool]:
    """Whether a tag's attributes hide its element, and whether they name it as outside the main text.

    Inside a marked main text only a class or role that is such a name as a whole
    counts: ids there are often made from headings, as in ``id="related-work"``.
    """
    hidden = named = False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if main and name in ("class", "role"):
            named = named or not OUTSIDE_NAMES.isdisjoint(value.lower().split())
        elif not main and name in ("class", "id", "role"):
            named = named or any(map(names_outside, value.split()))
        elif name == "hidden" or name == "aria-hidden" and value.strip().lower() == "true":
            hidden = True
        elif name == "style":
            hidden = hidden or bool(_NO_DISPLAY.search(value.lower()))
    return hidden, named


class OpenElements(list):
    """The elements around the present place, outermost first, as tuples that start with their name."""

    def __init__(self):
        super().__init__()
        self.names = Counter()

    def open(self, element: tuple) -> None:
        self.append(element)
        self.names[element[0]] += 1

    def close(self, tag: str) -> None:
        """End the innermost element of that name and all in it; nothing if none is open."""
        while self.names[tag]:
            name = self.pop()[0]
            self.names[name] -= 1
            if name == tag:
                break

    def close_before(self, tag: str) -> None:
        """End the elements that the start of ``tag`` ends, as a list item ends the one before it."""
        while self and self[-1][0] in _NO_CLOSE.get(tag, ()):
            self.names[self.pop()[0]] -= 1


def _around_main(page: str) -> set[int]:
    """Where the tags of the first marked main text and of the elements around it begin."""
    stack = OpenElements()  # name, where its tag begins
    for item in _ITEM.finditer(page) if _MAIN_TAG.search(page) else ():
        tag = (item[3] or "").lower()
        if item[2]:
            stack.close(tag)
        elif tag in MAIN:
            return {item.start(), *(at for _, at in stack)}
        elif tag and tag not in EMPTY and not item[4].endswith("/"):
            stack.close_before(tag)
            stack.open((tag, item.start()))
    return set()


def page_items(page: str) -> Iterator[tuple[str, str, bool, bool]]:
    """(kind, text, outside, main) of every piece of text and every tag, in order.

    ``kind`` names a tag, or the surroundings of a text; ``text`` is empty for
    tags that do not end a line.  ``outside`` tells that an enclosing element
    never holds main text, ``main`` that one is marked as the main text.  The
    page's body, <main>, and the first marked text with all around it are never
    outside by their names; further articles may be, as readers' comments are.
    """
    around_main = None
    stack = OpenElements()  # name, kind of its text, outside, main
    for item in _ITEM.finditer(page):
        raw, closes, tag = item[0], item[2], item[3]
        name, around, outside, main = stack[-1] if stack else ("", "text", False, False)
        if tag:
            tag = tag.lower()
            kind = tag if tag in _KNOWN_TAGS else "other"
            piece = f"<{kind}>", "\n" if tag in BLOCKS else ""
            if closes:
                yield *piece, outside, main
                stack.close(tag)
            elif tag not in EMPTY and not item[4].endswith("/"):
                stack.close_before(tag)
                _, around, outside, main = stack[-1] if stack else ("", "text", False, False)
                hidden, named = read_attributes(item[4], main) if item[4] else (False, False)
                if named:
                    around_main = _around_main(page) if around_main is None else around_main
                    named = tag != "main" and item.start() not in around_main
                shut = (tag in OUTSIDE and not (tag == "header" and main)) or (
                    tag not in ("html", "body") and (hidden or named))
                if shut or tag in BLOCKS:
                    around = f"in {'boilerplate' if shut or outside else kind}"
                yield *piece, outside or shut, main
                stack.open((tag, around, outside or shut, main or tag in MAIN))
            else:
                yield *piece, outside, main
        elif item[1]:
            yield f"<{item[1].lower()}>", "", outside, main
        elif raw[0] != "<" or raw == "<":
            yield around, html.unescape(raw), outside, main


def count_items(page: str) -> tuple[Counter, Counter]:
    """Items inside and outside the main text, for a page that marks it; words count singly."""
    inside, beyond = Counter(), Counter()
    for kind, text, outside, main in page_items(page):
        (inside if main and not outside else beyond)[kind] += 1 if kind[0] == "<" else len(text.split())
    return (inside, beyond) if inside else (inside, Counter())


def fit_weights(pages: DataFrame) -> dict[str, float]:
    """Weight of every kind of item, counted over all pages that mark their main text.

    Words weigh at most 3 and at least -3.  Tags are scored like words but
    never above zero, so that markup alone cannot extend the main text.
    The kinds are those of the known elements: a small table at any size.
    """
    def counted(batches):
        inside, beyond = Counter(), Counter()
        for batch in batches:
            for page in batch.column(0):
                found = count_items(page.as_py() or "")
                inside.update(found[0])
                beyond.update(found[1])
        kinds = sorted(set(inside) | set(beyond))
        yield pa.RecordBatch.from_pydict(
            {"kind": pa.array(kinds, pa.string()), "inside": pa.array([inside[k] for k in kinds], pa.int64()),
             "beyond": pa.array([beyond[k] for k in kinds], pa.int64())})

    counts = pages.select("html").mapInArrow(counted, "kind string, inside long, beyond long")
    rows = counts.groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("beyond").alias("beyond")).collect()
    weights = {}
    for row in rows:
        odds = max(-3.0, min(3.0, math.log((row.inside + _PRIOR) / (row.beyond + _PRIOR))))
        weights[row.kind] = min(-0.1, odds) if row.kind[0] == "<" else odds
    return weights


def main_text(page: str, weights: dict[str, float]) -> str:
    """Text of the best contiguous run: blocks joined by one space, references decoded.

    Elements that never hold main text are left out of the run, so their length
    does not part the text around them.  On a page that marks its main text they
    do so outside the mark, and nothing inside the mark parts the text.
    """
    items = list(page_items(page))
    marked = any(main for *_, main in items)
    best, best_run, total, start = 0.0, (0, 0), 0.0, 0
    for at, (kind, text, outside, main) in enumerate(items):
        if outside and (main or not marked):
            continue
        if kind[0] == "<":
            total += _MARKED_TAG if main else weights.get(kind, -0.5)
        elif main:
            total += len(text.split()) * max(_MARKED_WORD, weights.get(kind, _MARKED_WORD))
        else:
            total += len(text.split()) * (weights.get(kind, 1.0) if not outside else min(-1.0, weights.get(kind, -1.0)))
        if total <= 0:
            total, start = 0.0, at + 1
        elif total > best:
            best, best_run = total, (start, at + 1)
    kept = (text for kind, text, outside, _ in items[slice(*best_run)] if kind[0] == "<" or not outside)
    return " ".join("".join(kept).split())


def extract_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """page_id, url and the main text of every page.

    A null or empty page, and one without any text, gives an empty text.
    Pages that are repeated are read alike; columns beyond the three are dropped.
    """
    def extracted(batches):
        for batch in batches:
            texts = [main_text(page.as_py() or "", weights) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        extracted, "page_id long, url string, text string")


def page_text_job(spark, data_dir: str) -> DataFrame:
    """Main text of every page, with weights learned from the same pages."""
    pages = read_table(spark, data_dir, "pages")
    return extract_text(pages, fit_weights(pages)).withColumn("n_chars", F.length("text").cast("long"))
