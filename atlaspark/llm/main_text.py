"""Main text of web pages by line-block distribution.

A page is stripped to its text blocks in page order. Text of menus, headers,
footers, sidebars, notices, adverts, forms and reader comments counts as
nothing, so the summed text length over a sliding window of blocks stays low
around the article and surges where it starts. The text between the surge and
the dive that follows it is kept whole. The strongest run of text is kept however
short it is, and so is all other text in the element that holds it. Where article
elements hold the strongest surge of a page, their text is the article's, and no other.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from atlaspark.sources.tables import load

#: Blocks in a sliding window.
WINDOW = 3
#: Beside the strongest run and its element, a run of blocks counts as article text if one of its windows holds so many characters.
SURGE_CHARS = 80

# Where markup starts: a comment, a start or end tag with its name, or a declaration.
_MARKUP = re.compile(r"<(?:(!--)|(/?)([a-z][a-z0-9:-]*)|[!?/])", re.I)
# The rest of a tag. A quote opens only right after an equals sign; elsewhere, and if it is never closed, it is a plain character.
_ATTRIBUTES = re.compile(r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
# Elements whose content is no text of the page.
HIDDEN = frozenset("script style template noscript svg iframe textarea title".split())
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

# Elements whose text runs on in the block around them; every other tag ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements that never hold article text.
OUTSIDE = frozenset("nav footer aside button select menu dialog head".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold the article, unless text elsewhere surges higher: they may be mere teasers.
ARTICLE = frozenset("article main".split())
# Whole names in class, id and role values that mark text around an article.
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs contentinfo cookie cookies footer masthead menu "
    "nav navbar navigation newsletter notice popup promo promoted related share sharing sidebar social sponsor sponsored subscribe widget "
    "ad-banner ad-box ad-container ad-slot ad-unit ad-wrapper cookie-banner cookie-bar cookie-consent cookie-notice footer-widgets main-menu "
    "main-nav main-navigation nav-bar nav-links nav-menu newsletter-signup page-footer post-navigation related-articles related-links "
    "related-posts share-buttons share-links sharing-buttons side-bar sidebar-left sidebar-right site-footer site-navigation social-icons "
    "social-links social-share top-nav widget-area".split()
)
# The same for readers' comments, which may be longer than the article.
COMMENT_NAMES = frozenset("comment comments comment-body comment-form comment-list comments-area comments-section disqus disqus_thread respond".split())
# Elements whose end tag may be left out, and the open ones that each of them ends.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
# Elements that may stand inside a paragraph without ending it, and those that what is inside cannot end.
IN_PARAGRAPH = INLINE | frozenset("area audio button canvas embed input link map meta meter object output param picture progress select source track video".split())
HOLDERS = frozenset("ul ol menu dl table select button object".split())


def _names(attributes: str) -> set[str]:
    """The names in class, id and role values, in lower case."""
    if "=" not in attributes:
        return set()
    return {name for value in _NAMED.findall(attributes) for name in value.strip("\"'").lower().split()}


@dataclass(slots=True)
class Element:
    """An element that holds blocks; outside and article are taken over from what holds it.

    ``named`` and ``commented`` say whether its own names mark text around an article, and readers' comments.
    """

    parent: int
    tag: str = ""
    outside: bool = False
    article: bool = False
    named: bool = False
    commented: bool = False


def _apply_names(blocks: list[tuple[str, int]], elements: list[Element]) -> None:
    """Set elements outside by their names, except those that hold the article or most of the page's text.

    Blocks weigh by the square of their length, as menus have many short ones. An
    element of few blocks holds most only where no other text is left, so that an advert does not
    outweigh a short article. Comments may well be most of a page; their name fails
    only where they hold the page's article elements too, or all of its text.
    """
    if not any(element.named or element.commented for element in elements):
        return
    weight, count, articles, marked = ([0] * len(elements) for _ in range(4))
    for text, own in blocks:
        if not elements[own].outside:
            weight[own] += len(text) ** 2
            count[own] += 1
            marked[own] += len(text) ** 2 * elements[own].article
    for i in range(len(elements) - 1, 0, -1):  # what is inside an element comes after it
        articles[i] += elements[i].tag in ARTICLE
        for sums in (weight, count, articles, marked):
            sums[elements[i].parent] += sums[i]
    for i, element in enumerate(elements):
        most = 2 * weight[i] > weight[0]
        alone = articles[i] == articles[0]  # no article element elsewhere
        if element.commented:
            holds = most and alone and (articles[i] > 0 or weight[i] == weight[0])
        else:
            holds = (articles[i] and 2 * marked[i] > marked[0]) or (most and (count[i] >= WINDOW or (alone and weight[i] == weight[0])))
        element.outside |= elements[element.parent].outside or ((element.named or element.commented) and not holds)


def markup(html: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """(start, end, tag, whether it ends an element, attributes) of all markup; comments, declarations and hidden elements have no tag."""
    at, quoted = 0, True
    while found := _MARKUP.search(html, at):
        start, at, tag = found.start(), found.end(), (found[3] or "").lower()
        if found[1]:
            close = html.find("-->", at)
            at = len(html) if close < 0 else close + 3
            yield start, at, "", False, ""
            continue
        rest = _ATTRIBUTES.match(html, at) if tag and quoted else None
        quoted = quoted and (rest is not None or not tag)  # once quotes hide the end of a tag, they count no more
        close = rest.end() - 1 if rest else html.find(">", at)
        if close < 0:
            return  # no tag is closed from here on
        attributes, at = html[at:close], close + 1
        if tag in HIDDEN and not found[2]:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at, tag = end.end() if end else len(html), ""
        yield start, at, tag, bool(found[2]), attributes


class OpenTags:
    """The open elements from the page inwards, each with the one around it, and where each tag is open."""

    def __init__(self):
        self.stack: list[tuple[str, int]] = []
        self.depths: dict[str, list[int]] = {}

    def push(self, tag: str, around: int) -> None:
        self.depths.setdefault(tag, []).append(len(self.stack))
        self.stack.append((tag, around))

    def last(self, tag: str) -> int:
        """How deep the innermost open element of a tag is, or -1."""
        return self.depths[tag][-1] if self.depths.get(tag) else -1

    def close(self, depth: int) -> int:
        """Close all elements from a depth on; returns the element around them."""
        while len(self.stack) > depth:
            tag, around = self.stack.pop()
            self.depths[tag].pop()
        return around

    def first_after(self, tags: tuple[str, ...], holder: int) -> int:
        """The outermost open element of some tags inside a depth, or -1."""
        found = [own[at] for tag in tags if (own := self.depths.get(tag)) and (at := bisect_right(own, holder)) < len(own)]
        return min(found, default=-1)


def text_blocks(html: str) -> tuple[list[tuple[str, int]], list[Element]]:
    """The non-empty blocks in page order, each with the position of its element, and the elements; the first is the page."""
    blocks: list[tuple[str, int]] = []
    elements = [Element(0)]
    open_tags = OpenTags()
    parts: list[str] = []
    here = at = 0

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((text, here))
        parts.clear()

    for start, end, tag, ends, attributes in markup(html):
        parts.append(html[at:start])
        at = end
        if not tag:
            continue
        names = set() if ends or tag in VOID or tag in ("body", "html") else _names(attributes)
        named, commented = not OUTSIDE_NAMES.isdisjoint(names), not COMMENT_NAMES.isdisjoint(names)
        named |= tag == "form"  # some pages stand in a form as a whole
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            if not ends and not named and not commented:
                continue
            if ends and open_tags.last(tag) < 0:
                continue
        end_block()
        if ends:
            if open_tags.last(tag) >= 0:
                here = open_tags.close(open_tags.last(tag))
            continue
        ended = ENDS.get(tag, ()) if tag in IN_PARAGRAPH else ("p", *ENDS.get(tag, ()))
        if ended:
            depth = open_tags.first_after(ended, max(map(open_tags.last, HOLDERS)))
            if depth >= 0:
                here = open_tags.close(depth)
        if tag in VOID or attributes.endswith("/"):
            continue
        open_tags.push(tag, here)
        around = elements[here]
        outside = tag in OUTSIDE or (tag == "header" and not around.article)  # a header inside an article is the article's own
        if outside or named or commented or not (tag == "p" or tag in ENDS):
            elements.append(Element(here, tag, around.outside or outside, around.article or tag in ARTICLE, named, commented))
            here = len(elements) - 1
    parts.append(html[at:])
    end_block()
    _apply_names(blocks, elements)
    return blocks, elements


def _last_inside(elements: list[Element]) -> list[int]:
    """The last element inside each one; those between are all inside it too."""
    last = list(range(len(elements)))
    for i in range(len(elements) - 1, 0, -1):
        last[elements[i].parent] = max(last[elements[i].parent], last[i])
    return last


def main_text(html: str | None) -> str:
    """The article's blocks, joined by two newlines; empty if the page has none (or is null)."""
    blocks, elements = text_blocks(html or "")
    sizes = np.array([0 if elements[own].outside else len(text) for text, own in blocks], np.int64)
    if not sizes.any():
        return ""
    # Sum over the window of blocks that starts at each block, and at each place before the first.
    window = np.ones(WINDOW, np.int64)
    sums = np.convolve(sizes, window)
    marked = np.array([elements[own].article for _, own in blocks])
    if (sizes * marked).any() and np.convolve(sizes * marked, window).max() >= np.convolve(sizes * ~marked, window).max():
        return "\n\n".join(text for (text, _), size in zip(blocks, sizes * marked) if size)
    filled = np.flatnonzero(np.diff(np.concatenate([[0], sums > 0, [0]])))
    # The sums rise from zero at a surge and are back at the dive.
    runs = [([i for i in range(surge, dive - WINDOW + 1) if sizes[i]], sums[surge:dive].max()) for surge, dive in zip(filled[::2], filled[1::2])]
    strongest = max(runs, key=lambda run: run[1])[0]
    last = _last_inside(elements)
    own = [blocks[i][1] for i in strongest]
    container = min(own)  # the innermost element around all of them
    while last[container] < max(own):
        container = elements[container].parent
    kept = []
    for run, strength in runs:
        if run is strongest or strength >= SURGE_CHARS:
            kept += run
        else:
            kept += [i for i in run if container <= blocks[i][1] <= last[container]]
    return "\n\n".join(blocks[i][0] for i in kept)


@F.arrow_udf(StringType())
def main_text_of(html: pa.Array) -> pa.Array:
    return pa.array([main_text(page) for page in html.to_pylist()], pa.string())


def extract_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page, with its length in code points."""
    pages = load(spark, base_dir, "pages").select("page_id", "url", main_text_of("html").alias("text"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
