"""The main text of web pages, selected by tag-path ratios.

A *tag path* is the chain of block elements, with their classes, from the root to a block of text.
An article's blocks share few paths, with much text and punctuation, and the rest of a page doesn't.
So text and punctuation are summed per path, fused into one score, smoothed over nearby paths and
held against a threshold. See Wu et al., "Web news extraction via path ratios" (2013).

What the markup declares to be no content, such as ``<nav>`` or ``class="ad"``, takes no part.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmill.llm.corpus import text_or_empty

# HTML elements by their part in a page.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE = _HEADINGS | frozenset(
    """p pre blockquote address ul ol li dl dt dd table caption thead tbody tfoot tr th td figure
    figcaption hgroup summary hr""".split()
)
_CONTAINERS = frozenset(
    """div section article main header footer nav aside form fieldset dialog menu details
    center""".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    """nav header footer aside form dialog menu button select label svg canvas object video audio
    template""".split()
)
# The open elements that a new one ends, besides a paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or role that name the furniture of a page.
_BOILERPLATE_KEYWORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead footer
    contentinfo sidebar complementary related share sharing social newsletter subscribe notice
    cookie cookies consent banner popup modal dialog alert ad ads advert adverts advertisement
    advertising promo sponsor sponsored comment comments replies""".split()
)
# Words in a class or id that name an article. All of its parts then count as one.
_ARTICLE_KEYWORDS = frozenset("article post entry story".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\b[^>]*>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
    | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile(r"(?<!\S)\S*?\b(?:has|with|no|tag|category)[-_]\S*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")
_PUNCTUATION = re.compile("[.,;:!?…、。，；：！？،؟।]")

# The share of a score that passes from a path to the next: into or out of a container, and
# across the border of the page's top level or of its declared article.
_CONTAINER_COUPLING = 0.35
_BOUNDARY_COUPLING = 0.1


def extract_main_text(pages: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Add or replace ``text``: the article in each row's ``html``, and ``n_chars``, its length.

    A path is content if its smoothed score reaches ``threshold`` times the page's best, so ties all
    stay. Character references are decoded, white space within a block becomes one space, and blocks
    are joined in page order by an empty line. Markup may be broken, cut off or nested to any depth.
    A page that is null, empty or without content gives the empty text. Each row is judged alone.
    """

    @F.arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        decoded = (source.as_py().decode("utf-8-sig", "replace") for source in sources)
        return pa.array(
            [main_text(source, threshold) for source in decoded], pa.string()
        )

    # Marked so, the function isn't copied into a caller's filters and run twice.
    text = extract.asNondeterministic()(text_or_empty("html").cast("binary"))
    return pages.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def main_text(source: str, threshold: float = 0.3) -> str:
    """The main text of one page."""
    page = _Page(source)
    scores = _smooth_scores(page.paths)
    best = max((scores[number] for number, _ in page.blocks), default=0.0)
    kept, follows = [], False
    for number, text in reversed(page.blocks):
        path = page.paths[number]
        is_content = (
            scores[number] >= threshold * best and 2 * path.linked <= path.length
        )
        # A heading belongs to what follows it, wherever it stands in the tree.
        if follows := is_content or (follows and path.tag in _HEADINGS):
            kept.append(text)
    return "\n\n".join(reversed(kept))


@dataclass
class _TagPath:
    """The last step of a tag path, and the sums over the blocks of text that end there."""

    parent: int
    tag: str
    coupling: float = 0.0
    in_article: bool = False
    # Whether the path goes through ``<article>`` or ``<main>``.
    is_declared: bool = False
    blocks: int = 0
    length: int = 0
    linked: int = 0
    punctuation: int = 0

    def fused(self) -> float:
        """Text and punctuation, each the geometric mean of its total and its ratio per block."""
        return (
            (self.length - self.linked) * (self.punctuation + 1) / max(self.blocks, 1)
        )


class _Element(NamedTuple):
    """An open element, and what holds for the text inside it."""

    tag: str
    path: int = 0
    is_link: bool = False
    is_furniture: bool = False
    is_article_header: bool = False


class _Page:
    """A page as its tag paths, parents first, and its blocks of text with their path's number."""

    def __init__(self, source: str):
        self.paths = [_TagPath(0, "")]
        self.blocks: list[tuple[int, str]] = []
        self._numbers: dict[tuple, int] = {}
        self._open = [_Element("")]
        self._open_tags = Counter()
        self._pieces, self._linked = [], 0

        done = 0
        for markup in _MARKUP.finditer(source):
            self._add_text(source[done : markup.start()])
            done = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag == "br":
                self._add_text(" ")
            elif markup["end"]:
                self._close(tag)
            elif tag not in ("", "html", "head", "body"):
                self._start(tag, markup["attributes"])
        self._add_text(source[done:])
        self._end_block()

    def _add_text(self, raw: str) -> None:
        element = self._open[-1]
        if raw and not element.is_furniture and not element.is_article_header:
            self._pieces.append(html.unescape(_OVERLONG_CHAR_REFERENCE.sub("�", raw)))
            self._linked += element.is_link * len(" ".join(self._pieces[-1].split()))

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            number = self._open[-1].path
            self.blocks.append((number, text))
            path = self.paths[number]
            path.blocks += 1
            path.length += len(text)
            path.linked += self._linked
            path.punctuation += len(_PUNCTUATION.findall(text))
        self._pieces, self._linked = [], 0

    def _start(self, tag: str, written: str) -> None:
        is_block = tag in _PROSE or tag in _CONTAINERS
        if is_block:
            self._end_block()
            ended = {
                "p",
                *_IMPLICITLY_CLOSED_BY.get(tag, ()),
                *(_HEADINGS if tag in _PROSE else ()),
            }
            while (nearest := self.paths[self._open[-1].path].tag) in ended:
                self._close(nearest)
        closes_itself = written == "/" or written.endswith(('"/', "'/", " /"))
        if tag in _VOID or (closes_itself and not is_block):
            return

        pairs = _ATTRIBUTE.findall(written)
        attributes = {name.lower(): value.strip("\"'") for name, value in pairs}
        outer = self._open[-1]
        within = self.paths[outer.path]
        marks = _boilerplate_markers(tag, attributes)
        # Of an article's own header, only the headings are content.
        is_header = marks == {"header"} and (within.in_article or within.is_declared)
        element = _Element(
            tag,
            self._path_to(tag, attributes) if is_block else outer.path,
            outer.is_link or (tag == "a" and "href" in attributes),
            tag != "main" and (outer.is_furniture or (bool(marks) and not is_header)),
            tag not in _HEADINGS and (outer.is_article_header or is_header),
        )
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        is_block = tag in _PROSE or tag in _CONTAINERS
        while self._open_tags[tag]:
            if self._open[-1].path != self._open[-2].path:
                if not is_block:
                    return
                self._end_block()
            closed = self._open.pop().tag
            self._open_tags[closed] -= 1
            if closed == tag:
                return

    def _path_to(self, tag: str, attributes: dict[str, str]) -> int:
        parent = self._open[-1].path
        words = _NAME_PART.findall(attributes.get("class") or attributes.get("id", ""))
        step = (parent, tag, *words)
        if step not in self._numbers:
            above = self.paths[parent]
            declares = tag in ("article", "main")
            if declares or (parent == 0 and tag not in _PROSE):
                coupling = _BOUNDARY_COUPLING
            elif (
                tag in _PROSE
                or above.in_article
                or (tag == "section" and above.is_declared)
            ):
                coupling = 1.0
            else:
                coupling = _CONTAINER_COUPLING
            in_article = above.in_article or not _ARTICLE_KEYWORDS.isdisjoint(
                map(str.lower, [tag, *words])
            )
            is_declared = above.is_declared or declares
            self._numbers[step] = len(self.paths)
            self.paths.append(_TagPath(parent, tag, coupling, in_article, is_declared))
        return self._numbers[step]


def _boilerplate_markers(tag: str, attributes: dict[str, str]) -> set[str]:
    """The reasons, if any, to take an element for something other than content."""
    marks = {tag} & _NON_CONTENT_TAGS
    if "hidden" in attributes or _INVISIBLE.search(attributes.get("style", "")):
        marks.add("hidden")
    # The id of a heading tells its topic, and a class like "has-sidebar" tells of other elements.
    naming = ("class", "role") if tag in _HEADINGS else ("class", "role", "id")
    names = _STATE_CLASS.sub("", " ".join(attributes.get(name, "") for name in naming))
    return marks | _BOILERPLATE_KEYWORDS.intersection(
        map(str.lower, _NAME_PART.findall(names))
    )


def _smooth_scores(paths: list[_TagPath]) -> list[float]:
    """Each path's fused score plus all the others', damped by the couplings on the way."""
    outside = (
        _BOUNDARY_COUPLING**2
        if any(path.is_declared and path.blocks for path in paths)
        else 1.0
    )
    scores = [path.fused() * (1.0 if path.is_declared else outside) for path in paths]
    for number in range(len(paths) - 1, 0, -1):
        scores[paths[number].parent] += paths[number].coupling * scores[number]
    for number, path in enumerate(paths[1:], 1):
        scores[number] += path.coupling * (
            scores[path.parent] - path.coupling * scores[number]
        )
    return scores
