"""Main text of web pages by tag-path ratios.

A page is read into blocks of text, each with its path of tags from the root.
Text length and punctuation are averaged per path, smoothed with the paths
beside it and fused into one score; paths that reach a share of the page's best
score hold the content, and all their blocks are kept.  So a short paragraph
stays because other paragraphs on its path are long.

Elements that declare themselves as something else than content (navigation,
forms, adverts, comments and the like, by tag, role or class) have no say and
are left out.  A class or id alone says less, as layout wrappers are named after
what stands beside the content: an element that holds the page's article, or
most of its text, is judged by its paths.  A name such as ``social-studies`` may
mean anything; its element only loses the credit of standing in an article.

Reader comments often have no telling name.  Elements of one kind that repeat
under one parent, after longer text, are taken for comments if each is signed
or their names speak of a discussion.

The paths of an article are judged together, so its short list items and table
cells stay.  On a page that marks no article, the innermost element with most of
the text on the best path takes its place.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.3

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+(?:>|\Z))"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？¿¡]")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
NOT_CONTENT = frozenset(
    "head nav aside footer form script style noscript template button select option textarea title iframe svg canvas "
    "object dialog menu xmp noembed noframes audio video".split())
NOT_CONTENT_ROLES = frozenset("navigation banner contentinfo complementary search alert dialog menu menubar form".split())
#: Parts of a class or id that tell what is no content, whatever stands beside them.
NOT_CONTENT_NAMES = frozenset(
    "advert adverts advertisement advertising adsense breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer gdpr login masthead nav navbar newsletter pager pagination replies sidebar signup sponsored toolbar topbar".split())
#: Parts that tell so alone or beside each other and words of layout.
MAYBE_NOT_CONTENT_NAMES = frozenset(
    "ad ads banner menu modal navigation notice notices popup promo promotion recommended related reply respond share sharing "
    "social sponsor subscribe subscription widget widgets".split())
LAYOUT_NAMES = frozenset(
    "area article articles bar block body bottom box button buttons col column container content form icon icons inner item items "
    "layout left link links list main media outer panel post posts right row section site slot stories text top unit wrap "
    "wrapper".split())
#: Parts that speak of readers' comments if their elements repeat.
DISCUSSION_NAMES = frozenset(
    "comment comments discussion discussions feedback guestbook opinion opinions reaction reactions reader readers replies reply "
    "response responses thread".split())
SIGNING_NAMES = frozenset("author avatar byline commenter user username".split())
#: So many elements of one kind may be comments.
FEWEST_COMMENTS = 3
ARTICLE = frozenset(["article", "main"])
#: A start tag ends these open elements, up to the nearest container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = frozenset("html body article main section div table ul ol dl td th blockquote".split())


@dataclass
class _Element:
    """An element with the numbers of the one around it, of its path and of the path of the article it is in."""

    tag: str
    above: int
    path: int
    article: int = 0
    kind: str = ""
    names: frozenset[str] = frozenset()
    aside: bool = False
    signed: bool = False


@dataclass
class Block:
    """A text, the number of its element and its characters in links."""

    element: int
    text: str
    linked: int


@dataclass
class Page:
    """Elements, blocks and tag paths in page order; a path is known by its number and stored with the path above it.

    Only the next element or path above is stored, so memory grows with the page and not with its depth."""

    elements: list[_Element] = field(default_factory=lambda: [_Element("", 0, 0)])
    blocks: list[Block] = field(default_factory=list)
    paths: list[int] = field(default_factory=lambda: [0])

    def within(self, chosen: set[int]) -> list[bool]:
        """For every element, whether it is one of these or in one."""
        flags: list[bool] = []
        for n, element in enumerate(self.elements):
            flags.append(n in chosen or n > 0 and flags[element.above])
        return flags

    def sizes(self, blocks: list[Block]) -> list[int]:
        """For every element, the length of these blocks in it."""
        sizes = [0] * len(self.elements)
        for block in blocks:
            sizes[block.element] += len(block.text)
        for n in range(len(sizes) - 1, 0, -1):
            sizes[self.elements[n].above] += sizes[n]
        return sizes


def _named(attributes: str) -> dict[str, str]:
    if len(attributes) < 4:
        return {}
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}


def _is_aside(tag: str, named: dict[str, str], inside_article: bool) -> bool:
    """Whether tag, role or style say that an element is no content."""
    if tag in NOT_CONTENT or tag == "header" and not inside_article:
        return True
    if tag in ("html", "body"):
        return False
    if "hidden" in named or named.get("aria-hidden") == "true" or named.get("role") in NOT_CONTENT_ROLES:
        return True
    return bool(re.search(r"display\s*:\s*none", named.get("style", "")))


def _name_parts(named: dict[str, str]) -> list[list[str]]:
    """The words of each class and of the id, in small letters."""
    names = f"{named.get('class', '')} {named.get('id', '')}".split()
    return [re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower().replace("_", "-").split("-") for name in names]


def _aside_name(names: list[list[str]], inside_article: bool) -> bool | None:
    """Whether class or id say that an element is no content; None if they may mean something else."""
    doubt = False
    for parts in names:
        if parts[0] in ("has", "with", "no", "without"):
            continue
        if not NOT_CONTENT_NAMES.isdisjoint(parts) or "header" in parts and not inside_article:
            return True
        if not MAYBE_NOT_CONTENT_NAMES.isdisjoint(parts):
            if all(p in MAYBE_NOT_CONTENT_NAMES or p in LAYOUT_NAMES or not p.isalpha() for p in parts):
                return True
            doubt = True
    return None if doubt else False


def read_page(page: str) -> Page:
    """All elements and blocks but those that tag, role or style exclude."""
    result = Page()
    elements, numbers = result.elements, {}
    stack = [("", 0, False)]  # tag, number of the element, whether it is left out
    opened: Counter[str] = Counter()  # tags on the stack, so that it is searched only for what is there
    pieces: list[str] = []
    linked, at = 0, 0

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            result.blocks.append(Block(place[1], text, linked))
        pieces.clear()
        linked = 0

    def push(tag: str, number: int, skipped: bool) -> None:
        stack.append((tag, number, skipped))
        opened[tag] += 1

    def pop(i: int) -> None:
        opened.subtract(e[0] for e in stack[i:])
        del stack[i:]

    def pop_to(names: set[str] | frozenset[str]) -> None:
        if not any(opened[n] for n in names):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in names:
                pop(i)
                return
            if stack[i][0] in CONTAINERS:
                return

    while at < len(page):
        match = _TOKEN.search(page, at)
        end = match.start() if match else len(page)
        place = stack[-1]
        if end > at and not place[2]:
            text = html.unescape(page[at:end])
            pieces.append(text)
            linked += len(text) if any(e[0] == "a" for e in stack[-4:]) else 0
        if not match:
            break
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            pieces.append(" ")
            continue
        if tag not in INLINE:
            finish()
        if match["close"]:
            for i in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                if stack[i][0] == tag:
                    pop(i)
                    break
                if tag in INLINE and stack[i][0] not in INLINE:
                    break
            continue
        if tag in VOID:
            continue
        if tag not in INLINE:
            pop_to(frozenset(["p"]))
            pop_to(CLOSES.get(tag, frozenset()))
        if tag in RAW:
            closing = re.compile(rf"</{tag}[^>]*>", re.IGNORECASE).search(page, at)
            at = closing.end() if closing else len(page)
            continue
        if match["attributes"].endswith("/>") and tag in ("svg", "path"):
            continue
        _, number, skipped = stack[-1]
        if skipped:
            push(tag, number, True)
            continue
        named, above = _named(match["attributes"]), elements[number]
        names = _name_parts(named) if named and tag not in ("html", "body") else []
        skipped = _is_aside(tag, named, above.article > 0)
        aside = _aside_name(names, above.article > 0)
        signed = tag in ("time", "cite", "address") or any(not SIGNING_NAMES.isdisjoint(parts) for parts in names)
        if tag in INLINE:
            above.signed |= signed
            skipped |= aside is True
        elif not skipped:
            # What may be no content has paths of its own, outside of the article and with nothing beside them.
            step = (above.path, tag, aside is None)
            path = numbers.setdefault(step, len(result.paths))
            if path == len(result.paths):
                result.paths.append(path if aside is None else above.path)
            article = 0 if aside is None else above.article or (path if tag in ARTICLE else 0)
            kind = f"{tag} {named.get('class', '')}".strip()
            elements.append(_Element(tag, number, path, article, kind, frozenset(p for parts in names for p in parts), aside is True, signed))
            number = len(elements) - 1
        push(tag, number, skipped)
    place = stack[-1]
    finish()
    return result


def _comments(page: Page) -> set[int]:
    """Elements that hold readers' comments, by their structure."""
    elements = page.elements
    sizes = page.sizes(page.blocks)
    signed, titled = ([False] * len(elements) for _ in range(2))
    groups: dict[tuple[int, str], list[int]] = defaultdict(list)
    for n in range(len(elements) - 1, 0, -1):
        element = elements[n]
        signed[n] |= element.signed
        titled[n] |= element.tag in ("h1", "h2", "h3")
        signed[element.above] |= signed[n]
        titled[element.above] |= titled[n]
        if element.tag in ("div", "li", "article", "section") and sizes[n] and (element.kind != element.tag or element.tag == "article"):
            groups[element.above, element.kind].append(n)
    found: set[int] = set()
    longest_before = [0] * (len(elements) + 1)
    for block in page.blocks:
        longest_before[block.element + 1] = max(longest_before[block.element + 1], len(block.text) - block.linked)
    for n in range(len(elements)):
        longest_before[n + 1] = max(longest_before[n + 1], longest_before[n])
    for (above, _), items in groups.items():
        if len(items) < FEWEST_COMMENTS or any(titled[n] for n in items):
            continue
        speaking = not DISCUSSION_NAMES.isdisjoint(elements[above].names | elements[items[0]].names)
        size = sum(sizes[n] for n in items)
        if (speaking or all(signed[n] for n in items)) and longest_before[items[-1]] * len(items) > size:
            # A parent with little else, such as a heading, goes as a whole.
            found.update([above] if above and (sizes[above] - size) * len(items) < size else items)
    return found


def content_blocks(page: Page) -> list[Block]:
    """The page's blocks, in order, without those in elements that are no content."""
    elements = page.elements
    comments = _comments(page)
    asides = {n for n, e in enumerate(elements) if e.aside}

    def left() -> list[Block]:
        gone = page.within(asides | comments)
        return [b for b in page.blocks if not gone[b.element]]

    found = left()
    if asides and not any(elements[b.element].article for b in found):
        n = next((n for n, e in enumerate(elements) if e.tag in ARTICLE), 0)
        while n:
            n = elements[n].above
            asides.discard(n)
        found = left()
    if asides and not any(elements[b.element].article for b in found):
        sizes = page.sizes(page.blocks)
        asides -= {n for n in asides if 2 * sizes[n] > sizes[0]}
        found = left()
    return found


def main_text(html_text: str | None, threshold: float = THRESHOLD) -> str:
    """The content blocks of a page, one per line."""
    page = read_page(html_text or "")
    found = content_blocks(page)
    paths: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    beside: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    article = {}
    for block in found:
        path = page.elements[block.element].path
        article[path] = page.elements[block.element].article
        for sums in (paths[path], beside[page.paths[path]]):
            sums[0] += max(0, len(block.text) - block.linked)
            sums[1] += len(_PUNCTUATION.findall(block.text))
            sums[2] += 1
    scores = {}
    for path, own in paths.items():
        near = beside[page.paths[path]]
        length, marks = ((own[i] / own[2] + near[i] / near[2]) / 2 for i in (0, 1))
        scores[path] = math.log1p(length) * (1 + math.log1p(marks))
    best_in = defaultdict(float)
    for path, score in scores.items():
        best_in[article[path]] = max(best_in[article[path]], score)
    least = threshold * max(scores.values(), default=0.0)
    kept = {p for p, s in scores.items() if max(s, best_in[article[p]] / 2 if article[p] else 0) >= least}
    around = 0 if any(article.values()) else _content_element(page, found, max(scores, key=scores.get, default=0))
    near_content = page.within({around} if around else set())
    return "\n".join(b.text for b in found if page.elements[b.element].path in kept
                     or near_content[b.element] and 2 * b.linked <= len(b.text))


def _content_element(page: Page, found: list[Block], path: int) -> int:
    """The innermost element with more than half of the text on a path; 0 if there is none."""
    # The element of a block itself holds nothing beside it.
    on_path = [Block(page.elements[b.element].above, b.text, 0) for b in found if page.elements[b.element].path == path]
    sizes = page.sizes(on_path)
    return max((n for n, size in enumerate(sizes) if 2 * size > sizes[0]), default=0)


def main_text_of(page: Column, threshold: float = THRESHOLD) -> Column:
    """Main text of a column of HTML pages.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by a line break.  A null or empty page, and one
    without content, gives an empty text.  Broken markup is read as far as it goes."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, threshold) for p in pages], dtype=object)

    return extract(page)


def extract_pages(pages: DataFrame, html_column: str = "html", threshold: float = THRESHOLD) -> DataFrame:
    """(page_id, url, text, n_chars) of every page; an empty table gives an empty result."""
    return pages.select("page_id", "url", main_text_of(F.col(html_column), threshold).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
