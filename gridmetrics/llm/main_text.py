"""The main text of web pages, found by scoring the element tree.

Each block of text gives points for its length and its commas to the elements around
it: all to its container, half to the next one, a third to the one after.  Text inside
links counts against an element.  The element with the most points is the article; of
the elements beside it, those that score well too belong to it, and so do single texts
beside it that read as running text, unless the page marks the article itself.  Parts
that by tag or name are no article text (menus, forms, adverts, comments and the like) don't count,
unless the page would lose its running text with them.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.llm.words import slices

# Elements that are no article text, whatever they hold.
SKIPPED = frozenset("head nav header footer aside form menu dialog button select template svg iframe object canvas audio video noscript".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp noembed noframes".split())
# Elements that start a new block of text.
BLOCKS = SKIPPED | frozenset("""
    html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption table caption
    thead tbody tfoot tr td th address details summary fieldset hr center""".split())
# Elements that hold one text; their points go to the element around them.
TEXTS = frozenset("p pre blockquote li td".split())
EMPTY = frozenset("hr br img input meta link area base col embed source track wbr".split())
# A new element closes an open one of its group, unless a parent listed beside it lies between.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
# Parts of a class, id or role name that mark what stands around an article.
AROUND = re.compile(
    r"ad|ads|advert\w*|adbox|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|pagination|pager|sidebar\w*|aside|widgets?|"
    r"footer|foot|header|masthead|topbar|toolbar|comments?|commentlist|replies|disqus\w*|respond|cookies?|consent|gdpr|notices?|alerts?|popup|modal|overlay|"
    r"newsletter|subscribe|signup|login|share|sharing|social|related|recommend\w*|complementary|contentinfo|navigation|search|form|hidden|skip")
ARTICLE = re.compile(r"article|articlebody|post|entry|story|main|content|maincontent|body|text")
# Parts that say nothing by themselves.  A name with any other part, such as an address or a tag, marks nothing.
NEUTRAL = re.compile(
    r"\d*|articles|posts|stories|site|page|global|primary|secondary|top|bottom|left|right|side|upper|lower|inner|outer|sticky|fixed|floating|mobile|desktop|"
    r"small|large|first|last|box|boxes|bar|list|items?|links?|buttons?|icons?|area|block|section|panel|pane|row|col|column|wrap|wrapper|container|holder|"
    r"group|region|zone|slot|unit|title|message|media|js")

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
LAYOUT = re.compile(r"(?:has|with|without|no)[-_]", re.I)  # "has-sidebar" says what stands beside
NAME_PARTS = re.compile(r"[-_:]+|(?<=[a-z])(?=[A-Z])")

SHARES = (1.0, 0.5, 1 / 3)
BESIDE = 0.2  # share of the best score that an element beside the article needs
# A single text beside the article needs this length or as many commas.
RUNNING_CHARS, RUNNING_COMMAS = 80, 2


def _marks(names: str) -> tuple[bool, bool]:
    """Whether any whole name marks an element as standing around an article, and whether any marks an article."""
    around = article = False
    for name in names.split():
        if LAYOUT.match(name):
            continue
        parts = [p.lower() for p in NAME_PARTS.split(name)]
        known = [bool(AROUND.fullmatch(p)) for p in parts]
        if any(known):
            around |= all(k or ARTICLE.fullmatch(p) or NEUTRAL.fullmatch(p) for k, p in zip(known, parts))
        else:
            article |= any(ARTICLE.fullmatch(p) for p in parts)
    return around, article


def _is_running(text: str, linked: int) -> bool:
    return linked < 0.25 * len(text) and (len(text) >= RUNNING_CHARS or text.count(",") >= RUNNING_COMMAS)


class _Element:
    __slots__ = ("tag", "parent", "points", "chars", "linked", "links", "running", "removed", "around", "article", "skipped")

    def __init__(self, tag: str, parent: _Element | None, attributes: str) -> None:
        self.tag, self.parent = tag, parent
        self.points, self.chars, self.linked, self.links, self.running = 0.0, 0, 0, 0, 0
        values = {n.lower(): v.strip("\"'") for n, v in ATTRIBUTE.findall(attributes)} if attributes else {}
        around, article = _marks(" ".join(values.get(n, "") for n in ("class", "id", "role"))) if values else (False, False)
        hidden = "hidden" in values or values.get("aria-hidden", "").lower() == "true" or "display:none" in re.sub(r"\s", "", values.get("style", "").lower())
        self.article = article or tag in ("article", "main")
        self.around = around and tag not in ("html", "body", "article", "main")
        # removed: no article text for sure; skipped: that, or around the article by its name
        self.removed = bool(parent and parent.removed) or tag in SKIPPED or hidden
        self.skipped = False

    def score(self) -> float:
        return self.points * (1.5 if self.article else 1.0) * (1 - self.linked / self.chars) if self.chars else 0.0


def _blocks(page: str) -> tuple[list[_Element], list[tuple[_Element, str, int, int]]]:
    """All elements, outer ones first, and all blocks of text with their element, the characters inside
    links and the number of links, in page order."""
    top = _Element("html", None, "")
    elements, stack, open_tags = [top], [top], {}
    blocks: list[tuple[_Element, str, int, int]] = []
    pieces: list[str] = []
    in_link = linked = links = 0
    at = 0

    def end_block() -> None:
        nonlocal linked, links
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            blocks.append((stack[-1], text, min(linked, len(text)), links))
        linked = links = 0

    def pop(tags: set[str], upto: set[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in upto:
                return
            if stack[i].tag in tags:
                for element in stack[i:]:
                    open_tags[element.tag] -= 1
                del stack[i:]
                return

    while True:
        match = TOKEN.search(page, at)
        text = html.unescape(page[at:match.start() if match else len(page)])
        pieces.append(text)
        if in_link:
            linked += len(text.strip())
        if match is None:
            end_block()
            return elements, blocks
        at = match.end()
        closing, tag, attributes = (match[1], match[2], match[3]) if match[2] else (match[4], match[5], match[6])
        if not tag:
            continue
        tag = tag.lower()
        if tag in RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>|\Z", re.I).search(page, at)
            at = end.end()
        elif tag == "a":
            in_link = not closing
            links += in_link
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCKS:
            end_block()
            in_link = 0
            if closing:
                if open_tags.get(tag):
                    pop({tag}, set())
            else:
                if open_tags.get("p"):
                    pop({"p"}, {"table"})
                if tag in CLOSES:
                    pop(*CLOSES[tag])
                if tag not in EMPTY and tag not in ("html", "body"):
                    elements.append(_Element(tag, stack[-1], attributes))
                    stack.append(elements[-1])
                    open_tags[tag] = open_tags.get(tag, 0) + 1


def _skip_surroundings(elements: list[_Element], blocks: list[tuple[_Element, str, int, int]]) -> None:
    """Skip elements that are named as standing around the article.

    Names can mislead.  An element that is also named as an article and holds most of the page's
    running text stays; so does, where all running text would go and nothing is marked as the article,
    the element that holds most of it."""
    for element, text, linked, _ in blocks:
        if not element.removed and _is_running(text, linked):
            while element is not None:
                element.running += len(text)
                element = element.parent
    for e in elements:
        e.around = e.around and not (e.article and 2 * e.running > elements[0].running)

    def skip() -> None:
        for e in elements:
            e.skipped = e.removed or e.around or bool(e.parent and e.parent.skipped)

    def in_article(element: _Element | None) -> bool:
        while element is not None and not element.article:
            element = element.parent
        return element is not None

    skip()
    if elements[0].running and not any(_is_running(t, linked) or in_article(e) for e, t, linked, _ in blocks if not e.skipped):
        max((e for e in elements if e.around), key=lambda e: e.running).around = False
        skip()


def _give_points(blocks: list[tuple[_Element, str, int, int]]) -> None:
    for element, text, linked, links in blocks:
        points = (1 + min(len(text) / 100, 3) + text.count(",")) * (1 - linked / len(text))
        holder = element.parent if element.tag in TEXTS and element.parent else element
        for share in SHARES:
            holder.points += points * share
            holder = holder.parent
            if holder is None:
                break
        while element is not None:
            element.chars += len(text)
            element.linked += linked
            element.links += links
            element = element.parent


def _is_menu(element: _Element) -> bool:
    """A list or table that is little but several links."""
    return element.tag in ("ul", "ol", "dl", "table", "div", "section") and element.links >= 3 and element.linked > 0.8 * element.chars


def main_text(page: str) -> str:
    """The article of an HTML page: its blocks in page order, joined by an empty line."""
    elements, blocks = _blocks(page)
    _skip_surroundings(elements, blocks)
    blocks = [b for b in blocks if not b[0].skipped]
    if not blocks:
        return ""
    _give_points(blocks)
    best = max((e for e in elements if e.chars), key=_Element.score)
    outer = best
    while outer is not None:  # a part of an article stands for the whole
        if outer.tag in ("article", "main"):
            best = outer
            break
        outer = outer.parent
    least = BESIDE * best.score()
    verdicts: dict[int, bool] = {}

    def belongs(element: _Element | None) -> bool:
        path, kept = [], False
        while element is not None:
            if id(element) in verdicts:
                kept = verdicts[id(element)]
                break
            path.append(element)
            if element is best:
                kept = True
                break
            if element.parent is best.parent and element.score() >= least and element.linked < 0.25 * element.chars:
                kept = True
                break
            element = element.parent
        for e in reversed(path):
            kept = kept and not (_is_menu(e) and e is not best)
            verdicts[id(e)] = kept
        return kept

    def runs_beside(element: _Element, text: str, linked: int) -> bool:
        """Running text directly beside the article, in an element of its own or in none."""
        beside = element is best.parent or element.parent is best.parent and element.tag in TEXTS
        return beside and best.tag not in ("article", "main") and _is_running(text, linked)

    return "\n\n".join(t for e, t, linked, _ in blocks if belongs(e) or runs_beside(e, t, linked))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = [main_text(page or "") for page in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], batch.schema.names)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """pages with html_column replaced by text, the main text of each page.

    Inside a block white space becomes one space; blocks are joined by an empty line.
    Null, empty and textless pages give an empty text.  Tags may be unclosed, wrongly
    nested or cut off.  All other columns and repeated rows stay.
    """
    others = [c for c in pages.columns if c not in (html_column, "text")]
    chosen = pages.select(*others, F.col(html_column).alias("text"))
    return chosen.mapInArrow(_extract, chosen.schema)
