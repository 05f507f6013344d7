"""The main text of web pages by the distribution of text over their lines.

The markup is stripped to lines of text, one for each block of the page. Menus,
adverts and the like leave lines without a length. Where the text length summed over
a few lines surges, the article begins; where it dives to nothing, the article ends.
An article or main element that holds such text is kept with all its lines.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

WINDOW_LINES = 3
SURGE = 86

# Elements that never hold article text.
ASIDE = frozenset("head script style noscript template svg iframe object canvas nav footer aside form button select menu dialog".split())
# Words in a class, id or role that mark such a part of the page.
ASIDE_NAMES = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|sidebar|footer|masthead|"
    r"cookies?|consent|notices?|popup|modal|newsletter|subscribe|login|share|sharing|social|related|comments?|comment-\w+|disqus_thread)(?=$|[\s_-])"
)
# Beginnings that mark an advert in any of an element's names.
ADVERT_NAMES = re.compile(r"(?i)(?:ads?|advert\w*|sponsor\w*|promo\w*)(?=$|[_-])")
# Beginnings that mark lists of links ("related-posts") but also chapters of an article
# ("related-work", "social-history").
TOPIC_NAMES = re.compile(r"(?i)(?:related|social|menu)[_-]")
# Lists of links have more than this share of their text in links.
LINK_SHARE = 0.2
# Parts of a class that tell how an element is laid out rather than what it is.
LAYOUT = re.compile(r"(?i)(?:^|[_-])(?:has|no|with|without)[_-]|[_-]free$")
# Parts of a page that some pages wrap around the article; their h1 may name the site.
AROUND = frozenset("nav header footer aside dialog".split())
# Elements that stay inside a line; all others begin a new one.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup td th time tt u var wbr".split()
)
SPACED = frozenset(("br", "td", "th", "img"))
BLOCKS = frozenset("p li div tr h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# A tag ends at the first > outside quotes, or at the first one if its quotes don't match.
TOKEN = re.compile(r"""<!--.*?-->|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
RAW_ENDS = {name: re.compile(rf"</{name}(?=[\s/>])", re.I | re.A) for name in ("script", "style")}
NAMES = re.compile(r"""(?i)(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")


class Tag(NamedTuple):
    """A tag or comment (without a name), and the text lengths up to it: all, and in links."""

    start: int
    end: int
    closes: bool
    name: str
    attributes: str
    text: int
    linked: int


class Markup:
    """The tags of a page, and for each element the number of the tag that ends it."""

    def __init__(self, page: str):
        self.tags: list[Tag] = []
        self.ends: dict[int, int] = {}
        self.places: dict[str, list[int]] = {"article": [], "main": [], "h1": []}
        opened: dict[str, list[int]] = defaultdict(list)
        raw_ends = dict(RAW_ENDS)
        # Ends a comment or tag that the page leaves open.
        whole = page + "-->"
        at = text = linked = 0
        while token := TOKEN.search(whole, at):
            closes, name = bool(token[1] or token[4]), (token[2] or token[5] or "").lower()
            text += token.start() - at
            linked += token.start() - at if opened["a"] else 0
            number, at = len(self.tags), token.end()
            self.tags.append(Tag(token.start(), at, closes, name, token[3] or token[6] or "", text, linked))
            if closes:
                if opened[name]:
                    self.ends[opened[name].pop()] = number
            elif name and name not in VOID:
                if name == "a":
                    opened[name].clear()
                opened[name].append(number)
                if name in self.places:
                    self.places[name].append(number)
                if name in raw_ends:
                    if end := raw_ends[name].search(whole, at):
                        at = end.start()
                    else:
                        del raw_ends[name]

    def _holds(self, name: str, first: int, last: int) -> bool:
        places = self.places[name]
        k = bisect_right(places, first)
        return k < len(places) and places[k] < last

    def holds_article(self, first: int, last: int) -> bool:
        """Whether an element holds the page's main part, title or first article. Later
        articles may be comments or teasers."""
        name = self.tags[first].name
        if name in ASIDE and name not in AROUND and name != "form":
            return False
        if self._holds("main", first, last) or name not in AROUND and self._holds("h1", first, last):
            return True
        return self._holds("article", first, last) and self.places["article"][0] > first

    def is_aside(self, first: int, last: int, in_article: bool) -> bool:
        """Whether the element between two tags holds no article text."""
        tag = self.tags[first]
        if tag.name in ASIDE or tag.name == "header" and not in_article:
            return not self.holds_article(first, last)
        if not tag.attributes or tag.name in ("html", "body", "article", "main"):
            return False
        length, linked = self.tags[last].text - tag.text, self.tags[last].linked - tag.linked
        prose = in_article and length > SURGE and linked <= LINK_SHARE * length
        names = ("".join(x).split() for x in NAMES.findall(tag.attributes))
        return any(_names_aside(x, prose) for x in names) and not self.holds_article(first, last)


def _names_aside(names: list[str], prose: bool) -> bool:
    """The first name says what an element is; further ones often say what stands
    beside it ("content right-sidebar"), so they count only as a whole or for adverts.
    Prose in an article may have its topic as a name."""
    if names and not LAYOUT.search(names[0]) and ASIDE_NAMES.search(names[0]) and not (prose and TOPIC_NAMES.match(names[0])):
        return True
    return any(ASIDE_NAMES.fullmatch(x) or ADVERT_NAMES.match(x) and not LAYOUT.search(x) for x in names[1:])


def text_lines(page: str) -> list[tuple[str | None, int]]:
    """The page's text by blocks, each on one line; None for a block of a part
    that holds no article text. With each line comes the number of the outermost
    article or main element around it, 0 outside these."""
    lines: list[tuple[str | None, int]] = []
    own: list[str] = []
    markup = Markup(page)
    at, number, depth, articles = 0, 0, 0, 0

    def end_line() -> None:
        if own:
            if line := " ".join(html.unescape("".join(own)).split()):
                lines.append((line, articles if depth else 0))
            own.clear()

    while number < len(markup.tags):
        tag, end = markup.tags[number], markup.ends.get(number)
        own.append(page[at : tag.start])
        at, number = tag.end, number + 1
        if not tag.name:
            continue
        if tag.name in ("article", "main"):
            end_line()
            articles += not tag.closes and not depth
            depth = max(0, depth - 1) if tag.closes else depth + 1
        if end and markup.is_aside(number - 1, end, depth > 0):
            end_line()
            blocks = sum(x.name in BLOCKS and not x.closes for x in markup.tags[number:end])
            lines.extend([(None, 0)] * max(1, blocks))
            at, number = markup.tags[end].end, end + 1
        elif tag.name not in INLINE:
            end_line()
        elif tag.name in SPACED:
            own.append(" ")
    own.append(page[at:])
    end_line()
    return lines


def main_text(page: str | None, window: int = WINDOW_LINES, surge: int = SURGE) -> str:
    """The article of a page, its blocks joined by blank lines.

    The lengths of ``window`` lines are summed from each line on. Text is kept from
    a line where the sum exceeds ``surge`` to where it is 0 again. If it never
    surges, as on a page with one short sentence, the stretch with the most text is
    kept. Where kept text lies in an article or main element, all text of that element
    is kept, however short its lines and whatever part between them was left out. Null,
    empty and text-free pages give an empty text.
    """
    found = text_lines(page or "")
    lines = [line for line, _ in found]
    lengths = [len(x or "") for x in lines]
    stretches, begin = [], None
    for k in range(len(lines) + 1):
        total = sum(lengths[k : k + window])
        if begin is None and total:
            begin, surged = k, False
        if begin is not None:
            surged = surged or total > surge
            if not total:
                stretches.append((surged, sum(lengths[begin:k]), -begin, k))
                begin = None
    if not any(x[0] for x in stretches):
        stretches = [max(stretches)] if stretches else []
    kept = {k for surged, _, start, end in stretches if surged or len(stretches) == 1 for k in range(-start, end)}
    articles = {found[k][1] for k in kept} - {0}
    return "\n\n".join(line for k, (line, article) in enumerate(found) if line and (k in kept or article in articles))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored, and
    repeated rows each give a row. See ``main_text`` for pages without text.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 256) for k in range(0, len(batch), 256)):
                texts = [main_text(x.as_py()) for x in part.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")
