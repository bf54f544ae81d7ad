"""Main text of web pages, by comparison with the page of the nearest URL.

Pages of one host are put in order of their URL paths, and each is compared
with its neighbour: lines that both have in the same order (a longest common
subsequence) come from the site's template and are deleted.

Comparison alone cannot tell an article's quotation from a template line, nor
find menus and advertisements that differ from page to page. So the markup
decides where it speaks clearly: lines of menus, headers, footers, sidebars,
notices, advertisements, forms and comments always go, and lines of a marked
article are the main text although a neighbour has some of them too. Comparison
decides about the pages that mark no article.

Class names, ids and roles are free text, so they speak less clearly than tags.
They count only as a whole ("sidebar", not "has-sidebar"), and never on the page,
the main part, a heading or parts of program code. An element so named that
holds an article goes only if another article stands outside such elements: it
is then a list of comments or related articles, and else the frame around the
page's own article. The same holds for a form, which may enclose the whole page.
Inside an article ids are mere link targets, and names of one common word
("related", "notice") only confirm what the comparison finds: such lines go if
the neighbour has them too, or if there is no neighbour to ask.

Defined results: null and empty html give an empty text; a page without a
neighbour on its host keeps its lines; pages with the very same lines are copies
and are not compared; repeated rows are each returned; an empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.session import ship_package

#: Elements whose text is never main text, wherever they stand.
ASIDE_TAGS = frozenset("nav header footer aside button select textarea script style noscript template svg iframe head dialog".split())
#: Class names, ids and roles that mark such text on other elements.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement sponsored promo banner cookie cookies consent notice newsletter subscribe popup modal "
    "nav navigation menu breadcrumb breadcrumbs sidebar footer header related share social comment comments disqus "
    "contentinfo complementary search "
    "ad-banner ad-container ad-slot ad-unit ad-wrapper cookie-banner cookie-bar cookie-consent cookie-notice newsletter-signup search-form "
    "site-header site-footer site-nav site-navigation main-nav main-navigation main-menu nav-bar nav-links nav-menu post-navigation "
    "left-sidebar right-sidebar sidebar-left sidebar-right related-articles related-links related-posts share-buttons share-links "
    "social-icons social-links social-share comment-body comment-form comment-list comment-respond comments-area comments-section".split())
#: Names that leave a doubt on an element inside an article.
DOUBTFUL_NAMES = frozenset("banner breadcrumb breadcrumbs complementary contentinfo footer menu nav navigation notice promo related search "
                           "share sidebar social".split())
MAIN_TAGS = frozenset(("article", "main"))
#: Elements whose names say nothing about their text.
FRAME_TAGS = frozenset("html body main h1 h2 h3 h4 h5 h6".split())
CODE_TAGS = frozenset(("pre", "code"))
#: Elements that do not end a line of text.
INLINE_TAGS = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                        "small span strike strong sub sup time tt u var wbr".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
PARAGRAPH_TAGS = frozenset(("p", "li", "dt", "dd", "tr", "td", "th", "option"))


class Named:
    """A form, or an element with one of ``ASIDE_NAMES``."""

    def __init__(self, is_article: bool, is_form: bool = False, doubtful: bool = False):
        self.is_article, self.is_form, self.doubtful = is_article, is_form, doubtful
        self.holds_article = False


class Lines(HTMLParser):
    """Lines of text outside template elements: (text, inside a marked article);
    None in place of the latter means that the comparison is to decide."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        #: Pieces of each line with the named elements around them, and the tag that marks the line.
        self.found: list[tuple[list[tuple[str, tuple[Named, ...]]], str]] = []
        self.open: list[tuple[str, bool, str, tuple[Named, ...]]] = [("", False, "", ())]
        self.text: list[tuple[str, tuple[Named, ...]]] = []
        self.feed(html)
        self.close()
        self._end_line()
        self.lines = self._settled()

    def _end_line(self) -> None:
        if self.text:
            self.found.append((self.text, self.open[-1][2]))
            self.text = []

    def _settled(self) -> list[tuple[str, bool | None]]:
        """The lines, now that it is known which named elements hold an article."""
        plain = {mark for pieces, mark in self.found if any(not named and not text.isspace() for text, named in pieces)}
        # Articles in named elements only may be comments on a text without a mark.
        sure = plain != {""}

        def lines(forms: bool) -> Iterator[tuple[str, bool | None]]:
            for pieces, mark in self.found:
                kept, doubt = [], False
                for text, named in pieces:
                    against = [n for n in named if not (n.holds_article and (n.is_article or "article" not in plain) or forms and n.is_form)]
                    if not against or mark != "" and all(n.doubtful for n in against):
                        kept.append(text)
                        doubt = doubt or bool(against) and not text.isspace()
                if text := " ".join("".join(kept).split()):
                    yield text, None if doubt else sure and mark != ""

        # A page may be one form as a whole.
        return list(lines(False)) or list(lines(True))

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE_TAGS:
            self._end_line()
        elif tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS:
            return
        if tag == "body":
            del self.open[1:]
        if tag in PARAGRAPH_TAGS and self.open[-1][0] == tag:
            self.open.pop()
        _, aside, mark, named = around = self.open[-1]
        # An article's own heading block belongs to it.
        aside = aside or tag in ASIDE_TAGS and not (tag == "header" and mark != "")
        if tag == "form" and not aside:
            named = (*named, Named(False, is_form=True))
        elif attrs and not aside and tag not in FRAME_TAGS:
            kinds = ("class", "role") if mark else ("class", "id", "role")
            found = ASIDE_NAMES.intersection(" ".join(v for k, v in attrs if v and k in kinds).lower().replace("_", "-").split())
            if mark:
                found -= {"header"}
            if found and CODE_TAGS.isdisjoint(element[0] for element in self.open):
                # An article within another one is a comment or a related text.
                named = (*named, Named(tag == "article" and mark != "article", doubtful=found <= DOUBTFUL_NAMES))
        if tag in MAIN_TAGS and not aside:
            mark = "article" if "article" in (tag, mark) else tag
            for element in named:
                element.holds_article = True
        if tag not in INLINE_TAGS or tag in CODE_TAGS or (aside, named) != (around[1], around[3]):
            self.open.append((tag, aside, mark, named))

    def handle_startendtag(self, tag, attrs):
        if tag not in INLINE_TAGS:
            self._end_line()

    def handle_endtag(self, tag):
        if tag not in INLINE_TAGS:
            self._end_line()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data):
        _, aside, _, named = self.open[-1]
        if not aside:
            self.text.append((data, named))


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence with ``b``.

    Rows of the length table are kept as the bits of one number each (a bit is
    clear where the length grows), so long pages take little time and memory.
    """
    places: dict[str, int] = {}
    for i, line in enumerate(a):
        places[line] = places.get(line, 0) | 1 << i
    b = [line for line in b if line in places]
    full = (1 << len(a)) - 1
    rows = [full]
    for line in b:
        same = rows[-1] & places[line]
        rows.append((rows[-1] + same | rows[-1] - same) & full)
    shared, i, j = set(), len(a) - 1, len(b)
    while i >= 0 and j > 0:
        if rows[j] >> i & 1:
            i -= 1
        elif not rows[j - 1] >> i & 1:
            j -= 1
        else:
            shared.add(i)
            i, j = i - 1, j - 1
    return shared


def main_lines(lines: list[tuple[str, bool | None]], *neighbours: list[tuple[str, bool | None]] | None) -> list[str]:
    """The lines of the marked article without doubtful ones that the first
    neighbour that is no copy shares; where no article is marked, all lines that
    it does not share."""
    own, marks = [text for text, _ in lines], [mark for _, mark in lines]
    marked, shared = any(mark is not False for mark in marks), None
    if not marked or None in marks:
        shared = next((common_lines(own, texts) for other in neighbours if other is not None and (texts := [text for text, _ in other]) != own), None)
    if not marked:
        return [text for i, text in enumerate(own) if i not in (shared or ())]
    return [text for i, (text, mark) in enumerate(lines) if mark or mark is None and shared is not None and i not in shared]


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url and text, its blocks joined by
    an empty line."""
    ship_package(pages.sparkSession)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for page_id, url, html, host in zip(*batch.columns[:4]):
                    yield page_id.as_py(), url.as_py(), host.as_py(), Lines(html.as_py() or "").lines

        def record(out):
            columns = zip(*out) if out else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()))],
                                              ["page_id", "url", "text"])

        before, page, out = None, None, []
        for after in _with_end(rows()):
            if page is not None:
                near = [other[3] if other and other[2] == page[2] else None for other in (before, after)]
                out.append((page[0], page[1], "\n\n".join(main_lines(page[3], *near))))
                if len(out) >= 500:
                    yield record(out)
                    out = []
            before, page = page, after
        yield record(out)

    address = F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)([^?#]*)", 0)
    host = F.lower(F.regexp_extract(address, r"//([^/?#]*)", 1))
    path = F.regexp_extract(address, r"//[^/?#]*(.*)", 1)
    return (pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"), path.alias("path"))
            .repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
            .mapInArrow(compared, "page_id long, url string, text string"))


def _with_end(rows: Iterator[tuple]) -> Iterator[tuple | None]:
    yield from rows
    yield None
