"""Parse an HTML page into lines, one per text block, using a streaming parser."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Block elements that hold body text, as opposed to page layout.
TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup pre blockquote ul ol li dl dt dd figure figcaption caption".split()
)
LAYOUT_TAGS = frozenset(
    """html body main article section div center address details summary fieldset table thead tbody
    tfoot tr td th header footer nav aside form menu dialog hr br""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not rendered as page text.
HIDDEN_TAGS = frozenset(
    """title script style noscript template svg canvas iframe object video audio select textarea
    button""".split()
)
# Tags, ARIA roles, and class or id keywords that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog".split())
BOILERPLATE_ROLES = frozenset(
    """navigation banner contentinfo complementary search menu menubar dialog alertdialog
    alert""".split()
)
BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar masthead topbar
    foot footer copyright legal disclaimer sidebar aside rail widget related recommended popular
    trending share sharing social cookie cookies consent gdpr notice alert popup modal newsletter
    subscribe signup login ad ads advert adverts advertisement advertising sponsor sponsored promo
    banner comment comments reply replies responses discussion feedback""".split()
)
# Classes containing these words describe page state (e.g. "has-sidebar"), not boilerplate.
STATE_WORDS = frozenset(
    "has with without no not is show hide open closed enabled disabled free tag category".split()
)

# Open elements that each start tag implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Numeric character references that may exceed Python's digit limit for int conversion.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{640,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the lines from ``first`` to ``end`` (exclusive).

    ``block``, ``container``, ``article`` and ``furniture`` refer to the nearest enclosing block,
    layout, article and boilerplate element respectively, which may be the element itself.
    """

    tag: str
    parent: "Element | None" = field(default=None, repr=False)
    classes: str = ""
    first: int = 0
    end: int = 0
    is_unseen: bool = False
    block: "Element | None" = field(default=None, repr=False)
    container: "Element | None" = field(default=None, repr=False)
    article: "Element | None" = field(default=None, repr=False)
    furniture: "Element | None" = field(default=None, repr=False)


@dataclass(slots=True)
class Line:
    """One block's text, with its link density and the number of tags since the previous line."""

    text: str
    n_tags: int
    link_share: float
    element: Element


def parse_lines(html: str) -> list[Line]:
    """Return a page's visible lines, with character references decoded and whitespace collapsed."""
    parser = _LineParser()
    # HTMLParser rejects unknown marked sections, whereas browsers treat them as comments.
    parser.feed(_OVERSIZED_CHAR_REF.sub("\ufffd", html.replace("<![", "<!")))
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._current = Element("page")
        self._current.block = self._current.container = self._current
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._n_tags = self._link_chars = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in TEXT_TAGS or tag in LAYOUT_TAGS
        if is_block and not self._current.is_unseen:
            self._end_line()
        if is_block and tag != "br":
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                self._current.block.tag == "p"
                or self._current.block.tag in tags_to_close
            ):
                self._close_through(self._current.block.tag)
        if tag == "a" and self._open["a"]:
            self._close_through("a")
        self._n_tags += not self._current.is_unseen
        if tag not in VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs}, is_block)

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag] and tag not in ("body", "html"):
            self._close_through(tag)
        elif tag in ("p", "br"):
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def close(self) -> None:
        super().close()
        self._end_line()
        while self._current is not None:
            self._current.end, self._current = len(self.lines), self._current.parent

    def _push(self, tag: str, attributes: dict[str, str], is_block: bool) -> None:
        parent = self._current
        element = Element(tag, parent, attributes.get("class", ""), len(self.lines))
        is_boilerplate = _is_boilerplate(
            tag, attributes, parent.article or self._open["main"]
        )
        is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
        element.is_unseen = (
            parent.is_unseen
            or _is_hidden(tag, attributes)
            or (is_boilerplate and not is_block)
        )
        element.block = element if is_block or tag in HIDDEN_TAGS else parent.block
        element.container = element if tag in LAYOUT_TAGS else parent.container
        element.article = element if is_article else parent.article
        element.furniture = element if is_boilerplate else parent.furniture
        self._in_link |= tag == "a" and "href" in attributes
        self._open[tag] += 1
        self._current = element

    def _close_through(self, tag: str) -> None:
        while True:
            element = self._current
            if element.block is element and not element.is_unseen:
                self._end_line()
            element.end, self._current = len(self.lines), element.parent
            self._open[element.tag] -= 1
            self._in_link &= element.tag != "a"
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_density = min(self._link_chars / len(text), 1.0)
            self.lines.append(
                Line(text, max(self._n_tags, 1), link_density, self._current.block)
            )
            self._n_tags = 0
        self._parts, self._link_chars = [], 0


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    return (
        tag in HIDDEN_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or (
            "style" in attributes
            and _HIDDEN_STYLE.search(attributes["style"]) is not None
        )
    )


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: object) -> bool:
    if tag in BOILERPLATE_TAGS or attributes.get("role") in BOILERPLATE_ROLES:
        return True
    if tag == "header":
        return not in_article
    if tag in ("html", "body", "main"):
        return False
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = [word.lower() for word in _NAME_WORDS.findall(name)]
        is_page_header = words in (["header"], ["site", "header"]) and not in_article
        if (
            is_page_header or BOILERPLATE_WORDS & set(words)
        ) and STATE_WORDS.isdisjoint(words):
            return True
    return False
