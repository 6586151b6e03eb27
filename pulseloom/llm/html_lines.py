"""Parse HTML into lines of text, skipping elements whose markup identifies them as non-content."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML tags grouped by their role in a page.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
PROSE_TAGS = set(
    "article blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
HIDDEN_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
BLOCK_TAGS = {
    *PROSE_TAGS,
    *BOILERPLATE_TAGS,
    *"address body caption center details div dl fieldset figure hr main ol section".split(),
    *"summary table tr ul".split(),
}
# Elements that are implicitly closed by the next start tag of the same name.
IMPLICITLY_CLOSED_TAGS = set("a dd dt li td th tr".split())

# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related search share sidebar "
    "social sponsor sponsored subscribe widget".split()
)
# Words that indicate a layout or topic rather than boilerplate, e.g. `has-sidebar` or `tag-social`.
MODIFIER_WORDS = {"category", "has", "no", "tag", "with", "without"}

# Every alternative can also terminate at end of input, so malformed markup parses in linear time.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*)
        (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Line(NamedTuple):
    """A block of text. `is_certain` marks prose (paragraphs, headings, etc.) in an `article`."""

    text: str
    is_certain: bool


class _ElementContext(NamedTuple):
    """Parser state for the text inside an element, derived from the element and its ancestors."""

    tag: str = ""
    is_hidden: bool = False
    is_furniture: bool = False
    in_main: bool = False
    in_article: bool = False
    in_link: bool = False
    is_prose: bool = False


def page_lines(html: str) -> list[Line]:
    """Return the candidate main-text blocks in document order, with whitespace collapsed.

    If the page has an `article` (or, failing that, a `main`) element, only its content is used.
    Outside an article, link-only lines are treated as navigation and dropped.
    """
    reader = _LineReader()
    reader.read(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html))
    if reader.has_article:
        return [
            Line(text, context.is_prose)
            for text, context in reader.lines
            if context.in_article
        ]
    return [
        Line(text, False)
        for text, context in reader.lines
        if context.in_main or not reader.has_main
    ]


class _LineReader:
    def __init__(self) -> None:
        self.lines: list[tuple[str, _ElementContext]] = []
        self.has_article = self.has_main = self._has_link = self._has_plain_text = False
        self._stack = [_ElementContext()]
        self._open = Counter()
        self._pieces: list[str] = []

    def read(self, html: str) -> None:
        position = 0
        for match in _MARKUP_PATTERN.finditer(html):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            _, closing_slash, tag, attributes = match.groups("")
            if (tag := tag.lower()) in BLOCK_TAGS:
                self._end_line()
            if tag == "br":
                self._add_text(" ")
            elif closing_slash:
                self._close(tag)
            elif (
                tag
                and tag not in VOID_TAGS
                and not (tag in HIDDEN_TAGS and attributes.endswith("/"))
            ):
                self._start(tag, attributes)
        self._add_text(html[position:])
        self._end_line()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._close("p")
        if tag in IMPLICITLY_CLOSED_TAGS and self._stack[-1].tag == tag:
            self._close(tag)
        context = _build_child_context(self._stack[-1], tag, attributes)
        self._stack.append(context)
        self._open[tag] += 1
        if not (context.is_hidden or context.is_furniture):
            self.has_article |= context.in_article
            self.has_main |= context.in_main

    def _add_text(self, text: str) -> None:
        context = self._stack[-1]
        if not (context.is_hidden or context.is_furniture):
            self._pieces.append(unescape(text))
            self._has_link |= context.in_link
            if not (self._has_plain_text or context.in_link):
                self._has_plain_text = any(map(str.isalnum, self._pieces[-1]))

    def _end_line(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            context = self._stack[-1]
            if text and (
                context.in_article or self._has_plain_text or not self._has_link
            ):
                self.lines.append((text, context))
            self._pieces, self._has_link, self._has_plain_text = [], False, False

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag`, if any, along with its unclosed descendants."""
        target_open_count = self._open[tag] - 1
        while 0 <= target_open_count < self._open[tag]:
            self._open[self._stack.pop().tag] -= 1


def _build_child_context(
    parent: _ElementContext, tag: str, attribute_text: str
) -> _ElementContext:
    attribute_pairs = _ATTRIBUTE_PATTERN.findall(attribute_text)
    attributes = {name.lower(): value.strip("\"'") for name, value in attribute_pairs}
    role = attributes.get("role")
    is_main = "main" in (tag, role)
    is_article = "article" in (tag, role)
    is_hidden = tag in HIDDEN_TAGS
    boilerplate_markers = {tag} & BOILERPLATE_TAGS
    if attributes:
        style = attributes.get("style", "")
        is_hidden |= "hidden" in attributes or bool(_HIDDEN_STYLE_PATTERN.search(style))
        if tag not in ("html", "body"):
            boilerplate_markers |= _find_boilerplate_keywords(attributes)
    if parent.in_article:
        # A header inside an article contains the headline, so it is not boilerplate.
        boilerplate_markers -= {"header"}
    return _ElementContext(
        tag,
        is_hidden=parent.is_hidden or is_hidden,
        is_furniture=not is_main and (parent.is_furniture or bool(boilerplate_markers)),
        in_main=parent.in_main or is_main,
        in_article=parent.in_article or is_article,
        in_link=parent.in_link or tag == "a",
        is_prose=tag in PROSE_TAGS if tag in BLOCK_TAGS else parent.is_prose,
    )


def _find_boilerplate_keywords(attributes: dict[str, str]) -> set[str]:
    keywords = set()
    for identifier in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        words = {word.lower() for word in _IDENTIFIER_WORD_PATTERN.findall(identifier)}
        if not words & MODIFIER_WORDS:
            keywords |= words & BOILERPLATE_KEYWORDS
    return keywords
