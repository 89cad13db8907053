"""Extract lines of text from an HTML page and classify each by its markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

UNMARKED, PROSE, FURNITURE = range(3)

# HTML elements, grouped by their role in text extraction.
VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE_TAGS = HEADING_TAGS | {
    "article",
    "main",
    "p",
    "li",
    "dt",
    "dd",
    "td",
    "th",
    "blockquote",
    "pre",
    "figcaption",
}
BOILERPLATE_TAGS = {"nav", "menu", "aside", "footer", "form", "dialog"}
IGNORED_TAGS = {"button", "select", "noscript", "template", "iframe", "svg"}
SIBLING_TAGS = {"li", "dt", "dd", "tr", "td", "th"}
CONTAINER_TAGS = {
    "body",
    "div",
    "section",
    "header",
    "ul",
    "ol",
    "dl",
    "table",
    "tr",
    "caption",
    "figure",
}
BLOCK_TAGS = (
    PROSE_TAGS
    | BOILERPLATE_TAGS
    | CONTAINER_TAGS
    | {"address", "center", "details", "summary", "br", "hr"}
)

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORD = re.compile(
    r"(ad|advert|advertisement|banner|breadcrumb|comment|complementary|consent|contentinfo|cookie|footer|masthead|menu"
    r"|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sidebar|sponsor|sponsored|subscribe)s?\d*"
)
# Modifiers indicating that a name describes a feature of a container rather than its role, as in "has-sidebar".
_MODIFIERS = {"has", "with", "without", "no", "and", "tag", "category"}
# Elements whose class, id or role describes the page's layout or topic rather than the element itself.
_NAME_CHECK_EXEMPT_TAGS = HEADING_TAGS | {"html", "body"}

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
      | <(script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


class _ElementContext(NamedTuple):
    """An element's parsing context. ``depth`` is 2 in an article, 1 elsewhere in the main content, and otherwise 0."""

    tag: str = ""
    block: str = ""
    depth: int = 0
    is_furniture: bool = False


def _is_boilerplate_name(name: str) -> bool:
    words = re.split("[-_]+", name)
    return _MODIFIERS.isdisjoint(words) and any(
        map(_BOILERPLATE_WORD.fullmatch, (words[0], words[-1]))
    )


def _build_child_context(
    parent: _ElementContext, tag: str, raw_attributes: str
) -> _ElementContext:
    attributes = (
        {
            name: "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes.lower())
        }
        if raw_attributes
        else {}
    )
    block = tag if tag in BLOCK_TAGS else parent.block
    if tag == "main" or attributes.get("role") == "main":
        return _ElementContext(tag, block, max(parent.depth, 1))
    names = (
        " ".join(attributes.get(name, "") for name in ("class", "id", "role")).split()
        if attributes
        else ()
    )
    is_boilerplate = (
        parent.is_furniture
        or tag in BOILERPLATE_TAGS
        or tag in IGNORED_TAGS
        or (not parent.depth and (tag == "header" or "header" in names))
        or "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "")
        or (
            tag not in _NAME_CHECK_EXEMPT_TAGS
            and block != "pre"
            and any(map(_is_boilerplate_name, names))
        )
    )
    return _ElementContext(
        tag, block, 2 if tag == "article" else parent.depth, is_boilerplate
    )


class _BlockParser:
    """Collects a page's blocks as (text, context, only_links) tuples, implicitly closing tags as browsers do."""

    def __init__(self):
        self.blocks = []
        self._places = [_ElementContext()]
        self._open = Counter()
        self._pieces = []
        self._only_links = True
        self._start = self._places[0]

    def text(self, fragment: str) -> None:
        # Skip inline boilerplate, such as an ad or a button within a line of the article.
        if self._places[-1].is_furniture == self._start.is_furniture:
            self._pieces.append(html.unescape(fragment))
            self._only_links = self._only_links and (
                self._open["a"] > 0 or not fragment.strip(" \t\r\n|")
            )

    def tag(self, tag: str, is_end: bool, attributes: str) -> None:
        if is_end or (tag in SIBLING_TAGS and self._places[-1].block == tag):
            self._close(tag)
        elif tag in BLOCK_TAGS and tag != "br":
            self._close("p")
        if (
            not is_end
            and tag not in VOID_TAGS
            and not (tag == "svg" and attributes.endswith("/"))
        ):
            self._places.append(_build_child_context(self._places[-1], tag, attributes))
            self._open[tag] += 1
        if tag in BLOCK_TAGS or (
            self._start.is_furniture and not self._places[-1].is_furniture
        ):
            self.end_block()

    def end_block(self) -> None:
        if self._pieces and (line := " ".join("".join(self._pieces).split())):
            self.blocks.append((line, self._start, self._only_links))
        self._pieces, self._start, self._only_links = [], self._places[-1], True

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._open.get(tag) and closed_tag != tag:
            closed_tag = self._places.pop().tag
            self._open[closed_tag] -= 1


def page_lines(page: str) -> list[tuple[str, int]]:
    """Return (text, role) for each block, with HTML entities decoded and whitespace collapsed.

    ``PROSE`` is a paragraph, heading, list item or table cell in the page's declared article. ``FURNITURE`` is
    boilerplate: elements marked as navigation, ads, forms, comments and similar, anything outside a declared article,
    and link-only lines if no article is declared. Truncated or unclosed markup is parsed on a best-effort basis.
    """
    parser, parts = _BlockParser(), _TOKEN.split(page)
    parser.text(parts[0].removeprefix("\N{BYTE ORDER MARK}"))
    for slash, tag, attributes, trailing_text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
    ):
        if tag:
            parser.tag(tag.lower(), bool(slash), attributes)
        if trailing_text:
            parser.text(trailing_text)
    parser.end_block()

    max_depth = max(
        (context.depth for _, context, _ in parser.blocks if not context.is_furniture),
        default=0,
    )

    def classify_block(context: _ElementContext, only_links: bool) -> int:
        if context.is_furniture or (
            context.block != "h1"
            and (context.depth < max_depth or (only_links and not max_depth))
        ):
            return FURNITURE
        return (
            PROSE
            if context.depth == max_depth > 0
            and context.block in PROSE_TAGS
            and not only_links
            else UNMARKED
        )

    return [
        (line, classify_block(context, only_links))
        for line, context, only_links in parser.blocks
    ]
