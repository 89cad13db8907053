"""Extract links and scripts from HTML pages using regular expressions in the JVM.

The patterns consume a page token by token, as a browser does, so markup inside comments, scripts and attribute
values is never mistaken for an element. Possessive quantifiers keep matching time linear and avoid stack overflows
in the regex engine on long pages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace

from mirante.functions.columns import ColumnOrName
from mirante.functions.text import extract_all

_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_TAG_END = rf"(?:[^>=]++|=\s*+{_VALUE})*+>?"
_TAG = rf"</?[a-z]{_TAG_END}"
_NAME_END = r"(?=[\s/>])"


def _raw_text_pattern(tag_name: str) -> str:
    """Build a pattern that matches everything up to the closing tag for ``tag_name``."""
    return rf"(?:[^<]++|<(?!/{tag_name}{_NAME_END}))*+"


_COMMENT = r"<!--(?:-?>|(?:[^-]++|-(?!-!?>))*+(?:--!?>)?)|<[!?][^>]*+>?"
_HIDDEN = "|".join(
    [
        _COMMENT,
        *(
            rf"<{name}{_NAME_END}{_TAG_END}{_raw_text_pattern(name)}"
            for name in ("script", "style")
        ),
    ]
)
_TOKEN = rf"(?>[^<]++|{_HIDDEN}|{_TAG}|<)"

_UP_TO_HREF = rf"<a(?=[\s/])(?:[\s/]++|(?!href[\s/>=])[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+)*+href"
_HREF = rf"""(?i)\A{_UP_TO_HREF}\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
_ANCHOR = rf"{_TAG}(?:(?!</?a{_NAME_END}){_TOKEN})*+"


def _next_match_pattern(start_pattern: str, target_pattern: str) -> str:
    """Build a pattern that skips whole tokens up to the next ``start_pattern`` and matches ``target_pattern`` there."""
    return (
        rf"(?i)\G(?:(?!{start_pattern}){_TOKEN})*+(?={start_pattern}){target_pattern}"
    )


def extract_anchors(html: ColumnOrName) -> Column:
    """Extract the markup of each ``<a>`` element that has an ``href``, in document order."""
    return extract_all(html, _next_match_pattern(_UP_TO_HREF, f"({_ANCHOR})"))


def extract_href(anchor: ColumnOrName) -> Column:
    """Extract an anchor's ``href`` without its quotes. Character references are not decoded."""
    return regexp_extract(anchor, _HREF, 1)


def strip_markup(html: ColumnOrName) -> Column:
    """Remove tags, comments, scripts and styles from ``html``. Character references are not decoded."""
    return regexp_replace(html, f"(?i){_HIDDEN}|{_TAG}", "")


def extract_scripts(html: ColumnOrName) -> Column:
    """Extract the source code of each ``<script>`` element."""
    return extract_all(
        html,
        _next_match_pattern(
            f"<script{_NAME_END}", f"{_TAG}({_raw_text_pattern('script')})"
        ),
    )
