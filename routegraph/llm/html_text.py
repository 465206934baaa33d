"""Extract a page's title, links and visible text in a single tokenizer pass over its HTML.

Tokenization is context-sensitive: a quoted value may contain ``<!--``, and a script may contain ``</p>``. The
states follow the HTML standard's tokenizer to the extent that they determine what counts as text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import Any

# Every alternative also terminates at end of input, so unclosed markup cannot make the search quadratic.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (?P<name> /?[a-zA-Z][^\s/>]*+ ) (?P<attributes> (?:[^>=]++ | =\s*+(?:"[^"]*+"? | '[^']*+'? | [^\s>]*+))*+ )
        | !-- (?: -?(?=>) | .*? (?:--!?(?=>) | \Z) )
        | [!?/] [^>]*+
    ) (?P<closed> >)?""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_CHAR_REF_PATTERN = re.compile(r"&#?\w{1,32};?")
# URLs require the semicolon: "&copy=1" is a query parameter, not a character reference.
_TERMINATED_CHAR_REF_PATTERN = re.compile(r"&#?\w{1,32};")

# Raw text elements, whose content is not parsed as markup, and the subset a browser renders with scripting enabled.
_RAW_TAGS = "iframe noembed noframes noscript script style textarea title xmp"
_VISIBLE_RAW_TAGS = {"textarea", "xmp"}
_RAW_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE | re.ASCII)
    for tag in _RAW_TAGS.split()
}
# Elements that start a new line.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote br dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table textarea tr ul xmp".split()
)
_CELL_TAGS = {"td", "th"}
# Elements that change how their descendants are interpreted.
_CONTEXT_TAGS = {"pre", "svg", "template"}

_TEXT, _UNCLOSED = "#text", "#unclosed"


def _tokenize_html(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``(name, attributes, text)`` for each text node and tag. End tag names start with ``/``.

    A raw text element's start tag includes its content. ``_UNCLOSED`` signals that the input ended inside markup.
    """
    pos = 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        if markup.start() > pos:
            yield _TEXT, "", html[pos : markup.start()]
        (name, attributes, closed), pos, content = markup.groups(""), markup.end(), ""
        name = name.lower()
        if closed and name in _RAW_END_TAG_PATTERNS and not attributes.endswith("/"):
            closed = _RAW_END_TAG_PATTERNS[name].search(html, pos)
            content = html[pos : closed.start()] if closed else html[pos:]
            pos += len(content)
        if name:
            yield name, attributes, content
        if not closed:
            yield _UNCLOSED, "", ""
    yield _TEXT, "", html[pos:]


def _unescape_references(text: str, pattern: re.Pattern = _CHAR_REF_PATTERN) -> str:
    return pattern.sub(lambda match: unescape(match[0]), text) if "&" in text else text


def _extract_url(attributes: str) -> str | None:
    urls = (
        "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        if name.lower() in ("href", "src")
    )
    return next(
        (_unescape_references(url, _TERMINATED_CHAR_REF_PATTERN) for url in urls), None
    )


def _block(text: str, preformatted: bool) -> str:
    if preformatted and not text.isspace():
        return text.replace("\r\n", "\n").strip("\n")
    return " ".join(text.split())


def extract_page_content(html: str) -> dict[str, Any]:
    """Return the first ``title``, the unresolved ``links`` and the visible ``text`` with one line per block.

    Whitespace is preserved inside ``pre``, ``textarea`` and ``xmp``, and collapsed elsewhere. An unclosed tag,
    comment or script hides the rest of the page, as in a browser, and is reported under ``problem``.
    """
    result = {"title": None, "links": []}
    blocks = []
    fragments = []
    depth = dict.fromkeys(_CONTEXT_TAGS, 0)
    for name, attributes, text in _tokenize_html(html):
        tag = name.lstrip("/")
        if name == _UNCLOSED:
            result["problem"] = "unclosed_markup"
        elif depth["template"] and tag != "template":
            continue
        elif name == _TEXT:
            fragments.append(_unescape_references(text))
        elif tag in _BLOCK_TAGS and fragments:
            blocks.append(_block("".join(fragments), depth["pre"] > 0))
            fragments.clear()
        elif tag in _CELL_TAGS:
            fragments.append(" ")
        elif name == "title" and result["title"] is None and not depth["svg"]:
            result["title"] = _block(_unescape_references(text), False)

        if name in _VISIBLE_RAW_TAGS:
            blocks.append(
                _block(text if name == "xmp" else _unescape_references(text), True)
            )
        if tag in _CONTEXT_TAGS and not attributes.endswith("/"):
            depth[tag] = depth[tag] + 1 if name == tag else max(depth[tag] - 1, 0)
        if attributes and name == tag and (url := _extract_url(attributes)) is not None:
            result["links"].append((tag, url))
    if depth["template"]:
        result["problem"] = "unclosed_markup"
    blocks.append(_block("".join(fragments), depth["pre"] > 0))
    return result | {"text": "\n".join(filter(None, blocks))}
