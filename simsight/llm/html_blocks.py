"""Splits raw HTML into text blocks, each with the path of elements around it."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

# What stands in a tag after its name. Possessive, and a tag or value that never ends reaches to the end of the page: each character is read about once.
_REST = r"""(?:[^>=]|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+(?:>|\Z)"""
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|svg|iframe)\b{_REST}.*?(?:</(?P=raw)\s*>|\Z)"""
    rf"""|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9-]*+)(?P<attributes>{_REST})|<[!?/][^>]*+(?:>|\Z)""",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)
_NAME = re.compile(r"[a-z]+")

# Elements that stand inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose start ends an open one of the same kind.
SELF_CLOSING = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
# Elements whose start ends an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)
# Elements nested deeper than this count as text of the one around them.
MOST_NESTED = 100


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]  # tags around it, outermost first, each with its class, id and role words
    linked: float  # share of its characters inside links


def _names(tag: str, attributes: str) -> tuple[str, ...]:
    """The tag and the words that its class, id and role consist of."""
    names = [tag]
    for name, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        value = "".join(values).lower()
        names += ["." + word for word in _NAME.findall(value)] if name.lower() in ("class", "id", "role") else [".hidden"] * (value != "false")
    return tuple(names)


def blocks_of(page: str | None) -> list[Block]:
    """The page's text blocks in order, character references decoded, white space as single spaces.

    Scripts, styles, comments and other markup are left out. Elements may be
    left open or closed in the wrong order. A tag that is never closed takes
    the rest of the page with it, as in browsers.
    """
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []  # open elements, each with the path that ends in it
    paths: dict[tuple[str, ...], tuple[str, ...]] = {}  # each path once, however many blocks have it
    pieces: list[str] = []
    linked = links = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            found.append(Block(text, stack[-1][1] if stack else (), min(1.0, linked / len(text))))
        pieces.clear()
        linked = 0

    def pop_to(tags: tuple[str, ...], within: int = 0) -> None:
        for at in range(len(stack) - 1, within - 1, -1):
            if stack[at][0] in tags:
                del stack[at:]
                return

    at = 0
    page = page or ""
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            pieces.append(page[at : token.start()])
            linked += (token.start() - at) * (links > 0)
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if token["end"] else 1
            elif tag == "br":
                pieces.append(" ")
            continue
        close()
        links = 0
        if token["end"]:
            pop_to((tag,))
            continue
        if tag in ENDS_PARAGRAPH:
            pop_to(("p",))
        if tag in SELF_CLOSING:
            lists = max((i for i, (t, _) in enumerate(stack) if t in ("ul", "ol", "dl", "table", "select")), default=0)
            pop_to(SELF_CLOSING[tag], lists)
        if tag not in VOID and len(stack) < MOST_NESTED:
            path = (stack[-1][1] if stack else ()) + _names(tag, token["attributes"])
            stack.append((tag, paths.setdefault(path, path)))
    pieces.append(page[at:])
    close()
    return found
