"""Web pages as trees of block elements with their text blocks as leaves.

Pages are read as browsers do where it matters for text: unclosed and stray tags,
implied end tags and cut-off markup are all fine. Inline elements belong to the text
around them and make no nodes.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# Elements whose content is never text of the page.
SKIPPED = ("script", "style", "noscript", "template", "title", "textarea", "select", "svg", "iframe", "object")
VOID = ("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr")
INLINE = ("a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "picture", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var")
# A start tag of the first kind ends an open element of the second, unless one of the third lies between.
IMPLIED_ENDS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)), "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "tbody": (("tbody", "thead", "tfoot"), ("table",)), "tfoot": (("tbody", "thead"), ("table",)),
}
# No end tag reaches out of these, but for those of tables.
ENCLOSING = ("table", "td", "th", "caption", "button")
TABLE_PARTS = ("table", "tbody", "thead", "tfoot", "tr", "td", "th", "caption")
# Elements nested deeper become neighbours.
MOST_DEPTH = 400

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|/(?![a-zA-Z])[^>]*+>?
                  |(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z))""", re.S | re.X)
_ENDS = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in SKIPPED}


class Block(NamedTuple):
    """An element (``text`` is None) or a text block of a page; ``parent`` is a place in the page's list of blocks."""

    parent: int
    depth: int
    name: str
    attributes: str
    text: str | None = None
    linked: int = 0  # characters inside links


def page_blocks(html: str) -> list[Block]:
    """All block elements and text blocks in page order; the first is the page itself.

    White space in a text is one space, trimmed, line breaks included; blank texts make no block.
    """
    blocks = [Block(-1, 0, "", "")]
    open_elements = [("", 0)]
    pieces: list[str] = []
    linked, link_depth, too_deep, place = 0, 0, 0, 0

    def finish_text() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append(Block(open_elements[-1][1], len(open_elements), "", "", text, min(linked, len(text))))
        pieces.clear()
        linked = 0

    def close(names: tuple[str, ...], within: tuple[str, ...]) -> None:
        nonlocal link_depth
        for depth in range(len(open_elements) - 1, 0, -1):
            name = open_elements[depth][0]
            if name in names:
                del open_elements[depth:]
                link_depth = link_depth if link_depth <= depth else 0
                return
            if name in within:
                return

    while place < len(html):
        tag = _TAG.search(html, place)
        text = html[place: tag.start() if tag else len(html)]
        if text:
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            linked += len(text) if link_depth else 0
        if not tag:
            break
        place = tag.end()
        if not tag["name"]:
            continue
        name, is_end = tag["name"].lower(), bool(tag["end"])
        if name in SKIPPED:
            if not is_end:
                end = _ENDS[name].search(html, place)
                place = end.start() if end else len(html)
        elif name in INLINE:
            if name == "a":
                link_depth = 0 if is_end else len(open_elements)
        elif name == "br":
            pieces.append(" ")
        elif name in VOID:
            if name == "hr":
                finish_text()
        elif is_end:
            finish_text()
            if too_deep:
                too_deep -= 1
            else:
                close((name,), () if name in TABLE_PARTS or name in ENCLOSING else ENCLOSING)
        else:
            finish_text()
            close(("p",), ENCLOSING)
            if name in IMPLIED_ENDS:
                close(*IMPLIED_ENDS[name])
            if len(open_elements) < MOST_DEPTH:
                blocks.append(Block(open_elements[-1][1], len(open_elements), name, tag["attributes"]))
                open_elements.append((name, len(blocks) - 1))
            else:
                too_deep += 1
    finish_text()
    return blocks
