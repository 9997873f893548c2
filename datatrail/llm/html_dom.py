"""Read web pages into block elements and text blocks, forgiving broken markup."""

from __future__ import annotations

import re
from html import unescape

#: Elements inside a line of text; all others separate text blocks.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page. That of raw ones is no markup either,
#: and an unclosed one takes the rest of the page.
RAW = "script|style|iframe"
HIDDEN = frozenset("noscript template svg object select textarea button title".split())
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({RAW})(?=[\s/>])[^>]*>.*?(?:</\1(?=[\s/>])[^>]*>|\Z)|<[!?][^>]*(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""",
    re.S | re.I)
_NAMES = re.compile(r"""(?:class|id|role|x-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


#: Stands for the names of a block element that readers do not see.
NOT_SHOWN = "\0"
_HIDES = re.compile(r"""style\s*=\s*["'][^"']*display\s*:\s*none|^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?=[\s=/]|$)""", re.I)


def _names_of(attributes: str) -> str:
    if ("hidden" in attributes or "none" in attributes) and _HIDES.search(attributes):
        return NOT_SHOWN
    return " ".join(map("".join, _NAMES.findall(attributes))) if "=" in attributes else ""


def _hidden_parts(tokens: list[re.Match]) -> dict[int, int]:
    """The closing tag of each hidden element by its opening tag, both as numbers of
    tokens. Unclosed elements and self-closed svg have no content and are left out."""
    parts, open_tags = {}, {}
    for number, token in enumerate(tokens):
        tag = (token.group(3) or token.group(6) or "").lower()
        if tag not in HIDDEN:
            continue
        if token.group(2) or token.group(5):
            if open_tags.get(tag):
                parts[open_tags[tag].pop()] = number
        elif tag != "svg" or not token.group().endswith("/>"):
            open_tags.setdefault(tag, []).append(number)
    return parts


def read_page(html: str) -> tuple[list[tuple[int, str, str]], list[tuple[int, str, int]]]:
    """(elements, blocks). An element is (parent, tag, names), where names are its
    class, id and role (``NOT_SHOWN`` for a hidden one), in page order with the page itself first; a block is
    (element, text, characters of it that are links). A tag that is cut off at the end
    of the page is left out. An open paragraph ends where another block begins."""
    elements, blocks = [(-1, "page", "")], []
    open_at, text, linked = [0], [], 0
    in_link, at = False, 0

    def end_block():
        nonlocal linked
        line = " ".join(unescape("".join(text)).split())
        if line:
            blocks.append((open_at[-1], line, min(linked, len(line))))
        text.clear()
        linked = 0

    tokens = list(_TOKEN.finditer(html))
    hidden, shown_from = _hidden_parts(tokens), 0
    for number, token in enumerate(tokens):
        if number < shown_from:
            at = token.end()
            continue
        if token.start() > at:
            text.append(html[at:token.start()])
            if in_link:
                linked += token.start() - at
        at = token.end()
        closing, tag, rest = token.group(2, 3, 4) if token.group(3) else token.group(5, 6, 7)
        if tag is None:
            continue
        tag = tag.lower()
        if tag in HIDDEN:
            shown_from = hidden.get(number, number) + 1
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                text.append(" ")
            continue
        end_block()
        in_link = False
        if closing:
            for k in range(len(open_at) - 1, 0, -1):
                if elements[open_at[k]][1] == tag:
                    del open_at[k:]
                    break
            continue
        last = elements[open_at[-1]][1]
        if last == "p" or last == tag == "li":
            open_at.pop()
        elements.append((open_at[-1], tag, _names_of(rest)))
        if tag not in VOID:
            open_at.append(len(elements) - 1)
    if at < len(html):
        text.append(html[at:])
    end_block()
    return elements, blocks
