"""Splitting web pages into leaf blocks of text, described by where they stand and how they read."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

#: Elements that are part of a line of text; all others begin and end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text, or only in the controls of a form.
HIDDEN = set("button datalist head iframe noscript object script select style svg template textarea title".split())
#: Elements that can stand in a head; any other one, or text, ends a head left open.
IN_HEAD = set("base basefont bgsound head link meta noframes noscript script style template title".split())
#: Elements that an opening one of the same kind closes, unless a list or table lies between.
CLOSING = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "td": "td th", "th": "td th", "option": "option"}
_NAMES = re.compile("[a-z]{2,}")
_MARKUP = re.compile("<[!?/a-zA-Z]")


class Block(NamedTuple):
    text: str
    features: frozenset[str]


class _Open(NamedTuple):
    tag: str
    around: frozenset[str]  # what all elements from the root to this one are called
    own: frozenset[str]
    hidden: bool


class _Splitter(HTMLParser):
    def __init__(self, known: frozenset[str] | None) -> None:
        super().__init__(convert_charrefs=True)
        self.known = known
        self.stack = [_Open("", frozenset(), frozenset(), False)]
        self.open_tags: dict[str, int] = {}
        self.links = 0
        self.parts: list[str] = []
        self.linked = 0
        self.blocks: list[Block] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.stack[-1].tag == "head" and tag not in IN_HEAD:
            self.pop()
        if tag in INLINE:
            if tag == "br":
                self.parts.append(" ")
            if tag == "a":
                self.links = 1
            return
        self.end_block()
        if tag in VOID:
            return
        if tag in CLOSING and self.stack[-1].tag in CLOSING[tag].split() or self.stack[-1].tag == "p":
            self.pop()
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        names = {tag, *("." + n for n in _NAMES.findall(named))}
        top = self.stack[-1]
        around, own = ({f"{kind} {n}" for n in names} for kind in ("within", "in"))
        if self.known is not None:
            around, own = around & self.known, own & self.known
        self.stack.append(_Open(tag, top.around | around if around - top.around else top.around, frozenset(own), top.hidden or tag in HIDDEN))
        self.open_tags[tag] = self.open_tags.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            if tag == "a":
                self.links = 0
            return
        self.end_block()
        while self.open_tags.get(tag):
            if self.pop() == tag:
                break

    def handle_data(self, data: str) -> None:
        if self.stack[-1].tag == "head" and data.strip():
            self.pop()
        if not self.stack[-1].hidden:
            self.parts.append(data)
            self.linked += self.links * len(data)

    def parse_html_declaration(self, i: int) -> int:
        if self.rawdata.startswith("<![", i):  # pages have no marked sections; browsers take them for comments
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def close(self) -> None:
        """End the page. A comment or tag that never ends reaches up to here and isn't text."""
        if _MARKUP.match(self.rawdata):
            self.rawdata = ""
        super().close()

    def pop(self) -> str:
        tag = self.stack.pop().tag
        self.open_tags[tag] -= 1
        return tag

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split()) if self.parts else ""
        if text:
            top = self.stack[-1]
            reads = {
                f"size {min(len(text) // 8, 255).bit_length()}",
                f"links {min(4 * self.linked // len(text), 3)}",
                "sentence" if text[-1] in ".!?…" else "no sentence",
            }
            self.blocks.append(Block(text, top.around | top.own | reads))
        self.parts, self.linked, self.links = [], 0, 0


def split_page(html: str, known: frozenset[str] | None = None) -> list[Block]:
    """The blocks with text in page order, with the features among `known` (None: all)."""
    splitter = _Splitter(known)
    splitter.feed(html)
    splitter.close()
    splitter.end_block()
    return splitter.blocks
