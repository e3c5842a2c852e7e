"""HTML pages as blocks of text, each with the elements that hold it."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

UNREAD = {"script", "style", "template", "noscript", "svg", "iframe", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "mark", "meta", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
# An element that starts closes open ones of its group, up to the group's container.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"})}
NAME_PARTS = re.compile(r"[a-z]+")


class Block(NamedTuple):
    """A block's text, its share of link text, and names from the elements around it."""

    text: str
    linked: float
    path: tuple[str, ...]


class BlockReader(HTMLParser):
    """Collects a page's blocks in order. Text is a block of its own between the
    starts and ends of elements that aren't inline."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.parts: list[str] = []
        self.links = self.linked = self.unread = 0

    def finish_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            path = tuple(name for _, names in self.open for name in names)
            self.blocks.append(Block(text, min(self.linked / len(text), 1.0), path))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in UNREAD:
            self.unread += 1
        elif tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
        else:
            self.finish_block()
            if tag in CLOSES:
                self.close_until(*CLOSES[tag])
            elif self.open and self.open[-1][0] == "p":
                self.open.pop()
            if tag not in VOID:
                named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
                self.open.append((tag, (f"<{tag}>", *NAME_PARTS.findall(named))))

    def close_until(self, same: set[str], container: set[str]) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in container:
                return
            if self.open[i][0] in same:
                del self.open[i:]
                return

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in UNREAD:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in UNREAD:
            self.unread = max(self.unread - 1, 0)
        elif tag in INLINE:
            self.links = max(self.links - (tag == "a"), 0)
        else:
            self.finish_block()
            self.links = 0
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def read_blocks(html: str | None) -> list[Block]:
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.finish_block()
    return reader.blocks
