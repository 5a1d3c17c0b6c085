"""The visible text of a web page as blocks, each with what its place in the page says about it."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that stand inside a line; all others part the text into blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head iframe noscript object script style svg template title".split())
# An element whose opening ends an open one of the second kind; a missing end tag is common and allowed.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPE = frozenset("ul ol dl table select".split())
NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    """``text`` has single spaces. ``signs`` describe it; ``with_last`` says if it has the same parent as the block before."""

    text: str
    signs: set[str]
    with_last: bool


@dataclass
class _Element:
    tag: str
    signs: frozenset[str]
    number: int
    parent: int = 0


def _shape(text: str, linked: int) -> set[str]:
    """Signs of the text itself: its length, links and marks."""
    words, share = text.count(" ") + 1, linked / len(text)
    length = next(n for n in (2, 5, 12, 30, 1 << 62) if words <= n)
    links = "all" if share > 0.8 else "some" if share > 0.2 else "none"
    signs = {f"words {length}", f"links {links}", f"words {length} links {links}"}
    signs |= {"sentence"} if text[-1] in ".!?:;…\"”»" else set()
    return signs | ({"rights"} if re.search("©|copyright|all rights", text, re.I) else set())


class _Blocks(HTMLParser):
    def __init__(self, known: frozenset[str] | None):
        super().__init__(convert_charrefs=True)
        self.known, self.blocks = known, []
        self.open, self.made = [_Element("html", frozenset(), 0)], 0
        self.parts, self.linked, self.links, self.unseen = [], 0, 0, []
        self.last_parent = -1

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            here = self.open[-1]
            signs = {*here.signs, f"in {here.tag}", *_shape(text, self.linked)}
            self.blocks.append(Block(text, signs, here.parent == self.last_parent))
            self.last_parent = here.parent
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body":
            self.unseen = []
        if tag in UNSEEN:
            self.end_block()
            self.unseen.append(tag)
        if self.unseen:
            return
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
            return
        self.end_block()
        self.links = 0
        if tag in VOID:
            return
        if self.open[-1].tag == "p":
            self.open.pop()
        for at in range(len(self.open) - 1, 0, -1) if tag in ENDS else ():
            if self.open[at].tag in ENDS[tag]:
                del self.open[at:]
            elif self.open[at].tag in SCOPE:
                break
        names = {f"name {n.lower()}" for k, v in attrs if k in ("class", "id", "role") and v for n in NAMES.findall(v)}
        signs = {f"under {tag}", *names}
        if self.known is not None:
            signs &= self.known
        self.made += 1
        self.open.append(_Element(tag, self.open[-1].signs | signs, self.made, self.open[-1].number))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # HTML ignores the closing slash

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            if tag in self.unseen:
                del self.unseen[self.unseen.index(tag) :]
            return
        if tag in INLINE:
            self.links -= tag == "a" and self.links > 0
            return
        self.end_block()
        at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag), None)
        if at:
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def page_blocks(html: str | None, known: frozenset[str] | None = None) -> list[Block]:
    """All blocks of visible text in page order; signs of elements are kept if ``known``, or all without it."""
    parser = _Blocks(known)
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks
