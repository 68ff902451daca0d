"""The blocks of text of an HTML page and the elements around them."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

#: Elements that don't start a new block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label
    mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("""area base br col embed hr img input link meta param source track wbr""".split())
#: Elements whose text isn't read by people.
HIDDEN = frozenset("""head iframe noscript object script style svg template textarea title""".split())
#: What can stand in a head; anything else ends it, as </head> may be left out.
IN_HEAD = frozenset("""base basefont bgsound link meta noframes noscript script style template title""".split())
#: An open element of the first kind ends when one of the second starts.
CLOSED_BY = {"p": frozenset("""address article aside blockquote div dl fieldset footer form h1 h2 h3 h4
    h5 h6 header hr main nav ol p pre section table ul""".split()),
             "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
             "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]),
             "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"])}


@dataclass
class Node:
    """An element with the text that it holds outside of other blocks, in pieces by position."""

    tag: str
    words: tuple[str, ...]
    parent: int
    blocks: list[int] = field(default_factory=list)


class Page(HTMLParser):
    """``nodes`` in document order (parents first) and ``blocks``: node, text, text in links."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("html", (), -1)]
        self.blocks: list[tuple[int, str, int]] = []
        self._open: list[tuple[str, int]] = [("", 0)]
        self._opened: Counter[str] = Counter()
        self._text: list[str] = []
        self._links = self._hidden = self._linked = 0
        self.feed(html)
        self.close()
        self._end_block()

    def parse_marked_section(self, i, report=1):
        """Sections such as <![if x]> that the parser doesn't know are skipped like comments."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            node = next(n for _, n in reversed(self._open) if n >= 0)
            self.nodes[node].blocks.append(len(self.blocks))
            self.blocks.append((node, text, self._linked))
        self._text, self._linked = [], 0

    def _end_head(self) -> None:
        if self._open[-1][0] == "head":
            self._end_block()
            self._close_from(len(self._open) - 1)

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self._end_head()
        if tag == "br":
            self._text.append(" ")
        if tag in VOID or tag in INLINE:
            if tag not in VOID:
                self._open.append((tag, -1))
                self._opened[tag] += 1
                self._links += tag == "a"
            return
        self._end_block()
        while len(self._open) > 1:
            # Inline elements that were left open end with their block.
            at = next((k for k in range(len(self._open) - 1, 0, -1) if self._open[k][1] >= 0), 0)
            if not at or tag not in CLOSED_BY.get(self._open[at][0], ()):
                break
            self._close_from(at)
        parent = next(n for _, n in reversed(self._open) if n >= 0)
        words = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        for mark in "-_:":
            words = words.replace(mark, " ")
        self.nodes.append(Node(tag, tuple(words.split()), parent))
        self._open.append((tag, len(self.nodes) - 1))
        self._opened[tag] += 1
        self._hidden += tag in HIDDEN

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def _close_from(self, at: int) -> None:
        for tag, _ in self._open[at:]:
            self._opened[tag] -= 1
            self._links -= tag == "a"
            self._hidden -= tag in HIDDEN
        del self._open[at:]

    def handle_endtag(self, tag):
        if not self._opened[tag]:
            return
        at = next((k for k in range(len(self._open) - 1, 0, -1) if self._open[k][0] == tag), 0)
        if at:
            if any(n >= 0 for _, n in self._open[at:]):
                if tag in INLINE:
                    return
                self._end_block()
            self._close_from(at)

    def handle_data(self, data):
        if self._hidden and data.strip():
            self._end_head()
        if not self._hidden:
            self._text.append(data)
            if self._links:
                self._linked += len(data.strip())
