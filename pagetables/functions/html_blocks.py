"""Per-page HTML matching, run inside Spark tasks over Arrow batches.

Parsing is lenient, in the way browsers' simple tree builders are:

- an element stays open until its own end tag or an ancestor's end tag closes it;
- end tags with no open element of that name are ignored;
- void elements (``br``, ``img``, ``meta`` ...) close at once;
- ``script`` and ``style`` content, comments and declarations give no elements or text;
- entities are decoded in text and attribute values.

A class selector matches one whitespace-separated token of the ``class`` attribute. The text of
an element is its descendant text nodes, each stripped of Unicode white space and joined with
no separator, so ``a <b>b</b> c`` reads ``abc``.

One parse of a page yields both its record blocks and its "next" link.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

# Elements that never have content or an end tag in HTML.
VOID_ELEMENTS = frozenset([
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
    "source", "track", "wbr",
])

# Elements whose content is raw text, not markup.
RAW_TEXT_ELEMENTS = frozenset(["script", "style"])

_CLASS_SPLIT = re.compile(r"[ \t\n\f\r]+")


class Element:
    # Elements don't know their parents: without such circles a page's tree is freed at once.
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = attrs
        self.children = []

    def has_class(self, token: str) -> bool:
        value = self.attrs.get("class")
        return bool(value) and token in _CLASS_SPLIT.split(value)

    def iter(self):
        """Descendant elements in start-tag order (this element excluded)."""
        stack = [c for c in reversed(self.children) if isinstance(c, Element)]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Element))

    def find(self, tag: str, cls: str | None = None):
        for node in self.iter():
            if node.tag == tag and (cls is None or node.has_class(cls)):
                return node
        return None

    def find_all(self, tag: str, cls: str | None = None):
        return [n for n in self.iter() if n.tag == tag and (cls is None or n.has_class(cls))]

    def text(self) -> str:
        parts = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                s = node.strip()
                if s:
                    parts.append(s)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.open = [self.root]
        self.raw_depth = 0
        self.last_was_text = False

    def _attrs(self, attrs):
        out = {}
        for k, v in attrs:
            if k not in out:
                out[k] = "" if v is None else v
        return out

    def handle_starttag(self, tag, attrs):
        self.last_was_text = False
        if self.raw_depth:
            return
        if tag in RAW_TEXT_ELEMENTS:
            self.raw_depth += 1
            self.raw_tag = tag
            return
        node = Element(tag, self._attrs(attrs))
        self.open[-1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.last_was_text = False
        if self.raw_depth or tag in RAW_TEXT_ELEMENTS:
            return
        self.open[-1].children.append(Element(tag, self._attrs(attrs)))

    def handle_endtag(self, tag):
        self.last_was_text = False
        if self.raw_depth:
            if tag == self.raw_tag:
                self.raw_depth = 0
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        if self.raw_depth:
            return
        children = self.open[-1].children
        if self.last_was_text and children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)
        self.last_was_text = True

    def handle_comment(self, data):
        self.last_was_text = False

    def handle_decl(self, decl):
        self.last_was_text = False

    def handle_pi(self, data):
        self.last_was_text = False

    def unknown_decl(self, data):
        self.last_was_text = False

    def parse_marked_section(self, i, report=1):
        """Skip sections such as ``<![if x]>``, known or not, like comments."""
        end = self.rawdata.find(">", i)
        if end >= 0:
            self.unknown_decl("")
        return end + 1 if end >= 0 else -1


def parse_html(html: str) -> Element:
    """Parse a page into an element tree under a ``#document`` root."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _first_text(block: Element, tag: str, cls: str) -> str:
    node = block.find(tag, cls)
    return node.text() if node is not None else ""


def extract_page(html: str, block=("div", "quote"), text=("span", "text"),
                 author=("small", "author"), tag=("a", "tag"), next_item=("li", "next")):
    """Blocks and next-link href of one page.

    Returns ``(blocks, href)`` where blocks is a list of dicts with quote_text, author and tags
    in start-tag order, and href is the first ``a`` of the first next item, or None when the
    item, the link or a non-empty href is missing.
    """
    root = parse_html(html)
    blocks = []
    next_node = None
    for node in root.iter():
        if node.tag == block[0] and node.has_class(block[1]):
            blocks.append({
                "quote_text": _first_text(node, *text),
                "author": _first_text(node, *author),
                "tags": [a.text() for a in node.find_all(*tag)],
            })
        elif next_node is None and node.tag == next_item[0] and node.has_class(next_item[1]):
            next_node = node
    href = None
    if next_node is not None:
        link = next_node.find("a")
        if link is not None:
            href = link.attrs.get("href") or None
    return blocks, href


def parse_batches(batches, selectors=None, at_once=100):
    """``mapInArrow`` body: parse the ``html`` column of each batch.

    Every input column is passed through; ``available``, ``next_href``, ``block_count`` and
    ``blocks`` are appended. Rows without html get ``available`` false and no blocks. Only
    ``at_once`` pages and their blocks are held as Python objects.
    """
    import pyarrow as pa

    block_type = pa.list_(pa.struct([
        ("quote_text", pa.string()), ("author", pa.string()),
        ("tags", pa.list_(pa.string()))]))
    kwargs = selectors or {}
    for batch in (b.slice(i, at_once) for b in batches for i in range(0, b.num_rows, at_once)):
        htmls = batch.column(batch.schema.get_field_index("html")).to_pylist()
        available, hrefs, counts, blocks = [], [], [], []
        for html in htmls:
            if html is None:
                available.append(False)
                hrefs.append(None)
                counts.append(0)
                blocks.append(None)
                continue
            page_blocks, href = extract_page(html, **kwargs)
            available.append(True)
            hrefs.append(href)
            counts.append(len(page_blocks))
            blocks.append(page_blocks)
        keep = [i for i, name in enumerate(batch.schema.names) if name != "html"]
        arrays = [batch.column(i) for i in keep] + [
            pa.array(available, pa.bool_()), pa.array(hrefs, pa.string()),
            pa.array(counts, pa.int32()), pa.array(blocks, block_type)]
        names = [batch.schema.names[i] for i in keep] + [
            "available", "next_href", "block_count", "blocks"]
        yield pa.RecordBatch.from_arrays(arrays, names=names)
