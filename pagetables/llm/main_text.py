"""Main text of web pages by a tree-structured graphical model over their elements.

Every element is content or not. An element's tag, names, amount of text and links speak for
either, and so does its parent: potentials connect each element with the one around it. Messages
from the leaves up and from the root down (sum-product) give the exact probability of each
element, and the text of those that are rather content is kept.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.llm.dom import Page
from pagetables.llm.labelled_pages import ARTICLE, PARTS, labelled_page
from pagetables.llm.tasks import map_batches

#: Parts of class names and ids that are looked for; short ones have to be the whole word.
NAMES = sorted({w for names in (" ".join(ARTICLE), *(n for _, n in PARTS.values()))
                for w in names.replace("-", " ").split()})

#: Tags that say nothing beyond what the element around them says.
IMPLIED = frozenset("li dt dd tr td th tbody thead option".split())


def _evidence(page: Page) -> list[list[str]]:
    """What speaks for or against each element of ``page``."""
    sizes = [sum(len(page.blocks[b][1]) for b in n.blocks) for n in page.nodes]
    within, linked = sizes.copy(), [sum(page.blocks[b][2] for b in n.blocks) for n in page.nodes]
    for i in range(len(page.nodes) - 1, 0, -1):
        within[page.nodes[i].parent] += within[i]
        linked[page.nodes[i].parent] += linked[i]
    out = []
    for node, size, text, links in zip(page.nodes, sizes, within, linked):
        found = {f"name {n}" for w in node.words for n in NAMES if n == w or len(n) > 3 and n in w}
        out.append([f"size {min(len(str(size)), 4) if size else 0}", *(sorted(found) or [f"no name {node.tag}"])]
                   + [f"tag {node.tag}"] * (node.tag not in IMPLIED)
                   + [f"links {2 * links > text} {node.tag}"] * bool(text))
    return out


@dataclass
class TreeModel:
    """``evidence``: log odds of content for each sign.

    ``child[tag][p][c]``: probability that an element in a ``tag`` is c (1: content) when the
    ``tag`` is p; under "" for tags that weren't seen.
    """

    evidence: dict[str, float]
    child: dict[str, tuple[tuple[float, float], tuple[float, float]]]

    def around(self, page: Page, parent: int) -> tuple[tuple[float, float], tuple[float, float]]:
        return self.child.get(page.nodes[parent].tag, self.child[""])

    def marginals(self, page: Page) -> list[float]:
        """The probability of each element to be content, given the whole page."""
        below = []
        for signs in _evidence(page):
            p = 1 / (1 + exp(-max(-30.0, min(30.0, sum(self.evidence.get(s, 0.0) for s in signs)))))
            below.append([1 - p, p])
        up = [(1.0, 1.0)] * len(below)
        for i in range(len(below) - 1, -1, -1):
            b, parent = below[i], page.nodes[i].parent
            total = b[0] + b[1]
            b[0], b[1] = b[0] / total, b[1] / total
            if parent >= 0:
                up[i] = tuple(t[0] * b[0] + t[1] * b[1] for t in self.around(page, parent))
                top = below[parent]
                top[0], top[1] = top[0] * up[i][0], top[1] * up[i][1]
                if top[0] + top[1] < 1e-100:
                    top[0], top[1] = top[0] * 1e100, top[1] * 1e100
        out: list[float] = []
        for i, b in enumerate(below):
            parent = page.nodes[i].parent
            if parent < 0:
                out.append(b[1])
                continue
            other, content = self.around(page, parent)
            out.append(b[1] * ((1 - out[parent]) * other[1] / up[i][0]
                               + out[parent] * content[1] / up[i][1]))
        return out

    def main_text(self, html: str) -> str:
        """The blocks of content in the order of the page, one to a line."""
        page = Page(html)
        kept = self.marginals(page)
        return "\n".join(text for node, text, _ in page.blocks if kept[node] >= 0.5)


def fit_tree(pages: Iterable[tuple[str, set[str]]]) -> TreeModel:
    """Learn from pages and the texts of their content blocks.

    An element is content if its own text is, or, without text of its own, if any below it is.
    """
    signs = (Counter(), Counter())
    pairs: dict[str, list[list[float]]] = defaultdict(lambda: [[1.0, 1.0], [1.0, 1.0]])
    total = [0, 0]
    for html, content in pages:
        page = Page(html)
        is_content = [any(page.blocks[b][1] in content for b in n.blocks) for n in page.nodes]
        for i in range(len(page.nodes) - 1, 0, -1):
            if is_content[i] and not page.nodes[page.nodes[i].parent].blocks:
                is_content[page.nodes[i].parent] = True
        for node, found, own in zip(page.nodes, _evidence(page), is_content):
            total[own] += 1
            signs[own].update(found)
            if node.parent >= 0:
                for tag in (page.nodes[node.parent].tag, ""):
                    pairs[tag][is_content[node.parent]][own] += 1
    return TreeModel(
        {s: log((signs[1][s] + 0.5) / (total[1] + 1)) - log((signs[0][s] + 0.5) / (total[0] + 1))
         for s in signs[0] | signs[1]},
        {tag: tuple((a / (a + b), b / (a + b)) for a, b in p) for tag, p in pairs.items()})


def extract_text(pages: DataFrame, model: TreeModel, html_col: str = "html") -> DataFrame:
    """``pages`` with the main ``text`` of each page instead of its HTML, and its ``n_chars``.

    Character references are decoded and white space within a block is one space. A page that is
    null, empty or without content has the empty text. Columns named like the new ones are
    replaced.
    """
    others = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    pages = pages.select(*others, F.col(html_col).alias("text"))
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [shared.value.main_text(h.as_py() or "") for h in part["text"]]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(texts, part["text"].type)], names=part.schema.names)

    return map_batches(pages, extract, pages.schema).withColumn("n_chars", F.length("text").cast("long"))


def extract_pages(spark: SparkSession, data_dir: str, training_pages: int = 1000) -> DataFrame:
    """The main text of all stored pages."""
    model = fit_tree(labelled_page(seed) for seed in range(training_pages))
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"),
                        model)
