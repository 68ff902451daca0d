"""Connected components of the next-link graph, taken as undirected.

Every page has at most one next link, so the graph is functional: each weakly connected
component drains into exactly one sink, either a page without a usable next link or a single
cycle. Components are therefore found by pointer doubling instead of label propagation,
whose rounds would grow with the length of the longest chain:

1. ``g_0(u)`` is u's successor (u itself at a sink); ``g_{k+1} = g_k . g_k``. The image of
   ``g_k`` shrinks until it is exactly the set of sinks and cycle members, which is detected
   when the image stops shrinking (then ``g_k`` permutes its own image).
2. On those nodes, doubling a window minimum along the successor gives every cycle's least
   member; the window has covered the whole cycle exactly when no minimum changes any more.
3. The sink of ``u`` is the cycle minimum (or the sink itself) of ``g_k(u)``; a component is
   all nodes with the same sink, labelled with its least URL.

Each round is one self-join of the vertex-sized table plus a count, checkpointed to cut
lineage; the number of rounds is logarithmic in the longest chain and the longest cycle.
Strings compare in UTF-8 byte order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.session import materialize


def _compose(g: DataFrame) -> DataFrame:
    a, b = g.alias("a"), g.alias("b")
    return (a.join(b, F.col("a.to") == F.col("b.node"))
            .select(F.col("a.node").alias("node"), F.col("b.to").alias("to")))


def functional_components(vertices: DataFrame, succ: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Weakly connected components of a graph with at most one successor per vertex.

    ``vertices`` has ``node``; ``succ`` has ``(node, to)`` with unique ``node``, every ``to``
    also a vertex. Returns ``(node, component, size)``; component is the least node.
    """
    nodes = vertices.select("node").distinct()
    g = materialize(nodes.join(succ, "node", "left")
                    .select("node", F.coalesce("to", "node").alias("to")))
    f = g
    image = g.select("to").distinct().count()
    for _ in range(max_rounds):
        nxt = materialize(_compose(g))
        nxt_image = nxt.select("to").distinct().count()
        g = nxt
        if nxt_image == image:
            break
        image = nxt_image
    else:
        raise RuntimeError("successor doubling did not converge")
    # Sinks and cycle members, with their successor restricted to themselves.
    core = g.select(F.col("to").alias("node")).distinct()
    h = materialize(f.join(core, "node", "left_semi"))
    low = materialize(h.select("node", F.least("node", "to").alias("low")))
    for _ in range(max_rounds):
        ahead = low.select(F.col("node").alias("to"), F.col("low").alias("ahead"))
        grown = materialize(h.join(low, "node").join(ahead, "to")
                            .select("node", F.least("low", "ahead").alias("low")))
        changed = (grown.join(low.withColumnRenamed("low", "prev"), "node")
                   .where(F.col("low") != F.col("prev")).limit(1).count())
        low = grown
        if changed == 0:
            break
        h = materialize(_compose(h))
    else:
        raise RuntimeError("cycle minimum did not converge")
    sink = (g.join(low.select(F.col("node").alias("to"), F.col("low").alias("sink")), "to")
            .select("node", "sink"))
    comp = sink.groupBy("sink").agg(F.min("node").alias("component"),
                                    F.count(F.lit(1)).alias("size"))
    return sink.join(comp, "sink").select("node", "component", "size")


def link_components(page_urls: DataFrame, links: DataFrame) -> DataFrame:
    """Components of stored pages and their next links: ``(url, component, size)``."""
    succ = (links.where(F.col("next_url").isNotNull())
            .select(F.col("url").alias("node"), F.col("next_url").alias("to")))
    vertices = (page_urls.select(F.col("url").alias("node"))
                .unionByName(succ.select(F.col("to").alias("node"))))
    return functional_components(vertices, succ).select(
        F.col("node").alias("url"), "component", "size")
