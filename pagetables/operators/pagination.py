"""Walk "next"-linked page chains for every start URL at once.

A walk starts at its start URL (page 1) and follows ``next_url``; it ends after a page with
no next link, before a URL that is absent or unavailable, and before a URL already visited
in the same walk. Pages without records do not end it.

Walking one step per round would need as many rounds as the longest chain. Instead the walks
are extended by pointer doubling over the functional graph ``url -> next page``:

- ``J_k`` maps a page to the page ``2^k`` steps ahead (only where all steps exist); ``J_{k+1}``
  is ``J_k`` joined with itself.
- ``R_k`` holds ``(start_url, url, depth)`` for every page at depth ``< 2^k``; ``R_{k+1}`` adds
  ``R_k`` shifted by ``J_k``, keeping the least depth per ``(start_url, url)``.

If a round adds no new pair, every walk is complete: the walk either ended or its first repeat
lies within the depths already covered. That takes about ``log2`` of the longest walk rounds,
each a join against the page-sized jump table, and each round is checkpointed to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.functions.text import trim_spaces
from pagetables.session import materialize


def follow_pagination(starts: DataFrame, links: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Number the pages of every walk from 1.

    ``starts`` has ``start_url``; ``links`` has ``(url, next_url)`` for every current available
    page. Returns ``(start_url, page_number, url)``; a start URL that is not an available page
    gives no rows.
    """
    nodes = links.select("url")
    step = (links.where(F.col("next_url").isNotNull())
            .join(nodes.withColumnRenamed("url", "next_url"), "next_url", "left_semi")
            .select("url", F.col("next_url").alias("target")))
    reached = materialize(
        starts.select("start_url").distinct()
        .join(nodes, F.col("start_url") == F.col("url"), "inner")
        .select("start_url", "url", F.lit(0).cast("long").alias("depth")))
    jump = materialize(step)
    size = reached.count()
    span = 1
    for _ in range(max_rounds):
        shifted = (reached.join(jump, "url")
                   .select("start_url", F.col("target").alias("url"),
                           (F.col("depth") + F.lit(span)).alias("depth")))
        grown = materialize(reached.unionByName(shifted)
                            .groupBy("start_url", "url").agg(F.min("depth").alias("depth")))
        new_size = grown.count()
        reached = grown
        if new_size == size:
            break
        size = new_size
        a, b = jump.alias("a"), jump.alias("b")
        jump = materialize(a.join(b, F.col("a.target") == F.col("b.url"))
                           .select(F.col("a.url").alias("url"), F.col("b.target").alias("target")))
        span *= 2
    else:
        raise RuntimeError("chain walk did not converge")
    return reached.select("start_url", (F.col("depth") + 1).alias("page_number"), "url")


def walk_summary(starts: DataFrame, walks: DataFrame, current: DataFrame,
                 fetches: DataFrame) -> DataFrame:
    """How far each walk went, its records and why it stopped.

    ``current`` has the current available pages' ``url, next_url, block_count``; ``fetches``
    has every URL's current fetch with ``url, available``. stop_reason is 'end', 'cycle',
    'missing' (no stored fetch) or 'unavailable'; stop_url is the URL not entered.
    """
    su = starts.select("start_url").distinct()
    per_walk = (walks.join(current.select("url", "next_url", "block_count"), "url")
                .groupBy("start_url")
                .agg(F.count(F.lit(1)).alias("pages"),
                     F.sum("block_count").cast("long").alias("records"),
                     F.max(F.struct("page_number", "next_url")).alias("last")))
    last_next = per_walk.select("start_url", F.col("last.next_url").alias("stop_url"))
    seen = walks.select(F.col("start_url").alias("v_start"), F.col("url").alias("v_url"))
    visited = (last_next.join(seen, (F.col("start_url") == F.col("v_start"))
                              & (F.col("stop_url") == F.col("v_url")), "left_semi")
               .select("start_url", F.lit(True).alias("visited")))
    status = fetches.select(F.col("url").alias("stop_url"), F.col("available").alias("stop_ok"))
    walked = (per_walk.select("start_url", "pages", "records", F.col("last.next_url")
                              .alias("stop_url"))
              .join(visited, "start_url", "left")
              .join(status, "stop_url", "left"))
    reason = (F.when(F.col("stop_url").isNull(), F.lit("end"))
              .when(F.col("visited"), F.lit("cycle"))
              .when(F.col("stop_ok").isNull(), F.lit("missing"))
              .when(~F.col("stop_ok"), F.lit("unavailable"))
              .otherwise(F.lit("cycle")))
    walked = walked.select("start_url", "pages", "records", reason.alias("stop_reason"),
                           "stop_url")
    unwalked = (su.join(walked.select("start_url"), "start_url", "left_anti")
                .join(status, F.col("start_url") == F.col("stop_url"), "left")
                .select("start_url", F.lit(0).cast("long").alias("pages"),
                        F.lit(0).cast("long").alias("records"),
                        F.when(F.col("stop_ok").isNull(), F.lit("missing"))
                        .otherwise(F.lit("unavailable")).alias("stop_reason"),
                        F.col("start_url").alias("stop_url")))
    return walked.unionByName(unwalked)


def page_record_counts(walks: DataFrame, current: DataFrame) -> DataFrame:
    """Records per walked page, zeros included, plus one total row per start URL.

    The total row has page_number and url NULL, as a ``rollup`` over (start_url, page) gives.
    """
    per_page = walks.join(current.select("url", "block_count"), "url")
    return (per_page.rollup("start_url", F.struct("page_number", "url").alias("p"))
            .agg(F.sum("block_count").cast("long").alias("records"))
            .where(F.col("start_url").isNotNull())
            .select("start_url", F.col("p.page_number").alias("page_number"),
                    F.col("p.url").alias("url"), "records"))


def unreached_pages(current: DataFrame, walks: DataFrame) -> DataFrame:
    """Current available pages that no walk reaches, with page_id, fetched_at and blocks."""
    return (current.join(walks.select("url").distinct(), "url", "left_anti")
            .select("url", "page_id", F.col("fetched_at").cast("timestamp").alias("fetched_at"),
                    F.col("block_count").cast("long").alias("blocks")))


def start_url_contribution(starts: DataFrame, walks: DataFrame, current: DataFrame) -> DataFrame:
    """What each start URL's walk brings: pages, quotes, and quotes that it alone or first has.

    ``current`` has ``url``, ``fetched_at`` and the parsed ``blocks`` of each available page. A
    quote is a distinct trimmed text and author. ``exclusive_quotes`` are on no other walk.
    ``first_quotes`` are those whose earliest fetch is this walk's; equal times go to the start URL
    first in byte order. Every quote is some walk's first, so they add up to all quotes.
    """
    blocks = current.select("url", "fetched_at", F.explode("blocks").alias("b")).select(
        "url", "fetched_at", trim_spaces("b.quote_text").alias("quote_text"),
        trim_spaces("b.author").alias("author")).where("quote_text != '' and author != ''")
    found = materialize(walks.join(blocks, "url").groupBy("start_url", "quote_text", "author")
                        .agg(F.min("fetched_at").alias("fetched_at")))
    owned = (found.groupBy("quote_text", "author")
             .agg(F.min(F.struct("fetched_at", "start_url")).alias("first"), F.count("*").alias("walks"))
             .groupBy("first.start_url")
             .agg(F.count("*").alias("first_quotes"), F.count_if(F.col("walks") == 1).alias("exclusive_quotes")))
    out = starts.select("start_url").distinct()
    for part in (walks.groupBy("start_url").agg(F.count("*").alias("pages")),
                 found.groupBy("start_url").agg(F.count("*").alias("quotes")), owned):
        out = out.join(part, "start_url", "left")
    return out.fillna(0).select("start_url", "pages", "quotes", "exclusive_quotes", "first_quotes")
