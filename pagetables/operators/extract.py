"""Extraction over a table of stored page fetches.

Every fetch is parsed once, in place, by ``mapInArrow``; the parse returns both the record
blocks and the next link, and drops the HTML, so the raw markup is never shuffled. Choosing the
current fetch per URL then moves only the parsed, much smaller rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.functions import html_blocks, urls
from pagetables.session import ship_by_value

ship_by_value(html_blocks)

BLOCK = T.StructType([
    T.StructField("quote_text", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
])

PARSED_FIELDS = [
    T.StructField("available", T.BooleanType()),
    T.StructField("next_href", T.StringType()),
    T.StructField("block_count", T.IntegerType()),
    T.StructField("blocks", T.ArrayType(BLOCK)),
]

META = ["page_id", "url", "fetched_at", "http_status"]


def parse_pages(pages: DataFrame, selectors: dict | None = None, spread: bool = True) -> DataFrame:
    """Parse every fetch: page columns (html dropped) plus available, next_href, block_count,
    blocks. ``selectors`` overrides the ``(tag, class)`` pairs of ``extract_page``.

    With ``spread``, an input held in fewer splits than there are cores is spread first.
    """
    cols = [c for c in pages.columns if c != "html"]
    schema = T.StructType([pages.schema[c] for c in cols] + PARSED_FIELDS)
    selectors = dict(selectors or {})
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if spread and not pages.isStreaming and pages.rdd.getNumPartitions() < cores:
        # Parsing is CPU-bound Python; a small input held in few splits would run on a few
        # cores. Large inputs already have many splits and are parsed where they are read.
        pages = pages.repartition(cores)

    def parse(batches):
        return html_blocks.parse_batches(batches, selectors)

    return pages.mapInArrow(parse, schema)


def with_available(pages: DataFrame) -> DataFrame:
    """Fetch metadata with ``available`` (html not NULL), without parsing."""
    return pages.select(*META, F.col("html").isNotNull().alias("available"))


def latest(fetches: DataFrame) -> DataFrame:
    """One current fetch per URL: greatest fetched_at, then greatest page_id.

    Every other column is carried from the winning fetch; ``fetch_count`` counts the URL's rows.
    An older available copy never replaces a newer unavailable one. The winner is a grouped
    ``max`` over a struct led by the ordering columns, which Spark combines map-side.
    """
    payload = [c for c in fetches.columns if c not in ("url", "fetched_at", "page_id")]
    best = fetches.groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id", *payload)).alias("w"),
        F.count(F.lit(1)).alias("fetch_count"))
    return best.select("url", "w.fetched_at", "w.page_id",
                       *[F.col("w." + c).alias(c) for c in payload], "fetch_count")


def latest_page_fetch(pages: DataFrame) -> DataFrame:
    """Current fetch per URL with page_id, fetched_at, http_status, available, fetch_count."""
    cur = latest(with_available(pages))
    return cur.select("url", "page_id", F.col("fetched_at").cast("timestamp").alias("fetched_at"),
                      "http_status", "available", "fetch_count")


LATEST_PAGE_FETCH_SQL = """
SELECT url, arg_max(page_id, (fetched_at, page_id)) AS page_id, max(fetched_at) AS fetched_at,
       arg_max(http_status, (fetched_at, page_id)) AS http_status,
       arg_max(html IS NOT NULL, (fetched_at, page_id)) AS available, count(*) AS fetch_count
FROM quote_pages GROUP BY url
"""


def current_parsed(pages: DataFrame, selectors: dict | None = None) -> DataFrame:
    """Parsed current fetches that are available: the input of extraction and chain walks."""
    return latest(parse_pages(pages, selectors)).where(F.col("available"))


def extract_records(current: DataFrame) -> DataFrame:
    """One row per block of each current available page, ``block_index`` from 1."""
    return current.select(
        "url", "page_id", F.posexplode("blocks").alias("pos", "b")).select(
        "url", "page_id", (F.col("pos") + 1).cast("int").alias("block_index"),
        F.col("b.quote_text").alias("quote_text"), F.col("b.author").alias("author"),
        F.col("b.tags").alias("tags"))


def next_links(current: DataFrame) -> DataFrame:
    """Edge table ``(url, next_url)`` of current available pages; next_url absolute or NULL."""
    return current.select("url", urls.absolute_url("url", "next_href").alias("next_url"))


def page_lookup(start_urls: DataFrame, pages: DataFrame) -> DataFrame:
    """Resolve each start URL row to its current fetch's page_id and html (NULL if none).

    Only the page IDs of the current fetches of start URLs are looked up in the page table, so
    the html of other pages is never moved.
    """
    wanted = start_urls.select("url").distinct()
    cur = latest(with_available(pages).join(wanted, "url", "left_semi")).select(
        "url", "page_id", "available")
    html = (pages.select("page_id", "html")
            .join(cur.where("available").select("page_id"), "page_id", "left_semi"))
    resolved = cur.join(html, "page_id", "left").select("url", "page_id", "html")
    return start_urls.select("start_id", "url").join(resolved, "url", "left").select(
        "start_id", "url", "page_id", "html")


PAGE_LOOKUP_SQL = """
WITH cur AS (
  SELECT url, arg_max(page_id, (fetched_at, page_id)) AS page_id FROM quote_pages GROUP BY url
)
SELECT s.start_id, s.url, c.page_id, p.html
FROM start_urls s LEFT JOIN cur c ON c.url = s.url LEFT JOIN quote_pages p ON p.page_id = c.page_id
"""
