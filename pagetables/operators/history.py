"""What changes between fetches of a page and between scrapes of a quote."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetables.functions import text
from pagetables.operators.clean import valid_key, with_trimmed_key
from pagetables.operators.extract import parse_pages


def extraction_health(pages: DataFrame) -> DataFrame:
    """How complete the records are that each site's pages give on each day.

    Every stored fetch counts. A sudden rise of ``empty_pages``, ``no_text``, ``no_author`` or
    ``no_tags`` tells that a site has changed its layout. A url without "://" has no site.
    """
    parsed = parse_pages(pages.where("html is not null"), spread=False)
    missing = pages.where("html is null").select("url", "fetched_at", F.lit(None).alias("blocks"))
    fetches = parsed.select("url", "fetched_at", "blocks").unionByName(missing)

    def records(condition):
        return F.coalesce(F.sum(F.size(F.filter("blocks", condition))), F.lit(0)).cast("long")

    site = F.when(F.col("url").contains("://"), F.regexp_extract("url", "://([^/]*)", 1))
    return fetches.groupBy(site.alias("site"), F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(F.col("blocks").isNull(), 1)).alias("unavailable"),
        F.count(F.when(F.cardinality("blocks") == 0, 1)).alias("empty_pages"),
        records(lambda b: F.lit(True)).alias("records"),
        records(lambda b: b["quote_text"] == "").alias("no_text"),
        records(lambda b: b["author"] == "").alias("no_author"),
        records(lambda b: F.cardinality(b["tags"]) == 0).alias("no_tags"))


def page_change_feed(pages: DataFrame) -> DataFrame:
    """Quotes ``added``, ``removed`` or ``retagged`` between a page's fetches.

    Each available fetch is compared with the available one before it. A quote is its exact text
    and author; its tags are those of all its records in the fetch, in any order.
    """
    parsed = parse_pages(pages.where("html is not null"), spread=False)
    in_time = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    fetches = pages.where("html is not null").select("url", "fetched_at", "page_id").distinct().select(
        "url", "page_id", F.lag("page_id").over(in_time).alias("before"),
        F.lead("page_id").over(in_time).alias("after"))
    quotes = (parsed.select("page_id", F.explode("blocks").alias("b"))
              .groupBy("page_id", "b.quote_text", "b.author")
              .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("b.tags")))).alias("tags"))
              .join(fetches, "page_id"))
    none = F.lit(None).cast("array<string>")
    new = quotes.where("before is not null").select(
        "url", "page_id", F.col("before").alias("previous_page_id"), "quote_text", "author",
        F.col("tags").alias("new"), none.alias("old"))
    old = quotes.where("after is not null").select(
        "url", F.col("after").alias("page_id"), F.col("page_id").alias("previous_page_id"),
        "quote_text", "author", none.alias("new"), F.col("tags").alias("old"))
    both = new.unionByName(old).groupBy("url", "page_id", "previous_page_id", "quote_text", "author").agg(
        F.max("new").alias("new"), F.max("old").alias("old"))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.col("new") != F.col("old"), "retagged"))
    return both.withColumn("change", change).where("change is not null").drop("new", "old")


def quote_tag_versions(raw: DataFrame) -> DataFrame:
    """The tags of each quote over time: a row for each period in which they stay the same.

    Tags of all records of one scrape time count together. ``valid_to`` is the next version's
    start and NULL for the latest.
    """
    at_time = (valid_key(with_trimmed_key(raw))
               .withColumn("valid_from", text.parse_iso_local_time("scraped_at"))
               .where("valid_from is not null")
               .groupBy(F.col("key_text").alias("quote_text"), F.col("key_author").alias("author"),
                        "valid_from")
               .agg(F.array_sort(F.array_distinct(F.array_compact(F.flatten(
                   F.collect_set(text.default_empty_array("tags")))))).alias("tags")))
    in_time = Window.partitionBy("quote_text", "author").orderBy("valid_from")
    starts = (at_time.withColumn("before", F.lag("tags").over(in_time))
              .where("before is null or before != tags"))
    return starts.select("quote_text", "author", F.row_number().over(in_time).alias("version"), "tags",
                         "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))
