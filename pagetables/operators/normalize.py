"""Normalize cleaned records into the quotes entity, two dimensions and the bridge.

Builders put the ID column last. IDs are dense and follow UTF-8 byte order of the natural key,
so they are repeatable whatever the input order or partitioning, and valid within one build.

The bridge does not re-join cleaned records to the entity table on the long two-string natural
key: the entity IDs are assigned on the cleaned records themselves (tags included), and the
bridge explodes tags from that same keyed frame. Only the tag lookup is a join, against the
tags dimension, which Spark broadcasts when AQE measures it small and otherwise sort-merges
with skew splitting for hot tags.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.operators.keys import dense_ids

QUOTE_COLUMNS = ["quote_text", "author", "page_number", "scraped_at", "quote_length",
                 "word_count"]


def keyed_records(clean: DataFrame) -> DataFrame:
    """Cleaned records with ``quote_id`` in byte order of ``(quote_text, author)``; tags kept."""
    return dense_ids(clean, ["quote_text", "author"], "quote_id")


def quotes_table(clean: DataFrame) -> DataFrame:
    """Entity table: one row per cleaned record without tags, ``quote_id`` last."""
    return keyed_records(clean).select(*QUOTE_COLUMNS, "quote_id")


def quotes_from_keyed(keyed: DataFrame) -> DataFrame:
    return keyed.select(*QUOTE_COLUMNS, "quote_id")


def authors_table(clean: DataFrame) -> DataFrame:
    """Dimension of distinct authors, ``author_id`` 1..N in byte order."""
    return dense_ids(clean.select("author").distinct(), ["author"], "author_id")


def tags_table(clean: DataFrame) -> DataFrame:
    """Dimension of distinct tag elements, NULL first, then byte order; ``tag_id`` 1..N."""
    tags = clean.select(F.explode("tags").alias("tag")).distinct()
    return dense_ids(tags, [F.col("tag").asc_nulls_first()], "tag_id")


def quote_tags_from_keyed(keyed: DataFrame, tags: DataFrame) -> DataFrame:
    """Bridge of distinct ``(quote_id, tag_id)``; NULL tags and untagged records give none.

    Cleaned records hold each tag once, so the pairs need no further distinct.
    """
    pairs = (keyed.select("quote_id", F.explode("tags").alias("tag"))
             .where(F.col("tag").isNotNull()))
    return (pairs.join(tags.where(F.col("tag").isNotNull()), "tag")
            .select("quote_id", "tag_id"))


class Tables:
    """The four normalized tables of one build, each built on first use.

    The keyed records are materialized once and shared by the entity table and the bridge.
    """

    def __init__(self, clean: DataFrame):
        self.clean = clean

    @cached_property
    def keyed(self) -> DataFrame:
        return keyed_records(self.clean)

    @cached_property
    def quotes(self) -> DataFrame:
        return quotes_from_keyed(self.keyed)

    @cached_property
    def authors(self) -> DataFrame:
        return authors_table(self.clean)

    @cached_property
    def tags(self) -> DataFrame:
        return tags_table(self.clean)

    @cached_property
    def quote_tags(self) -> DataFrame:
        return quote_tags_from_keyed(self.keyed, self.tags)

    def items(self):
        return [("quotes", self.quotes), ("authors", self.authors), ("tags", self.tags),
                ("quote_tags", self.quote_tags)]


def normalize(clean: DataFrame) -> Tables:
    """The four tables of one cleaned frame, built lazily and sharing the keyed records."""
    return Tables(clean)


_CLEAN_CTE = """
WITH keyed AS (
  SELECT trim(quote_text, ' ') AS qt, trim(author, ' ') AS au, tags, page_number, scraped_at
  FROM raw_quotes WHERE trim(quote_text, ' ') <> '' AND trim(author, ' ') <> ''
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY qt, au
      ORDER BY page_number NULLS LAST, scraped_at NULLS LAST, tags NULLS LAST) AS rn
  FROM keyed
), clean AS (
  SELECT qt AS quote_text, au AS author, coalesce(tags, []::VARCHAR[]) AS tags, page_number,
         scraped_at, CAST(length(qt) AS INTEGER) AS quote_length,
         CAST(length(qt) - length(replace(qt, ' ', '')) + 1 AS INTEGER) AS word_count
  FROM ranked WHERE rn = 1
), quotes AS (
  SELECT quote_text, author, page_number, scraped_at, quote_length, word_count,
         row_number() OVER (ORDER BY encode(quote_text), encode(author)) AS quote_id
  FROM clean
), tag_values AS (
  SELECT DISTINCT unnest(tags) AS tag FROM clean
), tags AS (
  SELECT tag, row_number() OVER (ORDER BY encode(tag) NULLS FIRST) AS tag_id FROM tag_values
), quote_tags AS (
  SELECT DISTINCT q.quote_id, t.tag_id
  FROM (SELECT quote_text, author, unnest(tags) AS tag FROM clean) e
  JOIN quotes q USING (quote_text, author)
  JOIN tags t ON t.tag = e.tag
)
"""

QUOTES_TABLE_SQL = _CLEAN_CTE + "SELECT * FROM quotes"

AUTHORS_TABLE_SQL = _CLEAN_CTE + """
SELECT author, row_number() OVER (ORDER BY encode(author)) AS author_id
FROM (SELECT DISTINCT author FROM clean)
"""

TAGS_TABLE_SQL = _CLEAN_CTE + "SELECT * FROM tags"

QUOTE_TAGS_TABLE_SQL = _CLEAN_CTE + "SELECT * FROM quote_tags"

QUOTES_WITH_TAGS_SQL = _CLEAN_CTE + """
SELECT qt.quote_id, q.quote_text, t.tag
FROM quote_tags qt JOIN quotes q USING (quote_id) JOIN tags t USING (tag_id)
"""

COUNT_QUOTES_SQL = _CLEAN_CTE + "SELECT count(*) AS quotes FROM quotes"

QUOTES_BY_AUTHOR_SQL = _CLEAN_CTE + """
SELECT quote_id, quote_text FROM quotes WHERE author = 'Marguerite Olvani'
"""

PREVIEW_ROWS_SQL = _CLEAN_CTE + "SELECT * FROM quotes WHERE quote_id <= 5"

LONGEST_QUOTES_SQL = _CLEAN_CTE + """
SELECT CAST(row_number() OVER (ORDER BY quote_length DESC, quote_id) AS INTEGER) AS position,
       quote_id, author, quote_length, word_count
FROM quotes ORDER BY quote_length DESC, quote_id LIMIT 10
"""

TAG_POPULARITY_SQL = _CLEAN_CTE + """
SELECT tag, quotes, authors, CAST(rank() OVER (ORDER BY quotes DESC) AS INTEGER) AS rank
FROM (
  SELECT t.tag, count(DISTINCT qt.quote_id) AS quotes, count(DISTINCT q.author) AS authors
  FROM quote_tags qt JOIN quotes q USING (quote_id) JOIN tags t USING (tag_id)
  GROUP BY t.tag
)
"""

CSV_ROUNDTRIP_SQL = QUOTES_TABLE_SQL

STORED_QUOTES_SQL = _CLEAN_CTE + """
SELECT quote_id, quote_text, author, page_number, scraped_at, quote_length, word_count
FROM quotes
"""

TABLE_ROW_COUNTS_SQL = _CLEAN_CTE + """
SELECT 'quotes' AS table_name, count(*) AS row_count FROM quotes
UNION ALL SELECT 'authors', count(DISTINCT author) FROM clean
UNION ALL SELECT 'tags', count(*) FROM tags
UNION ALL SELECT 'quote_tags', count(*) FROM quote_tags
"""

TABLE_KEY_COUNTS_SQL = _CLEAN_CTE + """
SELECT 'quotes' AS table_name, count(*) AS row_count, count(*) AS distinct_keys FROM quotes
UNION ALL SELECT 'authors', count(DISTINCT author), count(DISTINCT author) FROM clean
UNION ALL SELECT 'tags', count(*), count(*) FROM tags
UNION ALL SELECT 'quote_tags', count(*), count(*) FROM quote_tags
"""
