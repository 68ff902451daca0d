"""Queries over the cleaned records and the normalized tables.

Grouped reports aggregate with map-side partial aggregation, so a hot author or tag is
combined per task before the shuffle. Ranks over a whole table are computed from the
histogram of the ranked value rather than a global window, because the histogram is far
smaller than the table: a table whose counts sum to T has at most sqrt(2T) distinct counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_clean_keys(raw_keyed_valid: DataFrame, name: str = "quotes") -> DataFrame:
    """Number of distinct valid keys, equal to the row count of the quotes table."""
    return raw_keyed_valid.select("key_text", "key_author").distinct().agg(
        F.count(F.lit(1)).alias(name))


def quotes_by_author(quotes: DataFrame, author: str = "Marguerite Olvani") -> DataFrame:
    """Quote IDs and texts of one author, by exact, case-sensitive name."""
    return quotes.where(F.col("author") == F.lit(author)).select("quote_id", "quote_text")


def quotes_with_tags(quotes: DataFrame, quote_tags: DataFrame, tags: DataFrame) -> DataFrame:
    """One row per bridge row: quote_id, the quote's text and the tag."""
    return (quote_tags.join(quotes.select("quote_id", "quote_text"), "quote_id")
            .join(tags, "tag_id")
            .select("quote_id", "quote_text", "tag"))


def preview_rows(clean: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` quotes with the smallest quote_id, every column untruncated.

    IDs follow the text and author, so the first rows of clean records are numbered directly.
    """
    first = clean.drop("tags").orderBy("quote_text", "author").limit(n)
    return first.withColumn("quote_id", F.row_number().over(
        Window.orderBy("quote_text", "author")).cast("long"))


def longest_quotes(quotes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` longest quotes by quote_length, ties by quote_id, with their position."""
    top = quotes.orderBy(F.col("quote_length").desc(), F.col("quote_id").asc()).limit(n)
    w = Window.orderBy(F.col("quote_length").desc(), F.col("quote_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"),
                      "quote_id", "author", "quote_length", "word_count")


def author_quote_stats(clean: DataFrame) -> DataFrame:
    """Per author: records, summed and largest length, summed and mean words, distinct tags."""
    stats = clean.groupBy("author").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.sum("quote_length").cast("long").alias("total_length"),
        F.sum("word_count").cast("long").alias("total_words"),
        F.max("quote_length").alias("max_length"),
        F.avg("word_count").alias("avg_words"))
    tag_counts = (clean.select("author", F.explode("tags").alias("tag"))
                  .where(F.col("tag").isNotNull())
                  .distinct()
                  .groupBy("author").agg(F.count(F.lit(1)).alias("distinct_tags")))
    return (stats.join(tag_counts, "author", "left")
            .select("author", "quotes", "total_length", "total_words", "max_length",
                    "avg_words",
                    F.coalesce("distinct_tags", F.lit(0)).cast("long").alias("distinct_tags")))


def rank_desc(df: DataFrame, value_col: str, rank_col: str = "rank") -> DataFrame:
    """SQL ``rank()`` over the whole table by ``value_col`` descending, without a global window.

    The rank of a value v is 1 plus the number of rows with a larger value, read from the
    histogram of values (one row per distinct value).
    """
    hist = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy(F.col(value_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(value_col, (F.coalesce(F.sum("__n").over(w), F.lit(0)) + 1)
                        .cast("int").alias(rank_col))
    return df.join(ranks, value_col)


def tag_popularity(clean: DataFrame) -> DataFrame:
    """Per tag: distinct quotes and distinct authors carrying it, ranked by quotes (1, 1, 3).

    A clean record is one quote with its tags once each, so its tags are counted without IDs.
    """
    per_tag = (clean.select("author", F.explode("tags").alias("tag")).where(F.col("tag").isNotNull())
               .groupBy("tag").agg(F.count(F.lit(1)).alias("quotes"),
                                   F.count_distinct("author").alias("authors")))
    return rank_desc(per_tag, "quotes").select("tag", "quotes", "authors", "rank")


def top_tags_per_author(clean: DataFrame, k: int = 3) -> DataFrame:
    """Each author's ``k`` most used tags by records carrying them, ties by tag byte order.

    Uses are counted first, so a window partition holds one row per (author, tag); Spark also
    applies the ``row_number <= k`` limit per task before the shuffle.
    """
    uses = (clean.select("author", F.explode(F.array_distinct("tags")).alias("tag"))
            .where(F.col("tag").isNotNull())
            .groupBy("author", "tag").agg(F.count(F.lit(1)).alias("uses")))
    w = Window.partitionBy("author").orderBy(F.col("uses").desc(), F.col("tag").asc())
    return (uses.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= k)
            .select("author", "position", "tag", "uses"))


def tag_cooccurrence(clean: DataFrame) -> DataFrame:
    """Number of records carrying both tags, per unordered pair ``tag_a < tag_b``.

    Pairs are formed inside each record's own tag set with array functions, so no join or
    group ever pairs rows of different records.
    """
    sets = clean.select(F.array_sort(F.array_distinct(
        F.filter("tags", lambda t: t.isNotNull()))).alias("s")).where(F.size("s") >= 2)
    pairs = sets.select(F.explode(F.flatten(F.transform(
        "s", lambda a, i: F.transform(F.slice("s", i + 2, F.size("s")),
                                      lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))))
    )).alias("p"))
    return (pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
            .agg(F.count(F.lit(1)).alias("quotes")))


_CLEAN_ONLY = """
WITH keyed AS (
  SELECT trim(quote_text, ' ') AS qt, trim(author, ' ') AS au, tags, page_number, scraped_at
  FROM raw_quotes WHERE trim(quote_text, ' ') <> '' AND trim(author, ' ') <> ''
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY qt, au
      ORDER BY page_number NULLS LAST, scraped_at NULLS LAST, tags NULLS LAST) AS rn
  FROM keyed
), clean AS (
  SELECT qt AS quote_text, au AS author, coalesce(tags, []::VARCHAR[]) AS tags,
         CAST(length(qt) AS INTEGER) AS quote_length,
         CAST(length(qt) - length(replace(qt, ' ', '')) + 1 AS INTEGER) AS word_count
  FROM ranked WHERE rn = 1
)
"""

AUTHOR_QUOTE_STATS_SQL = _CLEAN_ONLY + """
SELECT c.author, count(*) AS quotes, CAST(sum(quote_length) AS BIGINT) AS total_length,
       CAST(sum(word_count) AS BIGINT) AS total_words, max(quote_length) AS max_length,
       avg(word_count) AS avg_words, coalesce(max(d.n), 0) AS distinct_tags
FROM clean c LEFT JOIN (
  SELECT author, count(DISTINCT tag) AS n
  FROM (SELECT author, unnest(tags) AS tag FROM clean) GROUP BY author
) d ON d.author = c.author
GROUP BY c.author
"""

TOP_TAGS_PER_AUTHOR_SQL = _CLEAN_ONLY + """
SELECT author, CAST(position AS INTEGER) AS position, tag, uses FROM (
  SELECT author, tag, uses,
         row_number() OVER (PARTITION BY author ORDER BY uses DESC, encode(tag)) AS position
  FROM (
    SELECT author, tag, count(*) AS uses
    FROM (SELECT DISTINCT author, quote_text, unnest(tags) AS tag FROM clean)
    WHERE tag IS NOT NULL GROUP BY author, tag
  )
) WHERE position <= 3
"""

TAG_COOCCURRENCE_SQL = _CLEAN_ONLY + """
, sets AS (
  SELECT quote_text, author, tag
  FROM (SELECT DISTINCT quote_text, author, unnest(tags) AS tag FROM clean)
  WHERE tag IS NOT NULL
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS quotes
FROM sets a JOIN sets b ON a.quote_text = b.quote_text AND a.author = b.author
     AND encode(a.tag) < encode(b.tag)
GROUP BY a.tag, b.tag
"""
