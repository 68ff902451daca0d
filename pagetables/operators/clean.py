"""Cleaning of raw quote records: trim, validate, deduplicate, measure.

A record's key is its trimmed ``(quote_text, author)``; only U+0020 is trimmed and keys are
compared exactly. Among rows of one key the survivor has the smallest
``(page_number, scraped_at, tags)``, NULLs last. The survivor is chosen with a grouped ``min``
over a struct, so Spark combines rows map-side before the shuffle and never sorts a whole key
group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetables.functions import text

KEY = ["quote_text", "author"]


def survivor_order(prefix: str = "") -> list:
    """Ordering columns of the survivor rule, NULLs last: flag columns put NULLs after values."""
    cols = []
    for c in (F.col(prefix + "page_number"), F.col(prefix + "scraped_at"),
              tags_in_order(prefix + "tags")):
        cols += [c.isNull(), c]
    return cols


def tags_in_order(name: str):
    """The tags so that arrays compare element by element with NULL elements last."""
    return F.transform(name, lambda t: F.struct(t.isNull().alias("missing"), t.alias("tag")))


def with_trimmed_key(raw: DataFrame) -> DataFrame:
    """Add ``key_text`` and ``key_author``: the trimmed text and author."""
    return raw.withColumns({
        "key_text": text.trim_spaces("quote_text"),
        "key_author": text.trim_spaces("author"),
    })


def valid_key(df: DataFrame) -> DataFrame:
    """Keep rows whose trimmed text and author are both non-NULL and non-empty."""
    return df.where((F.col("key_text") != "") & (F.col("key_author") != ""))


def clean_records(raw: DataFrame) -> DataFrame:
    """Clean raw records into one row per trimmed ``(quote_text, author)``.

    Output columns: quote_text, author, tags, page_number, scraped_at, quote_length,
    word_count. Cleaning its own output changes nothing.
    """
    keyed = valid_key(with_trimmed_key(raw))
    order = [F.col("page_number").isNull().alias("o1"), F.col("page_number").alias("o2"),
             F.col("scraped_at").isNull().alias("o3"), F.col("scraped_at").alias("o4"),
             F.col("tags").isNull().alias("o5"), tags_in_order("tags").alias("o6")]
    best = (keyed.groupBy("key_text", "key_author")
            .agg(F.min(F.struct(*order)).alias("s")))
    return best.select(
        F.col("key_text").alias("quote_text"),
        F.col("key_author").alias("author"),
        text.clean_tags(F.transform("s.o6", lambda t: t["tag"])).alias("tags"),
        F.col("s.o2").alias("page_number"),
        F.col("s.o4").alias("scraped_at"),
        text.text_length("key_text").alias("quote_length"),
        text.word_count("key_text").alias("word_count"),
    )


CLEAN_RECORDS_SQL = """
WITH keyed AS (
  SELECT trim(quote_text, ' ') AS qt, trim(author, ' ') AS au, tags, page_number, scraped_at
  FROM raw_quotes
  WHERE trim(quote_text, ' ') <> '' AND trim(author, ' ') <> ''
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY qt, au
      ORDER BY page_number NULLS LAST, scraped_at NULLS LAST,
               list_transform(tags, lambda t: {'m': t IS NULL, 't': coalesce(t, '')}) NULLS LAST) AS rn
  FROM keyed
)
SELECT qt AS quote_text, au AS author,
       list_filter(coalesce(tags, []::VARCHAR[]), lambda x, i:
           len(list_filter(coalesce(tags, []::VARCHAR[])[1:i-1],
                           lambda y: y IS NOT DISTINCT FROM x)) = 0) AS tags,
       page_number, scraped_at,
       CAST(length(qt) AS INTEGER) AS quote_length,
       CAST(length(qt) - length(replace(qt, ' ', '')) + 1 AS INTEGER) AS word_count
FROM ranked WHERE rn = 1
"""


def rejected_records(raw: DataFrame) -> DataFrame:
    """Every raw row that cleaning does not keep, with ``reason``.

    ``missing_text``, ``missing_author`` or ``duplicate``. For each kept key exactly one raw row
    is the survivor; survivor ties are broken by run_id, ingested_at, raw text, raw author.
    Raw rows plus reason; rows here plus clean rows equal the raw row count.
    """
    keyed = with_trimmed_key(raw)
    missing_text = F.col("key_text").isNull() | (F.col("key_text") == "")
    missing_author = F.col("key_author").isNull() | (F.col("key_author") == "")
    invalid = (keyed.where(missing_text | missing_author)
               .withColumn("reason", F.when(missing_text, F.lit("missing_text"))
                           .otherwise(F.lit("missing_author"))))
    w = Window.partitionBy("key_text", "key_author").orderBy(
        *survivor_order(), "run_id", "ingested_at", "quote_text", "author")
    duplicates = (valid_key(keyed)
                  .withColumn("rn", F.row_number().over(w))
                  .where(F.col("rn") > 1)
                  .withColumn("reason", F.lit("duplicate")))
    cols = [c for c in raw.columns] + ["reason"]
    return invalid.select(*cols).unionByName(duplicates.select(*cols))


REJECTED_RECORDS_SQL = """
WITH keyed AS (
  SELECT *, trim(quote_text, ' ') AS qt, trim(author, ' ') AS au FROM raw_quotes
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY qt, au
      ORDER BY page_number NULLS LAST, scraped_at NULLS LAST,
               list_transform(tags, lambda t: {'m': t IS NULL, 't': coalesce(t, '')}) NULLS LAST,
               run_id, ingested_at, quote_text, author) AS rn
  FROM keyed WHERE coalesce(qt, '') <> '' AND coalesce(au, '') <> ''
)
SELECT run_id, quote_text, author, tags, page_number, scraped_at, ingested_at,
       CASE WHEN coalesce(qt, '') = '' THEN 'missing_text' ELSE 'missing_author' END AS reason
FROM keyed WHERE coalesce(qt, '') = '' OR coalesce(au, '') = ''
UNION ALL
SELECT run_id, quote_text, author, tags, page_number, scraped_at, ingested_at, 'duplicate'
FROM ranked WHERE rn > 1
"""


def duplicate_groups(raw: DataFrame) -> DataFrame:
    """Every valid key scraped more than once and how its copies differ.

    rows (raw rows, exact copies included), runs (distinct run_id), tag_sets (distinct cleaned
    tag arrays, order matters) and pages (distinct non-NULL page_number).
    """
    # Distinct counts store each row once per counted column, so short digests stand for the texts.
    rows = valid_key(with_trimmed_key(raw)).select(
        "key_text", "key_author", "run_id", "page_number",
        text.digest(F.concat(F.md5("key_text"), F.md5("key_author"))).alias("key"),
        text.digest(F.to_json(text.clean_tags("tags"))).alias("tags_key"))
    groups = (rows.groupBy("key")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count_distinct("run_id").alias("runs"),
                   F.count_distinct("tags_key").alias("tag_sets"),
                   F.count_distinct("page_number").alias("pages"))
              .where(F.col("rows") >= 2))
    names = rows.select("key", F.col("key_text").alias("quote_text"),
                        F.col("key_author").alias("author")).distinct()
    return names.join(groups, "key").drop("key")


DUPLICATE_GROUPS_SQL = """
WITH keyed AS (
  SELECT trim(quote_text, ' ') AS qt, trim(author, ' ') AS au, run_id, page_number,
         list_filter(coalesce(tags, []::VARCHAR[]), lambda x, i:
           len(list_filter(coalesce(tags, []::VARCHAR[])[1:i-1],
                           lambda y: y IS NOT DISTINCT FROM x)) = 0) AS ct
  FROM raw_quotes WHERE trim(quote_text, ' ') <> '' AND trim(author, ' ') <> ''
)
SELECT qt AS quote_text, au AS author, count(*) AS rows, count(DISTINCT run_id) AS runs,
       count(DISTINCT ct) AS tag_sets, count(DISTINCT page_number) AS pages
FROM keyed GROUP BY qt, au HAVING count(*) >= 2
"""


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove whole-row repeats; NULLs compare equal, arrays by elements in order."""
    return df.distinct()


DISTINCT_RAW_ROWS_SQL = "SELECT DISTINCT * FROM raw_quotes"


def quote_history(raw: DataFrame) -> DataFrame:
    """When and how often each valid key was scraped, over all its valid raw rows."""
    keyed = valid_key(with_trimmed_key(raw)).withColumn(
        "scraped_ts", text.parse_iso_local_time("scraped_at"))
    return (keyed.groupBy(F.col("key_text").alias("quote_text"),
                          F.col("key_author").alias("author"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("run_id").alias("runs"),
                 F.min("scraped_ts").alias("first_seen"),
                 F.max("scraped_ts").alias("last_seen"),
                 F.min("ingested_at").cast("timestamp").alias("first_ingested")))


QUOTE_HISTORY_SQL = r"""
WITH keyed AS (
  SELECT trim(quote_text, ' ') AS qt, trim(author, ' ') AS au, run_id, ingested_at,
         CASE WHEN regexp_full_match(scraped_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN TRY_CAST(replace(scraped_at, 'T', ' ') AS TIMESTAMP) END AS ts
  FROM raw_quotes WHERE trim(quote_text, ' ') <> '' AND trim(author, ' ') <> ''
)
SELECT qt AS quote_text, au AS author, count(*) AS rows, count(DISTINCT run_id) AS runs,
       min(ts) AS first_seen, max(ts) AS last_seen, min(ingested_at) AS first_ingested
FROM keyed GROUP BY qt, au
"""


def scraped_at_check(raw: DataFrame) -> DataFrame:
    """One row per distinct scrape-time string (NULL included): valid, parsed time, row count."""
    return (raw.groupBy("scraped_at").agg(F.count(F.lit(1)).alias("rows"))
            .select("scraped_at",
                    text.is_iso_local_time("scraped_at").alias("valid"),
                    text.parse_iso_local_time("scraped_at").alias("scraped_ts"),
                    "rows"))


SCRAPED_AT_CHECK_SQL = r"""
SELECT scraped_at,
       coalesce(regexp_full_match(scraped_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                AND TRY_CAST(replace(scraped_at, 'T', ' ') AS TIMESTAMP) IS NOT NULL, false) AS valid,
       CASE WHEN regexp_full_match(scraped_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN TRY_CAST(replace(scraped_at, 'T', ' ') AS TIMESTAMP) END AS scraped_ts,
       count(*) AS rows
FROM raw_quotes GROUP BY scraped_at
"""
