"""One master record for each quote, whatever its spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetables.operators.clean import valid_key, with_trimmed_key
from pagetables.session import materialize


def comparison_form(value: str) -> Column:
    """Lower-cased letters and decimal digits with single spaces between words.

    A value without any stays as it is.
    """
    plain = F.trim(F.regexp_replace(F.lower(value), r"[^\p{L}\p{Nd}]+", " "))
    return F.when(plain == "", F.col(value)).otherwise(plain)


def _most_frequent(value: str) -> Column:
    """In a group of rows with ``n``: the value with the largest one, the first of equals."""
    return F.min(F.struct(-F.col("n"), F.col(value)))[value].alias(value)


def master_quotes(raw: DataFrame) -> DataFrame:
    """Merge the raw rows that differ only in case, punctuation or spacing.

    Each author has one spelling, the most frequent among all rows of that author, and each quote
    the most frequent among its own. Equal counts go to the first in byte order. ``tags`` are those of all
    copies, lower-cased and in order, without null and empty ones. ``spellings`` counts the
    different texts and authors merged, ``rows`` the raw rows. Rows without text or author are
    left out. Copies are counted before they are brought together, so a quote with very many of
    them costs no more than one with as many spellings.
    """
    rows = valid_key(with_trimmed_key(raw)).withColumns(
        {"text_form": comparison_form("key_text"), "author_form": comparison_form("key_author")})
    quote = ["text_form", "author_form"]
    spelled = materialize(rows.groupBy(*quote, "key_text", "key_author").agg(F.count("*").alias("n")))
    authors = (spelled.groupBy("author_form", "key_author").agg(F.sum("n").alias("n"))
               .groupBy("author_form").agg(_most_frequent("key_author")))
    texts = (spelled.groupBy(*quote, "key_text").agg(F.sum("n").alias("n"), F.count("*").alias("authors"))
             .groupBy(*quote).agg(_most_frequent("key_text"), F.sum("authors").alias("spellings"),
                                  F.sum("n").alias("rows")))
    tags = (rows.select(*quote, F.explode("tags").alias("tag"))
            .select(*quote, F.lower("tag").alias("tag")).where("tag != ''").distinct()
            .groupBy(*quote).agg(F.sort_array(F.collect_list("tag")).alias("tags")))
    return (texts.join(tags, quote, "left").join(authors, "author_form")
            .select(F.col("key_text").alias("quote_text"), F.col("key_author").alias("author"),
                    F.coalesce("tags", F.array().cast("array<string>")).alias("tags"), "spellings", "rows"))
