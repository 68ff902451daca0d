"""Ways into a collection of quotes: search by words, and authors with similar tags."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetables.operators.blocks import Block, compare, packed, products
from pagetables.session import materialize


def words(text: Column | str) -> Column:
    """Lower-cased words of letters and decimal digits, repeats included."""
    return F.filter(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", " "), " "),
                    lambda w: w != "")


def times_of(word: str) -> Column:
    return F.size(F.filter("w", lambda x: x == word))


def search_quotes(quotes: DataFrame, phrase: str, k: int = 10) -> DataFrame:
    """The ``k`` quotes that match ``phrase`` best, most relevant first.

    Quotes are ranked by BM25 (k1 = 1.2, b = 0.75): a word of the phrase counts more the fewer
    quotes have it, and the more often a quote has it for its length. Word statistics cover all
    quotes. Only quotes with a word of the phrase are scored, and each task keeps its best ``k``.
    Returns position, quote_id, quote_text, author and score; equal scores, to 12 decimals, are
    in the order of quote_id.
    """
    asked = quotes.sparkSession.range(1).select(
        F.array_distinct(words(F.lit(phrase))).alias("w")).first().w
    texts = quotes.select("quote_id", "quote_text", "author", words("quote_text").alias("w"))
    n, mean, *having = texts.agg(
        F.count("*"), F.avg(F.size("w")), *(F.count_if(F.array_contains("w", w)) for w in asked)).first()
    score = F.lit(0.0)
    for word, found in zip(asked, having):
        times = times_of(word)
        rarity = F.log(F.lit(1 + (n - found + 0.5) / (found + 0.5)))
        score += rarity * 2.2 * times / (times + 1.2 * (0.25 + 0.75 * F.size("w") / F.lit(mean or 1.0)))
    best = (texts.where(F.arrays_overlap("w", F.array(*map(F.lit, asked)).cast("array<string>")))
            .withColumn("score", score).drop("w")
            .orderBy(F.desc(F.round("score", 12)), "quote_id").limit(k))
    order = Window.orderBy(F.desc(F.round("score", 12)), "quote_id")
    return best.select(F.row_number().over(order).alias("position"), "quote_id", "quote_text", "author",
                       "score")


def _closest(a: Block, b: Block, k: int) -> pa.RecordBatch:
    """The ``k`` authors of ``b`` most similar to each of ``a``; equal ones in the order of names."""
    shared = products(a, b, marks=True)
    own = pc.index_in(a.names, b.names)
    shared[np.flatnonzero(own.is_valid()), np.asarray(own.drop_null())] = 0
    alike = products(a, b) / np.sqrt(np.outer(a.weights, b.weights))
    rounded = np.where(shared > 0, np.round(alike, 12), -1)
    best = np.argsort(-rounded, axis=1, kind="stable")[:, :k]
    x, y = np.repeat(np.arange(len(best)), best.shape[1]), best.ravel()
    x, y = x[shared[x, y] > 0], y[shared[x, y] > 0]
    return pa.RecordBatch.from_arrays(
        [a.names.take(pa.array(x)), b.names.take(pa.array(y)), pa.array(rounded[x, y]), pa.array(alike[x, y]),
         pa.array(shared[x, y].astype(np.int64))],
        names=["author", "related_author", "rounded", "similarity", "shared_tags"])


def related_authors(clean: DataFrame, k: int = 5) -> DataFrame:
    """For each author the ``k`` others whose quotes have the most similar tags.

    Authors are compared by the cosine of how many of their quotes have each tag. Popular tags
    connect nearly everyone, so all authors are compared, block by block, and of each pair of blocks
    only the best ``k`` for each author are kept. Returns author, position, related_author,
    similarity, shared_tags. Null and empty tags don't count.
    """
    counts = materialize(clean.select("author", F.explode("tags").alias("tag")).where("tag != ''")
                         .groupBy("author", "tag").agg(F.count("*").cast("double").alias("value")))
    tags = materialize(counts.select("tag").distinct().withColumn("column", F.monotonically_increasing_id()))
    authors = packed(counts.join(tags, "tag").groupBy(F.col("author").alias("name")).agg(
        F.sum(F.col("value") * F.col("value")).alias("weight"),
        F.collect_list(F.struct("column", "value")).alias("entries")))
    found = compare(authors, authors, lambda a, b: _closest(a, b, k),
                    "author string, related_author string, rounded double, similarity double, shared_tags long")
    best = Window.partitionBy("author").orderBy(F.desc("rounded"), "related_author")
    return (found.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
            .select("author", "position", "related_author", "similarity", "shared_tags"))
