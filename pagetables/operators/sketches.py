"""Approximate aggregates with mergeable sketches, combined map-side before any shuffle.

- Distinct authors per run: Apache DataSketches HLL (``hll_sketch_agg``). Small sets stay in
  the sketch's exact coupon mode; large ones have a relative standard error near
  ``1.04 / sqrt(2^lg_k)`` (0.8% at the default ``lg_k`` of 14).
- Length quantiles per author: ``percentile_approx``, a Greenwald-Khanna summary whose answers
  are values of the column, with rank error at most ``N / accuracy``.
- Heavy hitter tags: the share threshold is applied to per-tag counts that Spark combines
  per task; the counts are exact, which is within any undercount bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.functions import text
from pagetables.session import materialize


def approx_distinct_per_group(df: DataFrame, group: str, value, lg_k: int = 14,
                              name: str = "estimate") -> DataFrame:
    """Estimated distinct non-NULL values per group, as a double; 0 for a group with none."""
    return df.groupBy(group).agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(lg_k))).cast("double"))
        .alias(name))


def approx_authors_per_run(raw: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct trimmed, non-empty authors per run_id."""
    author = F.nullif(text.trim_spaces("author"), F.lit(""))
    return approx_distinct_per_group(raw, "run_id", author, lg_k, "authors_est")


APPROX_AUTHORS_PER_RUN_SQL = """
SELECT run_id, CAST(count(DISTINCT nullif(trim(author, ' '), '')) AS DOUBLE) AS authors_est
FROM raw_quotes GROUP BY run_id
"""


def approx_length_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per author: record count and approximate median and 90th percentile of quote_length."""
    q = F.percentile_approx("quote_length", [0.5, 0.9], accuracy)
    return (clean.groupBy("author")
            .agg(F.count(F.lit(1)).alias("quotes"), q.alias("q"))
            .select("author", "quotes", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90")))


def heavy_hitters(values: DataFrame, column: str, share: float = 0.001,
                  name: str = "uses_est") -> DataFrame:
    """Values whose count exceeds ``share`` of all non-NULL values, with their counts."""
    counts = materialize(values.where(F.col(column).isNotNull())
                         .groupBy(column).agg(F.count(F.lit(1)).alias(name)))
    total = counts.agg(F.sum(name)).first()[0] or 0
    return counts.where(F.col(name) > F.lit(share * total))


def heavy_hitter_tags(raw: DataFrame, share: float = 0.001) -> DataFrame:
    """Tags above ``share`` of all non-NULL tag uses over raw rows, repeats included."""
    uses = raw.select(F.explode("tags").alias("tag"))
    return heavy_hitters(uses, "tag", share)


HEAVY_HITTER_TAGS_SQL = """
WITH u AS (SELECT unnest(tags) AS tag FROM raw_quotes), c AS (
  SELECT tag, count(*) AS uses_est FROM u WHERE tag IS NOT NULL GROUP BY tag
)
SELECT tag, uses_est FROM c WHERE uses_est > 0.001 * (SELECT sum(uses_est) FROM c)
"""
