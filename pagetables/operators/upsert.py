"""Merge raw records run by run into a quotes table whose IDs never change once given.

Runs are applied in order of start time, then run_id; runs missing from the run table come
last, by run_id. A key first seen in a later run gets an ID after all keys of earlier runs,
and keys new in the same run are numbered in byte order of ``(quote_text, author)``.

The stored state is a table of keys with ``stable_id``, first and last applied run (with their
apply ranks) and the number of runs seen, plus a table of applied run IDs. A merge:

- drops runs already applied, so re-applying a run changes nothing;
- updates keys already stored (last run, runs seen) and inserts new keys with IDs after the
  current largest one.

Merging a batch of several runs at once gives the same table as merging them one at a time,
because new keys are ordered by their first run before their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.operators.clean import valid_key, with_trimmed_key
from pagetables.operators.keys import dense_ids

STATE_COLUMNS = ["quote_text", "author", "stable_id", "first_rank", "first_run_id",
                 "last_rank", "last_run_id", "runs_seen"]


def apply_order(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """``(run_id, apply_rank)`` for every run in the run table or in the raw rows."""
    known = runs.select("run_id", "started_at", F.lit(0).alias("unknown"))
    unknown = (raw.select("run_id").distinct()
               .join(runs.select("run_id"), "run_id", "left_anti")
               .select("run_id", F.lit(None).cast("timestamp_ntz").alias("started_at"),
                       F.lit(1).alias("unknown")))
    ordered = dense_ids(known.unionByName(unknown), ["unknown", "started_at", "run_id"],
                        "apply_rank")
    return ordered.select("run_id", "apply_rank")


def run_keys(raw: DataFrame, order: DataFrame) -> DataFrame:
    """Distinct valid keys of every run, with the run's apply rank."""
    keys = (valid_key(with_trimmed_key(raw))
            .select("run_id", F.col("key_text").alias("quote_text"),
                    F.col("key_author").alias("author")).distinct())
    return keys.join(order, "run_id")


def empty_state(spark) -> DataFrame:
    return spark.createDataFrame(
        [], "quote_text string, author string, stable_id bigint, first_rank bigint, "
            "first_run_id bigint, last_rank bigint, last_run_id bigint, runs_seen bigint")


def merge_runs(state: DataFrame, applied: DataFrame, batch: DataFrame) -> tuple[DataFrame,
                                                                                 DataFrame]:
    """Merge the keyed runs in ``batch`` into ``state``; returns the new state and applied runs.

    ``batch`` has run_id, apply_rank, quote_text, author; ``applied`` has run_id.
    """
    fresh = batch.join(applied, "run_id", "left_anti")
    per_key = fresh.groupBy("quote_text", "author").agg(
        F.min(F.struct("apply_rank", "run_id")).alias("first"),
        F.max(F.struct("apply_rank", "run_id")).alias("last"),
        F.count_distinct("run_id").alias("runs"))
    key = ["quote_text", "author"]
    old = state.alias("s")
    joined = old.join(per_key.alias("b"), key, "full_outer")
    existing = joined.where(F.col("s.stable_id").isNotNull())
    later = F.col("b.last.apply_rank") > F.col("s.last_rank")
    updated = existing.select(
        *key, "stable_id", "first_rank", "first_run_id",
        F.when(later, F.col("b.last.apply_rank")).otherwise(F.col("s.last_rank"))
        .alias("last_rank"),
        F.when(later, F.col("b.last.run_id")).otherwise(F.col("s.last_run_id"))
        .alias("last_run_id"),
        (F.col("s.runs_seen") + F.coalesce(F.col("b.runs"), F.lit(0))).alias("runs_seen"))
    new = joined.where(F.col("s.stable_id").isNull()).select(
        *key, F.col("b.first.apply_rank").alias("first_rank"),
        F.col("b.first.run_id").alias("first_run_id"),
        F.col("b.last.apply_rank").alias("last_rank"),
        F.col("b.last.run_id").alias("last_run_id"), F.col("b.runs").alias("runs_seen"))
    base = state.agg(F.coalesce(F.max("stable_id"), F.lit(0)).alias("m")).first()["m"]
    numbered = dense_ids(new, ["first_rank", "quote_text", "author"], "stable_id").withColumn(
        "stable_id", F.col("stable_id") + F.lit(base))
    merged = updated.unionByName(numbered.select(*STATE_COLUMNS))
    now_applied = applied.unionByName(fresh.select("run_id").distinct())
    return merged.select(*STATE_COLUMNS), now_applied


def published(state: DataFrame) -> DataFrame:
    """The merged table as published: key, stable_id, first and last run, runs seen."""
    return state.select("quote_text", "author", "stable_id", "first_run_id", "last_run_id",
                        "runs_seen")


INCREMENTAL_QUOTE_UPSERT_SQL = """
WITH ord AS (
  SELECT run_id, row_number() OVER (ORDER BY unknown, started_at, run_id) AS r FROM (
    SELECT run_id, started_at, 0 AS unknown FROM scrape_runs
    UNION ALL
    SELECT DISTINCT run_id, NULL, 1 FROM raw_quotes WHERE run_id NOT IN (SELECT run_id FROM scrape_runs)
  )
), k AS (
  SELECT DISTINCT trim(quote_text, ' ') AS qt, trim(author, ' ') AS au, run_id FROM raw_quotes
  WHERE trim(quote_text, ' ') <> '' AND trim(author, ' ') <> ''
), kr AS (SELECT k.*, ord.r FROM k JOIN ord USING (run_id)
), agg AS (
  SELECT qt, au, arg_min(run_id, r) AS first_run_id, min(r) AS fr,
         arg_max(run_id, r) AS last_run_id, count(DISTINCT run_id) AS runs_seen
  FROM kr GROUP BY qt, au
)
SELECT qt AS quote_text, au AS author,
       row_number() OVER (ORDER BY fr, encode(qt), encode(au)) AS stable_id,
       first_run_id, last_run_id, runs_seen
FROM agg
"""
