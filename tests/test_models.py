"""Sketches, the incremental merge and the text models."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from table_compare import assert_same, duck, rows_of_duck, sf_dir
from pagetables import jobs
from pagetables.operators import clean, sketches, upsert
from pagetables.session import materialize
from pagetables.sources import tables

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
def test_approx_authors_per_run_within_bounds(spark, scale):
    d = sf_dir(scale)
    exact = dict(rows_of_duck(duck(d), sketches.APPROX_AUTHORS_PER_RUN_SQL))
    got = {r.run_id: r.authors_est for r in jobs.approx_authors_per_run(spark, d).collect()}
    assert set(got) == set(exact)
    big = [r for r, n in exact.items() if n > 100]
    for run, n in exact.items():
        if n <= 100:
            assert got[run] == n
    ok = sum(abs(got[r] - exact[r]) <= 0.05 * exact[r] for r in big)
    assert ok >= 0.95 * len(big)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_length_quantiles_are_values_near_the_ranks(spark, scale):
    d = sf_dir(scale)
    c = clean.clean_records(tables.raw_quotes(spark, d)).select("author", "quote_length")
    values = c.groupBy("author").agg(F.sort_array(F.collect_list("quote_length")).alias("v"))
    lengths = {r.author: r.v for r in values.collect()}
    for r in jobs.approx_length_quantiles(spark, d).collect():
        v = lengths[r.author]
        assert r.quotes == len(v)
        for p, est in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * len(v))
            slack = max(1, int(0.01 * len(v)))
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and any(abs(k - target) <= slack for k in ranks)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitter_tags(spark, scale):
    d = sf_dir(scale)
    assert_same(jobs.heavy_hitter_tags(spark, d), duck(d), sketches.HEAVY_HITTER_TAGS_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_incremental_upsert_all_at_once(spark, scale):
    d = sf_dir(scale)
    assert_same(jobs.incremental_quote_upsert(spark, d), duck(d),
                upsert.INCREMENTAL_QUOTE_UPSERT_SQL)


def test_incremental_upsert_run_by_run_and_rerun(spark):
    d = sf_dir("sf0.1")
    raw, runs = tables.raw_quotes(spark, d), tables.scrape_runs(spark, d)
    order = upsert.apply_order(runs, raw)
    ranks = [r.apply_rank for r in order.orderBy("apply_rank").collect()]
    state, applied = upsert.empty_state(spark), spark.createDataFrame([], "run_id bigint")
    keys = upsert.run_keys(raw, order)
    for chunk in (ranks[: len(ranks) // 3], ranks[len(ranks) // 3:]):
        batch = keys.where(F.col("apply_rank").isin(chunk))
        state, applied = upsert.merge_runs(state, applied, batch)
        state, applied = materialize(state), materialize(applied)
    again, _ = upsert.merge_runs(state, applied, keys)
    assert_same(upsert.published(again), duck(d), upsert.INCREMENTAL_QUOTE_UPSERT_SQL)


def test_suggest_tags_shape(spark):
    d = sf_dir("sf0.01")
    got = jobs.suggest_tags(spark, d)
    c = clean.clean_records(tables.raw_quotes(spark, d))
    untagged = c.where(F.size(F.filter("tags", lambda t: t.isNotNull() & (t != ""))) == 0)
    keys = {(r.quote_text, r.author) for r in untagged.collect()}
    rows = got.collect()
    assert {(r.quote_text, r.author) for r in rows} == keys
    per = pd.DataFrame([r.asDict() for r in rows]).groupby(["quote_text", "author"])
    assert per["tag"].nunique().eq(per.size()).all()
    assert per["position"].max().le(3).all()


def test_author_of_quote(spark):
    d = sf_dir("sf0.01")
    rows = jobs.author_of_quote(spark, d).collect()
    raw = pd.read_parquet(f"{d}/raw_quotes.parquet")
    text = raw["quote_text"].str.strip(" ")
    author = raw["author"].str.strip(" ")
    missing = set(text[(text.fillna("") != "") & (author.fillna("") == "")])
    assert {r.quote_text for r in rows} == missing
    known = set(author[(text.fillna("") != "") & (author.fillna("") != "")])
    assert all(r.author in known for r in rows)
    assert all(0 < r.confidence <= 1 for r in rows)


def test_quote_topics(spark):
    d = sf_dir("sf0.01")
    topics = jobs.quote_topics(spark, d)
    rows = topics.collect()
    quotes = jobs.quotes_table(spark, d).count()
    assert len(rows) <= quotes and len({r.quote_id for r in rows}) == len(rows)
    assert len({r.topic for r in rows}) > 1
