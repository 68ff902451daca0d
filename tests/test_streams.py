"""Streaming jobs: final results equal the batch results, also across restarts."""

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from table_compare import assert_same, duck, rows_of_spark, sf_dir
from pagetables import jobs
from pagetables.operators import clean
from pagetables.streaming import jobs as streaming_jobs

CASES = [
    (jobs.stream_clean_records, clean.CLEAN_RECORDS_SQL),
    (jobs.stream_hourly_scrape_counts, streaming_jobs.STREAM_HOURLY_SCRAPE_COUNTS_SQL),
    (jobs.stream_ingest_lag, streaming_jobs.STREAM_INGEST_LAG_SQL),
    (jobs.stream_run_failures, streaming_jobs.STREAM_RUN_FAILURES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_batch_sql(spark, job, sql, scale):
    d = sf_dir(scale)
    assert_same(job(spark, d), duck(d), sql)


def _split_by_time(src, column, out_dir, parts):
    """Write a table as ``parts`` files in time order, as rows would land."""
    table = pq.read_table(src).sort_by(column)
    os.makedirs(out_dir)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), f"{out_dir}/part-{i:03d}.parquet")


def test_clean_stream_restart_in_small_batches(spark, scratch_dir):
    d = sf_dir("sf0.01")
    src = f"{scratch_dir}/raw"
    _split_by_time(f"{d}/raw_quotes.parquet", "ingested_at", src, 6)
    ck, out = f"{scratch_dir}/ck", f"{scratch_dir}/out"
    # A first query sees half the files, stops, and a second resumes from its checkpoint.
    first = f"{scratch_dir}/first"
    os.makedirs(first)
    for name in sorted(os.listdir(src))[:3]:
        os.link(f"{src}/{name}", f"{first}/{name}")
    streaming_jobs.stream_clean_records(spark, first, ck, out, max_files=1)
    for name in sorted(os.listdir(src))[3:]:
        os.link(f"{src}/{name}", f"{first}/{name}")
    result = streaming_jobs.stream_clean_records(spark, first, ck, out, max_files=1)
    assert_same(result, duck(d), clean.CLEAN_RECORDS_SQL)


def test_hourly_counts_in_landing_order(spark, scratch_dir):
    d = sf_dir("sf0.01")
    src = f"{scratch_dir}/raw"
    _split_by_time(f"{d}/raw_quotes.parquet", "ingested_at", src, 5)
    result = streaming_jobs.stream_hourly_scrape_counts(
        spark, src, f"{scratch_dir}/ck", f"{scratch_dir}/out", max_files=1)
    assert_same(result, duck(d), streaming_jobs.STREAM_HOURLY_SCRAPE_COUNTS_SQL)


def test_page_extract_stream_restart(spark, scratch_dir):
    d = sf_dir("sf0.01")
    src = f"{scratch_dir}/pages"
    _split_by_time(f"{d}/quote_pages.parquet", "fetched_at", src, 4)
    ck, out = f"{scratch_dir}/ck", f"{scratch_dir}/out"
    watched = f"{scratch_dir}/watched"
    os.makedirs(watched)
    names = sorted(os.listdir(src))
    for name in names[:2]:
        os.link(f"{src}/{name}", f"{watched}/{name}")
    streaming_jobs.stream_page_extract(spark, watched, ck, out, max_files=1)
    for name in names[2:]:
        os.link(f"{src}/{name}", f"{watched}/{name}")
    got = streaming_jobs.stream_page_extract(spark, watched, ck, out, max_files=1)
    from pagetables.functions.html_blocks import extract_page
    pages = pd.read_parquet(f"{d}/quote_pages.parquet")
    want = []
    for _, p in pages.iterrows():
        if p["html"] is None:
            continue
        for i, b in enumerate(extract_page(p["html"])[0]):
            want.append((p["page_id"], i + 1, p["url"], b["quote_text"], b["author"],
                         tuple(b["tags"])))
    rows = rows_of_spark(got.select("page_id", "block_index", "url", "quote_text", "author",
                                    "tags"))
    assert rows == sorted(want, key=lambda r: tuple((x is None, repr(x)) for x in r))
