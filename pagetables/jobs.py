"""Named jobs: each takes ``(spark, data_dir)``, reads the crawl tables under ``data_dir`` and
returns a DataFrame. Jobs that store tables or files also perform those writes.

These are the entry points a scheduler calls; the logic lives in ``operators``, ``plans`` and
``streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.functions import urls
from pagetables.operators import clean as clean_ops
from pagetables.operators import (discovery, extract, graph, history, masters, pagination, reports, runs,
                                  sketches, text_models)
from pagetables.operators import normalize as norm
from pagetables import schemas
from pagetables.plans import flows
from pagetables.session import materialize, scratch_path
from pagetables.sources import csv_files, json_files, tables
from pagetables.streaming import jobs as streaming_jobs


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ops.clean_records(tables.raw_quotes(spark, data_dir))


def _zoned(df: DataFrame) -> DataFrame:
    """Landing times as timestamps of the session's time zone."""
    return df.withColumn("ingested_at", F.col("ingested_at").cast("timestamp"))


def _normalized(spark: SparkSession, data_dir: str) -> norm.Tables:
    return norm.normalize(_clean(spark, data_dir))


# Cleaning and raw-record checks

def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir)


def rejected_records(spark: SparkSession, data_dir: str,
                     database: str = "quarantine") -> DataFrame:
    """Store the rows that cleaning rejects in a table beside the clean records."""
    raw = tables.raw_quotes(spark, data_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, df in (("clean_records", clean_ops.clean_records(raw)),
                     ("rejected_records", _zoned(clean_ops.rejected_records(raw)))):
        df.write.mode("overwrite").format("parquet").saveAsTable(f"{database}.{name}")
    return spark.table(f"{database}.rejected_records")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ops.duplicate_groups(tables.raw_quotes(spark, data_dir))


def distinct_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _zoned(clean_ops.distinct_rows(tables.raw_quotes(spark, data_dir)))


def quote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ops.quote_history(tables.raw_quotes(spark, data_dir))


def scraped_at_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ops.scraped_at_check(tables.raw_quotes(spark, data_dir))


# Normalized tables

def quotes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return norm.quotes_table(_clean(spark, data_dir))


def authors_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return norm.authors_table(_clean(spark, data_dir))


def tags_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return norm.tags_table(_clean(spark, data_dir))


def quote_tags_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalized(spark, data_dir).quote_tags


# Queries over the tables

def count_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed = clean_ops.valid_key(clean_ops.with_trimmed_key(tables.raw_quotes(spark, data_dir)))
    return reports.count_clean_keys(keyed)


def quotes_by_author(spark: SparkSession, data_dir: str,
                     author: str = "Marguerite Olvani") -> DataFrame:
    return reports.quotes_by_author(quotes_table(spark, data_dir), author)


def quotes_with_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _normalized(spark, data_dir)
    return reports.quotes_with_tags(t.quotes, t.quote_tags, t.tags)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.preview_rows(_clean(spark, data_dir))


def longest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.longest_quotes(quotes_table(spark, data_dir))


def author_quote_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.author_quote_stats(_clean(spark, data_dir))


def tag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tag_popularity(_clean(spark, data_dir))


def top_tags_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_tags_per_author(_clean(spark, data_dir))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tag_cooccurrence(_clean(spark, data_dir))


# Pages: current fetches, extraction, links and chain walks

def _current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed current available fetches with next_url, materialized once per job."""
    cur = extract.current_parsed(tables.quote_pages(spark, data_dir))
    return materialize(cur.withColumn("next_url", urls.absolute_url("url", "next_href")))


def _walks(spark: SparkSession, data_dir: str, cur: DataFrame) -> DataFrame:
    starts = tables.start_urls(spark, data_dir).select(F.col("url").alias("start_url"))
    return pagination.follow_pagination(starts, cur.select("url", "next_url"))


def latest_page_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.latest_page_fetch(tables.quote_pages(spark, data_dir))


def page_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.page_lookup(tables.start_urls(spark, data_dir),
                               tables.quote_pages(spark, data_dir))


def extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_records(
        extract.current_parsed(tables.quote_pages(spark, data_dir)))


def next_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.next_links(extract.current_parsed(tables.quote_pages(spark, data_dir)))


def follow_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    return _walks(spark, data_dir, _current_pages(spark, data_dir))


def chain_walk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _current_pages(spark, data_dir)
    starts = tables.start_urls(spark, data_dir).select(F.col("url").alias("start_url"))
    fetches = extract.latest(extract.with_available(tables.quote_pages(spark, data_dir)))
    return pagination.walk_summary(starts, _walks(spark, data_dir, cur), cur, fetches)


def page_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _current_pages(spark, data_dir)
    return pagination.page_record_counts(_walks(spark, data_dir, cur), cur)


def unreached_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _current_pages(spark, data_dir)
    return pagination.unreached_pages(cur, _walks(spark, data_dir, cur))


def start_url_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _current_pages(spark, data_dir)
    starts = tables.start_urls(spark, data_dir).select(F.col("url").alias("start_url"))
    return pagination.start_url_contribution(starts, _walks(spark, data_dir, cur), cur)


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = tables.quote_pages(spark, data_dir)
    links = extract.next_links(extract.current_parsed(pages))
    return graph.link_components(pages.select("url"), links)


def extraction_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.extraction_health(tables.quote_pages(spark, data_dir))


def page_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.page_change_feed(tables.quote_pages(spark, data_dir))


def quote_tag_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.quote_tag_versions(tables.raw_quotes(spark, data_dir))


# Scrape runs and the crawl log

def run_timings_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_timings_from_log(tables.crawl_log(spark, data_dir))


def fetch_failures_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.fetch_failures_by_url(tables.crawl_log(spark, data_dir))


def run_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_outcome_summary(tables.scrape_runs(spark, data_dir))


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_reconciliation(tables.scrape_runs(spark, data_dir),
                                   tables.crawl_log(spark, data_dir),
                                   tables.raw_quotes(spark, data_dir))


def stopped_run_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.stopped_run_resume_points(tables.scrape_runs(spark, data_dir),
                                          tables.crawl_log(spark, data_dir))


def run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_diff(tables.scrape_runs(spark, data_dir), tables.raw_quotes(spark, data_dir))


# Files, CSV, JSON and the catalog

def bad_scrape_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return json_files.bad_files(tables.scrape_files(spark, data_dir))


def scrape_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = json_files.file_records(tables.scrape_files(spark, data_dir))
    return recs.select("file_id", "record_index", "quote_text", "author", "tags", "page_number",
                       "scraped_at")


def union_raw_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.union_raw_sources(tables.raw_quotes(spark, data_dir),
                                   tables.scrape_files(spark, data_dir))


def json_lines_roundtrip(spark: SparkSession, data_dir: str,
                         output: str | None = None) -> DataFrame:
    """Write the raw records to the folder ``output``, replacing it, and read them back."""
    path = output or scratch_path(spark, "json_lines_roundtrip")
    json_files.write_json_lines(tables.raw_quotes(spark, data_dir), path)
    return _zoned(json_files.read_json_lines(spark, path, schemas.RAW_QUOTES))


def csv_roundtrip(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the quotes table to the folder ``output``, replacing it, and read it back."""
    path = output or scratch_path(spark, "csv_roundtrip")
    csv_files.write_csv(quotes_table(spark, data_dir), path)
    return csv_files.read_csv(spark, path, schemas.QUOTES)


def csv_export_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    exports = tables.csv_exports(spark, data_dir)
    return flows.export_tables(exports.where(F.col("table_name") == "quotes"))["quotes"]


def csv_export_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.csv_export_integrity(tables.csv_exports(spark, data_dir))


def csv_exports_to_catalog(spark: SparkSession, data_dir: str,
                           database: str = "export_load") -> DataFrame:
    return flows.csv_exports_to_catalog(spark, tables.csv_exports(spark, data_dir), database)


def replace_tables(spark: SparkSession, data_dir: str, database: str = "refresh") -> DataFrame:
    return flows.replace_tables_twice(spark, tables.raw_quotes(spark, data_dir), database)


def raw_quotes_to_tables(spark: SparkSession, data_dir: str,
                         database: str = "raw_load") -> DataFrame:
    return flows.raw_quotes_to_tables(spark, tables.raw_quotes(spark, data_dir), database)


def reload_after_stop(spark: SparkSession, data_dir: str, database: str = "reload") -> DataFrame:
    """The stopped load covers only the earliest run's rows and replaces quotes and authors."""
    raw = tables.raw_quotes(spark, data_dir)
    first_run = raw.agg(F.min("run_id").alias("run_id"))
    stopped = raw.join(first_run, "run_id", "left_semi")
    return flows.reload_after_stop(spark, raw, stopped, database, ["quotes", "authors"])


def raw_files_to_csv_tables(spark: SparkSession, data_dir: str,
                            output: str | None = None) -> DataFrame:
    """Build the four tables as CSV folders under ``output``, replacing earlier ones."""
    return flows.raw_files_to_csv_tables(spark, tables.scrape_files(spark, data_dir),
                                         output or scratch_path(spark, "raw_files_to_csv_tables"))


def scrape_to_raw_json(spark: SparkSession, data_dir: str,
                       output: str | None = None) -> DataFrame:
    """Write the records of all walks as JSON Lines to ``output``, replacing it."""
    return flows.scrape_to_raw_json(spark, tables.quote_pages(spark, data_dir),
                                    tables.start_urls(spark, data_dir),
                                    output or scratch_path(spark, "scrape_to_raw_json"))


def pages_to_tables(spark: SparkSession, data_dir: str, database: str = "page_load") -> DataFrame:
    return flows.pages_to_tables(spark, tables.quote_pages(spark, data_dir),
                                 tables.start_urls(spark, data_dir), database)


# Streams: each run takes fresh checkpoint and output folders under the checkpoint root

def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return f"{root}/checkpoint", f"{root}/output"


def _table_files(data_dir: str, name: str) -> str:
    """Glob over a table's Parquet file or folder, usable as a file-stream source."""
    return f"{data_dir.rstrip('/')}/{name}.parquet*"


def stream_clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming_jobs.stream_clean_records(
        spark, _table_files(data_dir, "raw_quotes"), *_stream_paths(spark, "stream_clean_records"))


def stream_hourly_scrape_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming_jobs.stream_hourly_scrape_counts(
        spark, _table_files(data_dir, "raw_quotes"),
        *_stream_paths(spark, "stream_hourly_scrape_counts"))


def stream_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming_jobs.stream_ingest_lag(
        spark, _table_files(data_dir, "raw_quotes"), *_stream_paths(spark, "stream_ingest_lag"))


def stream_run_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming_jobs.stream_run_failures(
        spark, _table_files(data_dir, "crawl_log"), *_stream_paths(spark, "stream_run_failures"))


def stream_page_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming_jobs.stream_page_extract(
        spark, _table_files(data_dir, "quote_pages"), *_stream_paths(spark, "stream_page_extract"))


# Sketches, incremental merge and text models

def approx_authors_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_authors_per_run(tables.raw_quotes(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_length_quantiles(_clean(spark, data_dir))


def heavy_hitter_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitter_tags(tables.raw_quotes(spark, data_dir))


def incremental_quote_upsert(spark: SparkSession, data_dir: str,
                             database: str | None = None) -> DataFrame:
    """Merge all runs into a fresh state (or into ``database``'s stored state when given)."""
    db = database or "quote_upsert_" + scratch_path(spark, "u").rsplit("-", 1)[-1]
    return flows.incremental_quote_upsert(spark, tables.raw_quotes(spark, data_dir),
                                          tables.scrape_runs(spark, data_dir), db)


def near_duplicate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_models.near_duplicate_pairs(quotes_table(spark, data_dir))


def suggest_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_models.suggest_tags(_clean(spark, data_dir))


def author_of_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_models.author_of_quote(tables.raw_quotes(spark, data_dir))


def author_of_quote_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_models.author_of_quote_accuracy(tables.raw_quotes(spark, data_dir))


def quote_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_models.quote_topics(quotes_table(spark, data_dir))


def quote_topics_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the topics of ``quote_topics`` bring together quotes with common words."""
    quotes = quotes_table(spark, data_dir)
    return text_models.topic_coherence(quotes, text_models.quote_topics(quotes))


# Finding and merging quotes

def quote_search(spark: SparkSession, data_dir: str, phrase: str = "love life") -> DataFrame:
    return discovery.search_quotes(quotes_table(spark, data_dir), phrase)


def related_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery.related_authors(_clean(spark, data_dir))


def master_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return masters.master_quotes(tables.raw_quotes(spark, data_dir))
