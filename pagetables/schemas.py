"""Declared schemas of every relation the package reads or writes.

Readers always pass one of these, so no job depends on schema inference.
"""

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TAGS = ArrayType(StringType(), containsNull=True)

# Input tables. Times are zone-less wall-clock values.
QUOTE_PAGES = StructType([
    StructField("page_id", LongType()),
    StructField("url", StringType()),
    StructField("fetched_at", TimestampNTZType()),
    StructField("http_status", IntegerType()),
    StructField("html", StringType()),
])

START_URLS = StructType([
    StructField("start_id", LongType()),
    StructField("url", StringType()),
    StructField("site", StringType()),
    StructField("added_at", TimestampNTZType()),
])

SCRAPE_RUNS = StructType([
    StructField("run_id", LongType()),
    StructField("start_url", StringType()),
    StructField("started_at", TimestampNTZType()),
    StructField("finished_at", TimestampNTZType()),
    StructField("outcome", StringType()),
])

CRAWL_LOG = StructType([
    StructField("log_id", LongType()),
    StructField("run_id", LongType()),
    StructField("logged_at", TimestampNTZType()),
    StructField("level", StringType()),
    StructField("message", StringType()),
])

RAW_QUOTES = StructType([
    StructField("run_id", LongType()),
    StructField("quote_text", StringType()),
    StructField("author", StringType()),
    StructField("tags", TAGS),
    StructField("page_number", LongType()),
    StructField("scraped_at", StringType()),
    StructField("ingested_at", TimestampNTZType()),
])

SCRAPE_FILES = StructType([
    StructField("file_id", LongType()),
    StructField("run_id", LongType()),
    StructField("path", StringType()),
    StructField("written_at", TimestampNTZType()),
    StructField("body", StringType()),
])

CSV_EXPORTS = StructType([
    StructField("file_id", LongType()),
    StructField("export_id", LongType()),
    StructField("table_name", StringType()),
    StructField("exported_at", TimestampNTZType()),
    StructField("body", StringType()),
])

INPUT_TABLES = {
    "quote_pages": QUOTE_PAGES,
    "start_urls": START_URLS,
    "scrape_runs": SCRAPE_RUNS,
    "crawl_log": CRAWL_LOG,
    "raw_quotes": RAW_QUOTES,
    "scrape_files": SCRAPE_FILES,
    "csv_exports": CSV_EXPORTS,
}

# A raw record as the scraper emits it (one JSON object per quote block).
RAW_RECORD = StructType([
    StructField("quote_text", StringType()),
    StructField("author", StringType()),
    StructField("tags", TAGS),
    StructField("page_number", LongType()),
    StructField("scraped_at", StringType()),
])

CLEAN_RECORD = StructType(RAW_RECORD.fields + [
    StructField("quote_length", IntegerType()),
    StructField("word_count", IntegerType()),
])

# Normalized tables in builder and CSV order: ID column last.
QUOTES = StructType([
    StructField("quote_text", StringType()),
    StructField("author", StringType()),
    StructField("page_number", LongType()),
    StructField("scraped_at", StringType()),
    StructField("quote_length", IntegerType()),
    StructField("word_count", IntegerType()),
    StructField("quote_id", LongType()),
])

AUTHORS = StructType([
    StructField("author", StringType()),
    StructField("author_id", LongType()),
])

TAG_DIM = StructType([
    StructField("tag", StringType()),
    StructField("tag_id", LongType()),
])

QUOTE_TAGS = StructType([
    StructField("quote_id", LongType()),
    StructField("tag_id", LongType()),
])

NORMALIZED = {
    "quotes": QUOTES,
    "authors": AUTHORS,
    "tags": TAG_DIM,
    "quote_tags": QUOTE_TAGS,
}

# Catalog order puts the ID column first.
CATALOG_COLUMNS = {
    "quotes": ["quote_id", "quote_text", "author", "page_number", "scraped_at",
               "quote_length", "word_count"],
    "authors": ["author_id", "author"],
    "tags": ["tag_id", "tag"],
    "quote_tags": ["quote_id", "tag_id"],
}

# The ID column(s) of each normalized table.
TABLE_KEYS = {
    "quotes": ["quote_id"],
    "authors": ["author_id"],
    "tags": ["tag_id"],
    "quote_tags": ["quote_id", "tag_id"],
}


def catalog_schema(table: str) -> StructType:
    """Schema of a normalized table with its ID column first."""
    fields = {f.name: f for f in NORMALIZED[table].fields}
    return StructType([fields[c] for c in CATALOG_COLUMNS[table]])


def ddl(schema: StructType) -> str:
    """Column list of a schema as SQL DDL, e.g. ``quote_id BIGINT, quote_text STRING``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


__all__ = [
    "QUOTE_PAGES", "START_URLS", "SCRAPE_RUNS", "CRAWL_LOG", "RAW_QUOTES",
    "SCRAPE_FILES", "CSV_EXPORTS", "INPUT_TABLES", "RAW_RECORD", "CLEAN_RECORD", "QUOTES",
    "AUTHORS", "TAG_DIM", "QUOTE_TAGS", "NORMALIZED", "CATALOG_COLUMNS", "TABLE_KEYS",
    "catalog_schema", "ddl",
]
