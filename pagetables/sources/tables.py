"""Read the input tables of a crawl from a folder of Parquet files with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with its declared schema.

    Passing the schema skips inference and lets Catalyst prune columns and push filters
    into the Parquet scan.
    """
    schema = schemas.INPUT_TABLES[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def file_bodies(spark: SparkSession, path: str) -> DataFrame:
    """Whole text files of a folder: ``file_id`` (the file's path) and ``body``.

    ``json_files.file_records`` and ``csv_files.parse_bodies`` read the records in them, as they
    do for bodies that are stored in a table.
    """
    return (spark.read.text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file_id"), F.col("value").alias("body")))


def quote_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_pages")


def start_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "start_urls")


def scrape_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scrape_runs")


def crawl_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_log")


def raw_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_quotes")


def scrape_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scrape_files")


def csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_exports")
