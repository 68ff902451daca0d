"""Streaming jobs over raw records, the crawl log and page fetches.

Every job takes the source folder (or glob), a checkpoint folder and an output folder; reusing
the same checkpoint and output resumes a stopped stream without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables import schemas
from pagetables.functions import text
from pagetables.operators import clean as clean_ops
from pagetables.operators import extract
from pagetables.operators.runs import FAILED_PREFIX, GAVE_UP_PREFIX
from pagetables.streaming.sinks import read_table, run, upsert_batch


def _source(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def stream_clean_records(spark: SparkSession, source: str, checkpoint: str, output: str,
                         max_files: int | None = None) -> DataFrame:
    """Keep clean records current as raw rows stream in; late rows may replace survivors.

    The survivor per key is a streaming ``min`` over the survivor-order struct, kept in the
    state store; every micro-batch upserts the keys whose survivor changed. The result equals
    batch cleaning of all rows received.
    """
    raw = _source(spark, source, schemas.RAW_QUOTES, max_files)
    survivors = clean_ops.clean_records(raw)
    run(survivors.writeStream.outputMode("update")
        .foreachBatch(upsert_batch(output, clean_ops.KEY)), checkpoint)
    return read_table(spark, output, schemas.CLEAN_RECORD)


def stream_hourly_scrape_counts(spark: SparkSession, source: str, checkpoint: str,
                                output: str, max_files: int | None = None) -> DataFrame:
    """Rows and distinct authors per scrape hour; an hour closes a day after it ends.

    Rows with an invalid scrape time are skipped; a row counts only if it landed at most 24
    hours after its hour ended, later rows are dropped. That rule looks at the row's own landing
    time alone, so a scrape clock that runs ahead closes nothing, and an hour's counts can't
    change once that limit has passed. The state keeps one row per hour.
    """
    raw = _source(spark, source, schemas.RAW_QUOTES, max_files)
    scraped = text.parse_iso_local_time("scraped_at")
    # Cut from the text, an hour doesn't depend on the session's time zone.
    hour = F.substring("scraped_at", 1, 13)
    rows = (raw.where(scraped.isNotNull())
            .withColumn("window_start", F.concat(hour, F.lit(":00:00")).cast("timestamp_ntz"))
            .where(F.col("ingested_at") <= F.col("window_start") + F.expr("INTERVAL 25 HOURS"))
            .withColumn("author_key", F.nullif(text.trim_spaces("author"), F.lit(""))))
    out = rows.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.size(F.collect_set("author_key")).cast("long").alias("authors"))
    run(out.writeStream.outputMode("update")
        .foreachBatch(upsert_batch(output, ["window_start"])), checkpoint)
    return read_table(spark, output, out.schema)


def stream_ingest_lag(spark: SparkSession, source: str, checkpoint: str, output: str,
                      max_files: int | None = None) -> DataFrame:
    """Per calendar day of landing: rows with a valid scrape time, rows over an hour late, and
    the largest lag in seconds. The state keeps one row per day, however late its rows
    come; changed days are upserted."""
    raw = _source(spark, source, schemas.RAW_QUOTES, max_files)
    scraped = text.parse_iso_local_time("scraped_at")
    rows = (raw.withColumn("scraped_ts", scraped).where(F.col("scraped_ts").isNotNull())
            .withColumn("lag", F.timestamp_diff("MICROSECOND", "scraped_ts", "ingested_at")
                        .cast("double") / F.lit(1e6))
            .withColumn("day", F.to_date("ingested_at")))
    out = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lag") > 3600, F.lit(1))).alias("late_rows"),
        F.max("lag").alias("max_lag_seconds"))
    run(out.writeStream.outputMode("update").foreachBatch(upsert_batch(output, ["day"])),
        checkpoint)
    return read_table(spark, output, out.schema)


def stream_run_failures(spark: SparkSession, source: str, checkpoint: str, output: str,
                        max_files: int | None = None) -> DataFrame:
    """Fetch failures per run from log lines as they stream in.

    Only lines that tell of a failure are kept in the state, to count repeats once whenever they
    come; changed runs are upserted.
    """
    log = _source(spark, source, schemas.CRAWL_LOG, max_files)
    lines = (log.where(F.col("run_id").isNotNull())
             .where(F.col("message").startswith(FAILED_PREFIX)
                    | F.col("message").startswith(GAVE_UP_PREFIX))
             .dropDuplicates(["run_id", "logged_at", "level", "message"]))
    first = F.substring_index(F.col("message"), "\n", 1)
    failed = first.startswith(FAILED_PREFIX)
    per_run = lines.groupBy("run_id").agg(
        F.count(F.when(failed, F.lit(1))).alias("failures"),
        F.count(F.when(first.startswith(GAVE_UP_PREFIX), F.lit(1))).alias("gave_up"),
        F.max(F.when(failed, F.col("logged_at"))).alias("last_failure"))
    run(per_run.writeStream.outputMode("update").foreachBatch(upsert_batch(output, ["run_id"])),
        checkpoint)
    result = read_table(spark, output, per_run.schema)
    return result.where(F.col("failures") > 0).select(
        "run_id", "failures", "gave_up", F.col("last_failure").cast("timestamp"))


def stream_page_extract(spark: SparkSession, source: str, checkpoint: str, output: str,
                        max_files: int | None = None) -> DataFrame:
    """Parse every page fetch with html as it arrives and append its records to ``output``."""
    pages = _source(spark, source, schemas.QUOTE_PAGES, max_files).where(F.col("html").isNotNull())
    parsed = extract.parse_pages(pages, spread=False)
    records = parsed.select(
        "page_id", "url", "fetched_at", F.posexplode("blocks").alias("pos", "b")).select(
        "page_id", (F.col("pos") + 1).cast("int").alias("block_index"), "url",
        F.col("fetched_at").cast("timestamp").alias("fetched_at"),
        F.col("b.quote_text").alias("quote_text"), F.col("b.author").alias("author"),
        F.col("b.tags").alias("tags"))
    run(records.writeStream.outputMode("append").format("parquet").option("path", output),
        checkpoint)
    return spark.read.schema(records.schema).parquet(output)


_ISO = r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?'"
_SCRAPED_TS = (f"CASE WHEN regexp_full_match(scraped_at, {_ISO}) "
               "THEN TRY_CAST(replace(scraped_at, 'T', ' ') AS TIMESTAMP) END")

STREAM_HOURLY_SCRAPE_COUNTS_SQL = f"""
WITH r AS (
  SELECT {_SCRAPED_TS} AS ts, ingested_at, nullif(trim(author, ' '), '') AS a FROM raw_quotes
)
SELECT date_trunc('hour', ts) AS window_start, count(*) AS rows, count(DISTINCT a) AS authors
FROM r
WHERE ts IS NOT NULL AND ingested_at <= date_trunc('hour', ts) + INTERVAL 25 HOURS
GROUP BY 1
"""

STREAM_INGEST_LAG_SQL = f"""
WITH r AS (
  SELECT {_SCRAPED_TS} AS ts, ingested_at FROM raw_quotes
), l AS (
  SELECT CAST(ingested_at AS DATE) AS day,
         CAST(date_diff('microsecond', ts, ingested_at) AS DOUBLE) / 1e6 AS lag
  FROM r WHERE ts IS NOT NULL
)
SELECT day, count(*) AS rows, count(*) FILTER (WHERE lag > 3600) AS late_rows,
       max(lag) AS max_lag_seconds
FROM l GROUP BY day
"""

STREAM_RUN_FAILURES_SQL = """
WITH lines AS (
  SELECT DISTINCT run_id, logged_at, level, message, split_part(message, chr(10), 1) AS fl
  FROM crawl_log WHERE run_id IS NOT NULL
)
SELECT run_id,
       count(*) FILTER (WHERE starts_with(fl, 'Request failed for ')) AS failures,
       count(*) FILTER (WHERE starts_with(fl, 'Giving up on ')) AS gave_up,
       max(logged_at) FILTER (WHERE starts_with(fl, 'Request failed for ')) AS last_failure
FROM lines GROUP BY run_id
HAVING count(*) FILTER (WHERE starts_with(fl, 'Request failed for ')) > 0
"""
