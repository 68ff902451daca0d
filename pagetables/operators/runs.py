"""Scrape runs and their log: timings, failures, reconciliation, resume points, run diffs.

Log lines that are equal in ``(run_id, logged_at, level, message)`` are shipping repeats and
count once. Messages are matched on their first line, exactly and case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetables.operators.clean import valid_key, with_trimmed_key

# Messages the scraper writes, as patterns over a message's first line.
PARSED_LINE = r"^Parsed (\d+) quotes from page (\d+)$"
FINISHED_LINE = r"^Finished scraping\. Total quotes collected: (\d+)$"
FETCHING_PREFIX = "Fetching: "
PARSED_PREFIX = "Parsed "
FINISHED_PREFIX = "Finished scraping. "
FAILED_PREFIX = "Request failed for "
GAVE_UP_PREFIX = "Giving up on "


def distinct_lines(log: DataFrame) -> DataFrame:
    """Log lines with shipping repeats removed, plus ``first_line`` of the message."""
    return (log.select("run_id", "logged_at", "level", "message").distinct()
            .withColumn("first_line", F.substring_index(F.col("message"), "\n", 1)))


def _seconds_between(start, end):
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1e6)


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def _parsed_n():
    return F.when(F.col("first_line").rlike(PARSED_LINE),
                  F.regexp_extract("first_line", PARSED_LINE, 1).cast("long"))


def _parsed_p():
    return F.when(F.col("first_line").rlike(PARSED_LINE),
                  F.regexp_extract("first_line", PARSED_LINE, 2).cast("long"))


def run_timings_from_log(log: DataFrame) -> DataFrame:
    """Per run: first and last line time, duration, pages, quotes, attempts, failures, give-ups."""
    lines = distinct_lines(log.where(F.col("run_id").isNotNull()))
    fl = F.col("first_line")
    agg = lines.groupBy("run_id").agg(
        F.min("logged_at").alias("started"), F.max("logged_at").alias("ended"),
        _count_if(fl.rlike(PARSED_LINE)).alias("pages"),
        F.sum(_parsed_n()).alias("quotes"),
        _count_if(fl.startswith(FETCHING_PREFIX)).alias("attempts"),
        _count_if(fl.startswith(FAILED_PREFIX)).alias("failures"),
        _count_if(fl.startswith(GAVE_UP_PREFIX)).alias("gave_up"))
    return agg.select(
        "run_id", F.col("started").cast("timestamp").alias("started"),
        F.col("ended").cast("timestamp").alias("ended"),
        _seconds_between(F.col("started"), F.col("ended")).alias("seconds"),
        "pages", F.coalesce("quotes", F.lit(0)).cast("long").alias("quotes"),
        "attempts", "failures", "gave_up")


_LINES_CTE = """
WITH lines AS (
  SELECT DISTINCT run_id, logged_at, level, message,
         split_part(message, chr(10), 1) AS fl
  FROM crawl_log
)
"""

RUN_TIMINGS_FROM_LOG_SQL = _LINES_CTE + r"""
SELECT run_id, min(logged_at) AS started, max(logged_at) AS ended,
       CAST(date_diff('microsecond', min(logged_at), max(logged_at)) AS DOUBLE) / 1e6 AS seconds,
       count(*) FILTER (WHERE regexp_full_match(fl, 'Parsed (\d+) quotes from page (\d+)')) AS pages,
       coalesce(sum(TRY_CAST(regexp_extract(fl, '^Parsed (\d+) quotes from page (\d+)$', 1) AS BIGINT))
         FILTER (WHERE regexp_full_match(fl, 'Parsed (\d+) quotes from page (\d+)')), 0) AS quotes,
       count(*) FILTER (WHERE starts_with(fl, 'Fetching: ')) AS attempts,
       count(*) FILTER (WHERE starts_with(fl, 'Request failed for ')) AS failures,
       count(*) FILTER (WHERE starts_with(fl, 'Giving up on ')) AS gave_up
FROM lines WHERE run_id IS NOT NULL GROUP BY run_id
"""


def failed_url(message) -> F.Column:
    """URL of a 'Request failed for URL: ...' line, else NULL."""
    return F.when(message.startswith(FAILED_PREFIX) & message.contains(": "),
                  F.regexp_extract(message, r"(?s)^Request failed for (.*?): ", 1))


def gave_up_url(message) -> F.Column:
    """URL of a 'Giving up on URL after N attempts.' line, else NULL."""
    return F.when(message.startswith(GAVE_UP_PREFIX) & message.contains(" after "),
                  F.regexp_extract(message, r"(?s)^Giving up on (.*?) after ", 1))


def fetch_failures_by_url(log: DataFrame) -> DataFrame:
    """Per URL with failure lines: failures, distinct runs among them, and give-up lines."""
    msg = F.col("message")
    lines = distinct_lines(log.where(msg.startswith(FAILED_PREFIX) | msg.startswith(GAVE_UP_PREFIX)))
    events = lines.select(
        "run_id",
        F.coalesce(failed_url(msg), gave_up_url(msg)).alias("url"),
        failed_url(msg).isNotNull().alias("is_failure"))
    per_url = events.where(F.col("url").isNotNull()).groupBy("url").agg(
        _count_if(F.col("is_failure")).alias("failures"),
        F.count_distinct(F.when(F.col("is_failure"), F.col("run_id"))).alias("runs"),
        _count_if(~F.col("is_failure")).alias("gave_up"))
    return per_url.where(F.col("failures") > 0)


FETCH_FAILURES_BY_URL_SQL = _LINES_CTE + r"""
, ev AS (
  SELECT run_id,
         CASE WHEN starts_with(message, 'Request failed for ') AND contains(message, ': ')
              THEN regexp_extract(message, '(?s)^Request failed for (.*?): ', 1) END AS f_url,
         CASE WHEN starts_with(message, 'Giving up on ') AND contains(message, ' after ')
              THEN regexp_extract(message, '(?s)^Giving up on (.*?) after ', 1) END AS g_url
  FROM lines
)
SELECT url, sum(f) AS failures, count(DISTINCT r) AS runs, sum(g) AS gave_up FROM (
  SELECT f_url AS url, 1 AS f, 0 AS g, run_id AS r FROM ev WHERE f_url IS NOT NULL
  UNION ALL
  SELECT g_url, 0, 1, NULL FROM ev WHERE g_url IS NOT NULL AND f_url IS NULL
) GROUP BY url HAVING sum(f) > 0
"""


def run_outcome_summary(runs: DataFrame) -> DataFrame:
    """Runs per normalized outcome, how many finished, and their mean duration in seconds."""
    outcome = F.lower(F.trim(F.col("outcome")))
    dur = F.when(F.col("finished_at").isNotNull(),
                 _seconds_between(F.col("started_at"), F.col("finished_at")))
    return (runs.groupBy(outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count("finished_at").alias("finished"),
                 F.avg(dur).alias("avg_seconds")))


RUN_OUTCOME_SUMMARY_SQL = """
SELECT lower(trim(outcome, ' ')) AS outcome, count(*) AS runs, count(finished_at) AS finished,
       avg(CAST(date_diff('microsecond', started_at, finished_at) AS DOUBLE) / 1e6) AS avg_seconds
FROM scrape_runs GROUP BY 1
"""


def run_reconciliation(runs: DataFrame, log: DataFrame, raw: DataFrame) -> DataFrame:
    """Per run: the logged total, the summed per-page counts, and the raw rows that landed."""
    msg = F.col("message")
    lines = distinct_lines(log.where(F.col("run_id").isNotNull() & (
        msg.startswith(PARSED_PREFIX) | msg.startswith(FINISHED_PREFIX))))
    fl = F.col("first_line")
    claimed = lines.groupBy("run_id").agg(
        F.max(F.when(fl.rlike(FINISHED_LINE),
                     F.regexp_extract(fl, FINISHED_LINE, 1).cast("long"))).alias("logged_total"),
        F.sum(_parsed_n()).alias("parsed_total"))
    landed = raw.groupBy("run_id").agg(F.count(F.lit(1)).alias("landed"))
    landed_distinct = raw.distinct().groupBy("run_id").agg(
        F.count(F.lit(1)).alias("landed_distinct"))
    out = (runs.select("run_id")
           .join(claimed, "run_id", "left")
           .join(landed, "run_id", "left")
           .join(landed_distinct, "run_id", "left"))
    return out.select(
        "run_id", "logged_total",
        F.coalesce("parsed_total", F.lit(0)).cast("long").alias("parsed_total"),
        F.coalesce("landed", F.lit(0)).alias("landed"),
        F.coalesce("landed_distinct", F.lit(0)).alias("landed_distinct"),
        F.coalesce(F.col("logged_total") == F.coalesce("landed_distinct", F.lit(0)),
                   F.lit(False)).alias("matches"))


RUN_RECONCILIATION_SQL = _LINES_CTE + r"""
, claimed AS (
  SELECT run_id,
         max(TRY_CAST(regexp_extract(fl, '^Finished scraping\. Total quotes collected: (\d+)$', 1) AS BIGINT))
           FILTER (WHERE regexp_full_match(fl, 'Finished scraping\. Total quotes collected: (\d+)'))
           AS logged_total,
         sum(TRY_CAST(regexp_extract(fl, '^Parsed (\d+) quotes from page (\d+)$', 1) AS BIGINT))
           FILTER (WHERE regexp_full_match(fl, 'Parsed (\d+) quotes from page (\d+)')) AS parsed_total
  FROM lines WHERE run_id IS NOT NULL GROUP BY run_id
), landed AS (
  SELECT run_id, count(*) AS landed FROM raw_quotes GROUP BY run_id
), landed_distinct AS (
  SELECT run_id, count(*) AS landed_distinct FROM (SELECT DISTINCT * FROM raw_quotes) GROUP BY run_id
)
SELECT r.run_id, c.logged_total, coalesce(c.parsed_total, 0) AS parsed_total,
       coalesce(l.landed, 0) AS landed, coalesce(d.landed_distinct, 0) AS landed_distinct,
       coalesce(c.logged_total = coalesce(d.landed_distinct, 0), false) AS matches
FROM scrape_runs r LEFT JOIN claimed c USING (run_id) LEFT JOIN landed l USING (run_id)
     LEFT JOIN landed_distinct d USING (run_id)
"""


def stopped_run_resume_points(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Stopped runs never followed by a later run of their start URL, and where to resume."""
    latest = runs.groupBy("start_url").agg(
        F.max(F.struct("started_at", "run_id")).alias("last"))
    stopped = (runs.where(F.lower(F.col("outcome")) == "stopped")
               .join(latest, "start_url")
               .where(F.col("run_id") == F.col("last.run_id"))
               .select("run_id", "start_url"))
    lines = distinct_lines(log.where(F.col("message").startswith(PARSED_PREFIX))
                           .join(stopped.select("run_id"), "run_id", "left_semi"))
    progress = lines.groupBy("run_id").agg(F.max(_parsed_p()).alias("pages_done"),
                                           F.sum(_parsed_n()).alias("quotes_done"))
    out = stopped.join(progress, "run_id", "left")
    pages_done = F.coalesce("pages_done", F.lit(0)).cast("long")
    return out.select("run_id", "start_url", pages_done.alias("pages_done"),
                      F.coalesce("quotes_done", F.lit(0)).cast("long").alias("quotes_done"),
                      (pages_done + 1).alias("resume_page"))


STOPPED_RUN_RESUME_POINTS_SQL = _LINES_CTE + r"""
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY start_url ORDER BY started_at DESC, run_id DESC) AS rn
  FROM scrape_runs
), stopped AS (
  SELECT run_id, start_url FROM ranked WHERE rn = 1 AND lower(outcome) = 'stopped'
), prog AS (
  SELECT run_id,
         max(TRY_CAST(regexp_extract(fl, '^Parsed (\d+) quotes from page (\d+)$', 2) AS BIGINT))
           FILTER (WHERE regexp_full_match(fl, 'Parsed (\d+) quotes from page (\d+)')) AS p,
         sum(TRY_CAST(regexp_extract(fl, '^Parsed (\d+) quotes from page (\d+)$', 1) AS BIGINT))
           FILTER (WHERE regexp_full_match(fl, 'Parsed (\d+) quotes from page (\d+)')) AS n
  FROM lines GROUP BY run_id
)
SELECT s.run_id, s.start_url, coalesce(p.p, 0) AS pages_done, coalesce(p.n, 0) AS quotes_done,
       coalesce(p.p, 0) + 1 AS resume_page
FROM stopped s LEFT JOIN prog p USING (run_id)
"""


def run_diff(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """For each run with a predecessor of the same start URL: keys kept, added and removed.

    Each run's key set is joined once as the current side of its own pair and once as the
    previous side of its successor's pair; the pair table has one row per run.
    """
    w = Window.partitionBy("start_url").orderBy("started_at", "run_id")
    pairs = (runs.select("run_id", F.lag("run_id").over(w).alias("prev_run_id"))
             .where(F.col("prev_run_id").isNotNull()))
    keys = (valid_key(with_trimmed_key(raw))
            .select("run_id", "key_text", "key_author").distinct())
    sides = (pairs.select(F.col("run_id").alias("k_run"), F.col("run_id").alias("target"),
                          F.lit(1).alias("cur"), F.lit(0).alias("prev"))
             .unionByName(pairs.select(F.col("prev_run_id").alias("k_run"),
                                       F.col("run_id").alias("target"),
                                       F.lit(0).alias("cur"), F.lit(1).alias("prev"))))
    tagged = (keys.join(sides, keys.run_id == sides.k_run)
              .groupBy("target", "key_text", "key_author")
              .agg(F.max("cur").alias("c"), F.max("prev").alias("p")))
    counts = tagged.groupBy(F.col("target").alias("run_id")).agg(
        _count_if((F.col("c") == 1) & (F.col("p") == 1)).alias("kept"),
        _count_if((F.col("c") == 1) & (F.col("p") == 0)).alias("added"),
        _count_if((F.col("c") == 0) & (F.col("p") == 1)).alias("removed"))
    out = pairs.join(counts, "run_id", "left")
    return out.select("run_id", "prev_run_id",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("kept", "added", "removed")])


RUN_DIFF_SQL = """
WITH pairs AS (
  SELECT run_id, lag(run_id) OVER (PARTITION BY start_url ORDER BY started_at, run_id) AS prev
  FROM scrape_runs
), keys AS (
  SELECT DISTINCT run_id, trim(quote_text, ' ') AS qt, trim(author, ' ') AS au FROM raw_quotes
  WHERE trim(quote_text, ' ') <> '' AND trim(author, ' ') <> ''
)
SELECT p.run_id, p.prev AS prev_run_id,
  (SELECT count(*) FROM keys a JOIN keys b ON a.qt = b.qt AND a.au = b.au
   WHERE a.run_id = p.run_id AND b.run_id = p.prev) AS kept,
  (SELECT count(*) FROM keys a WHERE a.run_id = p.run_id AND NOT EXISTS (
     SELECT 1 FROM keys b WHERE b.run_id = p.prev AND b.qt = a.qt AND b.au = a.au)) AS added,
  (SELECT count(*) FROM keys b WHERE b.run_id = p.prev AND NOT EXISTS (
     SELECT 1 FROM keys a WHERE a.run_id = p.run_id AND b.qt = a.qt AND b.au = a.au)) AS removed
FROM pairs p WHERE p.prev IS NOT NULL
"""
