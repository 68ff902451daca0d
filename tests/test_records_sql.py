"""Jobs over raw records compared with their reference SQL, run by DuckDB on the same tables."""

import pytest

from table_compare import assert_same, duck, sf_dir
from pagetables import jobs
from pagetables.operators import clean, normalize, reports

CASES = [
    (jobs.clean_records, clean.CLEAN_RECORDS_SQL),
    (jobs.rejected_records, clean.REJECTED_RECORDS_SQL),
    (jobs.duplicate_groups, clean.DUPLICATE_GROUPS_SQL),
    (jobs.distinct_raw_rows, clean.DISTINCT_RAW_ROWS_SQL),
    (jobs.quote_history, clean.QUOTE_HISTORY_SQL),
    (jobs.scraped_at_check, clean.SCRAPED_AT_CHECK_SQL),
    (jobs.quotes_table, normalize.QUOTES_TABLE_SQL),
    (jobs.authors_table, normalize.AUTHORS_TABLE_SQL),
    (jobs.tags_table, normalize.TAGS_TABLE_SQL),
    (jobs.quote_tags_table, normalize.QUOTE_TAGS_TABLE_SQL),
    (jobs.quotes_with_tags, normalize.QUOTES_WITH_TAGS_SQL),
    (jobs.count_quotes, normalize.COUNT_QUOTES_SQL),
    (jobs.quotes_by_author, normalize.QUOTES_BY_AUTHOR_SQL),
    (jobs.preview_rows, normalize.PREVIEW_ROWS_SQL),
    (jobs.longest_quotes, normalize.LONGEST_QUOTES_SQL),
    (jobs.tag_popularity, normalize.TAG_POPULARITY_SQL),
    (jobs.author_quote_stats, reports.AUTHOR_QUOTE_STATS_SQL),
    (jobs.top_tags_per_author, reports.TOP_TAGS_PER_AUTHOR_SQL),
    (jobs.tag_cooccurrence, reports.TAG_COOCCURRENCE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    d = sf_dir(scale)
    assert_same(job(spark, d), duck(d), sql)
