"""Raw JSON files to CSV tables, against a plain-Python run with the json module."""

import json

import pandas as pd
import pytest

from table_compare import sf_dir
from pagetables import jobs


def _typed(obj):
    def text(v):
        return v if isinstance(v, str) else None

    tags = obj.get("tags")
    if isinstance(tags, list):
        tags = tuple(t if (t is None or isinstance(t, str)) else json.dumps(t) for t in tags)
    else:
        tags = None
    page = obj.get("page_number")
    page = page if isinstance(page, int) and not isinstance(page, bool) else None
    return (text(obj.get("quote_text")), text(obj.get("author")), tags, page,
            text(obj.get("scraped_at")))


def brute_records(d):
    files = pd.read_parquet(f"{d}/scrape_files.parquet")
    out = []
    for body in files["body"]:
        try:
            data = json.loads(body)
        except ValueError:
            continue
        if isinstance(data, list):
            out.extend(_typed(e) for e in data if isinstance(e, dict))
    return out


def _order(rec):
    _, _, tags, page, stamp = rec
    tag_key = None if tags is None else tuple((t is None, t or "") for t in tags)
    return (page is None, page or 0, stamp is None, stamp or "", tags is None, tag_key or ())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_raw_files_to_csv_tables(spark, scale):
    d = sf_dir(scale)
    best = {}
    for rec in brute_records(d):
        text, author = rec[0], rec[1]
        if text is None or author is None:
            continue
        key = (text.strip(" "), author.strip(" "))
        if not key[0] or not key[1]:
            continue
        if key not in best or _order(rec) < _order(best[key]):
            best[key] = rec
    ordered = sorted(best, key=lambda k: (k[0].encode(), k[1].encode()))
    want = sorted((t, a, best[(t, a)][3], best[(t, a)][4], len(t), t.count(" ") + 1, i + 1)
                  for i, (t, a) in enumerate(ordered))
    got = sorted(tuple(r) for r in jobs.raw_files_to_csv_tables(spark, d).collect())
    assert got == want
