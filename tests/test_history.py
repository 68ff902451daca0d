"""Changes of pages and tags against plain Python over the same tables."""

from collections import Counter, defaultdict
from datetime import datetime

import pandas as pd
import pytest
from pagetables import jobs
from pagetables.functions.html_blocks import extract_page
from table_compare import sf_dir


def fetches(scale):
    pages = pd.read_parquet(f"{sf_dir(scale)}/quote_pages.parquet")
    return [(p.url, p.fetched_at, p.page_id, extract_page(p.html)[0] if isinstance(p.html, str) else None)
            for p in pages.itertuples()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_extraction_health(spark, scale):
    want = defaultdict(lambda: [0] * 7)
    for url, at, _, blocks in fetches(scale):
        site = url.split("://", 1)[1].split("/")[0] if isinstance(url, str) and "://" in url else None
        row = want[site, None if pd.isna(at) else at.date()]
        counts = [1, blocks is None, blocks == [], len(blocks or []), *(
            sum(b[k] == empty for b in blocks or []) for k, empty in
            (("quote_text", ""), ("author", ""), ("tags", [])))]
        row[:] = [a + int(b) for a, b in zip(row, counts)]
    got = {(r[0], r[1]): list(r[2:]) for r in jobs.extraction_health(spark, sf_dir(scale)).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_change_feed(spark, scale):
    by_url = defaultdict(set)
    quotes = defaultdict(lambda: defaultdict(set))
    for url, at, page, blocks in fetches(scale):
        if blocks is not None:
            by_url[url].add((at, page))
            for b in blocks:
                quotes[page][b["quote_text"], b["author"]].update(b["tags"])
    want = Counter()
    for url, found in by_url.items():
        found = sorted(found)
        for (_, old), (_, new) in zip(found, found[1:]):
            for key in quotes[old].keys() | quotes[new].keys():
                a, b = quotes[old].get(key), quotes[new].get(key)
                if a != b:
                    change = "added" if a is None else "removed" if b is None else "retagged"
                    want[url, new, old, *key, change] += 1
    assert Counter(map(tuple, jobs.page_change_feed(spark, sf_dir(scale)).collect())) == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quote_tag_versions(spark, scale):
    times = defaultdict(lambda: defaultdict(set))
    for r in pd.read_parquet(f"{sf_dir(scale)}/raw_quotes.parquet").itertuples():
        key = tuple((v.strip(" ") if isinstance(v, str) else "") for v in (r.quote_text, r.author))
        if all(key) and isinstance(r.scraped_at, str):
            tags = [] if r.tags is None else [t for t in r.tags if t is not None]
            times[key][datetime.fromisoformat(r.scraped_at)].update(tags)
    want = []
    for key, found in times.items():
        starts = []
        for at in sorted(found):
            if not starts or starts[-1][1] != found[at]:
                starts.append((at, found[at]))
        ends = [at for at, _ in starts[1:]] + [None]
        want += [(*key, i + 1, sorted(tags, key=str.encode), at, end)
                 for i, ((at, tags), end) in enumerate(zip(starts, ends))]
    got = jobs.quote_tag_versions(spark, sf_dir(scale)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
