"""Page extraction, links and chain walks.

Parser semantics are checked on hand-written pages, made up for these tests; the Spark jobs
are checked against a brute-force walk in plain Python over the same tables.
"""

import gc
from collections import defaultdict

import pandas as pd
import pyarrow as pa
import pytest

from table_compare import sf_dir
from pagetables import jobs
from pagetables.functions.html_blocks import extract_page, parse_batches


def page(body, next_li='<li class="next"><a href="/page/2/">Next</a></li>'):
    return f"<html><body>{body}<ul>{next_li}</ul></body></html>"


def block(text="t", author="a", tags=(), cls="quote"):
    tag_html = "".join(f'<a class="tag" href="#">{t}</a>' for t in tags)
    return (f'<div class="{cls}"><span class="text">{text}</span>'
            f'<small class="author">{author}</small>{tag_html}</div>')


def test_class_token_matching():
    blocks, _ = extract_page(page(block(cls="quote big") + block(cls="quotes")))
    assert len(blocks) == 1


def test_text_joins_stripped_nodes_and_decodes_entities():
    blocks, _ = extract_page(page(block(text="a <b>b</b> c", author="x &amp; y")))
    assert blocks[0]["quote_text"] == "abc"
    assert blocks[0]["author"] == "x & y"


def test_missing_fields_and_nesting():
    html = page('<div class="quote"><span class="text">one</span><span class="text">two</span>'
                '<div class="quote"><span class="text">inner</span>'
                '<a class="tag">t1</a></div><a class="tag">t0</a></div>'
                '<div class="quote"></div>')
    blocks, _ = extract_page(html)
    assert [b["quote_text"] for b in blocks] == ["one", "inner", ""]
    assert blocks[0]["tags"] == ["t1", "t0"]
    assert blocks[1]["tags"] == ["t1"]
    assert blocks[2] == {"quote_text": "", "author": "", "tags": []}


def test_script_comment_and_unclosed_tags():
    html = ('<html><head><script>var s = "</p><div class=\\"quote\\">";</script></head><body>'
            '<!-- <div class="quote">hidden</div> -->'
            '<div class="quote"><span class="text">x<p>y</span><small class="author">z'
            '</div><p>stray</b></p>')
    blocks, href = extract_page(html)
    assert len(blocks) == 1
    assert blocks[0]["quote_text"] == "xy"
    assert blocks[0]["author"] == "z"
    assert href is None


@pytest.mark.parametrize("li,expected", [
    ('<li class="next"></li>', None),
    ('<li class="next"><a href="">n</a></li>', None),
    ('<li class="next"><a>n</a></li>', None),
    ('<li class="previous"><a href="/p/0/">p</a></li><li class="next"><a href="/p/&amp;2/">n</a>'
     '</li>', "/p/&2/"),
])
def test_next_link(li, expected):
    assert extract_page(page("", next_li=li))[1] == expected


def _pages_df(d):
    return pd.read_parquet(f"{d}/quote_pages.parquet")


def _brute(d):
    """Plain-Python current fetches, parse, walks and components."""
    pages = _pages_df(d).sort_values(["url", "fetched_at", "page_id"])
    cur = pages.groupby("url").tail(1).set_index("url")
    parsed = {}
    for url, row in cur.iterrows():
        if row["html"] is None:
            continue
        blocks, href = extract_page(row["html"])
        if href is None:
            nxt = None
        elif href.startswith("http://") or href.startswith("https://"):
            nxt = href
        else:
            origin = "/".join(url.split("/")[:3])
            nxt = origin + href
        parsed[url] = (int(row["page_id"]), blocks, nxt)
    starts = pd.read_parquet(f"{d}/start_urls.parquet")["url"].drop_duplicates()
    walks = {}
    for s in starts:
        seq, seen, u = [], set(), s
        while u is not None and u in parsed and u not in seen:
            seq.append(u)
            seen.add(u)
            u = parsed[u][2]
        walks[s] = (seq, u)
    return cur, parsed, walks


@pytest.fixture(scope="module")
def brute():
    return {s: _brute(sf_dir(s)) for s in ("sf0.01", "odd")}


SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_extract_records_and_links(spark, brute, scale):
    cur, parsed, _ = brute[scale]
    got = {(r.url, r.block_index): (r.page_id, r.quote_text, r.author, list(r.tags))
           for r in jobs.extract_records(spark, sf_dir(scale)).collect()}
    want = {(u, i + 1): (pid, b["quote_text"], b["author"], b["tags"])
            for u, (pid, blocks, _) in parsed.items() for i, b in enumerate(blocks)}
    assert got == want
    links = {r.url: r.next_url for r in jobs.next_links(spark, sf_dir(scale)).collect()}
    assert links == {u: v[2] for u, v in parsed.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_follow_pagination(spark, brute, scale):
    _, _, walks = brute[scale]
    got = sorted((r.start_url, r.page_number, r.url)
                 for r in jobs.follow_pagination(spark, sf_dir(scale)).collect())
    want = sorted((s, i + 1, u) for s, (seq, _) in walks.items() for i, u in enumerate(seq))
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_chain_walk_summary(spark, brute, scale):
    cur, parsed, walks = brute[scale]
    want = {}
    for s, (seq, stop) in walks.items():
        records = sum(len(parsed[u][1]) for u in seq)
        if stop is None:
            reason = "end"
        elif stop in seq:
            reason = "cycle"
        elif stop not in cur.index:
            reason = "missing"
        else:
            reason = "unavailable"
        want[s] = (len(seq), records, reason, stop)
    got = {r.start_url: (r.pages, r.records, r.stop_reason, r.stop_url)
           for r in jobs.chain_walk_summary(spark, sf_dir(scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_page_record_counts_and_unreached(spark, brute, scale):
    cur, parsed, walks = brute[scale]
    want = set()
    for s, (seq, _) in walks.items():
        for i, u in enumerate(seq):
            want.add((s, i + 1, u, len(parsed[u][1])))
        if seq:
            want.add((s, None, None, sum(len(parsed[u][1]) for u in seq)))
    got = {(r.start_url, r.page_number, r.url, r.records)
           for r in jobs.page_record_counts(spark, sf_dir(scale)).collect()}
    assert got == want
    reached = {u for seq, _ in walks.values() for u in seq}
    want_un = {u: (v[0], len(v[1])) for u, v in parsed.items() if u not in reached}
    got_un = {r.url: (r.page_id, r.blocks)
              for r in jobs.unreached_pages(spark, sf_dir(scale)).collect()}
    assert got_un == want_un


@pytest.mark.parametrize("scale", SCALES)
def test_link_components(spark, brute, scale):
    cur, parsed, _ = brute[scale]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u in cur.index:
        find(u)
    for u, (_, _, nxt) in parsed.items():
        if nxt is not None:
            a, b = find(u), find(nxt)
            if a != b:
                parent[max(a, b, key=lambda s: s.encode())] = min(a, b, key=lambda s: s.encode())
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    want = {}
    for members in groups.values():
        label = min(members, key=lambda s: s.encode())
        for m in members:
            want[m] = (label, len(members))
    got = {r.url: (r.component, r.size)
           for r in jobs.link_components(spark, sf_dir(scale)).collect()}
    assert got == want


def test_latest_and_lookup_match_sql(spark):
    from table_compare import assert_same, duck
    from pagetables.operators import extract
    d = sf_dir("sf0.01")
    assert_same(jobs.latest_page_fetch(spark, d), duck(d), extract.LATEST_PAGE_FETCH_SQL)
    assert_same(jobs.page_lookup(spark, d), duck(d), extract.PAGE_LOOKUP_SQL)


def _brute_scraped(d, cur, parsed, walks):
    """Walked records in plain Python: (start_url, url, page_number, block_index, fields...)."""
    rows = []
    for s, (seq, _) in walks.items():
        for i, u in enumerate(seq):
            stamp = cur.loc[u, "fetched_at"].strftime("%Y-%m-%dT%H:%M:%S.%f")
            for j, b in enumerate(parsed[u][1]):
                rows.append((s, u, i + 1, j + 1, b["quote_text"], b["author"],
                             tuple(b["tags"]), stamp))
    return rows


def test_scrape_to_raw_json(spark, brute):
    d = sf_dir("sf0.01")
    cur, parsed, walks = brute["sf0.01"]
    got = sorted((r.start_url, r.url, r.page_number, r.block_index, r.quote_text, r.author,
                  tuple(r.tags), r.scraped_at) for r in jobs.scrape_to_raw_json(spark, d).collect())
    assert got == sorted(_brute_scraped(d, cur, parsed, walks))


def test_pages_to_tables(spark, brute):
    d = sf_dir("sf0.01")
    cur, parsed, walks = brute["sf0.01"]
    best = {}
    for _, _, page_number, _, text, author, tags, stamp in _brute_scraped(d, cur, parsed, walks):
        key = (text.strip(" "), author.strip(" "))
        if not key[0] or not key[1]:
            continue
        cand = (page_number, stamp, tags)
        if key not in best or cand < best[key]:
            best[key] = cand
    ordered = sorted(best, key=lambda k: (k[0].encode(), k[1].encode()))
    want = sorted((i + 1, t, a, best[(t, a)][0], best[(t, a)][1], len(t), t.count(" ") + 1)
                  for i, (t, a) in enumerate(ordered))
    got = sorted(tuple(r) for r in jobs.pages_to_tables(spark, d, database="pages_test").collect())
    assert got == want


def test_pages_are_parsed_in_small_groups_and_freed_at_once():
    html = "<div class='quote'><span class='text'>a <b>b</b></span></div>" * 50
    batch = pa.RecordBatch.from_pydict({"url": [f"u{i}" for i in range(250)], "html": [html] * 250})
    out = list(parse_batches([batch]))
    assert [b.num_rows for b in out] == [100, 100, 50]
    assert pa.Table.from_batches(out)["url"].to_pylist() == batch["url"].to_pylist()
    gc.collect()
    gc.disable()
    try:
        extract_page(html)
        assert gc.collect() < 50  # of 150 elements
    finally:
        gc.enable()
