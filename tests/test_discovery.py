"""Search, related authors, master records, topics and start URLs against plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from table_compare import sf_dir
from pagetables import jobs
from pagetables.operators import discovery, masters, pagination
from pagetables.sources import tables


def words(text):
    return re.sub(r"[\W_]+", " ", text.lower()).split()


@pytest.mark.parametrize("phrase", ["love life", "LIFE, life & Größe!", "zebra", "...", ""])
def test_search_ranks_by_all_quotes(spark, phrase):
    texts = ["Love is life.", "life life love", "A long text about love and many other things", "größe",
             "GRÖSSE Größe", "...", "nothing here", "life", "Life!", *["life goes on"] * 9]
    quotes = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts, 1)],
                                   "quote_id long, quote_text string, author string")
    cut = {i: words(t) for i, t in enumerate(texts, 1)}
    mean, want = sum(map(len, cut.values())) / len(cut), []
    for i, w in cut.items():
        score = 0
        for asked in set(words(phrase)) & set(w):
            n, f = sum(asked in x for x in cut.values()), w.count(asked)
            score += (math.log(1 + (len(cut) - n + 0.5) / (n + 0.5))
                      * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(w) / mean)))
        if score:
            want.append((-round(score, 12), i))
    found = discovery.search_quotes(quotes.repartition(4), phrase).collect()
    assert [(r.position, r.quote_id, round(r.score, 9)) for r in found] == [
        (k, i, round(-s, 9)) for k, (s, i) in enumerate(sorted(want)[:10], 1)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_related_authors_miss_nobody(spark, scale):
    clean = jobs.clean_records(spark, sf_dir(scale)).collect()
    uses = defaultdict(Counter)
    for r in clean:
        uses[r.author].update(t for t in r.tags or [] if t)
    length = {a: sum(n * n for n in c.values()) for a, c in uses.items()}
    want = []
    for a, own in uses.items():
        others = []
        for b, c in uses.items():
            if shared := own.keys() & c.keys() if a != b else None:
                s = sum(own[t] * c[t] for t in shared) / math.sqrt(length[a] * length[b])
                others.append((-round(s, 12), b, len(shared)))
        want += [(a, k, b, n, -s) for k, (s, b, n) in enumerate(
            sorted(others, key=lambda x: (x[0], x[1].encode()))[:5], 1)]
    got = [(r.author, r.position, r.related_author, r.shared_tags, r.similarity)
           for r in jobs.related_authors(spark, sf_dir(scale)).collect()]
    assert [r[:4] for r in sorted(got)] == [r[:4] for r in sorted(want)]
    assert [r[4] for r in sorted(got)] == pytest.approx([r[4] for r in sorted(want)], abs=1e-11)


def test_related_authors_list_no_pairs_of_tags(spark):
    # All 40 authors have the same 30 tags, so listing what each pair shares takes 46,800 rows.
    clean = spark.createDataFrame([(f"a{i:02}", [f"t{k}" for k in range(30)]) for i in range(40)],
                                  "author string, tags array<string>")
    found = discovery.related_authors(clean)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1  # the pairs of blocks
    rows = {(r.author, r.position): (r.related_author, r.shared_tags) for r in found.collect()}
    assert len(rows) == 200 and set(n for _, n in rows.values()) == {30}
    assert [rows["a03", k][0] for k in range(1, 6)] == ["a00", "a01", "a02", "a04", "a05"]


def form(value):
    return " ".join(words(value)) or value


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_master_quotes_keep_every_row(spark, scale):
    rows = [(r.quote_text.strip(" "), r.author.strip(" "), r.tags) for r in
            tables.raw_quotes(spark, sf_dir(scale)).collect() if r.quote_text and r.author]
    rows += [("...", "Ann", ["B", None]), ("... ", "ANN", ["a", "b"]), ("!", "ann", None)]
    rows = [(t.strip(" "), a, tags) for t, a, tags in rows if t.strip(" ") and a]
    quotes, authors = defaultdict(list), defaultdict(Counter)
    for text, author, tags in rows:
        quotes[form(text), form(author)].append((text, author, tags))
        authors[form(author)][author] += 1

    def most(counter):
        return min(counter, key=lambda v: (-counter[v], v.encode()))

    want = [(most(Counter(t for t, *_ in own)), most(authors[author]),
             tuple(sorted({t.lower() for *_, tags in own for t in tags or [] if t}, key=str.encode)),
             len({x[:2] for x in own}), len(own)) for (_, author), own in quotes.items()]
    raw = spark.createDataFrame(rows, "quote_text string, author string, tags array<string>")
    got = [(r.quote_text, r.author, tuple(r.tags), r.spellings, r["rows"])
           for r in masters.master_quotes(raw).collect()]
    assert sorted(got) == sorted(want)


def test_start_urls_share_out_all_quotes(spark):
    day = datetime(2026, 1, 1)
    pages = {"p1": (day, [("x ", "a"), ("y", "a"), ("y", "a"), ("", "a"), (None, "b")]),
             "p2": (day.replace(day=2), [("x", "a"), ("z", "a")]), "p3": (day, [("y", "a")]), "p4": (day, [])}
    walks = [("s1", 1, "p1"), ("s1", 2, "p2"), ("s2", 1, "p2"), ("s3", 1, "p3"), ("s4", 1, "p4")]
    current = spark.createDataFrame(
        [(u, t, b) for u, (t, b) in pages.items()],
        "url string, fetched_at timestamp, blocks array<struct<quote_text:string,author:string>>")
    found = pagination.start_url_contribution(
        spark.createDataFrame([(s,) for s in ("s1", "s2", "s3", "s4", "s5", "s1")], "start_url string"),
        spark.createDataFrame(walks, "start_url string, page_number long, url string"), current)
    assert sorted(map(tuple, found.collect())) == [
        ("s1", 2, 3, 0, 3), ("s2", 1, 2, 0, 0), ("s3", 1, 1, 0, 0), ("s4", 1, 0, 0, 0), ("s5", 0, 0, 0, 0)]


def test_authors_of_held_out_quotes(spark):
    found = jobs.author_of_quote_accuracy(spark, sf_dir("sf0.01")).toPandas()
    rows = [(r.run_id, r.quote_text.strip(" "), r.author.strip(" ")) for r in
            tables.raw_quotes(spark, sf_dir("sf0.01")).collect() if r.quote_text and r.author]
    rows = [r for r in rows if r[1] and r[2]]
    seen, overall = defaultdict(Counter), Counter()
    for run, text, author in rows:
        if run % 2 == 0:
            seen[text][author] += 1
            overall[author] += 1
    held_out = {r[1:] for r in rows if r[0] % 2}

    def usual(text):
        counts = seen.get(text) or overall
        return min(counts, key=lambda a: (-counts[a], a.encode()))

    assert set(zip(found.quote_text, found.author)) == held_out and len(found) == len(held_out)
    assert (found.correct == (found.author == found.predicted_author)).all()
    assert found.accuracy.nunique() == 1 and found.accuracy[0] == pytest.approx(found.correct.mean())
    assert found.accuracy[0] >= sum(usual(t) == a for t, a in held_out) / len(held_out)
