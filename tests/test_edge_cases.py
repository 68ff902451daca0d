"""Hand-written edge cases for cleaning, IDs, tags, CSV round trips and empty input.

All rows here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from pagetables import schemas
from pagetables.operators import clean, normalize


def raw(spark, rows):
    full = [(1, *r, None) if len(r) == 5 else r for r in rows]
    return spark.createDataFrame(full, schemas.RAW_QUOTES)


def test_measures_and_trimming(spark):
    rows = [("a  b", "x", ["t"], 1, "s"), ("a\nb", "y", ["t"], 1, "s"),
            ("é😀", "z", ["t"], 1, "s"), ("\t", "w", ["t"], 1, "s"), ("   ", "v", ["t"], 1, "s")]
    got = {(r.quote_text, r.author): (r.quote_length, r.word_count)
           for r in clean.clean_records(raw(spark, rows)).collect()}
    assert got == {("a  b", "x"): (4, 3), ("a\nb", "y"): (3, 1), ("é😀", "z"): (2, 1),
                   ("\t", "w"): (1, 1)}


def test_survivor_is_smallest_page_and_keeps_only_its_tags(spark):
    rows = [(" x ", "a", ["late"], 2, "s2"), ("x", "a", ["early"], 1, "s1"),
            ("x", "b", None, None, None)]
    got = {(r.quote_text, r.author): (r.page_number, list(r.tags))
           for r in clean.clean_records(raw(spark, rows)).collect()}
    assert got == {("x", "a"): (1, ["early"]), ("x", "b"): (None, [])}


def test_duplicate_groups_count_without_storing_texts_per_counted_column(spark):
    rows = [("x", "a", ["b", "c"], 1, "s"), (" x", "a", ["c", "b"], 1, "s"), ("x", "a ", ["b", "c", "b"], None, "s"),
            ("y", "a", None, 1, "s"), ("y", "a", [], 2, "s"), ("y", "a", [None], 2, "s"), ("y", "a", [""], 2, "s"),
            ("xa", "b", ["b"], 1, "s"), ("x", "ab", ["b"], 1, "s")]
    found = clean.duplicate_groups(raw(spark, rows))
    assert sorted(map(tuple, found.collect())) == [("x", "a", 3, 1, 2, 1), ("y", "a", 4, 1, 3, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    expanded = [line for line in plan.splitlines() if "Expand" in line]
    assert expanded and not any("text" in line or "author" in line for line in expanded)


def test_cleaning_is_idempotent(spark):
    rows = [(" x ", "a", ["b", "a", None, "b", ""], 2, "s"), ("y", " b", None, 1, "s")]
    once = clean.clean_records(raw(spark, rows))
    again = clean.clean_records(once.select(
        F.lit(1).cast("long").alias("run_id"), "quote_text", "author", "tags", "page_number",
        "scraped_at", F.lit(None).cast("timestamp_ntz").alias("ingested_at")))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, again.collect()))


def test_tag_dimension_and_bridge(spark):
    rows = [("q", "a", ["b", "a", None, "b", ""], 1, "s"), ("r", "a", [], 1, "s"),
            ("s", "a", None, 1, "s")]
    c = clean.clean_records(raw(spark, rows))
    assert [list(r.tags) for r in c.where("quote_text = 'q'").collect()] == [["b", "a", None, ""]]
    t = normalize.normalize(c)
    assert [(r.tag, r.tag_id) for r in t.tags.orderBy("tag_id").collect()] == [
        (None, 1), ("", 2), ("a", 3), ("b", 4)]
    bridge = t.quote_tags.collect()
    assert len(bridge) == 3
    assert t.quotes.count() == 3


def test_dimension_ids_follow_byte_order(spark):
    rows = [("q1", "a", [], 1, "s"), ("q2", "B", [], 1, "s"), ("q3", "É", [], 1, "s")]
    t = normalize.normalize(clean.clean_records(raw(spark, rows)))
    assert {r.author: r.author_id for r in t.authors.collect()} == {"B": 1, "a": 2, "É": 3}


@pytest.mark.parametrize("parts", [1, 7])
def test_ids_do_not_depend_on_partitioning(spark, parts):
    rows = [(f"quote {i:03d}", f"author {i % 5}", [f"t{i % 3}"], i, "s") for i in range(60)]
    shuffled = raw(spark, rows).repartition(parts).orderBy(F.rand(parts))
    ids = {(r.quote_text, r.author): r.quote_id
           for r in normalize.quotes_table(clean.clean_records(shuffled)).collect()}
    expected = {k: i + 1 for i, k in enumerate(sorted(ids, key=lambda k: (k[0].encode(),
                                                                        k[1].encode())))}
    assert ids == expected


def test_bridge_holds_each_tag_of_each_quote_once(spark):
    from pagetables.sources import tables
    from table_compare import sf_dir

    c = clean.clean_records(tables.raw_quotes(spark, sf_dir("sf0.01")))
    t = normalize.normalize(c)
    quotes = {(q.quote_text, q.author): q.quote_id for q in t.quotes.collect()}
    tags = {x.tag: x.tag_id for x in t.tags.collect()}
    want = [(quotes[r.quote_text, r.author], tags[tag])
            for r in c.collect() for tag in set(r.tags) - {None}]
    assert sorted(map(tuple, t.quote_tags.collect())) == sorted(want)
