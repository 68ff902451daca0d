"""Older CSV exports: Spark's parse against a plain-Python reader, integrity and catalog load."""

import pandas as pd
import pytest

from table_compare import sf_dir
from pagetables import jobs

NULLS = {"", "NA", "null", "None"}
INT_COLS = {"page_number", "quote_length", "word_count", "quote_id", "author_id", "tag_id"}


def parse_body(body):
    """Parse a CSV body, keeping whether each field was quoted."""
    rows = []
    # A small state machine that remembers quoting, which csv.reader does not report.
    fields, field, quoted, in_quotes, i = [], [], False, False, 0
    records = []
    while i < len(body):
        c = body[i]
        if in_quotes:
            if c == '"' and i + 1 < len(body) and body[i + 1] == '"':
                field.append('"')
                i += 1
            elif c == '"':
                in_quotes = False
            else:
                field.append(c)
        elif c == '"':
            in_quotes, quoted = True, True
        elif c == ",":
            fields.append(("".join(field), quoted))
            field, quoted = [], False
        elif c in "\r\n":
            if c == "\r" and i + 1 < len(body) and body[i + 1] == "\n":
                i += 1
            fields.append(("".join(field), quoted))
            records.append(fields)
            fields, field, quoted = [], [], False
        else:
            field.append(c)
        i += 1
    if field or fields or quoted:
        fields.append(("".join(field), quoted))
        records.append(fields)
    header = [f for f, _ in records[0]]
    for rec in records[1:]:
        row = {}
        for name, (value, was_quoted) in zip(header, rec):
            v = None if (not was_quoted and value in NULLS) else value
            if name in INT_COLS and v is not None:
                v = int(v) if v.lstrip("-").isdigit() else None
            row[name] = v
        rows.append(row)
    return rows


def brute_tables(d):
    exports = pd.read_parquet(f"{d}/csv_exports.parquet")
    out = {t: [] for t in ("quotes", "authors", "tags", "quote_tags")}
    for _, f in exports.iterrows():
        for row in parse_body(f["body"]):
            out[f["table_name"]].append({"export_id": int(f["export_id"]), **row})
    return exports, out


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_csv_export_quotes(spark, scale):
    _, t = brute_tables(sf_dir(scale))
    cols = ["export_id", "quote_text", "author", "page_number", "scraped_at", "quote_length",
            "word_count", "quote_id"]
    want = sorted((tuple(r.get(c) for c in cols) for r in t["quotes"]), key=repr)
    got = sorted((tuple(r) for r in jobs.csv_export_quotes(spark, sf_dir(scale)).select(*cols)
                  .collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_csv_export_integrity(spark, scale):
    exports, t = brute_tables(sf_dir(scale))
    want = {}
    for e in exports["export_id"].unique():
        e = int(e)

        def rows(name):
            return [r for r in t[name] if r["export_id"] == e]

        q, a, tg, b = rows("quotes"), rows("authors"), rows("tags"), rows("quote_tags")
        qids = {r["quote_id"] for r in q}
        tids = {r["tag_id"] for r in tg}

        def repeated(rs, key):
            counts = pd.Series([r[key] for r in rs if r[key] is not None]).value_counts()
            return int((counts > 1).sum())

        want[e] = (len(q), len(a), len(tg), len(b),
                   sum(1 for r in b if r["quote_id"] not in qids),
                   sum(1 for r in b if r["tag_id"] not in tids),
                   sum(1 for r in tg if r["tag"] is None),
                   repeated(q, "quote_id") + repeated(a, "author_id") + repeated(tg, "tag_id"))
    got = {r.export_id: tuple(r)[1:] for r in jobs.csv_export_integrity(spark, sf_dir(scale))
           .collect()}
    assert got == want


def test_csv_exports_to_catalog_twice(spark):
    d = sf_dir("sf0.01")
    exports, t = brute_tables(d)
    latest = exports.sort_values(["exported_at", "export_id"]).iloc[-1]["export_id"]
    want = {name: sum(1 for r in rows if r["export_id"] == latest) for name, rows in t.items()}
    for _ in range(2):
        got = {r.table_name: r.row_count for r in jobs.csv_exports_to_catalog(
            spark, d, database="export_test").collect()}
        assert got == want
    cols = spark.table("export_test.quotes").columns
    assert cols[0] == "quote_id"
    assert spark.table("export_test.tags").schema["tag_id"].dataType.simpleString() == "bigint"
