"""Raw files read from a folder, and the odd bodies among them. All contents are made up."""

import os

from pagetables.functions.html_blocks import extract_page
from pagetables.functions.text import is_iso_local_time

RECORD = '{"quote_text": "a", "author": "b", "tags": [null, "c"], "page_number": 1, "author": "d"}'
BODIES = {"good.json": f"[\n {RECORD},\n {RECORD}]\n", "empty.json": "[]", "two.json": "[] []",
          "trailing.json": f"[{RECORD}] x ]", "cut.json": f"[{RECORD}, {{"}


def write(folder, files):
    os.makedirs(folder)
    for name, body in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(body)


def test_time_with_a_line_end_is_no_time(spark):
    df = spark.createDataFrame([("2026-01-05T10:00:00",), ("2026-01-05T10:00:00\n",)], "t string")
    assert [r[0] for r in df.select(is_iso_local_time("t")).collect()] == [True, False]


def test_unknown_markup_sections_end_nothing():
    page = '<![foo[x]]><![ x><div class=quote><span class=text>a</span><small class=author>b</small></div>'
    assert extract_page(page)[0][0]["quote_text"] == "a"
