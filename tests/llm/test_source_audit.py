"""The comparison of sources against plain Python with whole numbers of any size."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from pagetables.llm import source_audit


def audit_by_hand(rows):
    rows = [tuple(v or "" for v in r) for r in rows]
    out = []
    for lang in {lang for lang, *_ in rows}:
        docs, uses = Counter(), {}
        for own, source, text in rows:
            if own == lang:
                found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
                found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found]
                docs.update(set(found))
                uses.setdefault(source, Counter()).update(found)
        kept = [w for w, n in docs.items() if n >= 3]

        def shares(counts):
            total = sum(counts[w] for w in kept) + len(kept)
            return {w: 1 + 10 ** 9 * (counts[w] + 1) // total for w in kept}

        p = {s: shares(c) for s, c in uses.items()}
        whole = shares(sum(uses.values(), Counter()))
        for s in uses:
            pairs = [(t, sum((p[s][w] - q) ** 2 // q for w, q in p[t].items())) for t in uses if t != s]
            terms = [(w, (p[s][w] - q) ** 2 // q) for w, q in whole.items()
                     if uses[s][w] and p[s][w] > q]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, v, k) for k, (item, v) in enumerate(found, 1)
                        if part == "pair" or k <= 200]
    return sorted(out)


@pytest.mark.parametrize("block", [1, 300_000])
def test_equals_plain_counting(spark, block):
    r = random.Random(3)
    words = [a + b for a in ("É", "é", "x", "Q", "中") for b in ("", "a", "bc", "ß", "z'z", "9k")]
    rows = [(r.choice(["en", "de", None]), r.choice(["a", "b", "b", "ü", "", None]),
             " ".join(r.choices(words, range(len(words), 0, -1), k=r.randint(0, 60)))) for _ in range(300)]
    rows += rows[:40] + [("en", "hot", "common " * 200_000), ("en", "none", None), ("fr", "alone", "a b a"),
                         ("it", "x", ""), ("it", "y", "rare"), (None, None, None)]
    df = spark.createDataFrame([(i, *x, "n") for i, x in enumerate(rows)],
                               "doc_id long, lang string, source string, text string, term string")
    found = source_audit.audit_sources(df.repartition(7), block=block)
    assert sorted(map(tuple, found.collect())) == audit_by_hand(rows)


def test_large_counts_stay_exact():
    import numpy as np
    counts, total = np.array([1, 10 ** 12, 7 * 10 ** 14 + 1]), 9 * 10 ** 14 + 7
    assert source_audit.share(counts, total).tolist() == [
        1 + 10 ** 9 * int(c) // total for c in counts]


def test_no_documents(spark):
    assert source_audit.audit_sources(spark.createDataFrame(
        [], "lang string, source string, text string")).count() == 0
