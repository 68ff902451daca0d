"""The whole chain on small made-up documents."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, scratch_dir):
    r = random.Random(6)

    def prose(n):
        return " ".join("".join(r.choices(("th", "er", "ing", "ou", "an"), k=r.randint(1, 4))) for _ in range(n))

    passage = prose(40)
    rows = [(i, prose(90), "en", "s", 0) for i in range(300)]
    labels = [(i, 1, 0) for i in range(0, 300, 2)]
    for i in range(300, 420):
        rows.append((i, " ".join(w + "%%%" for w in prose(80).split()), "en", "s", 0))
        labels.append((i, 0, 0))
    rows += [(500, rows[7][1], "en", "s", 0), (501, rows[7][1] + " more", "en", "s", 0),
             (502, f"{prose(60)} {passage} {prose(60)}", None, None, None),
             (503, prose(80) + " mail ann.b@mail.example.com", "en", "s", 0), (504, None, None, None, None)]
    for name, data, schema in (
            ("documents", rows, "doc_id long, text string, lang string, source string, n_chars long"),
            ("labels", labels, "doc_id long, quality int, toxic int"),
            ("benchmark", [(1, passage), (2, None)], "item_id long, text string")):
        spark.createDataFrame(data, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    kept = {p.doc_id for p in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert not kept & {500, 501, 502, 504} and 7 in kept and 503 in kept
    assert len(kept & set(range(300))) > 290 and len(kept & set(range(300, 420))) < 6
