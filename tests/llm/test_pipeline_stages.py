"""Stages of the corpus pipeline on small tables. All texts are made up."""

import random

import corpus_pipeline


def test_stages_keep_columns_with_their_own_names(spark):
    rng = random.Random(4)
    words = ["river", "stone", "paper", "window", "garden", "letter", "morning", "silver", "number", "travel", "button", "winter"]
    rows = []
    for i in range(30):
        text = "\n".join(" ".join(rng.choices(words, k=8)) + f" and {rng.random()}" for _ in range(6))
        rows.append((i, "a" if i % 3 else None, "en", len(text), text, *[f"{c}{i}" for c in "stkwc"]))
    rows += [(100, *rows[0][1:5], "s100", "t100", "k100", "w100", "c100"), (101, "a", "en", None, None, *"stkwc")]
    names = "size string, target string, kept string, n_words string, `a.b` string"
    docs = spark.createDataFrame(rows, f"doc_id long, source string, lang string, n_chars long, text string, {names}")
    before = {r.doc_id: r for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        rows = found.collect()
        assert rows
        for r in rows:
            assert r[5:] == before[r.doc_id][5:]


def test_near_duplicates_leave_one_document(spark):
    text = " ".join(f"word{i}" for i in range(100))
    rows = [(1, text, "x"), (2, text + " more", "y"), (3, "another text with quite different words", "z"), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    kept = corpus_pipeline.near_duplicates(spark, docs, "")
    assert {tuple(r) for r in kept.collect()} == {rows[0], rows[2], rows[3]}
