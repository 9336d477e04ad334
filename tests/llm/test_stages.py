"""Stages over documents that repeat rows and carry columns of any name.  All rows are made up for the test."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline

NAMES = ["doc_id", "text", "source", "lang", "n_chars", "_id", "_kept", "doc", "position"]


def test_stages_keep_rows_and_columns(spark):
    words = lambda start, n: " ".join(f"w{i}" for i in range(start, start + n))
    passage = words(5_000, 60)
    texts = {1: words(0, 80) + " " + passage, 2: words(100, 90), 3: words(100, 90), 4: words(300, 80) + " " + passage,
             5: None, 6: words(600, 40)}
    rows = [(i, text, "a", "en", len(text or ""), i, "x", 1, 1) for i, text in texts.items()]
    docs = spark.createDataFrame([*rows, rows[3], rows[5]], ", ".join(
        f"{name} {'string' if name in ('text', 'source', 'lang', '_kept') else 'long'}" for name in NAMES))

    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert left.columns == NAMES and sorted(r.doc_id for r in left.collect()) == [1, 2, 4, 4, 5, 6, 6]
    cut = corpus_pipeline.cut_passages(spark, left, "")
    assert cut.columns == NAMES
    assert sorted((r.doc_id, r.text) for r in cut.collect() if r.text) == sorted(
        (i, words(300, 80) if i == 4 else texts[i]) for i in (1, 2, 4, 4, 6, 6))
    mixed = corpus_pipeline.mix(spark, cut, "")
    used = Counter(r.doc_id for r in mixed.collect())
    assert mixed.columns == NAMES and set(used) <= {1, 2, 4, 6} and max(used.values()) <= 4
    # half of all words are used twice, so rows are used one and a half times on average
    assert 6 <= sum(used.values()) <= 12
