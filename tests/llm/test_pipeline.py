"""The corpus pipeline on small made-up tables."""

from __future__ import annotations

import collections
import random

import corpus_pipeline

LAYOUT = "doc_id long, text string, lang string, source string, n_chars long"


def _pipeline(spark, folder, texts):
    """The pipeline's rows for (doc_id, text) pairs of one source, without labels or benchmark items."""
    rows = [(i, t, "en", "web", len(t)) for i, t in texts]
    spark.createDataFrame(rows, LAYOUT).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, folder).collect()


def _texts(n):
    rng = random.Random(3)
    line = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(20))
    return ["\n".join(line() for _ in range(3)) for _ in range(n)]


def test_one_of_many_copies_stays(spark, scratch_dir):
    copied, *others = _texts(6)
    got = _pipeline(spark, scratch_dir, [*((i, copied) for i in range(10, 22)), *enumerate(others)])
    assert collections.Counter(r.text for r in got) == collections.Counter([copied, *others])
    assert [r.doc_id for r in got if r.text == copied] == [10]


def test_rows_without_an_id_and_repeated_rows(spark, scratch_dir):
    a, b, c, d, e = texts = _texts(5)
    rows = [(None, a), (None, b), (7, c), (7, c), (8, d), (8, e), (None, a)]
    got = _pipeline(spark, scratch_dir, rows)
    assert collections.Counter(r.text for r in got) == collections.Counter(texts)
    assert {r.text: r.doc_id for r in got} == {a: None, b: None, c: 7, d: 8, e: 8}
