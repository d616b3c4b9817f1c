"""The backoff automaton against its definition, word by word."""

from __future__ import annotations

import collections
import math
import random

import pytest
from pyspark.sql import functions as F

from lessonlog.llm.language_model import score_texts


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_equal_the_definition(spark, order):
    rng = random.Random(order)
    vocabulary = ["a", "b", "É", "dd", "e", "f g"]
    texts = [None, "", " \n", "a", "A a", *(" ".join(rng.choices(vocabulary, k=n)) for n in (3, 40, 255, 256, 257, 258, 259, 1500, 40))]
    texts += [texts[-1], "unseen words only", "a b unseen a b"]
    rows = [(i if i % 5 else None, t, i % 4 != 3) for i, t in enumerate(texts)]  # some ids are missing
    rows.append(rows[6])
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")

    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = lambda t: [*(w for w in (t or "").translate(lower).replace("\n", " ").split(" ") if w), None]
    counts = collections.Counter()
    for _, t, learn in rows:
        words = tokens(t) if learn else []
        counts.update(tuple(words[i : i + n]) for n in range(1, order + 1) for i in range(len(words) - n + 1))
    single = {g: c for g, c in counts.items() if len(g) == 1}
    total, types = sum(single.values()), len(single)

    def chance(history: tuple, word) -> float:
        if not history:
            return (counts[(word,)] + 1) / (total + types + 1)
        return (counts[(*history, word)] + 50 * chance(history[1:], word)) / (counts[history] + 50)

    def score(t) -> float:
        words = tokens(t)
        return sum(math.log10(chance(tuple(words[max(0, i - order + 1) : i]), w)) for i, w in enumerate(words))

    expected = sorted((i or -1, len(tokens(t)), round(score(t), 6)) for i, t, _ in rows)
    got = score_texts(docs.repartition(3), F.col("learn"), order=order).collect()
    assert sorted((r.doc_id or -1, r.n_tokens, round(r.score, 6)) for r in got) == expected
    assert {r.train_tokens for r in got} == {total}
