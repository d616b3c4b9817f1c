"""Vector compression against a version that measures every distance, on small made-up vectors."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from lessonlog.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, known string, code int"


def _plain(rows, size: int, rounds: int):
    """Codes by position in ``rows``, codebooks: everything in whole numbers, one comparison at a time."""
    points = [[math.floor(x * 1024) for x in v] for v in rows]
    width = len(points[0]) // 4
    cut = [[p[k * width : (k + 1) * width] for k in range(4)] for p in points]
    books = [[c[k] for c in cut[:size]] for k in range(4)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [[min((apart(c[k], e), i) for i, e in enumerate(books[k])) for k in range(4)] for c in cut]
    for _ in range(rounds):
        nearest = assign()
        for k in range(4):
            for i in range(len(books[k])):
                own = [c[k] for c, n in zip(cut, nearest) if n[k][1] == i]
                if own:
                    books[k][i] = [sum(x) // len(own) for x in zip(*own)]
    return [([i for _, i in n], sum(d for d, _ in n)) for n in assign()], books


@pytest.mark.parametrize(("count", "size"), [(3, 8), (150, 16)])
def test_codes_equal_full_search(spark, count, size):
    rng = random.Random(count)
    # Coarse components make many distances equal.
    vectors = [[rng.randrange(-4, 5) / 8 for _ in range(8)] for _ in range(count)]
    vectors += [vectors[1]] * 5
    rows = [(i, v, i % 3 or None, "x", 7) for i, v in enumerate(vectors)]
    unusable = [None, [], [1.0] * 7, [0.0] * 12, [math.nan] * 8, [math.inf] + [0.0] * 7, [None] + [0.0] * 7]
    rows += [(1000 + i, v, 1, "x", 7) for i, v in enumerate(unusable)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    codes, books = vector_codes.compress(docs, keep=("label",), entries=size, rounds=3)
    expected, entries = _plain(vectors, size, 3)
    assert {r.vec_id: (r.code, r.error, r.label) for r in codes.collect()} == {
        i: (*expected[i], i % 3 or None) for i in range(len(vectors))
    }
    assert books.entries.astype(int).tolist() == entries
    assert books.digest() == hashlib.sha256(",".join(str(x) for b in entries for e in b for x in e).encode()).hexdigest()


def test_missing_and_repeated_ids_and_no_vectors(spark):
    rows = [(None, [9.0] * 4, 1, "x", 7), (2, [1.0] * 4, 1, "x", 7), (2, [0.5] * 4, 1, "x", 7), (None, [1e30] * 4, 1, "x", 7)]
    codes, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.error for r in codes.collect()) == [0] * 4
    assert books.entries[0].ravel().tolist() == [512, 1024, 9 * 1024, vector_codes.LARGEST]
    codes, books = vector_codes.compress(spark.createDataFrame([], SCHEMA))
    assert codes.count() == 0 and books.entries.size == 0
