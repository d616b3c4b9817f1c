"""Quality rules and periodic runs against plain versions, on small made-up documents."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest

from lessonlog.llm import periodic_runs, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Columns of the operators' own names, which they must not mix up with theirs.
SCHEMA = "doc_id long, text string, words string, lines int, runs string, n_words int"


def _texts() -> list[str | None]:
    rng = random.Random(8)
    some = lambda n, size: " ".join(f"w{rng.randrange(size)}" for _ in range(n))
    texts = [None, "", " \n\t\x0b ", "one", "the  end", "a b c a b c", "x\n\nx\n x\nx", "né 😀 né 😀 né | <b> # $ %"]
    texts += [some(rng.randrange(5, 300), rng.choice([2, 3, 40, 4000])) for _ in range(60)]
    texts += ["\n".join([some(12, 4000)] * 5), some(40_000, 10**9), "ab " * 50_000, "x" * 1_000_000]
    return [*texts, texts[10], texts[10]]


@pytest.fixture(scope="module")
def texts():
    return _texts()


def _table(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, "y", 2) for i, t in rows], SCHEMA)


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal stretch of 12 words or more with two periods or more."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        equal = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i - start + period
                if length >= max(12, 2 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_measures_equal_plain_counts(spark, texts):
    got = {r.doc_id: r for r in quality_rules.judge(_table(spark, enumerate(texts)).repartition(3)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        text = text or ""
        words = WORD.findall(text)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {k for j, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(j, j + 3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == sum(c in quality_rules.SYMBOLS for c in text)
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))


def test_rules_are_a_table(spark):
    prose = "The keeper of the light was old and he went up to the lamp with care, for it is a long way. "
    text = prose + " ".join(f"word{i} of the" for i in range(40))
    docs = _table(spark, [(1, text), (2, text.replace(" ", " *** ")), (3, None), (None, text), (None, "short")])
    failed = {(r.doc_id, r.n_words): r.failed for r in quality_rules.judge(docs).collect()}
    n = len(text.split())
    assert failed[1, n] == failed[None, n] == []
    assert "symbols_per_word" in failed[2, 2 * n - 1]
    assert failed[3, 0] == [rule.measure for rule in quality_rules.RULES]
    assert failed[None, 1] == ["n_words", "stop_word_share"]
    rules = [quality_rules.Rule("n_words", None, 0)]
    assert [r.failed for r in quality_rules.judge(docs, rules).orderBy("n_words").collect()] == [[]] + [["n_words"]] * 4
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_runs_of_short_sequences_equal_all_comparisons():
    rng = random.Random(2)
    for _ in range(600):
        n, size = rng.randrange(120), rng.choice([1, 2, 3, 60])
        words = [rng.randrange(size) for _ in range(n)]
        for _ in range(rng.randrange(3) if n > 20 else 0):
            period, start = rng.randrange(1, n // 2), rng.randrange(n)
            for i in range(start + period, min(n, start + period + rng.randrange(n))):
                words[i] = words[i - period]
        found = periodic_runs.find_runs(np.array(words, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        got = zip(found.start.tolist(), (found.end - found.start).tolist(), found.period.tolist())
        assert list(got) == _runs(words)


def test_texts_without_their_repetitions(spark, texts):
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(_table(spark, enumerate(texts)).repartition(3)).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = _runs(words) if len(words) < 1000 else [tuple(r) for r in got[i].runs]
        cut = {j for start, length, period in runs for j in range(start + period, start + length)}
        assert (got[i].n_words, [tuple(r) for r in got[i].runs]) == (len(words), runs)
        assert got[i].text == " ".join(w for j, w in enumerate(words) if j not in cut)
    long = {len(t): i for i, t in enumerate(texts) if t}
    assert [tuple(r) for r in got[long[150_000]].runs] == [(0, 50_000, 1)]
    assert periodic_runs.collapse_runs(_table(spark, [(None, "a " * 20), (None, "b")])).count() == 2
    assert periodic_runs.collapse_runs(_table(spark, [(1, "a")]).limit(0)).count() == 0
