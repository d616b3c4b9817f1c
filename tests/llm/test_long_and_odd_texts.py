"""Corpus operators on very long texts, large ids and rows without an id, against plain Python."""

from __future__ import annotations

import os
import random
import re
import time

import pytest

from lessonlog.llm import mixing, personal_data, token_counts

#: The strict patterns as they read without the forms that save time.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(number: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _is_one(kind: str, value: str) -> bool:
    number = re.sub("[^0-9]", "", value)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(part) <= 255 for part in value.split(".")),
        "card": lambda: 12 <= len(number) <= 19 and _luhn(number),
        "phone": lambda: 9 <= len(number) <= 15,
    }[kind]()


def _plain_spans(text: str) -> list[tuple[int, int, int]]:
    found = []
    for rank, kind in enumerate(personal_data.KINDS):
        found += [(m.start(), rank, m.end()) for m in re.finditer(PLAIN[kind], text) if _is_one(kind, m[0])]
    return sorted(found)


def _identifiers(n: int) -> str:
    """A text of ``n`` identifiers and look-alikes, made up for the test."""
    rng = random.Random(n)
    makes = [
        lambda: f"u{rng.randrange(10**6)}@mail{rng.randrange(99)}.example.org",
        lambda: ".".join(str(rng.randrange(270)) for _ in range(4)),
        lambda: f"{rng.randrange(10**15, 10**16)}",
        lambda: f"+{rng.randrange(10, 99)} ({rng.randrange(99)}) {rng.randrange(10**6, 10**8)}",
        lambda: f"x{rng.randrange(100)} 12-34",
    ]
    return "".join(rng.choice(makes)() + rng.choice([" ", "\n", " mail é me at ", ", "]) for _ in range(n))


def test_strict_identifiers_equal_plain_patterns(spark):
    texts = [None, "", "@", "+", *(_identifiers(n) for n in (1, 2, 3, 30, 255, 256, 257, 600, 3000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.find_identifiers(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert [tuple(s) for s in got[i].base] == _plain_spans(text or ""), i
        assert set(got[i].base) <= set(got[i].spans)


def test_a_text_of_many_identifiers_takes_no_square_of_time(spark):
    text = _identifiers(100_000)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    begin = time.monotonic()
    (row,) = personal_data.find_identifiers(docs).collect()
    assert time.monotonic() - begin < 100
    assert len(row.base) == len(_plain_spans(text))


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="needs a vocabulary file")
def test_tokens_of_words_without_an_end():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, rng = tokenizers.Tokenizer.from_file(path), random.Random(3)
    letters = lambda alphabet, n: "".join(rng.choices(alphabet, k=n))
    texts = [letters("abcdefghijklmnopqrstuvwxyz", 1_000_000), "a" * 5001, "=" * 4000, letters("ab", 3000)]
    texts += [letters("theaionsr", n) for n in (255, 256, 257, 258, 1000)] + [letters("éß漢字", 900), letters("0123456789", 2000)]
    count = token_counts.counter(token_counts.Merges.from_file(path))
    assert count(texts) == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_mix_keeps_large_ids_beside_a_missing_one(spark):
    ids = [None, *(2**60 + 2 * i + 1 for i in range(40))]
    docs = spark.createDataFrame([(i, "a b c", "web") for i in ids], "doc_id long, text string, source string")
    assert {r.doc_id for r in mixing.mix_sources(docs).collect()} == set(ids)
