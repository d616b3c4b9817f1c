"""Every corpus operator against a plain brute-force version, on small made-up documents.

The documents hold nulls, empty texts, white space, one long text, copies, near
copies, repeated lines and extra columns whose names clash with the operators' own.
"""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

from lessonlog.llm import (
    decontamination,
    exact_dedup,
    language_model,
    line_dedup,
    mixing,
    passage_dedup,
    personal_data,
    queries,
    similarity_join,
    token_counts,
    toxicity,
)
from lessonlog.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, source string, key long, class string, n_words int"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 5))) for _ in range(400)]
    words = lambda n: rng.choices(vocabulary, k=n)
    shared, long = " ".join(words(70)), words(9000)
    texts: list[str | None] = [None, "", " \n\t ", "one", "One", "one two", "one  two", " ".join(long)]
    for _ in range(25):
        own = words(rng.randint(30, 300))
        near = own[:]
        near[len(near) // 2] = "CHANGED"
        texts += [" ".join(own), " ".join(near), " ".join(own[:20]) + f" {shared} " + " ".join(own[20:])]
        texts.append(" ".join(own[:9]) + "\n  Common LINE \n" + " ".join(own[9:]) + "\ncommon line")
    return [*texts, texts[8], " ".join(long[:8990]), shared]


@pytest.fixture(scope="module")
def rows():
    return {i * 3 + 1: t for i, t in enumerate(_texts())}


@pytest.fixture(scope="module")
def docs(spark, rows):
    data = [(i, t, [None, "web", "books"][i % 3] if i % 5 else "web", 7, "x", 1) for i, t in rows.items()]
    return spark.createDataFrame(data, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_dedup_and_second_batch(spark, docs, rows, scratch_dir):
    exact_dedup.open_index(spark, "digests_test", f"{scratch_dir}/index", buckets=4)
    first = {r.doc_id: r for r in exact_dedup.deduplicate(docs, "digests_test", buckets=4).collect()}
    same = collections.defaultdict(list)
    for i, t in rows.items():
        same[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    for text, ids in same.items():
        for i in ids:
            r = first[i]
            assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (min(ids), len(ids), i == min(ids), _sha(text))
    later = spark.createDataFrame([(0, "one"), (2, "new text"), (None, "new  text")], "doc_id long, text string")
    for _ in range(2):
        got = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.deduplicate(later, "digests_test", buckets=4).collect()}
        assert got == {0: (10, False), 2: (2, True), None: (2, False)}


def test_repeated_lines(docs, rows):
    key = lambda line: line.strip(" \t\n\r\v\f").translate(LOWER)
    owners = collections.Counter(k for t in rows.values() for k in {key(x) for x in (t or "").split("\n")})
    for keep_first in (False, True):
        first_seen = set()
        got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs, keep_first=keep_first, filter_bits=1 << 16).collect()}
        for i, t in sorted(rows.items()):
            lines, kept = (t or "").split("\n"), []
            for line in lines:
                gone = key(line) and owners[key(line)] >= 10
                if not gone or keep_first and key(line) not in first_seen:
                    kept.append(line)
                first_seen |= {key(line)} if gone else set()
            assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
            assert got[i]["class"] == "x"


def test_repeated_passages(docs, rows):
    words = {i: WORD.findall(t or "") for i, t in rows.items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for p in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][p : p + 50]), i)
    got = {r.doc_id: r for r in passage_dedup.drop_repeated_passages(docs.drop("n_words")).collect()}
    for i, w in words.items():
        gone = {q for p in range(len(w) - 49) if first[tuple(w[p : p + 50])] < i for q in range(p, p + 50)}
        assert got[i].text == " ".join(x for q, x in enumerate(w) if q not in gone)
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 70)])
def test_similarity_groups(docs, rows, size, percent):
    sets = {}
    for i, t in rows.items():
        w = WORD.findall((t or "").translate(LOWER))
        sets[i] = {tuple(w[j : j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and both * 100 >= percent * (len(sets[a]) + len(sets[b]) - both):
                    group[a] = group[b] = min(group[a], group[b])
    got = similarity_join.near_duplicate_groups(docs, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_similarity_of_rows_with_missing_and_repeated_ids(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(7, long), (7, "another text under one id"), (3, long + " more"), (None, long), (None, "a text of its own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = similarity_join.near_duplicate_groups(docs, 3, 90).collect()
    assert sorted((r.n_shingles, r.doc_id or 0, r.component_id or 0) for r in got) == [
        (3, 0, 0), (3, 7, 7), (58, 0, 3), (58, 7, 3), (59, 3, 3)
    ]


def _rarer_keys(shingles, percent):
    """The keys of a set without those it may leave out, if larger keys were more common."""
    keys = similarity_join.index_keys(shingles, percent)
    kept = [keys[keys & np.uint64(2) > 0]]
    for odd, most in enumerate(similarity_join.common_keys(len(shingles), percent)):
        exact = keys[keys & np.uint64(3) == odd]
        kept.append(exact[: max(len(exact) - most, 0)])
    return np.concatenate(kept)


@pytest.mark.parametrize("percent", [70, 80, 90])
def test_similar_sets_share_a_key(percent):
    rng = np.random.default_rng(percent)
    for n in [*range(1, 60), 200, 700]:
        for _ in range(8):
            pool = np.unique(rng.integers(0, 2**63, 2 * n + 9, dtype=np.uint64))
            rng.shuffle(pool)
            most = similarity_join.most_differences(percent, 2 * n)
            gone = int(rng.integers(0, most + 1))
            a, b = pool[:n], np.concatenate((pool[gone:n], pool[n : n + int(rng.integers(0, most - gone + 1))]))
            both = max(n - gone, 0)
            if both and both * 100 >= percent * (len(a) + len(b) - both):
                assert np.intersect1d(_rarer_keys(a, percent), _rarer_keys(b, percent)).size


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99)], "a long, b long")
    assert {r.node: r.label for r in components(edges).collect()} == {**{i: 0 for i in range(41)}, 99: 99, 100: 99}


def test_language_model(docs, rows):
    from pyspark.sql import functions as F

    tokens = {i: [*WORD.findall((t or "").translate(LOWER)), None] for i, t in rows.items()}
    learned = [t for i, t in tokens.items() if i % 2]
    one = collections.Counter(w for t in learned for w in t)
    two = collections.Counter(p for t in learned for p in zip(t, t[1:]))
    total, types, prior = sum(one.values()), len(one), 50.0
    for r in language_model.score_texts(docs, F.col("doc_id") % 2 == 1, prior=prior).collect():
        t = tokens[r.doc_id]
        p = [(one[w] + 1) / (total + types + 1) for w in t]
        q = p[:1] + [(two[a, b] + prior * x) / (one[a] + prior) for a, b, x in zip(t, t[1:], p[1:])]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(one[w] > 0 for w in t), total)
        assert math.isclose(r.base_score, sum(map(math.log10, p)), rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.score, sum(map(math.log10, q)), rel_tol=1e-9, abs_tol=1e-9)


def test_language_scores_use_two_words_of_context(spark, scratch_dir):
    # Of these two texts each pair of words is as common, but only one was seen whole.
    held_out = [i for i in range(100) if zlib.crc32(str(i).encode()) % 7 == 2][:2]
    learned = [i for i in range(100) if zlib.crc32(str(i).encode()) % 7 != 2][:40]
    rows = [*zip(held_out, ["d b e", "a b e"]), *((i, "d b e" if n % 2 else "a b c") for n, i in enumerate(learned))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    score = {r.doc_id: r.score for r in queries.language_scores(spark, scratch_dir).collect()}
    assert score[held_out[0]] > score[held_out[1]] + 0.1


def test_token_counts_equal_the_library(docs, rows):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    more = ["aaa aaaaaaa  aaaa", "x<|endoftext|>y", "it's 'll ''s", " \n\n z ", "日本語 😀😀"]
    counted = token_counts.counter(token_counts.Merges.from_file(path))(more)
    assert counted == [len(library.encode(t, add_special_tokens=False).ids) for t in more]
    for r in token_counts.count_tokens(docs, path).collect():
        text = rows[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(1)
    plain, rude = ["table", "green", "walks", "under", "river", "cloud"], ["blorgface", "zonkhead"]  # made-up insults
    data = []
    for i in range(400):
        words = rng.choices(plain, k=30) + (rng.choices(rude, k=2) if i % 4 == 0 else [])
        rng.shuffle(words)
        data.append((i, " ".join(words), int(i % 4 == 0)))
    df = spark.createDataFrame([*data, (1000, None, None), (1001, "", None)], "doc_id long, text string, label int")
    model = toxicity.train(df, df.where("doc_id < 200").select("doc_id", "label"))
    scores = {r.doc_id: r.score for r in toxicity.score(df, model).collect()}
    assert all((scores[i] >= 0.5) == bool(label) for i, _, label in data if i >= 200)
    assert 0 <= scores[1000] == scores[1001] < 0.5


def test_a_long_text_does_not_stop_the_fit_early():
    rng = np.random.default_rng(4)
    n, size, penalty = 300, 400, 1e-3
    found = [np.arange(size), *(rng.choice(size, 5, replace=False) for _ in range(n - 1))]
    row, feature = np.repeat(np.arange(n), [len(f) for f in found]), np.concatenate(found)
    value, label = rng.normal(0, 3, size), (rng.random(n) < 0.3).astype(float)
    w, bias = toxicity.fit_logistic(row, feature, value, label, np.ones(n), size, penalty)
    x = np.zeros((n, size))
    x[row, feature] = value[feature]
    miss = (1 / (1 + np.exp(-(x @ w + bias))) - label) / n
    assert np.abs(x.T @ miss + penalty * w).max() < 1e-5 and abs(miss.sum()) < 1e-5


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(2)
    data = [(i, " ".join(["w"] * rng.randint(0, 40)), ["a", "b", "c", None][min(3, rng.randint(0, 9) // 2)]) for i in range(12000)]
    df = spark.createDataFrame([*data, (-1, None, "a")], "doc_id long, text string, source string")
    got = mixing.mix_sources(df).collect()
    assert sorted(got) == sorted(mixing.mix_sources(df.repartition(5)).collect())
    taken, target = collections.Counter(), {}
    for r in got:
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert all(abs(taken[s] - t) <= 80 for s, t in target.items())
    assert math.isclose(sum(target.values()), 1.5 * sum(r.size for r in got))


def test_benchmark_passages(spark, docs, rows):
    item = (rows[25] or "").split()[:40]
    changed = [w if n % 9 else "other" for n, w in enumerate(item)]
    extra = [(9000, "start " + " ".join(changed) + " end"), (9001, " ".join(reversed(item))), (None, " ".join(item))]
    corpus = docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.contaminated(corpus, bench).collect()}
    pieces = {" ".join(item[p : p + 13]) for p in range(len(item) - 12)}
    holds = {i for i, t in rows.items() if any(p in " ".join((t or "").split()) for p in pieces)}
    assert set(got) == {(i, 1) for i in holds | {9000}} and len(holds) >= 3
    assert got[9000, 1].start in (1, 2) and got[9000, 1].n_equal >= 34


def test_short_benchmark_items_with_replaced_words(spark):
    item = [f"word{i}" for i in range(15)]
    replaced = [(2,), (1, 13), (2, 12), (1, 7, 13), (2, 3, 12), (1, 2, 12, 13)]  # the last leaves 11 of 15
    texts = [" ".join("other" if i in gone else w for i, w in enumerate(item)) for gone in replaced]
    corpus = spark.createDataFrame([(i, f"before {t} after") for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: (r.start, r.n_words, r.n_equal) for r in decontamination.contaminated(corpus, bench).collect()}
    assert got == {i: (1, 15, 15 - len(replaced[i])) for i in range(5)}


def test_longest_overlap():
    rng = np.random.default_rng(6)
    for _ in range(300):
        text, item, shift = rng.integers(0, 2, 30), rng.integers(0, 2, 18), int(rng.integers(-10, 25))
        stretches = [(0, 0, 0)]
        for a in range(max(shift, 0), min(shift + 18, 30)):
            for b in range(a + 1, min(shift + 18, 30) + 1):
                same = int((text[a:b] == item[a - shift : b - shift]).sum())
                stretches += [(b - a, same, -a)] if same * 100 >= 80 * (b - a) else []
        n, same, start = max(stretches)
        got = decontamination.longest_overlap(text, item, shift, 80)
        assert got[1:] == (n, same) and (n == 0 or got[0] == -start)


def test_identifiers(spark):
    known = [f"please call me at +1 (555) 010-{i}234 today" for i in range(5)]  # made-up numbers
    texts = [*known, "please call me at 555 010 9876 today", "é a.b@c.de_x@y.org 1.2.3.4.5.6.7.8 999.1.1.1", None, "",
             "4111 1111 1111 1111 or 4111 1111 1111 1112", "version 3. of 2.0"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = personal_data.find_identifiers(df)
    names = personal_data.KINDS
    got = {r.doc_id: ([(names[s.rank], s.start, s.end) for s in r.base], [(names[s.rank], s.start, s.end) for s in r.spans]) for r in found.collect()}
    assert got[0][0] == [("phone", 18, 35)]
    assert got[5] == ([], [("phone", 18, 30)])
    assert got[6][0] == [("email", 2, 10), ("email", 10, 18), ("ip", 19, 26), ("ip", 27, 34)]
    assert got[9][0] == [("card", 0, 19)]
    assert got[7] == got[8] == got[10] == ([], [])


def test_empty_tables(spark, empty, scratch_dir):
    from pyspark.sql import functions as F

    exact_dedup.open_index(spark, "digests_empty", f"{scratch_dir}/index", buckets=2)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    results = [
        exact_dedup.deduplicate(empty, "digests_empty", buckets=2),
        line_dedup.drop_repeated_lines(empty, filter_bits=1 << 12),
        passage_dedup.drop_repeated_passages(empty.drop("n_words")),
        similarity_join.near_duplicate_groups(empty),
        language_model.score_texts(empty, F.lit(True)),
        token_counts.count_tokens(empty, path),
        toxicity.score(empty, toxicity.train(empty, empty.select("doc_id", F.lit(1).alias("label")))),
        mixing.mix_sources(empty),
        decontamination.contaminated(empty, empty.select(F.col("doc_id").alias("item_id"), "text")),
        personal_data.find_identifiers(empty),
    ]
    assert [r.count() for r in results] == [0] * 10


def test_near_duplicates_label_all_texts_once(spark, monkeypatch):
    # Every turn finds links, here those of the first turn again.
    from lessonlog.llm import similarity_join

    texts = [(i, " ".join(f"w{n}" for n in range(4 * i, 4 * i + 80))) for i in range(9)]
    purposes, links = [], []

    def noting(df, purpose, write=similarity_join.written):
        purposes.append(purpose)
        return write(df, purpose)

    def linked(*args, similar=similarity_join._similar):
        links.append(links[0] if links else similar(*args))
        return links[-1]

    monkeypatch.setattr(similarity_join, "written", noting)
    monkeypatch.setattr(similarity_join, "_similar", linked)
    groups = similarity_join.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.component_id for r in groups.collect()} == {0}
    assert len(links) > 1 and purposes.count("groups") == 1
