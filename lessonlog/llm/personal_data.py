"""Finding personal identifiers, and learning from their context to find more.

Strict patterns find e-mail and IP addresses, card and phone numbers. These
are seeds: the words in front of them become lexical patterns ("call me at").
Patterns and the identifier-like strings they introduce form a graph, on which
scores travel back and forth: a pattern is as reliable as the strings it
introduces, a string as credible as its patterns. Reliable patterns then mark
strings of the right make that the strict patterns missed, such as a phone
number without its country code. Everything runs as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonlog.llm.frames import id_and_text
from lessonlog.sources.tables import written

KINDS = ("email", "ip", "card", "phone")

#: What each kind looks like. Possessive and look-behind forms only save time: a run of letters or digits is tried once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character without which a kind cannot occur.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}

#: Anything that may be an identifier: a word with a digit or @, and the words of digits that follow it.
CANDIDATE = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+(?:\x20[().-]*+[0-9][0-9().-]*+(?![^\x20\x09-\x0D.,;]))*+"
#: Characters before a candidate in which its context is looked for.
CONTEXT = 60
#: Matches of one text that are handled together; only speed depends on it.
CHUNK = 256

ROUNDS = 3
#: A pattern marks new identifiers if it has introduced so many different known ones, and this share of all is known.
LEAST_SEEDS = 3
LEAST_SCORE = 0.7


def _given(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _chunks(items: Column) -> Column:
    """An array cut into arrays of at most ``CHUNK`` items; an empty one gives one empty chunk."""
    last = F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / CHUNK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda nth: F.slice(items, nth * CHUNK + 1, F.lit(CHUNK)))


def located(text: Column, pattern: str) -> Column:
    """The matches of ``pattern`` as structs (start, end, value, before), counted in characters.

    ``before`` is the end of the text between this match and the one before.
    Places are first counted within chunks of matches, then moved by where each
    chunk starts, since adding to an array copies it.
    """
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = _given(
        values, lambda v: F.zip_with(F.slice(gaps, F.lit(1), F.size(v)), v, lambda g, one: F.struct(g.alias("gap"), one.alias("value")))
    )
    empty = F.expr("cast(array() as array<struct<start: int, end: int, value: string, before: string>>)")

    def match(start: Column, end: Column, value: Column, before: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"), before.alias("before"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        one = match(start, end, pair["value"], F.right(pair["gap"], F.lit(CONTEXT)))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(one)).alias("found"))

    def counted(chunk: Column) -> Column:
        return F.aggregate(chunk, F.struct(F.lit(0).alias("at"), empty.alias("found")), step)

    def begins(chunks: Column) -> Column:
        return F.aggregate(chunks, F.array(F.lit(0)), lambda ends, c: F.concat(ends, F.array(F.element_at(ends, -1) + c["at"])))

    def moved(chunk: Column, by: Column) -> Column:
        return F.transform(chunk["found"], lambda m: match(m["start"] + by, m["end"] + by, m["value"], m["before"]))

    chunks = _given(pairs, lambda p: F.transform(_chunks(p), counted))
    return _given(chunks, lambda c: F.flatten(F.zip_with(c, F.slice(begins(c), F.lit(1), F.size(c)), moved)))


def with_rank(strings: Column, spans: Column) -> Column:
    """``strings`` of ``located`` with the rank of the first of ``spans`` that each overlaps, null if none does.

    Each chunk of strings first picks the spans near it.
    """

    def ranked(chunk: Column, near: Column) -> Column:
        def one(s: Column) -> Column:
            first = F.get(F.filter(near, lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"])), F.lit(0))
            return F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), s["before"].alias("before"), first["rank"].alias("rank"))

        return F.transform(chunk, one)

    def near(chunk: Column) -> Column:
        begin, end = F.get(chunk, F.lit(0))["start"], F.get(chunk, F.size(chunk) - 1)["end"]
        return F.filter(spans, lambda b: (b["start"] < end) & (b["end"] > begin))

    return F.flatten(F.transform(_chunks(strings), lambda chunk: _given(near(chunk), lambda n: ranked(chunk, n))))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the check of card numbers."""
    doubled = F.transform(
        F.split(F.reverse(number), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern really is one."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}\z")
    length = F.length(digits(value))
    if kind == "card":
        return length.between(12, 19) & luhn(digits(value))
    return length.between(9, 15)


def _plausible(kind: Column, value: Column) -> Column:
    """Whether a string that context calls a ``kind`` has its make at all."""
    n = F.length(digits(value))
    return (
        F.when(kind == "email", value.rlike("[^@]@[^@]"))
        .when(kind == "ip", value.rlike(r"^[0-9A-Fa-f]*[:.][0-9A-Fa-f]*[:.][0-9A-Fa-f:.]+\z"))
        .when(kind == "card", n.between(12, 19) & ~value.rlike("[A-Za-z@]"))
        .otherwise(n.between(7, 15) & ~value.rlike("[A-Za-z@]"))
    )


def _spans_of(kind: str, text: Column) -> Column:
    """The valid matches of one kind as structs (start, rank, end)."""
    rank = KINDS.index(kind)
    matches = F.filter(located(text, PATTERNS[kind]), lambda m: valid(kind, m["value"]))
    spans = F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end")))
    none = F.expr("cast(array() as array<struct<start: int, rank: int, end: int>>)")
    return F.when(text.contains(NEEDS[kind]) & text.rlike("[0-9@]"), spans).otherwise(none)


def strict_spans(text: Column) -> Column:
    """All valid matches of all kinds as structs (start, rank, end), in order."""
    return F.array_sort(F.concat(*[_spans_of(kind, text) for kind in KINDS]))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


def reliable_patterns(candidates: DataFrame) -> DataFrame:
    """Rows (pattern, rank): word patterns that introduce identifiers of one kind.

    ``candidates`` has rows (value, patterns, rank), where rank is null unless
    the strict patterns know the value. Scores start at 1 for known values.
    """
    graph = written(
        candidates.select("value", F.explode("patterns").alias("pattern"), "rank").groupBy("pattern", "value").agg(F.min("rank").alias("rank")),
        "context-graph",
    )
    kinds = F.explode(F.array(*[F.lit(r) for r in range(len(KINDS))])).alias("kind")
    start = graph.select("pattern", "value", "rank", kinds)
    edges = start.withColumn("score", F.when(F.col("rank") == F.col("kind"), 1.0).otherwise(0.0))
    for nth in range(ROUNDS):
        known = F.count_distinct(F.when(F.col("rank") == F.col("kind"), F.col("value")))
        patterns = written(
            edges.groupBy("pattern", "kind").agg(F.avg("score").alias("trust"), known.alias("known")), "pattern-scores"
        )
        if nth == ROUNDS - 1:
            good = (F.col("trust") >= LEAST_SCORE) & (F.col("known") >= LEAST_SEEDS)
            return patterns.where(good).groupBy("pattern").agg(F.max_by("kind", F.struct("trust", -F.col("kind"))).alias("kind"))
        trusted = patterns.where("trust > 0")
        values = start.where("rank is null").join(trusted, ["pattern", "kind"]).groupBy("value", "kind")
        values = written(values.agg(F.avg("trust").alias("belief")), "value-scores")
        edges = start.join(values, ["value", "kind"], "left").withColumn(
            "score", F.when(F.col("rank") == F.col("kind"), 1.0).when(F.col("rank").isNotNull(), 0.0).otherwise(F.coalesce("belief", F.lit(0.0)))
        )


def find_identifiers(docs: DataFrame) -> DataFrame:
    """doc_id, base and spans of every row of ``docs``.

    ``base`` are the strict matches, ``spans`` these and what context added,
    both as arrays of structs (start, rank in ``KINDS``, end), counted in
    characters, end exclusive, in order. A null text equals an empty one and
    has none. Rows that share an id share what context adds.
    """
    text = F.col("text")
    strings = F.when(text.rlike("[0-9@]"), located(text, CANDIDATE))
    matches = id_and_text(docs).select("doc_id", strict_spans(text).alias("base"), strings.alias("strings"))
    found = written(matches.withColumn("strings", with_rank(F.col("strings"), F.col("base"))), "identifiers")
    one = found.where(F.size("strings") > 0).select("doc_id", F.inline("strings"))
    words = F.split(F.trim(F.lower(F.regexp_replace("before", r"[^\p{L}\p{N}]+", " "))), " ")
    last = [F.array_join(F.slice(words, -n, n), " ") for n in (1, 2, 3)]
    patterns = F.array(*[F.when((F.size(words) >= n) & (F.element_at(words, 1) != ""), p) for n, p in enumerate(last, 1)])
    one = one.select("doc_id", "start", "end", "value", "rank", F.array_compact(patterns).alias("patterns"))
    rules = reliable_patterns(one)
    new = (
        one.where("rank is null")
        .select("doc_id", "start", "end", "value", F.explode("patterns").alias("pattern"))
        .join(rules, "pattern")
        .where(_plausible(F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1), F.col("value")))
        .groupBy("doc_id", "start", "end")
        .agg(F.min("kind").alias("rank"))
        .groupBy(F.col("doc_id").alias("owner"))
        .agg(F.collect_list(F.struct("start", "rank", "end")).alias("more"))
    )
    joined = found.join(written(new, "context-finds"), F.col("doc_id") == F.col("owner"), "left")
    every = F.when(F.col("more").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "more")))
    return joined.select("doc_id", "base", every.alias("spans"))
