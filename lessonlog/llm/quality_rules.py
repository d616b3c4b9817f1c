"""Judging the quality of texts by a table of thresholds, as one projection of Spark expressions.

A rule bounds one measure of a text from below, from above or on both sides.
The default table asks for enough words of ordinary length, few symbols, the
small words that running prose of any topic holds, and few repeated lines and
phrases. Rules are data: pass another table to judge otherwise.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonlog.llm.frames import SPACE, id_and_text

#: Characters that markup, tables and code hold far more of than prose.
SYMBOLS = "#*$%&|<>"

#: Frequent small words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is was that for with "
    "der die das und ist den mit ein zu auf "
    "le la les et des est un une que pour "
    "el los las de en y se no una por"
).split()


class Rule(NamedTuple):
    """Bounds of one of the ``measures``; None where a side is open."""

    measure: str
    least: float | None
    most: float | None


RULES = (
    Rule("n_words", 50, None),
    Rule("repeated_word_share", None, 0.5),
    Rule("mean_word_length", 2.5, 12),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_share", 0.05, None),
    Rule("repeated_line_share", None, 0.5),
)


def repeated_phrase_words(words: Column, size: int = 3) -> Column:
    """How many ``words`` lie in a window of ``size`` words that occurs more than once in the array.

    Words and windows are told apart by 64-bit hashes. Where a window repeats,
    sorting brings equal ones together, so the work grows little faster than the text.
    """

    def windows(h: Column) -> Column:
        starts = F.slice(h, F.lit(1), F.greatest(F.size(h) - (size - 1), F.lit(0)))
        return F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, size)]))

    def repeated(s: Column) -> Column:
        both = lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"]))
        pairs = F.zip_with(s, F.slice(s, F.lit(2), F.size(s)), both)
        return F.sort_array(F.array_distinct(F.flatten(F.array_compact(pairs))))

    def covered(at: Column) -> Column:
        # Each window adds the words up to the next one, its own length at most.
        added = F.zip_with(at, F.slice(at, F.lit(2), F.size(at)), lambda a, b: F.least(F.coalesce(b - a, F.lit(size)), F.lit(size)))
        return F.aggregate(added, F.lit(0), lambda total, n: total + n)

    def count(w: Column) -> Column:
        ordered = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(w)) < F.size(w), _with(_with(ordered, repeated), covered)).otherwise(0)

    return _with(_with(F.transform(words, lambda w: F.xxhash64(w)), windows), count)


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` refers to it inside a loop over an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def measures(docs: DataFrame) -> DataFrame:
    """doc_id and the measures that rules can bound, for every row of ``docs``.

    Words are runs of characters other than ASCII white space. n_words,
    word_chars (characters in words), n_symbols, n_dup_lines (lines with a word
    that equal an earlier line) and n_repeat_words (words in three-word windows
    found more than once) are counts; mean_word_length, symbols_per_word,
    repeated_word_share, stop_word_share (of words, in lower case) and
    repeated_line_share (of lines with a word) are ratios, null for a text
    without words.
    """
    text, words = F.col("text"), F.col("words")
    split = id_and_text(docs).select("doc_id", "text", F.array_remove(F.split(text, SPACE + "+"), "").alias("words"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.select(
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        _with(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
        repeated_phrase_words(words).cast("long").alias("n_repeat_words"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).alias("stops"),
    )
    n, lines = F.nullif("n_words", F.lit(0)), F.col("lines")
    repeated = lines["all"] - lines["distinct"]
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", repeated.cast("long").alias("n_dup_lines"), "n_repeat_words",
        (F.col("word_chars") / n).alias("mean_word_length"),
        (F.col("n_symbols") / n).alias("symbols_per_word"),
        (F.col("n_repeat_words") / n).alias("repeated_word_share"),
        (F.col("stops") / n).alias("stop_word_share"),
        (repeated / F.nullif(lines["all"], F.lit(0))).alias("repeated_line_share"),
    )


def judge(docs: DataFrame, rules=RULES) -> DataFrame:
    """The ``measures`` of every row of ``docs``, with ``failed``: the measures whose rule it breaks, in the table's order.

    An open side never fails; a ratio of a text without words breaks its rule.
    A null text equals an empty one. Rows with a null or repeated id are judged
    like all others, each by its own text.
    """
    broken = []
    for rule in rules:
        value = F.col(rule.measure)
        inside = F.lit(True)
        if rule.least is not None:
            inside &= value >= rule.least
        if rule.most is not None:
            inside &= value <= rule.most
        broken.append(F.when(~F.coalesce(inside, F.lit(False)), F.lit(rule.measure)))
    failed = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    return measures(docs).withColumn("failed", failed)
