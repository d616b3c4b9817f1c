"""Finding and collapsing passages that repeat themselves over and over.

A run is a stretch of words with a period: words that far apart are equal, the
stretch holds two periods or more, and no neighbouring word prolongs it.
Generated and scraped text is full of them.

Words are read from left to right. Whenever a block of a power of two words is
complete, a catcher is set at its end, which compares the words appended from
there on with those one period earlier, for all periods of the block's order of
size at once. How far the two sides agree, forwards and backwards, tells
whether they form a square, and squares of one period merge into a run. So
every square is caught at some block, and a text of n words costs about
n log n comparisons instead of n squared. The catchers of one size work in the
same few array operations, and each comparison advances in steps that double.
"""

from __future__ import annotations

from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lessonlog.llm.frames import id_and_text, slices
from lessonlog.llm.words import hashed_words

#: Fewest words of a run.
LEAST = 12
#: Consecutive equal words that make a catcher follow a comparison up; any run holds so many at some block's end.
CATCH = 4
#: Comparisons that are followed up at once.
TOGETHER = 1 << 20

_PRIMES = (2147483647, 2147483629)
_BASES = (1103515245, 1566083941)


class Runs(NamedTuple):
    """Runs as parallel arrays, ordered by start, then period; ``end`` is exclusive."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


class _Fingerprints:
    """Comparing stretches of words of any length in one step, by sums over two primes."""

    def __init__(self, words: np.ndarray):
        self.tables = []
        for prime, base in zip(_PRIMES, _BASES):
            prime = np.uint64(prime)
            powers = np.ones(len(words) + 1, dtype=np.uint64)
            done = 1
            while done <= len(words):
                step = min(done, len(words) + 1 - done)
                powers[done : done + step] = powers[:step] * np.uint64(pow(base, done, int(prime))) % prime
                done += step
            sums = np.zeros(len(words) + 1, dtype=np.uint64)
            np.cumsum(words % prime * powers[:-1] % prime, out=sums[1:])
            self.tables.append((prime, powers, sums % prime))

    def equal(self, left: np.ndarray, shift: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``left`` equal those ``shift`` words later."""
        same = np.ones(len(left), dtype=bool)
        right = left + shift
        for prime, powers, sums in self.tables:
            a = (sums[left + length] + prime - sums[left]) * powers[shift] % prime
            b = (sums[right + length] + prime - sums[right]) % prime
            same &= a == b
        return same


def _agreement(prints: _Fingerprints, at: np.ndarray, shift: np.ndarray, room: np.ndarray, back: bool) -> np.ndarray:
    """How many words from ``at`` on (before it, if ``back``) equal those ``shift`` later, ``room`` at most."""
    length = np.zeros(len(at), dtype=np.int64)
    step = 1
    going = np.flatnonzero(room > 0)
    sizes = []
    while len(going):
        # Lengths double as long as all words agree; what is open then is settled by halving.
        sizes.append(step)
        tried = np.minimum(length[going] + step, room[going])
        left = at[going] - tried if back else at[going]
        good = prints.equal(left, shift[going], tried)
        length[going[good]] = tried[good]
        going = going[good & (tried < room[going])]
        step *= 2
    for step in reversed(sizes):
        tried = length + step
        fits = np.flatnonzero(tried <= room)
        left = at[fits] - tried[fits] if back else at[fits]
        good = prints.equal(left, shift[fits], tried[fits])
        length[fits[good]] += step
    return length


def find_runs(words: np.ndarray, longest: int | None = None) -> Runs:
    """All runs of 12 words or more, each with its smallest period.

    ``words`` holds a number for each word, equal for equal words. Runs of more
    than ``longest`` words may be left out, if given.
    """
    n = len(words)
    found = [np.zeros((3, 0), dtype=np.int64)]
    if n < LEAST:
        return Runs(*found[0])
    prints = _Fingerprints(words)
    grams = words[: n - CATCH + 1].copy()
    for k in range(1, CATCH):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + words[k : n - CATCH + 1 + k]
        grams ^= grams >> np.uint64(29)
    # Of the runs found so far, the last that holds each word: where it starts, and its period.
    begin, period = np.full(n, n, dtype=np.int64), np.ones(n, dtype=np.int64)
    low = 1
    while 2 * low <= min(n, longest or n):
        # Periods from ``low`` to twice that, at the ends of blocks half as long: a run's equal words cover one of them.
        block = max(low // 2, 2)
        ends = np.arange(-(-low // block) * block, len(grams), block)
        new = []
        for some in np.array_split(ends, max(1, len(ends) * low // TOGETHER)):
            earlier = some[:, None] - np.arange(low, 2 * low)
            row, column = np.nonzero((grams[np.maximum(earlier, 0)] == grams[some][:, None]) & (earlier >= 0))
            end, shift = some[row], column + low
            # Within a run of a period that divides this one, there is nothing new.
            fresh = (end - shift < begin[end]) | (shift % period[end] != 0)
            end, shift = end[fresh], shift[fresh]
            ahead = _agreement(prints, end - shift, shift, n - end, back=False)
            behind = _agreement(prints, end - shift, shift, end - shift, back=True)
            square = (ahead + behind >= shift) & (ahead + behind + shift >= LEAST)
            start = (end - shift - behind)[square]
            new.append(np.stack([start, (end + ahead)[square], shift[square]]))
        runs = np.unique(np.concatenate(new, axis=1), axis=1) if new else found[0]
        found.append(runs)
        lengths = runs[1] - runs[0]
        covered = np.repeat(runs[0] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        begin[covered], period[covered] = np.repeat(runs[0], lengths), np.repeat(runs[2], lengths)
        low *= 2
    start, end, period = np.concatenate(found, axis=1)
    # A stretch found under several periods has the smallest of them.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    first = np.ones(len(start), dtype=bool)
    first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[first], end[first], period[first]
    order = np.lexsort((period, start))
    return Runs(start[order], end[order], period[order])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with its runs cut down to one period: doc_id, n_words, runs, text.

    Words are runs of characters other than ASCII white space, compared as they
    are. ``runs`` is an array of structs (start, length, period) of every
    stretch of 12 words or more that holds its smallest period twice or more,
    counted in words from 0 and ordered by start, then period. ``text`` holds
    the words that no run covers after its first period, joined by one space. A
    null text equals an empty one: no words, no runs. Rows with a null or
    repeated id are each read by themselves.
    """
    struct = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches):
        for rows in slices(batches, most=1 << 20):
            texts = rows["text"].to_pylist()
            hashed = hashed_words(texts)
            counts = hashed.counts()
            # A word of its own between texts, so that no run crosses them.
            gaps = hashed.offsets[1:-1]
            between = np.random.default_rng(11).integers(1, 2**63, len(gaps), dtype=np.uint64)
            found = find_runs(np.insert(hashed.hashes, gaps, between), int(counts.max()))
            begins = hashed.offsets[:-1] + np.arange(len(texts))
            owner = np.searchsorted(begins, found.start, side="right") - 1
            offsets = np.searchsorted(owner, np.arange(len(texts) + 1))
            cut = np.zeros(len(hashed.hashes) + len(gaps) + 1, dtype=np.int64)
            np.add.at(cut, found.start + found.period, 1)
            np.add.at(cut, found.end, -1)
            kept = np.cumsum(cut) == 0
            left = []
            for text, begin, n in zip(texts, begins, counts):
                words = text.encode().split()
                if offsets[len(left)] < offsets[len(left) + 1]:
                    words = compress(words, kept[begin : begin + n].tolist())
                left.append(b" ".join(words).decode())
            fields = [pa.array(a) for a in (found.start - begins[owner], found.end - found.start, found.period)]
            runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(struct)))
            columns = [rows["doc_id"], pa.array(counts, pa.int64()), runs, pa.array(left)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "text"])

    layout = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
    return id_and_text(docs).mapInArrow(run, layout)
