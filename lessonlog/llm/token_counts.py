"""Token counts of texts under a byte-level BPE vocabulary, by merging many words at once.

Texts are cut into pre-tokens by the vocabulary's pattern. The pre-tokens not
met before are laid out as one ragged array of symbols, and in every step each
of them merges its pair of lowest rank, all in the same few array operations.
What is left when no pair can merge are the tokens. A very long pre-token, such
as a text without spaces, would need as many steps as it has merges; it takes
its pairs from a queue ordered by rank instead.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from lessonlog.llm.frames import id_and_text, slices

#: How byte-level BPE vocabularies cut text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pre-tokens whose count a task remembers; only speed depends on it.
REMEMBERED = 300_000

#: Pre-tokens of more bytes merge through a queue; only speed depends on it.
LONG_WORD = 256


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in printable else next(rest)) for b in range(256)]


class Merges:
    """The merge table of a vocabulary as sorted arrays."""

    def __init__(self, vocab: dict[str, int], merges: list[list[str]], special: list[str]):
        self.size = max(vocab.values()) + 1
        self.byte_ids = np.array([vocab[c] for c in _byte_letters()], dtype=np.int64)
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], dtype=np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.result = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        self.special = special

    @classmethod
    def from_file(cls, path: str) -> Merges:
        """Read a ``tokenizers`` JSON file of a byte-level BPE without normaliser or prefix space."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        pre, model = spec["pre_tokenizer"], spec["model"]
        plain = pre["type"] == "ByteLevel" and not pre["add_prefix_space"] and pre.get("use_regex", True)
        marks = [t for t in spec["added_tokens"] if t["single_word"] or t["lstrip"] or t["rstrip"]]
        if model["type"] != "BPE" or not plain or spec["normalizer"] or model.get("ignore_merges") or marks:
            raise ValueError(f"not a plain byte-level BPE: {path}")
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        return cls(model["vocab"], pairs, [t["content"] for t in spec["added_tokens"]])

    def ranks(self, pairs: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols; the number of merges where there is none."""
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[at] == pairs, self.order[at], len(self.keys))

    @cached_property
    def rank_of(self) -> dict[int, int]:
        """Rank by pair of symbols, for single lookups."""
        return dict(zip(self.keys.tolist(), self.order.tolist()))

    def count_long(self, word: bytes) -> int:
        """Number of tokens of one word, in time that grows little faster than its length."""
        symbols = self.byte_ids[np.frombuffer(word, dtype=np.uint8)]
        rank, end, tokens = self.ranks(symbols[:-1] * self.size + symbols[1:]), len(word), len(word)
        at = np.flatnonzero(rank < len(self.keys))
        # An entry is rank * end + place: the lowest rank comes first, and of equal ones the leftmost.
        queue = (rank[at] * end + at).tolist()
        heapify(queue)
        symbols, before, after = symbols.tolist(), list(range(-1, end - 1)), list(range(1, end + 1))

        def pair_rank(left: int, right: int) -> int | None:
            return self.rank_of.get(symbols[left] * self.size + symbols[right]) if left >= 0 and right < end else None

        while queue:
            rank, left = divmod(heappop(queue), end)
            right = after[left]
            if symbols[left] is None or pair_rank(left, right) != rank:
                continue  # One of the two has merged with another neighbour since.
            symbols[left], symbols[right] = int(self.result[rank]), None
            after[left] = after[right]
            if after[left] < end:
                before[after[left]] = left
            tokens -= 1
            for a, b in ((before[left], left), (left, after[left])):
                rank = pair_rank(a, b)
                if rank is not None:
                    heappush(queue, rank * end + a)
        return tokens

    def counts(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each word."""
        out = np.array([len(w) for w in words], dtype=np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        word = np.repeat(np.arange(len(words)), out)
        while len(symbols) > 1:
            rank = np.full(len(symbols), len(self.keys))
            rank[:-1] = self.ranks(symbols[:-1] * self.size + symbols[1:])
            rank[:-1][word[:-1] != word[1:]] = len(self.keys)
            begins = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(begins, append=len(word))
            lowest = np.minimum.reduceat(rank, begins)
            active = np.repeat(lowest < len(self.keys), lengths)
            hit = np.flatnonzero(active & (rank == np.repeat(lowest, lengths)))
            if not len(hit):
                break
            # In a run such as "aaa" the pairs overlap: every other one merges, from the left.
            new_run = np.diff(hit, prepend=-2) > 1
            nth = np.arange(len(hit)) - np.flatnonzero(new_run)[np.cumsum(new_run) - 1]
            hit = hit[nth % 2 == 0]
            symbols[hit] = self.result[rank[hit]]
            out -= np.bincount(word[hit], minlength=len(words))
            active[hit + 1] = False
            symbols, word = symbols[active], word[active]
        return out


def counter(merges: Merges):
    """A function from a list of texts to their token counts, which remembers pre-tokens."""
    cut = regex.compile(PATTERN).findall
    marks = regex.compile("|".join(map(regex.escape, merges.special))) if merges.special else None
    known: dict[str, int] = {}

    def count(texts: list[str]) -> list[int]:
        found = []
        for text in texts:
            parts = marks.split(text) if marks else [text]
            found.append((len(parts) - 1, [w for part in parts for w in cut(part)]))
        if len(known) > REMEMBERED:
            known.clear()
        new = {w: w.encode() for w in set().union(*(words for _, words in found)) - known.keys()}
        short = {w: data for w, data in new.items() if len(data) <= LONG_WORD}
        known.update(zip(short, merges.counts(list(short.values())).tolist()))
        known.update((w, merges.count_long(data)) for w, data in new.items() if len(data) > LONG_WORD)
        return [n + sum(map(known.__getitem__, words)) for n, words in found]

    return count


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every row of ``docs``.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file, read once where
    this is called. Strings of special tokens in a text count as that token.
    A null or empty text has 0 tokens.
    """
    merges = Merges.from_file(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(merges)
        for rows in slices(batches, most=1 << 20):
            texts = rows["text"].to_pylist()
            sizes = [len(t.encode()) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(sizes, pa.int64()), pa.array(count(texts), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
