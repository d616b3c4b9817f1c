"""Compressing vectors to a few bytes by product quantisation, in exact integer arithmetic.

Vectors are cut into parts, and each part is replaced by the number of the
nearest entry of its position's codebook, which is refined round by round. To
spare most comparisons, the distance of every part to a few fixed pivots is
computed once. In a round, the distances of the entries to the same pivots then
bound from below how far a part is from each entry: the entry of least bound is
measured first, and of the others only those whose bound is no larger than the
least distance so far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlog.sources.tables import discard, written

#: Components become whole numbers of this unit's fraction, and are cut at this size, so that doubles hold every distance.
SCALE, LARGEST = 1024, 1 << 23
#: Fixed pivots of each part position.
PIVOTS = 8
#: Vectors compared at once.
TOGETHER = 1024


class Codebooks(NamedTuple):
    """``entries[part, entry]`` are whole numbers; ``pivots`` are the fixed points that distances are known to."""

    entries: np.ndarray
    pivots: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components, by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.astype(np.int64).ravel().tolist())).encode()).hexdigest()


def whole(vectors: np.ndarray) -> np.ndarray:
    """Components rounded down to whole ``SCALE``ths, as doubles that hold integers."""
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST)


def _spread(entries: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the entries that lie far apart: each is the farthest from those before it."""
    chosen, far = [0], np.full(len(entries), np.inf)
    while len(chosen) < min(count, len(entries)):
        far = np.minimum(far, ((entries - entries[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(far.argmax()))
    return entries[chosen]


def to_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each point to each pivot."""
    squares = np.stack([((points - p) ** 2).sum(axis=1) for p in pivots], axis=1)
    return np.sqrt(squares).astype(np.float32)


def nearest(points: np.ndarray, known: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the first of equally near ones, and its squared distance.

    ``known`` are the points' distances to the pivots.
    """
    ours = to_pivots(entries, pivots)
    bound = np.zeros((len(entries), len(points)), dtype=np.float32)
    for k in range(len(pivots)):
        np.maximum(bound, np.abs(ours[:, k, None] - known[:, k]), out=bound)
    code = bound.argmin(axis=0)
    apart = points - entries[code]
    best = np.einsum("ij,ij->i", apart, apart)
    # Distances are rounded to 24 bits; what may still be nearer is taken to reach further than that can matter.
    slack = 1e-6 * (known.max(axis=1) + ours.max() + 1)
    reach = (np.sqrt(best) + slack).astype(np.float32)
    for entry in range(len(entries)):
        left = np.flatnonzero(bound[entry] <= reach)
        apart = points[left] - entries[entry]
        measured = np.einsum("ij,ij->i", apart, apart)
        least = best[left]
        better = (measured < least) | ((measured == least) & (entry < code[left]))
        moved = left[better]
        code[moved], best[moved] = entry, measured[better]
        reach[moved] = np.sqrt(best[moved]) + slack[moved]
    return code, best


def _numbers(column: pa.ListArray, *shape: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, *shape)


def _assigned(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[tuple]:
    """Slices of the rows with their parts, the entry of each part and its squared distance."""
    parts, _, width = books.entries.shape
    for batch in batches:
        for begin in range(0, batch.num_rows, TOGETHER):
            rows = batch.slice(begin, TOGETHER)
            points = _numbers(rows["parts"], parts, width).astype(np.float64)
            known = _numbers(rows["known"], parts, books.pivots.shape[1])
            found = [nearest(points[:, p], known[:, p], books.entries[p], books.pivots[p]) for p in range(parts)]
            yield rows, points, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _refined(placed: DataFrame, books: Codebooks) -> Codebooks:
    """Every entry replaced by the mean, rounded down, of the parts it is nearest to; unused entries stay.

    A task sends one row per used entry and component, so neither the sums nor
    what reaches the driver grow with the number of vectors in a task.
    """
    parts, size, width = books.entries.shape

    def add(batches):
        sums, counts = np.zeros((parts * size, width)), np.zeros(parts * size, dtype=np.int64)
        for _, points, codes, _ in _assigned(batches, books):
            place = (codes + np.arange(parts) * size).ravel()
            order = np.argsort(place, kind="stable")
            used, begins, held = np.unique(place[order], return_index=True, return_counts=True)
            sums[used] += np.add.reduceat(points.reshape(-1, width)[order], begins)
            counts[used] += held
        used = np.flatnonzero(counts)
        rows = [np.repeat(used, width), np.tile(np.arange(width), len(used)), sums[used].astype(np.int64).ravel(), np.repeat(counts[used], width)]
        yield pa.RecordBatch.from_arrays([pa.array(r, pa.int64()) for r in rows], ["place", "position", "total", "n"])

    sums = placed.mapInArrow(add, "place long, position long, total long, n long").groupBy("place", "position")
    entries = books.entries.reshape(-1, width).copy()
    for r in sums.agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        entries[r.place, r.position] = r.total // r.n
    return Codebooks(entries.reshape(books.entries.shape), books.pivots)


def compress(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = (),
    parts: int = 4, entries: int = 256, rounds: int = 4,
) -> tuple[DataFrame, Codebooks]:
    """Codes of all usable vectors, and the codebooks that turn codes back into vectors.

    The codes have the columns ``id_col`` and ``keep``, ``code`` (one entry
    number per part, as an array) and ``error`` (squared distance between the
    vector and what its code stands for, in squared ``SCALE``ths). Codebooks
    start from the vectors of the smallest ids (nulls last; of equal ids, the
    smaller vector) and are refined ``rounds`` times.

    Vectors that are null, empty or hold a null or non-finite component are left
    out, and so are those that cannot be cut into equal parts or are not as long
    as the first one. Components beyond 8192 count as 8192. With fewer vectors
    than ``entries``, the codebooks are as small; without any, both results are
    empty. Rows with a null or repeated id are coded like all others.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = vectors.where((F.size(vector) > 0) & (F.size(vector) % parts == 0) & finite)
    usable = usable.select(id_col, *keep, vector.alias("vector"))
    start = usable.orderBy(F.col(id_col).asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    length = len(start[0].vector) if start else parts
    first = whole(np.array([r.vector for r in start if len(r.vector) == length]).reshape(-1, length))
    first = first.reshape(-1, parts, length // parts).transpose(1, 0, 2)
    books = Codebooks(first, np.stack([_spread(p, PIVOTS) for p in first]) if start else first)
    layout = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in usable.schema if f.name != "vector")

    def place(batches):
        for rows in batches:
            points = whole(_numbers(rows["vector"], parts, length // parts))
            known = np.stack([to_pivots(points[:, p], books.pivots[p]) for p in range(parts)], axis=1)
            columns = [rows[c] for c in rows.schema.names if c != "vector"]
            columns.append(pa.array(list(points.astype(np.int32).reshape(len(points), -1)), pa.list_(pa.int32())))
            columns.append(pa.array(list(known.reshape(len(points), -1)), pa.list_(pa.float32())))
            yield pa.RecordBatch.from_arrays(columns, [c for c in rows.schema.names if c != "vector"] + ["parts", "known"])

    placed = usable.where(F.size("vector") == length).mapInArrow(place, f"{layout}, parts array<int>, known array<float>")
    placed = written(placed, "vector-parts")
    for _ in range(rounds if start else 0):
        books = _refined(placed, books)

    def encode(batches):
        for rows, _, codes, errors in _assigned(batches, books):
            names = [c for c in rows.schema.names if c not in ("parts", "known")]
            columns = [rows[c] for c in names]
            columns += [pa.array(list(codes.astype(np.int32)), pa.list_(pa.int32())), pa.array(errors.sum(axis=1).astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names + ["code", "error"])

    codes = written(placed.mapInArrow(encode, f"{layout}, code array<int>, error long"), "vector-codes")
    discard(placed)
    return codes, books
