"""Exact grouping of near-duplicate texts by Jaccard similarity of their word shingles.

Texts with equal shingle sets form one class. Classes are joined by a
pigeonhole over a partition of all possible shingles: two sets as similar as
asked differ in at most U shingles, so if a hash deals the shingles into more
than U segments, at least one segment is equal in both. Each set is indexed
under its segments. A segment can instead be indexed together with all its
variants that lack one shingle; it then finds sets that differ there by one
shingle and counts for two. How many segments are of which kind is chosen for
each band of set sizes by cost. Some more segments than needed are made, so
that each set can leave out as many of its most common keys: of the keys that
similar sets share, the rarest stays. Candidates are verified on the whole sets.

Pairs within a group are never listed as such. Each group is first compared
with one of its members, several times, and what that links is one component.
Only members of one group that are still apart are then compared pairwise, and
only if sketches of the two sets leave it possible that they are similar.
"""

from __future__ import annotations

import hashlib
import math
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lessonlog.llm.components import components
from lessonlog.llm.frames import id_and_text, slices
from lessonlog.llm.packed import pack, pack_sorted, part_edges, parts_for, unpack, unpack_sorted
from lessonlog.llm.words import hashed_words, mixed, runs
from lessonlog.sources.tables import discard, written

#: Bands grow by this factor.
BAND = 1.5
#: Weight of a likely false candidate against that of one index entry.
FALSE_HIT = 50
#: Index entries that are dealt out together, and about how many are merged in one task.
BLOCK, MERGED = 1 << 20, 1 << 21
#: Times that groups are compared with one member before pairs are.
PIVOTS = 3
#: One more segment is made for so many, and a common key left out.
PER_COMMON = 8
#: Bits of the small sketches: for each, whether an odd number of the shingles hash to it. Wide ones grow with the set.
SKETCH = 256


class Plan(NamedTuple):
    """Segments of a size band: the first ``near`` come with variants.

    Of these, ``thin`` may have no more than one shingle, which says nothing if left out. Of the exact
    ones, ``spare`` may be left out if they are empty, and ``common`` if many sets have them.
    """

    segments: int
    near: int
    thin: int
    spare: int
    common: int


def most_differences(percent: int, sizes: int) -> int:
    """Shingles in which two sets of ``sizes`` shingles together can differ at most."""
    return (100 - percent) * sizes // (100 + percent)


@cache
def plan(band: int, percent: int) -> Plan:
    """The cheapest allocation for sets of ``band``, by index entries and likely false candidates."""
    largest = band_start(band + 1) - 1
    differ = most_differences(percent, 2 * largest)
    options = []
    if not differ:
        return Plan(1, 0, 0, 0, 0)
    for near in range(differ // 2 + 2):
        # Sets of the band's lower end have these shares of empty and thin segments, which would match by chance.
        shortest = largest / BAND / (differ + 1)
        empty = math.exp(-shortest)
        expected = near * empty * (1 + shortest)
        thin = min(near, math.ceil(expected + 2 * math.sqrt(expected)))
        spare = math.ceil((differ + 1) * empty * 1.5) if differ > 3 else 0
        common = math.ceil(differ / PER_COMMON)
        exact = max(differ + 1 + spare + common - 2 * (near - thin), 0)
        length = largest / (exact + near)
        cost = exact + near * (1 + length) + FALSE_HIT * (exact + near) * math.exp(-length)
        options.append((cost, Plan(exact + near, near, thin, spare, common)))
    return min(options)[1]


@cache
def band_start(band: int) -> int:
    """The smallest set size of a band; sizes similar enough lie in the same or the next band."""
    return 1 if band == 0 else max(band_start(band - 1) + 1, int(band_start(band - 1) * BAND))


def bands_of(size: int, percent: int) -> list[int]:
    """The bands a set is indexed in: its own, and the next if a larger similar set may lie there."""
    band = 0
    while band_start(band + 1) <= size:
        band += 1
    return [band, band + 1] if size * 100 >= percent * band_start(band + 1) else [band]


def common_keys(size: int, percent: int) -> list[int]:
    """How many of its most common exact keys a set may leave out in its even and in its odd band."""
    most = [0, 0]
    for band in bands_of(size, percent):
        most[band & 1] = plan(band, percent).common
    return most


def index_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The keys under which a set is indexed; similar sets share one.

    The last bit tells even from odd bands, and the one before it is set for segments with variants.
    """
    keys = []
    for band in bands_of(len(shingles), percent):
        segments, near, thin, spare, _ = plan(band, percent)
        value = mixed(shingles + np.uint64(band + 1))
        segment = (value % np.uint64(segments)).astype(np.int64)
        value = mixed(value)
        sums = np.zeros(segments, dtype=np.uint64)
        np.add.at(sums, segment, value)
        salt = mixed(np.arange(segments, dtype=np.uint64) + np.uint64(band << 32))
        used = np.ones(segments, dtype=bool)
        length = np.bincount(segment, minlength=segments)
        empty = length == 0
        inside = segment < near
        if (length[:near] < 2).sum() <= thin:
            used[:near] = ~empty[:near]
            inside &= length[segment] > 1
        if empty[near:].sum() <= spare:
            # Similar sets have more than ``spare + common`` equal exact segments, so more than ``common`` not empty.
            used[near:] = ~empty[near:]
        kind = np.where(np.arange(segments) < near, 2, 0).astype(np.uint64) + np.uint64(band & 1)
        keys.append((mixed(sums + salt) & ~np.uint64(3) | kind)[used])
        if near:
            lacking = mixed(sums[segment[inside]] - value[inside] + salt[segment[inside]])
            keys.append(lacking & ~np.uint64(3) | kind[0])
    return np.unique(np.concatenate(keys))


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """The distinct ``size``-word shingles of each text, as sorted hashes; a shorter text is one shingle."""
    words = hashed_words(texts, lower=True)
    cuts = zip(words.offsets[:-1], words.offsets[1:])
    return [np.unique(runs(words.hashes[a:b], max(1, min(size, b - a)))) for a, b in cuts]


def _sketch(shingles: np.ndarray, bits: int) -> np.ndarray:
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _class_of(shingles: np.ndarray) -> int:
    """The name of all texts with this set."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _described(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Rows (doc_id, n, class, sketch, wide, common): size, hash, sketches and ``common_keys`` of each text's set."""

    def run(batches):
        for rows in slices(batches):
            sets = shingle_sets(rows["text"].to_pylist(), size)
            columns = [rows["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_class_of, sets), pa.int64())]
            columns.append(pa.array([_sketch(s, SKETCH) for s in sets], pa.list_(pa.int64())))
            columns.append(pa.array([_sketch(s, max(SKETCH, 1 << len(s).bit_length())) for s in sets], pa.list_(pa.int64())))
            columns.append(pa.array([common_keys(len(s), percent) for s in sets], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "class", "sketch", "wide", "common"])

    return texts.mapInArrow(
        run, "doc_id long, n long, class long, sketch array<long>, wide array<long>, common array<int>"
    )


def _entries(batches, size: int, percent: int):
    """The index entries of all texts as arrays of keys and of classes, about ``BLOCK`` at a time and by key."""
    keys, names, held = [], {}, 0

    def block():
        every, owners = np.concatenate(keys), np.repeat(np.array(list(names), np.int64), [len(k) for k in keys])
        order = np.argsort(every)
        return every[order], owners[order]

    for rows in slices(batches):
        for shingles in shingle_sets(rows["text"].to_pylist(), size):
            name = _class_of(shingles)
            if len(shingles) and name not in names:
                names[name] = True
                keys.append(index_keys(shingles, percent))
                held += len(keys[-1])
            if held >= BLOCK:
                yield block()
                keys, names, held = [], {}, 0
    if held:
        yield block()


def _packed_entries(part: int, kind: int, keys: np.ndarray, owners: np.ndarray) -> dict:
    names, place = np.unique(owners, return_inverse=True)
    blobs = {"keys": pack_sorted(keys), "names": pack(names), "place": pack(place.astype(np.uint32))}
    return {"part": part, "kind": kind} | blobs


def _candidates(texts: DataFrame, size: int, percent: int, parts: int) -> DataFrame:
    """Rows (class, key): every key that several classes have, under each of them.

    Entries are merged by range of keys and travel there as packed arrays. A key
    that several classes of one block have needs no merging: those entries are
    spread over all tasks, and the range only gets to know the key. So a task
    gets one entry of a key from each block at most, however common the key.
    """
    columns = "part int, kind int, keys binary, names binary, place binary"
    schema = pa.schema([("part", pa.int32()), ("kind", pa.int32())] + [(c, pa.binary()) for c in ("keys", "names", "place")])
    single, known, settled = range(3)

    def deal(batches):
        for keys, owners in _entries(batches, size, percent):
            first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            copies = np.diff(first, append=len(keys))
            several = np.repeat(copies > 1, copies)
            out = [_packed_entries(int(keys[0] % np.uint64(parts)), settled, keys[several], owners[several])]
            for kind, rows in ((single, first[copies == 1]), (known, first[copies > 1])):
                edges = part_edges(keys[rows], parts)
                for part, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                    if a < b:
                        cut = rows[a:b]
                        out.append(_packed_entries(part, kind, keys[cut], owners[cut] if kind == single else owners[:0]))
            yield pa.RecordBatch.from_pylist(out, schema)

    def merge(table: pa.Table) -> pa.Table:
        held = {kind: [(np.zeros(0, np.uint64), np.zeros(0, np.int64))] for kind in (single, known, settled)}
        for row in table.to_pylist():
            names, place = unpack(row["names"], np.int64), unpack(row["place"], np.uint32)
            held[row["kind"]].append((unpack_sorted(row["keys"]), names[place]))
        keys, owners = (np.concatenate(x) for x in zip(*held[single]))
        order = np.lexsort((owners, keys))
        keys, owners = keys[order], owners[order]
        new = np.diff(keys, prepend=~keys[:1]) != 0
        other = new | (np.diff(owners, prepend=owners[:1]) != 0)
        keys, owners, new = keys[other], owners[other], new[other]
        copies = np.diff(np.flatnonzero(new), append=len(keys))
        shared = np.repeat(copies > 1, copies) | np.isin(keys, np.concatenate([k for k, _ in held[known]]))
        done = held[settled]
        every = np.concatenate([keys[shared]] + [k for k, _ in done]).view(np.int64)
        return pa.table({"class": np.concatenate([owners[shared]] + [o for _, o in done]), "key": every})

    return texts.mapInArrow(deal, columns).groupBy("part").applyInArrow(merge, "class long, key long")


def _rarer_keys(found: DataFrame, classes: DataFrame) -> DataFrame:
    """``found`` without the keys that a class may leave out for being its most common."""
    counts = written(found.groupBy("key").agg(F.count(F.lit(1)).alias("holders")), "key-counts")
    rows = found.join(counts, "key").join(classes.select("class", "common"), "class")
    kind = F.col("key").bitwiseAND(F.lit(3))
    place = F.row_number().over(Window.partitionBy("class", kind).orderBy(F.desc("holders"), "key"))
    kept = (kind >= 2) | (F.col("place") > F.get("common", kind.cast("int")))
    rarer = written(rows.withColumn("place", place).where(kept).select("class", "key"), "candidates")
    discard(found, counts)
    return rarer


def _folded(sketch: str, other: str):
    """``sketch`` at the length of ``other``, which is as long or half as long where sets can be similar."""
    half = (F.size(sketch) / 2).cast("int")
    halves = F.zip_with(F.slice(sketch, 1, half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(sketch) > F.size(other), halves).otherwise(F.col(sketch))


def _differ_little(apart, percent: int):
    """Whether sets of ``n_a`` and ``n_b`` shingles can be similar if their sketches are ``apart`` in so many bits."""
    sizes = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    return sizes & (apart * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent))


def _small_apart():
    return sum(F.bit_count(F.col("s_a")[i].bitwiseXOR(F.col("s_b")[i])) for i in range(SKETCH // 64))


def _wide_apart(a: str = "s_a", b: str = "s_b"):
    differ = F.zip_with(_folded(a, b), _folded(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(differ, F.lit(0), lambda total, n: total + F.coalesce(n, F.lit(0)))


def _pairs_left(members: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Rows (class, other) for the members of a key that are still apart and may be similar by size and sketches.

    The small sketches, which say little of large sets, decide whether the wide ones are compared.
    """
    facts = classes.select("class", F.col("n").alias("n_a"), F.col("sketch").alias("s_a"), F.col("wide").alias("w_a"))
    left = members.join(facts, "class")
    other = {"class": "other", "label": "apart", "n_a": "n_b", "s_a": "s_b", "w_a": "w_b"}
    right = left.select("key", *(F.col(c).alias(d) for c, d in other.items()))
    alike = _differ_little(_small_apart(), percent) & _differ_little(_wide_apart("w_a", "w_b"), percent)
    return left.join(right, "key").where((F.col("class") < F.col("other")) & (F.col("label") != F.col("apart")) & alike)


def _likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that may be similar by their sizes and sketches, of which the small ones go first."""
    for sketch, apart in (("sketch", _small_apart()), ("wide", _wide_apart())):
        for side in ("a", "b"):
            facts = classes.select(F.col("class").alias(side), F.col("n").alias(f"n_{side}"), F.col(sketch).alias(f"s_{side}"))
            pairs = pairs.join(facts, side)
        pairs = pairs.where(_differ_little(apart, percent)).select("a", "b")
    return pairs


def _similar(pairs: DataFrame, classes: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The likely pairs (a, b) whose whole sets are similar."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(classes, "class")
    needed = written(needed.select("class", F.col("first_id").alias("doc_id")), "needed-texts")

    def take_sets(batches):
        for part in slices(batches):
            sets = shingle_sets(part["text"].to_pylist(), shingle)
            rows = [part["class"], pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))]
            # Where an id has several texts, each class keeps its own.
            own = pa.array([_class_of(s) == c for s, c in zip(sets, part["class"].to_pylist())], pa.bool_())
            yield pa.RecordBatch.from_arrays(rows, ["class", "shingles"]).filter(own)

    sets = texts.join(needed, "doc_id").mapInArrow(take_sets, "class long, shingles array<long>")
    sets = written(sets.dropDuplicates(["class"]), "whole-sets")
    first = sets.select(F.col("class").alias("a"), F.col("shingles").alias("left"))
    second = sets.select(F.col("class").alias("b"), F.col("shingles").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    either = F.size("left") + F.size("right") - both
    links = pairs.join(first, "a").join(second, "b").where(both * 100 >= either * percent).select("a", "b")
    links = written(links, "links")
    discard(needed, sets)
    return links


def _labelled(rows: DataFrame, labels: DataFrame | None) -> DataFrame:
    """``rows`` with the label of their class, which is its own while no link joins it to others."""
    if labels is None:
        return rows.withColumn("label", F.col("class"))
    return rows.join(labels, "class", "left").withColumn("label", F.coalesce("label", "class"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The group of near duplicates of every document: doc_id, n_shingles, component_id.

    Two texts are linked if the sets of their ``shingle``-word shingles, A-Z as
    a-z, have a Jaccard similarity of at least ``percent`` / 100.
    ``component_id`` is the smallest doc_id that links reach. A text with fewer
    words is one shingle; a null text or one without words has none and is
    alone. Rows without an id link no others; they are in the group of a row
    with the same set, or in none. Sets are told apart by a 64-bit hash.
    """
    texts = id_and_text(docs)
    described = written(_described(texts, shingle, percent), "shingle-sets")
    texts = texts.where("doc_id is not null")
    classes = described.where("n > 0 and doc_id is not null").groupBy("class").agg(
        F.min("doc_id").alias("first_id"), *(F.first(c).alias(c) for c in ("n", "sketch", "wide", "common"))
    )
    classes = written(classes, "classes")
    # A set has about as many index keys as shingles, or fewer.
    parts = parts_for(classes.agg(F.sum("n")).first()[0] or 1, MERGED)
    found = written(_candidates(texts, shingle, percent, parts).distinct(), "candidates")
    found = _rarer_keys(found, classes)
    edges = labels = None
    for turn in range(PIVOTS + 1):
        # The member that shares most keys with others lies in the middle of its group and links most of it.
        shared = found.groupBy("class").agg(F.count(F.lit(1)).alias("shared"))
        members = written(found.join(_labelled(shared, labels), "class"), "members")
        discard(found)
        pivot = F.max_by(F.struct("class", "label"), F.struct("shared", F.xxhash64("class", F.lit(turn))))
        pivots = members.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"), pivot.alias("pivot"))
        pivots = written(pivots.where("low < high").select("key", "pivot"), "open-groups")
        both = members.join(pivots, "key").where(F.col("class") != F.col("pivot.class"))
        # A pivot is compared with its whole group, and then leaves it.
        found = written(both.select("class", "key"), "candidates")
        if turn < PIVOTS:
            both = both.where(F.col("label") != F.col("pivot.label")).select("class", F.col("pivot.class").alias("other"))
        else:
            both = _pairs_left(members.join(pivots.select("key"), "key", "left_semi"), classes, percent)
        pairs = both.select(F.least("class", "other").alias("a"), F.greatest("class", "other").alias("b")).distinct()
        pairs = written(_likely(pairs, classes, percent), "likely-pairs")
        discard(members, pivots)
        new = _similar(pairs, classes, texts, shingle, percent)
        discard(pairs)
        if new.isEmpty():
            continue
        edges = new if edges is None else edges.unionByName(new)
        labels = components(edges).withColumnRenamed("node", "class")
    discard(found)
    groups = written(_labelled(classes.select("class", "first_id"), labels), "groups")
    smallest = groups.groupBy("label").agg(F.min("first_id").alias("component_id"))
    named = written(groups.join(smallest, "label").select("class", "component_id"), "components")
    discard(classes)
    return described.join(named, "class", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
