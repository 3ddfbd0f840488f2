"""Near duplicates among documents, as connected groups of similar texts.

A document is the set of its five-word shingles, each one 64-bit hash. Two
documents are linked when their sets have a Jaccard similarity of at least
``min_percent``. The search keeps every such link without comparing all pairs:

1. Documents with equal sets are one from here on.
2. The smallest hashes of a set are its sketch. Similar sets share most of
   their sketches, so somewhere they retain the same few values in a row.
   Inverted lists over these runs bring similar documents together; the
   smallest document of a list is its hub, and all members join the hub's group.
3. Within a group, overlaps of sketches estimate similarities and rule out
   documents without a possible partner. Full sets confirm the links of the rest.
   A large group is compared in blocks that separate tasks work on, and each
   reports its connected parts, not its pairs.
4. The parts are merged by repeatedly linking every document to the smallest
   one that it or a neighbour is linked to.

For sets within the sketch the runs find every link; beyond it a pair at the
limit is missed with a probability of about two in a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailrill.session import new_run_dir

SHINGLE_WORDS = 5
SKETCH_SIZE = 64
#: Sets of up to this many shingles are small: they need a shorter run to be sure to share one.
SMALL_SET = 24
#: Bits of the filter that keeps texts outside all groups from being shuffled, in at most a million words of 64 bits.
FILTER_BITS = 1 << 26
#: Members of a group that one task compares with as many others.
BLOCK = 1000

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def _mixed(values: list[np.ndarray]) -> np.ndarray:
    """One 64-bit hash for each row of up to five columns of hashes."""
    h = np.zeros(len(values[0]), np.uint64)
    for v, factor in zip(values, _MIX, strict=False):
        h = (h ^ v) * factor
        h ^= h >> np.uint64(29)
    h *= _MIX[0]
    return h ^ (h >> np.uint64(32))


def shingle_hashes(text: str | None) -> np.ndarray:
    """The document's set: sorted distinct 64-bit hashes of its five-word shingles."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) < SHINGLE_WORDS:
        return _mixed([hashes[k : k + 1] for k in range(len(words))])
    size = len(words) - SHINGLE_WORDS + 1
    return np.unique(_mixed([hashes[k : k + size] for k in range(SHINGLE_WORDS)]))


@cache
def run_lengths(min_percent: int) -> tuple[int, int]:
    """Retained values in a row that make up a key, for small and for other sets.

    Of n values in either of two linked sets, at most ``n * (100 - min_percent) / 100``
    are in one alone. They cut the common ones into runs, and the longest has at
    least the length returned here.
    """

    def shared(sizes: range) -> int:
        alone = [(n, n * (100 - min_percent) // 100) for n in sizes]
        return min((-(-(n - k) // (k + 1)) for n, k in alone if k), default=SHINGLE_WORDS)

    return shared(range(2, SMALL_SET * 100 // min_percent + 1)), shared(range(20, SKETCH_SIZE * 100 // min_percent + 1))


def min_sketch_share(min_percent: int) -> float:
    """Share of the sketch that two linked documents have in common at least: six standard errors below the limit."""
    share = min_percent / 100
    return share - 6 * (share * (1 - share) / SKETCH_SIZE) ** 0.5


def run_keys(values: np.ndarray, min_percent: int) -> np.ndarray:
    """Hashes of the sketch's runs. Sets near the limit between small and other ones have both kinds, so linked sets share one."""
    sketch, keys = values[:SKETCH_SIZE], []
    short, long = run_lengths(min_percent)
    for run, fits in ((short, len(values) <= SMALL_SET), (long, len(values) >= min(20, min_percent * (SMALL_SET + 1) // 100))):
        if fits and len(sketch) >= run:
            size = len(sketch) - run + 1
            keys.append(_mixed([sketch[k : k + size] for k in range(run)]) ^ np.uint64(run))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _sketch(batches: Iterator[pa.RecordBatch], min_percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_hashes(t) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([run_keys(s, min_percent).view(np.int64) for s in sets], pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "set_id", "keys"],
        )


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)))  # 64 bits, as very long texts share more than smaller floats can count
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        common += has @ has.T
    return common


def linked_parts(ids: list[int], sets: list[np.ndarray], min_percent: int) -> list[tuple[int, int]]:
    """(smallest id, id) for every other member of each connected part with more than one member."""
    sketch_sizes = np.array([min(len(s), SKETCH_SIZE) for s in sets])
    possible = _overlaps([s[:SKETCH_SIZE] for s in sets]) >= min_sketch_share(min_percent) * np.minimum.outer(sketch_sizes, sketch_sizes)
    np.fill_diagonal(possible, False)
    chosen = sorted(np.flatnonzero(possible.any(axis=1)), key=lambda k: ids[k])
    if not chosen:
        return []
    ids, sets = [ids[k] for k in chosen], [sets[k] for k in chosen]
    sizes = np.array([len(s) for s in sets])
    common = _overlaps(sets)
    linked = 100 * common >= min_percent * (np.add.outer(sizes, sizes) - common)
    found, left = [], np.ones(len(ids), bool)
    for first in range(len(ids)):
        if left[first]:
            part = reached = np.arange(len(ids)) == first
            while reached.any():
                reached = linked[reached].any(axis=0) & ~part
                part = part | reached
            left &= ~part
            found += [(ids[first], ids[k]) for k in np.flatnonzero(part) if k != first]
    return found


def _components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root``, its smallest connected node, for every node of ``links`` (a, b)."""
    spark = links.sparkSession

    def stored(edges: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        edges.distinct().write.parquet(f"{folder}/links-{step}")
        edges = spark.read.parquet(f"{folder}/links-{step}")
        return edges, tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def to_smallest(edges: DataFrame) -> DataFrame:
        smallest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        return edges.join(smallest, "a")

    edges, state = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), 0)
    step, before = 0, None
    while state != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = to_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger, _ = stored(larger, step + 1)
        smaller = to_smallest(larger)
        smaller = smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b")).filter("a != b")
        before = state
        edges, state = stored(smaller, step + 2)
        step += 2
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _possibly_in(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``doc_id`` may be in ``ids``: a Bloom filter of fixed size, with one hash."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    word, bit = F.shiftright(slot, 6), F.pmod(slot, F.lit(64)).cast("int")
    marks = ids.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("mark"))
    marks = marks.groupBy("word").agg(F.bit_or("mark").alias("marks"))
    found = texts.join(F.broadcast(marks), word == F.col("word")).filter(F.getbit("marks", bit) == 1)
    return found.select(*texts.columns)


def find_near_copies(docs: DataFrame, min_percent: int = 85) -> DataFrame:
    """Groups the rows of ``docs`` into connected near duplicates.

    One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` reachable over links) and ``kept`` (the row is
    that document). Words are what ASCII white space separates, and A-Z count
    as a-z. A text of fewer than five words has one shingle, all of it; a null
    or empty text has none and is linked with nothing. Rows that share an id
    are one document; rows without an id are kept and linked with nothing.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-dedup")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = texts.mapInArrow(lambda batches: _sketch(batches, min_percent), "doc_id long, n_shingles long, set_id binary, keys array<long>")
    sketches.write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    comparable = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    first = comparable.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    sketches.select("doc_id", "n_shingles", "set_id").join(first, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("first_id")).otherwise(F.col("doc_id")).alias("first_id"),
    ).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    keys = (
        comparable.join(first.select(F.col("first_id").alias("doc_id"), "set_id"), ["doc_id", "set_id"], "left_semi")
        .select("doc_id", F.explode("keys").alias("key"))
    )
    hubs = keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).filter("hub != last")
    keys.join(hubs.select("key", "hub"), "key").select("hub", "doc_id").distinct().write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    # A group of many members is dealt out as all pairs of its blocks.
    blocks = groups.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    dealt = (
        groups.join(blocks, "hub")
        .select("hub", "doc_id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("hub", "doc_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    wanted = _possibly_in(texts, groups).dropDuplicates(["doc_id"])  # the join below drops the rest

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(members: dict[int, np.ndarray]) -> pa.RecordBatch:
            links = linked_parts(list(members), list(members.values()), min_percent) if len(members) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

        group, members = None, {}
        for batch in batches:
            for *key, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != group:
                    yield found(members)
                    group, members = key, {}
                members[doc_id] = shingle_hashes(text)
        yield found(members)

    place = ["hub", "low", "high"]
    together = dealt.join(wanted, "doc_id").select(*place, "doc_id", "text").repartition(*place).sortWithinPartitions(*place)
    roots = _components(together.mapInArrow(compare, "a long, b long"), folder)

    component = F.coalesce("root", "first_id")
    return members.join(roots, F.col("first_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )
