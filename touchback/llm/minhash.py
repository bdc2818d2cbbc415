"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Every document becomes the set of its distinct word shingles.  ``HASHES`` random orders of the
   shingles give as many minima; the low ``BITS`` bits of each are packed into a signature, and
   hashes of groups of full minima are its band keys.  Documents with equal sets are one from here.
2. Documents that meet in a band compare signatures: the share of equal low bits, corrected for
   those equal by chance, estimates the similarity of the sets.  Each band bucket hands on a tree of
   links over the documents that may be similar, never its pairs.
3. The connected clusters of those links hold every pair to be judged.  Their members' full sets
   meet in blocks of bounded size, and exact intersections decide which documents are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchback.llm.components import components
from touchback.llm.words import Words, mix, slices, split_words
from touchback.session import checkpoint_root

HASHES, BITS, BAND_ROWS = 96, 4, 4
# How far the estimate of a pair at the link threshold may fall short: over five deviations.
MARGIN = 0.25
# Documents whose full sets one task compares at once.
BLOCK = 2000
# Members of a band bucket that one task compares; larger buckets are first split by document.
BUCKET = 20_000

_SEEDS = np.random.default_rng(85).integers(1, 2**63, HASHES, dtype=np.uint64) | np.uint64(1)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one text after another, and their bounds.

    A text with fewer words than ``size`` has its whole sequence as the only shingle.
    """
    n, text = len(words.hash), words.text_of()
    full = max(0, n - size + 1)
    shingles = np.zeros(full, np.uint64)
    for i in range(size):
        shingles = mix(shingles + words.hash[i:i + full])
    whole = text[:full] == text[n - full:]
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    single = np.array([_sequence(words.hash[a:b]) for a, b in
                       zip(words.first[short], words.first[short + 1], strict=True)], np.uint64)
    owner = np.r_[text[:full][whole], short]
    values = np.r_[shingles[whole], single]
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.r_[True, (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])][:len(owner)]
    return values[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def _sequence(hashes: np.ndarray) -> np.uint64:
    value = np.full(1, len(hashes), np.uint64)
    for h in hashes:
        value = mix(value + h)
    return value[0]


def sign(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed low bits, band keys and a digest of each (non-empty) set."""
    starts = bounds[:-1]
    minima = np.stack([np.minimum.reduceat(values * seed, starts) for seed in _SEEDS], 1)
    low = (minima & np.uint64(2**BITS - 1)).astype(np.uint8)
    packed = low[:, ::2] << np.uint8(BITS) | low[:, 1::2]
    bands = np.zeros((len(minima), HASHES // BAND_ROWS), np.uint64)
    for i in range(BAND_ROWS):
        bands = mix(bands + minima[:, i::BAND_ROWS] + np.uint64(i))
    bands = mix(bands + np.arange(bands.shape[1], dtype=np.uint64))
    digest = np.stack([np.add.reduceat(mix(values + np.uint64(i)), starts) for i in (11, 23)], 1)
    return packed, bands.view(np.int64), digest


def estimates(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of one packed signature and many (4-bit values, two a byte)."""
    differ = one ^ many
    equal = ((differ & 15) == 0).sum(1) + ((differ & 240) == 0).sum(1)
    chance = 2.0**-BITS
    return (equal / HASHES - chance) / (1 - chance)


def candidate_tree(packed: np.ndarray, least: float) -> list[tuple[int, int]]:
    """A tree of links over the documents of a bucket whose estimates reach ``least``.

    Each leader in turn is compared with all documents left.  Those very close to it leave with
    it: whatever is similar to them is nearly as similar to the leader, so the lower bound for a
    link still connects it.
    """
    close = 1 - (1 - least) / 4
    links, label, rest = [], np.arange(len(packed)), np.arange(len(packed))
    while len(rest) > 1:
        leader, rest = rest[0], rest[1:]
        found = estimates(packed[leader], packed[rest])
        for other in np.unique(label[rest[found >= least - (1 - close)]]):
            if other != label[leader]:
                links.append((int(leader), int(other)))
                label[label == other] = label[leader]
        rest = rest[found < close]
    return links


def linked_tree(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A tree over the sets whose intersection is at least ``percent`` % of their union."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, spread = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = spread[token] > 1
    owner, token = owner[shared], np.unique(token[shared], return_inverse=True)[1]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    common = np.zeros((len(sets), len(sets)), np.float32)  # exact: counts stay below 2**24
    width = 4096
    for first in range(0, int(token[-1]) + 1 if len(token) else 0, width):
        a, b = np.searchsorted(token, [first, first + width])
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], token[a:b] - first] = 1
        common += held @ held.T
    links, waiting = [], np.ones(len(sets), bool)
    for root in range(len(sets)):
        if not waiting[root]:
            continue
        waiting[root], todo = False, [root]
        while todo:
            at = todo.pop()
            same = common[at].astype(np.int64)
            found = np.flatnonzero(waiting & (100 * same >= percent * (sizes + sizes[at] - same)))
            waiting[found] = False
            todo += found.tolist()
            links += [(root, int(i)) for i in found]
    return links


def _deal(rows: DataFrame, group: str, block: int) -> DataFrame:
    """Deal each group (of ``members`` rows) to tasks of at most two blocks, so that all pairs meet."""
    blocks = F.ceil(F.col("members") / block).cast("int")
    own = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    tasks = F.expr("transform(sequence(0, blocks - 1), x -> least(own, x) * blocks + greatest(own, x))")
    return (rows.withColumn("blocks", blocks).withColumn("own", own)
            .withColumn("task", F.explode(tasks)).drop("blocks", "own", "members")
            .repartition(group, "task").sortWithinPartitions(group, "task", "doc"))


def _groups(batches: Iterator[pa.RecordBatch], group: str) -> Iterator[pa.Table]:
    """The rows of each (``group``, task), from batches sorted by both."""
    held: list[pa.RecordBatch] = []
    key = None
    for batch in batches:
        values, task = (batch[c].to_numpy(zero_copy_only=False) for c in (group, "task"))
        if not len(values):
            continue
        cuts = np.flatnonzero((values[1:] != values[:-1]) | (task[1:] != task[:-1])) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(values)], strict=True):
            if held and key != (values[a], task[a]):
                yield pa.Table.from_batches(held)
                held = []
            key = (values[a], task[a])
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _edges(links: list[tuple[int, int]], docs: pa.ChunkedArray) -> pa.RecordBatch:
    a, b = (docs.combine_chunks().take(pa.array([x[i] for x in links], pa.int64())) for i in (0, 1))
    return pa.record_batch({"a": a, "b": b})


def duplicate_groups(documents: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 5,
                     percent: int = 80) -> DataFrame:
    """Groups of documents linked by ``percent`` % or more common shingles, directly or in steps.

    Words are compared with A-Z folded to lower case.  Returns one row per document: key,
    ``n_shingles``, ``component_id`` (the smallest key of its group) and ``kept`` (true for that
    document).  A text that is null or without words has no shingles and is alone in its group.
    Keys should be unique and not null; repeated rows fall into one group.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    rows = documents.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    least = percent / 100 - MARGIN

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, bounds in slices(batch["text"]):
                values, ends = shingle_sets(split_words(data, bounds, lower=True), shingle)
                some = np.flatnonzero(np.diff(ends))
                packed, bands, digest = sign(values, np.r_[ends[some], ends[-1]]) if len(some) else (
                    np.zeros((0, HASHES // 2), np.uint8), np.zeros((0, 1), np.int64), np.zeros((0, 2), np.uint64))
                place = np.full(stop - row, -1)
                place[some] = np.arange(len(some))
                place = pa.array(place, mask=place < 0)
                yield pa.record_batch({
                    "doc": batch["doc"].slice(row, stop - row), "n_shingles": pa.array(np.diff(ends)),
                    "digest": pa.array([d.tobytes() for d in digest], pa.binary()).take(place),
                    "packed": pa.array([p.tobytes() for p in packed], pa.binary()).take(place),
                    "bands": pa.array(list(bands), pa.list_(pa.int64())).take(place)})

    signed = rows.mapInArrow(signatures, f"doc {kind}, n_shingles long, digest binary, packed binary, "
                                         "bands array<long>").checkpoint()
    # Documents with equal sets stand behind the smallest of them.
    equal = signed.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc").alias("first"))
    first = signed.join(equal, (signed["digest"] == equal["digest"]) & (signed["doc"] == equal["first"]),
                        "left_semi")

    banded = first.select("doc", "packed", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.count("*").alias("members")).filter("members > 1")

    def compare_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, "band"):
            packed = np.frombuffer(b"".join(group["packed"].to_pylist()), np.uint8)
            yield _edges(candidate_tree(packed.reshape(len(group), -1), least), group["doc"])

    maybe = _deal(banded.join(buckets, "band"), "band", BUCKET).mapInArrow(
        compare_signatures, f"a {kind}, b {kind}")
    clusters = components(maybe)
    sizes = clusters.groupBy("component").agg(F.count("*").alias("members"))
    members = clusters.join(sizes, "component").withColumnRenamed("node", "doc")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, bounds in slices(batch["text"]):
                values, ends = shingle_sets(split_words(data, bounds, lower=True), shingle)
                yield pa.record_batch({
                    **{c: batch[c].slice(row, stop - row) for c in ("doc", "component", "members")},
                    "shingles": pa.array([values[a:b].tobytes() for a, b in
                                          zip(ends[:-1], ends[1:], strict=True)], pa.binary())})

    def compare_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, "component"):
            sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
            yield _edges(linked_tree(sets, percent), group["doc"])

    held = rows.join(members, "doc").select("doc", "text", "component", "members").mapInArrow(
        full_sets, f"doc {kind}, component {kind}, members long, shingles binary")
    links = _deal(held, "component", BLOCK).mapInArrow(compare_sets, f"a {kind}, b {kind}")
    linked = components(links).withColumnRenamed("node", "first")

    found = (signed.select("doc", "n_shingles", "digest").join(equal, "digest", "left")
             .join(linked, "first", "left")
             .select("doc", "n_shingles", F.coalesce("component", "first", "doc").alias("component_id")))
    return found.select(F.col("doc").alias(key), "n_shingles", "component_id",
                        F.col("doc").eqNullSafe(F.col("component_id")).alias("kept"))
