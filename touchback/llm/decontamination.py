"""Benchmark passages in documents, found by latent semantic retrieval.

Documents are read as overlapping passages of ``2 * BLOCK`` words, weighted by TF-IDF over the
benchmark's vocabulary.  A randomised singular value decomposition, summed up over the whole corpus
in one distributed pass, gives the latent space in which passages near a part of a benchmark item
are looked up; parts are no longer than passages, so long items are found as well as short ones.
For each candidate the longest common subsequence of words, and the item's closing
words (its answer), decide whether the document holds the item or a paraphrase of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchback.llm.words import Words, slices, split_words

BLOCK = 16
RANK = 96
# Terms in a larger share of all blocks than this tell passages apart too little to be looked at;
# in a small corpus a share means little, so it takes this many blocks as well.
COMMON, COMMON_BLOCKS = 0.005, 100
LEAST_COSINE = 0.35
LEAST_COVER = 0.35  # of the latent weight of an item's part that a passage must show
PARTS_AT_ONCE = 64  # looked up together, which bounds memory
MARKS = 512  # bits that stand for the terms of a block when candidates are sifted
COPIED, PARAPHRASED = 0.75, 0.5  # shares of an item's words found in order; the lower needs the answer


@dataclass
class Items:
    """Benchmark items as word hashes, and the sorted vocabulary they make up."""

    ids: list
    words: list[np.ndarray]
    vocabulary: np.ndarray

    @classmethod
    def read(cls, benchmark: DataFrame, text: str, key: str) -> Items:
        """The benchmark is the set of questions asked of the corpus; it has to fit one machine."""
        rows = benchmark.select(key, text).filter(F.col(text).isNotNull()).dropDuplicates([text]).orderBy(key).collect()
        _, bounds, data = pa.array([r[1] for r in rows], pa.large_string()).buffers()
        words = split_words(np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8),
                            np.frombuffer(bounds, np.int64)[:len(rows) + 1], lower=True)
        own = [words.hash[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        some = [i for i, w in enumerate(own) if len(w)]
        return cls([rows[i][0] for i in some], [own[i] for i in some], np.unique(words.hash))

    def parts(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """The items cut evenly into parts of at most a passage's length: item and words of each."""
        cut = [np.array_split(w, -(-len(w) // (2 * BLOCK))) for w in self.words]
        return np.repeat(np.arange(len(cut)), [len(c) for c in cut]), [part for c in cut for part in c]


def known_terms(words: Words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of words: first block of each text (and the end), then block, term and place of known words."""
    blocks = np.r_[0, np.cumsum(-(-np.diff(words.first) // BLOCK))]
    text = words.text_of()
    term = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[term] == words.hash)
    return blocks, blocks[text[known]] + (known - words.first[text[known]]) // BLOCK, term[known], known


def passages(blocks: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Sums over each block and the next of the same text."""
    joined = sums.copy()
    follows = np.ones(len(sums), bool)
    follows[blocks[1:][np.diff(blocks) > 0] - 1] = False
    at = np.flatnonzero(follows)
    joined[at] += sums[at + 1]
    return joined


def block_sums(block: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros((n, *values.shape[1:]), values.dtype)
    if len(block):
        starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
        out[block[starts]] = np.add.reduceat(values, starts)
    return out


def term_weights(texts: DataFrame, items: Items, parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The vocabulary's telling terms and their inverse frequencies over all blocks of the corpus.

    Common terms are left out, but never the rarer half of the terms of an item's part: an item that
    much of the corpus repeats makes its terms common and still has to be found.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(len(items.vocabulary) + 1, np.int64), 0
        for batch in batches:
            for _, _, data, bounds in slices(batch["text"]):
                blocks, block, term, _ = known_terms(split_words(data, bounds, lower=True), items.vocabulary)
                once = np.unique(block * len(found) + term) % len(found)
                found += np.bincount(once, minlength=len(found))
                total += blocks[-1]
        found[-1] = total
        yield pa.record_batch({"term": pa.array(np.arange(len(found))), "n": pa.array(found)})

    counts = texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).toPandas()
    n = np.zeros(len(items.vocabulary) + 1)
    n[counts.iloc[:, 0]] = counts.iloc[:, 1]
    telling = n[:-1] <= max(COMMON_BLOCKS, COMMON * n[-1])
    for words in parts:
        own = np.searchsorted(items.vocabulary, np.unique(words))
        telling[own[np.argsort(n[own], kind="stable")[:-(-len(own) // 2)]]] = True
    return items.vocabulary[telling], np.log((2 + n[-1]) / (1 + n[:-1]))[telling]


def latent_space(texts: DataFrame, vocabulary: np.ndarray, weights: np.ndarray, rank: int = RANK) -> np.ndarray:
    """Leading right singular vectors (terms x rank) of the corpus's passage-by-term matrix A.

    One pass sums up A'A times a random matrix; the result spans the space and, set against the
    random matrix itself, also yields the singular values.
    """
    size = len(weights)
    rank = min(rank, size)
    width = min(size, rank + 8)
    random = np.random.default_rng(7).standard_normal((size, width))
    names = [f"y{i}" for i in range(width)]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, weighted = np.zeros((size, width)), (random * weights[:, None]).astype(np.float32)
        for batch in batches:
            for _, _, data, bounds in slices(batch["text"]):
                blocks, block, term, _ = known_terms(split_words(data, bounds, lower=True), vocabulary)
                if not len(block):
                    continue
                product = passages(blocks, block_sums(block, weighted[term], blocks[-1]))
                length = passages(blocks, block_sums(block, weights[term]**2, blocks[-1]))
                product /= np.maximum(1e-9, length)[:, None].astype(np.float32)
                both = product.copy()  # each block is in its own passage and in the one before
                both[1:] += np.where(np.isin(np.arange(1, len(both)), blocks)[:, None], 0, product[:-1])
                order = np.argsort(term, kind="stable")
                starts = np.flatnonzero(np.r_[True, np.diff(term[order]) > 0])
                total[term[order][starts]] += np.add.reduceat(both[block[order]], starts)
        total *= weights[:, None]
        some = np.flatnonzero(total.any(1))
        yield pa.record_batch({"term": pa.array(some), **{c: pa.array(total[some, i]) for i, c in enumerate(names)}})

    sums = (texts.mapInArrow(multiply, "term long, " + ", ".join(f"{c} double" for c in names))
            .groupBy("term").agg(*[F.sum(c).alias(c) for c in names]).toPandas())
    product = np.zeros((size, width))
    product[sums["term"]] = sums[names]
    basis, _ = np.linalg.qr(product)
    inner = basis.T @ product
    small = inner @ np.linalg.pinv(random.T @ product, rcond=1e-10) @ inner.T
    values, vectors = np.linalg.eigh((small + small.T) / 2)
    return basis @ vectors[:, np.argsort(-values)[:rank]]


def common_subsequence(places: dict[int, int], size: int, words: list[int], least: float = 0) -> int:
    """Length of the longest common subsequence; ``places`` has a bit for each place of a word.

    0 if too few of the words occur at all for ``least`` of them to be in order.
    """
    known = [places[word] for word in words if word in places]
    if len(known) < least:
        return 0
    everything = (1 << size) - 1
    row = everything
    for place in known:
        if hit := place & row:
            row = ((row + hit) | (row - hit)) & everything
    return size - row.bit_count()


def _places(words: np.ndarray) -> dict[int, int]:
    places: dict[int, int] = {}
    for i, word in enumerate(words.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    return places


def _marks(owner: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
    """One bit field per owner, with a bit set for each of its terms; terms may share a bit."""
    flags = np.zeros((n, MARKS), bool)
    flags[owner, term % MARKS] = True
    return np.packbits(flags, axis=1).view(np.uint64)


def _any_of(marks: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Bits set in any of ``marks[start:end]``, for many ranges at once."""
    found = np.zeros((len(start), marks.shape[1]), np.uint64)
    level = np.frexp(end - start)[1] - 1  # two runs of 2 ** level cover the range
    for power in range(level.max(initial=-1) + 1):
        some = np.flatnonzero(level == power)
        found[some] = marks[start[some]] | marks[end[some] - (1 << power)]
        marks = marks[:-(1 << power)] | marks[1 << power:]
    return found


def _nearest(vectors: np.ndarray, latent: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Candidate pairs of passages and parts of items, with their cosine.

    A passage can show no more of a part than its own length allows, so with the parts in order of
    length, passages too short for the first of a group are not compared with the group.
    """
    own = np.linalg.norm(vectors, axis=1)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
    by_length = np.argsort(lengths, kind="stable")
    for first in range(0, len(by_length), PARTS_AT_ONCE):
        part = by_length[first:first + PARTS_AT_ONCE]
        size = lengths[part]
        passage = np.flatnonzero(own >= 0.999 * LEAST_COVER * size[0])  # leaves room for rounding
        product = vectors[passage] @ latent[part].T
        at, i = np.nonzero(product >= LEAST_COVER * size**2)
        cosine = product[at, i] / (own[passage[at]] * size[i])
        near = cosine >= LEAST_COSINE
        found.append((passage[at[near]], part[i[near]], cosine[near]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def find_contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
                       item_text: str = "text", item_key: str = "item_id") -> DataFrame:
    """Pairs of documents and benchmark items they hold, whole or as a paraphrase.

    Columns: the two keys, ``cosine`` of the best passage and a part of the item in latent space, ``common`` (share of the
    item's words found in order) and ``answer`` (whether its closing words are among them).  Items of
    equal text count once, under the smallest key; null or empty texts match nothing.
    """
    items = Items.read(benchmark, item_text, item_key)
    rows = documents.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    doc, item = rows.schema["doc"].dataType, benchmark.schema[item_key].dataType
    shape = f"doc {doc.simpleString()}, item {item.simpleString()}, cosine double, common double, answer boolean"
    names = {"doc": key, "item": item_key}
    if not items.ids:
        return documents.sparkSession.createDataFrame([], shape).withColumnsRenamed(names)
    item_of, parts = items.parts()
    vocabulary, weights = term_weights(rows.select("text"), items, parts)
    space = latent_space(rows.select("text"), vocabulary, weights) * weights[:, None]
    space = space.astype(np.float32)
    latent = np.stack([space[np.searchsorted(vocabulary, w[np.isin(w, vocabulary)])].sum(0) for w in parts])
    lengths = np.maximum(1e-9, np.linalg.norm(latent, axis=1))
    reach = np.linalg.norm(space, axis=1)

    sizes = np.array([len(w) for w in items.words])
    marked = _marks(np.repeat(np.arange(len(sizes)), sizes),
                    np.searchsorted(items.vocabulary, np.concatenate(items.words)), len(sizes))
    repeats = sizes - np.bitwise_count(marked).sum(axis=1)
    telling = np.full(len(items.vocabulary), -1)
    telling[np.searchsorted(items.vocabulary, vocabulary)] = np.arange(len(vocabulary))

    def candidates(blocks: np.ndarray, asked_block: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, ...]:
        """Passage, item and cosine of pairs near each other in latent space that share enough words.

        An item's words that have no mark in the blocks around the passage are not there, so pairs
        with too few marks in common cannot hold the item.
        """
        term = telling[asked]
        block, term = asked_block[term >= 0], term[term >= 0]
        # Passages whose terms could not add up to what the shortest part asks need no vector.
        able = passages(blocks, block_sums(block, reach[term], blocks[-1])) >= 0.999 * LEAST_COVER * lengths.min()
        able[1:] |= able[:-1]  # a passage is its block and the next
        block, term = block[able[block]], term[able[block]]
        at, part, cosine = _nearest(passages(blocks, block_sums(block, space[term], blocks[-1])), latent, lengths)
        # A passage can be near several parts of an item; the nearest counts.
        pair = at * len(sizes) + item_of[part]
        order = np.lexsort((-cosine, pair))
        order = order[np.r_[True, np.diff(pair[order]) > 0][:len(order)]]
        (at, i), cosine = np.divmod(pair[order], len(sizes)), cosine[order]
        own = np.searchsorted(blocks, at, "right") - 1
        around = -(-sizes[i] // BLOCK)
        there = _any_of(_marks(asked_block, asked, blocks[-1]), np.maximum(blocks[own], at - around),
                        np.minimum(blocks[own + 1], at + 2 + around))
        enough = np.bitwise_count(there & marked[i]).sum(axis=1) + repeats[i] >= PARAPHRASED * sizes[i]
        return at[enough], i[enough], cosine[enough], own[enough]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = [_places(w) for w in items.words]
        answers = [_places(w[-max(3, len(w) // 5):]) for w in items.words]
        for batch in batches:
            found: dict[tuple[int, int], tuple[float, float, bool]] = {}
            for row, _, data, bounds in slices(batch["text"]):
                words = split_words(data, bounds, lower=True)
                # Only words that some item has can be in common.
                blocks, asked_block, asked, place = known_terms(words, items.vocabulary)
                at, item, cosines, texts = candidates(blocks, asked_block, asked)
                start = words.first[texts] + (at - blocks[texts]) * BLOCK
                begin = np.searchsorted(place, np.maximum(words.first[texts], start - sizes[item]))
                end = np.searchsorted(place, np.minimum(words.first[texts + 1], start + 2 * BLOCK + sizes[item]))
                for own, i, cosine, a, b in zip(*(x.tolist() for x in (texts, item, cosines, begin, end)), strict=True):
                    pair, size = (row + own, i), len(items.words[i])
                    if found.get(pair, (0.0, 0.0, False))[1:] == (1.0, True):  # no passage can show more
                        found[pair] = max(cosine, found[pair][0]), 1.0, True
                        continue
                    near = items.vocabulary[asked[a:b]].tolist()
                    common = common_subsequence(places[i], size, near, PARAPHRASED * size) / size
                    if common < PARAPHRASED:
                        continue
                    ending = min(size, max(3, size // 5))
                    answer = common_subsequence(answers[i], ending, near) == ending
                    if common >= COPIED or answer:
                        found[pair] = max(found.get(pair, (0.0, 0.0, False)), (cosine, common, answer),
                                          key=lambda x: (x[1], x[2], x[0]))
            yield pa.record_batch({
                "doc": batch["doc"].take(pa.array([d for d, _ in found], pa.int64())),
                "item": pa.array([items.ids[i] for _, i in found]).cast(pa.string()),
                "cosine": pa.array([x[0] for x in found.values()], pa.float64()),
                "common": pa.array([x[1] for x in found.values()], pa.float64()),
                "answer": pa.array([x[2] for x in found.values()], pa.bool_())})

    pairs = rows.mapInArrow(search, shape.replace(f"item {item.simpleString()}", "item string"))
    return pairs.withColumn("item", F.col("item").cast(item)).withColumnsRenamed(names)
