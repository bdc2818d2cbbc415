"""Exact BPE encoding by speculation, and decoding, for tokenizers that mark word ends.

Words are first cut greedily into the longest tokens.  A cut is the BPE result exactly if every two
neighbouring tokens would also stand side by side when encoded alone, which a table of the merges
tells for all pairs of many words at once.  Only words that fail are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEVER = np.iinfo(np.int64).max
# Words whose tokens a worker remembers; beyond it the memory starts anew.
REMEMBERED = 200_000
ROWS = 256       # texts worked on at once, which bounds the words and tokens held
WORD_END = 256  # added to the last byte of a word


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in sorted ``keys``, and which of them are there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _ranges(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each size in turn."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class WordEncoder:
    """Encodes texts with the vocabulary and merges of a tokenizer file.

    Letters, digits and combining marks are those of the Unicode version that Python and the
    ``regex`` package know; a library built for another version differs on characters new since.
    """

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        model, normal = parts["model"], parts["normalizer"] or {}
        kinds = [n["type"] for n in normal.get("normalizers", [])]
        split, *levels = parts["pre_tokenizer"].get("pretokenizers", [{}])
        if (model["type"] != "BPE" or not model["end_of_word_suffix"] or model.get("ignore_merges")
                or kinds != ["NFC", "Replace", "Lowercase"] or not split.get("invert")
                or split["behavior"] != "Removed" or [x["type"] for x in levels] != ["ByteLevel"]):
            raise ValueError("not a lower-casing BPE tokenizer with word ends")
        added = parts["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in added):
            raise ValueError("special tokens that take in neighbouring text are not supported")
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in added}
        strings = sorted(self.special, key=len, reverse=True)
        self.parts = regex.compile("(" + "|".join(map(regex.escape, strings)) + ")") if strings else None
        self.words = regex.compile(split["pattern"]["Regex"])

        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.size = max(vocab.values()) + 1
        shown = _byte_characters()
        self.symbols = np.array([vocab[c + end] for end in ("", suffix) for c in shown], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.left = np.array([vocab[a] for a, _ in pairs], np.int64)
        self.right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        keys = self.left * self.size + self.right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.ranks = dict(zip(keys.tolist(), range(len(keys)), strict=True))
        self.merges = self.merged.tolist()
        # The merge that makes each token; single symbols have none.
        self.made_by = np.full(self.size, -1, np.int64)
        self.made_by[self.merged] = np.arange(len(pairs))
        if len(np.unique(self.merged)) < len(pairs):
            raise ValueError("a token that two merges make is not supported")
        self._edges()
        self._trie()
        self.known: dict[str, bytes] = {}

    def _edges(self) -> None:
        """For each token, the tokens that stood at its left and right edge while it was merged.

        ``until`` is the rank of the merge that ended each of them; the token itself never ends.
        """
        self.edge = {}
        for side, child in (("left", self.left), ("right", self.right)):
            owner = token = np.arange(self.size)
            until = np.full(self.size, NEVER)
            owners, tokens, ends = [owner], [token], [until]
            while len(owner):
                made = self.made_by[token]
                owner, made = owner[made >= 0], made[made >= 0]
                token, until = child[made], made
                owners, tokens, ends = [*owners, owner], [*tokens, token], [*ends, until]
            owner, token, until = map(np.concatenate, (owners, tokens, ends))
            by_owner = np.argsort(owner, kind="stable")
            sizes = np.bincount(owner, minlength=self.size)
            self.edge[side] = np.cumsum(sizes) - sizes, sizes, token[by_owner], until[by_owner]

    def compatible(self, first: np.ndarray, second: np.ndarray, whole: bool = True) -> np.ndarray:
        """Whether each two tokens stay apart when their texts are encoded as one.

        They do unless some token at the right edge of the first would have merged with one at the
        left edge of the second before either was merged into its own token; of equal merges the
        one further left comes first.  Without ``whole``, merging the two tokens themselves is fine.
        """
        start_a, size_a, token_a, until_a = self.edge["right"]
        start_b, size_b, token_b, until_b = self.edge["left"]
        count = size_a[first] * size_b[second]
        pair = np.repeat(np.arange(len(first)), count)
        nth = _ranges(count)
        a = start_a[first[pair]] + nth // size_b[second[pair]]
        b = start_b[second[pair]] + nth % size_b[second[pair]]
        at, found = _lookup(self.keys, token_a[a] * self.size + token_b[b])
        rank = self.order[at]
        early = found & (rank < until_a[a]) & (rank <= until_b[b])
        if not whole:
            early &= (until_a[a] < NEVER) | (until_b[b] < NEVER)
        return np.bincount(pair[early], minlength=len(first)) == 0

    def _trie(self) -> None:
        """Prefix tree of all tokens that their own text is encoded to, as one sorted key array."""
        sound = np.ones(self.size, bool)
        alone = self.compatible(self.left, self.right, whole=False)
        texts: dict[int, tuple[int, ...]] = {int(t): (s,) for s, t in enumerate(self.symbols)}
        edges: dict[int, int] = {}
        accept = [-1]
        for rank in range(-len(self.symbols), len(self.merged)):
            if rank < 0:
                token = int(self.symbols[rank])
            else:
                token, a, b = int(self.merged[rank]), int(self.left[rank]), int(self.right[rank])
                texts[token] = texts[a] + texts[b]
                sound[token] = alone[rank] and sound[a] and sound[b]
            if not sound[token]:
                continue
            node = 0
            for symbol in texts[token]:
                node = edges.setdefault(node * 512 + symbol, len(accept))
                if node == len(accept):
                    accept.append(-1)
            accept[node] = token
        self.steps = np.array(sorted(edges), np.int64)
        self.nodes = np.array([edges[k] for k in self.steps.tolist()], np.int64)
        self.accept = np.array(accept, np.int64)

    def longest(self, symbols: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Longest token that starts at each place and stays before ``end``, and its length."""
        token, length = self.symbols[symbols], np.ones(len(symbols), np.int64)
        place, node, depth = np.arange(len(symbols)), np.zeros(len(symbols), np.int64), 0
        while len(place):
            at, found = _lookup(self.steps, node * 512 + symbols[place + depth])
            place, node, depth = place[found], self.nodes[at[found]], depth + 1
            whole = self.accept[node] >= 0
            token[place[whole]] = self.accept[node[whole]]
            length[place[whole]] = depth
            more = place + depth < end[place]
            place, node = place[more], node[more]
        return token, length

    def merge(self, token: list[int]) -> list[int]:
        """Merge the symbols of one word exactly: lowest rank first, of equal ones the leftmost."""
        size, ranks, merged = self.size, self.ranks, self.merges
        last = len(token)
        after = list(range(1, last + 1))
        before = list(range(-1, last - 1))
        queue = [(ranks[pair], place, pair) for place, pair in enumerate(
            [a * size + b for a, b in zip(token, token[1:])]) if pair in ranks]
        heapq.heapify(queue)
        while queue:
            rank, place, pair = heapq.heappop(queue)
            follower = after[place]
            if follower == last or token[place] * size + token[follower] != pair:
                continue  # one of the two has been merged since
            token[place], token[follower] = merged[rank], -1
            after[place] = right = after[follower]
            left = before[place]
            if right < last:
                before[right] = place
                pair = token[place] * size + token[right]
                if pair in ranks:
                    heapq.heappush(queue, (ranks[pair], place, pair))
            if left >= 0:
                pair = token[left] * size + token[place]
                if pair in ranks:
                    heapq.heappush(queue, (ranks[pair], left, pair))
        return [t for t in token if t >= 0]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of each word, which must not be empty."""
        raw = [w.encode() for w in words]
        sizes = np.array([len(w) for w in raw])
        ends = np.cumsum(sizes)
        symbols = np.frombuffer(b"".join(raw), np.uint8).astype(np.int64)
        symbols[ends - 1] += WORD_END
        token, length = self.longest(symbols, np.repeat(ends, sizes))
        # Follow the cuts from each word's start; jumps double, so long words take few rounds.
        cut = np.zeros(len(symbols) + 1, bool)
        cut[ends - sizes] = True
        jump = np.r_[np.arange(len(symbols)) + length, len(symbols)]
        jump[jump == np.r_[np.repeat(ends, sizes), 0]] = len(symbols)
        while (jump < len(symbols)).any():
            cut[jump[cut]] = True
            jump = jump[jump]
        cut[-1] = False
        at = np.flatnonzero(cut)
        owner = np.repeat(np.arange(len(words)), sizes)[at]
        ids = token[at]
        pair = np.flatnonzero(owner[:-1] == owner[1:])
        kinds, which = np.unique(ids[pair] * self.size + ids[pair + 1], return_inverse=True)
        fine = self.compatible(kinds // self.size, kinds % self.size)[which]
        wrong = set(owner[pair[~fine]].tolist())
        bounds = np.searchsorted(owner, np.arange(len(words) + 1)).tolist()
        packed = ids.astype("<u4").tobytes()
        single, starts = self.symbols[symbols].tolist(), (ends - sizes).tolist()
        return [array("I", self.merge(single[starts[i]:starts[i] + sizes[i]])).tobytes() if i in wrong
                else packed[4 * bounds[i]:4 * bounds[i + 1]] for i in range(len(words))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text; special strings inside a text become their own token."""
        split = []
        for text in texts:
            pieces = self.parts.split(text) if self.parts else [text]
            split.append([])
            for i, piece in enumerate(pieces):
                if i % 2:
                    split[-1].append(piece)
                else:  # a capital sigma becomes the same letter wherever it stands
                    piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
                    split[-1] += self.words.findall(piece)
        if len(self.known) > REMEMBERED:
            self.known = {}
        if not self.known:
            self.known.update(self.special)
        fresh = list(set().union(*split).difference(self.known))
        if fresh:
            self.known.update(zip(fresh, self.encode_words(fresh), strict=True))
        known = self.known.__getitem__
        return [b"".join(map(known, words)) for words in split]


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> WordEncoder:
    """The worker's encoder, which keeps the words it has met from one task to the next."""
    return WordEncoder(definition)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(documents: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, ``n_tokens`` and ``ids``, the token ids as packed 32-bit integers.

    ``ids`` is little-endian and unsigned, as token files for training are.  ``tokenizer`` is the
    path of a tokenizer file, which the driver reads; its text (a few MB) travels with the task.
    A null text counts as empty: no tokens.
    """
    definition = _read(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(definition)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                yield pa.record_batch({"key": part["key"], "ids": pa.array(
                    encoder.encode([x or "" for x in part["text"].to_pylist()]), pa.binary())})

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"key {kind}, ids binary").select(
        F.col("key").alias(key), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


def decode_ids(encoded: DataFrame, tokenizer: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``: the tokens of packed ``ids``, joined by blanks, as the tokenizer file asks.

    Ids outside the vocabulary are left out; null ids decode to an empty text.
    """
    parts = json.loads(_read(tokenizer))
    if parts["decoder"]:
        raise ValueError("only tokenizers without a decoder of their own are supported")
    names = {**parts["model"]["vocab"], **{t["content"]: t["id"] for t in parts["added_tokens"]}}
    names = {i: name for name, i in names.items()}
    known = np.array(sorted(names), np.uint32)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array([names.get(i) for i in range(max(names) + 1)], pa.large_string())
        blank = pa.scalar(" ", pa.large_string())
        for part in (batch.slice(start, ROWS) for batch in batches for start in range(0, len(batch), ROWS)):
            packed = [x or b"" for x in part["ids"].to_pylist()]
            found = np.frombuffer(b"".join(packed), "<u4")
            real = np.isin(found, known)
            bounds = np.r_[0, np.cumsum(real)][np.cumsum([0, *(len(x) // 4 for x in packed)])]
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), tokens.take(pa.array(found[real])))
            yield pa.record_batch({"row": part["row"], "decoded": pc.binary_join(lists, blank).cast(pa.string())})

    rows = encoded.select(F.struct("*").alias("row"), F.col(ids).alias("ids"))
    kind = rows.schema["row"].dataType.simpleString()
    kept = [F.col("row")[name].alias(name) for name in encoded.columns if name != "decoded"]
    return rows.mapInArrow(decode, f"row {kind}, decoded string").select(*kept, "decoded")
