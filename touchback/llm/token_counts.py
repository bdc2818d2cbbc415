"""Exact token counts of byte-level BPE tokenizers by rank-synchronous array merging.

Pre-tokens are held as one ragged array of symbols.  In each round every pre-token applies its
own lowest-rank pair, at all places at once; when no pair has a rank, the symbols left are its
tokens.  Only pre-tokens that a worker has not met before are merged.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The published split pattern of byte-level BPE.  The white space class is spelled out because
# Python's \s also holds the separators U+001C to U+001F, which the tokenizer files' does not.
_S = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + _S + r"\p{L}\p{N}]+|["
    + _S + r"]+(?![^" + _S + r"])|[" + _S + r"]+")
NO_RANK = np.iinfo(np.int32).max
# Pre-tokens whose counts a worker remembers; beyond it the memory starts anew.
REMEMBERED = 400_000


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class BytePairCounter:
    """Counts tokens with the merges and special strings of a tokenizer file."""

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        model, split = parts["model"], parts["pre_tokenizer"]
        if (model["type"] != "BPE" or parts["normalizer"] or split["type"] != "ByteLevel"
                or split["add_prefix_space"] or not split.get("use_regex", True)
                or model.get("ignore_merges")):
            raise ValueError("not a plain byte-level BPE tokenizer")
        added = parts["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("special tokens that take in neighbouring text are not supported")
        strings = sorted((t["content"] for t in added), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, strings))) if strings else None
        vocab = model["vocab"]
        self.byte_ids = np.array([vocab[s] for s in _byte_symbols()], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.base = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.base + vocab[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.order]
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.known: dict[str, int] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], NO_RANK)

    def merge(self, words: list[bytes]) -> np.ndarray:
        """Number of symbols left in each non-empty word."""
        sizes = np.array([len(w) for w in words])
        left = np.zeros(len(words), np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        rank = np.full(len(symbols), NO_RANK, np.int32)
        pair = np.flatnonzero(owner[:-1] == owner[1:])
        rank[pair] = self.ranks(symbols[pair], symbols[pair + 1])
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(symbols)])
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == NO_RANK
            left[owner[starts[done]]] = sizes[done]
            going = np.repeat(~done, sizes)
            hit = going & (rank == np.repeat(lowest, sizes))
            # In a run such as "aaaa" every second place merges, from the left.
            at = np.flatnonzero(hit)
            run = np.flatnonzero(np.r_[True, np.diff(at) != 1][:len(at)])
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            stale = np.zeros(len(symbols) + 1, bool)
            stale[at] = stale[at - 1] = True  # -1 falls on the spare last place
            going[at + 1] = False
            stale = stale[:-1][going]
            symbols, owner, rank = symbols[going], owner[going], rank[going]
            stale = np.flatnonzero(stale)
            rank[stale] = NO_RANK
            stale = stale[stale < len(symbols) - 1]
            stale = stale[owner[stale] == owner[stale + 1]]
            rank[stale] = self.ranks(symbols[stale], symbols[stale + 1])
        return left

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; special strings inside a text count as one token each."""
        totals, split = [], []
        for text in texts:
            pieces = self.special.split(text) if self.special else [text]
            totals.append(len(pieces) - 1)
            split.append([w for piece in pieces for w in SPLIT.findall(piece)])
        if len(self.known) > REMEMBERED:
            self.known = {}
        fresh = list(set().union(*split).difference(self.known))
        if fresh:
            self.known.update(zip(fresh, self.merge([w.encode() for w in fresh]).tolist(), strict=True))
        known = self.known.__getitem__
        return [n + sum(map(known, words)) for n, words in zip(totals, split, strict=True)]


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 1024, text: str = "text",
                 key: str = "doc_id") -> DataFrame:
    """One row per document: key, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``tokenizer`` is the path of a tokenizer file, which the driver reads; its text (a few MB)
    travels with the task.  A null text counts as empty: no bytes, no tokens.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = BytePairCounter(definition)
        for batch in batches:
            tokens: list[int] = []
            for start in range(0, len(batch), 256):  # bounds the pre-tokens held at once
                tokens += counter.count([x or "" for x in batch["text"][start:start + 256].to_pylist()])
            yield pa.record_batch({"key": batch["key"], "n_tokens": pa.array(tokens, pa.int64()),
                                   "n_bytes": batch["n_bytes"]})

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(
        F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    kind = rows.schema["key"].dataType.simpleString()
    return (rows.mapInArrow(count, f"key {kind}, n_tokens long, n_bytes long")
            .select(F.col("key").alias(key), "n_bytes", "n_tokens",
                    (F.col("n_tokens") > limit).alias("over_limit")))
