"""Removal of lines that repeat an earlier line, word for word or but for one word.

Two lines are near when deleting at most one word from each leaves the same words: one word was
added, dropped, changed or moved.  Each line therefore stands for itself and its deletion variants;
lines that share a variant's hash are near, and the earliest of them stays.

Near lines differ from their common words in one place each, so of three equal parts of those words
at least one stands unbroken in both lines.  Only lines with such a part that occurs twice are expanded
into variants, which spares the many that resemble nothing and loses no pair.

In scripts written without blanks every letter counts as a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchback.llm.words import Rolling, Words, mix, slices, split_words
from touchback.llm.tables import stored

# In a short line one other word is another statement, so only exact repeats go.  A line is long enough
# with this many words, or with this many letters besides its longest word.
LEAST_WORDS_NEAR, LEAST_LETTERS_NEAR = 10, 24
PARTS = [f"part{i}" for i in range(7)]  # columns with the keys of a line's parts
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def spaced(texts: pa.Array) -> pa.Array:
    """The texts with blanks around each letter of scripts written without them."""
    return pc.replace_substring_regex(texts, UNSPACED, r" \1 ")


def lines_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines that hold words: text, number of the line in it, first word and last word + 1."""
    breaks = np.r_[0, np.cumsum(words.data == 10)]
    text = words.text_of()
    number = breaks[words.start] - breaks[words.bounds[text]]
    first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (number[1:] != number[:-1])][:len(text)])
    return text[first], number[first], first, np.r_[first[1:], len(text)].astype(np.int64)


def thirds(rolling: Rolling, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Keys of which any two near lines have one in common, one row a line.

    The words that near lines share are either the whole line or the line without one word.  In the
    second case the middle part may stand one word further on, and the last part always does.
    """
    keys = []
    for missing, places in ((0, ((0, 0), (1, 0), (2, 0))), (1, ((0, 0), (1, 0), (1, 1), (2, 1)))):
        shared = end - first - missing
        for part, shift in places:
            start, stop = (first + shift + shared * i // 3 for i in (part, part + 1))
            keys.append(mix(rolling.hash(start, stop) + mix(shared.astype(np.uint64) * np.uint64(3) + np.uint64(part))))
    return np.stack(keys, 1).view(np.int64)


def variants(hashes: np.ndarray) -> np.ndarray:
    """Hashes of a line of words and of the line without each of its words."""
    n = len(hashes)
    rolling, zero = Rolling(hashes), np.zeros(n, np.int64)
    whole = rolling.hash(zero[:1], zero[:1] + n) + np.uint64(n)
    return np.unique(mix(np.r_[whole, rolling.without(zero, zero + n, np.arange(n)) + np.uint64(n - 1)]))


def near(one: list[str], other: list[str]) -> bool:
    """Whether deleting at most one word from each line leaves the same words."""
    shorter = min(len(one), len(other))
    head = next((i for i in range(shorter) if one[i] != other[i]), shorter)
    one, other = one[head:], other[head:]
    shorter = min(len(one), len(other))
    tail = next((i for i in range(shorter) if one[-1 - i] != other[-1 - i]), shorter)
    one, other = one[:len(one) - tail], other[:len(other) - tail]
    return (len(one) <= 1 and len(other) <= 1) or one[1:] == other[:-1] or one[:-1] == other[1:]


def _list_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, _, data, bounds in slices(spaced(batch["text"])):
            words = split_words(data, bounds, lower=True)
            text, number, first, end = lines_of(words)
            rolling = Rolling(words.hash)
            keys = thirds(rolling, first, end)
            letters = np.r_[0, np.cumsum((words.data & 0xC0) != 0x80)]  # characters, not bytes
            letters = letters[words.end] - letters[words.start]
            besides = (np.add.reduceat(letters, first) - np.maximum.reduceat(letters, first)) if len(first) else first
            short = (end - first < LEAST_WORDS_NEAR) & (besides < LEAST_LETTERS_NEAR)
            yield pa.record_batch({
                "doc": batch["doc"].take(pa.array(text + row)), "line": pa.array(number.astype(np.int32)),
                "hash": pa.array(mix(rolling.hash(first, end) + (end - first).astype(np.uint64)).view(np.int64)),
                **{name: pa.array(keys[:, i], mask=short) for i, name in enumerate(PARTS)}})


def _pick_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The listed lines of each document, in lower case."""
    for batch in batches:
        docs, lines, words = [], [], []
        texts = spaced(pc.if_else(batch["lines"].is_valid(), batch["text"], None))
        for doc, text, listed in zip(*(c.to_pylist() for c in (batch["doc"], texts, batch["lines"])), strict=True):
            own = text.encode().split(b"\n") if listed else []
            picked = [i for i in listed or () if i < len(own)]
            docs += [doc] * len(picked)
            lines += picked
            words += [b" ".join(own[i].lower().split()) for i in picked]  # bytes: A-Z only
        yield pa.record_batch({"doc": pa.array(docs, batch["doc"].type), "line": pa.array(lines, pa.int32()),
                               "words": pa.array(words, pa.binary()).cast(pa.string())})


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, _, data, bounds in slices(batch["words"]):
            words = split_words(data, bounds)
            keys = [variants(words.hash[a:b]) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
            place = pa.array(row + np.repeat(np.arange(len(keys)), [len(k) for k in keys]))
            yield pa.record_batch({"variant": pa.array(np.concatenate(keys).view(np.int64)),
                                   "doc": batch["doc"].take(place), "line": batch["line"].take(place)})


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        same = [near(a.split(" "), b.split(" ")) for a, b in
                zip(batch["words"].to_pylist(), batch["earlier"].to_pylist(), strict=True)]
        yield batch.select(["doc", "line"]).filter(pa.array(same, pa.bool_()))


def _drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = batch["text"].to_pylist(), []
        for i, lines in enumerate(batch["lines"].to_pylist()):
            gone = set(lines or ())
            removed.append(len(gone))
            if gone:
                texts[i] = "\n".join(x for j, x in enumerate(texts[i].split("\n")) if j not in gone)
        yield pa.record_batch({"doc": batch["doc"], "text": pa.array(texts, pa.string()),
                               "n_removed": pa.array(removed, pa.int64())})


def remove_repeated_lines(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Remove every line that an earlier line (smaller key, or higher up) equals or is near to.

    Case of A-Z and white space do not count; lines without words stay.  Lines are judged on the texts as given.  Returns one
    row per document: key, ``text`` without those lines and ``n_removed``.  A null text stays null.
    Keys should be unique; repeated rows count as one document, rows without a key stay whole.
    """
    rows = documents.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    lines = rows.filter("doc is not null").mapInArrow(
        _list_lines, f"doc {kind}, line int, hash long, " + ", ".join(f"{n} long" for n in PARTS))
    place = F.struct("doc", "line")
    first = stored(lines.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("n"),
                                             *[F.min(n).alias(n) for n in PARTS]), "distinct-lines")

    keyed = first.select("first", F.explode(F.array_distinct(F.array(*PARTS))).alias("part")).filter("part is not null")
    shared = keyed.groupBy("part").agg(F.count("*").alias("n")).filter("n > 1")
    listed = (keyed.join(shared, "part", "left_semi").select("first.*").groupBy("doc")
              .agg(F.collect_set("line").alias("lines")))
    # Left joins on both occasions, so that the texts are shuffled once.
    picked = stored(rows.join(listed, "doc", "left").select("doc", "text", "lines")
                    .mapInArrow(_pick_lines, f"doc {kind}, line int, words string"), "compared-lines")
    expanded = picked.mapInArrow(_expand, f"variant long, doc {kind}, line int")
    earliest = (expanded.groupBy("variant").agg(F.min(place).alias("other"), F.count("*").alias("n"))
                .filter("n > 1").drop("n"))
    pairs = (expanded.join(earliest, "variant").filter(F.col("other") < place)
             .groupBy("doc", "line").agg(F.min("other").alias("other")))
    others = picked.select(place.alias("other"), F.col("words").alias("earlier"))
    nearly = (pairs.join(picked, ["doc", "line"]).join(others, "other")
              .select("doc", "line", "words", "earlier").mapInArrow(_verify, f"doc {kind}, line int"))

    again = lines.select("doc", "line", "hash").join(first.filter("n > 1").select("hash", "first"), "hash").filter(
        F.col("first") < place).select("doc", "line")
    gone = again.union(nearly).groupBy("doc").agg(F.collect_set("line").alias("lines"))
    return (rows.join(gone, "doc", "left").select("doc", "text", "lines")
            .mapInArrow(_drop_lines, f"doc {kind}, text string, n_removed long").withColumnRenamed("doc", key))
