"""Exact removal of repeated word windows by super-k-mer partitioning.

A window is ``WINDOW`` consecutive words of one document.  Its minimiser is the smallest hash
among the word groups inside it, and neighbouring windows mostly share one; such a run of windows
(a super-k-mer) travels as one packed string to the bucket of its minimiser, where the windows are
met in document order and every later copy is marked.

Equal windows have equal minimisers, so a window whose minimiser occurs once in the corpus has no
copy.  Counting minimisers first leaves only the runs that can hold copies to be packed and sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchback.llm.words import Words, keep_words, mix, slices, split_words

WINDOW = 20
GROUP = 6  # words in the groups whose hashes compete to be the minimiser
# A minimiser with more runs than this is first dealt over several tasks.
RUNS_PER_TASK = 2000
# Windows of a run; longer stretches (one word repeated for pages) are cut, which loses none.
LONGEST_RUN = 64


def runs_of(words: Words) -> tuple[np.ndarray, ...]:
    """Runs of windows that share a minimiser.

    Returns the text of each run, its first word there, the number of windows, the minimiser and
    how often that occurs inside the run (a text that repeats itself may do so within one run).
    """
    none = np.zeros(0, np.int64)
    if len(words.hash) < WINDOW:
        return (none,) * 5
    group = np.zeros(len(words.hash) - GROUP + 1, np.uint64)
    for i in range(GROUP):
        group = mix(group + words.hash[i:i + len(group)])
    width = WINDOW - GROUP + 1
    low, reach = group, 1
    while 2 * reach <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
    if reach < width:
        low = np.minimum(low[:reach - width], low[width - reach:])
    text = words.text_of()
    start = np.flatnonzero(text[:len(low)] == text[WINDOW - 1:])
    if not len(start):
        return (none,) * 5
    low, text = low[start], text[start]
    head = np.flatnonzero(np.r_[True, (low[1:] != low[:-1]) | (text[1:] != text[:-1])])
    place = np.arange(len(low)) - np.repeat(head, np.diff(np.r_[head, len(low)]))
    head = np.flatnonzero(place % LONGEST_RUN == 0)
    sizes = np.diff(np.r_[head, len(low)])
    spans = sizes + width - 1
    offset = np.cumsum(spans) - spans
    inside = np.arange(spans.sum()) + np.repeat(start[head] - offset, spans)
    times = np.add.reduceat(group[inside] == np.repeat(low[head], spans), offset, dtype=np.int64)
    return text[head], start[head] - words.first[text[head]], sizes, low[head].view(np.int64), times


def _list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, _, data, bounds in slices(batch["text"]):
            text, first, size, minimiser, times = runs_of(split_words(data, bounds))
            yield pa.record_batch({
                "minimiser": pa.array(minimiser), "doc": batch["doc"].take(pa.array(text + row)),
                "first": pa.array(first.astype(np.int32)), "size": pa.array(size.astype(np.int32)),
                "times": pa.array(times.astype(np.int32))})


def _listed(column: pa.ListArray, words: Words) -> tuple[pa.StructArray, np.ndarray, np.ndarray]:
    """Flattened runs of some texts, the text of each, and its first word among all words.

    Runs that reach past their text's end (two texts under one key) are left out.
    """
    runs = column.flatten()
    text = np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy())
    first = runs.field("first").to_numpy() + words.first[text]
    fits = first + runs.field("size").to_numpy() + WINDOW - 1 <= words.first[text + 1]
    return runs.filter(pa.array(fits)), text[fits], first[fits]


def _pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each listed run of each document, joined by blanks."""
    for batch in batches:
        for row, stop, data, bounds in slices(batch["text"]):
            listed = batch["runs"].slice(row, stop - row)
            if listed.null_count == len(listed):
                continue
            words = split_words(data, bounds)
            runs, text, first = _listed(listed, words)
            last = first + runs.field("size").to_numpy() + WINDOW - 2
            raw = data.tobytes()
            packed = [b" ".join(raw[a:b].split())
                      for a, b in zip(words.start[first].tolist(), words.end[last].tolist(), strict=True)]
            yield pa.record_batch({
                "minimiser": runs.field("minimiser"), "part": runs.field("part"),
                "doc": batch["doc"].take(pa.array(text + row)), "first": runs.field("first"),
                "size": runs.field("size"), "words": pa.array(packed, pa.binary()),
                "copied": pa.nulls(len(packed), pa.binary())})


def _mark_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark windows met before in their bucket.  Rows come sorted by bucket, document and place.

    Only the distinct windows of the bucket at hand are held.  Runs of a dealt minimiser (``part``
    above 0) keep their words while a window of theirs is new, for the bucket that joins the parts;
    rows without words are settled and pass through.
    """
    bucket, windows, runs = None, {}, {}
    for batch in batches:
        marks, kept = [], []
        columns = ("minimiser", "part", "doc", "first", "size", "words", "copied")
        for minimiser, part, doc, first, size, words, copied in zip(
                *(batch[c].to_pylist() for c in columns), strict=True):
            if words is None:
                marks.append(copied)
                kept.append(None)
                continue
            if bucket != (minimiser, part):
                bucket, windows, runs = (minimiser, part), {}, {}
            if runs.setdefault(words, (doc, first)) != (doc, first):
                marks.append(b"\1" * size)
                kept.append(None)
                continue
            gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == 32).tolist()
            starts, ends = [0, *(g + 1 for g in gaps)], [*gaps, len(words)]
            mark = bytearray(copied or size)
            for i in range(size):
                # A repeated row meets its own place again, which is no copy.
                if windows.setdefault(words[starts[i]:ends[i + WINDOW - 1]], (doc, first + i)) != (doc, first + i):
                    mark[i] = 1
            marks.append(bytes(mark))
            kept.append(words if part and 0 in mark else None)
        yield pa.record_batch({**{c: batch[c] for c in columns[:5]}, "words": pa.array(kept, pa.binary()),
                               "copied": pa.array(marks, pa.binary())})


def copied_windows(documents: DataFrame) -> DataFrame:
    """Runs of windows of ``documents`` (``doc``, ``text``) that hold copies of earlier windows.

    ``copied`` has a byte for each window of the run, 1 where its words also start earlier.
    """
    kind = documents.schema["doc"].dataType.simpleString()
    runs = (documents.filter("doc is not null")
            .mapInArrow(_list_runs, f"minimiser long, doc {kind}, first int, size int, times int"))
    repeated = runs.groupBy("minimiser").agg(F.sum("times").alias("copies")).filter("copies > 1")
    part = F.when(F.col("copies") > RUNS_PER_TASK, 1 + F.pmod(
        F.xxhash64("doc"), F.ceil(F.col("copies") / RUNS_PER_TASK))).otherwise(0).cast("int")
    listed = (runs.join(repeated, "minimiser")
              .select("doc", F.struct("minimiser", "first", "size", part.alias("part")).alias("run"))
              .groupBy("doc").agg(F.collect_list("run").alias("runs")))
    shape = f"minimiser long, part int, doc {kind}, first int, size int, words binary, copied binary"
    order = ["minimiser", "part", "doc", "first"]
    # A left join, so that this shuffle of the texts is the one that applies the marks as well.
    packed = documents.join(listed, "doc", "left").select("doc", "text", "runs").mapInArrow(_pack_runs, shape)
    dealt = packed.repartition("minimiser", "part").sortWithinPartitions(*order).mapInArrow(_mark_copies, shape)
    settled = F.when(F.col("words").isNull(), F.xxhash64("doc")).otherwise(F.col("minimiser"))
    copies = F.instr(F.hex("copied"), "01") > 0
    return (dealt.filter(copies | F.col("words").isNotNull())
            .withColumn("part", F.lit(0)).repartition(settled).sortWithinPartitions(*order)
            .mapInArrow(_mark_copies, shape)
            .filter(copies).select("doc", "first", "size", "copied"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, stop, data, bounds in slices(batch["text"]):
            words = split_words(data, bounds)
            marks, _, first = _listed(batch["marks"].slice(row, stop - row), words)
            depth = np.zeros(len(words.start) + 1, np.int64)
            if len(marks):
                sizes = marks.field("size").to_numpy()
                copied = np.frombuffer(b"".join(marks.field("copied").to_pylist()), np.uint8)
                place = np.arange(len(copied)) + np.repeat(first - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
                place = place[copied == 1]
                np.add.at(depth, place, 1)
                np.add.at(depth, place + WINDOW, -1)
            gone = np.cumsum(depth[:-1]) > 0
            removed = np.diff(np.r_[0, np.cumsum(gone)][words.first])
            yield pa.record_batch({
                "doc": batch["doc"].slice(row, stop - row), "text": keep_words(words, ~gone),
                "n_words": pa.array(np.diff(words.first)), "n_removed": pa.array(removed)})


def remove_repeated_windows(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Drop each word covered by a window of 20 words that also starts earlier in the corpus.

    Earlier means a smaller key, or the same document and a smaller place.  Windows are judged on
    the texts as given.  Returns one row per document: key, ``text`` (kept words joined by single
    blanks; empty for a null text), ``n_words`` and ``n_removed``.  Keys should be unique: repeated
    rows count as one document, and a document without a key is returned whole and copies nothing.
    """
    rows = documents.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    marks = (copied_windows(rows).groupBy("doc")
             .agg(F.collect_list(F.struct("first", "size", "copied")).alias("marks")))
    return (rows.join(marks, "doc", "left").select("doc", "text", "marks")
            .mapInArrow(_remove, f"doc {kind}, text string, n_words long, n_removed long")
            .withColumnRenamed("doc", key))
