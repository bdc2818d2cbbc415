"""Merkle manifests, BPE encoding and k-means against plain versions of each, on small made-up rows."""

import hashlib
import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchback.llm import bpe, kmeans, merkle, queries

COLUMNS = ["doc_id", "source", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_tree(nodes):
    """Root of a tree and each leaf's siblings, level by level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, grouped = [], []
        for at in range(0, len(nodes), 3):
            run = nodes[at:at + 3]
            for j in range(len(run)):
                for leaf in below[at + j]:
                    paths[leaf].append("".join(run[:j] + run[j + 1:]))
            parents.append(digest(*run))
            grouped.append([leaf for group in below[at:at + 3] for leaf in group])
        nodes, below = parents, grouped
    return nodes[0], ["".join(path) for path in paths]


def plain_manifest(rows):
    """(leaf, subroot, root, siblings) of each row, in the order of the groups."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for row in rows:
        leaf = digest(*map(field, row[:3]))
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [hash_tree([leaf for *_, leaf in sorted(groups[g])]) for g in order]
    root, tops = hash_tree([subroot for subroot, _ in trees])
    return sorted((leaf, subroot, root, path + top) for g, (subroot, paths), top in zip(order, trees, tops)
                  for (*_, leaf), path in zip(sorted(groups[g]), paths))


@pytest.mark.parametrize("levels", [7, 1])  # one level a block makes many floors out of few rows
def test_manifest_matches_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 3 ** levels)
    rows = [(i, f"s{i % 40}" if i > 60 else "big", f"text é {i}\n", 1) for i in range(130)]
    rows += [(200, None, "no source", 1), (201, None, None, 2), (202, "", "", 3), (203, "é", "x" * 50_000, 4),
             (204, "big", "twice", 5), (204, "big", "twice", 5), (None, "big", "no id", 6)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, root int")
    found = merkle.build_manifest(table, COLUMNS, carry={"leaf_of_other": F.lit(digest("other"))})
    found = found.withColumn("again", merkle.root_from(F.col("leaf"), F.col("path"))).withColumn(
        "fake", merkle.root_from(F.col("leaf_of_other"), F.col("path"))).withColumn(
        "beside", merkle.siblings(F.col("path"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.beside) for r in found) == plain_manifest(rows)
    assert all(r.again == r.root != r.fake for r in found)


def test_manifest_of_one_row_and_of_none(spark):
    table = spark.createDataFrame([(1, "a", "x")], "doc_id long, source string, text string")
    [row] = merkle.build_manifest(table, COLUMNS).collect()
    assert row.leaf == row.subroot == row.root == digest("1:11:a1:x") and row.path == []
    assert merkle.build_manifest(table.limit(0), COLUMNS).collect() == []


def test_manifest_query_finds_only_texts_that_changed(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    documents = spark.read.parquet(f"{root}/documents.parquet").withColumn(
        "even", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0)
    changed = {r.doc_id for r in documents.filter("even and contains(text, '\n')").collect()}
    found = queries.document_manifest(spark, root).collect()
    assert len(found) == documents.count() and {r.doc_id for r in found if not r.verified} == changed != set()


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts():
    """Invented letter soup, so that greedy cuts often fail, and strings that tokenizers treat specially."""
    pick = random.Random(5)
    soup = lambda letters, n: "".join(pick.choice(letters) for _ in range(n))
    texts = [soup("abcdefghijklmnopqrstuvwxyz  ", 200) for _ in range(200)]
    texts += [soup("aab", n) for n in range(1, 80)] + [soup("thein gr", 300) for _ in range(100)]
    bits = ["<|endoftext|>", "<|startoftext|>", "<|", "'S", "'", "'ll", " ", "́", "e", "Σ", "İ", "\n", "9", "!",
            "</w>", "\x1c", "　", "\x85", "日本", "½", "ß", "Ａ", "🙂"]
    texts += ["".join(pick.choices(bits, k=12)) for _ in range(500)]
    return texts + ["", None, " \n", "a" * 20_000, soup("abcde", 50_000), texts[0], texts[0]]


def test_encoding_and_decoding_match_the_library(spark, tokenizer):
    texts = odd_texts()
    table = spark.createDataFrame([(i, t, b"", "x") for i, t in enumerate(texts)],
                                  "doc_id long, text string, ids binary, decoded string")
    encoded = bpe.encode_texts(table, tokenizer)
    found = {r.doc_id: r for r in bpe.decode_ids(encoded, tokenizer).collect()}
    library = Tokenizer.from_file(tokenizer)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids and found[i].n_tokens == len(ids), text
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.decode_ids(bpe.encode_texts(table.limit(0), tokenizer), tokenizer).collect() == []


def test_speculation_settles_words_and_sends_only_failing_ones_to_the_merge(tokenizer, monkeypatch):
    with open(tokenizer, encoding="utf-8") as file:
        encoder = bpe.WordEncoder(file.read())
    merged = []
    exact = encoder.merge
    monkeypatch.setattr(encoder, "merge", lambda token: merged.append(1) or exact(token))
    encoder.encode(["the quick brown fox jumps over the lazy dog"])
    assert not merged
    encoder.encode([odd_texts()[0]])
    assert merged


def test_decoding_leaves_out_unknown_ids(spark, tokenizer):
    table = spark.createDataFrame([(1, np.array([0, 9_999_999, 1], "<u4").tobytes()), (2, None)], "k int, ids binary")
    assert {r.k: r.decoded for r in bpe.decode_ids(table, tokenizer).collect()} == {1: '! "', 2: ""}


def plain_clusters(rows, clusters, rounds):
    """Lloyd's algorithm over whole vectors."""
    order = sorted(rows, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    vectors = np.floor(1024 * np.array([v for _, v in rows], float)).astype(np.int64)
    centres = np.floor(1024 * np.array([v for _, v in order[:clusters]], float)).astype(np.int64)
    distances = lambda: ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        nearest = distances().argmin(axis=1)
        for c in set(nearest.tolist()):
            centres[c] = vectors[nearest == c].sum(axis=0) // (nearest == c).sum()
    final = distances()
    return dict(zip([k for k, _ in rows], zip(final.argmin(axis=1).tolist(), final.min(axis=1).tolist()))), centres


@pytest.mark.parametrize("dimensions", [40, 3])  # shards of unequal width, and a single one
def test_clusters_match_plain_lloyd(spark, monkeypatch, dimensions):
    monkeypatch.setattr(kmeans, "CHUNK", 16)  # chunks that span several batches and tasks
    pick = np.random.default_rng(1)
    good = [(i, pick.normal(i % 5, 1, dimensions).tolist()) for i in range(150)]
    good += [(i, [0.5] * dimensions) for i in range(150, 190)]  # copies of one vector
    bad = [(500, None), (501, []), (502, [1.0] * (dimensions - 1)), (503, [float("nan")] + [0.0] * (dimensions - 1)),
           (504, [None] + [0.0] * (dimensions - 1)), (505, [float("inf")] * dimensions)]
    table = spark.createDataFrame([(*r, 7) for r in good + bad], "vec_id long, embedding array<double>, cluster int")
    members, centroids = kmeans.cluster_vectors(table.repartition(5), clusters=6, rounds=4, dimensions=dimensions)
    expected, centres = plain_clusters(good, 6, 4)
    assert {r.vec_id: (r.cluster, r.distance) for r in members.collect()} == expected
    assert [r.centroid for r in centroids.orderBy("cluster").collect()] == centres.tolist()


def test_clusters_of_few_vectors_and_of_none(spark):
    table = spark.createDataFrame([(1, [0.0, 1.0]), (2, [5.0, 5.0])], "vec_id long, embedding array<float>")
    members, centroids = kmeans.cluster_vectors(table, dimensions=2)
    assert sorted((r.vec_id, r.distance) for r in members.collect()) == [(1, 0), (2, 0)] and centroids.count() == 2
    members, centroids = kmeans.cluster_vectors(table.limit(0), dimensions=2)
    assert members.collect() == centroids.collect() == []
    with pytest.raises(ValueError, match="too large"):
        kmeans._integers(np.array([[1e30, 0.0]]), 2, 1024)


def test_queries_give_digests_of_the_operators_results(spark, data_dir, tokenizer):
    root = f"{data_dir}/sf0.001"
    library = Tokenizer.from_file(tokenizer)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    sha = lambda data: hashlib.sha256(data).hexdigest()
    for row in queries.encoded_documents(spark, root).collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids), sha(np.array(ids, "<u4").tobytes()), sha(library.decode(ids, skip_special_tokens=False).encode()))
    vectors = pq.read_table(f"{root}/embeddings.parquet").to_pylist()
    vectors = [(r["vec_id"], r["embedding"]) for r in vectors if r["embedding"] and len(r["embedding"]) == 64]
    expected, centres = plain_clusters(vectors, 8, 10)
    found = {r.vec_id: r for r in queries.embedding_clusters(spark, root).collect()}
    assert {k: (r.cluster, r.distance) for k, r in found.items()} == expected
    for row in found.values():
        assert row.inertia == sum(d for _, d in expected.values())
        assert row.cluster_inertia == sum(d for c, d in expected.values() if c == row.cluster)
        assert row.centroid_sha256 == sha(",".join(map(str, centres[row.cluster])).encode())
