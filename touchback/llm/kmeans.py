"""k-means by columns: every task works on some dimensions of the vectors and of the centroids.

Vectors are cut into chunks of rows and shards of columns.  A column block yields exact partial
distances to its slice of the centroids, adding the blocks of a chunk gives the distances, and the
nearest centroid's number goes back to every shard, which then moves its own slice.  Components are
integers, so the result does not depend on how the work is split.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import RDD, SparkContext, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchback.llm.tables import stored

CHUNK = 4096  # vectors of one block
WIDTH = 16    # dimensions of one block


def _usable(vector: str, dimensions: int) -> Column:
    """Whether a vector has all its dimensions, none of them null, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double"))
                      & (F.abs(x.cast("double")) != float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False))


def _integers(values: np.ndarray, dimensions: int, scale: int) -> np.ndarray:
    """Vectors as rows of ``floor(scale * x)``."""
    scaled = np.floor(scale * np.asarray(values, np.float64)).reshape(-1, dimensions)
    if len(scaled) and np.abs(scaled).max() >= isqrt(2**61 // dimensions) // 2:
        raise ValueError("components are too large for distances of 64 bits; use a smaller scale")
    return scaled.astype(np.int64)


def _compact(values: np.ndarray) -> np.ndarray:
    """The same non-negative integers in the fewest bytes each."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _blocks(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Chunks as rows: the keys on one (``shard`` is null), the columns of each shard on others."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 33
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                part = batch.slice(start, CHUNK)
                rows = _integers(part["vector"].flatten().to_numpy(zero_copy_only=False), dimensions, scale)
                data = [rows[:, i:i + WIDTH].astype(np.int32).tobytes() for i in range(0, dimensions, WIDTH)]
                keys = pa.ListArray.from_arrays([0, len(part)] + [len(part)] * len(data), part["key"])
                yield pa.record_batch({"chunk": pa.array([chunk] * (len(data) + 1), pa.int64()),
                                       "shard": pa.array([None, *range(len(data))], pa.int32()), "keys": keys,
                                       "data": pa.array([None, *data], pa.binary())})
                chunk += 1

    kind = vectors.schema["key"].dataType.simpleString()
    return vectors.mapInArrow(cut, f"chunk long, shard int, keys array<{kind}>, data binary")


class _Centroids:
    """Centroids as one broadcast slice per shard: a task fetches only those it works with."""

    def __init__(self, context: SparkContext, slices: dict[int, np.ndarray]) -> None:
        self.slices = {shard: context.broadcast(part) for shard, part in slices.items()}

    def distances(self, block: tuple[tuple[int, int], np.ndarray]) -> tuple[int, np.ndarray]:
        """Each vector's squared distance to each centroid, over the shard's dimensions."""
        (chunk, shard), values = block
        return chunk, _compact(np.stack([((values - c) ** 2).sum(axis=1)
                                         for c in self.slices[shard].value], axis=1))

    def moved(self, total: tuple[int, tuple[np.ndarray, np.ndarray]]) -> tuple[int, np.ndarray]:
        """A shard's slice at the mean of its vectors; centroids without vectors stay."""
        shard, (sums, counts) = total
        counts = counts[:, None]
        return shard, np.where(counts > 0, sums // np.maximum(counts, 1), self.slices[shard].value)

    def nearest(self, blocks: RDD, tasks: int) -> RDD:
        """For each chunk, the number of every vector's nearest centroid and the squared distance."""
        return (blocks.map(self.distances)
                .reduceByKey(lambda a, b: np.add(a, b, dtype=np.int64), tasks)
                .mapValues(lambda d: (_compact(d.argmin(axis=1)), d.min(axis=1).astype(np.int64))))


def _sums(clusters: int, parts: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of a block's vectors in each cluster."""
    numbers, values = sorted(parts, key=np.ndim)
    sums = np.zeros((clusters, values.shape[1]), np.int64)
    np.add.at(sums, numbers, values)
    return sums, np.bincount(numbers, minlength=clusters)


def _members(table: DataFrame, nearest: RDD) -> DataFrame:
    """One row per vector, from the numbers and distances of its chunk."""

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield pa.record_batch({
                    "key": batch["keys"][i].values,
                    "cluster": pa.array(np.frombuffer(batch["numbers"][i].as_py(), np.int32)),
                    "distance": pa.array(np.frombuffer(batch["distances"][i].as_py(), np.int64))})

    found = table.sparkSession.createDataFrame(
        nearest.map(lambda c: (c[0], c[1][0].astype(np.int32).tobytes(), c[1][1].tobytes())),
        "chunk long, numbers binary, distances binary")
    kind = table.schema["keys"].dataType.elementType.simpleString()
    return table.filter("shard is null").select("chunk", "keys").join(found, "chunk").mapInArrow(
        spell_out, f"key {kind}, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64,
                    scale: int = 1024, seed: int = 3, vector: str = "embedding",
                    key: str = "vec_id") -> tuple[DataFrame, DataFrame]:
    """Assign vectors to centroids: (key, ``cluster``, squared ``distance``) and (``cluster``, ``centroid``).

    Components become ``floor(scale * x)``.  Vectors that are null, of another length or hold a null
    or non-finite component are left out.  The first centroids are the vectors with the smallest
    SHA-256 of ``seed:key``; with fewer vectors than ``clusters`` there are fewer centroids.  Of equally
    near centroids the one with the smaller number counts.  Repeated rows are vectors of their own.
    An empty table gives two empty tables.  The driver holds the centroids, never the vectors.
    """
    spark = vectors.sparkSession
    usable = vectors.filter(_usable(vector, dimensions)).select(
        F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first = usable.select(order.alias("order"), "vector").orderBy("order", "vector").limit(clusters).collect()
    slices = dict(enumerate(np.split(_integers(np.array([r.vector for r in first]), dimensions, scale),
                                     range(WIDTH, dimensions, WIDTH), axis=1)))

    def partition(place: tuple[int, int]) -> int:
        """Spreads the chunks, and puts blocks of one shard only into a partition."""
        return (place[0] ^ place[0] >> 33) * len(slices) + place[1]

    table = stored(_blocks(usable, dimensions, scale), "vector-blocks")
    tasks = len(slices) * -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // len(slices))
    blocks = table.filter("shard is not null").select("chunk", "shard", "data").rdd.map(lambda r: (
        (r.chunk, r.shard), np.frombuffer(r.data, np.int32).reshape(-1, slices[r.shard].shape[1]))
    ).partitionBy(tasks, partition)
    for _ in range(rounds if first else 0):
        centroids = _Centroids(spark.sparkContext, slices)
        # The numbers travel to the partitions that hold the blocks; the blocks stay where they are.
        numbers = centroids.nearest(blocks, tasks).flatMap(
            lambda c: [((c[0], shard), c[1][0]) for shard in slices]).partitionBy(tasks, partition)
        slices = (blocks.union(numbers).groupByKey(tasks, partition)
                  .map(lambda group: (group[0][1], _sums(len(first), group[1])))
                  .reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1]), len(slices))
                  .map(centroids.moved).collectAsMap())
    members = stored(_members(table, _Centroids(spark.sparkContext, slices).nearest(blocks, tasks)), "vector-clusters")
    centres = np.hstack([slices[shard] for shard in sorted(slices)])
    return (members.withColumnRenamed("key", key), spark.createDataFrame(
        list(enumerate(centres.tolist())), "cluster int, centroid array<long>"))
