"""Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

Rows are leaves of one tree per group; the groups' roots are leaves of one more tree.  Up to three
neighbouring nodes hash into their parent.  Blocks of ``3 ** LEVELS`` neighbours are hashed in one
window each, level by level: fixed-offset lags and leads hold the siblings, and the first child of
each run hashes the parent.  Only the top of a block goes on to the next floor, so a group of any
size is spread over many tasks and the tree's height costs a shuffle every ``LEVELS`` levels.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchback.llm.tables import stored

FANOUT = 3
LEVELS = 7
BLOCK = FANOUT ** LEVELS


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 (hex) of the values in order, each with its UTF-8 length before it; a null is ``-``."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def root_from(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to: each step of ``path`` puts its siblings around the digest."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(
        F.concat(step["left"], digest, step["right"]), 256))


def siblings(path: Column) -> Column:
    """All sibling digests of a path in one string, level by level and left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def build_manifest(rows: DataFrame, columns: Sequence[str], key: str = "doc_id", group: str = "source",
                   carry: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per input row: key, ``leaf``, ``subroot``, ``root``, ``path`` and the ``carry`` columns.

    ``columns`` are what a leaf digests.  Within a group leaves ascend by key; groups ascend by their
    UTF-8 bytes.  Nulls come first in both, and null is a group of its own.  Rows with equal keys are
    ordered by digest, so the root does not depend on how the table is stored.  ``path`` lists the
    siblings (``left``, ``right``) from the leaf up to the root.  An empty table gives no rows.
    ``carry`` columns travel with their row and have no part in any digest.
    """
    carried = F.struct(F.col(key).alias("key"), *[c.alias(name) for name, c in (carry or {}).items()])
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        carried.alias("row"), leaf_digest([F.col(c) for c in columns]).alias("digest"))
    floors, subroots = _hash_trees(_place(leaves, ["row.key", "digest"]))
    # The groups' roots become the leaves of the last tree.
    tops = subroots.select(F.lit("").alias("tree"), F.struct("tree", F.col("digest").alias("subroot")).alias("row"),
                           "digest")
    top_floors, root = _hash_trees(_place(tops, ["row.tree"]))
    above = root.select("tree", F.lit(0).cast("long").alias("block"), F.struct(
        F.col("digest").alias("root")).alias("known"), F.array().cast(
        "array<struct<left:string,right:string>>").alias("above"))
    above = _paths(top_floors, above).select(
        "row.tree", F.lit(0).cast("long").alias("block"), F.struct("row.subroot", "known.root").alias("known"),
        F.col("path").alias("above"))
    found = _paths(floors, above)
    return found.select(F.col("row.key").alias(key), F.col("leaf"), "known.subroot", "known.root", "path",
                        *[F.col("row")[name].alias(name) for name in carry or {}])


def _place(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each leaf's position in its tree, from 0, and the tree's number of leaves.

    Leaves are range-partitioned by tree and order, so a large tree spans many partitions.  A small
    table, one row per tree and partition, holds what lies before each of them.
    """
    spread = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(leaves.repartitionByRange(spread, "tree", *order).sortWithinPartitions("tree", *order)
                    .withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}),
                    "manifest-leaves")
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy("part", "tree").agg(F.min("at").alias("start"), F.count("*").alias("n"))
    runs = runs.select("part", "tree", F.sum("n").over(tree).alias("count"), (
        F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("start")).alias("shift"))
    return placed.join(runs, ["part", "tree"]).select(
        "tree", (F.col("at") + F.col("shift")).alias("pos"), "count", "digest", "row")


def _hash_trees(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Hash all trees to their roots: the stored floors, lowest first, and one root node per tree."""
    floors = []
    while True:
        floors.append(stored(_hash_blocks(nodes), "manifest-floor"))
        nodes = floors[-1].filter(F.col("pos") % BLOCK == 0).select(
            "tree", F.col("block").alias("pos"), F.ceil(F.col("count") / BLOCK).alias("count"),
            F.col("digest"), F.lit(None).alias("row"))
        if (nodes.agg(F.max("count")).first()[0] or 1) == 1:
            return floors, nodes


def _hash_blocks(nodes: DataFrame) -> DataFrame:
    """Hash every block up to its top, which its first row then holds as ``digest``.

    ``side0`` to ``side6`` are the siblings at each level, on the first row below each node.
    """
    block = Window.partitionBy("tree", "block").orderBy("pos")
    nodes = nodes.withColumns({"block": F.floor(F.col("pos") / BLOCK), "leaf": F.col("digest")})
    for level in range(LEVELS):
        step = FANOUT ** level
        node = F.floor(F.col("pos") / step)
        size = F.ceil(F.col("count") / step)
        slot = node % FANOUT
        run = F.least(F.lit(FANOUT), size - node + slot)
        near = {f"{way.__name__}{n}": way("digest", n * step).over(block) for way in (F.lag, F.lead) for n in (1, 2)}
        nodes = nodes.withColumns(near)
        none = F.lit("")
        left = F.concat(F.when(slot == 2, F.col("lag2")).otherwise(none),
                        F.when(slot >= 1, F.col("lag1")).otherwise(none))
        right = F.concat(F.when(slot + 1 < run, F.col("lead1")).otherwise(none),
                         F.when(slot + 2 < run, F.col("lead2")).otherwise(none))
        is_node = (F.col("pos") % step == 0) & (size > 1)
        parent = F.when(slot == 0, F.sha2(F.concat("digest", right), 256))
        nodes = nodes.withColumns({
            f"side{level}": F.when(is_node, F.struct(left.alias("left"), right.alias("right"))),
            "digest": F.when(is_node, parent).when(size == 1, F.col("digest"))}).drop(*near)
    return nodes


def _paths(floors: list[DataFrame], above: DataFrame) -> DataFrame:
    """Rows of the lowest floor with their ``path``, led down from what lies above the highest."""
    so_far = Window.partitionBy("tree", "block").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    for floor in reversed(floors):
        sides = [F.last(f"side{level}", ignorenulls=True).over(so_far) for level in range(LEVELS)]
        own = floor.select("tree", "block", "pos", "row", "leaf", F.array(*sides).alias("own"))
        found = own.join(above, ["tree", "block"]).select(
            "tree", "pos", "row", "leaf", "known",
            F.concat(F.filter("own", lambda side: side.isNotNull()), "above").alias("path"))
        above = found.select("tree", F.col("pos").alias("block"), "known", F.col("path").alias("above"))
    return found
