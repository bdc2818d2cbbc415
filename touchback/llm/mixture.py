"""Mixing sources to target weights by iterative proportional fitting.

The tokens of a corpus are counted by source, language and topic.  Raking finds one factor per
value of each of the three so that the weighted counts meet the target share of every source,
every language and every topic.  Documents are then sampled with the probability of their cell.

Languages and topics are few, sources may be many.  So the sources' factors are found where their
cells are, and only the counts by language and topic they add up to come back each round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchback.llm.sampling import unit
from touchback.llm.tables import stored
from touchback.llm.words import mix, slices, split_words

FEATURES = 256
SCALE = 32767  # of features stored as whole numbers


def term_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word count of each text and its unit vector of hashed, dampened word counts."""
    sizes, vectors = [], []
    for row, stop, data, bounds in slices(column):
        words = split_words(data, bounds, lower=True)
        place = words.text_of() * FEATURES + (words.hash % np.uint64(FEATURES)).astype(np.int64)
        counts = np.bincount(place, minlength=(stop - row) * FEATURES).reshape(-1, FEATURES)
        vector = np.sqrt(counts)
        vectors.append(vector / np.maximum(1e-9, np.linalg.norm(vector, axis=1, keepdims=True)))
        sizes.append(np.diff(words.first))
    return (np.concatenate(sizes), np.concatenate(vectors)) if sizes else (
        np.zeros(0, np.int64), np.zeros((0, FEATURES)))


def _vectors(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int16).reshape(-1, FEATURES)


def _next_start(points: DataFrame, centres: np.ndarray) -> np.ndarray | None:
    """A document drawn with a chance in proportion to its squared distance from the nearest centre."""
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _vectors(batch["vector"]).astype(np.float32) / SCALE
            far = np.where(own.any(1), 1 - (own @ centres.T).max(1, initial=0), 0)
            some = np.flatnonzero(far > 1e-3)  # nearer ones differ by rounding
            if len(some):
                seeds = batch["hash"].to_numpy().view(np.uint64)[some] + np.uint64(len(centres))
                wait = -np.log((mix(seeds) >> np.uint64(11)) / 2.0**53 + 2.0**-54) / far[some]
                first = [int(some[wait.argmin()])]
                yield pa.record_batch({"wait": pa.array([wait.min()], pa.float64()),
                                       "vector": batch["vector"].take(pa.array(first))})

    drawn = points.mapInArrow(draw, "wait double, vector binary").orderBy("wait", "vector").limit(1).collect()
    return np.frombuffer(drawn[0]["vector"], np.int16) / SCALE if drawn else None


def _moved(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The centres of the documents nearest to each centre; a task returns one sum for each."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centres.shape, np.int64)  # whole numbers: the order of adding does not matter
        for batch in batches:
            own = _vectors(batch["vector"])
            nearest = (own @ centres.T.astype(np.float32)).argmax(1)
            for i in range(len(centres)):
                sums[i] += own[nearest == i].sum(0, dtype=np.int64)
        yield pa.record_batch({"place": pa.array(np.arange(sums.size)), "n": pa.array(sums.ravel())})

    found = points.mapInArrow(add, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    sums = np.zeros(centres.size)
    sums[found["place"]] = found["n"]
    sums = sums.reshape(centres.shape)
    sums = np.where(sums.any(1, keepdims=True), sums, centres)
    return sums / np.maximum(1e-9, np.linalg.norm(sums, axis=1, keepdims=True))


def learn_topics(documents: DataFrame, topics: int = 8, text: str = "text", key: str = "doc_id",
                 rounds: int = 15) -> np.ndarray:
    """Centres of ``topics`` groups of alike word use, by k-means over all documents.

    Starting centres are drawn far from each other, so that a rare topic gets one as well.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.round(term_features(batch["text"])[1] * SCALE).astype(np.int16)
            yield pa.record_batch({"hash": batch["hash"], "vector": pa.array([v.tobytes() for v in vectors], pa.binary())})

    points = stored(documents.select(F.xxhash64(key).alias("hash"), F.col(text).alias("text"))
                    .mapInArrow(features, "hash long, vector binary"), "topic-features")
    centres = np.zeros((0, FEATURES))
    while len(centres) < topics and (start := _next_start(points, centres)) is not None:
        centres = np.vstack([centres, start])
    if not len(centres):
        return np.zeros((1, FEATURES))
    for _ in range(rounds):
        before, centres = centres, _moved(points, centres)
        if np.array_equal(before, centres):
            break
    return centres


def with_topics(documents: DataFrame, centres: np.ndarray, text: str = "text") -> DataFrame:
    """The documents with columns ``_topic`` and ``_tokens`` (words), which replace any of these names."""
    documents = documents.drop("_topic", "_tokens")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, vectors = term_features(batch[text])
            yield (batch.append_column("_topic", pa.array((vectors @ centres.T).argmax(1).astype(str)))
                   .append_column("_tokens", pa.array(sizes)))

    shape = StructType(list(documents.schema.fields)).add("_topic", "string").add("_tokens", "long")
    return documents.mapInArrow(assign, shape)


def flattened(shares: dict[str, float], power: float = 0.5) -> dict[str, float]:
    """Targets between the observed shares (1) and equal ones (0)."""
    raised = {k: v**power for k, v in shares.items() if v > 0}
    return {k: v / sum(raised.values()) for k, v in raised.items()}


def rake(cells: np.ndarray, targets: list[np.ndarray], rounds: int = 200) -> np.ndarray:
    """Factors for the cells of a table that give each margin its target shares."""
    factors = np.ones(cells.shape)
    for _ in range(rounds):
        furthest = 0.0
        for axis, target in enumerate(targets):
            margin = (cells * factors).sum(tuple(i for i in range(cells.ndim) if i != axis))
            step = np.where(margin > 0, target / np.where(margin > 0, margin, 1), 1)
            factors *= step.reshape([-1 if i == axis else 1 for i in range(cells.ndim)])
            furthest = max(furthest, np.abs(step - 1).max(initial=0))
        if furthest < 1e-9:
            break
    return factors


def _cell_factors(batch: pa.RecordBatch, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, place, count and factor of the sources' cells, given the factors of languages and topics."""
    lengths = pc.list_value_length(batch["cells"]).to_numpy()
    flat = batch["cells"].flatten()
    place, n = flat.field("place").to_numpy(), flat.field("n").to_numpy()
    row = np.repeat(np.arange(len(lengths)), lengths)
    margin = np.bincount(row, n * factors[place], len(lengths))
    own = np.where(margin > 0, batch["goal"].to_numpy() / np.where(margin > 0, margin, 1), 1)
    return row, place, n, own[row] * factors[place]


def rake_sources(sources: DataFrame, targets: list[np.ndarray], rounds: int = 50) -> np.ndarray:
    """Factors of languages x topics that meet their targets once every source has met its own.

    Targets that contradict each other have no such factors; it ends when the counts no longer change.
    """
    shape = [len(t) for t in targets]
    factors, before = np.ones(shape), np.zeros(shape)
    for _ in range(rounds):
        def add(batches: Iterator[pa.RecordBatch], given: np.ndarray = factors.ravel()) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(given))
            for batch in batches:
                _, place, n, factor = _cell_factors(batch, given)
                total += np.bincount(place, n * factor, len(given))
            yield pa.record_batch({"place": pa.array(np.arange(len(total))), "n": pa.array(total)})

        found = sources.mapInArrow(add, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
        table = np.zeros(factors.size)
        table[found["place"]] = found["n"]
        table = table.reshape(shape)
        if np.abs(table - before).max() < 1e-7:
            break
        before = table
        factors = factors * rake(table, targets)
    return factors


def inclusion_scale(cells: DataFrame, share: float) -> float:
    """What to multiply the factors by so that, as probabilities, they keep ``share`` of all tokens.

    A cell that would need more than all its documents is kept whole, and the others make up for it.
    """
    least, total = cells.agg(F.min(F.when((F.col("n") > 0) & (F.col("factor") > 0), F.col("factor"))), F.sum("n")).first()
    low, high = 1e-12, 1 / max(1e-12, least or 1.0)
    while high > low * (1 + 1e-6):
        scales = np.geomspace(low, high, 34)
        kept = cells.agg(*[F.sum(F.col("n") * F.least(F.lit(1.0), F.col("factor") * float(x))) for x in scales[1:-1]]).first()
        at = sum(k <= share * total for k in kept)
        low, high = scales[at], scales[at + 1]
    return float(high)


def mix_sources(documents: DataFrame, targets: dict[str, dict[str, float]] | None = None,
                share: float = 0.5, topics: int = 8, seed: str = "mixture",
                source: str = "source", lang: str = "lang", text: str = "text",
                key: str = "doc_id") -> DataFrame:
    """Sample about ``share`` of the corpus's words so that sources, languages and topics meet targets.

    ``targets`` maps ``source``, ``lang`` or ``topic`` to the shares wanted; a margin without targets
    gets the square roots of its observed shares.  A null source or language is a value like any
    other.  Returns the sampled rows with all their columns and ``_topic``, ``_tokens`` and
    ``_probability``, which replace any of these names: a sample can be mixed again.
    """
    spark, targets = documents.sparkSession, targets or {}
    documents = documents.drop("_probability")
    rows = with_topics(documents, learn_topics(documents, topics, text=text, key=key), text)

    def named(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit("(none)"))

    counts = stored(rows.groupBy(named(source).alias("_s"), named(lang).alias("_l"), F.col("_topic").alias("_t"))
                    .agg(F.sum("_tokens").cast("double").alias("n")), "mixture-counts")
    table = counts.groupBy("_l", "_t").agg(F.sum("n").alias("n")).orderBy("_l", "_t").toPandas()
    total = float(table["n"].sum())
    if not total:
        return rows.withColumn("_probability", F.lit(1.0))
    names, wanted = [], []
    for margin, column in (("lang", "_l"), ("topic", "_t")):
        observed = table.groupby(column)["n"].sum() / total
        goal = targets.get(margin) or flattened(observed.to_dict())
        goal = np.array([goal.get(x, 0.0) for x in observed.index])
        names.append(observed.index.to_list())
        wanted.append(goal / max(1e-12, goal.sum()))
    places = spark.createDataFrame([(x, y, i * len(names[1]) + j) for i, x in enumerate(names[0])
                                    for j, y in enumerate(names[1])], "_l string, _t string, place long")
    sources = (counts.join(F.broadcast(places), ["_l", "_t"]).groupBy("_s")
               .agg(F.collect_list(F.struct("place", (F.col("n") / total).alias("n"))).alias("cells"),
                    F.sqrt(F.sum("n")).alias("goal")))
    if targets.get("source"):
        goals = spark.createDataFrame([(k, float(v)) for k, v in targets["source"].items()], "_s string, goal double")
        sources = sources.drop("goal").join(goals, "_s", "left").fillna(0.0, ["goal"])
    sources = stored(sources, "mixture-sources")
    goals = sources.agg(F.sum("goal")).first()[0]
    sources = sources.withColumn("goal", F.col("goal") / max(1e-12, goals))
    factors = rake_sources(sources, wanted).ravel()

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, place, n, factor = _cell_factors(batch, factors)
            yield pa.record_batch({"_s": batch["_s"].take(pa.array(row)), "place": pa.array(place),
                                   "n": pa.array(n), "factor": pa.array(factor)})

    cells = stored(sources.mapInArrow(spread, "_s string, place long, n double, factor double"), "mixture-factors")
    chance = F.least(F.lit(1.0), F.col("factor") * inclusion_scale(cells, share))
    # Stored, so that its size is known: Spark broadcasts it unless the sources are very many.
    weights = stored(cells.join(F.broadcast(places), "place").select("_s", "_l", "_t", chance.alias("_probability")),
                     "mixture-weights")
    cell = ((named(source) == weights["_s"]) & (named(lang) == weights["_l"]) & (rows["_topic"] == weights["_t"]))
    return (rows.join(weights, cell).filter(unit(rows[key], seed) < weights["_probability"])
            .select(rows["*"], weights["_probability"]))
