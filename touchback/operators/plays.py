"""Play-level operators: delivery dedupe, first kickoff and the cover model table.

The feed re-delivers plays (exact repeats and later corrections), so every
play-level job starts from :func:`dedupe_plays`, keyed by ``(game_id, play_id)``.
That key spreads a hot game (one game may hold a large share of all rows)
evenly across tasks; only the small per-game kickoff table is keyed by game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchback.functions import football as fb
from touchback.operators.joins import sequence_by

PLAY_KEY = ("game_id", "play_id")

# The 14 model features, in model order.
COVER_FEATURES = (
    "spread_time", "score_differential", "diff_time_ratio", "posteam_is_home",
    "half_seconds_remaining", "game_seconds_remaining", "down", "ydstogo", "yardline_100",
    "posteam_timeouts_remaining", "defteam_timeouts_remaining", "receive_2h_ko", "is_pat",
    "spread_line_differential")

# The multiclass model appends the half-point flag.
COVER_CLASS_FEATURES = COVER_FEATURES + ("is_half_point_spread",)

# Play context carried next to the features for scoring and reports.
COVER_CONTEXT = (
    "game_id", "play_id", "season", "season_type", "week", "qtr", "home_team", "away_team",
    "posteam", "posteam_type", "result", "spread_line", "total", "total_line", "total_home_score",
    "total_away_score", "ingested_at")


def dedupe_plays(plays: DataFrame) -> DataFrame:
    """One row per ``(game_id, play_id)``: the delivery with the latest ``ingested_at``.

    Rows sharing key and ``ingested_at`` are copies, so whichever survives is
    the same row.  ``row_number() == 1`` lets Spark apply a partial group limit
    before the shuffle, so repeated deliveries are dropped map-side.
    """
    latest_first = Window.partitionBy(*PLAY_KEY).orderBy(F.col("ingested_at").desc())
    return (plays.withColumn("_delivery", F.row_number().over(latest_first))
            .where(F.col("_delivery") == 1).drop("_delivery"))


def first_kickoff(plays: DataFrame) -> DataFrame:
    """Per game with a kickoff: the lowest kickoff ``play_id`` and its ``posteam_type``.

    The side is copied even when NULL (``min_by`` keeps a NULL value).  Input
    should already be deduplicated; the aggregate is partial map-side, so a hot
    game costs one row per task before the shuffle.
    """
    return (plays.where(F.col("play_type") == "kickoff")
            .groupBy("game_id")
            .agg(F.min("play_id").alias("first_ko_play_id"),
                 F.min_by("posteam_type", "play_id").alias("first_ko_side")))


def with_first_kickoff(plays: DataFrame) -> DataFrame:
    """Attach ``first_ko_side`` to every play of its game (NULL without a kickoff).

    The per-game table is one row per game.  No hint is given: adaptive
    execution measures it at runtime and broadcasts it when it is small, and
    otherwise keeps a sort-merge join whose skewed (hot-game) partitions it splits.
    """
    ko = first_kickoff(plays).select("game_id", "first_ko_side")
    return plays.join(ko, "game_id", "left")


def add_cover_features(plays: DataFrame) -> DataFrame:
    """Add the model features and both labels to plays that carry ``first_ko_side``."""
    side = F.col("posteam_type")
    seconds = F.col("game_seconds_remaining")
    return plays.withColumns({
        "spread_time": fb.spread_time(side, "spread_line", seconds),
        "diff_time_ratio": fb.diff_time_ratio("score_differential", seconds),
        "posteam_is_home": fb.posteam_is_home(side),
        "receive_2h_ko": fb.receive_2h_ko("game_half", side, "first_ko_side"),
        "is_pat": fb.is_pat("play_type"),
        "spread_line_differential": fb.spread_line_differential(
            side, "spread_line", "score_differential"),
        "is_half_point_spread": fb.is_half_point_spread("spread_line"),
        "cover_result": fb.cover_result(side, "spread_line", "result"),
        "cover_class": fb.cover_class(side, "spread_line", "result"),
    })


def complete_rows(df: DataFrame, columns) -> DataFrame:
    """Drop rows missing (NULL or NaN) any of ``columns``."""
    return df.na.drop(how="any", subset=list(columns))


def cover_table(plays: DataFrame, multiclass: bool = False) -> DataFrame:
    """The model table: deduplicated plays with features, labels and context.

    The first kickoff is found on the deduplicated plays before any row is
    dropped; then rows missing any feature are removed.
    """
    deduped = dedupe_plays(plays)
    featured = add_cover_features(with_first_kickoff(deduped))
    features = COVER_CLASS_FEATURES if multiclass else COVER_FEATURES
    return complete_rows(featured, features).select(
        *COVER_CONTEXT, *[c for c in COVER_CLASS_FEATURES if c not in COVER_CONTEXT],
        "cover_result", "cover_class")


def cover_features(plays: DataFrame) -> DataFrame:
    """One row per complete play: keys, season, binary label and the 14 features."""
    return cover_table(plays).select("game_id", "play_id", "season", "cover_result",
                                     *COVER_FEATURES)


def cover_class_features(plays: DataFrame) -> DataFrame:
    """Multiclass rows: three-way label, half-point flag and the differential."""
    return cover_table(plays, multiclass=True).select(
        "game_id", "play_id", "cover_class", "is_half_point_spread", "spread_line_differential")


def cover_rate_by_quarter(model_rows: DataFrame) -> DataFrame:
    """Cover rate by quarter and by the sign of the offence's margin over the spread."""
    return (model_rows
            .groupBy("qtr", F.signum("spread_line_differential").cast("int").alias("covering_now"))
            .agg(F.count("*").alias("n_plays"),
                 F.avg("cover_result").cast("double").alias("cover_rate")))


def cover_label_counts(model_rows: DataFrame) -> DataFrame:
    """Frequency of each non-NULL three-way label per season."""
    return (model_rows.where(F.col("cover_class").isNotNull())
            .groupBy("season", "cover_class").agg(F.count("*").alias("n_rows")))


def feature_row_counts(plays: DataFrame) -> DataFrame:
    """Rows left after each stage of the feature build, for auditing."""
    deduped = dedupe_plays(plays)
    raw = plays.agg(F.count("*").alias("n_rows")).select(F.lit("raw").alias("stage"), "n_rows")
    dedup_counts = deduped.agg(F.count("*").alias("deduplicated"),
                               F.count("posteam_type").alias("with_side"))
    stages = dedup_counts.select(F.inline(F.array(
        F.struct(F.lit("deduplicated").alias("stage"), F.col("deduplicated").alias("n_rows")),
        F.struct(F.lit("with_side").alias("stage"), F.col("with_side").alias("n_rows")))))
    complete = cover_features(plays).agg(F.count("*").alias("n_rows")).select(
        F.lit("complete").alias("stage"), "n_rows")
    return raw.unionByName(stages).unionByName(complete)


def game_timeline(plays: DataFrame, game_id: str) -> DataFrame:
    """One game's deduplicated plays in clock order with score and spread context.

    The game filter reaches the Parquet scan; numbering is distributed
    (:func:`sequence_by`), so even a game holding a large share of the feed is
    not sorted in one task.
    """
    one_game = dedupe_plays(plays.where(F.col("game_id") == game_id)).select(
        "play_id", "qtr", "time", "posteam", "play_type", "score_differential",
        "game_seconds_remaining",
        fb.spread_line_differential("posteam_type", "spread_line", "score_differential")
        .alias("spread_line_differential"))
    clock_order = [F.col("game_seconds_remaining").desc_nulls_last(), F.col("play_id").asc()]
    numbered = sequence_by(one_game, clock_order)
    return numbered.select(
        F.col("seq").cast("int").alias("seq"), "play_id", "qtr", "time", "posteam", "play_type",
        "score_differential", "spread_line_differential")


# What decides whether a game ends over its total line, as known when a play starts.
TOTAL_FEATURES = (
    "points_needed", "ahead_of_pace", "total_line", "game_seconds_remaining", "score_gap", "spread_size",
    "yardline_100", "down")


def total_features(rows: DataFrame) -> DataFrame:
    """Add ``TOTAL_FEATURES`` to plays, from the running score only; final scores have no part in them."""
    points = F.coalesce("total_home_score", F.lit(0)) + F.coalesce("total_away_score", F.lit(0))
    played = 1 - F.col("game_seconds_remaining") / 3600.0
    return rows.withColumns({
        "points_needed": F.col("total_line") - points,
        "ahead_of_pace": points - F.col("total_line") * played,
        "score_gap": F.abs("score_differential").cast("double"),
        "spread_size": F.abs("spread_line")})
