"""Fantasy valuation: replacement levels, value over replacement, ranks, draft wins.

Ranks and k-th values are computed from per-position value counts: a partial
aggregate collapses players with equal points, and the cumulative counts run over
range partitions of the distinct values, so no position is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchback.operators.joins import running_totals, sequence_by

# Replacement depth per position: the k-th best projected player sets the level.
REPLACEMENT_DEPTH = {"QB": 12, "RB": 36, "WR": 48, "TE": 12}

# Bonus added to quarterback projections by the point adjustment.
QB_BONUS = 22.0


def depth_table(spark: SparkSession, depths: dict[str, int] = REPLACEMENT_DEPTH) -> DataFrame:
    return spark.createDataFrame(sorted(depths.items()), "position string, depth int")


def _point_counts(projections: DataFrame) -> DataFrame:
    """Per position and distinct points: rows with those points and rows with more."""
    counts = (projections.where(F.col("projected_points").isNotNull())
              .groupBy("position", "projected_points").agg(F.count("*").alias("peers")))
    counts = running_totals(counts, ["position"], F.col("projected_points").desc(), ["peers"])
    return counts.withColumn("above", F.col("peers_cum") - F.col("peers")).drop("peers_cum")


def _levels_from_counts(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The k-th largest points per wanted position from per-value counts.

    ``wanted`` is the depth table (one row per configured position) and the
    matches are at most one row per position, so both sides broadcast.
    """
    hit = counts.join(F.broadcast(wanted), "position").where(
        (F.col("above") < F.col("depth")) & (F.col("above") + F.col("peers") >= F.col("depth")))
    return F.broadcast(wanted).join(
        F.broadcast(hit.select("position", F.col("projected_points").alias("replacement_points"))),
        "position", "left").select("position", "depth", "replacement_points")


def replacement_levels(projections: DataFrame,
                       depths: dict[str, int] = REPLACEMENT_DEPTH) -> DataFrame:
    """The k-th largest projected points per position, ties counted separately.

    Every configured position gets a row; too few players gives NULL.
    """
    wanted = depth_table(projections.sparkSession, depths)
    return _levels_from_counts(_point_counts(projections), wanted)


def fantasy_valuation(projections: DataFrame,
                      depths: dict[str, int] = REPLACEMENT_DEPTH) -> DataFrame:
    """Value over replacement and average-tie position rank for every projection row.

    The per-value counts are computed once and feed both the replacement
    levels and the ranks.
    """
    counts = _point_counts(projections)
    levels = _levels_from_counts(counts, depth_table(projections.sparkSession, depths)).select(
        "position", "replacement_points")
    ranks = counts.select("position", "projected_points",
                          (F.col("above") + (F.col("peers") + 1) / 2.0).alias("position_rank"))
    valued = (projections.join(F.broadcast(levels), "position", "left")
              .join(ranks, ["position", "projected_points"], "left"))
    return valued.select(
        "list_order", "player", "position", "projected_points",
        (F.col("projected_points") - F.col("replacement_points")).alias("vorp"),
        F.col("position_rank").cast("double"))


def adjusted_projections(projections: DataFrame, bonus: float = QB_BONUS) -> DataFrame:
    """Projections with a fixed bonus added to quarterbacks."""
    return projections.select(
        "list_order", "player", "position",
        F.when(F.col("position") == "QB", F.col("projected_points") + F.lit(bonus))
        .otherwise(F.col("projected_points")).alias("projected_points"))


def winning_roster_counts(picks: DataFrame, projections: DataFrame) -> DataFrame:
    """How often each projected player is on a draft's winning roster, and the rank.

    A pick scores the points of the lowest-ordered projection with its exact
    name (0 when unknown or NULL).  The winner of a draft has the most points,
    ties to the lowest team index.  Every step is a keyed aggregate or an
    equi-join, and the overall rank is a distributed numbering.
    """
    points = (projections.groupBy("player")
              .agg(F.min_by("projected_points", "list_order").alias("points")))
    scored = picks.join(points, "player", "left").withColumn(
        "points", F.coalesce("points", F.lit(0.0)))
    teams = scored.groupBy("draft_id", "team_idx").agg(
        F.sum(F.col("points").cast("decimal(18,6)")).alias("team_points"))
    winners = (teams.groupBy("draft_id")
               .agg(F.max_by("team_idx", F.struct("team_points", -F.col("team_idx")))
                    .alias("team_idx")))
    wins = (picks.join(winners, ["draft_id", "team_idx"], "left_semi")
            .groupBy("player").agg(F.count("*").alias("wins")))
    ranked = projections.select("list_order", "player").join(wins, "player", "left").withColumn(
        "wins", F.coalesce("wins", F.lit(0)).cast("bigint"))
    numbered = sequence_by(ranked, [F.col("wins").desc(), F.col("list_order").asc()],
                           "overall_rank")
    return numbered.select("list_order", "player", "wins",
                           F.col("overall_rank").cast("bigint"))
