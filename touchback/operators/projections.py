"""Fantasy projections for a season from the seasons before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def season_points(weekly: DataFrame) -> DataFrame:
    """Regular-season fantasy points per player and season; repeated weeks count once, NULL without any."""
    return (weekly.where(F.col("season_type") == "REG").dropDuplicates(["player_id", "season", "week"])
            .groupBy("player_id", "season").agg(F.sum("fantasy_points_ppr").alias("points")))


def project_season(weekly: DataFrame, season: int) -> DataFrame:
    """Points of everyone who played the regular season before ``season``, projected from earlier seasons.

    A line fitted to all earlier pairs of consecutive seasons says how much of last season's points
    remains.  Without such pairs last season's points stand as they are; a player without points gets
    the mean of all earlier player-seasons, or 0 if there are none.
    """
    past = weekly.where(F.col("season") < season)
    points = season_points(past)
    before = points.select("player_id", (F.col("season") + 1).alias("season"), F.col("points").alias("last"))
    fitted = points.join(before, ["player_id", "season"]).agg(
        F.regr_slope("points", "last").alias("slope"), F.regr_intercept("points", "last").alias("intercept")).first()
    mean = points.agg(F.avg("points")).first()[0]
    line = F.col("last")
    if fitted["slope"] is not None:
        line = line * fitted["slope"] + fitted["intercept"]
    names = past.groupBy("player_id").agg(
        F.max_by(F.struct("player_display_name", "position"), F.struct("season", "week")).alias("own"))
    return (before.where(F.col("season") == season).join(names, "player_id")
            .select(F.lit(season).alias("season"), "player_id", F.col("own.player_display_name").alias("player"),
                    F.col("own.position").alias("position"),
                    F.coalesce(line, F.lit(mean), F.lit(0.0)).alias("projected_points")))


def with_actual_points(projected: DataFrame, weekly: DataFrame) -> DataFrame:
    """Projections beside the points that the players went on to score, where the season was played."""
    actual = season_points(weekly).withColumnRenamed("points", "actual_points")
    return projected.join(actual, ["player_id", "season"], "left").select(*projected.columns, "actual_points")
