"""Player names: one spelling to match on, and the player ids that a name may stand for.

Statistics and rosters carry player ids; projections, drafts and sportsbook pages carry only
names.  Names are compared by :func:`touchback.functions.text.merge_name`, and a name that fits
several players stays open instead of being guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchback.functions.text import merge_name


def player_candidates(weekly: DataFrame, rosters: DataFrame) -> DataFrame:
    """Per merged name, how many player ids carry it in any season, and the id if it is one.

    Weekly rows repeat a player many times, so pairs are made distinct before names are counted.
    """
    known = weekly.select(F.col("player_display_name").alias("name"), "player_id").unionByName(
        rosters.select(F.col("player_name").alias("name"), "player_id"))
    pairs = (known.where(F.col("player_id").isNotNull())
             .select(merge_name("name").alias("merge_name"), "player_id").distinct())
    return (pairs.where("merge_name <> ''").groupBy("merge_name")
            .agg(F.count("*").alias("n_candidates"), F.min("player_id").alias("player_id"))
            .withColumn("player_id", F.when(F.col("n_candidates") == 1, F.col("player_id"))))


def resolve_names(names: DataFrame, candidates: DataFrame) -> DataFrame:
    """One row per distinct (``source``, ``name``) with its player id, where exactly one fits."""
    spelled = names.where(F.col("name").isNotNull()).select("source", "name").distinct()
    return (spelled.withColumn("merge_name", merge_name("name")).join(candidates, "merge_name", "left")
            .select("source", "name", "merge_name",
                    F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates"), "player_id"))
