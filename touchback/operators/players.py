"""Player operators: weekly consistency, qualification, leaders and reconciliations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchback.functions.text import stripped
from touchback.sources.schemas import WEEKLY_MEASURES

# More than this many non-missing completion rows makes a player-season "qualified".
MIN_GAMES_EXCLUSIVE = 10


def player_consistency(weekly: DataFrame, measures: Sequence[str] = WEEKLY_MEASURES,
                       keys: Sequence[str] = ("player_display_name", "season"),
                       qualified_only: bool = False) -> DataFrame:
    """Mean and sample deviation of each weekly measure per player-season.

    ``games`` (non-NULL completions) is kept only above ten; groups are never
    dropped unless ``qualified_only``.  One hash aggregate with map-side partial
    aggregation, so a prolific player never lands whole in one task.
    """
    games = F.count("completions")
    aggs = [F.when(games > MIN_GAMES_EXCLUSIVE, games).alias("games")]
    for m in measures:
        aggs += [F.avg(m).alias(f"{m}_mean"), F.stddev_samp(m).alias(f"{m}_std")]
    out = weekly.groupBy(*keys).agg(*aggs)
    return out.where(F.col("games").isNotNull()) if qualified_only else out


def qualified_players(weekly: DataFrame) -> DataFrame:
    """Player-seasons with more than ten non-missing completion rows."""
    games = F.count("completions")
    return (weekly.groupBy("player_display_name", "season").agg(games.alias("games"))
            .where(F.col("games") > MIN_GAMES_EXCLUSIVE))


def top_fantasy_weeks(weekly: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best PPR weeks per season and position (exact repeats counted once).

    ``row_number() <= n`` lets Spark keep only the top ``n`` per group in each
    task before the shuffle, so the shuffle is bounded by groups x tasks x n.
    """
    rows = (weekly.where(F.col("position").isNotNull() & F.col("fantasy_points_ppr").isNotNull())
            .distinct())
    order = Window.partitionBy("season", "position").orderBy(
        F.col("fantasy_points_ppr").desc(), F.col("player_id").asc(), F.col("week").asc())
    ranked = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("season", "position", F.col("rank").cast("int").alias("rank"),
                         "player_id", "player_display_name", "week", "fantasy_points_ppr")


def namesake_collisions(weekly: DataFrame) -> DataFrame:
    """Display names (trimmed) shared by several player ids, with the sorted ids."""
    pairs = (weekly.where(F.col("player_id").isNotNull() & F.col("player_display_name").isNotNull())
             .select(stripped("player_display_name").alias("display_name"), "player_id").distinct())
    return (pairs.groupBy("display_name")
            .agg(F.count("*").alias("n_ids"), F.array_sort(F.collect_list("player_id"))
                 .alias("player_ids"))
            .where(F.col("n_ids") >= 2))


def weekly_without_roster(weekly: DataFrame, rosters: DataFrame) -> DataFrame:
    """Player-seasons with weekly statistics but no roster row for the same id and season."""
    rostered = rosters.where(F.col("player_id").isNotNull()).select("player_id", "season")
    return (weekly.select("player_id", "season", "week")
            .join(rostered, ["player_id", "season"], "left_anti")
            .groupBy("player_id", "season").agg(F.count_distinct("week").alias("n_weeks")))


def roster_team_changes(rosters: DataFrame) -> DataFrame:
    """Players whose roster team in season ``s`` differs from one they had in ``s - 1``."""
    stints = (rosters.where(F.col("player_id").isNotNull())
              .select("player_id", "season", "team").distinct())
    before = stints.select("player_id", (F.col("season") + 1).alias("season"),
                           F.col("team").alias("from_team"))
    after = stints.select("player_id", "season", F.col("team").alias("to_team"))
    return (before.join(after, ["player_id", "season"], "inner")
            .where(F.col("from_team") != F.col("to_team"))
            .select("player_id", "season", "from_team", "to_team"))


def approx_fantasy_quantiles(weekly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th PPR percentiles per season and position.

    ``percentile_approx`` keeps a bounded quantile sketch per group (rank error
    about 1/accuracy of the group size) and returns actual values.
    """
    q = F.percentile_approx("fantasy_points_ppr", [0.1, 0.5, 0.9], accuracy)
    rows = weekly.where(F.col("position").isNotNull() & F.col("fantasy_points_ppr").isNotNull())
    out = rows.groupBy("season", "position").agg(F.count("*").alias("n"), q.alias("q"))
    return out.select("season", "position", "n", F.col("q")[0].alias("p10"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def approx_distinct_players(weekly: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Rows and approximate distinct players per season and team (HLL sketches).

    Each group keeps a DataSketches HLL sketch of at most 2^lg_config_k
    registers, merged map-side like any partial aggregate.  Small groups stay in
    the sketch's coupon mode, which counts them exactly; HyperLogLog++ at 1%
    error was measured off by up to 6% on groups under 100 players (register
    collisions).  At lg_config_k = 14 the relative standard error of large
    counts is about 0.8%.
    """
    sketch = F.hll_sketch_agg("player_id", lg_config_k)
    return (weekly.groupBy("season", "recent_team")
            .agg(F.count("*").alias("n_rows"),
                 F.hll_sketch_estimate(sketch).alias("approx_players")))


def season_total_mismatches(weekly: DataFrame, seasonal: DataFrame,
                            measures: Sequence[str] = WEEKLY_MEASURES,
                            tolerance: float = 0.01) -> DataFrame:
    """Player-season measures whose weekly sum disagrees with the seasonal table.

    Weekly rows repeating a (player, season, week) are copies and count once.
    Both sides are aggregated to one row per (player_id, season, season_type)
    before a full outer join; a player-season present on one side only is
    reported with the other side NULL.  One output row per disagreeing measure.
    """
    keys = ["player_id", "season", "season_type"]
    weeks = weekly.dropDuplicates(["player_id", "season", "week"])
    sums = weeks.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
    totals = seasonal.select(*keys, *measures)
    joined = sums.alias("w").join(totals.alias("s"), keys, "full_outer")
    long = joined.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"w.{m}").alias("weekly_total"),
                 F.col(f"s.{m}").alias("seasonal_total")) for m in measures])))
    diff = F.col("weekly_total") - F.col("seasonal_total")
    return long.withColumn("difference", diff).where(
        (F.col("weekly_total").isNull() != F.col("seasonal_total").isNull())
        | (F.abs(F.col("difference")) > tolerance))
