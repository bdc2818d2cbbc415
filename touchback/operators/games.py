"""Game-level summaries: results against the spread, team records, win totals.

Every summary starts from :func:`game_results`, one row per game built by a
partial (map-side) aggregate over deduplicated plays, so a hot game never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchback.functions import football as fb
from touchback.functions.text import number_after, number_before, stripped
from touchback.operators.joins import running_totals
from touchback.operators.plays import dedupe_plays

GAME_COLUMNS = ("season", "week", "season_type", "home_team", "away_team",
                "home_score", "away_score", "result", "spread_line")


def game_results(plays: DataFrame) -> DataFrame:
    """One row per game: teams, final score, spread, deduplicated play count, home cover.

    Game-level values come from the latest delivered row, then the highest play_id.
    """
    latest = F.max_by(F.struct(*GAME_COLUMNS), F.struct("ingested_at", "play_id"))
    games = (dedupe_plays(plays).groupBy("game_id")
             .agg(F.count("*").alias("n_plays"), latest.alias("g")))
    return games.select(
        "game_id", *[F.col(f"g.{c}").alias(c) for c in GAME_COLUMNS], "n_plays",
        fb.home_cover("g.result", "g.spread_line").alias("home_cover"))


def _settled(games: DataFrame) -> DataFrame:
    return games.where(F.col("result").isNotNull() & F.col("spread_line").isNotNull())


def team_ats_records(games: DataFrame) -> DataFrame:
    """Covers, failures and pushes per team and season, each game counted for both sides."""
    margin = F.col("result") - F.col("spread_line")
    sides = _settled(games).select(
        "season",
        F.inline(F.array(
            F.struct(F.col("home_team").alias("team"), F.signum(margin).alias("edge")),
            F.struct(F.col("away_team").alias("team"), F.signum(-margin).alias("edge")))))
    return (sides.groupBy("team", "season")
            .agg(F.count("*").alias("games"),
                 F.count_if(F.col("edge") > 0).alias("covers"),
                 F.count_if(F.col("edge") < 0).alias("fails"),
                 F.count_if(F.col("edge") == 0).alias("pushes"))
            .withColumn("cover_rate", F.col("covers") / F.col("games")))


def spread_error_by_season(games: DataFrame) -> DataFrame:
    """How well the spread predicted final margins, per season."""
    err = F.col("result") - F.col("spread_line")
    return (_settled(games).groupBy("season")
            .agg(F.count("*").alias("n_games"),
                 F.avg(F.abs(err)).alias("mae"),
                 F.avg(err).alias("bias"),
                 F.avg(fb.flag(err > 0)).alias("home_cover_rate"),
                 F.avg(fb.flag(err == 0)).alias("push_rate")))


def win_total_outcomes(games: DataFrame, win_totals: DataFrame) -> DataFrame:
    """Regular-season wins of each team against its preseason win-total line."""
    reg = games.where((F.col("season_type") == "REG") & F.col("home_score").isNotNull()
                      & F.col("away_score").isNotNull())
    home_pts, away_pts = F.col("home_score"), F.col("away_score")
    team_games = reg.select(
        "season",
        F.inline(F.array(
            F.struct(F.col("home_team").alias("team"),
                     F.when(home_pts > away_pts, 1.0).when(home_pts == away_pts, 0.5)
                     .otherwise(0.0).alias("win")),
            F.struct(F.col("away_team").alias("team"),
                     F.when(away_pts > home_pts, 1.0).when(home_pts == away_pts, 0.5)
                     .otherwise(0.0).alias("win")))))
    wins = team_games.groupBy("season", "team").agg(
        F.sum("win").alias("wins"), F.count("*").alias("n_games"))
    joined = win_totals.join(wins, ["season", "team"], "left")
    wins_col = F.coalesce(F.col("wins"), F.lit(0.0))
    return joined.select(
        "season", "team", "line", "over_odds", "under_odds",
        wins_col.alias("wins"),
        F.coalesce(F.col("n_games"), F.lit(0)).cast("bigint").alias("n_games"),
        F.when(wins_col > F.col("line"), "over").when(wins_col < F.col("line"), "under")
        .when(wins_col == F.col("line"), "push").alias("outcome"))


def line_discrepancies(game_lines: DataFrame, games: DataFrame) -> DataFrame:
    """Home scoring lines that disagree with the spread carried by the play feed."""
    home_lines = (game_lines.where(F.col("side") == "home")
                  .select("game_id", "line").distinct())
    joined = home_lines.join(games.select("game_id", "spread_line"), "game_id", "inner")
    return joined.where(~F.col("line").eqNullSafe(F.col("spread_line"))).select(
        "game_id", "line", "spread_line",
        (F.col("line") - F.col("spread_line")).alias("difference"))


def plays_with_team_names(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Game results with full team names, flagging division games."""
    lookup = teams.select("team_abbr", "team_name", "team_division")
    home = lookup.select(F.col("team_abbr").alias("home_team"),
                         F.col("team_name").alias("home_name"),
                         F.col("team_division").alias("home_division"))
    away = lookup.select(F.col("team_abbr").alias("away_team"),
                         F.col("team_name").alias("away_name"),
                         F.col("team_division").alias("away_division"))
    joined = games.join(home, "home_team", "left").join(away, "away_team", "left")
    return joined.select(
        "game_id", "home_name", "away_name",
        (F.col("home_division") == F.col("away_division")).alias("same_division"))


def draft_targets(plays: DataFrame) -> DataFrame:
    """The two abandoned baseline targets per game, for audit only (never train on them)."""
    alt_cover = F.when((F.col("result") + F.col("spread_line")) > 0, 1).when(
        (F.col("result") + F.col("spread_line")) <= 0, 0).cast("int")
    return plays.select(
        "game_id", alt_cover.alias("alt_cover"),
        (F.col("result") + F.col("total")).cast("int").alias("alt_sum")).distinct()


def games_misfiled_season(plays: DataFrame) -> DataFrame:
    """Games whose season label disagrees with the season their date falls in."""
    pairs = (plays.where(F.col("game_date").isNotNull())
             .select("game_id", "season", "game_date").distinct())
    as_date = F.when(F.col("game_date").rlike(r"^\d{4}-\d{2}-\d{2}$"),
                     F.try_to_date(F.col("game_date"), "yyyy-MM-dd"))
    dated = pairs.select("game_id", "season", as_date.alias("game_date"))
    dated = dated.withColumn("derived_season", fb.season_of("game_date"))
    return dated.where(F.col("derived_season").isNull()
                       | (F.col("derived_season") != F.col("season")))


def game_weather(plays: DataFrame) -> DataFrame:
    """One row per game: conditions, temperature, humidity, wind, rain flag and temperature decile.

    Readings come from the game's latest delivered row; what its number columns lack is read from
    the weather text.  The decile says how many tenths of the games with a reading were colder.
    """
    reading = F.max_by(F.struct("weather", "temp", "wind"), F.struct("ingested_at", "play_id"))
    games = plays.groupBy("game_id").agg(reading.alias("r")).select("game_id", "r.*")
    conditions = stripped(F.substring_index("weather", "Temp:", 1))
    games = games.select(
        "game_id", F.when(conditions != "", conditions).alias("conditions"),
        F.coalesce("temp", number_after("weather", "Temp:")).alias("temperature"),
        number_after("weather", "Humidity:").alias("humidity"),
        F.coalesce("wind", number_before("weather", "mph")).alias("wind_speed"),
        F.contains(F.lower("weather"), F.lit("rain")).cast("int").alias("is_rain"))
    counts = (games.where("temperature IS NOT NULL").groupBy("temperature").agg(F.count("*").alias("n"))
              .withColumn("all", F.lit(1)))
    ranked = running_totals(counts, ["all"], F.col("temperature"), ["n"])
    total = ranked.groupBy("all").agg(F.sum("n").alias("total"))
    colder = F.col("n_cum") - F.col("n")
    deciles = ranked.join(total, "all").select(
        "temperature", (F.floor(10 * colder / F.col("total")) + 1).cast("int").alias("temp_decile"))
    return games.join(deciles, "temperature", "left").select(
        "game_id", "conditions", "temperature", "humidity", "wind_speed", "is_rain", "temp_decile")
