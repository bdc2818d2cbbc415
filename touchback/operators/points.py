"""What a field position is worth, from the points scored after every play.

Both measures look ahead within a half.  Plays are therefore cut into blocks of play ids: each play
first looks ahead in its own block, and one row per block then answers for the blocks behind it.  So a
game with a large share of all plays is worked on by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchback.operators.plays import dedupe_plays
from touchback.session import checkpointed

HALF = ("game_id", "game_half")


def counted_plays(plays: DataFrame, block: int = 10_000) -> DataFrame:
    """Downs from scrimmage with a known score; ``lead`` is the home side's as the play starts."""
    home = F.col("posteam_type") == "home"
    return (dedupe_plays(plays)
            .where(F.col("down").isin(1, 2, 3, 4) & F.col("yardline_100").between(1, 99)
                   & F.col("posteam_type").isin("home", "away")
                   & F.col("score_differential").isNotNull() & F.col("game_half").isNotNull())
            .select("game_id", "play_id", "game_half", "season", "home_team", "away_team",
                    F.when(home, 1).otherwise(-1).alias("side"), F.col("result").cast("double").alias("result"),
                    F.col("down").cast("int").alias("down"),
                    F.floor((F.col("yardline_100") - 1) / 10).cast("int").alias("zone"),
                    F.when(home, F.col("score_differential")).otherwise(-F.col("score_differential"))
                    .cast("double").alias("lead"),
                    F.floor(F.col("play_id") / block).cast("bigint").alias("block")))


def closing_leads(counted: DataFrame) -> DataFrame:
    """Per half the lead it ends with: that of the game's next play, else the final result.

    A game has a handful of halves, so joining them to its plays keeps the rows in proportion.
    """
    ends = counted.groupBy(*HALF).agg(
        F.max("play_id").alias("last_play"), F.max_by(F.coalesce("result", "lead"), "play_id").alias("final"))
    after = (counted.select("game_id", "play_id", "lead").join(ends, "game_id")
             .where(F.col("play_id") > F.col("last_play"))
             .groupBy(*HALF).agg(F.min_by("lead", "play_id").alias("resumed")))
    return ends.join(after, list(HALF), "left").select(*HALF, F.coalesce("resumed", "final").alias("closing"))


def with_next_score(plays: DataFrame, block: int = 10_000) -> DataFrame:
    """Counted plays with what follows them in their half.

    ``next`` is the next play (side, down, zone, lead), NULL for the half's last one; ``change`` and
    ``next_points`` are what the offence gains by this play and by the next score, 0 without one.
    """
    counted = checkpointed(counted_plays(plays, block))
    # Descending order, so that "later plays" are the frame Spark extends row by row.
    ahead = Window.partitionBy(*HALF, "block").orderBy(F.col("play_id").desc())
    state = F.struct("side", "down", "zone", "lead")
    turn = F.col("next.lead")
    rows = (counted.withColumn("next", F.lag(state).over(ahead))
            .withColumn("scored", F.last(F.when(turn != F.col("lead"), turn), ignorenulls=True).over(
                ahead.rowsBetween(Window.unboundedPreceding, Window.currentRow))))

    blocks = rows.groupBy(*HALF, "block").agg(
        F.min_by(F.struct(state.alias("state"), "scored"), "play_id").alias("first"),
        F.max_by("lead", "play_id").alias("last_lead"))
    order = Window.partitionBy(*HALF).orderBy("block")
    later = Window.partitionBy(*HALF).orderBy(F.col("block").desc())
    opening = F.col("first.state.lead")
    blocks = (blocks.withColumn("turn", F.when(F.lag("last_lead").over(order) != opening, opening)
                                .otherwise(F.col("first.scored")))
              .select(*HALF, "block", F.lag("first.state").over(later).alias("next_block"),
                      F.last("turn", ignorenulls=True).over(
                          later.rowsBetween(Window.unboundedPreceding, -1)).alias("scored_later"))
              .join(closing_leads(counted), list(HALF)))

    def gain(lead: Column) -> Column:
        return (lead - F.col("lead")) * F.col("side")

    return (rows.join(blocks, [*HALF, "block"]).withColumn("next", F.coalesce("next", "next_block"))
            .withColumns({"change": gain(F.coalesce("next.lead", "closing")),
                          "next_points": gain(F.coalesce("scored", "scored_later", "closing"))})
            .select("game_id", "play_id", "season", "home_team", "away_team", "side", "down", "zone", "next",
                    "change", "next_points"))


def expected_points(scored: DataFrame) -> DataFrame:
    """Mean points of the next score in the half, by down and ten-yard zone (0 is next to the goal)."""
    return scored.groupBy("down", "zone").agg(
        F.count("*").alias("n_plays"), F.avg("next_points").alias("expected_points"))


def team_points_added(scored: DataFrame) -> DataFrame:
    """Points added per play by each team's offence, and allowed by its defence, per season.

    A play adds what it scores, or the worth of the next position, less the worth of its own.
    """
    worth = expected_points(scored)  # at most 40 rows
    here = worth.select("down", "zone", F.col("expected_points").alias("here"))
    there = worth.select(F.col("down").alias("next_down"), F.col("zone").alias("next_zone"),
                         F.col("expected_points").alias("there"))
    valued = (scored.withColumns({"next_down": F.col("next.down"), "next_zone": F.col("next.zone")})
              .join(F.broadcast(here), ["down", "zone"])
              .join(F.broadcast(there), ["next_down", "next_zone"], "left"))
    position = F.coalesce(F.col("there") * F.col("side") * F.col("next.side"), F.lit(0.0))
    added = F.when(F.col("change") != 0, F.col("change")).otherwise(position) - F.col("here")
    at_home = F.col("side") == 1
    roles = F.array(*[F.struct(F.when(at_home == home, F.col("home_team")).otherwise(F.col("away_team")).alias("team"),
                               F.lit(home).alias("offence")) for home in (True, False)])
    rows = valued.select("season", added.alias("added"), F.inline(roles))
    offence = F.col("offence")
    return rows.groupBy("season", "team").agg(
        F.count(F.when(offence, 1)).alias("n_offence"), F.avg(F.when(offence, F.col("added"))).alias("offence_added"),
        F.count(F.when(~offence, 1)).alias("n_defence"), F.avg(F.when(~offence, F.col("added"))).alias("defence_allowed"))
