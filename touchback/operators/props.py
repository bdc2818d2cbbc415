"""Sportsbook player props: page extraction and current-line tables.

Pages are parsed where they are stored: ``mapInArrow`` hands each task Arrow
batches of pages and gets back one row per player entry, so page bodies never
cross a shuffle or reach the driver.  Everything after parsing (cleaning odds
and lines, latest-capture selection, the wide table) is built-in Spark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from touchback.functions import football as fb
from touchback.functions.text import clean_line, clean_odds, merge_name, stat_from_url
from touchback.operators.html_pages import outcome_labels, player_entries

# The eight statistics of the wide props table, in column order.
WIDE_STATS = ("receptions", "rec_yards", "rec_tds", "rush_yards", "rush_tds", "pass_yards",
              "pass_tds", "qb_ints")

# The weekly measure that settles each of them, and what one unit is worth in fantasy points.
SETTLED_BY = dict(zip(WIDE_STATS, (
    "receptions", "receiving_yards", "receiving_tds", "rushing_yards", "rushing_tds", "passing_yards",
    "passing_tds", "interceptions"), strict=True))
FANTASY_WEIGHTS = dict(zip(WIDE_STATS, (1.0, 0.1, 6.0, 0.1, 6.0, 0.04, 4.0, -2.0), strict=True))

RAW_ENTRY_SCHEMA = (
    "page_id bigint, pos int, stat string, player_name string, over_label string, "
    "over_odds_text string, under_label string, under_odds_text string, "
    "captured_at timestamp_ntz")

LABEL_SCHEMA = "page_id bigint, label_pos int, label string"

# Pages whose text and entries are held in Python at the same time.
PAGES_AT_ONCE = 64

ENTRY_VALUES = ("over_line", "over_odds", "under_line", "under_odds")


def few_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same pages in batches of at most ``PAGES_AT_ONCE``.

    Spark fills a batch by rows, not bytes, so one may hold hundreds of megabytes of pages; only a few of
    them are then ever held as Python text, with what was found on them.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def _entry_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_pages(batches):
        source, cols = [], [[] for _ in range(6)]
        for i, html in enumerate(batch.column("html").to_pylist()):
            for entry in player_entries(html):
                source.append(i)
                for col, value in zip(cols, entry):
                    col.append(value)
        take = pa.array(source, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id").take(take), pa.array(cols[0], pa.int32()),
             batch.column("stat").take(take),
             *[pa.array(c, pa.string()) for c in cols[1:]],
             batch.column("captured_at").take(take)],
            names=["page_id", "pos", "stat", "player_name", "over_label", "over_odds_text",
                   "under_label", "under_odds_text", "captured_at"])


def extract_prop_rows(pages: DataFrame) -> DataFrame:
    """One row per player entry on a page: typed line and odds for over and under."""
    raw = (pages.select("page_id", "html", stat_from_url("url").alias("stat"), "captured_at")
           .mapInArrow(_entry_batches, RAW_ENTRY_SCHEMA))
    return raw.select(
        "page_id", "pos", "stat", "player_name",
        clean_line("over_label").alias("over_line"), clean_odds("over_odds_text").alias("over_odds"),
        clean_line("under_label").alias("under_line"),
        clean_odds("under_odds_text").alias("under_odds"), "captured_at")


def _label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_pages(batches):
        source, positions, labels = [], [], []
        for i, html in enumerate(batch.column("html").to_pylist()):
            for j, label in enumerate(outcome_labels(html)):
                source.append(i)
                positions.append(j)
                labels.append(label)
        take = pa.array(source, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id").take(take), pa.array(positions, pa.int32()),
             pa.array(labels, pa.string())], names=["page_id", "label_pos", "label"])


def extract_outcome_labels(pages: DataFrame) -> DataFrame:
    """Every outcome label inside each expanded accordion, numbered per page."""
    return pages.select("page_id", "html").mapInArrow(_label_batches, LABEL_SCHEMA)


def _latest_order() -> F.Column:
    """Latest capture first, then lowest page id, then lowest position."""
    return F.struct("captured_at", (-F.col("page_id")).alias("np"), (-F.col("pos")).alias("nq"))


def latest_prop_lines(entries: DataFrame) -> DataFrame:
    """Per player and statistic, the values of the most recent entry.

    A keyed ``max_by`` aggregate: partial per task, so a statistic captured
    many times costs one row per task before the shuffle.
    """
    latest = F.max_by(F.struct(*ENTRY_VALUES, "captured_at"), _latest_order())
    return (entries.groupBy("player_name", "stat").agg(latest.alias("e"))
            .select("player_name", "stat", *[F.col(f"e.{c}").alias(c) for c in ENTRY_VALUES],
                    F.col("e.captured_at").alias("captured_at")))


def props_wide(latest: DataFrame, stats: Sequence[str] = WIDE_STATS) -> DataFrame:
    """One row per player with line, odds and capture time for each statistic.

    Each (player, statistic) has one row in ``latest``, so a conditional
    aggregate per player builds the wide row without joins or pivots.
    """
    rows = latest.where(F.col("stat").isin(list(stats)))
    aggs = []
    for s in stats:
        hit = F.col("stat") == s
        aggs += [F.max(F.when(hit, F.col(c))).alias(f"{s}_{c}") for c in ENTRY_VALUES]
        aggs.append(F.max(F.when(hit, F.col("captured_at"))).alias(f"{s}_timestamp"))
    return rows.groupBy("player_name").agg(*aggs)


def prop_line_movement(entries: DataFrame) -> DataFrame:
    """First and latest over line per player and statistic, with at least two captures."""
    order = F.struct("captured_at", "page_id", "pos")
    point = F.struct("over_line", "captured_at")
    moves = (entries.where(F.col("over_line").isNotNull())
             .groupBy("player_name", "stat")
             .agg(F.count("*").alias("n_captures"), F.min_by(point, order).alias("first"),
                  F.max_by(point, order).alias("last"))
             .where(F.col("n_captures") >= 2))
    return moves.select(
        "player_name", "stat", "n_captures", F.col("first.over_line").alias("first_line"),
        F.col("last.over_line").alias("last_line"),
        (F.col("last.over_line") - F.col("first.over_line")).alias("change"),
        F.col("first.captured_at").alias("first_at"), F.col("last.captured_at").alias("last_at"))


def player_props_history(entries: DataFrame) -> DataFrame:
    """Every distinct quote per player and statistic, with when it was first and last seen.

    A quote is the (over line, over odds, under line, under odds) tuple; a
    missing value is part of the quote.  One keyed aggregate, partial per task,
    so a quote repeated on many pages costs one row per task before the shuffle.
    """
    keys = ["player_name", "stat", *ENTRY_VALUES]
    return (entries.groupBy(*keys)
            .agg(F.min("captured_at").alias("first_seen"), F.max("captured_at").alias("last_seen"),
                 F.count("*").alias("n_captures")))


def prop_market_hold(latest: DataFrame) -> DataFrame:
    """Implied over/under probabilities and the bookmaker's margin per current prop."""
    p_over = fb.implied_probability("over_odds")
    p_under = fb.implied_probability("under_odds")
    return latest.select("player_name", "stat", p_over.alias("p_over"),
                         p_under.alias("p_under"), (p_over + p_under - 1).alias("hold"))


def season_totals(weekly: DataFrame, season: int) -> DataFrame:
    """Regular-season total of each quoted statistic per player: (player_id, stat, actual).

    A repeated week counts once; missing values are skipped, and a total of none is NULL.
    """
    weeks = (weekly.where((F.col("season") == season) & (F.col("season_type") == "REG"))
             .dropDuplicates(["player_id", "season", "week"]))
    sums = weeks.groupBy("player_id").agg(*[F.sum(m).alias(s) for s, m in SETTLED_BY.items()])
    return sums.unpivot("player_id", list(SETTLED_BY), "stat", "actual")


def settle_props(entries: DataFrame, candidates: DataFrame, totals: DataFrame) -> DataFrame:
    """What one unit on each side of every quoted season prop returned.

    ``candidates`` gives the player behind a name (:func:`touchback.operators.names.player_candidates`).
    Quotes of one player share a key, but both lookups hold one row per key, so a much quoted player
    only makes adaptive execution split the quotes.
    """
    quotes = (entries.where(F.col("stat").isin(list(SETTLED_BY)))
              .withColumn("merge_name", merge_name("player_name"))
              .join(candidates.select("merge_name", "player_id"), "merge_name", "left")
              .join(totals, ["player_id", "stat"], "left"))
    margin = {"over": F.col("actual") - F.col("over_line"), "under": F.col("under_line") - F.col("actual")}
    return quotes.select("page_id", "pos", "player_name", "stat", "player_id", "actual", *[
        fb.bet_profit(margin[side], f"{side}_odds").alias(f"{side}_return") for side in margin])


def weekly_records(weekly: DataFrame, season: int) -> DataFrame:
    """Each player's regular season by quoted statistic: games, mean and sample deviation of a week.

    A repeated week counts once; missing values are no games.
    """
    weeks = (weekly.where((F.col("season") == season) & (F.col("season_type") == "REG"))
             .dropDuplicates(["player_id", "season", "week"]))
    records = weeks.groupBy("player_id").agg(*[
        F.struct(F.lit(stat).alias("stat"), F.count(measure).alias("games"), F.avg(measure).alias("mean"),
                 F.stddev_samp(measure).alias("deviation")).alias(stat) for stat, measure in SETTLED_BY.items()])
    return records.select("player_id", F.inline(F.array(*SETTLED_BY)))


@F.pandas_udf(DoubleType())
def normal_share_below(z: pd.Series) -> pd.Series:
    """Share of the standard normal distribution below ``z``; Spark has no such function."""
    return z.map(lambda x: math.erfc(-x / math.sqrt(2)) / 2)


def price_props(latest: DataFrame, candidates: DataFrame, records: DataFrame, season_games: int = 17,
                least_games: int = 11) -> DataFrame:
    """Chance and expected profit of both sides of each current season-long prop.

    The season's total is taken as the sum of ``season_games`` independent weeks like those on record.
    Players with fewer than ``least_games`` games get no chance, nor do sides without a line; a side
    without odds has a chance but no profit.
    """
    props = (latest.where(F.col("stat").isin(list(SETTLED_BY)))
             .withColumn("merge_name", merge_name("player_name"))
             .join(candidates.select("merge_name", "player_id"), "merge_name", "left")
             .join(records, ["player_id", "stat"], "left"))
    mean, deviation = F.col("mean") * season_games, F.col("deviation") * math.sqrt(season_games)
    ahead = {"over": mean - F.col("over_line"), "under": F.col("under_line") - mean}
    # Without any deviation the total is certain; the divisor 1 only keeps the unused branch defined.
    spread = F.when(deviation > 0, deviation).otherwise(1.0)
    for side, margin in ahead.items():
        chance = F.when(deviation > 0, F.round(normal_share_below(margin / spread), 4)).otherwise(
            (margin > 0).cast("double"))
        props = props.withColumn(f"{side}_prob", F.when(
            (F.col("games") >= least_games) & margin.isNotNull(), chance))
    edges = [(F.col(f"{side}_prob") * fb.bet_profit(F.lit(1.0), f"{side}_odds") - (1 - F.col(f"{side}_prob")))
             .alias(f"{side}_edge") for side in ahead]
    return props.select("player_name", "stat", "player_id", F.coalesce("games", F.lit(0)).alias("games"),
                        "over_prob", "under_prob", *edges)


def market_projections(projections: DataFrame, entries: DataFrame) -> DataFrame:
    """Fantasy points that each projected player's latest lines amount to, against the projection.

    Lines are matched by merged name, so namesakes in the projections share them.
    """
    quotes = (entries.where(F.col("stat").isin(list(FANTASY_WEIGHTS)) & F.col("over_line").isNotNull())
              .withColumn("merge_name", merge_name("player_name")).where("merge_name <> ''"))
    lines = quotes.groupBy("merge_name", "stat").agg(F.max_by("over_line", _latest_order()).alias("line"))
    weight = F.create_map(*[F.lit(x) for pair in FANTASY_WEIGHTS.items() for x in pair])[F.col("stat")]
    market = lines.groupBy("merge_name").agg(F.count("*").cast("int").alias("n_stats"),
                                             F.sum(F.col("line") * weight).alias("market_points"))
    return (projections.withColumn("merge_name", merge_name("player")).join(market, "merge_name", "left")
            .select("list_order", "player", "position", "projected_points",
                    F.coalesce("n_stats", F.lit(0)).alias("n_stats"), "market_points",
                    (F.col("market_points") - F.col("projected_points")).alias("difference")))
