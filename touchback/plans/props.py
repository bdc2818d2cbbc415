"""Sportsbook props jobs over saved pages, each taking ``(spark, data_root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchback.operators import props as PR
from touchback.operators.names import player_candidates, resolve_names
from touchback.session import fresh_path, keyed_path
from touchback.sources.lake import replace_table
from touchback.sources.tables import read_table

# The season that the saved pages quote.
PROPS_SEASON = 2022


def _entries(spark, root) -> DataFrame:
    return PR.extract_prop_rows(read_table(spark, root, "prop_pages"))


def extract_prop_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every player's over/under line and odds, one row per entry on a page."""
    return _entries(spark, root)


def latest_prop_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current line and odds per player and statistic."""
    return PR.latest_prop_lines(_entries(spark, root))


def extract_player_props(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The wide props table (eight statistics per player), written to the lake and read back."""
    wide = PR.props_wide(PR.latest_prop_lines(_entries(spark, root)))
    target = path or fresh_path(spark, "player_props")
    wide.write.parquet(target)
    return spark.read.parquet(target)


def prop_line_movement(spark: SparkSession, root: str) -> DataFrame:
    """How each player's over line moved from the first to the latest capture."""
    return PR.prop_line_movement(_entries(spark, root))


def player_props_history(spark: SparkSession, root: str) -> DataFrame:
    """Each player's distinct quotes per statistic with first and last capture, to chart line moves."""
    return PR.player_props_history(_entries(spark, root))


def prop_market_hold(spark: SparkSession, root: str) -> DataFrame:
    """Implied probabilities and bookmaker margin of each current prop."""
    return PR.prop_market_hold(PR.latest_prop_lines(_entries(spark, root)))


def extract_outcome_labels(spark: SparkSession, root: str) -> DataFrame:
    """Outcome labels inside expanded accordions of saved pages."""
    return PR.extract_outcome_labels(read_table(spark, root, "prop_pages"))


def _candidates(spark, root) -> DataFrame:
    return player_candidates(read_table(spark, root, "player_weeks"), read_table(spark, root, "rosters"))


def resolve_player_names(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Lookup table from every name in projections, drafts and saved pages to its player id."""
    names = {"projections": read_table(spark, root, "projections").select("player"),
             "draft_picks": read_table(spark, root, "draft_picks").select("player"),
             "prop_pages": _entries(spark, root).select("player_name")}
    parts = [df.toDF("name").withColumn("source", F.lit(source)) for source, df in names.items()]
    resolved = resolve_names(parts[0].unionByName(parts[1]).unionByName(parts[2]), _candidates(spark, root))
    return replace_table(resolved, path or keyed_path(spark, "player_names", root))


def settle_player_props(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every season-long quote settled against the player's real total, stored and read back."""
    totals = PR.season_totals(read_table(spark, root, "player_weeks"), PROPS_SEASON)
    settled = PR.settle_props(_entries(spark, root), _candidates(spark, root), totals)
    return replace_table(settled, path or keyed_path(spark, "settled_props", root))


def price_player_props(spark: SparkSession, root: str) -> DataFrame:
    """Current season-long props with their chances by the player's last season, to find those worth a bet."""
    records = PR.weekly_records(read_table(spark, root, "player_weeks"), PROPS_SEASON - 1)
    return PR.price_props(PR.latest_prop_lines(_entries(spark, root)), _candidates(spark, root), records)


def market_projections(spark: SparkSession, root: str) -> DataFrame:
    """Fantasy points implied by current prop lines beside each player's projection."""
    return PR.market_projections(read_table(spark, root, "projections"), _entries(spark, root))
