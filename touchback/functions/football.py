"""Column builders for play features and cover labels.

All functions take and return ``Column`` objects, so they stay inside
whole-stage code generation.  ``side`` is ``posteam_type`` ('home'/'away');
NULL behaviour is part of each definition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REGULATION_SECONDS = 3600.0
# Decay rate of the spread's weight as the game runs out.
SPREAD_DECAY = 4.0


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def elapsed_share(seconds_remaining) -> Column:
    """Share of regulation already played; not clamped (overtime goes above 1)."""
    return (F.lit(REGULATION_SECONDS) - _c(seconds_remaining)) / F.lit(REGULATION_SECONDS)


def posteam_spread(side, spread) -> Column:
    """The spread from the offence's view: home keeps it, anything else negates it."""
    return F.when(_c(side) == "home", _c(spread)).otherwise(-_c(spread))


def spread_time(side, spread, seconds_remaining) -> Column:
    """Offence spread decayed by elapsed time: ``ps * exp(-4 e)``."""
    return posteam_spread(side, spread) * F.exp(F.lit(-SPREAD_DECAY) * elapsed_share(seconds_remaining))


def diff_time_ratio(score_differential, seconds_remaining) -> Column:
    """Score difference divided by the same decay: ``diff / exp(-4 e)``."""
    return _c(score_differential) / F.exp(F.lit(-SPREAD_DECAY) * elapsed_share(seconds_remaining))


def posteam_is_home(side) -> Column:
    """1 at home, 0 away, NULL otherwise."""
    return F.when(_c(side) == "home", 1).when(_c(side) == "away", 0).cast("int")


def spread_line_differential(side, spread, score_differential) -> Column:
    """How far the offence is ahead of the spread: home ``diff - spread``, away ``diff + spread``."""
    return (F.when(_c(side) == "home", _c(score_differential) - _c(spread))
            .when(_c(side) == "away", _c(score_differential) + _c(spread)))


def receive_2h_ko(game_half, side, first_ko_side) -> Column:
    """1 in the first half when the offence did not receive the opening kickoff.

    A NULL side or NULL first-kickoff side counts as "differs" (so gives 1).
    """
    differs = F.coalesce(_c(side) != _c(first_ko_side), F.lit(True))
    return F.when((_c(game_half) == "Half1") & differs, 1).otherwise(0).cast("int")


def is_pat(play_type) -> Column:
    """1 for an extra point, else 0 (NULL play type included)."""
    return _c(play_type).eqNullSafe("extra_point").cast("int")


def offence_margin(side, spread, result) -> Column:
    """Final margin against the spread from the offence's side (NULL without a side)."""
    home_margin = _c(result) - _c(spread)
    return F.when(_c(side) == "home", home_margin).when(_c(side) == "away", -home_margin)


def cover_result(side, spread, result) -> Column:
    """1 when the offence covered; 0 on a failure, a push or an unknown margin; NULL without a side."""
    margin = offence_margin(side, spread, result)
    return (F.when(_c(side).isin("home", "away"), F.when(margin > 0, 1).otherwise(0))
            .cast("int"))


def cover_class(side, spread, result) -> Column:
    """1 covered, 0 failed, 2 push or unknown margin; NULL without a side."""
    margin = offence_margin(side, spread, result)
    return (F.when(_c(side).isin("home", "away"),
                   F.when(margin > 0, 1).when(margin < 0, 0).otherwise(2))
            .cast("int"))


def is_half_point_spread(spread) -> Column:
    """0 for a whole-number spread, else 1 (NULL spread included)."""
    return F.when(_c(spread) % 1 == 0, 0).otherwise(1).cast("int")


def home_cover(result, spread) -> Column:
    """Home against the spread: 1 covered, 0 failed, 2 push, NULL if unknown."""
    return (F.when(_c(result) > _c(spread), 1).when(_c(result) < _c(spread), 0)
            .when(_c(result) == _c(spread), 2).cast("int"))


def flag(condition: Column) -> Column:
    """1 when the condition holds, else 0 (NULL included)."""
    return F.when(condition, 1).otherwise(0).cast("int")


def season_of(date) -> Column:
    """Season a date belongs to: a season starts in September."""
    d = _c(date)
    return F.when(F.month(d) >= 9, F.year(d)).otherwise(F.year(d) - 1).cast("int")


def clock_seconds(clock_text) -> Column:
    """``m:ss`` quarter clock to seconds; empty or malformed text gives NULL."""
    text = _c(clock_text)
    # \z, not $: Java's $ also matches before a trailing line break
    ok = text.rlike(r"^[0-9]+:[0-5][0-9]\z")
    minutes = F.regexp_extract(text, r"^([0-9]+):", 1).try_cast("int")
    seconds = F.regexp_extract(text, r":([0-9]{2})$", 1).try_cast("int")
    return F.when(ok, minutes.cast("long") * 60 + seconds).try_cast("int")


def game_seconds_remaining(qtr, clock) -> Column:
    """``(4 - qtr) * 900 + clock``; an overtime quarter gives negative values."""
    return ((F.lit(4) - _c(qtr)) * 900 + _c(clock)).cast("int")


def half_seconds_remaining(qtr, game_seconds) -> Column:
    return F.when(_c(qtr) < 3, _c(game_seconds) - 1800).otherwise(_c(game_seconds)).cast("int")


def implied_probability(odds) -> Column:
    """Implied probability of American odds; NULL for NULL or zero odds."""
    o = _c(odds).cast("double")
    return F.when(o < 0, -o / (-o + 100.0)).when(o > 0, 100.0 / (o + 100.0))


def bet_profit(margin, odds) -> Column:
    """Profit on one unit at American odds: the bet wins on a positive margin and is returned on zero.

    NULL without a margin or without odds (zero odds are none).
    """
    m, o = _c(margin), _c(odds)
    won = F.when(o > 0, o / 100.0).otherwise(100.0 / -o)
    return (F.when(m.isNull() | o.isNull() | (o == 0), None)
            .when(m > 0, won).when(m < 0, -1.0).otherwise(0.0).cast("double"))
