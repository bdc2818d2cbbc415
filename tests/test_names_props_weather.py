"""Name lookup, settled quotes, market projections and weather on literal rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, duck_query
from pyspark.sql import functions as F

from touchback.functions import football as fb
from touchback.operators import games as G
from touchback.operators import players as PL
from touchback.operators import props as PR
from touchback.operators.names import player_candidates, resolve_names
from touchback.plans import games as PG
from touchback.sources.schemas import PLAYER_WEEKS

T0 = dt.datetime(2022, 9, 1)
ENTRIES = ("page_id long, pos int, stat string, player_name string, over_line double, over_odds int, "
           "under_line double, under_odds int, captured_at timestamp_ntz")


@pytest.fixture(scope="module")
def candidates(spark):
    weekly = spark.createDataFrame(
        [("A.B. Tullo", "00-1"), ("A.B. Tullo ", "00-1"), ("Cy Dent", "00-2"), ("Cy Dent", "00-3"), (None, "00-4"),
         (" . ", "00-5"), ("José Ray", "00-6")], "player_display_name string, player_id string")
    rosters = spark.createDataFrame([("AB  TULLO", "00-1"), ("Solo Roster", "00-7"), ("No Id", None)],
                                    "player_name string, player_id string")
    return player_candidates(weekly, rosters)


def test_names_resolve_only_when_one_player_fits(spark, candidates):
    names = ["A.B. Tullo", "ab\ttullo", "cy dent", "solo roster", "No Id", "Jose Ray", "JOSÉ RAY", "...", None]
    table = spark.createDataFrame([(s, n) for s in ("projections", "prop_pages") for n in [*names, names[0]]],
                                  "source string, name string")
    found = resolve_names(table, candidates).collect()
    assert len(found) == 2 * (len(names) - 1)
    expected = {"A.B. Tullo": ("ab tullo", 1, "00-1"), "ab\ttullo": ("ab tullo", 1, "00-1"),
                "cy dent": ("cy dent", 2, None), "solo roster": ("solo roster", 1, "00-7"),
                "No Id": ("no id", 0, None), "Jose Ray": ("jose ray", 0, None), "JOSÉ RAY": ("josé ray", 1, "00-6"),
                "...": ("", 0, None)}
    for source in ("projections", "prop_pages"):
        assert {r.name: (r.merge_name, r.n_candidates, r.player_id) for r in found if r.source == source} == expected


def test_shared_names_are_found_across_any_white_space(spark):
    weekly = spark.createDataFrame([("Cy Dent\t", "00-2"), ("Cy Dent", "00-3"), ("Al One", "00-1")],
                                   "player_display_name string, player_id string")
    assert [tuple(r) for r in PL.namesake_collisions(weekly).collect()] == [("Cy Dent", 2, ["00-2", "00-3"])]


@pytest.mark.parametrize("margin, odds, profit", [
    (49.5, -110, 0.909091), (1.0, 150, 1.5), (-1.0, 150, -1.0), (0.0, -110, 0.0), (None, 100, None), (1.0, None, None),
    (1.0, 0, None)])
def test_profit_of_one_unit(spark, margin, odds, profit):
    row = spark.createDataFrame([(margin, odds)], "m double, o int").select(fb.bet_profit("m", "o").alias("p")).first()
    assert row.p == (None if profit is None else pytest.approx(profit, abs=1e-6))


def test_quotes_settle_against_regular_season_totals(spark, candidates):
    week = lambda n, yards, kind="REG", season=2022: dict(
        player_id="00-1", season=season, week=n, season_type=kind, receiving_yards=yards)
    rows = [week(1, 300.0), week(1, 300.0), week(2, None), week(3, 200.0), week(19, 90.0, "POST"), week(1, 999.0, season=2021)]
    weekly = spark.createDataFrame([{f: r.get(f) for f in PLAYER_WEEKS.fieldNames()} for r in rows], PLAYER_WEEKS)
    entries = spark.createDataFrame([
        (1, 0, "rec_yards", "ab tullo", 450.5, -110, 450.5, -110, T0), (1, 1, "rec_yards", "AB Tullo", 500.0, 120, 500.0, 120, T0),
        (1, 2, "receptions", "AB Tullo", 5.5, 100, 5.5, 100, T0), (1, 3, "rec_yards", "Cy Dent", 5.5, 100, 5.5, 100, T0),
        (1, 4, "sacks", "AB Tullo", 5.5, 100, 5.5, 100, T0), (2, 0, "rec_yards", "AB Tullo", None, 100, 600.5, None, T0)], ENTRIES)
    found = PR.settle_props(entries, candidates, PR.season_totals(weekly, 2022)).collect()
    assert {(r.page_id, r.pos): (r.player_id, r.actual, r.over_return and round(r.over_return, 6), r.under_return)
            for r in found} == {
        (1, 0): ("00-1", 500.0, 0.909091, -1.0), (1, 1): ("00-1", 500.0, 0.0, 0.0), (1, 2): ("00-1", None, None, None),
        (1, 3): (None, None, None, None), (2, 0): ("00-1", 500.0, None, None)}


def test_props_are_priced_by_the_weekly_record(spark, candidates):
    def weeks(player, values, season=2021, **other):
        return [{"player_id": player, "season": season, "week": i, "season_type": "REG", "receiving_yards": v, **other}
                for i, v in enumerate(values)]

    # Twelve weeks of mean 60 and sample deviation 20; a repeated, an empty, a playoff and a later week do not count.
    away = 20 * (11 / 12) ** 0.5
    rows = weeks("00-1", [60 - away, 60 + away] * 6 + [None], receptions=4.0)
    rows += rows[:1] + [rows[0] | {"week": 20, "season_type": "POST"}] + weeks("00-1", [999.0], 2022)
    rows += weeks("00-7", [50.0] * 10)
    weekly = spark.createDataFrame([{f: r.get(f) for f in PLAYER_WEEKS.fieldNames()} for r in rows], PLAYER_WEEKS)
    quotes = [("rec_yards", "AB Tullo", 950.5, -110, 950.5, 150), ("receptions", "ab tullo", 67.5, 100, 68.0, 0),
              ("rec_tds", "AB Tullo", 1.5, 100, 1.5, 100), ("rec_yards", "Solo Roster", 5.5, 100, 5.5, 100),
              ("rec_yards", "Cy Dent", 5.5, 100, 5.5, 100), ("sacks", "AB Tullo", 5.5, 100, 5.5, 100),
              ("rec_yards", "A.B. Tullo", None, 100, 1020.0, None)]
    latest = spark.createDataFrame(quotes, "stat string, player_name string, over_line double, over_odds int, "
                                           "under_line double, under_odds int")
    found = {(r.player_name, r.stat): tuple(r)[2:] for r in
             PR.price_props(latest, candidates, PR.weekly_records(weekly, 2021)).collect()}
    none = (None,) * 4
    assert found.pop(("AB Tullo", "rec_yards")) == pytest.approx(
        ("00-1", 12, 0.8003, 0.1997, 0.527845, 0.1997 * 1.5 - 0.8003), abs=1e-6)
    assert found == {
        ("ab tullo", "receptions"): ("00-1", 13, 1.0, 0.0, 1.0, None), ("AB Tullo", "rec_tds"): ("00-1", 0, *none),
        ("Solo Roster", "rec_yards"): ("00-7", 10, *none), ("Cy Dent", "rec_yards"): (None, 0, *none),
        ("A.B. Tullo", "rec_yards"): ("00-1", 12, None, 0.5, None, None)}


def test_market_points_use_the_latest_line_of_each_statistic(spark):
    quote = lambda page, pos, stat, line, day=0, name="Al Pha": (
        page, pos, stat, name, line, 100, line, 100, T0 + dt.timedelta(days=day))
    entries = spark.createDataFrame([
        quote(1, 0, "receptions", 75.5), quote(1, 1, "receptions", 99.5), quote(2, 0, "receptions", 98.5),
        quote(3, 0, "rec_yards", 900.5), quote(4, 0, "rec_yards", 1050.5, 2), quote(5, 0, "rec_yards", None, 3),
        quote(6, 0, "rec_tds", 7.5, name="AL PHA."), quote(7, 0, "sacks", 50.0), quote(8, 0, "qb_ints", 3.5, name=" ")], ENTRIES)
    projections = spark.createDataFrame(
        [(1, "Al Pha", "WR", 200.0), (2, "al  pha", "TE", None), (3, "Be Ta", "QB", 10.0), (4, "", "QB", 1.0)],
        "list_order long, player string, position string, projected_points double")
    found = {r.list_order: r for r in PR.market_projections(projections, entries).collect()}
    assert found[1].market_points == found[2].market_points == pytest.approx(225.55) and found[1].n_stats == 3
    assert found[1].difference == pytest.approx(25.55) and found[2].difference is None
    assert [(found[i].n_stats, found[i].market_points, found[i].difference) for i in (3, 4)] == [(0, None, None)] * 2


def test_weather_is_read_from_text(spark):
    texts = {"a": ("Rain and mid 70s Temp: 73° F, Humidity: 79%, Wind: W 3 mph", None, None),
             "b": ("Temp: -4.5° F, Humidity: %, Wind: 5-10mph", None, None), "c": ("Indoors", None, None),
             "d": (None, 50.0, 7.0), "e": ("Light RAIN Temp: 60° F", 61.0, None), "f": ("", None, None),
             "g": ("Clear Temp: n/a, Humidity: 61%", None, None)}
    rows = [(g, 5, T0, *reading) for g, reading in texts.items()]
    rows += [("a", 9, T0 - dt.timedelta(days=1), "Snow", 1.0, 1.0), ("a", 4, T0, "Snow", 1.0, 1.0), rows[0]]
    plays = spark.createDataFrame(rows, "game_id string, play_id long, ingested_at timestamp_ntz, weather string, "
                                        "temp double, wind double")
    assert {r[0]: tuple(r)[1:] for r in G.game_weather(plays).collect()} == {
        "a": ("Rain and mid 70s", 73.0, 79.0, 3.0, 1, 8), "b": (None, -4.5, None, 10.0, 0, 1),
        "c": ("Indoors", None, None, None, 0, None), "d": (None, 50.0, None, 7.0, None, 3),
        "e": ("Light RAIN", 61.0, None, None, 1, 6), "f": (None, None, None, None, 0, None),
        "g": ("Clear", None, 61.0, None, 0, None)}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_weather_matches_sql(spark, data_dir, sf):
    assert_same_rows(PG.game_weather(spark, f"{data_dir}/{sf}"), duck_query(f"{data_dir}/{sf}", PG.GAME_WEATHER_SQL))
