"""Warehouse tables: laws between facts and dimensions, and replacement as a set."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_query

from touchback.operators import warehouse as W
from touchback.plans import lake as PL
from touchback.sources.warehouse import publish_tables


def test_warehouse_tables_are_replaced_and_refer_to_each_other(spark, data_dir):
    root = f"{data_dir}/odd"
    first = {r.table_name: (r.n_rows, r.n_orphans) for r in PL.build_warehouse(spark, root, "test_warehouse").collect()}
    again = {r.table_name: (r.n_rows, r.n_orphans) for r in PL.build_warehouse(spark, root, "test_warehouse").collect()}
    assert first == again and set(first) == set(W.TEAM_COLUMNS)
    assert {name: spark.table(f"test_warehouse.{name}").count() for name in first} == {k: n for k, (n, _) in first.items()}
    lost = ("SELECT * FROM test_warehouse.{} f WHERE NOT EXISTS (SELECT 1 FROM test_warehouse.{} d WHERE d.{key} = f.{key})")
    assert spark.sql(lost.format("fact_play", "dim_game", key="game_id")).count() == 0
    assert spark.sql(lost.format("fact_player_week", "dim_player", key="player_id")).count() == 0
    repeated = "SELECT player_id FROM test_warehouse.dim_player GROUP BY player_id HAVING count(*) > 1"
    assert spark.sql(repeated).count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_counts_match_sql(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    assert_same_rows(PL.build_warehouse(spark, root, "test_warehouse"), duck_query(root, PL.BUILD_WAREHOUSE_SQL))


def test_failed_run_leaves_the_published_tables(spark):
    publish_tables(spark, {"a": spark.range(3), "b": spark.range(4)}, "test_publish")
    broken = spark.range(5).selectExpr("raise_error('made up for the test') AS id")
    with pytest.raises(Exception, match="made up"):
        publish_tables(spark, {"a": spark.range(9), "b": broken}, "test_publish")
    assert (spark.table("test_publish.a").count(), spark.table("test_publish.b").count()) == (3, 4)
    publish_tables(spark, {"a": spark.range(2).selectExpr("id", "'x' AS more")}, "test_publish")
    assert spark.table("test_publish.a").columns == ["id", "more"] and spark.table("test_publish.a").count() == 2


def test_orphans_are_rows_with_an_unknown_code(spark):
    teams = spark.createDataFrame([("AAA",), ("BBB",)], "team_abbr string")
    games = spark.createDataFrame([("AAA", "BBB"), ("AAA", "bbb"), ("x", "y"), (None, "AAA"), (None, "z")],
                                  "home_team string, away_team string")
    assert tuple(W.count_orphans(games, ["home_team", "away_team"], teams).first()) == (5, 3)
    assert tuple(W.count_orphans(games, [], teams).first()) == (5, 0)
    assert tuple(W.count_orphans(games.limit(0), ["home_team"], teams).first()) == (0, 0)


def test_players_take_the_latest_known_values(spark):
    weekly = spark.createDataFrame([("1", 2020, 3, "Al One ", "WR"), ("1", 2021, 1, None, "RB"), ("2", 2020, 1, "Bo Two", None)],
                                   "player_id string, season int, week int, player_display_name string, position string")
    rosters = spark.createDataFrame([("1", 2019, 1, "A. One", "QB", "1990-02-03"), ("3", 2020, 1, "Cy", "K", "unknown"), (None, 2020, 1, "X", "K", None)],
                                    "player_id string, season int, week int, player_name string, position string, birth_date string")
    found = {r.player_id: (r.name, r.position, str(r.birth_date)) for r in W.players(weekly, rosters).collect()}
    assert found == {"1": ("Al One", "RB", "1990-02-03"), "2": ("Bo Two", None, "None"), "3": ("Cy", "K", "None")}
