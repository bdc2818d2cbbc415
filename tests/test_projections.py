"""Season projections: an invented league by hand, and the error on the last season played."""

from __future__ import annotations

from touchback.operators.projections import project_season, season_points
from touchback.plans.players import project_player_seasons
from touchback.sources.tables import read_table

SHAPE = ("player_id string, season int, week int, season_type string, player_display_name string, position string, "
         "fantasy_points_ppr double")


def test_projection_follows_earlier_seasons_only(spark):
    rows = [("a", 2019, 1, "REG", "Al", "QB", 100.0), ("a", 2020, 1, "REG", "Al", "QB", 60.0),
            ("b", 2019, 1, "REG", "Bo", "WR", 200.0), ("b", 2020, 1, "REG", "Bo", "WR", 110.0),
            ("b", 2020, 1, "REG", "Bo", "WR", 110.0), ("b", 2020, 20, "POST", "Bo II", "TE", 50.0),
            ("c", 2020, 1, "REG", "Cy", None, None), ("d", 2019, 1, "REG", "Di", "RB", 30.0)]
    later = [("a", 2021, 1, "REG", "Al III", "K", 999.0), ("e", 2021, 1, "REG", "Ed", "K", 1.0)]
    for weeks in (rows, rows + later):
        found = {r.player_id: (r.player, r.position, round(r.projected_points, 6))
                 for r in project_season(spark.createDataFrame(weeks, SHAPE), 2021).collect()}
        # Half of last season's points remain, plus 10; Cy gets the mean of all player-seasons.
        assert found == {"a": ("Al", "QB", 40.0), "b": ("Bo II", "TE", 65.0), "c": ("Cy", None, 100.0)}
    assert [r.projected_points for r in project_season(spark.createDataFrame(rows[:1], SHAPE), 2020).collect()] == [100.0]
    assert project_season(spark.createDataFrame([], SHAPE), 2020).count() == 0


def test_projections_beat_the_mean(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.1"
    found = project_player_seasons(spark, root, f"{scratch}/projections").toPandas()
    past = season_points(read_table(spark, root, "player_weeks")).where("season < 2022").toPandas()
    test = found[(found.season == 2022) & found.actual_points.notna()]
    assert len(test) >= 30 and found.projected_points.notna().all()
    error = (test.projected_points - test.actual_points).abs().mean()
    assert error < (past.points.mean() - test.actual_points).abs().mean()
    stored = spark.read.parquet(f"{scratch}/projections")
    assert stored.columns == ["player", "position", "projected_points"]
    assert stored.count() == (found.season == 2023).sum() > 0
