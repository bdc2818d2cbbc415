"""Worth of field positions: jobs against DuckDB, and one invented game by hand."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck_query

from touchback.operators import points as P
from touchback.plans import points
from touchback.sources.tables import read_plays


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(points.expected_points, points.EXPECTED_POINTS_SQL),
                                     (points.team_points_added, points.TEAM_POINTS_ADDED_SQL)],
                         ids=["expected_points", "team_points_added"])
def test_matches_sql(spark, data_dir, sf, job, sql):
    root = f"{data_dir}/{sf}"
    assert_same_rows(job(spark, root), duck_query(root, sql))


def test_size_of_blocks_changes_nothing(spark, data_dir):
    plays = read_plays(spark, f"{data_dir}/sf0.001")
    whole, cut = (P.with_next_score(plays, block).collect() for block in (10**9, 40))
    assert len(whole) > 100 and sorted(whole, key=str) == sorted(cut, key=str)


def test_one_game_by_hand(spark):
    """Home scores 7 on play 3, away 3 before the break; after it nobody scores until the final 7:3."""
    shape = ("game_id string, play_id long, game_half string, posteam_type string, down double, yardline_100 double, "
             "score_differential double, result double, season int, home_team string, away_team string, "
             "ingested_at long")
    rows = [("g", 1, "Half1", "home", 1.0, 75.0, 0.0), ("g", 2, "Half1", "home", 2.0, 10.0, 0.0),
            ("g", 3, "Half1", "away", 1.0, 75.0, -7.0), ("g", 4, "Half2", "away", 1.0, 50.0, -4.0),
            ("g", 5, "Half2", "home", 1.0, 11.0, 4.0), ("g", 6, "Half2", None, 1.0, 11.0, 4.0)]
    plays = spark.createDataFrame([(*r, 4.0, 2020, "H", "A", 1) for r in rows], shape)
    for block in (1, 10_000):
        scored = P.with_next_score(plays, block)
        found = {r.play_id: (r.change, r.next_points) for r in scored.collect()}
        assert found == {1: (0, 7), 2: (7, 7), 3: (3, 3), 4: (0, 0), 5: (0, 0)}
        worth = {(r.down, r.zone): (r.n_plays, r.expected_points) for r in P.expected_points(scored).collect()}
        assert worth == {(1, 7): (2, 5.0), (2, 0): (1, 7.0), (1, 4): (1, 0.0), (1, 1): (1, 0.0)}
        # home's plays add 7 - 5, 7 - 7 and 0; away's 3 - 5 and 0
        teams = {r.team: (r.n_offence, r.offence_added, r.n_defence, r.defence_allowed)
                 for r in P.team_points_added(scored).collect()}
        assert teams == {"H": (3, pytest.approx(2 / 3), 2, -1.0), "A": (2, -1.0, 3, pytest.approx(2 / 3))}
