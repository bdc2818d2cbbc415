"""Game, player and valuation jobs against DuckDB, plus literal valuation cases."""

from __future__ import annotations

import math

import pytest
from conftest import assert_same_rows, duck_query

from touchback.operators import valuation as V
from touchback.plans import games as G
from touchback.plans import players as PL

CASES = [
    (G.game_results, G.GAME_RESULTS_SQL),
    (G.team_ats_records, G.TEAM_ATS_RECORDS_SQL),
    (G.spread_error_by_season, G.SPREAD_ERROR_BY_SEASON_SQL),
    (G.win_total_outcomes, G.WIN_TOTAL_OUTCOMES_SQL),
    (G.line_discrepancies, G.LINE_DISCREPANCIES_SQL),
    (G.plays_with_team_names, G.PLAYS_WITH_TEAM_NAMES_SQL),
    (G.draft_targets, G.DRAFT_TARGETS_SQL),
    (G.games_misfiled_season, G.GAMES_MISFILED_SEASON_SQL),
    (G.coverage_by_season, G.COVERAGE_BY_SEASON_SQL),
    (G.impute_context, G.IMPUTE_CONTEXT_SQL),
    (PL.player_consistency, PL.PLAYER_CONSISTENCY_SQL),
    (PL.qualified_players, PL.QUALIFIED_PLAYERS_SQL),
    (PL.top_fantasy_weeks, PL.TOP_FANTASY_WEEKS_SQL),
    (PL.namesake_collisions, PL.NAMESAKE_COLLISIONS_SQL),
    (PL.weekly_without_roster, PL.WEEKLY_WITHOUT_ROSTER_SQL),
    (PL.roster_team_changes, PL.ROSTER_TEAM_CHANGES_SQL),
    (PL.replacement_levels, PL.REPLACEMENT_LEVELS_SQL),
    (PL.fantasy_valuation, PL.FANTASY_VALUATION_SQL),
    (PL.adjusted_projections, PL.ADJUSTED_PROJECTIONS_SQL),
    (PL.winning_roster_counts, PL.WINNING_ROSTER_COUNTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, sf, job, sql):
    root = f"{data_dir}/{sf}"
    assert_same_rows(job(spark, root), duck_query(root, sql))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_distinct_within_bound(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    got = {(r.season, r.recent_team): r for r in PL.approx_distinct_players(spark, root).collect()}
    exact = duck_query(root, PL.APPROX_DISTINCT_PLAYERS_EXACT_SQL)
    assert len(got) == len(exact)
    for rec in exact.itertuples():
        team = None if rec.recent_team is None or (isinstance(rec.recent_team, float)) else rec.recent_team
        row = got[(rec.season, team)]
        assert row.n_rows == rec.n_rows
        if rec.approx_players < 100:
            assert row.approx_players == rec.approx_players
        else:
            assert abs(row.approx_players - rec.approx_players) <= 0.05 * rec.approx_players


def test_approx_distinct_small_groups_exact_large_within_bound(spark):
    import random
    from touchback.operators import players as OP
    rng = random.Random(5)
    rows, exact = [], {}
    for team in range(400):
        k = rng.randint(1, 150) if team < 390 else rng.randint(1000, 20000)
        ids = {f"00-{rng.randrange(10**7):07d}" for _ in range(k)}
        exact[team] = len(ids)
        rows += [(2020, f"T{team}", i) for i in ids for _ in range(rng.randint(1, 2))]
    rows.append((2020, "T0", None))
    df = spark.createDataFrame(rows, "season int, recent_team string, player_id string")
    got = {int(r.recent_team[1:]): r.approx_players
           for r in OP.approx_distinct_players(df).collect()}
    for team, n in exact.items():
        if n < 100:
            assert got[team] == n, team
        else:
            assert abs(got[team] - n) <= 0.05 * n, team


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_quantiles_rank_error(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    values = duck_query(root, """SELECT season, position, fantasy_points_ppr AS v FROM player_weeks
                                 WHERE position IS NOT NULL AND fantasy_points_ppr IS NOT NULL""")
    groups = {k: sorted(g.v) for k, g in values.groupby(["season", "position"])}
    for row in PL.approx_fantasy_quantiles(spark, root).collect():
        vals = groups[(row.season, row.position)]
        n = len(vals)
        assert row.n == n
        for q, got in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, f"{got} is not a value of the group"
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_valuation_ties_and_replacement(spark):
    rows = [(i, f"RB{i}", "RB", p) for i, p in enumerate(
        [270.55] + [200.0 - i for i in range(26)] + [114.05] * 4 + [100.0 - i for i in range(4)]
        + [88.55] + [50.0] * 3)]
    rows.append((999, "X", "QB", None))
    df = spark.createDataFrame(rows, "list_order bigint, player string, position string, "
                                     "projected_points double")
    levels = {r.position: r.replacement_points for r in V.replacement_levels(df).collect()}
    assert levels == {"RB": 88.55, "QB": None, "WR": None, "TE": None}
    out = {r.list_order: r for r in V.fantasy_valuation(df).collect()}
    assert out[0].vorp == pytest.approx(182.0) and out[0].position_rank == 1.0
    assert {out[i].position_rank for i in range(27, 31)} == {29.5}
    assert out[999].position_rank is None and out[999].vorp is None


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_season_total_mismatches_sql(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    assert_same_rows(PL.season_total_mismatches(spark, root),
                     duck_query(root, PL.SEASON_TOTAL_MISMATCHES_SQL))


def test_report_tables_are_written(spark, data_dir, scratch):
    import os
    root = f"{data_dir}/sf0.01"
    for job, name in ((PL.player_consistency, "consistency"), (PL.fantasy_valuation, "valuation"),
                      (PL.winning_roster_counts, "ranks")):
        out = job(spark, root, f"{scratch}/{name}")
        assert os.path.exists(f"{scratch}/{name}/_SUCCESS")
        assert out.count() == spark.read.parquet(f"{scratch}/{name}").count()
