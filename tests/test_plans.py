"""Physical plans: Python runs only in the page parser; no Cartesian products; pushdown."""

from __future__ import annotations

import pytest

from touchback.plans import cover, evaluation, games, lake, players, props

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "MapInArrow", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = [cover.cover_features, cover.cover_rate_by_quarter, cover.feature_row_counts,
        games.game_results, games.team_ats_records, games.win_total_outcomes,
        games.line_discrepancies, games.plays_with_team_names, games.impute_context,
        players.player_consistency, players.top_fantasy_weeks, players.fantasy_valuation,
        players.winning_roster_counts, players.season_total_mismatches,
        evaluation.cover_roc_auc, evaluation.cover_pr_auc, evaluation.one_hot_encode,
        evaluation.down_dummies, evaluation.classification_report, cover.dedupe_plays,
        lake.profile_columns]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_pairs(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.01"))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not any(node in plan for node in PAIR_NODES), plan


def test_page_parser_is_the_only_python(spark, data_dir):
    plan = _plan(props.latest_prop_lines(spark, f"{data_dir}/sf0.01"))
    assert "MapInArrow" in plan and "BatchEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    from pyspark.sql import functions as F

    from touchback.sources.tables import read_plays
    df = read_plays(spark, f"{data_dir}/sf0.01", seasons=[2021]).where(
        F.col("game_id") == "x").select("play_id")
    scan = next(line for line in _plan(df).split("\n") if "FileScan" in line)
    pushed = scan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "EqualTo(season,2021)" in pushed and "EqualTo(game_id,x)" in pushed
    read = scan.split("ReadSchema: ", 1)[1]
    assert read.startswith("struct<play_id:bigint,game_id:string,season:int>")
