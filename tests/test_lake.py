"""Lake writes in fresh folders: round trips, refresh rules, season loads, silver, quarantine."""

from __future__ import annotations

import os

import pytest
from conftest import assert_same_rows, duck_query
from pyspark.sql import functions as F

from touchback.operators import audit as A
from touchback.plans import lake as PL
from touchback.sources import lake as L
from touchback.sources.schemas import PLAYS
from touchback.sources.tables import read_plays, read_table


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("fmt", L.FORMATS)
def test_export_round_trip(spark, data_dir, scratch, fmt):
    plays = read_plays(spark, f"{data_dir}/odd")
    back = PL.export_report(spark, f"{data_dir}/odd", f"{scratch}/out", fmt)
    assert back.schema == plays.schema
    _same(plays, back)


def test_unknown_format_writes_nothing(spark, data_dir, scratch):
    with pytest.raises(ValueError):
        PL.export_report(spark, f"{data_dir}/odd", f"{scratch}/out", "xlsx")
    assert not os.path.exists(f"{scratch}/out")


def test_replace_keeps_old_table_on_empty_input(spark, data_dir, scratch):
    path = f"{scratch}/teams"
    first = PL.refresh_team_lookup(spark, f"{data_dir}/odd", path)
    assert first.count() == 32
    empty = read_table(spark, f"{data_dir}/odd", "teams").limit(0)
    kept = L.replace_table(empty, path)
    _same(kept, first)


def test_refresh_rosters_types(spark, data_dir, scratch):
    stored = PL.refresh_rosters(spark, f"{data_dir}/sf0.01", f"{scratch}/rosters")
    types = dict(stored.dtypes)
    for c in ("jersey_number", "height", "weight", "espn_id", "years_exp", "entry_year"):
        assert types[c] == "double"
    assert types["birth_date"] == "date" and types["draft_number"] == "string"
    assert types["player_id"] == "string"
    assert stored.count() == read_table(spark, f"{data_dir}/sf0.01", "rosters").count()


def test_type_rule_literals(spark):
    df = spark.createDataFrame(
        [("2022-09-11", "31.0", "00-0029747", "1d", None), (None, "28", "7", "1d", None),
         (None, None, None, None, None)],
        "d string, n string, ids string, odd string, empty string")
    got = {r.column_name: r.chosen_type for r in A.infer_column_types(df).collect()}
    assert got == {"d": "date", "n": "double", "ids": "string", "odd": "string", "empty": "string"}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_infer_types_matches_sql(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    assert_same_rows(PL.infer_column_types(spark, root), duck_query(root, PL.INFER_COLUMN_TYPES_SQL))


def test_player_seasons_text_keeps_nulls(spark, data_dir, scratch):
    stored = PL.refresh_player_seasons(spark, f"{data_dir}/odd", f"{scratch}/ps")
    assert stored.where(F.col("player_name").isin("None", "nan")).count() == 0
    _same(stored, read_table(spark, f"{data_dir}/odd", "player_seasons"))


def test_season_load_rules(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    lake = f"{scratch}/plays"
    first = {r.season: r for r in PL.load_play_seasons(spark, root, lake, seasons=[2004, 2021],
                                                       current_season=2021).collect()}
    assert {s: r.action for s, r in first.items()} == {2004: "write", 2021: "write"}
    stored = L.read_season_table(spark, lake, "json", PLAYS)
    _same(stored.select(*PLAYS.fieldNames()),
          read_plays(spark, root, [2004, 2021]).select(*PLAYS.fieldNames()))
    before = sorted(os.listdir(f"{lake}/season=2004"))
    plan = {r.season: r.action for r in PL.plan_play_load(spark, root, lake, seasons="all",
                                                          current_season=2021).collect()}
    assert plan[2004] == "skip" and plan[2021] == "replace"
    assert all(a == "write" for s, a in plan.items() if s not in (2004, 2021))
    again = {r.season: r.action for r in PL.load_play_seasons(
        spark, root, lake, seasons=[2004, 2021], current_season=2021).collect()}
    assert again == {2004: "skip", 2021: "replace"}
    assert sorted(os.listdir(f"{lake}/season=2004")) == before
    _same(L.read_season_table(spark, lake, "json", PLAYS).select(*PLAYS.fieldNames()),
          read_plays(spark, root, [2004, 2021]).select(*PLAYS.fieldNames()))


def test_dry_run_and_empty_input_write_nothing(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    PL.plan_play_load(spark, root, f"{scratch}/plays")
    PL.load_play_seasons(spark, root, f"{scratch}/plays2", seasons=[1950], current_season=2022)
    assert not os.path.exists(f"{scratch}/plays") and not os.path.exists(f"{scratch}/plays2")


def test_plan_matches_sql(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    assert_same_rows(PL.plan_play_load(spark, root), duck_query(root, PL.PLAN_PLAY_LOAD_SQL))


def test_silver_written_once(spark, data_dir, scratch):
    path = f"{scratch}/silver"
    first = PL.build_silver_plays(spark, f"{data_dir}/odd", path)
    assert len(first.columns) == 40 and first.count() == 10445
    files = sorted(os.listdir(path))
    PL.build_silver_plays(spark, f"{data_dir}/sf0.01", path)
    assert sorted(os.listdir(path)) == files


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quarantine_partitions_input(spark, data_dir, scratch, sf):
    root = f"{data_dir}/{sf}"
    bad = PL.quarantine_plays(spark, root, scratch)
    assert_same_rows(bad, duck_query(root, PL.QUARANTINE_PLAYS_SQL))
    clean = spark.read.parquet(f"{scratch}/clean")
    quarantined = spark.read.parquet(f"{scratch}/quarantine").drop("reason")
    _same(clean.unionByName(quarantined), read_plays(spark, root))


def test_profile_numeric_and_text(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "a"), (4, "b"), (None, None)],
                               "x int, t string")
    got = {r.column_name: r for r in A.profile_columns(df).collect()}
    assert got["x"].n == 4 and got["x"].q25 == pytest.approx(1.75) and got["x"].q50 == 2.5
    assert got["x"].top is None
    assert (got["t"].n, got["t"].n_unique, got["t"].top, got["t"].freq) == (4, 2, "a", 2)
    assert got["t"].mean is None


def test_lake_inventory_lists_files(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = {r.path.split("/")[-1]: r.length for r in PL.lake_inventory(spark, root).collect()}
    on_disk = {n: os.path.getsize(f"{root}/{n}") for n in os.listdir(root)}
    assert rows == on_disk


def test_csv_sheet_reader_and_current_season(spark, scratch):
    import datetime as dt

    from touchback.sources.tables import current_season, read_file
    # A made-up projection sheet for the test, with a missing value.
    with open(f"{scratch}/sheet.csv", "w") as fh:
        fh.write('player,position,points\r\n"Doe, J",QB,#N/A\r\nRoe,RB,120.5\r\n')
    df = read_file(spark, f"{scratch}/sheet.csv", "csv",
                   "player string, position string, points double")
    assert sorted(df.collect(), key=lambda r: r.player) == [("Doe, J", "QB", None),
                                                            ("Roe", "RB", 120.5)]
    assert current_season(dt.date(2022, 9, 8)) == 2022
    assert current_season(dt.date(2023, 2, 1)) == 2022
    assert current_season(dt.date(2022, 10, 1), literal_rule=True) == 2021


def test_load_command_dry_run(spark, data_dir, scratch, capsys):
    from touchback.load import main
    main(["--data", "plays", "--source", f"{data_dir}/sf0.001", "--lake", f"{scratch}/lake",
          "--seasons", "all", "--current-season", "2022", "--dry-run"])
    assert "write" in capsys.readouterr().out
    assert not os.path.exists(f"{scratch}/lake")


def test_load_dataset_refresh_and_unknown(spark, data_dir, scratch):
    from touchback.plans.lake import load_dataset
    stored = load_dataset(spark, "rosters", f"{data_dir}/sf0.01", scratch, fmt="parquet")
    assert dict(stored.dtypes)["birth_date"] == "date"
    assert stored.count() == read_table(spark, f"{data_dir}/sf0.01", "rosters").count()
    dry = load_dataset(spark, "win_totals", f"{data_dir}/sf0.01", f"{scratch}/dry", dry_run=True)
    assert dry.first().n_rows > 0 and not os.path.exists(f"{scratch}/dry")
    with pytest.raises(ValueError):
        load_dataset(spark, "officials", f"{data_dir}/sf0.01", scratch)


def test_older_exports_read_back(spark, scratch):
    from touchback.sources.tables import read_file
    with open(f"{scratch}/old.csv", "w") as fh:
        fh.write(",season,team\n0,2020,AUR\n1,2021,\n")
    csv = read_file(spark, f"{scratch}/old.csv", "csv")
    assert csv.columns == ["season", "team"] and csv.count() == 2
    with open(f"{scratch}/old.json", "w") as fh:
        fh.write('[{"season": 2020, "team": "AUR"}, {"season": 2021, "team": null}]')
    js = read_file(spark, f"{scratch}/old.json", "json", "season int, team string", json_array=True)
    assert sorted(js.collect()) == [(2020, "AUR"), (2021, None)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (PL.refresh_player_weeks, PL.REFRESH_PLAYER_WEEKS_SQL),
    (PL.refresh_win_totals, PL.REFRESH_WIN_TOTALS_SQL),
    (PL.refresh_player_seasons, PL.REFRESH_PLAYER_SEASONS_SQL),
    (PL.refresh_team_lookup, PL.REFRESH_TEAM_LOOKUP_SQL),
    (PL.build_silver_plays, PL.BUILD_SILVER_PLAYS_SQL),
], ids=["player_weeks", "win_totals", "player_seasons", "team_lookup", "silver"])
def test_refreshed_tables_match_sources(spark, data_dir, scratch, sf, job, sql):
    root = f"{data_dir}/{sf}"
    for run in range(2):
        assert_same_rows(job(spark, root, f"{scratch}/table"), duck_query(root, sql))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_profile_matches_sql(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    assert_same_rows(PL.profile_columns(spark, root), duck_query(root, PL.PROFILE_COLUMNS_SQL))
