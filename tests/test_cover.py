"""Cover model table and its summaries, against DuckDB and against literal cases."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, duck_query

from touchback.operators import plays as P
from touchback.plans import cover as C

CASES = [
    (C.cover_features, C.COVER_FEATURES_SQL),
    (C.cover_class_features, C.COVER_CLASS_FEATURES_SQL),
    (C.game_first_kickoff, C.FIRST_KICKOFF_SQL),
    (C.cover_rate_by_quarter, C.COVER_RATE_BY_QUARTER_SQL),
    (C.cover_label_counts, C.COVER_LABEL_COUNTS_SQL),
    (C.feature_row_counts, C.FEATURE_ROW_COUNTS_SQL),
    (C.game_timeline, C.GAME_TIMELINE_SQL),
    (C.dedupe_plays, C.DEDUPE_PLAYS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, sf, job, sql):
    root = f"{data_dir}/{sf}"
    assert_same_rows(job(spark, root), duck_query(root, sql))


def test_dedupe_keeps_latest_and_is_idempotent(spark, data_dir):
    root = f"{data_dir}/odd"
    once = C.dedupe_plays(spark, root)
    assert once.count() == once.select("game_id", "play_id").distinct().count()
    twice = P.dedupe_plays(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def _play(play_id, side, play_type, down, seconds, ingested=0, **kw):
    base = dict(play_id=play_id, game_id="2012_01_AAA_BBB", home_team="BBB", away_team="AAA",
                season=2012, season_type="REG", week=1, qtr=1, posteam_type=side,
                play_type=play_type, down=down, game_seconds_remaining=float(seconds),
                half_seconds_remaining=float(seconds - 1800), game_half="Half1",
                spread_line=-6.5, result=-15, score_differential=0.0, ydstogo=10,
                yardline_100=75.0, posteam_timeouts_remaining=3.0,
                defteam_timeouts_remaining=3.0,
                ingested_at=dt.datetime(2012, 9, 9, 12, 0) + dt.timedelta(seconds=ingested))
    base.update(kw)
    return base


def test_feature_values_of_opening_plays(spark):
    from touchback.sources.schemas import PLAYS
    rows = [
        _play(1, None, None, None, 3600),
        _play(43, "home", "kickoff", None, 3600),
        _play(68, "home", "run", 1.0, 3596),
        _play(68, "home", "run", 1.0, 3596, ingested=5, ydstogo=9),  # later correction
        _play(89, "home", "pass", 1.0, 3569),
        _play(115, "home", "run", 2.0, 3565),
    ]
    full = [{f.name: r.get(f.name) for f in PLAYS.fields} for r in rows]
    df = spark.createDataFrame(full, PLAYS)
    out = {r["play_id"]: r for r in P.cover_features(df).collect()}
    assert sorted(out) == [68, 89, 115]
    assert out[68]["ydstogo"] == 9
    assert out[68]["spread_line_differential"] == pytest.approx(6.5)
    assert out[68]["spread_time"] == pytest.approx(-6.471175, abs=1e-6)
    assert out[89]["spread_time"] == pytest.approx(-6.279923, abs=1e-6)
    assert out[115]["spread_time"] == pytest.approx(-6.252074, abs=1e-6)
    assert all(r["receive_2h_ko"] == 0 and r["cover_result"] == 0 for r in out.values())


def test_labels_and_null_rules(spark):
    from pyspark.sql import functions as F

    from touchback.functions import football as fb
    rows = [("away", -6.5, -15), ("home", 3.0, 3), ("away", 3.0, 3), ("home", None, 7),
            (None, 3.0, 7)]
    df = spark.createDataFrame(rows, "side string, spread double, result int")
    got = df.select(fb.is_half_point_spread("spread").alias("h"),
                    fb.cover_result("side", "spread", "result").alias("c"),
                    fb.cover_class("side", "spread", "result").alias("k"),
                    fb.receive_2h_ko(F.lit("Half1"), "side", F.lit(None)).alias("r")).collect()
    assert [(r.h, r.c, r.k) for r in got] == [(1, 1, 1), (0, 0, 2), (0, 0, 2), (1, 0, 2),
                                              (0, None, None)]
    assert all(r.r == 1 for r in got)
