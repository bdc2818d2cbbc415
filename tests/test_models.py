"""Model jobs: quality bars on held-out rows, save/load identity and scoring laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from conftest import assert_same_rows, duck_query
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from touchback.functions import football as fb
from touchback.operators import plays as P
from touchback.plans import models as PM


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_tuning_marks_one_candidate_and_saves_it(spark, data_dir, scratch):
    grid = [(2.0, 3), (2.0, 4), (6.0, 4)]
    found = PM.tune_cover_model(spark, f"{data_dir}/sf0.01", f"{scratch}/tuning", grid=grid, folds=2).collect()
    assert sorted((r.reg_lambda, r.n_estimators) for r in found) == grid
    best = [r for r in found if r.is_best]
    assert len(best) == 1 and best[0].mean_auc == max(r.mean_auc for r in found)
    folds = spark.read.parquet(f"{scratch}/tuning/train_rows").groupBy("game_id").agg(F.count_distinct("fold").alias("n"))
    assert folds.where("n > 1").count() == 0
    assert 1 <= len(PipelineModel.load(f"{scratch}/tuning/best_model").stages[-1].treeWeights) <= 4


def test_plays_are_sorted_before_they_are_scored(spark, root, scratch, monkeypatch):
    scored = []

    def half(model, rows):
        scored.append(rows)
        return rows.withColumn("cover_prob", F.lit(0.5))

    monkeypatch.setattr(PM, "cover_model", lambda *_: None)
    monkeypatch.setattr(PM.MC, "positive_probability", half)
    rows = PM.score_plays(spark, root, f"{scratch}/plays")
    clock = ["game_seconds_remaining", "game_id", "play_id"]
    assert scored[0].select(clock).collect() == scored[0].select(clock).orderBy(F.desc(clock[0]), *clock[1:]).collect()
    assert rows.count() == P.cover_table(spark.read.parquet(f"{root}/plays.parquet")).count() > 0


def test_clock_text_must_match_whole(spark):
    texts = ["15:00", "0:07", "7:45\n", " 7:45", "7:60", "7:5x", "", None, "123:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(fb.clock_seconds("t").alias("s")).collect()]
    assert got == [900, 7, None, None, None, None, None, None, 7380]


def test_score_scenarios_and_log(spark, root, scratch):
    scored = PM.score_scenarios(spark, root).collect()
    n = spark.read.parquet(f"{root}/scenarios.parquet").count()
    assert len(scored) == n
    assert all(r.cover_prob is None or 0 <= r.cover_prob <= 1 for r in scored)
    first = PM.log_predictions(spark, root, f"{scratch}/log").collect()
    second = PM.log_predictions(spark, root, f"{scratch}/log").collect()
    assert len(first) == len(second) == n
    assert spark.read.parquet(f"{scratch}/log").count() == 2 * n
    import json
    for r in first:
        q = json.loads(r.query)
        assert q["request_id"] == r.request_id and "away_spread" in q
        assert r.result == "null" or 0 <= json.loads(r.result) <= 1


def test_multiclass_probabilities(spark, root, scratch):
    out = PM.train_cover_multiclass(spark, root, scratch)
    rows = out.collect()
    assert rows
    for r in rows:
        total = r.p_defteam_covers + r.p_posteam_covers + r.p_push
        assert math.isclose(total, 1.0, abs_tol=1e-9)
        best = max((r.p_defteam_covers, 0), (r.p_posteam_covers, 1), (r.p_push, 2),
                   key=lambda t: (t[0], -t[1]))
        assert r.predicted_class == best[1]
    train = (spark.read.parquet(f"{scratch}/rows").where("set_type = 'train'")
             .groupBy("cover_class").count().collect())
    majority = max(r["count"] for r in train) / sum(r["count"] for r in train)
    accuracy = sum(r.predicted_class == r.cover_class for r in rows) / len(rows)
    assert accuracy > majority
    report = {r.row_label for r in spark.read.parquet(f"{scratch}/report").collect()}
    assert report == {"defteam_covers", "posteam_covers", "push", "accuracy", "macro avg",
                      "weighted avg"}


def test_logistic_baseline_is_the_l2_optimum(spark, root, scratch):
    import numpy as np
    out = PM.train_spread_logistic(spark, root, scratch).toPandas()
    rows = spark.read.parquet(f"{scratch}/rows").toPandas()
    feats = ["score_differential_z", "game_seconds_remaining_z"] + sorted(
        c for c in rows.columns if c.startswith("away_offense_is_"))
    train = rows[rows.set_type == "train"]
    x = np.column_stack([np.ones(len(train)), train[feats].to_numpy(float)])
    y = train.home_covered.to_numpy(float)
    penalty = np.ones(x.shape[1])
    penalty[0] = 0.0
    w = np.zeros(x.shape[1])
    for _ in range(50):  # Newton steps on sum of log losses + ||w||^2 / 2 (C = 1)
        p = 1 / (1 + np.exp(-x @ w))
        grad = x.T @ (p - y) + penalty * w
        hess = x.T @ (x * (p * (1 - p))[:, None]) + np.diag(penalty)
        w -= np.linalg.solve(hess, grad)
    test = rows[rows.set_type == "test"].merge(out, on=["game_id", "play_id"])
    xt = np.column_stack([np.ones(len(test)), test[feats].to_numpy(float)])
    expected = 1 / (1 + np.exp(-xt @ w))
    assert len(test) == len(out)
    assert np.abs(expected - test.p_home_covered.to_numpy()).max() < 1e-6


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_scenario_features_match_sql(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    assert_same_rows(PM.scenario_features_job(spark, root),
                     duck_query(root, PM.SCENARIO_FEATURES_SQL))
