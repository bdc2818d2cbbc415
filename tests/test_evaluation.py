"""Metrics, splits and encoders: DuckDB comparisons, literal cases and split properties."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck_query
from pyspark.sql import functions as F
from touchback.operators import splits as S
from touchback.plans import evaluation as E

CASES = [
    (E.cover_calibration, E.COVER_CALIBRATION_SQL),
    (E.binary_confusion, E.BINARY_CONFUSION_SQL),
    (E.cover_log_loss, E.COVER_LOG_LOSS_SQL),
    (E.cover_roc_auc, E.COVER_ROC_AUC_SQL),
    (E.cover_pr_auc, E.COVER_PR_AUC_SQL),
    (E.multiclass_confusion, E.MULTICLASS_CONFUSION_SQL),
    (E.classification_report, E.CLASSIFICATION_REPORT_SQL),
    (E.spread_baseline_features, E.SPREAD_BASELINE_FEATURES_SQL),
    (E.encode_labels, E.ENCODE_LABELS_SQL),
    (E.standardize_features, E.STANDARDIZE_FEATURES_SQL),
    (E.one_hot_encode, E.ONE_HOT_ENCODE_SQL),
    (E.down_dummies, E.DOWN_DUMMIES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, sf, job, sql):
    root = f"{data_dir}/{sf}"
    assert_same_rows(job(spark, root), duck_query(root, sql))


EXAMPLE = [(1, 0.9), (0, 0.1), (1, 0.6), (1, 0.5), (0, 0.5), (0, 0.7)]


def _example(spark):
    return spark.createDataFrame([(2020, y, p) for y, p in EXAMPLE], "season int, y int, p double")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_auc_close_to_exact(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    got = E.approx_roc_auc(spark, root).first()
    exact = duck_query(root, E.APPROX_ROC_AUC_EXACT_SQL).iloc[0]
    assert got.n_pos == exact.n_pos and got.n_neg == exact.n_neg
    assert abs(got.roc_auc - exact.roc_auc) <= 0.005


def test_game_split_properties(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    games = E.split_games(spark, root)
    rows = games.collect()
    assert len(rows) == len({r.game_id for r in rows})
    share = sum(r.set_type == "test" for r in rows) / len(rows)
    assert len(rows) < 1000 or abs(share - 0.33) <= 0.05
    again = {r.game_id: r.set_type for r in S.split_games(games.select("game_id").repartition(3))
             .collect()}
    assert again == {r.game_id: r.set_type for r in rows}


def test_holdout_and_row_split(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    held = E.holdout_split(spark, root)
    per_game = held.groupBy("game_id").agg(F.count_distinct("set_type")).collect()
    assert all(r[1] == 1 for r in per_game)
    assert held.where("(season >= 2021) != (set_type = 'validation')").count() == 0
    rows = E.split_rows(spark, root).collect()
    share = sum(r.set_type == "test" for r in rows) / len(rows)
    assert len(rows) < 10_000 or abs(share - 0.2) <= 0.02


def test_encoders_take_any_number_of_categories(spark):
    df = spark.range(1500).select("id", F.concat(F.lit("c"), "id").alias("cat"),
                                  (F.col("id") + 1).cast("double").alias("down"))
    hot = S.one_hot_long(df, ["id"], ["cat"], F.col("id") < 1200)
    assert hot.agg(F.count("*"), F.sum("indicator")).first()[:] == (1500 * 1200, 1200)
    dummies = S.down_dummies(df, keys=("id",))
    assert dummies.agg(F.count("*"), F.sum("indicator")).first()[:] == (1500 * 1499, 1499)
    assert S.down_dummies(df.where("id < 0"), keys=("id",)).count() == 0
