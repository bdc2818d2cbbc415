"""Metric, split and encoder jobs over the model tables.

The metric jobs audit the metric code with a fixed stand-in score
``p = 1 / (1 + exp(-0.15 * spread_line_differential))`` so that every number
has an exact SQL statement; the model jobs reuse the same operators on real
model output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchback.operators import metrics as M
from touchback.operators import plays as P
from touchback.operators import splits as S
from touchback.plans.cover import COVER_TABLE_SQL, DEDUPED_PLAYS_SQL
from touchback.sources.tables import read_plays


def _scored(spark, root) -> DataFrame:
    return M.stand_in_scores(P.cover_table(read_plays(spark, root)))


def cover_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Observed cover rate and count per probability bin, by season."""
    return M.calibration(_scored(spark, root))


def binary_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts at one half, strictly, by season."""
    return M.binary_confusion(_scored(spark, root))


def cover_log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Mean log loss by season."""
    return M.log_loss(_scored(spark, root))


def cover_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC by season."""
    return M.roc_auc(_scored(spark, root)).select("season", "roc_auc")


def cover_pr_auc(spark: SparkSession, root: str) -> DataFrame:
    """Average precision by season."""
    return M.pr_auc(_scored(spark, root))


def approx_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC over all seasons from a bounded score histogram."""
    return M.approx_roc_auc(_scored(spark, root)).select("roc_auc", "n_pos", "n_neg")


def _predicted_class() -> F.Column:
    d = F.col("spread_line_differential")
    return F.when(d > 0, 1).when(d < 0, 0).when(d == 0, 2).cast("int")


def multiclass_confusion(spark: SparkSession, root: str) -> DataFrame:
    """True against stand-in predicted three-way class."""
    rows = P.cover_table(read_plays(spark, root), multiclass=True)
    return M.multiclass_confusion(rows.withColumn("predicted", _predicted_class()))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and support per class, plus summary rows."""
    return M.classification_report(multiclass_confusion(spark, root))


def split_games(spark: SparkSession, root: str) -> DataFrame:
    """Every game wholly in train or test, about a third in test."""
    games = read_plays(spark, root, columns=["game_id", "season"]).select("game_id").distinct()
    return S.split_games(games)


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Model rows labelled train, test or validation."""
    rows = P.cover_features(read_plays(spark, root))
    return S.holdout_split(rows).select("game_id", "play_id", "season", "set_type")


def spread_baseline_features(spark: SparkSession, root: str) -> DataFrame:
    """Regular-season rows for the logistic baseline."""
    return S.spread_baseline_table(read_plays(spark, root)).select(*S.BASELINE_COLUMNS)


def split_rows(spark: SparkSession, root: str) -> DataFrame:
    """Row-level 80/20 split of baseline rows."""
    rows = S.spread_baseline_table(read_plays(spark, root))
    return S.split_rows(rows).select("game_id", "play_id", "set_type")


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Three-way labels numbered by sorted order."""
    rows = P.cover_class_features(read_plays(spark, root))
    return S.encode_labels(rows, "cover_class").select("game_id", "play_id", "cover_class",
                                                       "label_index")


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Baseline numeric features scaled by training mean and population deviation."""
    rows = S.spread_baseline_table(read_plays(spark, root))
    z = S.standardize(rows, ["score_differential", "game_seconds_remaining"],
                      F.col("season") < S.FIRST_VALIDATION_SEASON)
    return z.select("game_id", "play_id", "score_differential_z", "game_seconds_remaining_z")


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    """Indicators of roof, surface and location with categories from training rows."""
    deduped = P.dedupe_plays(read_plays(spark, root))
    return S.one_hot_long(deduped, ["game_id", "play_id"], ["roof", "surface", "location"],
                          F.col("season") < S.FIRST_VALIDATION_SEASON)


def down_dummies(spark: SparkSession, root: str) -> DataFrame:
    """Down indicators without the first level."""
    return S.down_dummies(S.spread_baseline_table(read_plays(spark, root)))


_SCORED = f"""
SELECT *, 1.0 / (1.0 + exp(-0.15 * spread_line_differential)) AS p, cover_result AS y
FROM ({COVER_TABLE_SQL}) t
"""

COVER_CALIBRATION_SQL = f"""
SELECT season, CAST(CASE WHEN p >= 1 THEN 100 ELSE floor(p * 99) + 1 END AS INTEGER) AS bin,
       avg(y) AS cover_average, count(*) AS observations
FROM ({_SCORED}) s GROUP BY 1, 2
"""

BINARY_CONFUSION_SQL = f"""
SELECT season, count(*) FILTER (WHERE y = 1 AND p > 0.5) AS tp,
       count(*) FILTER (WHERE y = 0 AND p > 0.5) AS fp,
       count(*) FILTER (WHERE y = 0 AND p < 0.5) AS tn,
       count(*) FILTER (WHERE y = 1 AND p < 0.5) AS fn
FROM ({_SCORED}) s GROUP BY season
"""

COVER_LOG_LOSS_SQL = f"""
SELECT season, count(*) AS n,
       avg(-(y * ln(least(greatest(p, 1e-15), 1 - 1e-15))
             + (1 - y) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)))) AS log_loss
FROM ({_SCORED}) s GROUP BY season
"""

# Rank form of the pairwise AUC: average ranks give ties one half.
_AUC_BY = """
WITH r AS (
  SELECT {by} y,
         rank() OVER (PARTITION BY {part} ORDER BY p)
           + (count(*) OVER (PARTITION BY {part_p} p) - 1) / 2.0 AS rk
  FROM ({scored}) s WHERE y IS NOT NULL AND p IS NOT NULL
),
a AS (
  SELECT {by} sum(rk) FILTER (WHERE y = 1) AS rs, count(*) FILTER (WHERE y = 1) AS n_pos,
         count(*) FILTER (WHERE y = 0) AS n_neg
  FROM r {group}
)
SELECT {by} CASE WHEN n_pos > 0 AND n_neg > 0
                 THEN (rs - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS roc_auc,
       n_pos, n_neg
FROM a
"""

_SEASON_AUC = _AUC_BY.format(by="season,", part="season", part_p="season,", scored=_SCORED,
                             group="GROUP BY season")

COVER_ROC_AUC_SQL = f"SELECT season, roc_auc FROM ({_SEASON_AUC}) x"

APPROX_ROC_AUC_EXACT_SQL = _AUC_BY.format(by="", part="1", part_p="", scored=_SCORED, group="")

COVER_PR_AUC_SQL = f"""
WITH c AS (SELECT season, p, count(*) FILTER (WHERE y = 1) AS pos, count(*) AS n
           FROM ({_SCORED}) s WHERE y IS NOT NULL AND p IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, sum(pos) OVER (PARTITION BY season ORDER BY p DESC) AS cpos,
             sum(n) OVER (PARTITION BY season ORDER BY p DESC) AS cn FROM c)
SELECT season, CASE WHEN sum(pos) > 0 THEN sum(pos * cpos / cn) / sum(pos) END AS pr_auc
FROM k GROUP BY season
"""

_PREDICTED = f"""
SELECT *, CASE WHEN spread_line_differential > 0 THEN 1 WHEN spread_line_differential < 0 THEN 0
               WHEN spread_line_differential = 0 THEN 2 END AS predicted
FROM ({COVER_TABLE_SQL}) t
"""

MULTICLASS_CONFUSION_SQL = f"""
SELECT cover_class, predicted, count(*) AS n FROM ({_PREDICTED}) x
WHERE cover_class IS NOT NULL GROUP BY 1, 2
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS ({MULTICLASS_CONFUSION_SQL}),
k(cls, row_label) AS (VALUES (0, 'defteam_covers'), (1, 'posteam_covers'), (2, 'push')),
per AS (
  SELECT k.cls, k.row_label,
         coalesce((SELECT sum(n) FROM c WHERE cover_class = k.cls AND predicted = k.cls), 0) AS tp,
         coalesce((SELECT sum(n) FROM c WHERE predicted = k.cls), 0) AS pred,
         coalesce((SELECT sum(n) FROM c WHERE cover_class = k.cls), 0) AS support
  FROM k
),
m AS (
  SELECT row_label, support,
         CASE WHEN pred > 0 THEN tp / pred ELSE 0.0 END AS precision,
         CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall
  FROM per
),
f AS (SELECT *, CASE WHEN precision + recall > 0
                     THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM m),
t AS (SELECT sum(n) AS total, sum(n) FILTER (WHERE cover_class = predicted) AS correct FROM c)
SELECT row_label, precision, recall, f1, support FROM f
UNION ALL
SELECT 'accuracy', coalesce(correct / total, 0.0), coalesce(correct / total, 0.0),
       coalesce(correct / total, 0.0), total FROM t
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT total FROM t) FROM f
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), (SELECT total FROM t) FROM f
"""

_BASELINE = f"""
SELECT game_id, play_id, season, down, score_differential, game_seconds_remaining,
       CASE WHEN posteam = away_team THEN 1 ELSE 0 END AS away_team_on_offense,
       CASE WHEN result > spread_line THEN 1 ELSE 0 END AS home_covered,
       CASE WHEN spread_line > result THEN 1 ELSE 0 END AS away_covered
FROM ({DEDUPED_PLAYS_SQL}) d
WHERE season_type = 'REG' AND score_differential IS NOT NULL
  AND game_seconds_remaining IS NOT NULL
"""

SPREAD_BASELINE_FEATURES_SQL = f"""
SELECT game_id, play_id, score_differential, game_seconds_remaining, away_team_on_offense,
       home_covered, away_covered FROM ({_BASELINE}) b
"""

ENCODE_LABELS_SQL = f"""
WITH r AS ({COVER_TABLE_SQL}),
l AS (SELECT cover_class, CAST(row_number() OVER (ORDER BY cover_class) - 1 AS INTEGER) AS label_index
      FROM (SELECT DISTINCT cover_class FROM r WHERE cover_class IS NOT NULL) x)
SELECT r.game_id, r.play_id, r.cover_class, l.label_index FROM r LEFT JOIN l USING (cover_class)
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH b AS ({_BASELINE}),
s AS (SELECT avg(score_differential) AS m1, stddev_pop(score_differential) AS s1,
             avg(game_seconds_remaining) AS m2, stddev_pop(game_seconds_remaining) AS s2
      FROM b WHERE season < 2021)
SELECT game_id, play_id,
       CASE WHEN s1 = 0 THEN 0.0 ELSE (score_differential - m1) / s1 END AS score_differential_z,
       CASE WHEN s2 = 0 THEN 0.0 ELSE (game_seconds_remaining - m2) / s2 END
         AS game_seconds_remaining_z
FROM b, s
"""

ONE_HOT_ENCODE_SQL = f"""
WITH d AS ({DEDUPED_PLAYS_SQL}),
l AS (
  SELECT game_id, play_id, season, 'roof' AS column_name, roof AS value FROM d
  UNION ALL SELECT game_id, play_id, season, 'surface', surface FROM d
  UNION ALL SELECT game_id, play_id, season, 'location', location FROM d
),
c AS (SELECT DISTINCT column_name, value AS category FROM l
      WHERE season < 2021 AND value IS NOT NULL)
SELECT l.game_id, l.play_id, l.column_name, c.category,
       CASE WHEN l.value = c.category THEN 1 ELSE 0 END AS indicator
FROM l JOIN c USING (column_name)
"""

DOWN_DUMMIES_SQL = f"""
WITH b AS (SELECT game_id, play_id, 'down_' || CAST(CAST(down AS INTEGER) AS VARCHAR) AS label
           FROM ({_BASELINE}) x WHERE down IS NOT NULL),
v AS (SELECT DISTINCT label AS level FROM b),
k AS (SELECT level FROM v WHERE level > (SELECT min(level) FROM v))
SELECT b.game_id, b.play_id, k.level, CASE WHEN b.label = k.level THEN 1 ELSE 0 END AS indicator
FROM b, k
"""
