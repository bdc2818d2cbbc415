"""Model jobs: fit, tune, evaluate and apply the cover models and the baseline.

Fitted models are saved under ``<lake root>/models`` keyed by the data root,
so scoring jobs load the model that ``train_cover_model`` saved for the same
data instead of refitting it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchback.models import cover as MC
from touchback.operators import metrics as M
from touchback.operators import plays as P
from touchback.operators import splits as S
from touchback.operators.scenarios import SCENARIO_FEATURE_COLUMNS, scenario_features
from touchback.session import fresh_path, keyed_path, lake_root, path_exists
from touchback.sources.lake import TIMESTAMP_FORMAT, append_log
from touchback.sources.tables import read_plays, read_table

# The tuning grid: L2 leaf penalty by tree budget, all at depth 5, rate 0.01,
# gamma 0.25, row sample 0.9 and feature sample 0.75.
TUNE_GRID = [(2.0, 1000), (2.0, 1125), (4.0, 1000), (4.0, 1125), (6.0, 1000), (6.0, 1125)]
TUNE_GAMMA = 0.25
TUNE_FOLDS = 3
# Independent model fits submitted to the cluster at the same time.
FIT_PARALLELISM = 8


def model_path(spark: SparkSession, root: str, name: str) -> str:
    return keyed_path(spark, f"models/{name}", root)


def _model_rows(spark, root) -> DataFrame:
    return S.holdout_split(P.cover_table(read_plays(spark, root)))


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back, so iterative fits re-read files, not the plan."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def train_cover_model(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Fit on pre-2021 training games, save, and return held-out probabilities.

    The model table is written once first: boosting makes several passes per
    tree, and each pass then reads those files instead of re-running the
    feature build.
    """
    target = path or model_path(spark, root, "cover")
    rows = _written(_model_rows(spark, root), fresh_path(spark, "cover_model_rows"))
    MC.save_model(MC.fit_cover_model(rows.where(F.col("set_type") == "train")), target)
    held = rows.where(F.col("set_type").isin("test", "validation"))
    return MC.positive_probability(MC.load_model(target), held).select(
        "game_id", "play_id", "set_type", "cover_prob")


def cover_model(spark: SparkSession, root: str) -> PipelineModel:
    """The saved binary cover model for ``root``, fitted first if none is saved."""
    target = model_path(spark, root, "cover")
    if not path_exists(spark, f"{target}/metadata"):
        train_cover_model(spark, root, target)
    return MC.load_model(target)


def evaluate_cover_model(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Score every set once, write the scored rows and calibration, report per set.

    The scored rows are written first and the reports read them back, so the
    feature build and the trees run once.
    """
    base = path or fresh_path(spark, "cover_evaluation")
    scored = MC.positive_probability(cover_model(spark, root), _model_rows(spark, root))
    scored.select("game_id", "play_id", "season", "set_type", "cover_result", "cover_prob") \
        .write.partitionBy("set_type").parquet(f"{base}/scored")
    rows = (spark.read.parquet(f"{base}/scored")
            .withColumnsRenamed({"cover_prob": "p", "cover_result": "y"}))
    M.calibration(rows, ["set_type"]).write.parquet(f"{base}/calibration")
    summary = (M.log_loss(rows, ["set_type"])
               .join(M.binary_confusion(rows, ["set_type"]), "set_type")
               .join(M.roc_auc(rows, ["set_type"]).select("set_type", "roc_auc"), "set_type"))
    summary.write.parquet(f"{base}/summary")
    return spark.read.parquet(f"{base}/summary").select(
        "set_type", "n", "tp", "fp", "tn", "fn", "log_loss", "roc_auc")


def tune_cover_model(spark: SparkSession, root: str, path: str | None = None,
                     grid=TUNE_GRID, folds: int = TUNE_FOLDS,
                     parallelism: int = FIT_PARALLELISM) -> DataFrame:
    """Grid search with game-grouped folds on ROC AUC; the best candidate is refit and saved.

    Folds come from a hash of the game id, so no game is in two folds.  The
    training rows are written once and all fits are boosted side by side in the same
    jobs; their folds are scored ``parallelism`` at a time.  Each fit stops on games
    of its own training folds, and both tree budgets are read off it.
    Ties go to the earlier candidate.
    """
    base = path or fresh_path(spark, "cover_tuning")
    train = _model_rows(spark, root).where(F.col("set_type") == "train")
    train = _written(train.withColumn("fold", F.floor(S.uniform_hash("game_id", seed=11) * folds)
                                      .cast("int")), f"{base}/train_rows")
    # The loss a split must save, spread over the rows: MLlib's gain is the fall in variance of
    # residuals, of which one unit per row saves an eighth of a unit of log loss.
    min_gain = 8 * TUNE_GAMMA / max(1, train.count())

    def settings_of(reg_lambda, trees):
        return MC.BoostSettings(max_depth=5, learning_rate=0.01, max_trees=trees, row_sample=0.9,
                                feature_sample="0.75", min_gain=min_gain,
                                min_rows_per_leaf=max(1, int(round(4 * reg_lambda))))

    train = train.where(F.col("result").isNotNull())

    fits = [(lam, k) for lam in dict.fromkeys(lam for lam, _ in grid) for k in range(folds)]
    boosted = MC.boost_each(
        train, [F.col("fold") != k for _, k in fits],
        [settings_of(lam, max(trees for other, trees in grid if other == lam)) for lam, _ in fits])

    def fold_aucs(fit):
        """ROC AUC on one fold, for each tree budget, of the model boosted on the others."""
        (reg_lambda, k), fitted = fit
        held, found = train.where(F.col("fold") == k), {}
        for trees in [trees for lam, trees in grid if lam == reg_lambda]:
            rounds = MC.rounds_within(fitted.areas, trees)
            if rounds not in found:
                scored = MC.positive_probability(fitted.within(trees), held)
                found[rounds] = M.roc_auc(scored.withColumnsRenamed({"cover_prob": "p", "cover_result": "y"}),
                                          by=()).first()["roc_auc"]
            auc = found[rounds]
            aucs[reg_lambda, trees, k] = auc if auc is not None else float("nan")

    aucs = {}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(fold_aucs, zip(fits, boosted, strict=True)))
    results = [(i, lam, trees, sum(aucs[lam, trees, k] for k in range(folds)) / folds)
               for i, (lam, trees) in enumerate(grid)]
    best = max(results, key=lambda r: (r[3], -r[0]))
    model = MC.fit_cover_model(train, settings_of(best[1], best[2]))
    MC.save_model(model, f"{base}/best_model")
    table = spark.createDataFrame(
        [(lam, trees, auc, idx == best[0]) for idx, lam, trees, auc in results],
        "reg_lambda double, n_estimators int, mean_auc double, is_best boolean")
    table.write.parquet(f"{base}/candidates")
    return spark.read.parquet(f"{base}/candidates")


def score_plays(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Apply the saved model to every complete play; write ordered by game clock.

    Plays are sorted before they are scored: Spark reads what it sorts twice, the first time for the ranges.
    """
    target = path or fresh_path(spark, "scored_plays")
    rows = P.cover_table(read_plays(spark, root)).orderBy(
        F.col("game_seconds_remaining").desc(), "game_id", "play_id")
    scored = MC.positive_probability(cover_model(spark, root), rows).select(
        "game_id", "play_id", "season", "home_team", "away_team", "posteam",
        "score_differential", "game_seconds_remaining", "spread_line_differential",
        "cover_result", "cover_prob")
    scored.write.parquet(target)
    return spark.read.parquet(target)


def _scenario_model_rows(spark, root, requests: DataFrame | None = None) -> DataFrame:
    if requests is None:
        requests = read_table(spark, root, "scenarios")
    feats = scenario_features(requests)
    return feats.withColumns({c: F.col(c).cast("double") for c in P.COVER_FEATURES})


def score_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Cover probability for each user-entered state; NULL when a feature is missing."""
    scored = MC.positive_probability(cover_model(spark, root), _scenario_model_rows(spark, root))
    return scored.select("request_id", "spread_line_differential", "cover_prob")


def scenario_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Model features of user-entered game states."""
    return scenario_features(read_table(spark, root, "scenarios")).select(
        *SCENARIO_FEATURE_COLUMNS)


# Scenario features: the offence's side from posteam, clock from 'm:ss' text,
# score and timeouts from that side, and the play features' decay terms.
SCENARIO_FEATURES_SQL = """
WITH s AS (
  SELECT *,
         CASE WHEN posteam = home_team THEN 1 ELSE 0 END AS is_home,
         CASE WHEN regexp_full_match(clock_time, '[0-9]+:[0-5][0-9]')
              THEN TRY_CAST(split_part(clock_time, ':', 1) AS INTEGER) * 60
                   + CAST(split_part(clock_time, ':', 2) AS INTEGER) END AS clock
  FROM scenarios
), g AS (
  SELECT *, CAST((4 - qtr) * 900 + clock AS INTEGER) AS gsr,
         CASE WHEN is_home = 1 THEN home_score - away_score
              ELSE away_score - home_score END AS diff
  FROM s
)
SELECT request_id,
       is_home AS posteam_is_home,
       gsr AS game_seconds_remaining,
       CAST(CASE WHEN qtr < 3 THEN gsr - 1800 ELSE gsr END AS INTEGER) AS half_seconds_remaining,
       CAST(diff AS INTEGER) AS score_differential,
       CAST(CASE WHEN is_home = 1 THEN home_timeouts_remaining
                 ELSE away_timeouts_remaining END AS INTEGER) AS posteam_timeouts_remaining,
       CAST(CASE WHEN is_home = 1 THEN away_timeouts_remaining
                 ELSE home_timeouts_remaining END AS INTEGER) AS defteam_timeouts_remaining,
       CASE WHEN is_home = 1 THEN away_spread ELSE -away_spread END
         * exp(-4 * (3600 - gsr) / 3600.0) AS spread_time,
       diff / exp(-4 * (3600 - gsr) / 3600.0) AS diff_time_ratio,
       CAST(CASE WHEN is_home = 1 THEN diff - away_spread
                 ELSE diff + away_spread END AS DOUBLE) AS spread_line_differential
FROM g
"""


def log_predictions(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Append each scored request and its result to the prediction log; return this run's rows."""
    requests = read_table(spark, root, "scenarios")
    query = F.to_json(F.struct(*[F.col(c) for c in requests.columns]),
                      {"ignoreNullFields": "false", "timestampNTZFormat": TIMESTAMP_FORMAT})
    requests = requests.withColumn("query", query)
    scored = MC.positive_probability(cover_model(spark, root),
                                     _scenario_model_rows(spark, root, requests))
    result = F.when(F.col("cover_prob").isNull(), F.lit("null")).otherwise(
        F.col("cover_prob").cast("string"))
    rows = scored.select("request_id", "query", result.alias("result"))
    return append_log(rows, path or f"{lake_root(spark)}/prediction_log")


def _multiclass_rows(spark, root) -> DataFrame:
    rows = P.cover_table(read_plays(spark, root), multiclass=True)
    rows = rows.where(F.col("cover_class").isNotNull() & F.col("result").isNotNull())
    return S.split_rows(rows)


def train_cover_multiclass(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Three-way model: class probabilities and predicted class of the test rows.

    Saves one model per class, the confusion counts and the classification
    report next to the test predictions.
    """
    base = path or fresh_path(spark, "cover_multiclass")
    rows = _written(_multiclass_rows(spark, root), f"{base}/rows")
    models = MC.fit_cover_multiclass(rows.where(F.col("set_type") == "train"),
                                     parallelism=FIT_PARALLELISM)
    for k, model in models.items():
        if model is not None:
            MC.save_model(model, f"{base}/model_class_{k}")
    scored = MC.class_probabilities(models, rows.where(F.col("set_type") == "test")).select(
        "game_id", "play_id", "home_team", "away_team", "posteam", "cover_class",
        "p_defteam_covers", "p_posteam_covers", "p_push", "predicted_class")
    scored.write.parquet(f"{base}/test_predictions")
    predictions = spark.read.parquet(f"{base}/test_predictions")
    confusion = M.multiclass_confusion(predictions, predicted="predicted_class")
    confusion.write.parquet(f"{base}/confusion")
    M.classification_report(spark.read.parquet(f"{base}/confusion")).write.parquet(
        f"{base}/report")
    return predictions


def train_spread_logistic(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Logistic baseline of the home cover on standardised score, clock and offence side."""
    base = path or fresh_path(spark, "spread_logistic")
    rows = S.split_rows(S.spread_baseline_table(read_plays(spark, root)))
    train_flag = F.col("set_type") == "train"
    rows = S.standardize(rows, ["score_differential", "game_seconds_remaining"], train_flag)
    categories = sorted(r[0] for r in rows.where(train_flag).select("away_team_on_offense")
                        .distinct().collect())
    onehot = {f"away_offense_is_{v}": (F.col("away_team_on_offense") == v).cast("double")
              for v in categories}
    features = ["score_differential_z", "game_seconds_remaining_z", *onehot]
    rows = _written(rows.withColumns(onehot), f"{base}/rows")
    model = MC.fit_logistic(rows.where(train_flag), features, "home_covered")
    MC.save_model(model, f"{base}/model")
    scored = MC.positive_probability(model, rows.where(F.col("set_type") == "test"),
                                     "p_home_covered", features)
    return scored.select("game_id", "play_id", "home_covered", "p_home_covered")

