"""Reproducible train/test splits and feature encoders learned on training rows.

Splits hash the key with a seed, so a row's set depends only on its key:
reruns, repartitioning and newly arrived games never move existing rows, and
no shuffle or global sort is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchback.functions import football as fb
from touchback.operators.plays import dedupe_plays

FIRST_VALIDATION_SEASON = 2021
GAME_TEST_SHARE = 0.33
ROW_TEST_SHARE = 0.2
DEFAULT_SEED = 42
# Parts that rows are dealt over when each meets a whole list of categories.
SALTS = 32


def uniform_hash(*cols, seed: int = DEFAULT_SEED) -> Column:
    """A uniform number in [0, 1) from the first 32 bits of md5(seed:key...)."""
    key = F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols])
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def split_games(df: DataFrame, test: float = GAME_TEST_SHARE, seed: int = DEFAULT_SEED,
                key: str = "game_id") -> DataFrame:
    """Add ``set_type`` 'test' for about ``test`` of games, else 'train'; whole games only."""
    return df.withColumn("set_type", F.when(uniform_hash(key, seed=seed) < test, "test")
                         .otherwise("train"))


def holdout_split(model_rows: DataFrame, first_validation: int = FIRST_VALIDATION_SEASON,
                  test: float = GAME_TEST_SHARE, seed: int = DEFAULT_SEED) -> DataFrame:
    """'validation' from ``first_validation`` on; earlier games split by game into train/test."""
    by_game = F.when(uniform_hash("game_id", seed=seed) < test, "test").otherwise("train")
    return model_rows.withColumn(
        "set_type", F.when(F.col("season") >= first_validation, "validation").otherwise(by_game))


def split_rows(df: DataFrame, keys: Sequence[str] = ("game_id", "play_id"),
               test: float = ROW_TEST_SHARE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Row-level split: ``set_type`` from a hash of the row key (a game may straddle sets)."""
    return df.withColumn("set_type", F.when(uniform_hash(*keys, seed=seed) < test, "test")
                         .otherwise("train"))


def encode_labels(df: DataFrame, col: str, out: str = "label_index") -> DataFrame:
    """Number the distinct non-NULL values of ``col`` from 0 in sorted order.

    The value table is a distinct aggregate (one row per label) ranked by a
    single small window, then joined back.
    """
    labels = df.where(F.col(col).isNotNull()).select(col).distinct()
    indexed = labels.withColumn(out, (F.row_number().over(Window.orderBy(col)) - 1).cast("int"))
    return df.join(indexed, col, "left")


def population_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column (one aggregate, read to the driver)."""
    row = df.agg(*[F.avg(c).alias(f"{c}__mean") for c in columns],
                 *[F.stddev_pop(c).alias(f"{c}__sd") for c in columns]).first()
    return {c: (row[f"{c}__mean"], row[f"{c}__sd"]) for c in columns}


def standardize(df: DataFrame, columns: Sequence[str], train: Column,
                suffix: str = "_z") -> DataFrame:
    """Centre and scale by the training rows' mean and population deviation (0 if constant)."""
    stats = population_stats(df.where(train), columns)
    out = {}
    for c in columns:
        mean, sd = stats[c]
        if sd is None:
            out[f"{c}{suffix}"] = F.lit(None).cast("double")
        elif sd == 0:
            out[f"{c}{suffix}"] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            out[f"{c}{suffix}"] = (F.col(c) - F.lit(mean)) / F.lit(sd)
    return df.withColumns(out)


def _long(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    return df.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])))


def _with_each(rows: DataFrame, keys: Sequence[str], listed: DataFrame, on: Sequence[str] = ()) -> DataFrame:
    """Join every row to every entry of a small list (with equal ``on``).

    The list is repeated per salt and rows are dealt over the salts by key, so that a join by
    shuffle spreads evenly; a list that turns out small is broadcast at run time.
    """
    listed = listed.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("_salt", F.pmod(F.hash(*keys), F.lit(SALTS))).join(listed, [*on, "_salt"]).drop("_salt")


def one_hot_long(df: DataFrame, keys: Sequence[str], columns: Sequence[str], train: Column) -> DataFrame:
    """Indicators per row, column and training category, in long form.

    Categories are the distinct non-NULL training values of each column (exact
    text).  Unseen or NULL values give 0 for every category.
    """
    categories = (_long(df.where(train), [], columns).where(F.col("value").isNotNull())
                  .select("column_name", F.col("value").alias("category")).distinct())
    return _with_each(_long(df, keys, columns), keys, categories, ["column_name"]).select(
        *keys, "column_name", "category", fb.flag(F.col("value") == F.col("category")).alias("indicator"))


def spread_baseline_table(plays: DataFrame) -> DataFrame:
    """Regular-season deduplicated plays with the baseline features and both cover flags."""
    reg = dedupe_plays(plays).where(F.col("season_type") == "REG")
    rows = reg.select(
        "game_id", "play_id", "season", "down", "score_differential", "game_seconds_remaining",
        fb.flag(F.col("posteam") == F.col("away_team")).alias("away_team_on_offense"),
        fb.flag(F.col("result") > F.col("spread_line")).alias("home_covered"),
        fb.flag(F.col("spread_line") > F.col("result")).alias("away_covered"))
    return rows.na.drop(subset=["score_differential", "game_seconds_remaining"])


BASELINE_COLUMNS = ("game_id", "play_id", "score_differential", "game_seconds_remaining",
                    "away_team_on_offense", "home_covered", "away_covered")


def down_dummies(rows: DataFrame, keys: Sequence[str] = ("game_id", "play_id")) -> DataFrame:
    """'down_<n>' indicators per row for every level but the first (sorted), long form."""
    labelled = rows.where(F.col("down").isNotNull()).select(
        *keys, F.concat(F.lit("down_"), F.col("down").cast("int").cast("string")).alias("label"))
    first = labelled.agg(F.min("label")).first()[0]
    levels = labelled.where(F.col("label") > first).select(F.col("label").alias("level")).distinct()
    return _with_each(labelled, keys, levels).select(
        *keys, "level", fb.flag(F.col("label") == F.col("level")).alias("indicator"))
