"""Data-quality operators: validation, coverage, imputation, profiling and type repair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchback.operators.joins import exact_quantiles
from touchback.operators.plays import dedupe_plays

# Shape of a feed game id: season, week, away and home codes, optional serial.
GAME_ID_PATTERN = r"^[0-9]{4}_[0-9]{2}_[A-Z]{2,3}_[A-Z]{2,3}(_[0-9]+)?\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
PLAIN_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def play_check_reason(plays: DataFrame) -> DataFrame:
    """Add ``reason``: the first rule a raw play breaks, or NULL when it passes."""
    c = F.col
    return plays.withColumn("reason", (
        F.when(~F.coalesce(c("game_id").rlike(GAME_ID_PATTERN), F.lit(False)), "bad_game_id")
        .when(~F.coalesce(c("qtr").between(1, 5), F.lit(False)), "bad_qtr")
        .when(c("game_seconds_remaining").isNotNull()
              & ~c("game_seconds_remaining").between(0, 3600), "bad_clock")
        .when(c("posteam").isNotNull()
              & ~F.coalesce((c("posteam") == c("home_team")) | (c("posteam") == c("away_team")),
                            F.lit(False)), "bad_posteam")
        .when(c("down").isNotNull() & ~c("down").between(1, 4), "bad_down")
        .when(c("yardline_100").isNotNull() & ~c("yardline_100").between(1, 99), "bad_yardline")))


def regular_season(df: DataFrame) -> DataFrame:
    """Regular-season rows only."""
    return df.where(F.col("season_type") == "REG")


def at_position(df: DataFrame, position: str) -> DataFrame:
    """Rows of one position (exact code)."""
    return df.where(F.col("position") == position)


def label_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-NULL value of ``col``."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("n_rows"))


def preview(df: DataFrame, n: int = 5, order_by=None, last: bool = False) -> DataFrame:
    """The first (or last) ``n`` rows in a stated order: a top-n, not a full sort."""
    if order_by is None:
        return df.limit(n)
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    return df.orderBy(*[c.desc() for c in cols] if last else cols).limit(n)


def coverage_by_season(plays: DataFrame) -> DataFrame:
    """Deduplicated plays per season and how many carry wind and temperature."""
    return (dedupe_plays(plays).groupBy("season")
            .agg(F.count("*").alias("n_plays"), F.count("wind").alias("n_with_wind"),
                 F.count("temp").alias("n_with_temp")))


def impute_context(plays: DataFrame) -> DataFrame:
    """Fill missing temperature and wind with medians, weather and roof with 'missing'.

    The medians are one global aggregate; Spark's exact percentile keeps a
    count per distinct value and merges partial results, so its memory grows
    with the distinct readings, not with the rows.  The two numbers are read
    back to the driver and applied as literals.
    """
    deduped = dedupe_plays(plays).select("game_id", "play_id", "temp", "wind", "weather", "roof")
    medians = deduped.agg(F.median("temp").alias("temp"), F.median("wind").alias("wind")).first()
    return deduped.select(
        "game_id", "play_id",
        F.coalesce("temp", F.lit(medians["temp"]).cast("double")).alias("temp"),
        F.coalesce("wind", F.lit(medians["wind"]).cast("double")).alias("wind"),
        F.coalesce("weather", F.lit("missing")).alias("weather"),
        F.coalesce("roof", F.lit("missing")).alias("roof"))


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def infer_column_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Which type the repair rule picks for each text column, decided in one scan.

    'date' when every non-NULL value is an ISO date, else 'double' when every
    one is a plain decimal number, else 'string' (all-NULL columns stay text).
    """
    columns = list(columns) if columns is not None else string_columns(df)
    aggs = []
    for name in columns:
        col = F.col(name)
        is_date = col.rlike(ISO_DATE_PATTERN) & F.try_to_date(col, "yyyy-MM-dd").isNotNull()
        aggs += [F.count(col).alias(f"{name}__n"),
                 F.count_if(col.isNotNull() & ~is_date).alias(f"{name}__not_date"),
                 F.count_if(col.isNotNull() & ~col.rlike(PLAIN_NUMBER_PATTERN))
                 .alias(f"{name}__not_number")]
    if not aggs:
        return df.sparkSession.createDataFrame([], "column_name string, chosen_type string, n_non_null bigint")
    stats = df.agg(*aggs)
    rows = [F.struct(
        F.lit(name).alias("column_name"),
        F.when(F.col(f"{name}__n") == 0, "string")
        .when(F.col(f"{name}__not_date") == 0, "date")
        .when(F.col(f"{name}__not_number") == 0, "double")
        .otherwise("string").alias("chosen_type"),
        F.col(f"{name}__n").alias("n_non_null")) for name in columns]
    return stats.select(F.inline(F.array(*rows)))


def unify_types(df: DataFrame, protected: Sequence[str] = ()) -> DataFrame:
    """Repair loosely typed text columns: dates, then numbers, else text.

    Decides every column in one aggregate pass (the decision table is a few
    rows, read back to the driver), then converts in one projection.
    """
    candidates = [c for c in string_columns(df) if c not in set(protected)]
    decisions = {r["column_name"]: r["chosen_type"]
                 for r in infer_column_types(df, candidates).collect()}
    out = []
    for field in df.schema.fields:
        kind = decisions.get(field.name, "keep")
        col = F.col(field.name)
        if kind == "date":
            out.append(F.to_date(col, "yyyy-MM-dd").alias(field.name))
        elif kind == "double":
            out.append(col.cast("double").alias(field.name))
        else:
            out.append(col)
    return df.select(*out)


def as_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Force descriptive columns to text; NULL stays NULL."""
    return df.withColumns({c: F.col(c).cast("string") for c in columns})


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: counts, moments and quartiles for numbers; distinct, top for text.

    The numeric part is one aggregate over all numeric columns, with exact
    quartiles from :func:`exact_quantiles` (ranked through range partitions,
    so a column's values are never sorted in one task).  The text part
    unpivots the text columns to (column, value) rows, counts each distinct
    value with a partial aggregate and then picks the top value per column, so
    no column's values are ever gathered in one place.
    """
    numeric = [f.name for f in df.schema.fields
               if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType, T.FloatType,
                                          T.ShortType))]
    text = string_columns(df)
    parts = []
    if numeric:
        aggs = []
        for name in numeric:
            x = F.col(name).cast("double")
            aggs.append(F.struct(
                F.lit(name).alias("column_name"), F.count(x).alias("n"),
                F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
                F.min(x).alias("min"), F.max(x).alias("max")).alias(name))
        num = df.agg(*aggs).select(F.inline(F.array(*numeric)))
        long = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
            for c in numeric])))
        quartiles = exact_quantiles(long, "column_name", "value", (0.25, 0.5, 0.75)).groupBy(
            "column_name").agg(*[F.max(F.when(F.col("q") == q, F.col("quantile"))).alias(name)
                                 for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))])
        num = num.join(quartiles, "column_name", "left")
        parts.append(num.select(
            "column_name", "n", "mean", "std", "min", "q25", "q50", "q75", "max",
            F.lit(None).cast("bigint").alias("n_unique"), F.lit(None).cast("string").alias("top"),
            F.lit(None).cast("bigint").alias("freq")))
    if text:
        long = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in text])))
        counts = long.groupBy("column_name", "value").agg(F.count("*").alias("cnt"))
        present = F.col("value").isNotNull()
        # most frequent value; ties go to the smallest value (strings compare as bytes)
        text_rows = counts.groupBy("column_name").agg(
            F.coalesce(F.sum(F.when(present, F.col("cnt"))), F.lit(0)).cast("bigint").alias("n"),
            F.count("value").alias("n_unique"),
            F.min_by(F.col("value"), F.when(present, F.struct(-F.col("cnt"), F.col("value"))))
            .alias("top"),
            F.max(F.when(present, F.col("cnt"))).cast("bigint").alias("freq"))
        parts.append(text_rows.select(
            "column_name", "n", *[F.lit(None).cast("double").alias(c) for c in
                                  ("mean", "std", "min", "q25", "q50", "q75", "max")],
            "n_unique", "top", "freq"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

