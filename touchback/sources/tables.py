"""Typed scans of the landed tables.

A table named ``name`` lives at ``<root>/<name>.parquet`` (a file or a folder
of files, optionally partitioned by ``season``).  Scans declare their schema,
so Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchback.sources.schemas import TABLES

FIRST_SEASON, LAST_SEASON = 1999, 2022


# Text the projection sheets use for a missing value.
SHEET_MISSING = "#N/A"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Scan one landed table with its declared schema, optionally pruned."""
    df = spark.read.schema(TABLES[name]).parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_file(spark: SparkSession, path: str, fmt: str = "parquet", schema=None,
              json_array: bool = False) -> DataFrame:
    """Scan any file or folder: Parquet, CSV with a header ('#N/A' is missing) or JSON.

    A CSV's unnamed leading index column (older exports wrote one) is dropped;
    ``json_array`` reads files holding one JSON array instead of JSON lines.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        df = reader.csv(path, header=True, nullValue=SHEET_MISSING, escape='"')
        return df.drop("_c0") if "_c0" in df.columns else df
    if fmt == "json":
        return reader.option("multiLine", json_array).json(path)
    raise ValueError(f"unknown format {fmt!r}")


def scenarios_from_rows(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """A scenarios table from entered game states (dicts keyed by scenario column names)."""
    from touchback.sources.schemas import SCENARIOS
    return spark.createDataFrame([{f: r.get(f) for f in SCENARIOS.fieldNames()} for r in rows],
                                 SCENARIOS)


def current_season(today=None, literal_rule: bool = False) -> int:
    """The season in progress on ``today``: this year from September, else last year.

    ``literal_rule`` applies the older rule (this year through September, else
    last year), kept for compatibility with loads scheduled under it.
    """
    import datetime as dt
    today = today or dt.date.today()
    if literal_rule:
        return today.year if today.month <= 9 else today.year - 1
    return today.year if today.month >= 9 else today.year - 1


def season_list(seasons: str | int | Iterable[int]) -> list[int]:
    """``'all'`` is every season of the feed; an int or list selects seasons."""
    if isinstance(seasons, str):
        if seasons != "all":
            raise ValueError(f"seasons must be 'all' or integers, got {seasons!r}")
        return list(range(FIRST_SEASON, LAST_SEASON + 1))
    if isinstance(seasons, int):
        return [seasons]
    return sorted({int(s) for s in seasons})


def for_seasons(df: DataFrame, seasons: str | int | Iterable[int] | None) -> DataFrame:
    """Keep the chosen seasons (None keeps every row); partitioned tables prune partitions."""
    if seasons is None:
        return df
    return df.where(F.col("season").isin(season_list(seasons)))


def read_plays(spark: SparkSession, root: str, seasons=None,
               columns: Sequence[str] | None = None) -> DataFrame:
    return for_seasons(read_table(spark, root, "plays", columns), seasons)


def read_player_weeks(spark: SparkSession, root: str, seasons=None) -> DataFrame:
    return for_seasons(read_table(spark, root, "player_weeks"), seasons)


def read_player_seasons(spark: SparkSession, root: str, seasons=None) -> DataFrame:
    return for_seasons(read_table(spark, root, "player_seasons"), seasons)


def read_rosters(spark: SparkSession, root: str, seasons=None) -> DataFrame:
    return for_seasons(read_table(spark, root, "rosters"), seasons)


def read_game_lines(spark: SparkSession, root: str, seasons=None) -> DataFrame:
    return for_seasons(read_table(spark, root, "game_lines"), seasons)


def read_win_totals(spark: SparkSession, root: str, seasons=None) -> DataFrame:
    return for_seasons(read_table(spark, root, "win_totals"), seasons)
