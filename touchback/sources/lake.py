"""Writes into the lake: exports, full refreshes, incremental season loads.

Tables are folders of files written by Spark executors in parallel.  Formats
round-trip exactly: CSV and JSON carry timestamps to the microsecond, NULLs
stay NULL (CSV: empty field; JSON: explicit null) and are read back with the
writer's schema.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchback.session import path_exists
from touchback.sources.tables import season_list

FORMATS = ("csv", "json", "parquet", "csv.gz")
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"
# CSV writes NULL as an unquoted empty field and empty text as "".  On read the
# parser hands unquoted empty fields over as this marker, which maps to NULL,
# while "" stays empty text.
CSV_NULL_MARKER = "\u0000null\u0000"

# Columns the models and scoring read from plays (the silver table).
SILVER_COLUMNS = (
    "play_id", "game_id", "season", "week", "season_type", "home_team", "away_team", "posteam",
    "posteam_type", "defteam", "side_of_field", "yrdln", "yardline_100", "qtr", "down",
    "goal_to_go", "ydstogo", "play_type", "game_half", "half_seconds_remaining",
    "game_seconds_remaining", "score_differential", "posteam_timeouts_remaining",
    "defteam_timeouts_remaining", "home_timeouts_remaining", "away_timeouts_remaining",
    "home_score", "away_score", "result", "total", "spread_line", "total_line", "div_game",
    "weather", "location", "surface", "roof", "temp", "wind", "start_time")


def check_format(fmt: str) -> str:
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {', '.join(FORMATS)}")
    return fmt


def _text_options(fmt: str) -> dict[str, str]:
    opts = {"timestampNTZFormat": TIMESTAMP_FORMAT, "timestampFormat": TIMESTAMP_FORMAT,
            "dateFormat": DATE_FORMAT}
    if fmt in ("csv", "csv.gz"):
        opts.update({"header": "true", "escape": '"', "quote": '"', "multiLine": "true",
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    return opts


def write_table(df: DataFrame, path: str, fmt: str = "json", mode: str = "errorifexists",
                partition_by: Iterable[str] = (), options: dict[str, str] | None = None) -> None:
    """Write ``df`` as a folder in one of csv, json (lines), parquet or csv.gz."""
    check_format(fmt)
    writer = df.write.mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
        return
    writer = writer.options(**_text_options(fmt))
    if fmt == "json":
        writer.option("ignoreNullFields", "false").json(path)
    else:
        if fmt == "csv.gz":
            writer = writer.option("compression", "gzip")
        writer.csv(path)


def read_written(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_table` back with its schema."""
    check_format(fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    reader = spark.read.schema(schema).options(**_text_options(fmt))
    if fmt == "json":
        return reader.json(path)
    return reader.option("nullValue", CSV_NULL_MARKER).csv(path)


def export_table(df: DataFrame, path: str, fmt: str) -> DataFrame:
    """Write a result table (format checked before anything is written) and read it back."""
    check_format(fmt)
    write_table(df, path, fmt)
    return read_written(df.sparkSession, path, fmt, df.schema)


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Store a report table as Parquet at ``path`` (replacing an earlier copy) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Full refresh: replace the stored table with ``df``; empty input keeps the old table.

    Returns the stored table as read back after the refresh.
    """
    spark = df.sparkSession
    if df.isEmpty():
        if path_exists(spark, path):
            # An empty delivery may carry other types than the table it leaves in place.
            return spark.read.parquet(path) if fmt == "parquet" else read_written(spark, path, fmt, df.schema)
        return df
    # Compute the delivery before the old table goes, so a failing job leaves it as it was.
    incoming = f"{path}-incoming-{uuid.uuid4().hex}"
    df.write.parquet(incoming)
    write_table(spark.read.schema(df.schema).parquet(incoming), path, fmt, mode="overwrite")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(incoming)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return read_written(spark, path, fmt, df.schema)


def stored_seasons(spark: SparkSession, path: str) -> list[int]:
    """Seasons present as ``season=<n>`` partition folders under ``path``."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    seasons = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("season="):
            seasons.append(int(name.split("=", 1)[1]))
    return sorted(seasons)


def season_actions(plays: DataFrame, stored: Iterable[int], current_season: int) -> DataFrame:
    """Per season with rows: its row count and 'write', 'replace' or 'skip'."""
    stored = sorted(set(stored))
    counts = plays.groupBy("season").agg(F.count("*").alias("n_rows"))
    action = (F.when(~F.col("season").isin(stored), "write")
              .when(F.col("season") == current_season, "replace").otherwise("skip"))
    return counts.select("season", "n_rows", action.alias("action"))


def plan_season_load(plays: DataFrame, path: str, current_season: int,
                     seasons="all") -> DataFrame:
    """Dry run of :func:`load_seasons`: what each season would get; writes nothing."""
    chosen = plays.where(F.col("season").isin(season_list(seasons)))
    return season_actions(chosen, stored_seasons(plays.sparkSession, path), current_season)


def load_seasons(plays: DataFrame, path: str, current_season: int, seasons="all",
                 fmt: str = "json", dry_run: bool = False) -> DataFrame:
    """Incremental load into a table partitioned by season.

    Absent seasons are written, the current season is replaced, other stored
    seasons are left untouched.  Only the chosen partitions are overwritten
    (dynamic partition overwrite), all of them by one parallel write.
    Returns the per-season plan.
    """
    check_format(fmt)
    spark = plays.sparkSession
    chosen = plays.where(F.col("season").isin(season_list(seasons)))
    plan = season_actions(chosen, stored_seasons(spark, path), current_season)
    if dry_run:
        return plan
    decided = plan.collect()
    to_write = sorted(r["season"] for r in decided if r["action"] in ("write", "replace"))
    if to_write:
        write_table(chosen.where(F.col("season").isin(to_write)), path, fmt, mode="overwrite",
                    partition_by=["season"], options={"partitionOverwriteMode": "dynamic"})
    return plan


def read_season_table(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read a season-partitioned lake table with the declared schema of its rows."""
    data_schema = T.StructType([f for f in schema.fields if f.name != "season"])
    full = data_schema.add("season", T.IntegerType())
    if fmt == "parquet":
        return spark.read.schema(full).parquet(path)
    reader = spark.read.schema(full).options(**_text_options(fmt))
    if fmt == "json":
        return reader.json(path)
    return reader.option("nullValue", CSV_NULL_MARKER).csv(path)


def build_silver(plays: DataFrame, path: str) -> DataFrame:
    """Write the model columns of all plays, only if the silver table does not exist yet."""
    spark = plays.sparkSession
    if not path_exists(spark, f"{path}/_SUCCESS"):  # else a write was interrupted
        plays.select(*SILVER_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def lake_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Files under ``path`` with size and last modification time (contents are not read)."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select("path", "length", "modificationTime"))


def append_log(rows: DataFrame, path: str) -> DataFrame:
    """Append ``rows`` to a log table, tagged with a run id; return this run's rows."""
    run = uuid.uuid4().hex
    rows.withColumn("run_id", F.lit(run)).write.mode("append").parquet(path)
    stored = rows.sparkSession.read.parquet(path)
    return stored.where(F.col("run_id") == run).drop("run_id")
