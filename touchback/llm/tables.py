"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchback.session import fresh_path


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows that several later steps read, and read them back: a lost executor costs nothing."""
    path = fresh_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
