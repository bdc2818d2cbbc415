"""Warehouse tables in Spark's catalog: queried by name, replaced together.

Every run writes its tables to a new folder and only then points the catalog at them, so readers
see whole tables and a run that fails leaves the old ones in place.  Folders of earlier runs stay
for queries that still read them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from touchback.session import fresh_path, lake_root


def publish_tables(spark: SparkSession, tables: Mapping[str, DataFrame], database: str) -> dict[str, DataFrame]:
    """Store ``tables`` and make them the tables of those names in ``database``; return them as stored."""
    version = fresh_path(spark, f"{database}-version")
    for name, rows in tables.items():
        rows.write.parquet(f"{version}/{name}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{lake_root(spark)}/{database}'")
    for name in tables:
        table, path = f"`{database}`.`{name}`", f"{version}/{name}"
        stored = spark.read.parquet(path)
        if spark.catalog.tableExists(f"{database}.{name}") and spark.table(table).schema == stored.schema:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
        else:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
            spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    return {name: spark.table(f"`{database}`.`{name}`") for name in tables}
