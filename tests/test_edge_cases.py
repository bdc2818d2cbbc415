"""Cases that once gave wrong results: literal rows in, literal rows out."""

from pyspark.sql import functions as F

from touchback.operators import players
from touchback.sources import lake


def test_missing_names_are_no_namesakes(spark):
    weekly = spark.createDataFrame([("1", None), ("2", None), ("3", "A B"), ("4", "A B ")],
                                   "player_id string, player_display_name string")
    assert [tuple(r) for r in players.namesake_collisions(weekly).collect()] == [("A B", 2, ["3", "4"])]


def test_csv_keeps_outer_blanks(spark, scratch):
    rows = spark.createDataFrame([(" x ", 1), ("", 2), (None, 3)], "name string, n int")
    for fmt in ("csv", "csv.gz"):
        back = lake.export_table(rows, f"{scratch}/{fmt}", fmt)
        assert {r.name for r in back.collect()} == {" x ", "", None}


def test_empty_delivery_keeps_the_stored_table(spark, scratch):
    path = f"{scratch}/rosters"
    lake.replace_table(spark.range(3).withColumn("weight", F.lit(1.5)), path)
    empty = spark.createDataFrame([], "id string, weight string")
    assert lake.replace_table(empty, path).count() == 3
