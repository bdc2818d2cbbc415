"""Property tests of the label, margin and split rules over generated rows."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from touchback.functions import football as fb
from touchback.operators import splits as S

SIDES = st.sampled_from(["home", "away", None])
SPREADS = st.one_of(st.none(), st.integers(-40, 40).map(lambda x: x / 2))
RESULTS = st.one_of(st.none(), st.integers(-60, 60))
ROWS = st.lists(st.tuples(SIDES, SPREADS, RESULTS, st.integers(-40, 40)), min_size=1,
                max_size=30)


def _frame(spark, rows):
    return spark.createDataFrame(rows, "side string, spread double, result int, diff int")


@settings(max_examples=25, deadline=None)
@given(rows=ROWS)
def test_label_laws(spark, rows):
    df = _frame(spark, rows)
    out = df.select(
        "side", "spread", "result",
        fb.cover_result("side", "spread", "result").alias("c"),
        fb.cover_class("side", "spread", "result").alias("k"),
        fb.offence_margin(F.lit("home"), "spread", "result").alias("mh"),
        fb.offence_margin(F.lit("away"), "spread", "result").alias("ma"),
        fb.spread_line_differential("side", "spread", "diff").alias("d")).collect()
    for r, (side, spread, result, diff) in zip(out, rows):
        if side is None:
            assert r.c is None and r.k is None and r.d is None
            continue
        assert (r.c == 1) == (r.k == 1)
        if spread is None or result is None:
            assert r.c == 0 and r.k == 2
        else:
            margin = (result - spread) * (1 if side == "home" else -1)
            assert r.k == (1 if margin > 0 else 0 if margin < 0 else 2)
            assert r.mh == -r.ma
        if spread is not None:
            assert r.d == (diff - spread if side == "home" else diff + spread)


@settings(max_examples=10, deadline=None)
@given(keys=st.lists(st.text(min_size=1, max_size=12), min_size=1, max_size=40, unique=True),
       parts=st.integers(1, 5))
def test_split_depends_only_on_key(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "game_id string")
    once = {r.game_id: r.set_type for r in S.split_games(df).collect()}
    again = {r.game_id: r.set_type for r in S.split_games(df.repartition(parts)).collect()}
    sub = {r.game_id: r.set_type for r in S.split_games(df.limit(len(keys) // 2 + 1)).collect()}
    assert once == again
    assert all(once[k] == v for k, v in sub.items())
