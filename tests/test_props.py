"""Page extraction on pages built by the test, and the props tables built on top."""

from __future__ import annotations

import datetime as dt
import tracemalloc

import pyarrow as pa
import pytest

from touchback.operators import props as PR
from touchback.operators.html_pages import outcome_labels, player_entries
from touchback.plans import props as PP

MINUS = "−"


def _cell(label, odds):
    parts = []
    if label is not None:
        parts.append(f'<span class="sportsbook-outcome-cell__label">{label}</span>')
    if odds is not None:
        parts.append(f'<span class="sportsbook-odds american default-color">{odds}</span>')
    return f'<li class="game-props-card17__cell double"><div>{"".join(parts)}</div></li>'


def _player(name, over, under):
    return (f'<div class="sportsbook-event-accordion__wrapper expanded">'
            f'<a class="sportsbook-event-accordion__title" href="/p">  {name} </a>'
            f'<ul>{_cell(*over)}{_cell(*under)}</ul></div>')


# Made-up page markup for the test: a decoy card, a selected card, a script block.
DECOY = ('<div aria-labelledby="game_category_Player Stats" '
         'class="sportsbook-responsive-card-container__card">'
         '<a class="sportsbook-event-accordion__title">Decoy</a>'
         f'{_cell("Over 1.5", "+100")}</div>')


def page(*players, decoy=True):
    card = ('<div aria-labelledby="game_category_Player Stats" '
            'class="sportsbook-responsive-card-container__card selected">'
            + "".join(_player(*p) for p in players) + "</div>")
    return ("<html><head><script>var x = '<div>';</script></head><body><br>"
            + (DECOY if decoy else "") + card + "</body></html>")


def test_entries_pairing_and_missing_spans():
    html = page(("Al Pha", ("Over 775.5", f"{MINUS}120"), ("Under 775.5", "+100")),
                ("Be Ta", ("Over 48.5", None), (None, "-110")))
    assert player_entries(html) == [
        (0, "Al Pha", "Over 775.5", f"{MINUS}120", "Under 775.5", "+100"),
        (1, "Be Ta", "Over 48.5", None, None, "-110")]
    assert player_entries("<html><body><p>nothing</p></body></html>") == []
    assert outcome_labels(html) == ["Over 775.5", "Under 775.5", "Over 48.5"]


def test_accordion_class_must_match_exactly():
    html = ('<div class="sportsbook-event-accordion__wrapper expanded extra">'
            '<span class="sportsbook-outcome-cell__label">x</span></div>'
            '<div class="sportsbook-event-accordion__wrapper expanded">'
            '<span class="sportsbook-outcome-cell__label"> y </span></div>')
    assert outcome_labels(html) == [" y "]


@pytest.fixture
def pages(spark):
    t0 = dt.datetime(2022, 9, 1, 12, 0)
    rows = [
        (1, "https://book.example/props?category=rec-yards",
         page(("Al Pha", ("Over 775.5", f"{MINUS}120"), ("Under 775.5", "+100")),
              ("Be Ta", ("Over 48.5", "+105"), ("Under 48.5", "-125"))), t0),
        (2, "https://book.example/props?category=rec-yards",
         page(("Al Pha", ("Over 700.5", "-110"), ("Under 700.5", "-110"))),
         t0 + dt.timedelta(days=3)),
        (3, "https://book.example/props?category=receptions", "<html>no card</html>", t0),
        (4, "https://book.example/props?category=receptions",
         page(("Be Ta", ("Over 60.5", "+100"), ("Under 60.5", "-120")), decoy=False), t0),
    ]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string, "
                                       "captured_at timestamp_ntz")


def test_extract_rows_typed(pages):
    rows = {(r.page_id, r.pos): r for r in PR.extract_prop_rows(pages).collect()}
    assert set(rows) == {(1, 0), (1, 1), (2, 0), (4, 0)}
    a = rows[(1, 0)]
    assert (a.stat, a.player_name, a.over_line, a.over_odds, a.under_line, a.under_odds) == \
        ("rec_yards", "Al Pha", 775.5, -120, 775.5, 100)


def test_latest_wide_movement_hold(pages):
    entries = PR.extract_prop_rows(pages)
    latest = {(r.player_name, r.stat): r for r in PR.latest_prop_lines(entries).collect()}
    assert latest[("Al Pha", "rec_yards")].over_line == 700.5
    wide = {r.player_name: r for r in PR.props_wide(PR.latest_prop_lines(entries)).collect()}
    assert wide["Be Ta"].receptions_over_line == 60.5 and wide["Al Pha"].receptions_over_line is None
    assert wide["Al Pha"].rec_yards_timestamp == dt.datetime(2022, 9, 4, 12, 0)
    move = PR.prop_line_movement(entries).collect()
    assert [(m.player_name, m.first_line, m.last_line, m.change) for m in move] == \
        [("Al Pha", 775.5, 700.5, -75.0)]
    hold = {(r.player_name, r.stat): r for r in PR.prop_market_hold(PR.latest_prop_lines(entries))
            .collect()}
    h = hold[("Al Pha", "rec_yards")]
    assert h.p_over == pytest.approx(0.5238095) and h.hold == pytest.approx(0.0476190, abs=1e-7)
    history = sorted((r.player_name, r.stat, r.over_line, r.over_odds, r.first_seen, r.last_seen,
                      r.n_captures) for r in PR.player_props_history(entries).collect())
    t0 = dt.datetime(2022, 9, 1, 12, 0)
    assert history == [
        ("Al Pha", "rec_yards", 700.5, -110, t0 + dt.timedelta(days=3),
         t0 + dt.timedelta(days=3), 1),
        ("Al Pha", "rec_yards", 775.5, -120, t0, t0, 1),
        ("Be Ta", "rec_yards", 48.5, 105, t0, t0, 1),
        ("Be Ta", "receptions", 60.5, 100, t0, t0, 1)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_jobs_on_saved_pages_agree_with_python(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    entries = PP.extract_prop_rows(spark, root).collect()
    expected = {}
    for page_row in spark.read.parquet(f"{root}/prop_pages.parquet").collect():
        for e in player_entries(page_row.html):
            expected[(page_row.page_id, e[0])] = e[1]
    assert {(r.page_id, r.pos): r.player_name for r in entries} == expected
    latest = PP.latest_prop_lines(spark, root).collect()
    best = {}
    for r in entries:
        key = (r.player_name, r.stat)
        rank = (r.captured_at, -r.page_id, -r.pos)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    assert {(r.player_name, r.stat): r.over_line for r in latest} == \
        {k: v[1].over_line for k, v in best.items()}
    history = PP.player_props_history(spark, root).collect()
    quotes = {}
    for r in entries:
        key = (r.player_name, r.stat, r.over_line, r.over_odds, r.under_line, r.under_odds)
        seen = quotes.setdefault(key, [None, None, 0])
        if r.captured_at is not None:
            seen[0] = r.captured_at if seen[0] is None else min(seen[0], r.captured_at)
            seen[1] = r.captured_at if seen[1] is None else max(seen[1], r.captured_at)
        seen[2] += 1
    assert {(r.player_name, r.stat, r.over_line, r.over_odds, r.under_line, r.under_odds):
            [r.first_seen, r.last_seen, r.n_captures] for r in history} == quotes
    assert len(history) == len(quotes)


def test_a_large_batch_is_not_held_as_text():
    # 400 made-up pages of about 100 kB in one batch.
    html = page(("A. Back", ("Over 10.5", "+100"), ("Under 10.5", "-110"))) + "<p>" + "x" * 100_000 + "</p>"
    batch = pa.RecordBatch.from_pydict({"page_id": range(400), "html": [html] * 400, "stat": ["rush_yards"] * 400,
                                        "captured_at": [dt.datetime(2023, 8, 16)] * 400})
    tracemalloc.start()
    try:
        found = [row for part in PR._entry_batches(iter([batch])) for row in part.column("page_id").to_pylist()]
        assert found == list(range(400)) and tracemalloc.get_traced_memory()[1] < 20_000_000
    finally:
        tracemalloc.stop()
