"""Row rules on made-up picks and games: each edge is valid, each breach names one column."""

from __future__ import annotations

import datetime as dt

import pytest

from slatework import schemas as S
from slatework.functions.rules import game_rules, pick_rules, quote_rules
from slatework.operators.validation import InvalidBatch, gate, with_violations

# A made-up valid pick; each case below changes one field.
VALID_PICK = {
    "run_id": "r1", "game_id": "2025_03_AAA_BBB_1", "season": 2025, "week": 3, "market": "ATS",
    "side": "BBB", "line": -2.5, "price_american": -110, "model_prob": 0.52, "fair_price_american": 108,
    "ev_percent": 51.27, "z_score": 0.0, "robust_ev_percent": 0.0, "grade": "B", "kelly_fraction": 0.067,
    "stake_units": 1.0, "book": "DraftKings", "ts_created": dt.datetime(2025, 9, 21, 12, 0, 0),
}

PICK_CASES = [
    ({"season": 2000}, []),
    ({"week": 1}, []),
    ({"week": 23}, []),
    ({"line": None}, []),
    ({"model_prob": 0.0, "kelly_fraction": 1.0}, []),
    ({"season": 1999}, ["season"]),
    ({"week": 0}, ["week"]),
    ({"week": 24}, ["week"]),
    ({"game_id": None}, ["game_id"]),
    ({"market": "ats"}, ["market"]),
    ({"grade": "D"}, ["grade"]),
    ({"model_prob": 1.01}, ["model_prob"]),
    ({"model_prob": float("nan")}, ["model_prob"]),
    ({"kelly_fraction": -0.01}, ["kelly_fraction"]),
    ({"season": None, "book": None}, ["season", "book"]),
]


def _pick_rows(spark, cases):
    rows = [tuple({**VALID_PICK, **change}[c] for c in S.PICK_COLUMNS) for change, _ in cases]
    return spark.createDataFrame(rows, S.PICK)


def test_each_pick_case_names_exactly_its_columns(spark):
    got = with_violations(_pick_rows(spark, PICK_CASES), pick_rules()).select("violations").collect()
    assert [list(r["violations"]) for r in got] == [want for _, want in PICK_CASES]


def test_gate_refuses_a_batch_with_one_bad_row_and_passes_a_clean_one(spark):
    clean = [case for case in PICK_CASES if not case[1]]
    gate(_pick_rows(spark, clean), pick_rules(), "picks")
    with pytest.raises(InvalidBatch) as refused:
        gate(_pick_rows(spark, clean + [({"grade": "D"}, ["grade"])]), pick_rules(), "picks")
    assert refused.value.failures.count() == 1


def test_game_rules_allow_missing_venue_and_unchecked_kickoff(spark):
    # Made-up games: a missing venue, an odd kickoff text and home equal to
    # away are valid; a NULL week and a 1999 season each break one rule.
    rows = [
        ("g1", 2025, 3, "AAA", "BBB", "2025-09-21T17:00:00Z", None),
        ("g2", 2025, 3, "AAA", "AAA", "not a time", "Field"),
        ("g3", 2025, None, "AAA", "BBB", "", "Field"),
        ("g4", 1999, 3, "AAA", "BBB", "2025-09-21T17:00:00Z", "Field"),
        (None, 2025, 3, "AAA", "BBB", None, None),
    ]
    got = with_violations(spark.createDataFrame(rows, S.GAME), game_rules()).select("violations").collect()
    assert [list(r["violations"]) for r in got] == [[], [], ["week"], ["season"], ["game_id", "kickoff_utc_iso"]]


def test_quote_rules_take_any_market_text_and_a_missing_line(spark):
    # Made-up quotes: free-text market and NULL line pass; missing price and book fail.
    at = dt.datetime(2025, 9, 20, 12, 0, 0)
    rows = [
        (1, "g1", "anything", None, -110, "bookA", at, at),
        (2, "g1", "ML", None, None, None, at, at),
    ]
    got = with_violations(spark.createDataFrame(rows, S.QUOTE), quote_rules()).select("violations").collect()
    assert [list(r["violations"]) for r in got] == [[], ["price_american", "book"]]
