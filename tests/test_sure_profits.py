"""Sure profits between books, on small made-up prices."""

from __future__ import annotations

from datetime import datetime

from slatework.operators import sides

QUOTES = "price_id long, game_id string, market string, line double, side string, price_american int, book string, quoted_at timestamp_ntz"
GAMES = "game_id string, kickoff_utc_iso string"


def test_only_offers_that_can_profit_are_looked_up(spark, monkeypatch):
    at = lambda minute: datetime(2025, 9, 7, 10, minute)
    rows = [
        # Both sides of this market cost more than they pay, whenever they were posted.
        (1, "g", "ATS", 3.0, "home", -110, "a", at(0)), (2, "g", "ATS", 3.0, "away", -110, "b", at(1)), (3, "g", "ATS", 3.0, "away", 50, "b", at(2)),
        # A market without a line: c's price goes up and pays with a's, until it is withdrawn. The last row is delivered twice.
        (4, "g", "ML", None, "home", 120, "a", at(0)), (5, "g", "ML", None, "away", -150, "C ", at(1)),
        (6, "g", "ML", None, "away", 110, "c", at(2)), (7, "g", "ML", None, "away", None, "c", at(5)), (7, "g", "ML", None, "away", None, "c", at(5)),
        # Only one side is on offer here, and this one has no usable price on the other.
        (8, "g", "OU", 40.0, "over", 300, "a", at(0)), (9, "g", "OU", 41.0, "over", 300, "a", at(0)), (10, "g", "OU", 41.0, "under", None, "b", at(0)),
    ]
    asked, look_up = [], sides.last_before
    monkeypatch.setattr(sides, "last_before", lambda df, *others: asked.append(df) or look_up(df, *others))
    games = spark.createDataFrame([("g", "2025-09-07T17:00:00Z")], GAMES)
    found = sides.arbitrage_intervals(spark.createDataFrame(rows, QUOTES), games).collect()
    assert [(r["price_id_1"], r["price_id_2"], r["book_2"], r["starts_at"], r["ends_at"]) for r in found] == [(4, 6, "c", at(2), at(5))]
    assert sorted(r["price_id"] for r in asked[0].collect()) == [4, 6]
