"""Approximate aggregates against their exact brute-force values, within the promised error."""

from __future__ import annotations

import math
from collections import defaultdict

from slatework.functions import odds
from slatework.plans import reports
from slatework.sources.tables import odds_quotes


def test_median_implied_is_within_rank_tolerance(spark, tables_root):
    for sample in ("sf0.001", "odd"):
        tables = f"{tables_root}/{sample}"
        quotes = odds_quotes(spark, tables).where(odds.valid_price("price_american"))
        exact = defaultdict(dict)
        for r in quotes.select("game_id", "market", "quote_id", odds.implied_probability("price_american")).collect():
            exact[(r[0], r[1])][r[2]] = r[3]
        got = {(r.game_id, r.market): r for r in reports.market_consensus_approx(spark, tables).collect()}
        assert set(got) == set(exact), sample
        for key, per_quote in exact.items():
            values = sorted(per_quote.values())
            n = len(values)
            row = got[key]
            assert row.n_quotes == n
            target = math.ceil(n / 2)
            slack = math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row.median_implied]
            assert ranks, (sample, key)
            assert min(abs(r - target) for r in ranks) <= slack, (sample, key)


def test_distinct_games_per_book_within_five_percent(spark, tables_root):
    for sample in ("sf0.001", "odd"):
        tables = f"{tables_root}/{sample}"
        games = defaultdict(set)
        ids = defaultdict(set)
        for r in odds_quotes(spark, tables).select("book", "game_id", "quote_id").collect():
            games[r.book].add(r.game_id)
            ids[r.book].add(r.quote_id)
        got = {r.book: r for r in reports.distinct_games_per_book_approx(spark, tables).collect()}
        assert set(got) == set(games)
        for book in games:
            assert abs(got[book].games - len(games[book])) <= 0.05 * len(games[book])
            assert got[book].quotes == len(ids[book])
