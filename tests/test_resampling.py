"""Bounds of a season's return against all possible draws of its games, on made-up games."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from slatework.operators import resampling
from slatework.operators.resampling import return_by_chance
from slatework.operators.results import settle_picks
from slatework.plans import outcomes
from slatework.sources import tables as T

SCHEMA = "season int, game_id string, staked double, profit double"


def quantile(returns: list[float], share: float) -> float:
    return sorted(returns)[max(0, int(np.ceil(share * len(returns) - 1e-9)) - 1)]


def test_bounds_lie_near_those_of_all_draws(spark):
    seasons = {
        2020: [(1.0, 0.9), (2.0, -2.0), (4.0, 3.5), (1.5, -1.5), (0.5, 0.0), (3.0, 1.1)],
        2021: [(2.0, -2.0), (1.0, 1.5)],
        2022: [(3.0, 0.7)],
    }
    rows = [(season, f"g{i}", *game) for season, games in seasons.items() for i, game in enumerate(games)]
    found = {r["season"]: r for r in return_by_chance(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == seasons.keys()
    for season, games in seasons.items():
        row = found[season]
        returns = [sum(g[1] for g in draw) / sum(g[0] for g in draw) for draw in product(games, repeat=len(games))]
        assert row["n_games"] == len(games) and row["roi"] == pytest.approx(sum(g[1] for g in games) / sum(g[0] for g in games))
        assert quantile(returns, 0.03) - 1e-9 <= row["low"] <= quantile(returns, 0.07) + 1e-9
        assert quantile(returns, 0.93) - 1e-9 <= row["high"] <= quantile(returns, 0.97) + 1e-9
    assert found[2022]["low"] == found[2022]["high"] == found[2022]["roi"]
    assert return_by_chance(spark.createDataFrame([], SCHEMA)).count() == 0


def test_no_task_holds_many_games_of_a_large_season(spark, monkeypatch):
    draw_part = resampling._draw_part

    def limited(games, dealt):
        assert len(games) <= 60
        return draw_part(games, dealt)

    rng = np.random.default_rng(3)
    games = [(1 + i % 3, float(rng.normal(0, 2))) for i in range(2000)]
    rows = spark.createDataFrame([(2020, f"g{i}", float(staked), profit) for i, (staked, profit) in enumerate(games)], SCHEMA)
    monkeypatch.setattr(resampling, "PART_GAMES", 40)
    monkeypatch.setattr(resampling, "_draw_part", limited)
    row = return_by_chance(rows).first()
    games = np.array(games)
    sums = np.array([games[rng.integers(0, len(games), len(games))].sum(axis=0) for _ in range(20_000)])
    low, high = (np.quantile(sums[:, 1] / sums[:, 0], shares) for shares in ([0.03, 0.07], [0.93, 0.97]))
    assert row["n_games"] == 2000 and low[0] <= row["low"] <= low[1] and high[0] <= row["high"] <= high[1]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_bounds_of_stored_picks(spark, tables_root, sample):
    tables = f"{tables_root}/{sample}"
    picks = settle_picks(T.pick_log(spark, tables).distinct(), T.game_results(spark, tables)).toPandas()
    picks = picks[(picks["result"] != "open") & (picks["stake_units"] > 0)]
    found = {r["season"]: r for r in outcomes.profit_confidence(spark, tables).collect()}
    assert found.keys() == set(picks["season"]) and found
    draw = np.random.default_rng(5)
    for season, rows in picks.groupby("season"):
        games = rows.groupby("game_id")[["stake_units", "profit_units"]].sum().to_numpy()
        row = found[season]
        assert (row["n_games"], row["staked"], row["profit"]) == (
            len(games), pytest.approx(games[:, 0].sum()), pytest.approx(games[:, 1].sum()))
        sums = np.array([games[draw.integers(0, len(games), len(games))].sum(axis=0) for _ in range(20_000)])
        returns = sums[:, 1] / sums[:, 0]
        low, high = np.quantile(returns, [0.03, 0.07]), np.quantile(returns, [0.93, 0.97])
        assert low[0] - 1e-9 <= row["low"] <= low[1] + 1e-9 and high[0] - 1e-9 <= row["high"] <= high[1] + 1e-9
