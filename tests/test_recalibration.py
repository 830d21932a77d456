"""Corrected probabilities against the max-min formula of isotonic regression."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from slatework.plans import outcomes
from slatework.sources import tables as T


def isotonic(pairs: list[tuple[float, int]]) -> dict[float, float]:
    """At each probability the highest, over starts up to it, of the lowest mean over ends from it on."""
    at = defaultdict(lambda: [0, 0])
    for prob, won in pairs:
        at[prob][0] += 1
        at[prob][1] += won
    probs, best = sorted(at), {}
    lows = [float("-inf")] * len(probs)
    for a in range(len(probs)):
        n = won = 0
        means = []
        for prob in probs[a:]:
            n, won = n + at[prob][0], won + at[prob][1]
            means.append(won / n)
        low = float("inf")
        for b in range(len(probs) - 1, a - 1, -1):
            low = min(low, means[b - a])
            lows[b] = max(lows[b], low)
    best.update(zip(probs, lows))
    return best


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_corrections_equal_the_isotonic_fit(spark, tables_root, sample):
    tables = f"{tables_root}/{sample}"
    last = {r["game_id"]: r for r in sorted(T.game_results(spark, tables).collect(), key=lambda r: r["report_id"])}
    season = {r["game_id"] for r in T.schedule(spark, tables).where("season = 2025").collect()}
    usable = [r for r in T.model_probs(spark, tables).collect()
              if r["market"] in ("ML", "ATS", "OU") and r["model_prob"] is not None and 0 <= r["model_prob"] <= 1]
    learned = defaultdict(list)
    for r in usable:
        game = last.get(r["game_id"])
        if game is None or game["season"] is None or game["season"] >= 2025 or None in (game["home_score"], game["away_score"]):
            continue
        home, away, line = game["home_score"], game["away_score"], r["line"]
        if r["market"] != "ML" and line is None:
            continue
        margin = {"ML": home - away, "ATS": home - away + (line or 0), "OU": home + away - (line or 0)}[r["market"]]
        if margin < 0 or margin > 0:
            learned[r["model_version"], r["market"]].append((r["model_prob"], int(margin > 0)))
    fits = {key: isotonic(pairs) for key, pairs in learned.items()}
    want = Counter()
    for r in usable:
        if r["game_id"] in season:
            fit = fits.get((r["model_version"], r["market"]))
            value = fit and fit[max((p for p in fit if p <= r["model_prob"]), default=min(fit))]
            want[(*map(str, r), None if fit is None else round(min(0.98, max(0.02, value)), 9))] += 1
    columns = T.model_probs(spark, tables).columns
    rows = outcomes.probability_recalibration(spark, tables).collect()
    assert want and Counter((*(str(r[c]) for c in columns), r[-1] if r[-1] is None else round(r[-1], 9)) for r in rows) == want
