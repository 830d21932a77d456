"""Jobs over final scores and side prices against their reference SQL, and pick runs that start from files or real prices."""

from __future__ import annotations

import numpy as np
import pytest

from compare import assert_matches_sql, duck
from slatework.operators.results import team_strengths
from slatework.plans import jobs, outcomes, outcomes_sql
from slatework.sources import tables as T
from slatework.sources.schedule_csv import parse_schedule_lines

EXACT = [
    (outcomes.margin_free_odds, outcomes_sql.MARGIN_FREE_PROBABILITIES),
    (outcomes.book_hold, outcomes_sql.HOLD_PER_BOOK_AND_MARKET),
    (outcomes.settle_picks, outcomes_sql.SETTLED_PICKS),
    (outcomes.season_profit_curve, outcomes_sql.WEEKLY_RECORD_PER_SEASON),
    (outcomes.quote_when_picked, outcomes_sql.OFFERS_WHEN_PICKED),
    (outcomes.book_lead_lag, outcomes_sql.BOOKS_THAT_FOLLOW_A_MOVE),
    (outcomes.arbitrage_intervals, outcomes_sql.SURE_PROFITS_BETWEEN_BOOKS),
]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", EXACT, ids=[job.__name__ for job, _ in EXACT])
def test_job_matches_sql(spark, tables_root, sample, job, sql):
    tables = f"{tables_root}/{sample}"
    assert_matches_sql(job(spark, tables), sql, tables, job.__name__)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_calibration_matches_sql(spark, tables_root, sample):
    # Means of few short decimals often end in a 5 at the 13th digit, so they are compared by tolerance, not as rounded text.
    tables = f"{tables_root}/{sample}"
    rows = lambda found: {tuple(r[:4]): tuple(r[4:]) for r in found}
    got = rows(outcomes.model_calibration(spark, tables).collect())
    want = rows(duck(tables).execute(outcomes_sql.CALIBRATION_PER_VERSION_MARKET_AND_BAND).fetchall())
    assert got.keys() == want.keys() and want
    assert all(got[key] == pytest.approx(want[key], rel=1e-12, abs=1e-15) for key in want)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_model_picks_are_the_best_offers(spark, tables_root, tmp_path, sample):
    tables = f"{tables_root}/{sample}"
    picks = jobs.model_picks(spark, tables, str(tmp_path / "store"))
    columns = ["game_id", "season", "week", "market", "side", "line", "price_american", "model_prob", "ev_percent", "kelly_fraction", "book"]
    assert_matches_sql(picks.select(*columns), outcomes_sql.BEST_OFFER_PER_GAME, tables, "model_picks")
    assert picks.select("run_id").distinct().count() == picks.select("season", "week").distinct().count()


def test_every_valid_schedule_line_becomes_a_pick(spark, tables_root, tmp_path):
    tables = f"{tables_root}/sf0.001"
    picks = jobs.files_to_picks(spark, tables, str(tmp_path / "store")).toPandas()
    games = parse_schedule_lines(T.schedule_files(spark, tables)).where(
        "season >= 2000 and week between 1 and 23 and game_id is not null and home is not null and away is not null and kickoff_utc_iso is not null")
    assert sorted(picks["game_id"]) == sorted(r["game_id"] for r in games.select("game_id").collect())
    assert set(picks["profile"]) == {"prod"} and set(picks["confidence_floor"]) == {0.55} and set(picks["kelly_scale"]) == {0.5}
    assert set(picks["fair_price_american"]) == {122} and (picks.groupby(["season", "week"])["run_id"].nunique() == 1).all()


def test_team_strengths_minimise_the_penalised_loss(spark):
    # Made-up scores; the second report on game a corrects the first.
    rows = [(1, "a", "X", "Y", 3, 9), (2, "a", "x ", "Y", 9, 3), (3, "b", "Y", "Z", 1, 2), (4, "c", "Z", "X", 5, 5), (5, "d", "X", "Z", 7, 0)]
    results = spark.createDataFrame(
        [(i, g, 2024, 1, h, a, s, t, None) for i, g, h, a, s, t in rows], T.S.GAME_RESULT)
    advantage, strength = team_strengths(results, 2025)
    chance = lambda lead: 1 / (1 + np.exp(-lead))
    miss = [chance(advantage + strength[h] - strength[a]) - won for h, a, won in [("X", "Y", 1), ("Y", "Z", 0), ("X", "Z", 1)]]
    assert advantage + sum(miss) == pytest.approx(0, abs=1e-9)
    assert strength["X"] + miss[0] + miss[2] == pytest.approx(0, abs=1e-9)
    assert strength["Z"] - miss[1] - miss[2] == pytest.approx(0, abs=1e-9)
    assert team_strengths(results, 2000) == (0.0, {})
