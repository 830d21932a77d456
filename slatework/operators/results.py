"""Final scores: settled picks, the betting record, calibration and a model of team strength."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .. import schemas as S
from ..functions import odds
from .hotkeys import split_join
from .recalibration import corrected, win_rate_steps


def _name(c: str) -> Column:
    return F.upper(F.trim(c))


def final_scores(results: DataFrame) -> DataFrame:
    """The last report of each game, where it has both scores; ``_home`` and ``_away`` are the teams' names."""
    last = F.max(F.struct("report_id", _name("home").alias("_home"), _name("away").alias("_away"), "home_score", "away_score"))
    return results.groupBy("game_id").agg(last.alias("_r")).select("game_id", "_r._home", "_r._away", "_r.home_score", "_r.away_score").where(
        "home_score is not null and away_score is not null")


def _margin(lead: Column, total: Column, over: Column) -> Column:
    """By how much a pick won; NULL where its market, side or line gives no margin. ``over`` is 1, or -1 for under."""
    line = F.nanvl("line", F.lit(None).cast("double"))
    return F.when(F.col("market") == "ML", lead).when(F.col("market") == "ATS", lead + line).when(F.col("market") == "OU", over * (total - line))


def settle_picks(picks: DataFrame, results: DataFrame, tasks: int | None = None) -> DataFrame:
    """Every pick with its game's score, ``result`` (won, lost, push or open) and ``profit_units``."""
    games = split_join(picks, final_scores(results), ["game_id"], "left", tasks=tasks)
    side, lead = _name("side"), F.col("home_score") - F.col("away_score")
    lead = F.when(side.isin("HOME") | (side == F.col("_home")), lead).when(side.isin("AWAY") | (side == F.col("_away")), -lead)
    margin = _margin(lead.cast("double"), F.col("home_score") + F.col("away_score"), F.when(side == "OVER", 1).when(side == "UNDER", -1))
    result = (
        F.when(margin.isNull() | ~odds.valid_price("price_american"), "open")
        .when(margin > 0, "won").when(margin < 0, "lost").otherwise("push")
    )
    profit = (
        F.when(F.col("result") == "won", F.col("stake_units") * odds.net_payoff("price_american"))
        .when(F.col("result") == "lost", -F.col("stake_units")).when(F.col("result") == "push", 0.0)
    )
    return games.withColumn("result", result).withColumn("profit_units", profit).drop("_home", "_away")


def season_profit_curve(picks: DataFrame, results: DataFrame) -> DataFrame:
    """The record of each week with a settled pick, and the season's profit so far; repeated picks count once."""
    settled = settle_picks(picks.select(*S.PICK_COLUMNS).distinct(), results).where("result <> 'open'")
    weeks = settled.groupBy("season", "week").agg(
        *[F.count_if(F.col("result") == result).alias(name) for name, result in (("won", "won"), ("lost", "lost"), ("pushed", "push"))],
        F.sum("stake_units").alias("staked"), F.sum("profit_units").alias("profit"))
    return weeks.withColumn("season_profit", F.sum("profit").over(Window.partitionBy("season").orderBy("week")))


def game_profits(picks: DataFrame, results: DataFrame) -> DataFrame:
    """Stakes and profit of each season's games with settled picks; repeated picks count once, picks without a stake not at all."""
    settled = settle_picks(picks.select(*S.PICK_COLUMNS).distinct(), results).where("result <> 'open' and stake_units > 0")
    return settled.groupBy("season", "game_id").agg(F.sum("stake_units").alias("staked"), F.sum("profit_units").alias("profit"))


def model_calibration(probs: DataFrame, results: DataFrame) -> DataFrame:
    """How often what each model version gave a probability came true, by market and tenth of probability."""
    usable = probs.where("model_prob between 0 and 1 and market in ('ML', 'ATS', 'OU')")
    scored = split_join(usable.select("game_id", "market", "line", "model_prob", "model_version"), final_scores(results), ["game_id"])
    margin = _margin((F.col("home_score") - F.col("away_score")).cast("double"), F.col("home_score") + F.col("away_score"), F.lit(1))
    happened = scored.withColumn("_margin", margin).where("_margin <> 0").withColumn("_y", (F.col("_margin") > 0).cast("double"))
    band = F.least(F.floor(F.col("model_prob") * 10), F.lit(9)).cast("int").alias("band")
    return happened.groupBy("model_version", "market", band).agg(
        F.count("*").alias("n"), F.avg("model_prob").alias("mean_prob"), F.avg("_y").alias("hit_rate"),
        F.avg((F.col("model_prob") - F.col("_y")) * (F.col("model_prob") - F.col("_y"))).alias("brier"))


def recalibrated_probabilities(probs: DataFrame, results: DataFrame, games: DataFrame, season: int) -> DataFrame:
    """Usable probabilities of a season's games with ``calibrated_prob``, learned from earlier seasons; NULL where there are none."""
    usable = probs.where("model_prob between 0 and 1 and market in ('ML', 'ATS', 'OU')")
    last = F.max(F.struct("report_id", "season", "home_score", "away_score")).alias("_r")
    scores = results.groupBy("game_id").agg(last).where(F.col("_r.season") < season).select("game_id", "_r.home_score", "_r.away_score")
    scored = split_join(usable.select("game_id", "market", "line", "model_prob", "model_version"), scores, ["game_id"])
    margin = _margin((F.col("home_score") - F.col("away_score")).cast("double"), F.col("home_score") + F.col("away_score"), F.lit(1))
    steps = win_rate_steps(scored.withColumn("_margin", margin).where("_margin <> 0").withColumn("won", F.col("_margin") > 0))
    asked = split_join(usable, games.where(F.col("season") == season).select("game_id").distinct(), ["game_id"], "left_semi")
    # One row of steps for each model version and market.
    known = split_join(asked, steps, ["model_version", "market"], "left")
    return known.select(
        "game_id", "market", "line", "model_version", "scored_at", "model_prob", corrected(F.col("model_prob"), F.col("steps")).alias("calibrated_prob"))


def team_strengths(results: DataFrame, before_season: int) -> tuple[float, dict[str, float]]:
    """The home side's advantage and each team's strength, from games before a season that had a winner.

    Penalised logistic regression by Newton's method. Games are first counted
    by pair of teams; a league has a fixed number of teams, so what is
    gathered to fit them doesn't grow with the games.
    """
    last = F.max(F.struct("report_id", "season", "home", "away", "home_score", "away_score")).alias("_r")
    games = results.groupBy("game_id").agg(last).select("_r.*").where(F.col("season") < before_season).where("home_score <> away_score")
    pairs = games.groupBy(_name("home").alias("home"), _name("away").alias("away")).agg(
        F.count("*").alias("n"), F.count_if(F.col("home_score") > F.col("away_score")).alias("won")).toPandas()
    teams = sorted({*pairs["home"], *pairs["away"]})
    x = np.zeros((len(pairs), len(teams) + 1))
    x[:, -1] = 1
    rows = np.arange(len(pairs))
    np.add.at(x, (rows, np.searchsorted(teams, pairs["home"])), 1)
    np.add.at(x, (rows, np.searchsorted(teams, pairs["away"])), -1)
    n, won = pairs["n"].to_numpy(float), pairs["won"].to_numpy(float)
    loss = lambda w: n @ np.logaddexp(0, x @ w) - won @ (x @ w) + w @ w / 2
    w = np.zeros(len(teams) + 1)
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ w)))
        slope = x.T @ (n * p - won) + w
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.eye(len(w)), slope)
        while loss(w - step) > loss(w) + 1e-9:
            step = step / 2
        w = w - step
        if np.abs(step).max() < 1e-12:
            break
    return float(w[-1]), dict(zip(teams, w[:-1].tolist()))


def home_win_probabilities(games: DataFrame, advantage: float, strengths: dict[str, float]) -> DataFrame:
    """The chance of each distinct game's home side; a team without a known strength has 0."""
    table = games.sparkSession.createDataFrame(list(strengths.items()), "team string, strength double")
    known = lambda side: F.broadcast(table.select(F.col("team").alias(side), F.col("strength").alias(f"_{side}")))
    rows = games.select("game_id", _name("home").alias("home"), _name("away").alias("away")).distinct()
    rows = rows.join(known("home"), "home", "left").join(known("away"), "away", "left")
    lead = F.lit(advantage) + F.coalesce("_home", F.lit(0.0)) - F.coalesce("_away", F.lit(0.0))
    return rows.select("game_id", "home", "away", (1 / (1 + F.exp(-lead))).alias("home_win_prob"))
