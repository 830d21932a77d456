"""Read-only jobs over final scores and over prices that name their side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import moves, resampling, results, sides
from ..sources import tables as T


def margin_free_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fair probabilities and the hold of every current two-sided market."""
    return sides.margin_free_odds(T.side_quotes(spark, tables_dir))


def book_hold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The margin that each book keeps in each market."""
    return sides.book_hold(T.side_quotes(spark, tables_dir))


def quote_when_picked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line and price that each stored pick's own book offered when it was made."""
    picks = T.pick_log(spark, tables_dir).select(
        "run_id", "game_id", "season", "week", "market", "side", "line", "price_american", "book", "ts_created")
    return sides.quote_when_picked(picks, T.side_quotes(spark, tables_dir), T.schedule(spark, tables_dir))


def arbitrage_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When two books' opposite prices guaranteed a profit, how much, and for how long."""
    return sides.arbitrage_intervals(T.side_quotes(spark, tables_dir), T.schedule(spark, tables_dir))


def book_lead_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which books move their lines first, and which follow within ten minutes."""
    return moves.followers(moves.line_moves(T.odds_quotes(spark, tables_dir)))


def settle_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored pick settled against the final score."""
    return results.settle_picks(T.pick_log(spark, tables_dir), T.game_results(spark, tables_dir)).select(
        "run_id", "game_id", "season", "week", "market", "side", "line", "price_american", "model_prob", "grade",
        "stake_units", "book", "home_score", "away_score", "result", "profit_units")


def season_profit_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly results and the running profit of each season."""
    return results.season_profit_curve(T.pick_log(spark, tables_dir), T.game_results(spark, tables_dir))


def profit_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each season's return on stakes, and between which bounds it could lie by chance alone."""
    return resampling.return_by_chance(results.game_profits(T.pick_log(spark, tables_dir), T.game_results(spark, tables_dir)))


def model_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model probabilities against what happened."""
    return results.model_calibration(T.model_probs(spark, tables_dir), T.game_results(spark, tables_dir))


def probability_recalibration(spark: SparkSession, tables_dir: str, season: int = 2025) -> DataFrame:
    """A season's model probabilities, corrected by the results of earlier seasons."""
    return results.recalibrated_probabilities(
        T.model_probs(spark, tables_dir), T.game_results(spark, tables_dir), T.schedule(spark, tables_dir), season)


def win_model(spark: SparkSession, tables_dir: str, season: int = 2025) -> DataFrame:
    """Home-win probabilities of a season's games, from the results of earlier seasons."""
    strengths = results.team_strengths(T.game_results(spark, tables_dir), season)
    return results.home_win_probabilities(T.schedule(spark, tables_dir).where(F.col("season") == season), *strengths)
