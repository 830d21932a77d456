"""The price board: current quotes priced against model probabilities.

A quote carries no side, so the probability table is joined on
(game_id, market, line) with a NULL line matching a NULL line. The quote
side is the latest-quote table, one row per (game, market, line, book), so
even the hottest game contributes at most one row per book to a join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import odds

STANDARD_COLUMNS = [
    "quote_id", "game_id", "market", "line", "book", "price_american", "quoted_at",
    "model_version", "scored_at", "model_prob", "implied_prob", "fair_price_american",
    "ev_percent", "kelly_fraction", "grade",
]
COMPAT_COLUMNS = [
    "quote_id", "game_id", "market", "line", "book", "price_american",
    "model_version", "scored_at", "model_prob", "fair_price_american",
    "ev_percent", "kelly_fraction", "grade",
]


def join_probabilities(latest: DataFrame, probs: DataFrame, how: str = "inner", carry: tuple[str, ...] = ()) -> DataFrame:
    """Join quotes to every probability row of equal game, market and line (NULL line equal to NULL)."""
    q = latest.alias("q")
    p = probs.alias("p")
    cond = (
        (F.col("q.game_id") == F.col("p.game_id"))
        & (F.col("q.market") == F.col("p.market"))
        & F.col("q.line").eqNullSafe(F.col("p.line"))
    )
    return q.join(p, cond, how).select(
        "q.*", "p.model_prob", "p.model_version", "p.scored_at", *[f"p.{c}" for c in carry]
    )


def price_board(latest: DataFrame, probs: DataFrame, kelly_scale: float = 0.25) -> DataFrame:
    """Price each usable current quote in the standard convention.

    Prices that are NULL or strictly between -100 and 100 are dropped first.
    The probability is clamped, the payoff is the quote's net odds, and Kelly
    is floored at 0. A NULL or NaN probability gives NULL fair price, EV and
    Kelly, and grade NO_PICK.
    """
    joined = join_probabilities(latest.where(odds.valid_price("price_american")), probs)
    return standard_pricing(joined, kelly_scale)


def standard_pricing(joined: DataFrame, kelly_scale: float = 0.25, keep: tuple[str, ...] = ()) -> DataFrame:
    """Board columns for quotes already joined to probabilities (standard convention)."""
    c = odds.clamp_probability("model_prob")
    b = odds.net_payoff("price_american")
    missing = F.col("model_prob").isNull() | F.isnan("model_prob")
    ev = F.when(~missing, odds.expected_value_percent(c, b))
    kelly = F.when(~missing, odds.kelly_fraction(c, kelly_scale, b, floor_at_zero=True))
    priced = joined.select(
        *[F.col(x) for x in ("quote_id", "game_id", "market", "line", "book", "price_american", "quoted_at",
                              "model_version", "scored_at", "model_prob")],
        odds.implied_probability("price_american").alias("implied_prob"),
        odds.fair_price("model_prob", "standard").alias("fair_price_american"),
        ev.alias("ev_percent"),
        kelly.alias("kelly_fraction"),
        *keep,
    )
    return priced.withColumn("grade", odds.grade("ev_percent")).select(*STANDARD_COLUMNS, *keep)


def price_board_compat(latest: DataFrame, probs: DataFrame, kelly_scale: float = 0.25) -> DataFrame:
    """Price every current quote the way stored picks were priced.

    No price filter; the fair price comes from the clamped probability with a
    positive sign for favourites, while EV and Kelly use the unclamped
    probability and the fixed payoff, unclipped.
    """
    joined = join_probabilities(latest, probs)
    missing = F.col("model_prob").isNull() | F.isnan("model_prob")
    ev = F.when(~missing, odds.expected_value_percent("model_prob"))
    kelly = F.when(~missing, odds.kelly_fraction("model_prob", kelly_scale))
    priced = joined.select(
        *[F.col(x) for x in ("quote_id", "game_id", "market", "line", "book", "price_american",
                              "model_version", "scored_at", "model_prob")],
        odds.fair_price("model_prob", "compat").alias("fair_price_american"),
        ev.alias("ev_percent"),
        kelly.alias("kelly_fraction"),
    )
    return priced.withColumn("grade", odds.grade("ev_percent")).select(*COMPAT_COLUMNS)


def grade_summary(board: DataFrame) -> DataFrame:
    """Board rows counted per (book, grade)."""
    return board.groupBy("book", "grade").agg(F.count("*").alias("n_rows"))
