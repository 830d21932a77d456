"""Operators over the odds feed.

The feed is the largest table and is skewed: one game can carry a large
share of all quotes, and a feed can re-deliver a quote as an identical row.
Every operator here is therefore an aggregation whose partial (map-side)
step runs before the shuffle, so a hot key is reduced inside each input
partition and no task ever receives a hot key's raw rows. "Latest per key"
is a ``max`` over a struct ordered by (quoted_at, quote_id), which is such
an aggregation, rather than a window that would sort a whole key group in
one task. Identical re-deliveries collapse for free under these aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import odds
from ..functions.timefmt import parse_kickoff, seconds_between
from .hotkeys import split_join

# A quote's identity on the board: text compared exactly; a NULL line
# groups with NULL lines.
QUOTE_KEY = ["game_id", "market", "line", "book"]
LATEST_COLUMNS = ["quote_id", "game_id", "market", "line", "price_american", "book", "quoted_at"]
# Seconds after posting beyond which a landed quote counts as late.
LATE_AFTER_SECONDS = 3600


def latest_quotes(quotes: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Newest quote per (game_id, market, line, book): latest quoted_at, then higher quote_id."""
    carried = ["price_american", *extra]
    newest = F.max(F.struct("quoted_at", "quote_id", *carried)).alias("newest")
    return quotes.groupBy(*QUOTE_KEY).agg(newest).select(
        "newest.quote_id", "game_id", "market", "line", "newest.price_american", "book",
        "newest.quoted_at", *[f"newest.{c}" for c in extra],
    )


def quoted_prices(quotes: DataFrame) -> DataFrame:
    """Each quote's break-even probability, one row per feed row."""
    return quotes.select(
        "quote_id", "price_american", odds.implied_probability("price_american").alias("implied_prob")
    )


def price_round_trip(quotes: DataFrame) -> DataFrame:
    """Every distinct quoted price to probability and back, in both conventions."""
    prices = quotes.where(F.col("price_american").isNotNull()).select("price_american").distinct()
    implied = odds.implied_probability("price_american")
    return prices.select(
        "price_american",
        implied.alias("implied_prob"),
        odds.fair_price(implied, "compat").alias("back_compat"),
        odds.fair_price(implied, "standard").alias("back_standard"),
    )


def best_prices(latest: DataFrame) -> DataFrame:
    """Best current price per (game_id, market, line) and the books offering it.

    Input is one row per quote key, so each group holds at most one row per
    book and the collected offers are bounded by the number of books.
    """
    priced = latest.where(odds.valid_price("price_american"))
    grouped = priced.groupBy("game_id", "market", "line").agg(
        F.max("price_american").alias("best_price"),
        F.collect_list(F.struct("price_american", "book")).alias("offers"),
        F.count("*").alias("n_books"),
    )
    at_best = F.filter("offers", lambda o: o["price_american"] == F.col("best_price"))
    return grouped.select(
        "game_id", "market", "line", "best_price",
        F.array_sort(F.array_distinct(F.transform(at_best, lambda o: o["book"]))).alias("books"),
        "n_books",
    )


def line_movement(quotes: DataFrame) -> DataFrame:
    """Opening and closing line and price per (game_id, market, book).

    Opening is the earliest quoted_at (ties to the lower quote_id), closing
    the latest (ties to the higher); quotes without a line are left out.
    """
    order = F.struct("quoted_at", "quote_id", "line", "price_american")
    moved = (
        quotes.where(F.col("line").isNotNull())
        .groupBy("game_id", "market", "book")
        .agg(
            F.min(order).alias("open"),
            F.max(order).alias("close"),
            F.count_distinct("quote_id").alias("n_quotes"),
            # A market has few lines. A second distinct count would copy every row; adding 0.0 makes -0.0 equal 0.0.
            F.size(F.collect_set(F.col("line") + F.lit(0.0))).cast("long").alias("n_lines"),
        )
    )
    return moved.select(
        "game_id", "market", "book",
        F.col("open.line").alias("open_line"), F.col("open.price_american").alias("open_price"),
        F.col("close.line").alias("close_line"), F.col("close.price_american").alias("close_price"),
        "n_quotes", "n_lines",
    )


def market_consensus(quotes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median implied probability per (game_id, market) over all quotes.

    Re-deliveries are collapsed by quote_id first; the median is a mergeable
    quantile sketch whose rank error is at most n/accuracy.
    """
    priced = quotes.where(odds.valid_price("price_american"))
    once = priced.groupBy("game_id", "market", "quote_id").agg(
        F.max(odds.implied_probability("price_american")).alias("implied")
    )
    return once.groupBy("game_id", "market").agg(
        F.count("*").alias("n_quotes"),
        F.percentile_approx("implied", 0.5, accuracy).alias("median_implied"),
    )


def games_per_book(quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct games per book (HyperLogLog++), with exact distinct quotes.

    Quotes are first reduced to one row per (book, quote_id), so the exact
    count is a plain count and the sketch is kept once per book. Combining
    the two as distinct aggregates would instead allocate a sketch buffer
    for every (book, quote) group.
    """
    once = quotes.groupBy("book", "quote_id").agg(F.max("game_id").alias("game_id"))
    return once.groupBy("book").agg(
        F.approx_count_distinct("game_id", rsd).alias("games"),
        F.count("*").alias("quotes"),
    )


def late_quotes(quotes: DataFrame, late_after_seconds: float = LATE_AFTER_SECONDS) -> DataFrame:
    """Per book: distinct quotes, those landing over an hour after posting, and the longest delay."""
    per_quote = quotes.groupBy("book", "quote_id").agg(
        F.max(seconds_between("quoted_at", "received_at")).alias("delay")
    )
    return per_quote.groupBy("book").agg(
        F.count("*").alias("n_quotes"),
        F.count(F.when(F.col("delay") > late_after_seconds, True)).alias("n_late"),
        F.max("delay").alias("max_delay_seconds"),
    )


def redeliveries(quotes: DataFrame) -> DataFrame:
    """Quote ids the feed delivered more than once, with their number of copies."""
    return (
        quotes.groupBy("quote_id").agg(F.count("*").alias("copies")).where(F.col("copies") > 1)
    )


def schedule_orphans(quotes: DataFrame, games: DataFrame) -> DataFrame:
    """Quoted game ids that no schedule row has, with their feed volume and time span.

    The feed is reduced to one row per game before the anti-join, so only
    that summary and the schedule's game ids are exchanged.
    """
    per_game = quotes.groupBy("game_id").agg(
        F.count_distinct("quote_id").alias("n_quotes"),
        F.min("quoted_at").alias("first_quoted"),
        F.max("quoted_at").alias("last_quoted"),
    )
    return per_game.join(games.select("game_id"), "game_id", "left_anti")


def game_kickoffs(games: DataFrame) -> DataFrame:
    """One kickoff per game: the latest parsable kickoff among its schedule rows."""
    return (
        games.select("game_id", parse_kickoff("kickoff_utc_iso").alias("kickoff"))
        .where(F.col("kickoff").isNotNull())
        .groupBy("game_id")
        .agg(F.max("kickoff").alias("kickoff"))
    )


def quotes_after_kickoff(quotes: DataFrame, games: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct quotes posted at or after their game's kickoff.

    The kickoff side is one row per game, and a hot game's quotes are
    spread over several join tasks; the join filter keeps few rows, and
    re-deliveries are collapsed only on that small result.
    """
    posted = quotes.select("quote_id", "game_id", "book", "quoted_at")
    joined = split_join(posted, game_kickoffs(games), ["game_id"], tasks=tasks)
    late = joined.where(F.col("quoted_at") >= F.col("kickoff"))
    return late.select("quote_id", "game_id", "book", "quoted_at", "kickoff").distinct()


def closing_quotes(quotes: DataFrame, games: DataFrame, tasks: int | None = None) -> DataFrame:
    """The closing quote of every (game_id, market, line, book): the latest usable quote
    posted before its game's kickoff.

    Games without a parsable kickoff have no closing quotes. Quotes are
    joined to one kickoff row per game, a hot game's quotes spread over
    several tasks, then reduced to one row per key by the same partial
    aggregation as ``latest_quotes``.
    """
    usable = quotes.where(odds.valid_price("price_american"))
    joined = split_join(usable, game_kickoffs(games), ["game_id"], tasks=tasks)
    before = joined.where(F.col("quoted_at") < F.col("kickoff"))
    return latest_quotes(before.drop("kickoff"))
