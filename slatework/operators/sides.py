"""Prices that name their side: current and past offers, margin-free probabilities, the books' hold and sure profits.

Current prices come from one aggregation with a partial step before its
exchange, so a game with a large share of the feed is reduced where it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import odds
from .asof import last_before
from .hotkeys import split_join
from .quotes import game_kickoffs

MARKET_KEY = ["game_id", "market", "line", "book"]


def _clean(quotes: DataFrame) -> DataFrame:
    return quotes.withColumns({c: F.lower(F.trim(c)) for c in ("side", "book")})


def current_offers(quotes: DataFrame) -> DataFrame:
    """The latest price of each market, side and book (ties to the higher price_id), where it is usable."""
    newest = F.max(F.struct("quoted_at", "price_id", "price_american")).alias("_newest")
    latest = _clean(quotes).groupBy(*MARKET_KEY, "side").agg(newest)
    return latest.select(*MARKET_KEY, "side", "_newest.price_id", "_newest.price_american").where(odds.valid_price("price_american"))


def margin_free_odds(quotes: DataFrame) -> DataFrame:
    """Fair probabilities of both sides of each current market, and the share of balanced stakes that the book keeps."""
    newest = lambda side: F.max(F.when(F.col("side") == side, F.struct("quoted_at", "price_id", "price_american")))
    sides = ("home", "away", "over", "under")
    latest = _clean(quotes).groupBy(*MARKET_KEY).agg(*[newest(side).alias(side) for side in sides])
    price = {side: F.when(odds.valid_price(f"{side}.price_american"), F.col(f"{side}.price_american")) for side in sides}
    of_teams = price["home"].isNotNull() & price["away"].isNotNull()
    pairs = latest.select(
        *MARKET_KEY,
        F.when(of_teams, price["home"]).otherwise(price["over"]).alias("price_1"),
        F.when(of_teams, price["away"]).otherwise(price["under"]).alias("price_2"),
    ).where("price_1 is not null and price_2 is not null")
    first, second = odds.implied_probability("price_1"), odds.implied_probability("price_2")
    return pairs.select(
        "*", (first / (first + second)).alias("prob_1"), (second / (first + second)).alias("prob_2"),
        (1 - 1 / (first + second)).alias("hold"),
    )


def book_hold(quotes: DataFrame) -> DataFrame:
    """The mean, lowest and highest hold of each book in each market."""
    return margin_free_odds(quotes).groupBy("book", "market").agg(
        F.count("*").alias("n_pairs"), F.avg("hold").alias("mean_hold"), F.min("hold").alias("min_hold"), F.max("hold").alias("max_hold"))


def best_offers(quotes: DataFrame, probs: DataFrame, kelly_scale: float = 0.25) -> DataFrame:
    """The offer with the highest expected value of each game that has a model probability, priced and graded.

    A probability is that of the home side or of over; the latest one from 0 to
    1 counts. Equal values, to six decimals, go to the lower price_id.
    """
    offers = current_offers(quotes).where(F.col("market").isin("ML", "ATS", "OU"))
    newest = F.max(F.struct("scored_at", "model_version", "model_prob")).alias("_p")
    probs = probs.where("model_prob between 0 and 1").groupBy("game_id", "market", "line").agg(newest).select(
        F.col("game_id").alias("_game"), F.col("market").alias("_market"), F.col("line").alias("_line"), F.col("_p.model_prob").alias("_prob"))
    same = (F.col("game_id") == F.col("_game")) & (F.col("market") == F.col("_market")) & F.col("line").eqNullSafe(F.col("_line"))
    own = F.when(F.col("side").isin("home", "over"), F.col("_prob")).otherwise(1 - F.col("_prob"))
    held, payoff = odds.clamp_probability("model_prob"), odds.net_payoff("price_american")
    priced = offers.join(probs, same).withColumn("model_prob", own).withColumn("ev_percent", odds.expected_value_percent(held, payoff))
    best = F.max_by(
        F.struct("market", "side", "line", "price_american", "model_prob", "ev_percent", "book"),
        F.struct(F.round("ev_percent", 6), -F.col("price_id")))
    return priced.groupBy("game_id").agg(best.alias("_best")).select("game_id", "_best.*").select(
        "game_id", "market", "side", F.when(F.col("side") == "away", 0.0 - F.col("line")).otherwise(F.col("line")).alias("line"),
        "price_american", "model_prob", odds.fair_price("model_prob", "standard").alias("fair_price_american"), "ev_percent",
        odds.grade("ev_percent").alias("grade"), odds.kelly_fraction(held, kelly_scale, payoff, floor_at_zero=True).alias("kelly_fraction"), "book",
    )


def _seen_from(side: str, market: str, line: Column) -> Column:
    """A line as the picked side sees it; spreads are stored as the home team's."""
    return F.when((F.col(side) == "away") & (F.col(market) == "ATS"), 0.0 - line).otherwise(line)


def quote_when_picked(picks: DataFrame, quotes: DataFrame, games: DataFrame) -> DataFrame:
    """``picks`` with what their own book offered when they were made: offered_id, _line, _price and _at.

    A pick's side may name a team; a team of any schedule row of the game counts. The latest
    price posted by then is the offer, also where it is NULL.
    """
    name = lambda c: F.lower(F.trim(c))
    teams = games.groupBy("game_id").agg(F.collect_set(name("home")).alias("_home"), F.collect_set(name("away")).alias("_away"))
    side = name("side")
    side = F.when((side == "home") | F.array_contains("_home", side), "home").when(
        (side == "away") | F.array_contains("_away", side), "away").otherwise(side)
    asked = split_join(picks, teams, ["game_id"], "left").withColumns({"_side": side, "_book": name("book")}).drop("_home", "_away")
    posted = _clean(quotes).select(
        "game_id", "market", F.col("side").alias("_side"), F.col("book").alias("_book"), "quoted_at", "price_id", "line", "price_american")
    found = last_before(asked, "ts_created", posted, "quoted_at", ["game_id", "market", "_side", "_book"], "price_id", "_offer")
    return found.select(
        *picks.columns, F.col("_offer.price_id").alias("offered_id"), _seen_from("_side", "market", F.col("_offer.line")).alias("offered_line"),
        F.col("_offer.price_american").alias("offered_price"), F.col("_offer.quoted_at").alias("offered_at"))


def offer_intervals(quotes: DataFrame, games: DataFrame) -> DataFrame:
    """How long each price of a market, side and book held: from ``starts_at`` to the next one or the kickoff (``ends_at``, NULL if neither).

    Of prices posted at one time the highest price_id holds. Unusable prices are kept, as they end the one before.
    """
    key = [*MARKET_KEY, "side"]
    posted = _clean(quotes).groupBy(*key, "quoted_at").agg(F.max(F.struct("price_id", "price_american")).alias("_p"))
    # At most one row for each second of a market's life meets in a task.
    following = F.lead("quoted_at").over(Window.partitionBy(*key).orderBy("quoted_at"))
    held = posted.select(*key, "_p.*", F.col("quoted_at").alias("starts_at"), following.alias("_next"))
    held = split_join(held, game_kickoffs(games), ["game_id"], "left")
    return held.withColumn("ends_at", F.least("_next", "kickoff")).drop("_next", "kickoff")


def arbitrage_intervals(quotes: DataFrame, games: DataFrame, most: float = 0.99999999) -> DataFrame:
    """Pairs of offers by different books on opposite sides that together cost less than they pay, and for how long.

    Two offers hold together if the one is on offer when the other starts. So each offer is looked up
    against every book on the other side at its start, not against all their prices, and only if the
    other side was ever cheap enough.
    """
    market = ["game_id", "market", "line"]
    no = F.when(F.col("side").isin("home", "over"), 1).when(F.col("side").isin("away", "under"), 2)
    held = offer_intervals(quotes, games).withColumn("_no", no).where("_no is not null")
    offers = held.where(odds.valid_price("price_american") & (F.col("ends_at").isNull() | (F.col("starts_at") < F.col("ends_at"))))
    # Sides and books of a market, a short list as there are few books, and the least that each side ever cost.
    own = odds.implied_probability("price_american")
    least = lambda side: F.min(F.when((F.col("_no") == side) & odds.valid_price("price_american"), own))
    sides = _clean(quotes).withColumn("_no", no).where("_no is not null").groupBy(*market).agg(
        F.collect_set(F.struct(F.col("side").alias("_side"), F.col("book").alias("_book"), F.col("_no").alias("_other"))).alias("_sides"),
        least(1).alias("_least_1"), least(2).alias("_least_2"))
    # An offer that makes no profit even with the cheapest one of the other side needs no look-up.
    other = F.when(F.col("_no") == 1, F.col("_least_2")).otherwise(F.col("_least_1"))
    asked = split_join(offers, sides, market, null_safe=("line",)).where(own + other < most)
    asked = asked.withColumn("_s", F.explode("_sides")).select(*offers.columns, "_s.*")
    asked = asked.where("_no <> _other and book <> _book")
    posted = held.select(*market, F.col("side").alias("_side"), F.col("book").alias("_book"), "starts_at", "price_id", "price_american", "ends_at")
    found = last_before(asked, "starts_at", posted, "starts_at", [*market, "_side", "_book"], "price_id", "_o")
    # Offers that start together find each other; the first side's finding counts.
    met = found.where(odds.valid_price("_o.price_american") & (F.col("_o.ends_at").isNull() | (F.col("_o.ends_at") > F.col("starts_at"))))
    met = met.where("_no = 1 or _o.starts_at < starts_at")
    first = F.col("_no") == 1
    of = lambda own, other, no: F.when(first if no == 1 else ~first, F.col(own)).otherwise(F.col(other))
    pairs = met.select(
        *market, *[of(own, other, no).alias(f"{out}_{no}") for out, own, other in (
            ("price_id", "price_id", "_o.price_id"), ("book", "book", "_book"), ("price", "price_american", "_o.price_american")) for no in (1, 2)],
        "starts_at", F.least("ends_at", "_o.ends_at").alias("ends_at"))
    cost = odds.implied_probability("price_1") + odds.implied_probability("price_2")
    return pairs.withColumn("_cost", cost).where(F.col("_cost") < most).withColumn("profit", 1 / F.col("_cost") - 1).drop("_cost")
