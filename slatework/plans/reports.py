"""Read-only jobs over the stored tables.

Each job takes a session and the folder holding the tables
(``<tables_dir>/<name>.parquet``) and returns a lazy DataFrame; nothing is
computed until the caller acts on it. The work is in ``slatework.operators``;
these functions only bind operators to tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import odds
from ..functions.rules import game_rules, pick_rules, quote_rules
from ..operators import board, picks, quotes, runs, schedule
from ..operators.model import ModelConfig, baseline_predict, project_picks, stamp_run
from ..operators.validation import with_violations
from ..sources import tables as T
from ..sources.schedule_csv import parse_schedule_lines

# Run stamp of the sample stamping job: a fixed id and UTC time.
SAMPLE_RUN_ID = "run-0001"
SAMPLE_TS_CREATED = "2025-09-21 12:00:00"

_PROB_COLUMNS = ["game_id", "market", "line", "model_version", "scored_at", "model_prob"]


# odds math over whole tables -------------------------------------------------
def implied_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quote's break-even probability."""
    return quotes.quoted_prices(T.odds_quotes(spark, tables_dir))


def odds_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct quoted price to probability and back, in both conventions."""
    return quotes.price_round_trip(T.odds_quotes(spark, tables_dir))


def probability_clamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model probability limited to [0.02, 0.98]."""
    probs = T.model_probs(spark, tables_dir)
    return probs.select(*_PROB_COLUMNS, odds.clamp_probability("model_prob").alias("clamped"))


def fair_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model probability as a fair price, favourites positive (stored-pick convention)."""
    probs = T.model_probs(spark, tables_dir)
    return probs.select(*_PROB_COLUMNS, odds.fair_price("model_prob", "compat").alias("fair_price_american"))


def fair_price_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model probability as a fair price in the usual sign convention."""
    probs = T.model_probs(spark, tables_dir)
    return probs.select(*_PROB_COLUMNS, odds.fair_price("model_prob", "standard").alias("fair_price_american"))


def expected_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EV percent of every model probability at the fixed 1.9091 payoff."""
    probs = T.model_probs(spark, tables_dir)
    return probs.select(*_PROB_COLUMNS, odds.expected_value_percent("model_prob").alias("ev_percent"))


def kelly_fraction(spark: SparkSession, tables_dir: str, kelly_scale: float = 0.25) -> DataFrame:
    """Scaled Kelly fraction of every model probability at the fixed payoff, not clipped."""
    probs = T.model_probs(spark, tables_dir)
    return probs.select(*_PROB_COLUMNS, odds.kelly_fraction("model_prob", kelly_scale).alias("kelly_fraction"))


def grade_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored pick regraded from its EV."""
    return picks.regrade(T.pick_log(spark, tables_dir))


# quotes ---------------------------------------------------------------------
def quotes_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest quote of every (game, market, line, book)."""
    return quotes.latest_quotes(T.odds_quotes(spark, tables_dir))


def best_price_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best current price per (game, market, line) and the books offering it."""
    return quotes.best_prices(quotes.latest_quotes(T.odds_quotes(spark, tables_dir)))


def line_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening and closing line and price of every (game, market, book)."""
    return quotes.line_movement(T.odds_quotes(spark, tables_dir))


def market_consensus_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median implied probability of every (game, market)."""
    return quotes.market_consensus(T.odds_quotes(spark, tables_dir))


def distinct_games_per_book_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct games and exact distinct quotes per book."""
    return quotes.games_per_book(T.odds_quotes(spark, tables_dir))


def late_quote_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book, quotes landing more than an hour after posting."""
    return quotes.late_quotes(T.odds_quotes(spark, tables_dir))


def quote_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote ids delivered more than once."""
    return quotes.redeliveries(T.odds_quotes(spark, tables_dir))


def quote_schedule_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quoted games the schedule does not know."""
    return quotes.schedule_orphans(T.odds_quotes(spark, tables_dir), T.schedule(spark, tables_dir))


def quotes_after_kickoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes posted at or after their game's kickoff."""
    return quotes.quotes_after_kickoff(T.odds_quotes(spark, tables_dir), T.schedule(spark, tables_dir))


def quotes_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quote with the quote-schema rules it breaks."""
    return with_violations(T.odds_quotes(spark, tables_dir), quote_rules())


# board ----------------------------------------------------------------------
def price_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current usable quotes priced against model probabilities (standard convention)."""
    latest = quotes.latest_quotes(T.odds_quotes(spark, tables_dir))
    return board.price_board(latest, T.model_probs(spark, tables_dir))


def price_board_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current quotes priced the way stored picks are priced."""
    latest = quotes.latest_quotes(T.odds_quotes(spark, tables_dir))
    return board.price_board_compat(latest, T.model_probs(spark, tables_dir))


def board_grade_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price board rows counted by book and grade."""
    return board.grade_summary(price_board(spark, tables_dir))


# schedule -------------------------------------------------------------------
def schedule_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule rows reduced to the seven game columns."""
    return schedule.project_games(T.schedule(spark, tables_dir))


def slate_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule rows of any requested slate."""
    slates = schedule.normalize_requests(T.slate_requests(spark, tables_dir))
    return schedule.filter_to_slates(T.schedule(spark, tables_dir), slates)


def schedule_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every requested slate's games, or its demo game."""
    slates = schedule.requested_slates(T.slate_requests(spark, tables_dir)).select("season", "week")
    return schedule.games_for_slates(T.schedule(spark, tables_dir), slates)


def schedule_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game ids listed more than once and how their copies differ."""
    return schedule.schedule_duplicates(T.schedule(spark, tables_dir))


def games_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every schedule row with the game-schema rules it breaks."""
    return with_violations(T.schedule(spark, tables_dir), game_rules())


def schedule_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed schedule CSV lines as typed game rows, matched by header name."""
    return parse_schedule_lines(T.schedule_files(spark, tables_dir))


def slate_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested slate: scheduled games, recorded runs and stored picks.

    Each table is reduced to one row per (season, week) before the joins, so
    only slate-sized summaries meet the slate list.
    """
    slates = schedule.requested_slates(T.slate_requests(spark, tables_dir)).select("season", "week")
    key = ["season", "week"]
    games = T.schedule(spark, tables_dir).groupBy(*key).agg(F.count("*").alias("schedule_rows"))
    recorded = (
        T.run_manifests(spark, tables_dir).groupBy(*key).agg(F.count_distinct("run_id").alias("runs"))
    )
    stored = T.pick_log(spark, tables_dir).groupBy(*key).agg(F.count("*").alias("picks"))
    joined = slates.join(games, key, "left").join(recorded, key, "left").join(stored, key, "left")
    return joined.select(
        "season", "week",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("schedule_rows", "runs", "picks")],
    )


# model and picks -----------------------------------------------------------
def baseline_predict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scheduled game scored by the placeholder model."""
    return baseline_predict(T.schedule(spark, tables_dir), ModelConfig())


def run_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every schedule row stamped with one run id and creation time."""
    games = T.schedule(spark, tables_dir).select("game_id", "season", "week")
    return stamp_run(games, SAMPLE_RUN_ID, SAMPLE_TS_CREATED)


def picks_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pick rows in the picks table's 18 columns, order and types."""
    return project_picks(T.pick_log(spark, tables_dir))


def picks_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored pick with the pick-schema rules it breaks."""
    return with_violations(T.pick_log(spark, tables_dir), pick_rules())


def pick_math_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored picks whose fair price or EV disagree with their probability."""
    return picks.audit_pick_math(T.pick_log(spark, tables_dir))


def duplicate_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Picks stored more than once."""
    return picks.duplicate_picks(T.pick_log(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Picks, games and units of every stored run."""
    return picks.run_summary(T.pick_log(spark, tables_dir))


def orphan_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored picks whose run has no manifest."""
    return picks.orphan_picks(T.pick_log(spark, tables_dir), T.run_manifests(spark, tables_dir))


def latest_run_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored picks of every slate's most recent run."""
    return picks.latest_run_picks(T.pick_log(spark, tables_dir), T.run_manifests(spark, tables_dir))


def pick_closing_line_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored pick against the closing quote of its game, market, line and book."""
    closing = quotes.closing_quotes(T.odds_quotes(spark, tables_dir), T.schedule(spark, tables_dir))
    return picks.closing_line_value(T.pick_log(spark, tables_dir), closing)


def run_promote_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every slate's latest run against the run before it, before promoting it."""
    return picks.compare_consecutive_runs(T.pick_log(spark, tables_dir), T.run_manifests(spark, tables_dir))


# manifests ------------------------------------------------------------------
def manifests_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every manifest write with defaults filled and the rules it breaks."""
    return runs.conform_manifests(T.run_manifests(spark, tables_dir))


def manifest_settings_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields of every manifest's JSON settings."""
    return runs.parse_settings(T.run_manifests(spark, tables_dir))

