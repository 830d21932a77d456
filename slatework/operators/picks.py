"""Operators over stored picks: audits, regrading and run-level reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions import odds
from .hotkeys import split_join
from .runs import latest_manifest_writes

# Relative tolerance when comparing a stored EV with its recomputed value.
EV_RELATIVE_TOLERANCE = 1e-9


def regrade(picks: DataFrame) -> DataFrame:
    """Each pick's grade recomputed from its EV, beside the grade as stored."""
    return picks.select(
        "run_id", "game_id", "ev_percent",
        F.col("grade").alias("stored_grade"),
        odds.grade("ev_percent").alias("grade"),
    )


def audit_pick_math(picks: DataFrame) -> DataFrame:
    """Picks whose fair price or EV disagree with their own model probability.

    A NaN or NULL probability has no expected values, so such a pick is
    always reported.
    """
    p = F.col("model_prob")
    missing = p.isNull() | F.isnan(p)
    expected_fair = odds.fair_price(p, "compat")
    expected_ev = F.when(~missing, odds.expected_value_percent(p))
    checked = picks.select(
        "run_id", "game_id", "model_prob", "fair_price_american",
        expected_fair.alias("expected_fair"), "ev_percent", expected_ev.alias("expected_ev"),
    )
    fair_differs = ~F.col("fair_price_american").eqNullSafe(F.col("expected_fair"))
    ev_differs = F.abs(F.col("ev_percent") - F.col("expected_ev")) > (
        F.lit(EV_RELATIVE_TOLERANCE) * F.abs(F.col("expected_ev"))
    )
    return checked.where(fair_differs | F.coalesce(ev_differs, F.lit(True)))


def duplicate_picks(picks: DataFrame) -> DataFrame:
    """Distinct pick rows stored more than once, with their number of copies.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN; the
    partial aggregate collapses copies before the shuffle.
    """
    return (
        picks.groupBy(*S.PICK_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .select(*S.PICK_COLUMNS, "copies")
    )


def run_summary(picks: DataFrame) -> DataFrame:
    """Per stored run: picks, distinct games, units staked and creation time span."""
    return picks.groupBy("run_id").agg(
        F.count("*").alias("n_picks"),
        F.count_distinct("game_id").alias("n_games"),
        F.sum("stake_units").alias("total_stake"),
        F.min("ts_created").alias("first_created"),
        F.max("ts_created").alias("last_created"),
    )


def orphan_picks(picks: DataFrame, manifests: DataFrame, tasks: int | None = None) -> DataFrame:
    """Picks whose run id has no manifest (exact text, so '001' and '1' differ).

    A run holding many picks is spread over several anti-join tasks.
    """
    known = manifests.select("run_id").distinct()
    return split_join(picks, known, ["run_id"], "left_anti", tasks=tasks).select(
        *S.PICK_COLUMNS
    )


def latest_runs_per_slate(manifests: DataFrame) -> DataFrame:
    """The most recent run of every (season, week): greatest started_at, then run_id.

    Each run is first reduced to its last manifest write.
    """
    runs = latest_manifest_writes(manifests).where(
        F.col("season").isNotNull() & F.col("week").isNotNull()
    )
    newest = runs.groupBy("season", "week").agg(F.max(F.struct("started_at", "run_id")).alias("newest"))
    return newest.select("season", "week", F.col("newest.run_id").alias("run_id"))


def latest_run_picks(picks: DataFrame, manifests: DataFrame) -> DataFrame:
    """Stored picks of each slate's most recent recorded run, repeats kept."""
    # One run per slate: bounded by seasons x weeks, so it is broadcast and
    # the picks are streamed once without a shuffle.
    latest = latest_runs_per_slate(manifests).select("run_id")
    return picks.join(F.broadcast(latest), "run_id", "left_semi").select(*S.PICK_COLUMNS)


def compare_run_picks(candidate: DataFrame, incumbent: DataFrame) -> DataFrame:
    """Game-by-game comparison of two sets of picks, each first reduced to one row per game.

    A full outer join on game_id of the two per-game summaries; a game only
    one side picked has NULLs on the other.
    """

    def per_game(picks: DataFrame, tag: str) -> DataFrame:
        return picks.groupBy("game_id").agg(
            F.count("*").alias(f"{tag}_picks"),
            F.avg("model_prob").alias(f"{tag}_prob"),
            F.avg("ev_percent").alias(f"{tag}_ev"),
            F.sum("stake_units").alias(f"{tag}_stake"),
            F.max("grade").alias(f"{tag}_grade"),
        )

    return per_game(candidate, "candidate").join(per_game(incumbent, "incumbent"), "game_id", "full_outer")


def compare_consecutive_runs(picks: DataFrame, manifests: DataFrame) -> DataFrame:
    """For each slate, its latest run (the candidate) against the run before it (the incumbent).

    Runs are ordered within a slate by (started_at, run_id) after reducing
    each run to its last manifest write. The newest and the one before it
    are found by two ``max`` aggregations, so a slate with very many runs
    is reduced map-side rather than sorted in one task. The picks of the
    chosen runs are read once and reduced to one row per slate and game that
    holds both runs' figures.
    """
    runs = latest_manifest_writes(manifests).where(
        F.col("season").isNotNull() & F.col("week").isNotNull()
    )
    order = F.struct("started_at", "run_id")
    newest = runs.groupBy("season", "week").agg(F.max(order).alias("newest")).select(
        "season", "week", F.col("newest.run_id").alias("candidate_run")
    )
    # One row per slate: bounded by the calendar, so it is broadcast.
    earlier = runs.join(F.broadcast(newest), ["season", "week"]).where(
        F.col("run_id") != F.col("candidate_run")
    )
    pairs = earlier.groupBy("season", "week", "candidate_run").agg(
        F.max(order).alias("previous")
    ).select("season", "week", "candidate_run", F.col("previous.run_id").alias("incumbent_run"))
    slate = ["season", "week", "candidate_run", "incumbent_run"]
    sides = F.explode(F.array(
        F.struct(F.col("candidate_run").alias("run_id"), F.lit("c").alias("side")),
        F.struct(F.col("incumbent_run").alias("run_id"), F.lit("i").alias("side"))))
    # Two runs per slate: bounded by the calendar, so the list is broadcast and other runs' picks go at the scan.
    chosen = picks.select("run_id", "game_id", "model_prob", "ev_percent", "stake_units", "grade").join(
        F.broadcast(pairs.select(*slate, sides.alias("_s")).select(*slate, "_s.*")), "run_id")

    def of(side: str, column: str) -> Column:
        return F.when(F.col("side") == side, F.col(column))

    # Picks without a game match nothing on the other side.
    games = chosen.groupBy(*slate, "game_id", F.when(F.col("game_id").isNull(), F.col("side")).alias("_alone")).agg(*[
        f.alias(f"{s}_{name}") for s in ("c", "i") for name, f in (
            ("n_picks", F.count(of(s, "side"))), ("prob", F.avg(of(s, "model_prob"))), ("ev", F.avg(of(s, "ev_percent"))),
            ("stake", F.sum(of(s, "stake_units"))), ("grade", F.max(of(s, "grade"))))])
    both = (F.col("c_n_picks") > 0) & (F.col("i_n_picks") > 0)
    summary = games.groupBy(*slate).agg(
        F.sum("c_n_picks").alias("candidate_picks"),
        F.sum("i_n_picks").alias("incumbent_picks"),
        F.count(F.when(both, True)).alias("common_games"),
        F.count(F.when(F.col("i_n_picks") == 0, True)).alias("only_candidate_games"),
        F.count(F.when(F.col("c_n_picks") == 0, True)).alias("only_incumbent_games"),
        F.count(F.when(both & ~F.col("c_grade").eqNullSafe(F.col("i_grade")), True)).alias("changed_grades"),
        F.avg(F.when(both, F.col("c_ev") - F.col("i_ev"))).alias("mean_ev_change"),
        F.max(F.when(both, F.abs(F.col("c_prob") - F.col("i_prob")))).alias("max_prob_change"),
        (F.coalesce(F.sum("c_stake"), F.lit(0.0)) - F.coalesce(F.sum("i_stake"), F.lit(0.0))).alias("stake_change"),
    )
    # Slates whose runs stored no picks at all still report their pair.
    return pairs.join(summary, ["season", "week", "candidate_run", "incumbent_run"], "left").select(
        "season", "week", "candidate_run", "incumbent_run",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in (
            "candidate_picks", "incumbent_picks", "common_games", "only_candidate_games",
            "only_incumbent_games", "changed_grades")],
        "mean_ev_change", "max_prob_change",
        F.coalesce(F.col("stake_change"), F.lit(0.0)).alias("stake_change"),
    )


CLV_COLUMNS = [
    "run_id", "game_id", "market", "line", "book", "price_american", "close_quote_id", "close_price",
    "pick_implied", "close_implied", "clv",
]


def closing_line_value(picks: DataFrame, closing: DataFrame, tasks: int | None = None) -> DataFrame:
    """Each stored pick against the closing quote of its game, market, line and book.

    ``clv`` is the closing price's break-even probability minus the pick's:
    positive when the pick was taken at a better price than the market
    closed at. Picks without a closing quote keep NULLs. ``closing`` holds
    one row per quote key, so each pick meets at most one closing quote; a
    key with very many picks is spread over several join tasks.
    """
    c = closing.select(
        "game_id", "market", "line", "book",
        F.col("quote_id").alias("close_quote_id"), F.col("price_american").alias("close_price"),
    )
    p = picks.select("run_id", "game_id", "market", "line", "book", "price_american")
    joined = split_join(
        p, c, ["game_id", "market", "line", "book"], "left", null_safe=("line",), tasks=tasks
    )
    pick_implied = odds.implied_probability("price_american")
    close_implied = odds.implied_probability("close_price")
    return joined.select(
        *joined.columns,
        pick_implied.alias("pick_implied"),
        close_implied.alias("close_implied"),
        (close_implied - pick_implied).alias("clv"),
    ).select(*CLV_COLUMNS)
