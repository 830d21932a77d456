"""Row rules as column expressions: a ``violations`` array per row.

A rule list is evaluated in one projection, so validation adds no shuffle
and stays in codegen. Each rule names one column; a column with several
failing conditions is named once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import schemas as S

Rule = tuple[str, Column]


def violations(rules: Sequence[Rule]) -> Column:
    """Array of the names whose condition fails, in rule order; empty when all pass.

    A failure condition that evaluates to NULL counts as a failure, so a
    missing value can never slip through a comparison.
    """
    if not rules:
        return F.array().cast(S.VIOLATIONS)
    flagged = [F.when(F.coalesce(failed, F.lit(True)), F.lit(name)) for name, failed in rules]
    return F.array_compact(F.array(*flagged))


def _null(name: str) -> Column:
    return F.col(name).isNull()


def _outside(name: str, lo: float, hi: float) -> Column:
    c = F.col(name)
    return c.isNull() | F.isnan(c) | (c < lo) | (c > hi)


def _season_rule() -> Column:
    return _null("season") | (F.col("season") < S.MIN_SEASON)


def _week_rule() -> Column:
    return _null("week") | (F.col("week") < S.MIN_WEEK) | (F.col("week") > S.MAX_WEEK)


def game_rules() -> list[Rule]:
    """Game schema: all columns required but venue; season from 2000; week 1 to 23.

    Kickoff format and home equal to away are deliberately not checked.
    """
    return [
        ("game_id", _null("game_id")),
        ("season", _season_rule()),
        ("week", _week_rule()),
        ("home", _null("home")),
        ("away", _null("away")),
        ("kickoff_utc_iso", _null("kickoff_utc_iso")),
    ]


def pick_rules() -> list[Rule]:
    """Pick schema: every column but line required, with range and code checks."""
    rules: list[Rule] = []
    for name in S.PICK_COLUMNS:
        if name == "line":
            continue
        if name == "season":
            cond = _season_rule()
        elif name == "week":
            cond = _week_rule()
        elif name == "market":
            cond = _null(name) | ~F.col(name).isin(*S.MARKETS)
        elif name == "grade":
            cond = _null(name) | ~F.col(name).isin(*S.GRADES)
        elif name in ("model_prob", "kelly_fraction"):
            cond = _outside(name, 0.0, 1.0)
        else:
            cond = _null(name)
        rules.append((name, cond))
    return rules


def quote_rules() -> list[Rule]:
    """Quote schema: game, market, price and book present; line may be NULL.

    Market is free text on quotes and prices are not range-checked.
    """
    return [(name, _null(name)) for name in ("game_id", "market", "price_american", "book")]


def manifest_rules() -> list[Rule]:
    """Manifest schema: run_id, season and week present; no range limits."""
    return [(name, _null(name)) for name in ("run_id", "season", "week")]
