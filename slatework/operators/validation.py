"""Validation of whole tables and the all-or-nothing gate before a write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rules import Rule, game_rules, pick_rules, quote_rules, violations


class InvalidBatch(Exception):
    """Raised when a batch has invalid rows; ``failures`` lists them with their violations."""

    def __init__(self, failures: DataFrame, what: str = "rows"):
        super().__init__(f"batch refused: some {what} break the schema; nothing was written")
        self.failures = failures


def with_violations(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """All rows and columns, plus ``violations``: the names of failed columns in order."""
    return df.withColumn("violations", violations(rules))


def validate_games(games: DataFrame) -> DataFrame:
    return with_violations(games, game_rules())


def validate_picks(picks: DataFrame) -> DataFrame:
    return with_violations(picks, pick_rules())


def validate_quotes(quotes: DataFrame) -> DataFrame:
    return with_violations(quotes, quote_rules())


def invalid_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Only the rows that break a rule, with their violations."""
    return with_violations(df, rules).where(F.size("violations") > 0)


def gate(df: DataFrame, rules: list[Rule], what: str = "rows") -> None:
    """Raise ``InvalidBatch`` if any row breaks a rule.

    The check is an action (``isEmpty`` stops at the first failing row), so
    it runs before any write; a rule column that nothing reads would be
    pruned and could never fire.
    """
    failures = invalid_rows(df, rules)
    if not failures.isEmpty():
        raise InvalidBatch(failures, what)


def gate_picks(picks: DataFrame) -> None:
    gate(picks, pick_rules(), "picks")
