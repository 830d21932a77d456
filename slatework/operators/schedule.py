"""Operators over the game schedule and slate requests.

A slate is one (season, week). Slate sets are bounded by the calendar
(seasons times 23 weeks), so they are broadcast to the schedule side and
the schedule is never shuffled to find a slate's games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas as S

SLATE_KEY = ["season", "week"]

# The stand-in game of a slate with no scheduled games; the id carries the
# week only, e.g. "W3_DEMO1".
DEMO_GAME_ID_FORMAT = "W%d_DEMO1"
DEMO_HOME = "PHI"
DEMO_AWAY = "DAL"
DEMO_KICKOFF = "2025-09-21T17:00:00Z"
DEMO_VENUE = "LFF"


def slate_week(week: F.Column) -> F.Column:
    """A requested week, where NULL or 0 means week 1."""
    return F.coalesce(F.nullif(week, F.lit(0)), F.lit(1)).cast("int")


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Slate requests with their week normalised (NULL or 0 read as 1)."""
    return requests.withColumn("week", slate_week(F.col("week")))


def requested_slates(requests: DataFrame) -> DataFrame:
    """Distinct requested (season, week), with the earliest request time of each."""
    return (
        normalize_requests(requests)
        .groupBy(*SLATE_KEY)
        .agg(F.min("requested_at").alias("first_requested_at"))
    )


def project_games(games: DataFrame) -> DataFrame:
    """The seven game columns in fixed order, values unchanged."""
    return games.select(*[F.col(f.name).cast(f.dataType) for f in S.GAME])


def filter_to_slates(games: DataFrame, slates: DataFrame) -> DataFrame:
    """Schedule rows whose (season, week) equals some slate's; each row at most once.

    A semi-join against the broadcast slate keys: the schedule is streamed
    once and never shuffled. Rows with a NULL season or week never match.
    """
    keys = slates.select(*SLATE_KEY).distinct()
    return games.join(F.broadcast(keys), SLATE_KEY, "left_semi").select(*games.columns)


def games_for_slates(games: DataFrame, slates: DataFrame) -> DataFrame:
    """Every slate's games, or one demo game for a slate with none scheduled.

    ``slates`` holds one row per wanted run of a slate and may carry extra
    columns (a request or run id); each is repeated on that slate's games.
    A slate is matched against the schedule's distinct (season, week) keys,
    which are pre-aggregated so the anti-join exchanges only keys.
    """
    extra = [c for c in slates.columns if c not in SLATE_KEY]
    matched = games.join(F.broadcast(slates), SLATE_KEY, "inner")
    scheduled = games.select(*SLATE_KEY).where(
        F.col("season").isNotNull() & F.col("week").isNotNull()
    ).distinct()
    unscheduled = slates.join(scheduled, SLATE_KEY, "left_anti")
    demo = unscheduled.select(
        F.format_string(DEMO_GAME_ID_FORMAT, F.col("week")).alias("game_id"),
        F.col("season").cast("int").alias("season"),
        F.col("week").cast("int").alias("week"),
        F.lit(DEMO_HOME).alias("home"),
        F.lit(DEMO_AWAY).alias("away"),
        F.lit(DEMO_KICKOFF).alias("kickoff_utc_iso"),
        F.lit(DEMO_VENUE).alias("venue"),
        *extra,
    )
    columns = [*S.GAME_COLUMNS, *extra]
    return matched.select(*columns).unionByName(demo.select(*columns))


def schedule_duplicates(games: DataFrame) -> DataFrame:
    """Game ids listed more than once, with their row count, distinct versions and kickoff texts.

    Two aggregation levels: identical rows collapse first (NULL equal to
    NULL), so a game repeated many times reaches the second level as a few
    versions rather than as all its copies.
    """
    versions = games.groupBy(*S.GAME_COLUMNS).agg(F.count("*").alias("copies"))
    per_game = versions.groupBy("game_id").agg(
        F.sum("copies").alias("rows_count"),
        F.count("*").alias("versions"),
        F.array_sort(F.collect_set("kickoff_utc_iso")).alias("kickoffs"),
    )
    return per_game.where(F.col("rows_count") > 1)
