"""Table schemas and the fixed codes of the pick domain.

Every table is read and written with an explicit ``StructType`` so that
columns bind by name and type, never by file position or inference.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One game of a weekly schedule.
GAME = _struct(
    ("game_id", StringType()),
    ("season", IntegerType()),
    ("week", IntegerType()),
    ("home", StringType()),
    ("away", StringType()),
    ("kickoff_utc_iso", StringType()),
    ("venue", StringType()),
)
GAME_COLUMNS = GAME.fieldNames()

# One stored pick, in the column order of the picks table.
PICK = _struct(
    ("run_id", StringType()),
    ("game_id", StringType()),
    ("season", IntegerType()),
    ("week", IntegerType()),
    ("market", StringType()),
    ("side", StringType()),
    ("line", DoubleType()),
    ("price_american", IntegerType()),
    ("model_prob", DoubleType()),
    ("fair_price_american", IntegerType()),
    ("ev_percent", DoubleType()),
    ("z_score", DoubleType()),
    ("robust_ev_percent", DoubleType()),
    ("grade", StringType()),
    ("kelly_fraction", DoubleType()),
    ("stake_units", DoubleType()),
    ("book", StringType()),
    ("ts_created", TimestampNTZType()),
)
PICK_COLUMNS = PICK.fieldNames()

# Column order of a run's CSV export; it differs from the table order
# (run_id next to last, the offered price after the fair price).
PICK_EXPORT_COLUMNS = [
    "game_id", "season", "week", "market", "side", "line", "model_prob",
    "fair_price_american", "price_american", "ev_percent", "z_score",
    "robust_ev_percent", "grade", "kelly_fraction", "stake_units", "book",
    "run_id", "ts_created",
]

# A scored pick before it is stamped with a run: the picks columns
# without run_id and ts_created.
PREDICTION_COLUMNS = [c for c in PICK_COLUMNS if c not in ("run_id", "ts_created")]

# One row of the runs table, keyed by run_id.
RUN = _struct(
    ("run_id", StringType()),
    ("season", IntegerType()),
    ("week", IntegerType()),
    ("profile", StringType()),
    ("started_at", TimestampNTZType()),
    ("settings_json", StringType()),
)
RUN_COLUMNS = RUN.fieldNames()

# One manifest write; a run is written again on every rewrite.
MANIFEST = _struct(
    ("run_id", StringType()),
    ("season", IntegerType()),
    ("week", IntegerType()),
    ("profile", StringType()),
    ("seed", IntegerType()),
    ("settings_json", StringType()),
    ("started_at", TimestampNTZType()),
    ("write_seq", LongType()),
)

# One bookmaker price as landed from the odds feed.
QUOTE = _struct(
    ("quote_id", LongType()),
    ("game_id", StringType()),
    ("market", StringType()),
    ("line", DoubleType()),
    ("price_american", IntegerType()),
    ("book", StringType()),
    ("quoted_at", TimestampNTZType()),
    ("received_at", TimestampNTZType()),
)
QUOTE_COLUMNS = QUOTE.fieldNames()

# One bookmaker price that names the side it is for.
SIDE_QUOTE = _struct(
    ("price_id", LongType()),
    ("game_id", StringType()),
    ("market", StringType()),
    ("line", DoubleType()),
    ("side", StringType()),
    ("price_american", IntegerType()),
    ("book", StringType()),
    ("quoted_at", TimestampNTZType()),
)

# One report of a final score; a later report has a higher id.
GAME_RESULT = _struct(
    ("report_id", LongType()),
    ("game_id", StringType()),
    ("season", IntegerType()),
    ("week", IntegerType()),
    ("home", StringType()),
    ("away", StringType()),
    ("home_score", IntegerType()),
    ("away_score", IntegerType()),
    ("reported_at", TimestampNTZType()),
)

# A model probability for one (game, market, line).
MODEL_PROB = _struct(
    ("game_id", StringType()),
    ("market", StringType()),
    ("line", DoubleType()),
    ("model_prob", DoubleType()),
    ("model_version", StringType()),
    ("scored_at", TimestampNTZType()),
)

# A scheduler's request for one slate.
SLATE_REQUEST = _struct(
    ("request_id", LongType()),
    ("season", IntegerType()),
    ("week", IntegerType()),
    ("profile", StringType()),
    ("requested_at", TimestampNTZType()),
)

# One text line of a landed schedule CSV file.
SCHEDULE_LINE = _struct(
    ("file_name", StringType()),
    ("line_no", IntegerType()),
    ("text", StringType()),
)

VIOLATIONS = ArrayType(StringType())

TABLES: dict[str, StructType] = {
    "schedule": GAME,
    "schedule_files": SCHEDULE_LINE,
    "odds_quotes": QUOTE,
    "model_probs": MODEL_PROB,
    "run_manifests": MANIFEST,
    "pick_log": PICK,
    "slate_requests": SLATE_REQUEST,
    "side_quotes": SIDE_QUOTE,
    "game_results": GAME_RESULT,
}

# Market and grade codes accepted on a pick; compared exactly, case included.
MARKETS = ("ML", "ATS", "OU", "PROP", "ATD")
GRADES = ("A", "B", "C", "NO_PICK")

# Season and week limits of games and picks.
MIN_SEASON = 2000
MIN_WEEK = 1
MAX_WEEK = 23
