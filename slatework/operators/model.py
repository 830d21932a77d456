"""The placeholder pick model and run stamping.

Scoring is one projection of the schedule: every value but the copied game
columns is a constant that Catalyst folds once, so it needs no shuffle and
runs inside the scan's codegen stage.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions import odds

# The placeholder model's fixed pick: against the spread on the home side at
# line -2.5 and price -110 with DraftKings, grade B, one unit staked.
BASELINE_MARKET = "ATS"
BASELINE_LINE = -2.5
BASELINE_PRICE = -110
BASELINE_GRADE = "B"
BASELINE_STAKE = 1.0
BASELINE_BOOK = "DraftKings"
# The model's probability is never below 0.5 + 0.02.
BASELINE_MIN_PROB = 0.52


# Values of pick columns that a batch may leave out.
PICK_DEFAULTS = {
    "line": None, "z_score": 0.0, "robust_ev_percent": 0.0, "grade": "NO_PICK",
    "kelly_fraction": 0.0, "stake_units": 0.0, "book": "DraftKings",
}


@dataclass(frozen=True)
class ModelConfig:
    """Placeholder model settings: a probability floor and a Kelly scale."""

    confidence_floor: float = 0.52
    kelly_scale: float = 0.25


def baseline_predict(
    games: DataFrame, config: ModelConfig = ModelConfig(), carry: tuple[str, ...] | list[str] = ()
) -> DataFrame:
    """One ATS pick on the home side for every game row, repeats kept.

    The probability is the larger of the floor and 0.52; the fair price,
    EV and Kelly follow in the stored picks' convention (fixed 1.9091
    payoff, Kelly not clipped). Grade stays B whatever the EV. Columns
    named in ``carry`` (a request id, say) pass through after the pick.
    """
    p = F.lit(max(float(config.confidence_floor), BASELINE_MIN_PROB))
    return games.select(
        F.col("game_id").cast("string").alias("game_id"),
        F.col("season").cast("int").alias("season"),
        F.col("week").cast("int").alias("week"),
        F.lit(BASELINE_MARKET).alias("market"),
        F.col("home").cast("string").alias("side"),
        F.lit(BASELINE_LINE).alias("line"),
        F.lit(BASELINE_PRICE).cast("int").alias("price_american"),
        p.alias("model_prob"),
        odds.fair_price(p, "compat").alias("fair_price_american"),
        odds.expected_value_percent(p).alias("ev_percent"),
        F.lit(0.0).alias("z_score"),
        F.lit(0.0).alias("robust_ev_percent"),
        F.lit(BASELINE_GRADE).alias("grade"),
        odds.kelly_fraction(p, config.kelly_scale).alias("kelly_fraction"),
        F.lit(BASELINE_STAKE).alias("stake_units"),
        F.lit(BASELINE_BOOK).alias("book"),
        *[F.col(c) for c in carry],
    )


def timestamp_literal(ts: datetime | str) -> F.Column:
    """A UTC wall-clock time as a ``timestamp_ntz`` literal, independent of the session zone."""
    text = ts.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(ts, datetime) else str(ts)
    return F.lit(text).cast("timestamp_ntz")


def stamp_run(df: DataFrame, run_id: str | F.Column, ts_created: datetime | str | F.Column) -> DataFrame:
    """Add one run id and one creation time to every row.

    Both are made once, outside the rows, so every row of a run carries the
    same values (a per-row ``uuid()`` would give each row its own id).
    """
    rid = run_id if isinstance(run_id, F.Column) else F.lit(run_id)
    ts = ts_created if isinstance(ts_created, F.Column) else timestamp_literal(ts_created)
    return df.withColumns({"run_id": rid.cast("string"), "ts_created": ts.cast("timestamp_ntz")})


def with_pick_defaults(df: DataFrame) -> DataFrame:
    """``df`` with the default value in each optional pick column that it lacks."""
    return df.withColumns({name: F.lit(value) for name, value in PICK_DEFAULTS.items() if name not in df.columns})


def project_picks(df: DataFrame) -> DataFrame:
    """The picks table's 18 columns in table order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.PICK])
