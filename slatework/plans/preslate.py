"""The weekly pick run: load a slate's games, score, stamp, validate, store, export.

One lazy plan goes from the schedule to stamped picks; it is checked by the
validation gate (an action) and only then written. A failed gate writes
nothing. The writes go picks, export, then the runs row, so a runs row marks
a complete run. Picks of a run without one may be partial; doing the run
again replaces them.

Three shapes share that flow:

* ``run_preslate``: one slate, one run.
* ``run_preslate_batch``: every slate request at once, one run per request.
* ``run_backfill``: every requested slate with no run yet, resumable.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from .. import schemas as S
from ..operators.model import ModelConfig, baseline_predict, project_picks, stamp_run, timestamp_literal, with_pick_defaults
from ..operators.runs import DEFAULT_PROFILE, DEFAULT_SETTINGS_JSON
from ..operators.schedule import filter_to_slates, games_for_slates, normalize_requests, requested_slates
from ..operators.validation import InvalidBatch, gate_picks
from ..session import ensure_checkpoint_dir, literal_frame
from ..sources.store import PickStore

SLATE_SCHEMA = StructType([S.GAME["season"], S.GAME["week"]])
RUN_KEY_SCHEMA = StructType([S.RUN["run_id"], S.RUN["season"], S.RUN["week"]])


@dataclass(frozen=True)
class RunReport:
    """What a job wrote: the number of picks, and the ids of its runs."""

    rows: int
    run_ids: tuple[str, ...]

    @property
    def runs(self) -> int:
        return len(self.run_ids)

    def message(self) -> str:
        return f"{self.run_ids[0] if self.runs == 1 else f'{self.runs} runs'}: {self.rows} picks stored"


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def derived_run_id(*parts: Column) -> Column:
    """A UUID-shaped run id derived from a batch name and a row's key.

    Deterministic, so a restarted job gives a run the same id again, and
    distinct for distinct keys.
    """
    h = F.sha2(F.concat_ws("\u001f", *[p.cast("string") for p in parts]), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def runs_rows(runs: DataFrame, started_at: datetime, profile: str = DEFAULT_PROFILE,
              settings_json: str = DEFAULT_SETTINGS_JSON) -> DataFrame:
    """Runs table rows for (run_id, season, week), with the profile and settings the caller ran with."""
    return runs.select(
        "run_id",
        F.col("season").cast("int"),
        F.col("week").cast("int"),
        F.lit(profile).alias("profile"),
        timestamp_literal(started_at).alias("started_at"),
        F.lit(settings_json).alias("settings_json"),
    )


def store_run(store: PickStore, picks: DataFrame, runs: DataFrame, started_at: datetime | None = None,
              profile: str = DEFAULT_PROFILE, settings_json: str = DEFAULT_SETTINGS_JSON) -> RunReport:
    """Gate the picks, then store them, export them, and upsert the runs rows last.

    Raises ``InvalidBatch`` before any write when a pick breaks the schema.
    Picks and export of a run replace what an earlier attempt stored, so a
    run stopped at any point can be done again. ``picks`` is computed twice,
    for the gate and for the write; the export reads what was written.
    """
    gate_picks(picks)
    # One id per run of this job: bounded by the slates of the calendar or by the scheduler's requests.
    run_ids = tuple(sorted(r["run_id"] for r in runs.select("run_id").distinct().collect()))
    rows = store.replace_run_picks(picks)
    store.export_csv(store.read_picks(run_ids))
    store.upsert_runs(runs_rows(runs, started_at or utc_now(), profile, settings_json))
    return RunReport(rows, run_ids)


def preslate_picks(
    games: DataFrame,
    season: int,
    week: int | None,
    run_id: str,
    ts_created: datetime | str,
    config: ModelConfig = ModelConfig(),
    on_missing: str = "demo",
) -> DataFrame:
    """Stamped picks of one slate, lazily; an unset or zero week means week 1.

    With ``on_missing="error"`` a slate with no scheduled games raises
    instead of getting the demo game.
    """
    spark = games.sparkSession
    week = int(week or 1)
    slate = literal_frame(spark, [(int(season), week)], SLATE_SCHEMA)
    slate_games = games_for_slates(games, slate)
    if on_missing == "error":
        if filter_to_slates(games, slate).isEmpty():
            raise LookupError(f"no scheduled games for season {season} week {week}")
    elif on_missing != "demo":
        raise ValueError("on_missing must be 'demo' or 'error'")
    return project_picks(stamp_run(baseline_predict(slate_games, config), run_id, ts_created))


def run_preslate(
    spark: SparkSession,
    games: DataFrame,
    store: PickStore,
    season: int,
    week: int | None,
    run_id: str | None = None,
    ts_created: datetime | str | None = None,
    config: ModelConfig = ModelConfig(),
    on_missing: str = "demo",
    profile: str = DEFAULT_PROFILE,
    settings_json: str = DEFAULT_SETTINGS_JSON,
) -> tuple[RunReport, DataFrame]:
    """Run one slate end to end; returns the report and the picks of the run."""
    run_id = run_id or str(uuid.uuid4())
    ts_created = ts_created or utc_now()
    week = int(week or 1)
    picks = preslate_picks(games, season, week, run_id, ts_created, config, on_missing)
    runs = literal_frame(spark, [(run_id, int(season), week)], RUN_KEY_SCHEMA)
    return store_run(store, picks, runs, profile=profile, settings_json=settings_json), picks


def batch_picks(
    games: DataFrame,
    requests: DataFrame,
    batch_id: str,
    ts_created: datetime | str,
    config: ModelConfig = ModelConfig(),
) -> DataFrame:
    """Stamped picks of every slate request, one run per request, lazily.

    Requests are a fixed-size scheduler table, so they are broadcast to the
    schedule; each request's run id derives from the batch id and request id.
    """
    slates = normalize_requests(requests).select(
        "season", "week", "request_id",
        derived_run_id(F.lit(batch_id), F.col("request_id")).alias("run_id"),
    )
    slate_games = games_for_slates(games, slates)
    scored = baseline_predict(slate_games, config, carry=("request_id", "run_id"))
    stamped = scored.withColumn("ts_created", timestamp_literal(ts_created))
    return stamped.select(*S.PICK_COLUMNS, "request_id").select(
        *[F.col(f.name).cast(f.dataType) for f in S.PICK], F.col("request_id").cast("long")
    )


def run_preslate_batch(
    spark: SparkSession,
    games: DataFrame,
    requests: DataFrame,
    store: PickStore,
    batch_id: str | None = None,
    ts_created: datetime | str | None = None,
    config: ModelConfig = ModelConfig(),
) -> tuple[RunReport, DataFrame]:
    """Run the weekly job for every request at once; returns the report and the stored picks with their request."""
    batch_id = batch_id or uuid.uuid4().hex
    ts_created = ts_created or utc_now()
    picks = batch_picks(games, requests, batch_id, ts_created, config)
    runs = normalize_requests(requests).select(
        derived_run_id(F.lit(batch_id), F.col("request_id")).alias("run_id"), "season", "week", "request_id"
    )
    report = store_run(store, picks.select(*S.PICK_COLUMNS), runs.drop("request_id"))
    asked = F.broadcast(runs.select("run_id", F.col("request_id").cast("long").alias("request_id")))
    return report, store.read_picks(report.run_ids).join(asked, "run_id").select(*picks.columns)


def run_slates(
    store: PickStore,
    scored: DataFrame,
    batch_id: str,
    ts_created: datetime | str | None = None,
    profile: str = DEFAULT_PROFILE,
    settings_json: str = DEFAULT_SETTINGS_JSON,
) -> RunReport:
    """Store scored picks as one run for each (season, week); optional columns that they lack take their defaults.

    Run ids derive from ``batch_id`` and the slate, so doing a batch again replaces it. The picks are
    scored once and kept in the checkpoint folder, as scoring may read a whole price feed.
    """
    ts_created = ts_created or utc_now()
    ensure_checkpoint_dir(store.spark)
    run_id = derived_run_id(F.lit(batch_id), F.col("season"), F.col("week"))
    picks = project_picks(stamp_run(with_pick_defaults(scored), run_id, ts_created)).checkpoint(eager=True)
    runs = picks.select("run_id", "season", "week").distinct()
    return store_run(store, picks, runs, profile=profile, settings_json=settings_json)


def pending_slates(requests: DataFrame, manifests: DataFrame, store: PickStore) -> DataFrame:
    """Requested slates that no manifest and no stored runs row has, with their first request time."""
    recorded = (
        manifests.select("season", "week")
        .unionByName(store.read_runs().select("season", "week"))
        .distinct()
    )
    return requested_slates(requests).join(recorded, ["season", "week"], "left_anti")


def run_backfill(
    spark: SparkSession,
    games: DataFrame,
    requests: DataFrame,
    manifests: DataFrame,
    store: PickStore,
    backfill_id: str,
    ts_created: datetime | str | None = None,
    config: ModelConfig = ModelConfig(),
    slates_per_job: int | None = None,
) -> RunReport:
    """Give every requested slate without a run exactly one run, resuming after a stop.

    A slate is done once its runs row exists, and runs rows are written after
    their picks. Run ids derive from ``backfill_id`` and the slate, so a
    restarted backfill (same id) redoes its own unfinished runs in place.
    Slates go in order of their earliest request, ``slates_per_job`` at a
    time (all at once by default). Each job recomputes the pending slates
    from storage, so a repeated call goes on where the last runs row left.
    """
    ts_created = ts_created or utc_now()
    ensure_checkpoint_dir(spark)
    rows, run_ids = 0, ()
    while not (chunk := next_pending_slates(requests, manifests, store, backfill_id, slates_per_job)).isEmpty():
        picks = project_picks(
            baseline_predict(games_for_slates(games, chunk), config, carry=("run_id",)).withColumn(
                "ts_created", timestamp_literal(ts_created)
            )
        )
        report = store_run(store, picks, chunk)
        rows, run_ids = rows + report.rows, run_ids + report.run_ids
    return RunReport(rows, run_ids)


def next_pending_slates(
    requests: DataFrame, manifests: DataFrame, store: PickStore, backfill_id: str, limit: int | None
) -> DataFrame:
    """The next pending slates by earliest request, with their run ids, frozen by a checkpoint.

    Requested slates come from a fixed-size scheduler table, so ranking them
    on one partition is bounded by the calendar. The checkpoint fixes the
    list before the job writes, so later writes cannot shift it.
    """
    pending = pending_slates(requests, manifests, store).withColumn(
        "run_id", derived_run_id(F.lit(backfill_id), F.col("season"), F.col("week"))
    )
    ranked = pending.withColumn(
        "run_seq", F.row_number().over(Window.orderBy("first_requested_at", "season", "week"))
    )
    if limit:
        ranked = ranked.where(F.col("run_seq") <= limit)
    return ranked.select("season", "week", "run_id").checkpoint(eager=True)


__all__ = [
    "InvalidBatch", "ModelConfig", "PickStore", "RunReport", "batch_picks", "derived_run_id",
    "pending_slates", "preslate_picks", "run_backfill", "run_preslate", "run_preslate_batch", "run_slates",
    "store_run",
]
