"""Jobs that write: pick runs, the picks and runs tables, exports and landings.

Each takes a session and the folder holding the input tables, writes into a
store folder, and returns what it wrote read back from storage, so the
result shows what a reader of the store would see. ``store_root`` defaults
to a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import game_rules, pick_rules
from ..operators.model import ModelConfig, baseline_predict
from ..operators.quotes import latest_quotes
from ..operators.runs import runs_from_manifests
from ..operators.sides import best_offers
from ..operators.validation import InvalidBatch, gate, invalid_rows, with_violations
from ..session import new_work_dir
from ..sources import tables as T
from ..sources.store import PickStore
from .ingest import QuoteLanding, ScheduleLanding
from .preslate import run_backfill, run_preslate, run_preslate_batch, run_slates

# The sample weekly run: slate, model settings and run stamp.
PRESLATE_SEASON = 2025
PRESLATE_WEEK = 3
PRESLATE_RUN_ID = "run-0001"
PRESLATE_TS_CREATED = "2025-09-21 12:00:00"


def _store(spark: SparkSession, store_root: str | None, job: str) -> PickStore:
    return PickStore(spark, store_root or new_work_dir(spark, job))


def preslate(spark: SparkSession, tables_dir: str, store_root: str | None = None,
             season: int = PRESLATE_SEASON, week: int | None = PRESLATE_WEEK,
             run_id: str | None = PRESLATE_RUN_ID, ts_created: str | None = PRESLATE_TS_CREATED,
             config: ModelConfig = ModelConfig()) -> DataFrame:
    """Weekly pick run for one slate; returns the run's picks as stored. Without ``run_id`` the run gets a new one, without ``ts_created`` the current time."""
    store = _store(spark, store_root, "preslate")
    report, _ = run_preslate(spark, T.schedule(spark, tables_dir), store, season, week, run_id, ts_created, config)
    print(report.message())
    return store.read_picks(report.run_ids)


def preslate_batch(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                   batch_id: str | None = None, config: ModelConfig = ModelConfig()) -> DataFrame:
    """One pick run per slate request; returns every pick with its request id."""
    store = _store(spark, store_root, "preslate_batch")
    report, picks = run_preslate_batch(
        spark, T.schedule(spark, tables_dir), T.slate_requests(spark, tables_dir), store, batch_id, config=config
    )
    print(report.message())
    return picks


def preslate_backfill_resume(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                             backfill_id: str = "backfill", slates_per_job: int | None = None,
                             config: ModelConfig = ModelConfig()) -> DataFrame:
    """Backfill every requested slate without a run; returns all picks in the store.

    Calling it again with the same store and ``backfill_id`` resumes: done
    slates are skipped and no pick is written twice.
    """
    store = _store(spark, store_root, "preslate_backfill")
    report = run_backfill(
        spark, T.schedule(spark, tables_dir), T.slate_requests(spark, tables_dir),
        T.run_manifests(spark, tables_dir), store, backfill_id, config=config, slates_per_job=slates_per_job,
    )
    print(report.message())
    return store.read_picks()


def files_to_picks(spark: SparkSession, tables_dir: str, store_root: str | None = None, batch_id: str | None = None,
                   profile: str = "prod", config: ModelConfig = ModelConfig(confidence_floor=0.55, kelly_scale=0.5)) -> DataFrame:
    """Land schedule files, then store the picks of every landed slate; returns them with their runs' profile and settings.

    Invalid lines are quarantined, and every valid one gives a pick.
    """
    root = store_root or new_work_dir(spark, "files_to_picks")
    landing = ScheduleLanding(spark, f"{root}/schedule")
    landing.ingest(T.schedule_files(spark, tables_dir))
    store = PickStore(spark, root)
    report = run_slates(store, baseline_predict(landing.master(), config), batch_id or uuid.uuid4().hex,
                        profile=profile, settings_json=json.dumps(asdict(config)))
    print(report.message())
    setting = lambda name: F.get_json_object("settings_json", f"$.{name}").cast("double").alias(name)
    return store.read_picks(report.run_ids).join(store.read_runs().select("run_id", "profile", *map(setting, asdict(config))), "run_id")


def model_picks(spark: SparkSession, tables_dir: str, store_root: str | None = None, batch_id: str | None = None) -> DataFrame:
    """Store each scheduled game's best current offer by the model's probabilities; returns the picks as stored."""
    store = _store(spark, store_root, "model_picks")
    games = with_violations(T.schedule(spark, tables_dir), [rule for rule in game_rules() if rule[0] in ("season", "week")])
    slates = games.where(F.size("violations") == 0).groupBy("game_id").agg(F.min(F.struct("season", "week")).alias("slate"))
    offers = best_offers(T.side_quotes(spark, tables_dir), T.model_probs(spark, tables_dir))
    scored = offers.join(slates, "game_id").select(*offers.columns, "slate.season", "slate.week")
    report = run_slates(store, scored, batch_id or uuid.uuid4().hex)
    print(report.message())
    return store.read_picks(report.run_ids)


def picks_append(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Append every stored-pick-log row to a picks table; returns the table read back."""
    store = _store(spark, store_root, "picks_append")
    store.create_picks()
    store.append_picks(T.pick_log(spark, tables_dir))
    return store.read_picks()


def picks_export_csv(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Export each run's picks to its own headed CSV file; returns the files parsed back."""
    store = _store(spark, store_root, "picks_export_csv")
    store.export_csv(T.pick_log(spark, tables_dir))
    return store.read_exports()


def picks_gate(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Append the pick log as one batch only if every pick is valid.

    Returns the failing picks with their violations: empty when the batch
    was appended; otherwise the batch was refused and the picks table is
    left as it was.
    """
    store = _store(spark, store_root, "picks_gate")
    batch = T.pick_log(spark, tables_dir)
    try:
        gate(batch, pick_rules(), "picks")
    except InvalidBatch as refused:
        print(str(refused))
        return refused.failures
    store.append_picks(batch)
    return invalid_rows(batch, pick_rules())


def runs_upsert(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Build the runs table from every manifest write; returns it read back."""
    store = _store(spark, store_root, "runs_upsert")
    store.upsert_runs(runs_from_manifests(T.run_manifests(spark, tables_dir)))
    return store.read_runs()


def schedule_ingest(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Land schedule CSV lines into master and quarantine tables; returns every landed row."""
    landing = ScheduleLanding(spark, store_root or new_work_dir(spark, "schedule_ingest"))
    landing.ingest(T.schedule_files(spark, tables_dir))
    return landing.landed()


def quotes_ingest(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Land the odds feed into history and quarantine tables; returns every landed quote."""
    landing = QuoteLanding(spark, store_root or new_work_dir(spark, "quotes_ingest"))
    landing.ingest(T.odds_quotes(spark, tables_dir))
    return landing.landed()


def quotes_history_latest(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Land the odds feed, then keep the newest quote per key read from the landed history.

    Quarantined quotes (no game, market, price or book) never reach the
    history, so a key's newest quote here is its newest valid one, which the
    board can price. Landing again into the same store adds nothing, so the
    table can be refreshed after every landing.
    """
    landing = QuoteLanding(spark, store_root or new_work_dir(spark, "quotes_history_latest"))
    landing.ingest(T.odds_quotes(spark, tables_dir))
    return latest_quotes(landing.history())


__all__ = [
    "files_to_picks", "model_picks",
    "picks_append", "picks_export_csv", "picks_gate", "preslate", "preslate_backfill_resume",
    "preslate_batch", "quotes_history_latest", "quotes_ingest", "runs_upsert", "schedule_ingest",
]
