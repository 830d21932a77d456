"""Pick runs end to end: one slate, every request at once, and a resumable backfill."""

from __future__ import annotations

from collections import Counter

import pytest

from slatework import __main__ as shell
from slatework.operators.validation import InvalidBatch
from slatework.plans.preslate import run_backfill, run_preslate, run_preslate_batch
from slatework.sources.store import PickStore
from slatework.sources.tables import run_manifests, schedule, slate_requests


def slate_sizes(spark, tables):
    """Brute force: schedule rows per (season, week)."""
    return Counter((r.season, r.week) for r in schedule(spark, tables).select("season", "week").collect())


def test_week_outside_the_season_fails_validation_and_writes_nothing(spark, tmp_path, tables_root):
    store = PickStore(spark, str(tmp_path))
    games = schedule(spark, f"{tables_root}/sf0.001")
    with pytest.raises(InvalidBatch):
        run_preslate(spark, games, store, 2025, 24, "r24", "2025-09-21 12:00:00")
    assert store.read_picks().isEmpty() and store.read_runs().isEmpty()


def test_slate_without_games_gets_the_demo_game(spark, tmp_path, tables_root):
    store = PickStore(spark, str(tmp_path))
    games = schedule(spark, f"{tables_root}/sf0.001")
    report, _ = run_preslate(spark, games, store, 2001, 0, "r1", "2025-09-21 12:00:00")
    rows = store.read_picks().collect()
    assert report.rows == 1 and len(rows) == 1
    assert (rows[0].game_id, rows[0].week, rows[0].side) == ("W1_DEMO1", 1, "PHI")
    assert [r.run_id for r in store.read_runs().collect()] == ["r1"]
    with pytest.raises(LookupError):
        run_preslate(spark, games, store, 2001, 0, "r2", "2025-09-21 12:00:00", on_missing="error")


def test_batch_gives_each_request_its_own_run(spark, tmp_path, tables_root):
    tables = f"{tables_root}/sf0.001"
    store = PickStore(spark, str(tmp_path))
    report, picks = run_preslate_batch(spark, schedule(spark, tables), slate_requests(spark, tables), store, "b1")
    sizes = slate_sizes(spark, tables)
    requests = slate_requests(spark, tables).collect()
    rows = picks.collect()
    per_request = Counter(r.request_id for r in rows)
    run_of = {}
    for r in rows:
        assert run_of.setdefault(r.request_id, r.run_id) == r.run_id
    assert len(set(run_of.values())) == len(requests)
    for q in requests:
        week = q.week or 1
        expected = sizes.get((q.season, week), 0) or 1
        assert per_request[q.request_id] == expected, q
    assert report.rows == len(rows) == store.read_picks().count()
    assert store.read_runs().count() == len(requests)
    assert store.read_exports().count() == len(rows)


@pytest.mark.parametrize("stop_at", ["export_csv", "upsert_runs"])
def test_backfill_resumes_after_a_stop_without_duplicates(spark, tmp_path, tables_root, stop_at):
    tables = f"{tables_root}/sf0.001"
    games, requests, manifests = schedule(spark, tables), slate_requests(spark, tables), run_manifests(spark, tables)
    store = PickStore(spark, str(tmp_path))
    step = getattr(store, stop_at)
    calls = {"n": 0}

    def stop_on_second_job(frame):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError(f"simulated stop at {stop_at}, after the picks append")
        step(frame)

    setattr(store, stop_at, stop_on_second_job)
    with pytest.raises(RuntimeError):
        run_backfill(spark, games, requests, manifests, store, "fill", slates_per_job=20)
    setattr(store, stop_at, step)
    run_backfill(spark, games, requests, manifests, store, "fill", slates_per_job=20)

    recorded = {(r.season, r.week) for r in manifests.collect() if r.season is not None}
    wanted = {(r.season, r.week or 1) for r in requests.collect()} - recorded
    runs = store.read_runs().collect()
    assert Counter((r.season, r.week) for r in runs) == Counter(wanted)
    sizes = slate_sizes(spark, tables)
    picks = Counter((r.season, r.week) for r in store.read_picks().collect())
    assert picks == Counter({s: sizes.get(s, 0) or 1 for s in wanted})
    exported = Counter((r.season, r.week) for r in store.read_exports().collect())
    assert exported == picks
    # A third call finds nothing left to do.
    report = run_backfill(spark, games, requests, manifests, store, "fill", slates_per_job=20)
    assert report.rows == 0 and report.runs == 0


def test_rerunning_a_run_stores_its_picks_once(spark, tmp_path, tables_root):
    store = PickStore(spark, str(tmp_path))
    games = schedule(spark, f"{tables_root}/sf0.001")
    first, _ = run_preslate(spark, games, store, 2025, 3, "again", "2025-09-21 12:00:00")
    second, _ = run_preslate(spark, games, store, 2025, 3, "again", "2025-09-21 12:00:00")
    assert first.rows >= 1 and second.rows == first.rows
    assert store.read_picks().count() == first.rows == store.read_exports().count()
    assert store.read_runs().count() == 1


def test_weekly_runs_from_the_shell_meet_in_one_store(spark, tmp_path, tables_root, monkeypatch):
    monkeypatch.setattr(shell, "build_session", lambda *_, **__: spark)
    store = PickStore(spark, str(tmp_path / "store"))
    for week in ("3", "4"):
        shell.main(["preslate", f"{tables_root}/sf0.001", "--out", str(tmp_path / week), "--store", store.root, "--season", "2025", "--week", week])
    runs = {r.week: r.run_id for r in store.read_runs().collect()}
    assert runs.keys() == {3, 4} and len(set(runs.values())) == 2
    picks = store.read_picks().select("week", "run_id").distinct().collect()
    assert {r.week: r.run_id for r in picks} == runs
    assert spark.read.parquet(str(tmp_path / "4")).select("week").distinct().collect() == [(4,)]
    with pytest.raises(SystemExit):
        shell.main(["price_board", "tables", "--out", "out", "--week", "3"])


def test_only_the_folders_of_the_asked_runs_are_read(spark, tmp_path, tables_root):
    store = PickStore(spark, str(tmp_path))
    games = schedule(spark, f"{tables_root}/sf0.001")
    for run_id in ("a", "b"):
        run_preslate(spark, games, store, 2025, 3, run_id, "2025-09-21 12:00:00")
    picks = store.read_picks(["b"])
    assert {r.run_id for r in picks.collect()} == {"b"}
    filters = picks._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
    assert "batch" in filters and "run-b" in filters
