"""Sink behaviour of the pick store: upsert by run id, appends, exports and the gate."""

from __future__ import annotations

import csv
import glob
from collections import Counter

import pytest
from pyspark.sql import functions as F

from slatework import schemas as S
from slatework.operators.validation import InvalidBatch
from slatework.plans.preslate import store_run
from slatework.sources.store import PickStore
from slatework.sources.tables import pick_log

RUN_SCHEMA = "run_id string, season int, week int, profile string, started_at timestamp_ntz, settings_json string"


def runs_frame(spark, rows):
    return spark.createDataFrame(rows, RUN_SCHEMA)


def test_runs_upsert_replaces_by_exact_run_id(spark, tmp_path):
    import datetime as dt

    store = PickStore(spark, str(tmp_path))
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    store.upsert_runs(runs_frame(spark, [("001", 2025, 3, "local", t1, "{}"), ("1", 2025, 4, "local", t1, "{}")]))
    store.upsert_runs(runs_frame(spark, [("001", 2025, 5, "prod", t2, '{"a": 1}'), ("002", 2025, 6, "local", t2, "{}")]))
    rows = {r.run_id: r for r in store.read_runs().collect()}
    assert sorted(rows) == ["001", "002", "1"]
    assert (rows["001"].week, rows["001"].profile, rows["001"].settings_json) == (5, "prod", '{"a": 1}')
    assert rows["1"].week == 4


def test_appending_twice_doubles_every_row(spark, tmp_path, tables_root):
    store = PickStore(spark, str(tmp_path))
    batch = pick_log(spark, f"{tables_root}/sf0.001")
    n = batch.count()
    assert store.append_picks(batch) == n
    assert store.append_picks(batch) == n
    assert store.read_picks().count() == 2 * n
    assert store.read_picks().columns == S.PICK_COLUMNS


def test_export_writes_one_headed_file_per_run(spark, tmp_path, tables_root):
    store = PickStore(spark, str(tmp_path))
    batch = pick_log(spark, f"{tables_root}/sf0.001")
    store.export_csv(batch)
    runs = {r.run_id for r in batch.select("run_id").distinct().collect()}
    files = glob.glob(f"{tmp_path}/exports/run=*/*.csv")
    assert len(files) == len(runs)
    with open(files[0], newline="") as fh:
        header = next(csv.reader(fh))
    assert header == S.PICK_EXPORT_COLUMNS
    back = store.read_exports()
    assert back.count() == batch.count()
    assert back.where(~F.col("ts_created").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}\+00:00$")).isEmpty()


def test_first_export_writes_in_place_what_a_later_one_replaces(spark, tmp_path):
    # Made-up run ids and book names with characters that file names and CSV fields must escape.
    picks = [(run, game, book) for run in ("a/b:c=[d]^{%}", 'é x\\"', "plain", "") for game in ("g1", "g2") for book in ('a"b,c', " x\ny ", "", None)]
    rows = spark.createDataFrame(picks, "run_id string, game_id string, book string")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in S.PICK if f.name not in rows.columns]
    store = PickStore(spark, str(tmp_path))

    def exported() -> dict[str, list[str]]:
        found = {}
        for path in glob.glob(f"{tmp_path}/exports/run=*/*.csv"):
            with open(path, newline="") as fh:
                found.setdefault(path.split("/")[-2], []).append(sorted(fh.read().split("\n")))
        return found

    store.export_csv(rows.select("*", *missing))
    assert len(glob.glob(f"{tmp_path}/exports/run=*/picks.csv")) == 4
    first = exported()
    store.export_csv(rows.select("*", *missing))
    assert exported() == first
    assert Counter((r.run_id, r.game_id, r.book) for r in store.read_exports().collect()) == Counter(picks)


def test_failed_gate_writes_nothing(spark, tmp_path, tables_root):
    store = PickStore(spark, str(tmp_path))
    batch = pick_log(spark, f"{tables_root}/odd")
    runs = spark.createDataFrame([("r", 2025, 1)], "run_id string, season int, week int")
    with pytest.raises(InvalidBatch) as refused:
        store_run(store, batch, runs)
    assert not refused.value.failures.isEmpty()
    assert store.read_picks().isEmpty()
    assert store.read_runs().isEmpty()
    assert store.read_exports().isEmpty()
