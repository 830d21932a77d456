"""Runs redone after a partial write, export round trips of empty text, settings with trailing text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from slatework import __main__ as command
from slatework import schemas as S
from slatework.operators.runs import parse_settings
from slatework.plans.preslate import run_preslate
from slatework.sources import tables as T
from slatework.sources.store import PickStore


def test_a_half_stored_run_is_replaced(spark, tmp_path, tables_root):
    games = T.schedule(spark, f"{tables_root}/sf0.001")
    whole = PickStore(spark, str(tmp_path / "whole"))
    run_preslate(spark, games, whole, 2025, 3, "r1", "2025-09-21 12:00:00", profile="night", settings_json='{"kelly_scale": 0.5}')
    expected = sorted(map(str, whole.read_picks().collect()))
    stopped = PickStore(spark, str(tmp_path / "stopped"))
    stopped.replace_run_picks(whole.read_picks().limit(1))
    for _ in range(2):
        run_preslate(spark, games, stopped, 2025, 3, "r1", "2025-09-21 12:00:00")
        assert sorted(map(str, stopped.read_picks().collect())) == expected
    run = whole.read_runs().first()
    assert (run["profile"], run["settings_json"]) == ("night", '{"kelly_scale": 0.5}')


def test_exports_keep_empty_text_apart_from_null(spark, tmp_path, tables_root):
    store = PickStore(spark, str(tmp_path))
    pick = T.pick_log(spark, f"{tables_root}/sf0.001").where("run_id is not null").limit(1)
    store.export_csv(pick.withColumn("book", F.lit("")).union(pick.withColumn("book", F.lit(None).cast("string"))))
    assert {r["book"] for r in store.read_exports().collect()} == {"", None}


def test_settings_must_be_one_object(spark):
    # Made-up settings texts.
    texts = {"{}": True, ' {"kelly_scale": 0.25} ': True, "{} {}": False, '{"kelly_scale":0.25} x': False, "[1]": False, "{},{}": False, "{": False}
    rows = [(i, str(i), text) for i, text in enumerate(texts)]
    found = parse_settings(spark.createDataFrame(rows, "write_seq long, run_id string, settings_json string")).collect()
    assert {rows[r["write_seq"]][2]: r["valid"] for r in found} == texts


def test_a_refused_batch_ends_the_command_in_error(spark, monkeypatch, tmp_path):
    refused = spark.createDataFrame([("r1",)], "run_id string")
    monkeypatch.setitem(command.JOBS, "picks_gate", lambda *_: refused)
    with pytest.raises(SystemExit) as end:
        command.main(["picks_gate", "unused", "--out", str(tmp_path / "out")])
    assert end.value.code == 1 and spark.read.parquet(str(tmp_path / "out")).count() == 1


def test_schema_of_picks_is_unchanged(spark, tmp_path):
    assert PickStore(spark, str(tmp_path)).read_picks().columns == S.PICK_COLUMNS
