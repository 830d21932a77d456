"""Physical plans: no Python in any job, no shuffle where none is needed, pruning where it applies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from slatework.operators.quotes import quotes_after_kickoff
from slatework.plans import reports
from slatework.sources.store import PickStore
from slatework.sources.tables import odds_quotes, pick_log, schedule

from test_queries_against_sql import READ_ONLY

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", [(c[0], c[1]) for c in READ_ONLY], ids=[c[0] for c in READ_ONLY])
def test_no_python_evaluation(spark, tables_root, name, job):
    plan = plan_of(job(spark, f"{tables_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_scoring_needs_no_shuffle(spark, tables_root):
    for job in (reports.baseline_predict_job, reports.run_stamp, reports.picks_validate, reports.fair_price):
        plan = plan_of(job(spark, f"{tables_root}/sf0.001"))
        assert "Exchange" not in plan, job.__name__


def test_projection_reads_only_needed_columns(spark, tables_root):
    plan = plan_of(reports.implied_probability(spark, f"{tables_root}/sf0.001"))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "ReadSchema: struct<quote_id:bigint,price_american:int>" in scan


def test_season_filter_prunes_picks_partitions(spark, tmp_path, tables_root):
    store = PickStore(spark, str(tmp_path))
    store.append_picks(pick_log(spark, f"{tables_root}/sf0.001"))
    plan = plan_of(store.read_picks().where(F.col("season") == 2025))
    assert "PartitionFilters: [isnotnull(season" in plan and "(season#" in plan


def test_hot_game_is_shuffled_by_game_and_split(spark, tables_root):
    tables = f"{tables_root}/sf0.001"
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = quotes_after_kickoff(odds_quotes(spark, tables), schedule(spark, tables), tasks=60)
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(game_id" in line]
    assert any("_hot_split" in line for line in exchanges), exchanges
