"""Hot-key split joins: the same rows as an ordinary join, whatever the split size."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from slatework.operators import picks, quotes
from slatework.operators.hotkeys import hot_keys, split_join, spread_rows
from slatework.sources import tables as T

LARGE = StructType([
    StructField("k", StringType()), StructField("line", DoubleType()), StructField("v", IntegerType()),
])
OTHER = StructType([
    StructField("k", StringType()), StructField("line", DoubleType()), StructField("w", StringType()),
])


def _frames(spark):
    # Made-up rows: one key with most rows, repeats, NULL keys and a key only one side has.
    rows = [("hot", 1.0, i % 7) for i in range(60)] + [("hot", None, 1)] * 5
    rows += [("warm", 2.0, 1), ("warm", 2.0, 1), ("cold", None, 3), (None, 1.0, 4), ("lonely", 0.0, 5)]
    other = [("hot", 1.0, "a"), ("hot", 1.0, "b"), ("hot", None, "n"), ("warm", 2.0, "c"),
             ("cold", None, "d"), (None, 1.0, "e"), ("absent", 9.0, "f")]
    return spark.createDataFrame(rows, LARGE), spark.createDataFrame(other, OTHER)


def _same(value):
    """NaN as a marker, so rows holding NaN compare equal."""
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _bag(df):
    return Counter(tuple(_same(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [(), ("line",)])
def test_split_join_equals_plain_join(spark, how, null_safe):
    large, other = _frames(spark)
    l, o = large.alias("l"), other.alias("o")
    cond = (F.col("l.k") == F.col("o.k")) & (
        F.col("l.line").eqNullSafe(F.col("o.line")) if null_safe else F.col("l.line") == F.col("o.line")
    )
    plain = l.join(o, cond, how)
    plain = plain.select("l.*") if how in ("left_semi", "left_anti") else plain.select("l.*", "o.w")
    for tasks in (1, 8, 100):
        split = split_join(large, other, ["k", "line"], how, null_safe=null_safe, tasks=tasks)
        assert split.columns == plain.columns
        assert _bag(split) == _bag(plain), (how, null_safe, tasks)


def test_every_key_above_an_even_share_is_split(spark):
    large, _ = _frames(spark)
    hot = hot_keys(large, ["k"], tasks=7).collect()
    assert [(r["k"], r["_hot_splits"]) for r in hot] == [("hot", 7)]
    # Made-up rows: 30 keys with 20 rows each and 400 with one; each of the 30 exceeds a share of 10.
    rows = [(f"k{i % 30}", 1.0, i) for i in range(600)] + [(f"s{i}", 1.0, i) for i in range(400)]
    assert hot_keys(spark.createDataFrame(rows, LARGE), ["k"], tasks=100).count() == 30


def test_identical_copies_read_in_different_partitions_spread(spark):
    # Made-up rows: one row delivered 400 times, read in eight partitions.
    copies = spark.createDataFrame([("hot", 1.0, 7)] * 400, LARGE).repartition(8)
    hot = hot_keys(copies, ["k"], tasks=8)
    spread = spread_rows(copies, hot, ["k"], set())
    splits = spread.groupBy("_hot_split").count().collect()
    assert len(splits) > 1 and sum(r["count"] for r in splits) == 400


def test_hot_null_keys_spread_and_stay_unmatched(spark):
    # Made-up rows: most keys are NULL; a NULL key matches nothing unless NULL-safe.
    rows = [(None, 1.0, i % 5) for i in range(300)] + [("k1", 1.0, 1), ("k1", 1.0, 2)]
    large = spark.createDataFrame(rows, LARGE).repartition(4)
    other = spark.createDataFrame([(None, 1.0, "n"), ("k1", 1.0, "a")], OTHER)
    hot = hot_keys(large, ["k"], tasks=15)
    assert spread_rows(large, hot, ["k"], set()).select("_hot_split").distinct().count() > 1
    for how, want in (("left", 302), ("left_anti", 300), ("inner", 2), ("left_semi", 2)):
        assert split_join(large, other, ["k"], how, tasks=15).count() == want, how
    assert split_join(large, other, ["k"], "inner", null_safe=("k",), tasks=15).count() == 302


def test_hot_game_is_split_and_results_do_not_change(spark, tables_root):
    tables = f"{tables_root}/sf0.001"
    feed, games = T.odds_quotes(spark, tables), T.schedule(spark, tables)
    hot = hot_keys(feed, ["game_id"], tasks=60).collect()
    assert hot and hot[0]["_hot_splits"] > 1
    assert _bag(quotes.quotes_after_kickoff(feed, games, tasks=60)) == _bag(
        quotes.quotes_after_kickoff(feed, games)
    )
    assert _bag(quotes.closing_quotes(feed, games, tasks=60)) == _bag(quotes.closing_quotes(feed, games))
    stored, manifests = T.pick_log(spark, tables), T.run_manifests(spark, tables)
    assert _bag(picks.orphan_picks(stored, manifests, tasks=500)) == _bag(
        picks.orphan_picks(stored, manifests)
    )
    closing = quotes.closing_quotes(feed, games)
    assert _bag(picks.closing_line_value(stored, closing, tasks=500)) == _bag(
        picks.closing_line_value(stored, closing)
    )


_KEYS = st.sampled_from(["a", "b", "c", None])
_LINES = st.sampled_from([1.0, 2.0, None, float("nan")])


@settings(max_examples=12, deadline=None)
@given(
    large_rows=st.lists(st.tuples(_KEYS, _LINES, st.integers(0, 3)), min_size=0, max_size=40),
    other_rows=st.lists(st.tuples(_KEYS, _LINES, st.sampled_from(["x", "y"])), min_size=0, max_size=6),
    tasks=st.integers(1, 40),
    null_safe=st.booleans(),
)
def test_split_join_equals_plain_join_on_random_rows(spark, large_rows, other_rows, tasks, null_safe):
    # Made-up rows drawn at random: repeated rows, NULL and NaN keys.
    large = spark.createDataFrame(large_rows, LARGE)
    other = spark.createDataFrame(other_rows, OTHER)
    safe = ("k", "line") if null_safe else ()
    l, o = large.alias("l"), other.alias("o")
    eq = (lambda a, b: a.eqNullSafe(b)) if null_safe else (lambda a, b: a == b)
    cond = eq(F.col("l.k"), F.col("o.k")) & eq(F.col("l.line"), F.col("o.line"))
    for how in ("inner", "left", "left_anti"):
        plain = l.join(o, cond, how)
        plain = plain.select("l.*") if how == "left_anti" else plain.select("l.*", "o.w")
        split = split_join(large, other, ["k", "line"], how, null_safe=safe, tasks=tasks)
        assert _bag(split) == _bag(plain), how
