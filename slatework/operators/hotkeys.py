"""Joins that spread the hot keys of a large input over several tasks.

A shuffle join sends every row of one key to one task, so a key holding a
large share of the input (one game carrying a tenth of the feed, one run
holding most stored picks) makes that task as long as the whole job.
Adaptive execution splits a skewed join partition only when both inputs
are plain shuffle stages; when the other input is itself an aggregate (one
kickoff per game, the distinct run ids) it cannot. ``split_join`` splits
hot keys in the plan instead:

* A key is hot when it has more rows than an even share of the large input
  per task. There are fewer such keys than tasks, so their list is small
  whatever the data; it comes from one count per key, reduced map-side
  before its shuffle, and is gathered once so both inputs see the same keys.
* A hot key gets one split for each share it fills. Each large row of that
  key goes to one split by a hash of its own columns and of the input
  partition it was read in, so identical copies of one row read in different
  partitions spread too. Both are fixed for a given input partition: a
  retried task sends every row to the same split.
* The other input's rows of a hot key are copied once per split; every
  other key has split 0 alone.
* A row whose key is NULL in a column that is not NULL-safe matches
  nothing, so when such rows are hot they are spread over many splits
  with no copies on the other side; a left or anti join keeps them
  unmatched, as an ordinary join does.

The join is then an ordinary equi-join on (keys, split).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

# Splits for hot rows whose NULL key can match nothing.
UNMATCHABLE_SPLITS = 1024

_SPLITS = "_hot_splits"
_SPLIT = "_hot_split"
_ROWS = "_hot_rows"
_HOWS = ("inner", "left", "left_semi", "left_anti")


def _equal(left: Column, right: Column, null_safe: bool) -> Column:
    return left.eqNullSafe(right) if null_safe else left == right


def _key_condition(a: str, b: str, keys: list[str], null_safe: set[str]) -> Column:
    return reduce(
        lambda x, y: x & y,
        [_equal(F.col(f"{a}.{k}"), F.col(f"{b}.{k}"), k in null_safe) for k in keys],
    )


def hot_keys(large: DataFrame, keys: list[str], tasks: int | None = None) -> DataFrame:
    """Keys of ``large`` with more rows than its even share per task, and the number of shares they fill.

    ``tasks`` is the session's number of shuffle partitions unless given.
    """
    spark = large.sparkSession
    tasks = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    seen = Observation()
    counts = large.groupBy(*keys).agg(F.count(F.lit(1)).alias(_ROWS)).observe(seen, F.sum(_ROWS).alias("rows"))
    # Fewer than ``tasks`` keys can exceed the share, so these hold them all.
    largest = counts.orderBy(F.desc(_ROWS)).limit(tasks).collect()
    share = (seen.get["rows"] or 0) / tasks if largest else 0
    hot = [(*r[:-1], math.ceil(r[_ROWS] / share)) for r in largest if r[_ROWS] > max(share, 1)]
    return spark.createDataFrame(hot, StructType([*[large.schema[k] for k in keys], StructField(_SPLITS, IntegerType(), False)]))


def _with_splits(df: DataFrame, hot: DataFrame, keys: list[str], null_safe: set[str]) -> DataFrame:
    """``df`` with the split count of its key (1 for keys that are not hot)."""
    cond = _key_condition("_d", "_h", keys, null_safe)
    joined = df.alias("_d").join(F.broadcast(hot).alias("_h"), cond, "left")
    return joined.select("_d.*", F.coalesce(F.col(f"_h.{_SPLITS}"), F.lit(1)).alias(_SPLITS))


def spread_rows(large: DataFrame, hot: DataFrame, keys: list[str], null_safe: set[str]) -> DataFrame:
    """``large`` with the split each row goes to: 0 for keys that are not hot."""
    origin = F.xxhash64(*[F.col(c) for c in large.columns], F.spark_partition_id())
    tagged = _with_splits(large, hot, keys, null_safe)
    unmatchable = reduce(lambda x, y: x | y, [F.col(k).isNull() for k in keys if k not in null_safe], F.lit(False))
    split = F.when(unmatchable, F.pmod(origin, F.lit(UNMATCHABLE_SPLITS))).otherwise(F.pmod(origin, F.col(_SPLITS)))
    return tagged.withColumn(_SPLIT, split.cast("int"))


def split_join(large: DataFrame, other: DataFrame, keys: list[str], how: str = "inner", *,
               null_safe: tuple[str, ...] = (), tasks: int | None = None) -> DataFrame:
    """``large`` joined to ``other`` on ``keys``, with the hot keys of ``large`` split over tasks.

    ``how`` is inner, left, left_semi or left_anti. The result has the
    columns of ``large`` and, for inner and left joins, the columns of
    ``other`` that are not keys. Keys named in ``null_safe`` match NULL to
    NULL; the others never match NULL, as in an ordinary join.
    """
    if how not in _HOWS:
        raise ValueError(f"how must be one of {_HOWS}, not {how!r}")
    keys = list(keys)
    safe = set(null_safe)
    left_cols = [F.col(f"_l.{c}") for c in large.columns]
    right_cols = [F.col(f"_o.{c}") for c in other.columns if c not in keys]
    hot = hot_keys(large, keys, tasks)
    spread = spread_rows(large, hot, keys, safe)
    copies = _with_splits(other, hot, keys, safe).withColumn(
        _SPLIT, F.explode(F.sequence(F.lit(0), F.col(_SPLITS) - 1))
    )

    cond = _key_condition("_l", "_o", keys, safe) & (F.col(f"_l.{_SPLIT}") == F.col(f"_o.{_SPLIT}"))
    joined = spread.alias("_l").join(copies.alias("_o"), cond, how)
    if how in ("left_semi", "left_anti"):
        return joined.select(*left_cols)
    return joined.select(*left_cols, *right_cols)
