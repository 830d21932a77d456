"""Deal documents to shards on a consistent-hash ring with bounded loads.

The ring has ``CELLS`` places. Every shard owns ``virtual_nodes`` of them, and
a key belongs to the next owned place clockwise from its own. A shard takes at
most its capacity; keys that find it full continue clockwise. Only counts per
place (a table of fixed size) are gathered to plan this; rows are then numbered
within their place, so neither a shard nor the corpus meets in one task.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .tables import documents

#: Places on the ring; the plan holds one count for each.
CELLS = 16_384
VIRTUAL_NODES = 64


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(place, shard) of all virtual nodes, clockwise. One more shard leaves the others' places as they are,
    but where it takes a place that is in use already."""
    places: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            digest = hashlib.sha256(f"{shard}/{node}".encode()).digest()
            places[int.from_bytes(digest[:8], "big") % CELLS] = shard
    return sorted(places.items())


def capacities(rows: int, shards: int, load_factor: float) -> list[int]:
    """Most rows of each shard: ``load_factor`` times the mean. At 1.0 the shards fill up exactly,
    and their counts differ by one at most."""
    if load_factor <= 1.0:
        return [rows // shards + (shard < rows % shards) for shard in range(shards)]
    return [math.ceil(load_factor * rows / shards)] * shards


def plan_places(counts: dict[int, int], shards: int, load_factor: float) -> list[tuple[int, int, int, int, int]]:
    """(place, first rank, end rank, shard, first slot) for every stretch of a place's rows in one shard."""
    nodes = ring(shards)
    room = capacities(sum(counts.values()), shards, load_factor)
    used = [0] * shards
    places, owners = zip(*nodes)
    plan = []
    # Places come in scattered order, so that no part of the ring always finds its shards full.
    for place in sorted(counts, key=lambda p: hashlib.sha256(str(p).encode()).digest()):
        rank, left, node = 0, counts[place], bisect_left(places, place)
        while left:
            shard = owners[node % len(owners)]
            if take := min(left, room[shard] - used[shard]):
                plan.append((place, rank, rank + take, shard, used[shard]))
                used[shard] += take
                rank, left = rank + take, left - take
            node += 1
    return plan


def assign_shards(df: DataFrame, key: str, shards: int, load_factor: float = 1.25) -> DataFrame:
    """``df`` with ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard).

    ``key`` should be unique; rows without one are placed by all their
    columns, so that they spread too. Rows that share a key start at one
    place. An empty table stays empty. Existing columns ``shard`` and ``slot``
    are replaced.
    """
    df = df.drop("shard", "slot")
    columns = df.columns
    df = df.withColumn("_row", F.xxhash64(*columns)).withColumn(
        "_place", F.pmod(F.when(F.col(key).isNull(), F.col("_row")).otherwise(F.xxhash64(key)), F.lit(CELLS)).cast("int")
    )
    counts = {r["_place"]: r["count"] for r in df.groupBy("_place").count().collect()}
    plan = df.sparkSession.createDataFrame(
        plan_places(counts, shards, load_factor), "_place int, _from long, _to long, shard int, _slot long"
    )
    stretches = plan.groupBy("_place").agg(F.collect_list(F.struct("_from", "_to", "shard", "_slot")).alias("_stretches"))
    in_place = Window.partitionBy("_place").orderBy("_row", key)
    own = F.filter("_stretches", lambda s: (s["_from"] <= F.col("_rank")) & (F.col("_rank") < s["_to"]))[0]
    return (
        df.withColumn("_rank", F.row_number().over(in_place) - 1)
        .join(F.broadcast(stretches), "_place")
        .withColumn("_own", own)
        .select(*columns, F.col("_own.shard").alias("shard"), (F.col("_own._slot") + F.col("_rank") - F.col("_own._from")).alias("slot"))
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by one at most."""
    rows = documents(spark, tables_dir).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return assign_shards(rows, "doc_id", 24, load_factor=1.0).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
