"""Mix sources to target weights by fitting each source's word budget exactly.

Documents are counted by source and exact length. A source's budget is met
with whole copies of everything; a bounded knapsack over the lengths then finds
the documents whose words come nearest to what is still missing. In a large source,
an even share of every length is taken first, and the knapsack chooses among the
documents set aside for it. Which documents of a length are taken follows a
seeded hash, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .tables import WORD, documents, written

#: Documents of one source and length that a task puts in order, about.
RANKED = 100_000
#: Words that the knapsack chooses among, and documents of each length in it where a source has more words.
KNAPSACK_WORDS, KNAPSACK_EACH = 4_000_000, 16


def targets(sizes: dict, weights: list[int], share: float, most: float = 2.0) -> dict:
    """Words to take from each source (a dict in order of the weights).

    ``share`` of all words is dealt by weight; a source gets ``most`` times its
    own at most, and what exceeds that is dealt anew among the others.
    """
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sizes)}
    budget, out = share * sum(sizes.values()), {}
    free = [s for s in sizes if sizes[s] > 0]
    out = {s: 0.0 for s in sizes}
    while free:
        unit = budget / sum(weight[s] for s in free)
        full = [s for s in free if unit * weight[s] > most * sizes[s]]
        for s in full or free:
            out[s] = float(most * sizes[s]) if full else unit * weight[s]
            budget -= out[s]
        free = [s for s in free if s not in full] if full else []
    return out


def best_subset(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length have the largest sum of words within ``budget``.

    For every sum that can be reached, the step that first reached it is kept, so memory follows the budget alone.
    """
    taken = np.zeros(len(lengths), np.int64)
    step_of = np.full(max(budget, 0) + 1, -1, np.int32)
    step_of[0] = 0
    steps: list[tuple[int, int]] = [(0, 0)]
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        left, block = int(min(counts[i], budget // length)) if length else 0, 1
        while left > 0 and step_of[-1] < 0:
            block = min(block, left)
            words = block * length
            if words <= budget:
                fresh = np.flatnonzero((step_of[:-words] >= 0) & (step_of[words:] < 0)) + words
                step_of[fresh] = len(steps)
                steps.append((int(i), block))
            left, block = left - block, 2 * block
    at = int(np.flatnonzero(step_of >= 0)[-1])
    while at:
        i, block = steps[step_of[at]]
        taken[i] += block
        at -= block * int(lengths[i])
    return taken


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each ascending length to take so that their words come to ``budget`` as nearly as can be from below.

    Up to ``KNAPSACK_WORDS`` words the result is the best there is. Beyond that, an even share of the
    lengths is taken first, and left so that half of the documents set aside fill it up.
    """
    total = sum(int(a) * int(b) for a, b in zip(lengths, counts))
    if total <= budget:
        return counts.copy()
    aside = counts.copy()
    if total > KNAPSACK_WORDS:
        aside = np.minimum(counts, KNAPSACK_EACH)
        aside[np.cumsum(lengths * aside) > KNAPSACK_WORDS] = 0
    rest = counts - aside
    others = total - int(lengths @ aside)
    goal = min(max(budget - int(lengths @ aside) // 2, 0), others)
    taken = np.array([int(n) * goal // max(others, 1) for n in rest], np.int64)
    left = goal - sum(int(a) * int(b) for a, b in zip(lengths, taken))
    for i in range(len(lengths) - 1, -1, -1):
        more = min(int(rest[i] - taken[i]), left // int(lengths[i])) if lengths[i] else 0
        taken[i] += more
        left -= more * int(lengths[i])
    return taken + best_subset(lengths, aside, min(budget - goal + left, int(lengths @ aside)))


def mix_sources(df: DataFrame, source: str, size: str, budgets: dict, seed: int = 0) -> DataFrame:
    """``df`` with ``copies``: how often the mix takes each row, so that a source's sizes come near its budget.

    Repeated rows count one by one. Null sources are a source of their own, a
    null size counts 0. An empty table stays empty. ``df`` is read twice and
    should be a written table of small columns. An existing column ``copies``
    is replaced.
    """
    df = df.drop("copies")
    columns = df.columns
    row = F.xxhash64(F.lit(seed), *columns)
    parts = -(-df.count() // RANKED) or 1
    df = df.withColumns({"_size": F.coalesce(F.col(size), F.lit(0)).cast("long"), "_row": row}).withColumn(
        "_part", F.pmod("_row", F.lit(parts)))
    kind = df.schema[source].dataType.simpleString()

    def plan(group: pd.DataFrame) -> pd.DataFrame:
        name = group["_source"].iloc[0]
        budget = round(budgets.get(None if pd.isna(name) else name, 0.0))
        group = group.sort_values("_size", ignore_index=True)
        lengths, counts = group["_size"].to_numpy(np.int64), group["_n"].to_numpy(np.int64)
        whole = sum(int(a) * int(b) for a, b in zip(lengths, counts))
        group["_copies"] = budget // whole if whole else 0
        group["_take"] = fit_budget(lengths, counts, budget % whole if whole else 0)
        return group[["_source", "_size", "_copies", "_take"]]

    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    counted = df.groupBy(F.col(source).alias("_source"), "_size", "_part").agg(F.count("*").alias("_n"))
    quotas = counted.groupBy("_source", "_size").agg(F.sum("_n").alias("_n")).groupBy("_source").applyInPandas(
        plan, f"_source {kind}, _size long, _copies long, _take long")
    before = F.sum("_n").over(Window.partitionBy("_source", "_size").orderBy("_part")) - F.col("_n")
    own = counted.withColumn("_before", before).toDF("_s", "_l", "_p", "_n", "_before").join(quotas, same("_s", "_source") & (F.col("_l") == F.col("_size")))
    own = own.select("_s", "_l", "_p", "_copies", (F.col("_take") - F.col("_before")).alias("_more"))
    ranked = df.withColumn("_rank", F.row_number().over(Window.partitionBy(source, "_size", "_part").orderBy("_row")))
    joined = ranked.join(own, same(source, "_s") & (F.col("_size") == F.col("_l")) & (F.col("_part") == F.col("_p")))
    return joined.select(*columns, (F.col("_copies") + (F.col("_rank") <= F.col("_more")).cast("long")).alias("copies"))


def weighted_mix(df: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """doc_id, size, source_size, target and taken (words, repeats counted) of each row of ``df`` (doc_id, source, text).

    Sources in order of their code points, null last, weigh ``weights``,
    repeating. Size is the number of words, 0 for null text.
    """
    sizes = written(df.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    per_source = {r["source"]: r["words"] for r in sizes.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    ordered = dict(sorted(per_source.items(), key=lambda x: (x[0] is None, x[0] or "")))
    budgets = targets(ordered, list(weights), share)
    facts = df.sparkSession.createDataFrame(
        [(s, ordered[s], budgets[s]) for s in ordered], "_name string, source_size long, target double")
    return (
        mix_sources(sizes, "source", "size", budgets)
        .join(facts, F.col("source").eqNullSafe(F.col("_name")))
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a mix of one and a half times the corpus takes, sources weighing 3, 1, 2 in turn."""
    return weighted_mix(documents(spark, tables_dir)).drop("copies")
