"""Correct model probabilities by what happened, so that a higher original never gets a lower correction.

The correction is the isotonic regression of outcomes on probabilities. Neighbours out
of order are pooled into blocks, first within each hundredth of probability and then
over all blocks left; the order of pooling doesn't change the result, so no task sees all outcomes.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import odds

MODEL = ["model_version", "market"]


def _pool(blocks: pd.DataFrame) -> pd.DataFrame:
    """Pool neighbouring blocks (first probability, outcomes, wins) until their win rates rise."""
    pooled: list[list] = []
    for start, n, won in blocks.sort_values("start")[["start", "n", "won"]].itertuples(index=False):
        while pooled and pooled[-1][2] * n >= won * pooled[-1][1]:
            start, n, won = pooled[-1][0], pooled[-1][1] + n, pooled.pop()[2] + won
        pooled.append([start, n, won])
    return pd.DataFrame(pooled, columns=["start", "n", "won"]).assign(**{c: blocks[c].iloc[0] for c in MODEL})


def win_rate_steps(outcomes: DataFrame) -> DataFrame:
    """``steps`` (start, rate) in rising order for each model version and market, from rows with ``model_prob`` and ``won`` (0 or 1)."""
    blocks = outcomes.groupBy(*MODEL, F.col("model_prob").alias("start")).agg(
        F.count("*").alias("n"), F.sum(F.col("won").cast("long")).alias("won"))
    schema = "start double, n long, won long, model_version string, market string"
    blocks = blocks.withColumn("_band", F.floor(F.col("start") * 100)).groupBy(*MODEL, "_band").applyInPandas(_pool, schema)
    steps = F.sort_array(F.collect_list(F.struct("start", (F.col("won") / F.col("n")).alias("rate")))).alias("steps")
    return blocks.groupBy(*MODEL).applyInPandas(_pool, schema).groupBy(*MODEL).agg(steps)


def corrected(prob: Column, steps: Column) -> Column:
    """The rate of the last step that starts by ``prob``, of the first step below it; from 0.02 to 0.98."""
    reached = F.filter(steps, lambda s: s["start"] <= prob)
    return odds.clamp_probability(F.coalesce(F.try_element_at(reached, F.lit(-1))["rate"], steps[0]["rate"]))
