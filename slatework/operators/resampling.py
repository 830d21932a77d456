"""How far a season's return on stakes could differ by chance alone: games drawn anew, with replacement.

Games are dealt into parts, so that no task holds a whole season. How many of a
season's draws fall to each part is drawn first, alike in every task; each part
then draws that many of its own games. Together that is one draw over the season.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts of a season, at least; a larger one gets twice as many until each has about ``PART_GAMES`` games.
PARTS = 8
PART_GAMES = 50_000
#: Games are counted in this many cells, of which each part takes as many; so there are no more parts.
CELLS = 1024
#: Seasons drawn anew. The share of them below their 5% quantile is off by 0.35% (standard error).
REPEATS = 4000
#: Draws that a task holds at once, about.
BLOCK_DRAWS = 1_000_000


def _draw_part(games: pd.DataFrame, dealt: pd.DataFrame) -> pd.DataFrame:
    """The stakes and profit that one part adds to each repeat of its season; ``dealt`` has one row, with the games of each cell."""
    if games.empty:
        return pd.DataFrame({"season": [], "repeat": [], "staked": [], "profit": []})
    games = games.sort_values("game_id")
    season, part, parts = (int(dealt[c].iloc[0]) for c in ("_season", "_part", "_parts"))
    sizes = np.bincount(dealt["_cell"].iloc[0] % parts, dealt["n"].iloc[0], parts)
    shares = np.random.default_rng([season % 2**32, 0]).multinomial(int(sizes.sum()), sizes / sizes.sum(), REPEATS)[:, part]
    draw = np.random.default_rng([season % 2**32, part + 1])
    staked, profit = games["staked"].to_numpy(float), games["profit"].to_numpy(float)
    sums = []
    for counts in np.array_split(shares, min(REPEATS, 1 + int(shares.sum()) // BLOCK_DRAWS)):
        picked, repeat = draw.integers(0, len(games), counts.sum()), np.repeat(np.arange(len(counts)), counts)
        sums.append([np.bincount(repeat, values[picked], len(counts)) for values in (staked, profit)])
    staked, profit = np.concatenate(sums, axis=1)
    return pd.DataFrame({"season": season, "repeat": np.arange(REPEATS), "staked": staked, "profit": profit})


def return_by_chance(games: DataFrame) -> DataFrame:
    """Each season's return on stakes, and its 5% and 95% quantiles (``low``, ``high``) over seasons drawn anew from its games.

    ``games`` has one row for each season and game_id, with ``staked`` above 0 and ``profit``.
    The same games give the same bounds on every run.
    """
    cell = F.pmod(F.xxhash64("game_id"), F.lit(CELLS)).alias("_cell")
    cells = games.groupBy("season", cell).agg(F.count("*").alias("n"), F.sum("staked").alias("staked"), F.sum("profit").alias("profit"))
    seasons = cells.groupBy("season").agg(
        F.sum("n").alias("n_games"), F.sum("staked").alias("staked"), F.sum("profit").alias("profit"),
        F.collect_list(F.struct("_cell", "n")).alias("_cells"))
    doubled = F.ceil(F.log2(F.col("n_games") / (PARTS * PART_GAMES)))
    parts = F.least(F.greatest(F.lit(PARTS) * F.pow(F.lit(2), doubled), F.lit(PARTS)), F.lit(CELLS)).cast("int")
    seasons = seasons.withColumn("_parts", parts)
    dealt = games.join(F.broadcast(seasons.select("season", "_parts")), "season").select(
        "season", "game_id", "staked", "profit", F.pmod(cell, F.col("_parts")).cast("int").alias("_part"))
    asked = seasons.select(
        F.col("season").alias("_season"), "_parts", "_cells._cell", "_cells.n", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))
    drawn = dealt.groupBy("season", "_part").cogroup(asked.groupBy("_season", "_part")).applyInPandas(
        _draw_part, "season int, repeat int, staked double, profit double")
    returns = drawn.groupBy("season", "repeat").agg((F.sum("profit") / F.sum("staked")).alias("_roi"))
    # As many returns for each season as there are repeats.
    ranked = returns.groupBy("season").agg(F.sort_array(F.collect_list("_roi")).alias("_r"))
    return seasons.join(ranked, "season").select(
        "season", "n_games", "staked", "profit", (F.col("profit") / F.col("staked")).alias("roi"),
        F.col("_r")[REPEATS * 5 // 100 - 1].alias("low"), F.col("_r")[REPEATS * 95 // 100 - 1].alias("high"))
