"""Line moves: which books change their line first, and which follow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def line_moves(quotes: DataFrame) -> DataFrame:
    """Spread and total quotes whose line differs from their book's quote before: game_id, market, book, quoted_at and ``up``.

    Repeated deliveries count once. Quotes are put in order hour by hour, so a game with a
    large share of the feed isn't sorted in one task; each hour starts with the line that the hours before it left.
    """
    key = ["game_id", "market", "book"]
    posted = quotes.select(
        "game_id", *[F.lower(F.trim(c)).alias(c) for c in ("market", "book")], "quoted_at", "quote_id", "line",
        F.date_trunc("hour", "quoted_at").alias("_hour")).where("market in ('ats', 'ou') and line is not null and not isnan(line)").distinct()
    left = posted.groupBy(*key, "_hour").agg(F.max(F.struct("quoted_at", "quote_id", "line")).alias("_last"))
    left = left.select(*key, "_hour", F.lag("_last.line").over(Window.partitionBy(*key).orderBy("_hour")).alias("_left"))
    before = F.lag("line").over(Window.partitionBy(*key, "_hour").orderBy("quoted_at", "quote_id"))
    rows = posted.join(left, [*key, "_hour"]).withColumn("_before", F.coalesce(before, "_left"))
    return rows.where("line <> _before").select(*key, "quoted_at", (F.col("line") > F.col("_before")).alias("up"))


def followers(moves: DataFrame, seconds: int = 600) -> DataFrame:
    """For each ordered pair of books with moves: how many of the leader's moves the follower repeated within ``seconds``, and how soon.

    A move is repeated by a later one of the same game, market and direction. Moves meet only
    within a stretch of that length and the next, so the work is spread over time as well as games.
    """
    where = ["game_id", "market", "up", "_stretch"]
    # Moves of one book at one moment are followed alike, so they are looked up once.
    moments = moves.groupBy("game_id", "market", "up", "book", F.unix_micros(F.col("quoted_at").cast("timestamp")).alias("_at")).agg(F.count("*").alias("_n"))
    stretch = F.floor(F.col("_at") / (seconds * 1_000_000))
    first = moments.withColumnRenamed("book", "leader").withColumn("_stretch", F.explode(F.array(stretch, stretch + 1)))
    later = moments.select("game_id", "market", "up", F.col("book").alias("follower"), F.col("_at").alias("_then"), stretch.alias("_stretch"))
    delay = F.col("_then") - F.col("_at")
    met = first.join(later, where).where((F.col("leader") != F.col("follower")) & (delay > 0) & (delay <= seconds * 1_000_000))
    soonest = met.groupBy("game_id", "market", "up", "leader", "_at", "_n", "follower").agg(F.min(delay).alias("_delay"))
    found = soonest.groupBy("leader", "follower").agg(
        F.sum("_n").alias("n_followed"), (F.sum(F.col("_n") * F.col("_delay")) / F.sum("_n") / 1e6).alias("mean_delay_seconds"))
    # One row for each book from here on.
    books = moves.groupBy(F.col("book").alias("leader")).agg(F.count("*").alias("n_moves"))
    pairs = books.withColumn("_all", F.collect_set("leader").over(Window.partitionBy(F.lit(1))))
    pairs = pairs.withColumn("follower", F.explode("_all")).where("leader <> follower")
    followed = F.coalesce("n_followed", F.lit(0).cast("long"))
    return pairs.join(found, ["leader", "follower"], "left").select(
        "leader", "follower", "n_moves", followed.alias("n_followed"), (followed / F.col("n_moves")).alias("follow_rate"), "mean_delay_seconds")
