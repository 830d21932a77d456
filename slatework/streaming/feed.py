"""Structured Streaming jobs over the odds feed.

The feed lands as Parquet files; the stream reads them oldest first, so
quotes arrive in landing (received_at) order. Every job writes through
``foreachBatch`` into a ``ChangelogTable`` whose folders are named by batch
id, so a restart from the checkpoint replays a batch into the same folder:
no loss and no duplication.

* Latest quotes: a streaming aggregation keeps, per (game, market, line,
  book), the max of (quoted_at, quote_id, price) in the state store and
  emits only the keys a batch changed (update mode). A late quote replaces
  the kept one only if it is newer by that order.
* Price board: the changed latest quotes of a batch are priced against the
  static model probability table and replace those keys' board rows.
* Hourly counts: each batch appends the quotes whose id has not landed yet;
  counts per book and hour are an aggregation of the landed quotes. Nothing
  expires, so a quote counts once however late or often it arrives.

State of the latest-quote aggregation is one row per key; on a large feed,
run the session with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from .. import schemas as S
from ..functions import odds
from ..operators import board
from ..operators.quotes import LATEST_COLUMNS, QUOTE_KEY
from ..session import ensure_checkpoint_dir, new_work_dir
from ..sources import tables as T
from ..sources.store import append_new_by_key, read_or_empty
from .changelog import ChangelogTable

LATEST_SCHEMA = StructType([S.QUOTE[c] for c in LATEST_COLUMNS])
BOARD_SCHEMA = StructType(
    [
        *[S.QUOTE[c] for c in ("quote_id", "game_id", "market", "line", "book", "price_american", "quoted_at")],
        S.MODEL_PROB["model_version"], S.MODEL_PROB["scored_at"], S.MODEL_PROB["model_prob"],
        StructField("implied_prob", S.MODEL_PROB["model_prob"].dataType, True),
        StructField("fair_price_american", S.QUOTE["price_american"].dataType, True),
        StructField("ev_percent", S.MODEL_PROB["model_prob"].dataType, True),
        StructField("kelly_fraction", S.MODEL_PROB["model_prob"].dataType, True),
        StructField("grade", S.QUOTE["book"].dataType, True),
        StructField("priced", BooleanType(), True),
    ]
)
# What hourly counts need of a quote. The month follows from the quote and narrows the search for its id.
LANDED_KEY = ["quote_month", "quote_id"]
LANDED_SCHEMA = StructType(
    [S.QUOTE["quote_id"], S.QUOTE["book"], S.QUOTE["quoted_at"], StructField("quote_month", DateType(), True)]
)


def quote_feed(spark: SparkSession, source_dir: str, bytes_per_batch: int = 10 << 30) -> DataFrame:
    """The odds feed as a stream over ``odds_quotes*.parquet`` in ``source_dir``: files or folders of part files."""
    return (
        spark.readStream.schema(S.QUOTE)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(f"{source_dir}/odds_quotes*.parquet")
    )


def latest_updates(feed: DataFrame) -> DataFrame:
    """Streaming newest quote per key; in update mode it emits the keys a batch changed."""
    newest = F.max(F.struct("quoted_at", "quote_id", "price_american")).alias("newest")
    return feed.groupBy(*QUOTE_KEY).agg(newest).select(
        "newest.quote_id", "game_id", "market", "line", "newest.price_american", "book", "newest.quoted_at"
    )


def _start(updates: DataFrame, checkpoint: str, handle, name: str | None = None) -> StreamingQuery:
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_latest_quotes(spark: SparkSession, feed: DataFrame, work_dir: str) -> StreamingQuery:
    """Keep ``<work_dir>/latest`` current from the feed; checkpoint in ``<work_dir>/checkpoint``."""
    table = ChangelogTable(spark, f"{work_dir}/latest", QUOTE_KEY, LATEST_SCHEMA)
    return _start(latest_updates(feed), f"{work_dir}/checkpoint", lambda df, bid: table.write_batch(df, bid))


def latest_quotes_table(spark: SparkSession, work_dir: str) -> DataFrame:
    return ChangelogTable(spark, f"{work_dir}/latest", QUOTE_KEY, LATEST_SCHEMA).current()


def board_rows(changed: DataFrame, probs: DataFrame) -> DataFrame:
    """Board rows of changed quote keys, with unpriced rows for a key that has none.

    One left join: a key whose newest quote has an unusable price, or that
    no probability matches, keeps only unpriced rows, so its earlier board
    rows are replaced by nothing. The batch is read once.
    """
    matched = probs.withColumn("matched", F.lit(True))
    joined = board.join_probabilities(changed, matched, "left", carry=("matched",))
    priced = odds.valid_price("price_american") & F.col("matched").isNotNull()
    rows = board.standard_pricing(joined, keep=("matched",)).withColumn("priced", priced)
    return rows.select(*BOARD_SCHEMA.fieldNames())


def start_price_board(spark: SparkSession, feed: DataFrame, probs: DataFrame, work_dir: str) -> StreamingQuery:
    """Keep ``<work_dir>/board`` current: each batch reprices the quote keys it changed."""
    table = ChangelogTable(spark, f"{work_dir}/board", QUOTE_KEY, BOARD_SCHEMA)

    def handle(changed: DataFrame, batch_id: int) -> None:
        table.write_batch(board_rows(changed, probs), batch_id)

    return _start(latest_updates(feed), f"{work_dir}/checkpoint", handle)


def price_board_table(spark: SparkSession, work_dir: str) -> DataFrame:
    rows = ChangelogTable(spark, f"{work_dir}/board", QUOTE_KEY, BOARD_SCHEMA).current()
    return rows.where(F.col("priced")).select(*board.STANDARD_COLUMNS)


def start_hourly_counts(spark: SparkSession, feed: DataFrame, work_dir: str) -> StreamingQuery:
    """Land each distinct quote once under ``<work_dir>/landed``; a replayed batch adds only what is missing."""

    def land(batch: DataFrame, batch_id: int) -> None:
        append_new_by_key(batch.dropDuplicates(LANDED_KEY), f"{work_dir}/landed", LANDED_KEY, LANDED_SCHEMA,
                          ["quote_month"], batch.select("quote_month").distinct())

    posted = feed.where(F.col("quoted_at").isNotNull()).select(
        "quote_id", "book", "quoted_at", F.trunc(F.to_date("quoted_at"), "month").alias("quote_month"))
    return _start(posted, f"{work_dir}/checkpoint", land)


def hourly_counts_table(spark: SparkSession, work_dir: str) -> DataFrame:
    """Distinct quotes per book and hour of posting, from the landed quotes."""
    landed = read_or_empty(spark, f"{work_dir}/landed", LANDED_SCHEMA)
    return landed.groupBy("book", F.window("quoted_at", "1 hour")).agg(F.count("*").alias("n_quotes")).select(
        "book", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n_quotes")


# jobs over a folder of tables ----------------------------------------------------
def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def quotes_latest_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the landed feed into the latest-quote table; returns the table once caught up."""
    ensure_checkpoint_dir(spark)
    work = work_dir or new_work_dir(spark, "quotes_latest_stream")
    _run(start_latest_quotes(spark, quote_feed(spark, tables_dir), work))
    return latest_quotes_table(spark, work)


def price_board_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the landed feed into the price board; returns the board once caught up."""
    ensure_checkpoint_dir(spark)
    work = work_dir or new_work_dir(spark, "price_board_stream")
    probs = T.model_probs(spark, tables_dir)
    _run(start_price_board(spark, quote_feed(spark, tables_dir), probs, work))
    return price_board_table(spark, work)


def quotes_hourly_counts_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the landed feed into hourly counts per book; returns the counts once caught up."""
    ensure_checkpoint_dir(spark)
    work = work_dir or new_work_dir(spark, "quotes_hourly_counts_stream")
    _run(start_hourly_counts(spark, quote_feed(spark, tables_dir), work))
    return hourly_counts_table(spark, work)
