"""Feed streams over several landed files, stopped and restarted from their checkpoint."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

from compare import spark_rows
from slatework.operators import board, quotes
from slatework.sources.tables import model_probs, odds_quotes
from slatework.streaming import feed


def land_in_parts(spark, tables, landing, parts):
    """Split the feed by arrival order into ``parts`` files under ``landing``, oldest first."""
    q = odds_quotes(spark, tables)
    ranked = q.withColumn("part", F.ntile(parts).over(Window.orderBy("received_at", "quote_id")))
    for i in range(1, parts + 1):
        ranked.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(f"{landing}/tmp{i}")
    return q


def move_part(landing, i):
    import glob
    import os
    import time

    src = glob.glob(f"{landing}/tmp{i}/*.parquet")[0]
    os.rename(src, f"{landing}/odds_quotes_{i:03d}.parquet")
    time.sleep(0.05)


def test_latest_board_and_hourly_survive_a_restart(spark, tmp_path, tables_root):
    tables = f"{tables_root}/odd"
    landing = str(tmp_path / "landing")
    work = {k: str(tmp_path / k) for k in ("latest", "board", "hourly")}
    all_quotes = land_in_parts(spark, tables, landing, 4)
    probs = model_probs(spark, tables)

    def run_all():
        for name, start in (
            ("latest", lambda f: feed.start_latest_quotes(spark, f, work["latest"])),
            ("board", lambda f: feed.start_price_board(spark, f, probs, work["board"])),
            ("hourly", lambda f: feed.start_hourly_counts(spark, f, work["hourly"])),
        ):
            query = start(feed.quote_feed(spark, landing))
            query.awaitTermination()
            assert query.exception() is None, name

    move_part(landing, 1)
    move_part(landing, 2)
    run_all()
    move_part(landing, 3)
    move_part(landing, 4)
    run_all()
    run_all()

    latest = quotes.latest_quotes(all_quotes)
    assert spark_rows(feed.latest_quotes_table(spark, work["latest"]))[1] == spark_rows(latest)[1]
    expected_board = board.price_board(latest, probs)
    assert spark_rows(feed.price_board_table(spark, work["board"]))[1] == spark_rows(expected_board)[1]
    expected_hourly = (
        all_quotes.groupBy("book", F.window("quoted_at", "1 hour"))
        .agg(F.count_distinct("quote_id").alias("n_quotes"))
        .select("book", "window.start", "window.end", "n_quotes")
    )
    assert spark_rows(feed.hourly_counts_table(spark, work["hourly"]))[1] == spark_rows(expected_hourly)[1]


def test_a_folder_of_part_files_and_a_late_file_count_whole(spark, tmp_path, tables_root):
    tables = f"{tables_root}/sf0.001"
    landing, work = str(tmp_path / "landing"), str(tmp_path / "hourly")
    quotes_in = odds_quotes(spark, tables)
    months = quotes_in.withColumn("part", F.ntile(5).over(Window.orderBy("received_at", "quote_id")))
    # The second-oldest part arrives last, after the others were streamed.
    for late in (False, True):
        rows = months.where((F.col("part") == 2) == F.lit(late)).drop("part")
        rows.repartition(3).write.mode("append").parquet(f"{landing}/odds_quotes.parquet")
        query = feed.start_hourly_counts(spark, feed.quote_feed(spark, landing), work)
        query.awaitTermination()
        assert query.exception() is None
    counted = feed.hourly_counts_table(spark, work).agg(F.sum("n_quotes")).first()[0]
    assert counted == quotes_in.where("quoted_at is not null").select("quote_id").distinct().count()
    latest = feed.quotes_latest_stream(spark, landing)
    assert spark_rows(latest)[1] == spark_rows(quotes.latest_quotes(quotes_in))[1]


def test_a_table_keeps_the_rows_of_the_latest_batch(spark, tmp_path):
    from slatework.streaming.changelog import ChangelogTable

    schema = StructType([StructField("k", StringType()), StructField("v", LongType())])
    table = ChangelogTable(spark, str(tmp_path / "t"), ["k"], schema)
    table.write_batch(spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], schema), 0)
    for _ in range(2):  # a batch that is written again replaces itself
        table.write_batch(spark.createDataFrame([("a", 2), ("a", 3)], schema), 1)
    assert sorted(((r.k, r.v) for r in table.current().collect()), key=str) == [("a", 2), ("a", 3), ("b", 1), (None, 1)]
