"""As-of joins: for each row asked about, the last one posted by then.

A window over a whole key would sort it in one task, however long its history.
Rows are therefore dealt by key and hour. What an hour begins with, the last
row of the hours before it, is carried over from one row for each key and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def last_before(asked: DataFrame, asked_at: str, posted: DataFrame, posted_at: str, keys: list[str], tie: str, found: str) -> DataFrame:
    """``asked`` with ``found``: the row of ``posted`` with equal ``keys`` and the latest ``posted_at`` up to ``asked_at``.

    Of rows posted at one time the highest ``tie`` counts. ``found`` is a
    struct of the posted columns that are no keys, NULL where nothing was
    posted by then or ``asked_at`` is NULL. NULL keys equal NULL keys. Repeated
    rows stay.
    """
    values = [posted_at, tie, *[c for c in posted.columns if c not in (posted_at, tie, *keys)]]
    hour = lambda c: F.date_trunc("hour", F.col(c)).cast(posted.schema[posted_at].dataType).alias("_hour")
    rows = posted.where(F.col(posted_at).isNotNull()).select(*keys, hour(posted_at), F.col(posted_at).alias("_at"), F.struct(*values).alias("_found"))
    questions = asked.select(*keys, hour(asked_at), F.col(asked_at).alias("_at"), F.struct(*asked.columns).alias("_asked"))

    # One row for each key and hour: what the hour leaves behind, if anything, and whether it is asked about.
    hours = rows.select(*keys, "_hour", "_found").unionByName(questions.select(*keys, "_hour", F.lit(True).alias("_asks")), allowMissingColumns=True)
    hours = hours.groupBy(*keys, "_hour").agg(F.max("_found").alias("_found"), F.max("_asks").alias("_asks"))
    earlier = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.withColumn("_found", F.max("_found").over(earlier)).where("_asks and _found is not null").drop("_asks").withColumn("_at", F.col("_hour"))

    so_far = Window.partitionBy(*keys, "_hour").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    together = rows.unionByName(carried).unionByName(questions, allowMissingColumns=True)
    answered = together.withColumn("_found", F.when(F.col("_at").isNotNull(), F.max("_found").over(so_far))).where("_asked is not null")
    return answered.select("_asked.*", F.col("_found").alias(found))
