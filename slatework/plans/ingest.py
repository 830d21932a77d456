"""Landing jobs: schedule CSV files and the odds feed into validated tables.

Both split a batch into good rows, appended to a clean table, and bad rows,
appended with their violations to a quarantine table. Both are idempotent:
a row whose key is already stored is not appended again, so a rerun or a
restart after a stop adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from .. import schemas as S
from ..functions.rules import game_rules, quote_rules
from ..operators.validation import with_violations
from ..sources.schedule_csv import parse_schedule_lines
from ..sources.store import append_new_by_key, read_or_empty

LANDED_GAME = StructType(
    [*S.GAME.fields, StructField("file_name", S.SCHEDULE_LINE["file_name"].dataType, True),
     StructField("line_no", IntegerType(), True)]
)
QUARANTINED_GAME = StructType([*LANDED_GAME.fields, StructField("violations", S.VIOLATIONS, True)])
LINE_KEY = ["file_name", "line_no"]

STORED_QUOTE = StructType([*S.QUOTE.fields, StructField("quote_month", DateType(), True)])
QUARANTINED_QUOTE = StructType([*S.QUOTE.fields, StructField("violations", S.VIOLATIONS, True)])
# Quote history is partitioned by posting month; the month is a function of
# the quote, so it also narrows the anti-join against stored ids.
QUOTE_KEY = ["quote_month", "quote_id"]


class ScheduleLanding:
    """Master schedule and quarantine tables for landed schedule files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.master_path = f"{self.root}/schedule_master"
        self.quarantine_path = f"{self.root}/schedule_quarantine"

    def ingest(self, lines: DataFrame) -> None:
        """Parse, type and validate the lines; append good and bad rows to their tables."""
        checked = with_violations(parse_schedule_lines(lines), game_rules())
        good = checked.where(F.size("violations") == 0).drop("violations")
        bad = checked.where(F.size("violations") > 0)
        append_new_by_key(good, self.master_path, LINE_KEY, LANDED_GAME, partition_by=["season"])
        append_new_by_key(bad, self.quarantine_path, LINE_KEY, QUARANTINED_GAME)

    def master(self) -> DataFrame:
        return read_or_empty(self.spark, self.master_path, LANDED_GAME).select(*LANDED_GAME.fieldNames())

    def quarantine(self) -> DataFrame:
        return read_or_empty(self.spark, self.quarantine_path, QUARANTINED_GAME).select(
            *QUARANTINED_GAME.fieldNames()
        )

    def landed(self) -> DataFrame:
        """Every landed line: clean rows with an empty violations list, then quarantined rows."""
        clean = self.master().withColumn("violations", F.array().cast(S.VIOLATIONS))
        return clean.unionByName(self.quarantine())


class QuoteLanding:
    """Quote history and quarantine tables for the odds feed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.history_path = f"{self.root}/quote_history"
        self.quarantine_path = f"{self.root}/quote_quarantine"

    def ingest(self, quotes: DataFrame) -> None:
        """Validate, drop re-deliveries, append valid quotes and quarantine invalid ones.

        Re-deliveries are identical rows, so they are valid or invalid
        together. They are dropped by the key of the history, so the search
        for stored ids needs no exchange of the feed beyond that.
        """
        month = F.trunc(F.to_date("quoted_at"), "month").alias("quote_month")
        checked = with_violations(quotes, quote_rules()).select("*", month)
        good, bad = checked.where(F.size("violations") == 0), checked.where(F.size("violations") > 0)
        append_new_by_key(good.drop("violations").dropDuplicates(QUOTE_KEY), self.history_path, QUOTE_KEY, STORED_QUOTE,
                          ["quote_month"], good.select("quote_month").distinct())
        append_new_by_key(bad.dropDuplicates(["quote_id"]), self.quarantine_path, ["quote_id"], QUARANTINED_QUOTE)

    def history(self) -> DataFrame:
        return read_or_empty(self.spark, self.history_path, STORED_QUOTE).select(*S.QUOTE_COLUMNS)

    def quarantine(self) -> DataFrame:
        return read_or_empty(self.spark, self.quarantine_path, QUARANTINED_QUOTE).select(
            *QUARANTINED_QUOTE.fieldNames()
        )

    def landed(self) -> DataFrame:
        """Every landed quote once: history rows with empty violations, then quarantined rows."""
        clean = self.history().withColumn("violations", F.array().cast(S.VIOLATIONS))
        return clean.unionByName(self.quarantine())
