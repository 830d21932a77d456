"""Parquet tables and CSV exports under one store folder.

Layout under ``root``::

    picks/season=<s>/batch=<b>/  picks table; a batch is one append or one run
    runs/bucket=<b>/         runs table, one row per run_id, hash-bucketed
    exports/run=<run_id>/    one headed CSV file per run, export column order

Plain Parquet has no MERGE, so the runs upsert rewrites only the hash
buckets that hold incoming run ids (dynamic partition overwrite) from a
checkpointed merge, which also cuts the read of the table being replaced.
Every read passes an explicit schema: ids such as '001' stay text and
partition columns keep their types.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from .. import schemas as S
from ..functions.timefmt import iso_utc
from ..session import ensure_checkpoint_dir, literal_frame

# Hash buckets of the runs table; an upsert rewrites only the buckets it touches.
RUN_BUCKETS = 16

# CSV dialect of the exports: RFC 4180 quoting (a quote inside a field is
# doubled), spaces kept as they are, NULL as an empty unquoted field.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}

# A reader's nullValue also turns equal texts into NULL, empty ones included; no field holds this one.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}

PICK_FILES = StructType([*S.PICK.fields, StructField("batch", StringType(), True)])
EXPORT_SCHEMA = StructType(
    [StructField(c, StringType() if c == "ts_created" else S.PICK[c].dataType, True) for c in S.PICK_EXPORT_COLUMNS]
)


# What a partitioned write names the folder of a null or empty value, and the characters it writes as %XX.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def local_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as a folder of the mounted file system, or None when it lies elsewhere."""
    scheme = urlsplit(path).scheme
    if not scheme:
        default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
        return path if default.startswith("file:") else None
    return unquote(urlsplit(path).path) if scheme == "file" else None


def write_run_files(rows: Iterable[Row], folder: str) -> None:
    """One headed CSV file for each run of ``rows`` (run, line), which are in order of run; a task run again replaces its files."""
    for run, lines in groupby(rows, itemgetter("run")):
        run_folder = f"{folder}/run=" + ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", run)
        os.makedirs(run_folder, exist_ok=True)
        unfinished = f"{run_folder}/.{uuid.uuid4().hex}"
        with open(unfinished, "w", encoding="utf-8", newline="") as file:
            file.write(",".join(S.PICK_EXPORT_COLUMNS) + "\n")
            file.writelines(row["line"] + "\n" for row in lines)
        os.replace(unfinished, f"{run_folder}/picks.csv")


def read_run_files(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """The picks in the CSV files of the run folders that ``batches`` name, gathered to batches of some size."""
    types = {"string": pa.string(), "int": pa.int32(), "double": pa.float64()}
    convert = csv.ConvertOptions(
        column_types={f.name: types[f.dataType.simpleString()] for f in EXPORT_SCHEMA}, include_columns=S.PICK_EXPORT_COLUMNS,
        null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False)
    held, rows = [], 0
    for batch in batches:
        for run in batch.column(0).to_pylist():
            for name in os.listdir(f"{folder}/{run}"):
                if name.startswith((".", "_")) or not name.endswith(".csv"):
                    continue
                with csv.open_csv(f"{folder}/{run}/{name}", csv.ReadOptions(use_threads=False), csv.ParseOptions(newlines_in_values=True), convert) as picks:
                    for part in picks:
                        held.append(part)
                        rows += part.num_rows
                        if rows >= 10_000:
                            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                            held, rows = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet table, or an empty frame of its schema when it was never written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return literal_frame(spark, [], schema)
        raise


def create_if_absent(spark: SparkSession, path: str, schema: StructType, partition_by: list[str] | None = None) -> None:
    """Write an empty table with the schema when nothing exists at ``path``."""
    try:
        spark.read.schema(schema).parquet(path).limit(0).collect()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        writer = literal_frame(spark, [], schema).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)


class PickStore:
    """The picks table, the runs table and per-run CSV exports under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.picks_path = f"{self.root}/picks"
        self.runs_path = f"{self.root}/runs"
        self.exports_path = f"{self.root}/exports"

    # picks ---------------------------------------------------------------
    def read_picks(self, run_ids: Iterable[str] | None = None) -> DataFrame:
        """The stored picks in table column order; with ``run_ids`` those of whole runs, read from these runs' folders alone."""
        picks = read_or_empty(self.spark, self.picks_path, PICK_FILES)
        if run_ids is not None:
            picks = picks.where(F.col("batch").isin([f"run-{run_id}" for run_id in run_ids]))
        return picks.select(*S.PICK_COLUMNS)

    def create_picks(self) -> None:
        create_if_absent(self.spark, self.picks_path, PICK_FILES, ["season", "batch"])

    def append_picks(self, picks: DataFrame) -> int:
        """Append every row, repeats included; returns the rows written."""
        return self._write_picks(picks, F.lit(uuid.uuid4().hex))

    def replace_run_picks(self, picks: DataFrame) -> int:
        """Store the picks of whole runs, each in a folder of its own; returns the rows written.

        Storing a run again replaces its folder, so what a stopped attempt left behind never counts.
        """
        return self._write_picks(picks, F.concat(F.lit("run-"), F.col("run_id")))

    def _write_picks(self, picks: DataFrame, batch: Column) -> int:
        self.create_picks()
        # Observed on the write itself, so the count costs no second scan.
        observed = Observation("written_picks")
        rows = picks.select(*[F.col(f.name).cast(f.dataType) for f in S.PICK], batch.alias("batch")).observe(
            observed, F.count(F.lit(1)).alias("rows")
        )
        (
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("season", "batch").parquet(self.picks_path)
        )
        return int(observed.get["rows"])

    # runs ----------------------------------------------------------------
    def _runs_schema(self) -> StructType:
        return StructType([*S.RUN.fields, StructField("bucket", IntegerType(), True)])

    def read_runs(self) -> DataFrame:
        return read_or_empty(self.spark, self.runs_path, self._runs_schema()).select(*S.RUN_COLUMNS)

    def upsert_runs(self, runs: DataFrame) -> None:
        """Insert runs, replacing stored rows with the same run_id and keeping all others.

        ``runs`` must hold one row per run_id. Only the buckets of incoming
        run ids are read, merged and rewritten; the merge is checkpointed to
        the shared checkpoint folder first, so the rewrite never reads the
        files it replaces and survives the loss of an executor.
        """
        ensure_checkpoint_dir(self.spark)
        bucket = F.pmod(F.xxhash64("run_id"), F.lit(RUN_BUCKETS)).cast("int")
        incoming = runs.select(*[F.col(f.name).cast(f.dataType) for f in S.RUN]).withColumn("bucket", bucket)
        stored = read_or_empty(self.spark, self.runs_path, self._runs_schema())
        touched = incoming.select("bucket").distinct()
        kept = stored.join(F.broadcast(touched), "bucket", "left_semi").join(
            incoming.select("run_id"), "run_id", "left_anti"
        )
        merged = kept.select(*incoming.columns).unionByName(incoming).checkpoint(eager=True)
        (
            merged.repartition("bucket", "run_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(self.runs_path)
        )

    # exports -------------------------------------------------------------
    def _writers(self) -> int:
        return max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), self.spark.sparkContext.defaultParallelism)

    def export_csv(self, picks: DataFrame) -> None:
        """Write each run's picks to its own headed CSV file, in export column order.

        Rows are grouped by run so that each run lands in one file under
        ``exports/run=<run_id>/``; a run is one slate's picks. Exporting a run
        again replaces its file and leaves other runs alone. The number of
        writer tasks is fixed rather than left to adaptive coalescing, which
        would pack a small but many-run export into one task writing every
        file in turn.

        The first export to a mounted folder has nothing to replace, and may
        hold very many runs: its tasks write the files in place, which spares
        several calls and a move for each file.
        """
        out = picks.select(
            *[iso_utc(c).alias(c) if c == "ts_created" else F.col(c) for c in S.PICK_EXPORT_COLUMNS]
        ).withColumn("run", F.col("run_id"))
        spark = picks.sparkSession
        writers = self._writers()
        folder = local_folder(spark, self.exports_path)
        if folder and not os.path.exists(folder):
            os.makedirs(folder)
            run = F.when(F.col("run") != "", F.col("run")).otherwise(NO_VALUE).alias("run")
            lines = out.select(run, F.to_csv(F.struct(*S.PICK_EXPORT_COLUMNS), CSV_OPTIONS).alias("line"))
            lines.repartition(writers, "run").sortWithinPartitions("run").foreachPartition(lambda rows: write_run_files(rows, folder))
            return
        (
            out.repartition(writers, "run")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run")
            .options(**CSV_OPTIONS)
            .csv(self.exports_path)
        )

    def read_exports(self) -> DataFrame:
        """All exported CSV files parsed back, in export column order.

        Each file carries its run id as a column, so the folders are read
        without partition discovery. In a mounted folder the tasks look up the
        files of their runs themselves; listing each one first takes longer.
        """
        schema = EXPORT_SCHEMA
        folder = local_folder(self.spark, self.exports_path)
        runs = [(name,) for name in os.listdir(folder) if name.startswith("run=")] if folder and os.path.isdir(folder) else []
        if runs:
            named = self.spark.createDataFrame(runs, "run string").repartition(self._writers())
            return named.mapInArrow(lambda batches: read_run_files(batches, folder), schema)
        try:
            df = (
                self.spark.read.schema(schema)
                .options(**CSV_READ_OPTIONS)
                .option("multiLine", "true")
                .option("recursiveFileLookup", "true")
                .option("pathGlobFilter", "*.csv")
                .csv(self.exports_path)
            )
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                raise
            df = literal_frame(self.spark, [], schema)
        return df.select(*S.PICK_EXPORT_COLUMNS)


def new_by_key(df: DataFrame, path: str, key: list[str], schema: StructType,
               partition_by: list[str] | None = None, touched: DataFrame | None = None) -> DataFrame:
    """The rows of ``df`` whose key the table at ``path`` does not hold yet.

    Only the key columns of the stored table are read, and with
    ``partition_by`` (whose values the key determines) only partitions the
    batch touches: ``touched`` where given, else those of ``df``.
    """
    stored = read_or_empty(df.sparkSession, path, schema)
    if partition_by:
        # One row per partition value, so the list is broadcast and prunes the stored scan.
        touched = touched if touched is not None else df.select(*partition_by).distinct()
        stored = stored.join(F.broadcast(touched), partition_by, "left_semi")
    return df.join(stored.select(*key), key, "left_anti").select(*schema.fieldNames())


def append_new_by_key(df: DataFrame, path: str, key: list[str], schema: StructType,
                      partition_by: list[str] | None = None, touched: DataFrame | None = None) -> None:
    """Append what ``new_by_key`` finds; the same batch again, or one resumed after a stop, adds nothing twice.

    With ``partition_by``, rows are range-partitioned by the partition
    columns and key first, so each task writes a few partition folders and
    a large partition is still split over several tasks.
    """
    fresh = new_by_key(df, path, key, schema, partition_by, touched)
    if not partition_by:
        fresh.write.mode("append").parquet(path)
        return
    order = [*partition_by, *[k for k in key if k not in partition_by]]
    fresh.repartitionByRange(*order).write.mode("append").partitionBy(*partition_by).parquet(path)
