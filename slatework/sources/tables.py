"""Typed readers for the Parquet tables a job starts from.

Tables live as ``<tables_dir>/<name>.parquet``. Every read passes the
table's explicit schema, so a column binds by name and keeps its declared
type whatever the file footer says, and Catalyst prunes the scan to the
columns a job uses and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .. import schemas as S


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one named table with its declared schema."""
    if schema is None:
        try:
            schema = S.TABLES[name]
        except KeyError:
            raise ValueError(f"unknown table {name!r}; known: {sorted(S.TABLES)}") from None
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "schedule")


def schedule_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "schedule_files")


def odds_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "odds_quotes")


def model_probs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_probs")


def run_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_manifests")


def pick_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pick_log")


def slate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "slate_requests")


def side_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "side_quotes")


def game_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "game_results")
