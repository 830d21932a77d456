"""Corpus tables and the written intermediate results of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_work_dir
from ..sources.tables import table_path

#: Columns of the ``documents`` table.
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality int, toxic int"
CONVERSATIONS = "conv_id bigint, turn bigint, role string, text string"

#: Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS).parquet(table_path(tables_dir, "documents"))


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(LABELS).parquet(table_path(tables_dir, "labels"))


def conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(CONVERSATIONS).parquet(table_path(tables_dir, "conversations"))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared work folder and read back.

    Cuts the lineage: what follows reads files that outlive any executor, and
    an expensive step runs once however often its result is used.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
