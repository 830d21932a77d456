"""Prepare a corpus for training: from raw documents to packed token sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written and read again as the next stage's ``docs``. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatework.llm.jaccard_join import link_texts
from slatework.llm.language import UNDETERMINED, label_languages, language_model
from slatework.llm.mixing import weighted_mix
from slatework.llm.packing import packed_texts
from slatework.llm.substring_dedup import remove_repeats
from slatework.llm.tables import documents, written


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without text in any language; a missing language is filled in."""
    labelled = label_languages(docs, "text", language_model(docs)).where(F.col("lang_pred") != UNDETERMINED)
    return labelled.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first document, by id, of each group of near copies."""
    others = link_texts(docs, "doc_id", "text").where("doc <> component_id").select(F.col("doc").alias("doc_id"))
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that occurred before, in order of doc_id, so one copy of each stays; documents of nothing else go."""
    cut = remove_repeats(docs, "doc_id", "text", keep_first=True).where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents until each source has its share; rows with one id are taken equally often."""
    copies = weighted_mix(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").cast("int").alias("_copies"))
    taken = docs.join(copies.where("_copies > 0"), F.col("doc_id").eqNullSafe(F.col("_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return packed_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order, applied to the ``documents`` table."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
