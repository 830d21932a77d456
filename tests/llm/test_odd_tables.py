"""Text operators on empty tables and on tables with nulls in every column and extra columns of clashing names."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from made_up import SCHEMA, corpus
from slatework.llm import jaccard_join, language, mixing, packing, quality_rules, sharding, substring_dedup
from slatework.llm.language import language_model

EXTRA = ["doc", "hash", "part", "shard", "slot", "n_words", "size", "score", "quality", "votes", "words", "n"]


def _packed(df):
    return packing.packed_texts(df, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


OPERATORS = {
    "shards": lambda df: sharding.assign_shards(df, "doc_id", 5),
    "links": lambda df: jaccard_join.link_texts(df, "doc_id", "text"),
    "languages": lambda df: language.label_languages(df, "text", language_model(df)),
    "quality": lambda df: quality_rules.judge_quality(df, "text"),
    "repeats": lambda df: substring_dedup.remove_repeats(df, "doc_id", "text"),
    "mix": mixing.weighted_mix,
    "packing": _packed,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_tables(spark, name):
    rows = spark.createDataFrame([*corpus(), (None, None, None, None, None), (None, "no id here", None, None, None)], SCHEMA)
    rows = rows.select("*", *[F.lit("old").alias(c) for c in EXTRA])
    found, expected = OPERATORS[name](rows).count(), rows.count()
    if name == "links":
        expected -= 2  # rows without an id take no part
    assert found >= expected if name == "packing" else found == expected
    assert OPERATORS[name](rows.limit(0)).count() == 0
