"""Classify documents by their own words and by what is known of their site.

A word model fitted on labelled documents gives each document's evidence.
Hosts and the paths below them are then scored by grouped aggregation: a
host's mean is shrunk towards the corpus, a path's towards its host, the more
so the fewer documents it has, by a prior whose strength follows from how much
sites differ. A document's own evidence is weighed against its path's mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents, labels, written
from .words import hash_words, split_words, text_slices

#: Labelled documents that the word model is fitted on at most, about; taken by a hash of their ids.
TRAINING_DOCUMENTS = 30_000
#: Places in the table of weights; features are hashed into it.
_BUCKETS = 1 << 20

# Letters (ASCII or any other script) make words; all else stands between them.
_NO_LETTER = np.ones(256, bool)
_NO_LETTER[65:91] = _NO_LETTER[97:123] = _NO_LETTER[128:] = False
_MARKS = [(b"!", 0.2), (b"|", 0.2), (b"#*$%&<>", 0.2), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 2.0)]


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of each distinct feature: hashed words, marks that a text has many of for its words, and many words said twice in a row."""
    words = split_words(texts, _NO_LETTER)
    whose = words.text_of_word()
    hashes = hash_words(words, fold_case=True)
    pairs = [whose * _BUCKETS + (hashes >> np.uint64(44)).astype(np.int64)]
    again = np.bincount(whose[1:][(hashes[1:] == hashes[:-1]) & (whose[1:] == whose[:-1])], minlength=len(texts))
    pairs.append(np.flatnonzero(again > 0.1 * np.maximum(words.counts, 1)) * _BUCKETS + len(_MARKS))
    bounds = np.concatenate([words.starts, [len(words.data)]])[words.first] if len(words.starts) else np.zeros(len(texts) + 1, np.int64)
    for i, (marks, share) in enumerate(_MARKS):
        seen = np.concatenate([[0], np.cumsum(np.isin(words.data, np.frombuffer(marks, np.uint8)))])
        many = np.flatnonzero((seen[bounds[1:]] - seen[bounds[:-1]]) > share * np.maximum(words.counts, 1))
        pairs.append(many * _BUCKETS + i)
    return np.divmod(np.unique(np.concatenate(pairs)), _BUCKETS)


@dataclass
class WordModel:
    """Log odds of good text: ``base``, plus the weight of each feature that is present."""

    base: float
    weights: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        whose, bucket = text_features(texts)
        return np.bincount(whose, self.weights[bucket], minlength=len(texts)).astype(np.float64)


def learn_words(df: DataFrame, text: str, good: str) -> WordModel:
    """Weigh features by the odds with which good and bad texts have them; only the telling ones are kept."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_good = np.array(batch.column(1).to_pylist(), bool)
            for first, texts in text_slices(batch.column(0)):
                own = is_good[first : first + len(texts)]
                whose, bucket = text_features(texts)
                used, at = np.unique(bucket, return_inverse=True)
                hits = np.bincount(at, own[whose], minlength=len(used)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([-1, *used]), pa.array([own.sum(), *hits]), pa.array([(~own).sum(), *(np.bincount(at, minlength=len(used)) - hits)])],
                    ["bucket", "good", "bad"])

    counts = df.select(text, good).mapInArrow(count, "bucket long, good long, bad long").groupBy("bucket").agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    counts = written(counts, "word_counts")
    n = counts.where("bucket = -1").first()
    weights = np.zeros(_BUCKETS)
    if not n or not n["good"] or not n["bad"]:
        return WordModel(0.0, weights)
    odds = F.log((F.col("good") + 0.5) / (n["good"] + 1)) - F.log((F.col("bad") + 0.5) / (n["bad"] + 1))
    telling = counts.where((F.col("bucket") >= 0) & (F.col("good") + F.col("bad") >= 5)).withColumn("weight", odds)
    # Every telling feature counts; there are at most as many as the table has places.
    telling = telling.where(F.abs("weight") > 1.5).select("bucket", "weight").toArrow()
    weights[telling["bucket"].to_numpy()] = telling["weight"].to_numpy()
    return WordModel(float(np.log(n["good"] / n["bad"])), weights)


def _shrunk(df: DataFrame, level: list[str], prior: str | None, out: str) -> DataFrame:
    """Each group's posterior mean of ``_p`` around ``prior`` (a column; the mean of all where None)."""
    groups = df.groupBy(*level).agg(
        F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"), *([F.first(prior).alias(prior)] if prior else []))
    groups = written(groups, "sites")
    mean = groups.agg((F.sum("_sum") / F.sum("_n")).alias("m")).first()["m"] or 0.5
    centre = F.col(prior) if prior else F.lit(mean)
    spread = groups.where("_n > 1").agg(
        F.sum(F.col("_n") * (F.col("_sum") / F.col("_n") - centre) ** 2).alias("between"), F.sum("_n").alias("n"), F.count("*").alias("k")).first()
    # The variance between groups beyond what chance gives groups of this size sets the prior's strength.
    chance = mean * (1 - mean) * (spread["k"] or 0) / (spread["n"] or 1)
    between = max((spread["between"] or 0.0) / (spread["n"] or 1) - chance, 1e-6)
    strength = min(max(mean * (1 - mean) / between - 1, 1.0), 1e6)
    return groups.withColumn(out, (F.col("_sum") + strength * centre) / (F.col("_n") + strength))


def score_with_sites(df: DataFrame, evidence: str, base: float, host: str, path: str) -> DataFrame:
    """``df`` with ``quality``: its ``evidence`` (log odds beyond ``base``) around the posterior mean of its path.

    A null host or path is one of its own. ``df`` is read twice and should be
    a written table of small columns. An empty table stays empty.
    """
    columns = [c for c in df.columns if c != "quality"]
    own = df.select(F.col(host).alias("_host"), F.col(path).alias("_path"), (1 / (1 + F.exp(-(F.col(evidence) + base)))).alias("_p"))
    paths = own.groupBy("_host", "_path").agg(F.sum("_p").alias("_sum"), F.count("*").alias("_n"))
    hosts = _shrunk(paths, ["_host"], None, "_host_mean").select(F.col("_host").alias("_h"), "_host_mean")
    paths = paths.join(hosts, F.col("_host").eqNullSafe(F.col("_h")))
    paths = written(_shrunk(paths, ["_host", "_path"], "_host_mean", "_mean").select("_host", "_path", "_mean"), "paths")
    held = F.least(F.greatest(F.col("_mean"), F.lit(0.01)), F.lit(0.99))
    score = F.col(evidence) + F.log(held / (1 - held))
    return df.join(paths, F.col(host).eqNullSafe(F.col("_host")) & F.col(path).eqNullSafe(F.col("_path"))).select(
        *columns, (1 / (1 + F.exp(-score))).alias("quality"))


def classify(df: DataFrame, text: str, model: WordModel, host: str, path: str) -> DataFrame:
    """``df`` without ``text``, with ``evidence``, ``quality`` (0 to 1) and ``kept`` (0.5 or more).

    Null and empty texts have no evidence and take their site's quality.
    """
    rest = [c for c in df.columns if c not in (text, "evidence", "quality", "kept")]
    shared = df.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(0)):
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, len(texts)).columns[1:], pa.array(shared.value.evidence(texts))], [*rest, "evidence"])

    schema = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in rest)
    judged = written(df.select(text, *rest).mapInArrow(judge, f"{schema}, evidence double"), "evidence")
    return score_with_sites(judged, "evidence", model.base, host, path).withColumn("kept", F.col("quality") >= 0.5)


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is good (of quality and not toxic), sites being sources and, below them, languages."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "source", "lang")
    known = labels(spark, tables_dir).where("quality is not null and toxic is not null")
    share = min(1.0, TRAINING_DOCUMENTS / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    model = learn_words(docs.join(F.broadcast(chosen), "doc_id").select("text", "good"), "text", "good")
    return classify(docs, "text", model, "source", "lang").select("doc_id", "quality", "kept", "evidence")
