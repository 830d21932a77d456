"""Join texts whose sets of word shingles are alike, with a count-vector R-tree.

A text's shingles are hashed into groups, and its counts by group are a point.
Two texts share at most the sum of their smaller coordinates, so an R-tree over
the points rules out most pairs; the rest are compared shingle by shingle.

Points of unrelated long texts lie close together, so one tree over a corpus
would rule out little. Texts are therefore first gathered by min-hash bands:
texts that are alike to 0.8 share a band with a probability beyond 1 - 1e-7.
Each gathering is then searched by a tree. Equal sets are one text throughout.
A gathering too large for one task is searched in parts: all parts hold a few
common texts, which tie near copies together. Texts that these do not tie in are
then compared with every part if they are few, and else, as where a passage and
not near copies holds the gathering together, with the texts of their bands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .tables import documents, written
from .words import hash_runs, hash_spans, hash_words, mix, split_words, text_slices

SHINGLE_WORDS = 5
#: Texts are linked when their shared shingles are at least this percentage of all their shingles.
PERCENT = 80
BANDS, BAND_ROWS = 32, 4
#: Coordinates of a point.
GROUPS = 32
#: Texts, and shingles of all its texts, that one task searches; a larger gathering is split.
PART_TEXTS, PART_SHINGLES = 10_000, 4_000_000
#: Texts of a split gathering that stand in each of its parts.
COMMON = 16
#: Bits of the filter that keeps texts without a possible partner out of the exchange (8 MB).
FILTER_BITS = 1 << 26
_LEAF = 32
_FACTORS = np.random.default_rng(7).integers(1, 2**63, BANDS * BAND_ROWS, dtype=np.uint64) | np.uint64(1)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of a slice of texts, and where each text's begin (one more at the end).

    Words are lower-cased (A-Z). A text of fewer words than a shingle has is one shingle.
    """
    words = split_words(texts)
    hashes = hash_words(words, fold_case=True)
    out, used = np.zeros(len(hashes), np.uint64), np.zeros(len(hashes) + 1, bool)
    runs = hash_runs(hashes, SHINGLE_WORDS)
    out[: len(runs)] = runs
    used[:-1] = np.repeat(words.first[1:], words.counts) - np.arange(len(hashes)) >= SHINGLE_WORDS
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    out[words.first[short]] = hash_spans(hashes, words.first[short], words.first[short + 1])
    used[words.first[short]] = True
    return out[used[:-1]], np.concatenate([[0], np.cumsum(used)])[words.first]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc, n_shingles, a hash of the whole set, and the min-hash bands of each text with words."""
    for batch in batches:
        for first, texts in text_slices(batch.column(1)):
            values, bounds = shingles(texts)
            sets = [np.unique(values[a:b]) for a, b in zip(bounds, bounds[1:])]
            sizes = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(sizes)
            bands = np.zeros((len(full), BANDS), np.uint64)
            whole = np.zeros(len(texts), np.uint64)
            if len(full):
                values, starts = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                whole[full] = mix(np.add.reduceat(mix(values), starts) + sizes[full].astype(np.uint64))
                for i, factor in enumerate(_FACTORS):
                    least = np.minimum.reduceat(values * factor, starts)
                    bands[:, i // BAND_ROWS] = mix(bands[:, i // BAND_ROWS] * np.uint64(31) + least + np.uint64(i))
            ends = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(texts)), pa.array(sizes), pa.array(whole.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.reshape(-1).view(np.int64)))],
                ["doc", "n_shingles", "set", "bands"])


def _shingles_of(df: DataFrame, chosen: DataFrame) -> DataFrame:
    """(doc, shingles) for the texts of ``df`` (doc, text) that ``chosen`` (doc) names, and perhaps some others.

    The ids set bits in a filter of fixed size, so only the chosen texts leave
    their task. With very many ids the filter fills up and lets all texts pass.
    """
    bit = F.pmod(F.xxhash64("doc"), F.lit(FILTER_BITS))
    cells = (
        chosen.select(bit.alias("_bit")).groupBy(F.shiftright("_bit", 6).alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(_bit % 64 as int))")).alias("bits")).toPandas()
    )
    filled = np.zeros(FILTER_BITS // 64, np.int64)
    filled[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64)
    shared = df.sparkSession.sparkContext.broadcast(filled)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((shared.value[at >> 6] >> (at & 63)) & 1 == 1))
            for first, texts in text_slices(batch.column(1)):
                values, bounds = shingles(texts)
                sets = [np.unique(values[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(sets, pa.binary())], ["doc", "shingles"])

    return df.select("doc", "text", bit.alias("_bit")).mapInArrow(read, "doc long, shingles binary")


class CountTree:
    """A packed R-tree of two levels over points of counts: leaves keep the largest of each coordinate."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((*points.T[:3], sizes))
        self.points, self.sizes = points[self.order], sizes[self.order]
        leaves = np.arange(0, len(points), _LEAF)
        self.most = np.maximum.reduceat(self.points, leaves)
        self.least_size, self.most_size = np.minimum.reduceat(self.sizes, leaves), np.maximum.reduceat(self.sizes, leaves)

    def near(self, point: np.ndarray, size: int) -> np.ndarray:
        """Indices of all points that may share enough with this one."""
        fits = (100 * self.most_size >= PERCENT * size) & (PERCENT * self.least_size <= 100 * size)
        fits &= (100 + PERCENT) * np.minimum(self.most, point).sum(axis=1) >= PERCENT * (size + self.least_size)
        leaves = np.flatnonzero(fits)
        at = (leaves[:, None] * _LEAF + np.arange(_LEAF)).reshape(-1)
        at = at[at < len(self.sizes)]
        shared = np.minimum(self.points[at], point).sum(axis=1)
        return self.order[at[(100 + PERCENT) * shared >= PERCENT * (size + self.sizes[at])]]


def link_part(docs: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """The smallest document that each one is linked with, directly or through others of the part.

    Texts that are tied already aren't compared again, so near copies cost one comparison each, not one for each pair.
    """
    sizes = np.array([len(s) for s in sets])
    points = np.array([np.bincount((s >> np.uint64(59)).astype(np.int64), minlength=GROUPS) for s in sets])
    tree = CountTree(points, sizes)
    label = np.arange(len(docs))
    for i in range(len(docs)):
        near = tree.near(points[i], sizes[i])
        near = near[(near < i) & (label[near] != label[i])]
        while len(near):
            j, near = near[0], near[1:]
            a, b = (sets[i], sets[j]) if sizes[i] <= sizes[j] else (sets[j], sets[i])
            at = np.searchsorted(b, a)
            shared = int((b[np.minimum(at, len(b) - 1)] == a).sum())
            if (100 + PERCENT) * shared >= PERCENT * (len(a) + len(b)):
                label[label == label[j]] = label[i]
                near = near[label[near] != label[i]]
    least = np.full(len(docs), np.iinfo(np.int64).max)
    np.minimum.at(least, label, docs)
    return least[label]


def _search(parts: DataFrame) -> DataFrame:
    """Links (a, b) within each part (gathering, part, doc, shingles): every text with the smallest one it is tied to."""

    def search(part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop_duplicates("doc").sort_values("doc")
        docs = part["doc"].to_numpy()
        return pd.DataFrame({"a": docs, "b": link_part(docs, [np.frombuffer(s, np.uint64) for s in part["shingles"]])})

    return parts.groupBy("gathering", "part").applyInPandas(search, "a long, b long")


def link_texts(df: DataFrame, key: str, text: str) -> DataFrame:
    """(doc, n_shingles, component_id) of each row of ``df``: the smallest ``key`` reachable by links, itself included.

    ``key`` is a unique integer; rows without one are left out. Null texts and
    texts without words have no shingles and no links. Other columns play no
    part; an empty table gives an empty one.
    """
    df = df.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    features = written(df.mapInArrow(_features, "doc long, n_shingles long, set long, bands array<long>"), "features")
    full = features.where("n_shingles > 0")
    first = written(full.groupBy("set").agg(F.min("doc").alias("first")), "distinct_sets")
    banded = full.join(first, F.col("doc") == F.col("first"), "left_semi").select("doc", "n_shingles", F.explode("bands").alias("band"))
    met = written(banded.groupBy("band").agg(F.min("doc").alias("least"), F.count("*").alias("n")).where("n > 1"), "bands")
    met = written(banded.join(met, "band").select("doc", "least", "n_shingles").distinct(), "meetings")
    gathered = connected_components(met.select(F.col("doc").alias("a"), F.col("least").alias("b"))).toDF("doc", "gathering")
    gathered = gathered.join(met.groupBy("doc").agg(F.first("n_shingles").alias("n_shingles")), "doc")
    sizes = gathered.groupBy("gathering").agg(_parts(F.col("n_shingles")).alias("parts"))
    gathered = written(gathered.join(sizes, "gathering").select(
        "doc", "gathering", "parts", F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int").alias("part")), "gathered")
    sets = written(gathered.join(_shingles_of(df, gathered), "doc"), "shingles")
    tied = written(_search(sets.where("parts = 1")), "links")
    split = sets.where("parts > 1")
    if not split.isEmpty():
        links = written(_search(_with_common(split)), "part_links")
        strays = written(_strays(split, links), "strays")
        crowded = strays.groupBy("gathering").agg(_parts(F.length("shingles") / 8).alias("n")).where("n > 1").select("gathering")
        crowded = written(crowded, "crowded")
        few = strays.join(crowded, "gathering", "left_anti")
        links = links.union(_search(_with_strays(split, few)))
        if not crowded.isEmpty():
            links = links.union(_search(_with_band_mates(split.join(crowded, "gathering", "left_semi"), strays, features)))
        tied = tied.union(connected_components(links))
    tied = tied.toDF("first", "component_id")
    of_set = written(first.join(tied, "first", "left").select("set", F.coalesce("component_id", "first").alias("component_id")), "set_components")
    return features.join(of_set, "set", "left").select(
        "doc", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc")).alias("component_id"))


def _parts(n_shingles: Column) -> Column:
    """How many tasks the texts of a group need."""
    return F.greatest(F.ceil(F.count("*") / PART_TEXTS), F.ceil(F.sum(n_shingles) / PART_SHINGLES)).cast("int")


def _everywhere(rows: DataFrame) -> DataFrame:
    """Copies of ``rows`` in every part of their gathering."""
    return rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))


def _with_common(split: DataFrame) -> DataFrame:
    """The parts of split gatherings, with a few texts of each gathering in all of its parts."""
    least = split.groupBy("gathering", F.pmod(F.xxhash64("doc"), F.lit(COMMON)).alias("_lot")).agg(F.min("doc").alias("doc"))
    return split.union(_everywhere(split.join(least.select("doc"), "doc", "left_semi")).select(*split.columns))


def _strays(split: DataFrame, links: DataFrame) -> DataFrame:
    """The texts of split gatherings outside their gathering's largest component.

    A link that the first search missed joins two parts and two components, so one of its ends is such a text.
    """
    tied = split.select("doc", "gathering").join(connected_components(links), F.col("doc") == F.col("node"))
    sizes = tied.groupBy("gathering", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("gathering").agg(F.max_by("component", F.struct("n", "component")).alias("component"))
    strays = tied.join(largest, ["gathering", "component"], "left_anti").select("doc")
    return split.join(strays, "doc", "left_semi").select(*split.columns)


def _with_strays(split: DataFrame, strays: DataFrame) -> DataFrame:
    """The parts of the gatherings that have ``strays``, with all of these in each part."""
    searched = strays.select("gathering").distinct()
    return split.join(searched, "gathering", "left_semi").select(*split.columns).union(_everywhere(strays).select(*split.columns))


def _with_band_mates(split: DataFrame, strays: DataFrame, features: DataFrame) -> DataFrame:
    """Parts in which each stray meets every text that it shares a band with; a band stands in for the gathering.

    A band's strays and its other texts are dealt into blocks of half a part.
    Each part holds two blocks, one of them of strays.
    """
    bands = features.select("doc", F.explode(F.array_distinct("bands")).alias("band"))
    texts = split.select("doc", (F.length("shingles") / 8).alias("n_shingles"))
    texts = texts.join(strays.select("doc", F.lit(1).alias("stray")), "doc", "left").na.fill(0, ["stray"])
    texts = written(texts.join(bands, "doc"), "band_texts")

    def blocks(stray: int) -> Column:
        of_kind = F.col("stray") == stray
        return F.ceil(F.greatest(
            2 * F.count_if(of_kind) / PART_TEXTS, 2 * F.sum(F.when(of_kind, F.col("n_shingles")).otherwise(0)) / PART_SHINGLES)).cast("int")

    sizes = texts.groupBy("band").agg(blocks(1).alias("n_stray"), blocks(0).alias("n_other"), F.count("*").alias("n"))
    met = texts.join(sizes.where("n > 1 and n_stray > 0"), "band")
    dealt = lambda n: F.pmod(F.xxhash64("doc"), F.col(n)).cast("int")
    own = F.when(F.col("stray") == 1, dealt("n_stray")).otherwise(F.col("n_stray") + dealt("n_other"))
    total = F.col("n_stray") + F.col("n_other")
    met = met.select("doc", "band", "n_stray", total.alias("total"), own.alias("own"), F.explode(F.sequence(F.lit(0), total - 1)).alias("other"))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    met = met.where((low < F.col("n_stray")) & ((low < high) | (F.col("total") == 1)))
    met = met.select("doc", F.col("band").alias("gathering"), (low.cast("long") * F.col("total") + high).alias("part"))
    return met.join(split.select("doc", "shingles"), "doc")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the component of near copies that it belongs to."""
    return link_texts(documents(spark, tables_dir), "doc_id", "text").withColumnRenamed("doc", "doc_id")
