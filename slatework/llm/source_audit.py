"""Find out how the sources of a language differ: in which terms, and from each other.

A first pass over the texts finds each language's vocabulary, the terms that
several of its documents hold. Its terms, sorted, become minimal transducers. In a
second pass the texts stream through these, which count known terms by their place in the
order, so no term leaves its task as text. Probabilities are smoothed and whole
numbers throughout, so results are exact and ties are broken by that order.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .tables import documents, written
from .transducer import Transducer
from .words import split_words, text_slices

#: Documents of a language that hold a term at least for it to count.
LEAST_DOCUMENTS = 3
#: The most telling terms reported for each source.
TERM_RANKS = 200
#: Terms of one transducer, about, and terms whose transducers the tasks hold at once; for more, the texts are read again.
PART_TERMS, HELD_TERMS = 200_000, 5_000_000
#: Rows of counts that a task adds up before it passes them on.
HELD_ROWS = 150_000
#: Terms times sources that one task compares at once.
CELLS = 1 << 20
#: Probabilities are counted in parts of this.
SCALE = 1_000_000_000

# Letters (ASCII or any other character beyond ASCII) make terms; all else stands between them.
_GAP = np.ones(256, bool)
_GAP[65:91] = _GAP[97:123] = _GAP[128:] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct terms of a slice of texts, and for each place where a term stands its index among them and its text."""
    words = split_words(texts, _GAP)
    lengths = words.ends - words.starts
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    letters = _LOWER[words.data[~_GAP[words.data]]]
    found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(bounds), pa.py_buffer(letters)]).dictionary_encode()
    return found.dictionary, found.indices.to_numpy(), words.text_of_word()


def _count(*codes: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct combinations of small codes, and how often each occurs."""
    spans = [int(c.max(initial=0)) + 1 for c in codes]
    joined = functools.reduce(lambda a, b: a * b[1] + b[0], zip(codes[1:], spans[1:]), codes[0].astype(np.int64))
    distinct, n = np.unique(joined, return_counts=True)
    out = []
    for span in spans[:0:-1]:
        distinct, code = np.divmod(distinct, span)
        out.append(code)
    return [distinct, *out[::-1]], n


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the last column of rows that agree in all others, as far as ``HELD_ROWS`` at a time allow."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows > HELD_ROWS:
            held = _sums(held)
            rows = sum(map(len, held))
            if rows > HELD_ROWS // 2:
                yield from held
                held, rows = [], 0
    yield from _sums(held) if held else ()


def _sums(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    *keys, n = batches[0].schema.names
    table = pa.Table.from_batches(batches).group_by(keys, use_threads=False).aggregate([(n, "sum")])
    return table.select([*keys, f"{n}_sum"]).rename_columns([*keys, n]).to_batches(max_chunksize=20_000)


def _codes(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    encoded = column.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(zero_copy_only=False)


def _documents_by_term(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, term, documents) for each slice of (text, lang, source)."""
    for batch in batches:
        for first, texts in text_slices(batch.column(0)):
            names, lang = _codes(batch.column(1).slice(first, len(texts)))
            terms, term, whose = _terms(texts)
            (text, term), _ = _count(whose, term)
            (of_lang, term), n = _count(lang[text], term)
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(of_lang)), terms.take(pa.array(term)).cast(pa.large_string()).cast(pa.string()), pa.array(n)], ["lang", "term", "documents"])


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A transducer for each language of one sorted range of (lang, term)."""
    part, current, terms = TaskContext.get().partitionId(), None, []

    def done() -> pa.RecordBatch:
        t = Transducer.build(terms)
        blob = [a.tobytes() for a in (t.keys, t.targets, t.before, t.final)]
        return pa.RecordBatch.from_arrays(
            [pa.array([part]), pa.array([current]), pa.array([len(terms)]), *(pa.array([b], pa.binary()) for b in blob)],
            ["part", "lang", "terms", "keys", "targets", "before", "final"])

    for batch in batches:
        for lang, term in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            if lang != current:
                if terms:
                    yield done()
                current, terms = lang, []
            terms.append(term)
    if terms:
        yield done()


def learn_vocabulary(df: DataFrame, least: int) -> DataFrame:
    """Transducers of the terms that at least ``least`` documents of a language hold, for ranges of them in order (part)."""
    found = df.mapInArrow(lambda batches: _added_up(_documents_by_term(batches)), "lang string, term string, documents long").groupBy("lang", "term").agg(F.sum("documents").alias("n"))
    kept = written(found.where(F.col("n") >= least).select("lang", "term"), "kept_terms")
    parts = -(-kept.count() // PART_TERMS) or 1
    ordered = kept.repartitionByRange(parts, "lang", "term").sortWithinPartitions("lang", "term")
    return written(ordered.mapInArrow(_build, "part long, lang string, terms long, keys binary, targets binary, before binary, final binary"), "vocabulary")


def _held(vocabulary: DataFrame) -> Iterator[dict[str, list[tuple[int, Transducer]]]]:
    """The transducers by language, as many at a time as tasks may hold; each comes with its part."""
    spans, total = [[]], 0
    for row in vocabulary.groupBy("part").agg(F.sum("terms").alias("n")).orderBy("part").collect():
        if spans[-1] and total + row["n"] > HELD_TERMS:
            spans.append([])
            total = 0
        spans[-1].append(row["part"])
        total += row["n"]
    for parts in spans:
        held: dict[str, list[tuple[int, Transducer]]] = {}
        for row in vocabulary.where(F.col("part").between(parts[0], parts[-1])).orderBy("part").toLocalIterator() if parts else ():
            arrays = [np.frombuffer(row[c], t) for c, t in (("keys", np.int64), ("targets", np.int32), ("before", np.int32), ("final", bool))]
            held.setdefault(row["lang"], []).append((row["part"], Transducer(*arrays)))
        yield held


def _recount(df: DataFrame, held: dict) -> DataFrame:
    """(lang, source, place, n): the texts' terms streamed through the transducers. A place sorts as its term does."""
    shared = df.sparkSession.sparkContext.broadcast(held)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(0)):
                langs, lang = _codes(batch.column(1).slice(first, len(texts)))
                sources, source = _codes(batch.column(2).slice(first, len(texts)))
                terms, term, whose = _terms(texts)
                (of_lang, of_source, term), n = _count(lang[whose], source[whose], term)
                bounds = np.frombuffer(terms.buffers()[1], np.int64)[: len(terms) + 1]
                data = np.frombuffer(terms.buffers()[2] or b"", np.uint8)
                place = np.full(len(term), -1, np.int64)
                for code, name in enumerate(langs.to_pylist()):
                    own = np.flatnonzero(of_lang == code)
                    asked, back = np.unique(term[own], return_inverse=True)
                    for part, transducer in shared.value.get(name, ()):
                        ordinal = transducer.ordinals(data, bounds[asked], bounds[asked + 1])[back]
                        place[own] = np.where(ordinal >= 0, (part << 32) + ordinal, place[own])
                known = np.flatnonzero(place >= 0)
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(of_lang[known])), sources.take(pa.array(of_source[known])), pa.array(place[known]), pa.array(n[known])],
                    ["lang", "source", "place", "n"])

    return df.mapInArrow(lambda batches: _added_up(count(batches)), "lang string, source string, place long, n long")


def _spelled(ranked: DataFrame, held: dict) -> DataFrame:
    """``ranked`` (lang, source, place, value, rank) with terms for places, of those places that ``held`` knows."""
    shared = ranked.sparkSession.sparkContext.broadcast({(lang, part): t for lang, own in held.items() for part, t in own})

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(shared.value.get((lang, place >> 32)), place & 0xFFFFFFFF) for lang, place in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())]
            items = pa.array([t and t.spell(ordinal).decode() for t, ordinal in rows], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], items, *batch.columns[3:]], ["lang", "source", "item", "value", "rank"]).filter(items.is_valid())

    return ranked.mapInArrow(spell, "lang string, source string, item string, value long, rank int")


def _probability(n: Column, total: Column) -> Column:
    """1 + floor(SCALE * (n + 1) / total) in exact decimals, as counts may be large."""
    return F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (n + 1).cast("decimal(20,0)"), total.cast("decimal(20,0)")) + 1


def _compare_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums over a block's terms for all pairs of sources. Rows without a place give a source's probability of terms it lacks."""
    own = rows[rows["place"].isna()].sort_values("source")
    said = rows[rows["place"].notna()]
    sources = own["source"].to_numpy()
    places, column = np.unique(said["place"].to_numpy(np.int64), return_inverse=True)
    p = np.repeat(own["p"].to_numpy(np.int64)[:, None], len(places), axis=1)
    p[np.searchsorted(sources, said["source"].to_numpy()), column] = said["p"].to_numpy(np.int64)
    sums = np.stack([((p - q) ** 2 // q).sum(axis=1) for q in p], axis=1)
    a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
    return pd.DataFrame({"lang": own["lang"].iloc[0], "source": sources[a], "item": sources[b], "value": sums[a, b]})


def audit_sources(df: DataFrame, text: str, lang: str, source: str, least: int = LEAST_DOCUMENTS, ranks: int = TERM_RANKS) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source's words differ from other sources' and its language's.

    Terms are runs of letters and of characters beyond ASCII, A-Z in lower case.
    A term's probability p in a source or language is 1 + floor(1e9 (count + 1) /
    (N + V)), for N counted terms and V terms in the vocabulary. The value is
    floor((p - q)^2 / q): in part ``pair`` summed over the vocabulary, q being another
    source's; in part ``term`` for each term that is more probable than in the
    language (q), up to ``ranks``. Rank 1 has the largest value; equal values rank by item.

    Nulls read as empty strings, which are a language and a source of their own.
    Repeated rows count as documents each. A source without known terms still has
    its pairs. Other columns play no part; an empty table gives an empty one.
    """
    docs = df.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((text, "text"), (lang, "lang"), (source, "source"))])
    vocabulary = learn_vocabulary(docs, least)
    counted = functools.reduce(DataFrame.union, [_recount(docs, held) for held in _held(vocabulary)])
    counts = written(counted.groupBy("lang", "source", "place").agg(F.sum("n").alias("n")), "counts")

    sizes = vocabulary.groupBy("lang").agg(F.sum("terms").alias("v"))
    in_lang = counts.groupBy("lang", "place").agg(F.sum("n").alias("n"))
    langs = in_lang.groupBy("lang").agg(F.sum("n").alias("lang_n"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("source_n"))
    groups = docs.select("lang", "source").distinct().join(sizes, "lang", "left").join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = written(groups.na.fill(0).withColumn("sources", F.count("*").over(Window.partitionBy("lang"))), "sources")
    priced = counts.join(groups, ["lang", "source"]).withColumn("p", _probability(F.col("n"), F.col("source_n") + F.col("v")))

    asked = in_lang.withColumnRenamed("n", "all_n")
    q = _probability(F.col("all_n"), F.col("lang_n") + F.col("v"))
    told = priced.join(asked, ["lang", "place"]).withColumn("q", q).where("p > q")
    told = told.withColumn("value", F.expr("(p - q) * (p - q) div q"))
    told = told.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "place")))
    told = written(told.where(F.col("rank") <= ranks).select("lang", "source", "place", "value", "rank"), "told_terms")
    terms = functools.reduce(DataFrame.union, [_spelled(told, held) for held in _held(vocabulary)])

    block = F.struct((F.shiftright("place", 32)).alias("part"), F.expr(f"(place & 4294967295) div greatest(1, {CELLS} div sources)").alias("at"))
    said = written(priced.select("lang", block.alias("block"), "source", "place", "p"), "probabilities")
    rest = groups.where("v > 0").withColumn("p", _probability(F.lit(0), F.col("source_n") + F.col("v")))
    rest = said.select("lang", "block").distinct().join(rest, "lang").select("lang", "block", "source", F.lit(None).cast("long").alias("place"), "p")
    sums = said.union(rest).groupBy("lang", "block").applyInPandas(_compare_block, "lang string, source string, item string, value long")
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = others.join(sums, ["lang", "source", "item"], "left").na.fill(0, ["value"])
    pairs = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))

    columns = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return columns(pairs, "pair").union(columns(terms, "term"))


def audited_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language's documents differ."""
    return audit_sources(documents(spark, tables_dir), "text", "lang", "source")
