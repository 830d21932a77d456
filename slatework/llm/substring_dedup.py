"""Remove long passages that occur more than once in a corpus, by recompression.

Rounds of pair compression name neighbouring words, then neighbouring names:
which symbols pair, and the name of a pair, follow from the symbols alone. Two
copies of a passage are therefore parsed alike but for a few words at their
ends, wherever they stand. A name over a dozen words that occurs once shows
that nothing around it repeats; windows around the others are then compared by
the hash of all their words.

Names are hashes, so every task gives equal passages equal names and a round
needs no exchange. Runs of one symbol stay as they are: a name for a whole run
would differ from that of a part of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents, written
from .words import Words, hash_runs, hash_spans, hash_words, mix, split_words, text_bytes, text_slices

#: Words of a passage that counts as repeated.
WINDOW = 35
ROUNDS = 2  # symbols of up to 4 words; copies may differ in the 3 words at each end
_EDGE = 3
_NAMED = 12  # words that a name covers at least; 15 at most
#: Bits of the filter for each name that occurs again, at least; about one other name in a thousand passes it.
FILTER_BITS = 32
#: Bits of the whole filter at most (128 MB). With over 30 million such names it fills up and lets more texts pass.
MOST_FILTER_BITS = 1 << 30
#: Where the four bits of a name stand in its hash; the lower part chooses the cell.
_BITS_AT = (40, 46, 52, 58)
#: Any window holds this many places where a name may start and still end within the part parsed alike.
_STRETCH = WINDOW - 2 * _EDGE - (_NAMED + 3)


def compress(names: np.ndarray, starts: np.ndarray, whose: np.ndarray, turn: int) -> tuple[np.ndarray, ...]:
    """One round: a symbol of the left kind joins a following one of the right kind in the same text."""
    left = (mix(names + np.uint64(turn)) & np.uint64(1)) == 0
    pairs = np.flatnonzero(left[:-1] & ~left[1:] & (whose[:-1] == whose[1:]))
    names = names.copy()
    names[pairs] = mix(names[pairs] * np.uint64(0x9E3779B97F4A7C15) + names[pairs + 1])
    kept = np.ones(len(names), bool)
    kept[pairs + 1] = False
    return names[kept], starts[kept], whose[kept]


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over ``width`` consecutive values, for each place where they fit."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (width - reach)], values[width - reach :]) if reach < width else values


def anchors(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first word, name) of chosen stretches of about a dozen words.

    Of any ``WINDOW`` words at least one is chosen by their content alone, so all copies have it.
    What is chosen in a text never depends on the texts around it.
    """
    whose = words.text_of_word()
    names, starts = hashes, np.arange(len(hashes))
    for turn in range(ROUNDS):
        names, starts, whose = compress(names, starts, whose, turn)
    ends = np.searchsorted(starts, starts + _NAMED)
    close = np.append(starts, len(hashes))[ends]
    valid = (close <= words.first[whose + 1]) & (words.counts[whose] >= WINDOW)
    names = hash_spans(names, np.arange(len(names)), ends)
    starts, names = starts[valid], names[valid]
    if len(hashes) < 2 * _STRETCH:
        return starts, names
    most = np.iinfo(np.uint64).max
    rank = np.full(len(hashes), most)
    rank[starts] = mix(names)
    least = _sliding(rank, _STRETCH, np.minimum)
    text = words.text_of_word()
    least[text[: len(least)] != text[_STRETCH - 1 :]] = 0
    ends = np.zeros(_STRETCH - 1, np.uint64)
    highest = _sliding(np.concatenate([ends, least, ends]), _STRETCH, np.maximum)
    chosen = highest[starts] == rank[starts]
    return starts[chosen], names[chosen]


def _flags(lists: pa.Array, first: np.ndarray, n: int) -> np.ndarray:
    """Marks the words that ``lists`` (positions within each text) names."""
    out = np.zeros(n, bool)
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    out[np.repeat(first[:-1], sizes) + lists.flatten().to_numpy()] = True
    return out


def _cover(at: np.ndarray, low: int, high: int, n: int) -> np.ndarray:
    """Marks ``at + low`` to ``at + high``, exclusive, of ``n`` places."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, np.clip(at + low, 0, n), 1)
    np.add.at(steps, np.clip(at + high, 0, n), -1)
    return np.cumsum(steps[:-1]) > 0


def _hashes(batch: pa.RecordBatch, find) -> Iterator[pa.RecordBatch]:
    """(hash, doc, position) of what ``find`` gives for each slice of texts (doc, text): word indices and hashes."""
    for first, texts in text_slices(batch.column(1)):
        words = split_words(texts)
        at, names = find(words)
        whose = np.searchsorted(words.first, at, "right") - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(names.view(np.int64)), batch.column(0).slice(first, len(texts)).take(pa.array(whose)), pa.array((at - words.first[whose]).astype(np.int32))],
            ["hash", "doc", "position"])


class _RepeatedNames:
    """A filter for the names that occur more than once; a few others pass it. Each name has four bits of one cell."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells

    def near(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Marks the words where a window of 35 begins that may be repeated."""
        at, names = anchors(words, hashes)
        names = mix(names)
        bits = np.zeros(len(names), np.uint64)
        for low in _BITS_AT:
            bits |= np.uint64(1) << ((names >> np.uint64(low)) & np.uint64(63))
        at = at[self.cells[(names & np.uint64(len(self.cells) - 1)).astype(np.int64)] & bits == bits]
        near = _cover(at, _NAMED - WINDOW, 1, len(hashes))
        return near & (np.repeat(words.first[1:], words.counts) - np.arange(len(hashes)) >= WINDOW)


def _repeated_names(texts: DataFrame) -> _RepeatedNames:
    """Counts the names of all texts where they stand; only names and counts leave a task, and bits reach the driver."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in text_slices(batch.column(1)):
                words = split_words(part)
                names, n = np.unique(mix(anchors(words, hash_words(words))[1]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(n)], ["hash", "n"])

    named = texts.mapInArrow(name, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    again = written(named.where("n > 1").select("hash"), "repeated_names")
    size = min(MOST_FILTER_BITS, 1 << (FILTER_BITS * again.count()).bit_length()) // 64 or 1
    bits = " | ".join(f"shiftleft(1L, cast(shiftrightunsigned(hash, {low}) & 63 as int))" for low in _BITS_AT)
    filled = again.groupBy(F.expr(f"cast(hash & {size - 1} as int)").alias("cell")).agg(F.bit_or(F.expr(bits)).alias("bits")).toArrow()
    cells = np.zeros(size, np.int64)
    cells[filled["cell"].to_numpy()] = filled["bits"].to_numpy()
    return _RepeatedNames(cells.view(np.uint64))


def remove_repeats(df: DataFrame, key: str, text: str, with_text: bool = True, keep_first: bool = False) -> DataFrame:
    """``df`` without the words that lie in a repeated window of 35 words, its own text included.

    Adds n_words, n_removed and kept_sha256 (of the words left, joined by one
    space), replacing columns of these names. Windows are judged on the input:
    every copy goes, the first too. With ``keep_first`` the first one, by ``key`` and place, stays. White space after a removed word goes with
    it. Null text stays null and counts no words; rows with equal ``key`` must
    have equal texts, rows without one are told apart by their text. Without
    ``with_text`` the text column is left out. Empty tables stay empty.

    The texts are read three times; only those with a window that may be repeated are exchanged.
    """
    df = df.drop("n_words", "n_removed", "kept_sha256", "_doc")
    columns = df.columns
    df = df.withColumn("_doc", F.coalesce(F.col(key).cast("long"), F.xxhash64(text)))
    texts = df.select("_doc", text)
    repeated = df.sparkSession.sparkContext.broadcast(_repeated_names(texts))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def find(words: Words) -> tuple[np.ndarray, np.ndarray]:
            hashes = hash_words(words)
            at = np.flatnonzero(repeated.value.near(words, hashes))
            return at, hash_runs(hashes, WINDOW)[at] if len(at) else np.zeros(0, np.uint64)

        for batch in batches:
            yield from _hashes(batch, find)

    def chosen(batches: Iterator[pa.RecordBatch], marked: bool) -> Iterator[pa.RecordBatch]:
        """The texts with a marked window, or those without."""
        for batch in batches:
            for first, part in text_slices(batch.column(batch.schema.get_field_index(text))):
                words = split_words(part)
                near = np.concatenate([[0], np.cumsum(repeated.value.near(words, hash_words(words)))])
                yield batch.slice(first, len(part)).filter(pa.array((near[words.first[1:]] > near[words.first[:-1]]) == marked))

    out = [c for c in columns if with_text or c != text]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_slices(batch.column(batch.schema.get_field_index(text))):
                rows = batch.slice(first, len(part))
                words = split_words(part)
                n = len(words.starts)
                again = repeated.value.near(words, hash_words(words)) & ~_flags(rows.column("_positions"), words.first, n)
                gone = _cover(np.flatnonzero(again), 0, WINDOW, n)
                yield _without(rows, part, words, gone)

    def _without(rows: pa.RecordBatch, part: pa.Array, words: Words, gone: np.ndarray) -> pa.RecordBatch:
        bounds = text_bytes(part)[1]
        removed = np.add.reduceat(np.append(gone, False).astype(np.int64), words.first[:-1]) * (words.counts > 0)
        cleaned, digests = [], []
        for i, whole in enumerate(part.cast(pa.large_binary()).to_pylist()):
            if removed[i]:
                own = slice(words.first[i], words.first[i + 1])
                starts = np.append(words.starts[own] - bounds[i], len(whole))
                # Words at which kept and removed stretches take turns, a kept one first.
                turns = starts[np.flatnonzero(np.diff(np.concatenate([[True], gone[own], [True]])))]
                whole = b"".join([whole[: starts[0]], *(whole[a:b] for a, b in zip(turns[::2], turns[1::2], strict=True))])
            cleaned.append(whole)
            digests.append(hashlib.sha256(b" ".join(whole.split())).hexdigest())
        kept = pa.array(cleaned, pa.large_binary()).cast(pa.large_string())
        kept = pc.if_else(rows.column(text).is_null(), None, kept).cast(rows.column(text).type)
        return pa.RecordBatch.from_arrays(
            [*(kept if c == text else rows.column(c) for c in out), pa.array(words.counts), pa.array(np.asarray(removed, np.int64)), pa.array(digests)],
            [*out, "n_words", "n_removed", "kept_sha256"])

    def pass_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chosen(batches, False):
            for first, part in text_slices(rows.column(rows.schema.get_field_index(text))):
                words = split_words(part)
                yield _without(rows.slice(first, len(part)), part, words, np.zeros(len(words.starts), bool))

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    windows = texts.mapInArrow(compare, "hash long, doc long, position int").groupBy("hash")
    # Counting combines before the exchange, so a passage of very many copies is one row for each task.
    staying = windows.agg(F.count("*").alias("n"), F.min(F.struct("doc", "position")).alias("first"))
    staying = (staying if keep_first else staying.where("n = 1")).select("first.*").groupBy(F.col("doc").alias("_at")).agg(F.collect_list("position").alias("_positions"))
    marked = df.mapInArrow(lambda batches: chosen(batches, True), types).join(staying, F.col("_doc") == F.col("_at"), "left").select(*df.columns, "_positions")
    types = ", ".join([*(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in out), "n_words long, n_removed long, kept_sha256 string"])
    return marked.mapInArrow(cut, types).union(df.mapInArrow(pass_on, types))


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in passages that the corpus repeats, and a digest of the rest."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return remove_repeats(docs, "doc_id", "text", with_text=False).select("doc_id", "n_words", "n_removed", "kept_sha256")
