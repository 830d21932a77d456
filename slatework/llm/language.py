"""Label the language of every word in mixed text.

The script of a word's letters narrows the candidate languages. Letter
trigrams score the word in each of them, and a Viterbi pass over the words,
with a penalty for switching, labels spans. A text's language is the one with
the most letters in its spans.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents
from .words import text_slices

#: Labelled texts that the model learns from at most, about; taken by a hash of their ids.
TRAINING_TEXTS = 20_000
SWITCH_PENALTY = 12.0
UNDETERMINED = "und"
_BUCKETS = 1 << 16
#: Letters times languages that are scored at once.
_SCORED = 2_000_000

#: First code point of stretches of the code space that belong to one script.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "southeast"), (0x10A0, "georgian"), (0x1100, "hangul"),
    (0x1200, "ethiopic"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "latin"), (0x3040, "kana"),
    (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "han"), (0xFB50, "arabic"), (0xFE70, "arabic"), (0xFF00, "latin"), (0x20000, "han"),
]
_SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})


@functools.cache
def _code_points() -> tuple[np.ndarray, np.ndarray]:
    """For each code point, its lower-case form (0 for what is no letter) and its script."""
    points = np.arange(0x110000)
    lower = np.array([ord(chr(i).lower()[0]) if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint32)
    kind = np.array([_SCRIPT_NAMES.index(name) for _, name in SCRIPTS], np.int8)
    return lower, kind[np.searchsorted([low for low, _ in SCRIPTS], points, "right") - 1]


class LetterWords:
    """Runs of letters of a slice of texts, with the trigram bucket of every letter."""

    def __init__(self, texts: pa.Array):
        lower, script = _code_points()
        strings = texts.to_pylist()
        sizes = np.array([len(s) for s in strings], np.int64) + 1
        points = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = lower[points]
        known = letters > 0
        before = np.concatenate([[False], known[:-1]])
        self.starts = np.flatnonzero(known & ~before)
        self.ends = np.flatnonzero(before & ~known)
        first = letters.astype(np.uint64)
        one = np.concatenate([[0], first[:-1]]).astype(np.uint64)
        two = np.where(one > 0, np.concatenate([[0, 0], first[:-2]])[: len(first)], 0).astype(np.uint64)
        key = (first * np.uint64(0x9E3779B1) + one * np.uint64(0x85EBCA77C2B2) + two * np.uint64(0xC2B2AE3D27D4EB)) * np.uint64(0x9E3779B97F4A7C15)
        #: At the gap after a word stands the trigram that ends it.
        self.buckets = (key >> np.uint64(48)).astype(np.int64)
        self.script = script[points[self.starts]]
        self.lengths = self.ends - self.starts
        self.first = np.searchsorted(self.starts, np.concatenate([[0], np.cumsum(sizes)]))

    def of_words(self) -> np.ndarray:
        """Where the trigrams of words lie, the one after each word included."""
        inside = np.zeros(len(self.buckets) + 1, np.int8)
        inside[self.starts] += 1
        inside[self.ends + 1] -= 1
        return np.cumsum(inside[:-1]) > 0


def viterbi(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of each word, for texts whose words start at ``first``: the sum of its
    ``scores`` (words by labels) less ``penalty`` for each change of label is greatest.

    All texts advance together, the longest first, so each step works on whole arrays.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    offsets, counts = first[:-1][order], counts[order]
    active = np.searchsorted(-counts, -np.arange(1, counts.max(initial=0) + 1), "right")
    stays = np.ones(scores.shape, bool)
    top = np.zeros(len(scores), np.int16)
    best = np.zeros((len(counts), scores.shape[1]), np.float32)
    for step, n in enumerate(active):
        at = offsets[:n] + step
        now = best[:n]
        if step:
            leader = now.argmax(axis=1)
            change = now[np.arange(n), leader][:, None] - penalty
            stays[at] = now >= change
            top[at] = leader
            now = np.maximum(now, change)
        best[:n] = now + scores[at]
    labels = np.zeros(len(scores), np.int16)
    current = best.argmax(axis=1) if len(best) else np.zeros(0, np.int64)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = offsets[:n] + step
        labels[at] = current[:n]
        if step:
            current[:n] = np.where(stays[at, current[:n]], current[:n], top[at])
    return labels


class LanguageModel:
    """Log probabilities of letter trigrams by language, and each language's scripts."""

    def __init__(self, languages: list[str], trigrams: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        smooth = trigrams + 0.5
        self.scores = np.log(smooth / smooth.sum(axis=0)).astype(np.float32) if languages else np.zeros((_BUCKETS, 0), np.float32)
        share = scripts / np.maximum(scripts.sum(axis=0), 1)
        #: Added to a word's scores: languages that hardly use its script are no candidates.
        self.barred = np.where(share >= 0.02, 0.0, -1e4).astype(np.float32)

    def word_scores(self, words: LetterWords) -> np.ndarray:
        out = self.barred[words.script]
        low, step = 0, max(1, _SCORED // max(len(self.languages), 1))
        while low < len(words.starts):
            # A stretch of words at a time, so memory doesn't follow letters times languages.
            high = max(low + 1, int(np.searchsorted(words.ends, words.starts[low] + step)))
            first = words.starts[low]
            own = self.scores[words.buckets[first : words.ends[high - 1] + 1]]
            sums = np.zeros((len(own) + 1, len(self.languages)), np.float64)
            np.cumsum(own, axis=0, dtype=np.float64, out=sums[1:])
            out[low:high] += (sums[words.ends[low:high] + 1 - first] - sums[words.starts[low:high] - first]).astype(np.float32)
            low = high
        return out

    def label(self, texts: pa.Array, penalty: float) -> tuple[LetterWords, np.ndarray]:
        words = LetterWords(texts)
        return words, viterbi(self.word_scores(words), words.first, penalty)


def learn_languages(df: DataFrame, text: str, language: str) -> LanguageModel:
    """Count trigrams and scripts of the labelled texts ``df``; the counts are of fixed size for each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), object)
            for first, texts in text_slices(batch.column(0)):
                words = LetterWords(texts)
                letters = np.add.reduceat(words.of_words(), np.concatenate([[0], np.cumsum([len(s) + 1 for s in texts.to_pylist()])[:-1]])) if len(texts) else []
                kept = words.buckets[words.of_words()]
                whose = np.repeat(names[first : first + len(texts)], letters)
                of_word = np.repeat(names[first : first + len(texts)], np.diff(words.first))
                for name in np.unique(whose):
                    counts = np.bincount(kept[whose == name], minlength=_BUCKETS)
                    scripts = np.bincount(words.script[of_word == name], minlength=len(_SCRIPT_NAMES))
                    cells = np.concatenate([counts, scripts])
                    used = np.flatnonzero(cells)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(used)), pa.array(used), pa.array(cells[used])], ["language", "cell", "n"])

    rows = (
        df.where(F.col(language).isNotNull()).select(text, language)
        .mapInArrow(count, "language string, cell long, n long")
        .groupBy("language", "cell").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(rows["language"].unique())
    table = np.zeros((_BUCKETS + len(_SCRIPT_NAMES), len(languages)))
    table[rows["cell"], np.searchsorted(languages, rows["language"])] = rows["n"]
    return LanguageModel(languages, table[:_BUCKETS], table[_BUCKETS:])


def label_languages(df: DataFrame, text: str, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``df`` with ``lang_pred``, ``score`` and ``n_spans``.

    ``score`` is the share of letters in spans of the predicted language.
    Null texts and texts without a letter are ``und`` with score 0 and no
    spans. Existing columns of these names are replaced; all others pass through.
    """
    df = df.drop("lang_pred", "score", "n_spans")
    shared = df.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = np.array([*own.languages, UNDETERMINED], object)
        for batch in batches:
            for first, texts in text_slices(batch.column(batch.schema.get_field_index(text))):
                words, labels = own.label(texts, penalty)
                whose = np.repeat(np.arange(len(texts)), np.diff(words.first))
                n = max(len(own.languages), 1)
                letters = np.bincount(whose * n + labels, words.lengths, minlength=n * len(texts)).reshape(-1, n)
                total = letters.sum(axis=1)
                found = (total > 0) & bool(own.languages)
                new = np.ones(len(labels), bool)
                new[1:] = (labels[1:] != labels[:-1]) | (whose[1:] != whose[:-1])
                rows = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(names[np.where(found, letters.argmax(axis=1), len(own.languages))].tolist(), pa.string()),
                     pa.array(np.where(found, letters.max(axis=1) / np.maximum(total, 1), 0.0)),
                     pa.array(np.bincount(whose[new], minlength=len(texts)))],
                    [*rows.schema.names, "lang_pred", "score", "n_spans"],
                )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    return df.mapInArrow(predict, f"{schema}, lang_pred string, score double, n_spans long")


def held_out(key: str) -> Column:
    """One third of the documents, by a checksum of their id, is never learned from."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")), F.lit(3)) == 1


def language_model(df: DataFrame, most: int = TRAINING_TEXTS) -> LanguageModel:
    """A model of the documents' languages from about ``most`` of those that are labelled and not held out."""
    labelled = df.where(F.col("lang").isNotNull() & ~held_out("doc_id"))
    share = min(1.0, most / max(labelled.count(), 1))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    return learn_languages(labelled.where(chosen), "text", "lang")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, with the held-out third marked."""
    docs = documents(spark, tables_dir)
    rows = docs.select("doc_id", held_out("doc_id").alias("held_out"), "text")
    return label_languages(rows, "text", language_model(docs)).drop("text")
