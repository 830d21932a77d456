"""Rearrange texts for training a model to fill in their middle.

Each text is cut at two places into prefix, middle and suffix, which marks
then put in another order. Cuts fall between words or between characters. Texts
are handled as UTF-8 bytes; an index of the multibyte characters alone converts
between byte and character positions, so ASCII stretches cost nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents
from .words import split_words, text_bytes, text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Texts left as they are; prefix, suffix, middle; suffix, prefix, middle.
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
ADDED = ["n", "form", "prefix_chars", "middle_chars", "output"]


class CharacterIndex:
    """The multibyte characters of UTF-8 bytes: where each stands, and the bytes beyond one for each character up to it."""

    def __init__(self, data: np.ndarray):
        self.at_byte = np.flatnonzero(data >= 0xC0)
        lead = data[self.at_byte]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0))])
        self.at_character = self.at_byte - self.excess[:-1]

    def characters(self, byte: np.ndarray) -> np.ndarray:
        """How many characters end at or before each byte position (one between characters)."""
        return byte - self.excess[np.searchsorted(self.at_byte, byte)]

    def bytes(self, character: np.ndarray) -> np.ndarray:
        return character + self.excess[np.searchsorted(self.at_character, character)]


def _draws(key: object, seed: int) -> tuple[int, ...]:
    """Four 32-bit numbers that depend on the key and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return tuple(int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4))


def fill_in_middle(df: DataFrame, key: str, text: str, *, unit: str = "word", changed: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """``df`` with the rearranged text ``output``, its ``form``, the number ``n`` of units, and the characters of prefix and middle.

    Units are characters, or words together with the white space before them
    (white space at the end is one more). ``changed`` percent of the texts are
    rearranged, of these ``suffix_first`` percent with the suffix in front. Cuts
    and form follow from ``key`` and ``seed``, so reruns agree and rows with one
    key and text are treated alike. Null text reads as empty. Empty texts and
    those that hold a mark stay plain, with null lengths. Texts are never cut short: a very
    long one is handled alone. Columns of the added names are replaced; an
    empty table stays empty.
    """
    if unit not in ("word", "character"):
        raise ValueError(f"unknown unit {unit}")
    df = df.drop(*[c for c in ADDED if c not in (key, text)])

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(batch.schema.get_field_index(key))
            for first, texts in text_slices(batch.column(batch.schema.get_field_index(text))):
                data, bounds = text_bytes(texts)
                index = CharacterIndex(data)
                starts, ends = bounds[:-1], bounds[1:]
                at_start = index.characters(starts)
                if unit == "word":
                    words = split_words(texts)
                    open_end = np.where(ends > starts, np.isin(data[np.maximum(ends - 1, 0)] if len(data) else ends, [9, 10, 11, 12, 13, 32]), False)
                    n = words.counts + open_end
                else:
                    n = index.characters(ends) - at_start
                h = np.array([_draws(k, seed) for k in keys.slice(first, len(texts)).to_pylist()], np.int64).reshape(-1, 4)
                cuts = np.sort(h[:, :2] % (n + 1)[:, None], axis=1).T
                if unit == "word":
                    word_ends = np.append(words.ends, 0)
                    cuts = [np.where(k == 0, starts, np.where(k > words.counts, ends, word_ends[words.first[:-1] + k - 1])) for k in cuts]
                else:
                    cuts = [index.bytes(at_start + k) for k in cuts]
                marked = pc.match_substring_regex(texts, "<[PSM]>").to_numpy(zero_copy_only=False)
                plain = (n == 0) | marked | (h[:, 2] % 100 >= changed)
                forms = np.where(plain, PLAIN, np.where(h[:, 3] % 100 < suffix_first, SUFFIX_FIRST, PREFIX_FIRST))
                chars = [index.characters(cut) for cut in cuts]
                p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
                whole, out = data.tobytes(), []
                for form, a, low, high, b in zip(forms.tolist(), starts.tolist(), cuts[0].tolist(), cuts[1].tolist(), ends.tolist(), strict=True):
                    if form == PLAIN:
                        out.append(whole[a:b])
                    elif form == PREFIX_FIRST:
                        out.append(b"".join((p, whole[a:low], s, whole[high:b], m, whole[low:high])))
                    else:
                        out.append(b"".join((s, whole[high:b], p, whole[a:low], m, whole[low:high])))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, len(texts)).columns, pa.array(n.astype(np.int64)), pa.array(forms.tolist(), pa.string()),
                     pa.array(chars[0] - at_start, mask=plain), pa.array(chars[1] - chars[0], mask=plain),
                     pa.array(out, pa.binary()).cast(pa.string())],
                    [*batch.schema.names, *ADDED])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    return df.mapInArrow(rearrange, f"{schema}, n long, form string, prefix_chars long, middle_chars long, output string")


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged. Marks are unambiguous, as texts that hold one stay plain."""
    between = lambda mark, end: F.split_part(F.split_part(output, F.lit(mark), F.lit(2)), F.lit(end), F.lit(1))
    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    return (
        F.when(form == PREFIX_FIRST, F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == SUFFIX_FIRST, F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output))


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document was cut, and digests of the rearranged text and of the text restored from it."""
    done = fill_in_middle(documents(spark, tables_dir).select("doc_id", "text"), "doc_id", "text")
    return done.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
