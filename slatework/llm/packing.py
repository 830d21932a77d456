"""Pack tokenised texts into sequences of fixed length by vector bin packing.

Texts are cut into whole sequences where they are longer than one; what is
left over of each text is placed under simultaneous limits on tokens, number
of segments and loss-bearing tokens. Each open sequence takes the piece whose
demands point most in the direction of its free room (the largest dot
product). Pieces are packed in lots of bounded size, so no task holds them all.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import WORD, documents, written
from .words import text_slices

SEQUENCE_TOKENS = 2048
SEGMENTS = 256
#: Pieces that are packed together; larger lots waste a little less.
LOT = 8_000
END_ID = 1

#: Distinct words and marks that a worker remembers.
_KEPT = 400_000
# Letters in lower case, single digits, and runs of ASCII marks but apostrophes make one token sequence each.
_PARTS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[!-&(-/:-@\[-`{-~]+")
_OTHER = r"[^\t-\r !-&(-~À-ÖØ-öø-ÿ]"


class WordEncoder:
    """Token ids of texts, for tokenizers that drop white space and case and encode every word on its own.

    Words repeat, so each distinct one is encoded once and kept (up to
    ``_KEPT``). A word with any character whose treatment isn't plain, such as an apostrophe or a
    combining accent, or with a special token in it, is left to the tokenizer as a whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_file(path)
        self._model, self._bytes = self._tokenizer.model, ByteLevel(add_prefix_space=False, use_regex=False)
        special = [re.escape(token.content) for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._other = re.compile("|".join([_OTHER, *special]))
        self._known: dict[str, bytes] = {}

    def _parts(self, text: str) -> list[str]:
        if not self._other.search(text):
            return _PARTS.findall(text.lower())
        parts = []
        for word in re.findall(WORD, text):
            parts += [word] if self._other.search(word) else _PARTS.findall(word.lower())
        return parts

    def _ids(self, part: str) -> bytes:
        if self._other.search(part):
            ids = self._tokenizer.encode(part, add_special_tokens=False).ids
        else:
            if not part.isascii():
                part = self._bytes.pre_tokenize_str(part)[0][0]
            ids = [token.id for token in self._model.tokenize(part)]
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        parts = self._parts(text)
        if len(self._known) > _KEPT:
            self._known.clear()
        known = self._known
        for part in parts:
            if part not in known:
                known[part] = self._ids(part)
        return b"".join([known[part] for part in parts])


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process; it outlives a task, with the words it has met."""
    return WordEncoder(path)


def cut_texts(df: DataFrame, key: str, text: str, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``length`` ids of every text, its end id included: key, start, length, ids_crc32, doc_tokens."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            keys = batch.column(0)
            for first, texts in text_slices(batch.column(1)):
                rows, starts, lengths, sums, totals = [], [], [], [], []
                for row, text_value in enumerate(texts.to_pylist(), first):
                    ids = encoder.encode(text_value) + end
                    for low in range(0, len(ids), 4 * length):
                        piece = ids[low : low + 4 * length]
                        rows.append(row)
                        starts.append(low // 4)
                        lengths.append(len(piece) // 4)
                        sums.append(zlib.crc32(piece))
                        totals.append(len(ids) // 4)
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals))],
                    [key, "start", "length", "ids_crc32", "doc_tokens"],
                )

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(cut, f"`{key}` {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def pack_lot(demands: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each row of ``demands`` and its order there; no bin exceeds ``limits`` in any column.

    A bin opens with the largest piece left, then takes the fitting piece with
    the largest dot product of its demands and the free room (both as shares
    of the limits) until none fits. Equal demands are handled as one kind.
    """
    kinds, kind_of = np.unique(demands, axis=0, return_inverse=True)
    kind_of = kind_of.reshape(-1)
    order = np.argsort(kind_of, kind="stable")
    left = np.bincount(kind_of, minlength=len(kinds))
    next_piece = np.concatenate([[0], np.cumsum(left)[:-1]])
    shares = kinds / limits
    size = shares.max(axis=1, initial=0)
    bins, places = np.zeros(len(demands), np.int64), np.zeros(len(demands), np.int64)
    room, current, place = limits.astype(np.int64), 0, 0
    for _ in range(len(demands)):
        fits = (left > 0) & (kinds <= room).all(axis=1)
        if not fits.any():
            room, current, place = limits.astype(np.int64), current + 1, 0
            fits = left > 0
        worth = size if place == 0 else shares @ (room / limits)
        best = int(np.argmax(np.where(fits, worth, -1.0)))
        piece = order[next_piece[best]]
        bins[piece], places[piece] = current, place
        next_piece[best] += 1
        left[best] -= 1
        room = room - kinds[best]
        place += 1
    return bins, places


def pack_pieces(pieces: DataFrame, tokens: str, loss_tokens: str, *, max_tokens: int = SEQUENCE_TOKENS,
                max_segments: int = SEGMENTS, max_loss_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id``, ``segment`` (order in the sequence) and ``offset`` (tokens before it there).

    No sequence exceeds any of the three limits; a piece that alone does is an
    error. Empty tables stay empty. Rows may repeat. ``pieces`` is read twice
    and should be a written table.
    """
    total = pieces.count()
    lots = max(1, -(-total // LOT))
    limits = np.array([max_tokens, max_segments, max_loss_tokens])

    def pack(lot: pd.DataFrame) -> pd.DataFrame:
        lot = lot.sort_values(list(lot.columns), ignore_index=True)
        demands = np.column_stack([lot[tokens], np.ones(len(lot), np.int64), lot[loss_tokens]])
        if (demands > limits).any():
            raise ValueError("a piece exceeds the limits of a sequence")
        bins, places = pack_lot(demands, limits)
        lot["sequence_id"], lot["segment"] = bins + lot["_lot"] * 2**32, places
        lot = lot.sort_values(["sequence_id", "segment"], ignore_index=True)
        lot["offset"] = lot.groupby("sequence_id")[tokens].cumsum() - lot[tokens]
        return lot.drop(columns="_lot")

    columns = pieces.drop("sequence_id", "segment", "offset")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema.fields)
    dealt = columns.withColumn("_lot", F.pmod(F.xxhash64(*columns.columns), F.lit(lots)))
    return dealt.groupBy("_lot").applyInPandas(pack, f"{schema}, sequence_id long, segment long, offset long")


def packed_texts(df: DataFrame, tokenizer: str) -> DataFrame:
    """Every id of all texts of ``df`` (doc_id, text) in exactly one sequence of at most 2048; null text is empty.

    All ids of a piece but its first bear loss, as nothing in the sequence leads up to that one.
    """
    pieces = written(cut_texts(df, "doc_id", "text", tokenizer).withColumn("loss_tokens", F.col("length") - 1), "pieces")
    return pack_pieces(pieces, "length", "loss_tokens", max_loss_tokens=SEQUENCE_TOKENS - 1).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed, tokenised with the word BPE in the folder that TOKENIZER_DIR names."""
    return packed_texts(documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
