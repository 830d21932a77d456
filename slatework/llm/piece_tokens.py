"""Encode texts with a SentencePiece BPE model and decode them again.

Instead of merging pairs in order of their score, the encoder finds for each
prefix of a word the one token that its encoding ends with. An automaton lists
the tokens that end at a place; the right one is compatible with the last
token of the prefix before it: merging the two tokens' characters gives back these
two tokens. The ids are then read from the end. The work grows with the length
of a text, also where it has no white space.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents
from .words import text_slices

#: The character that stands for a space.
SPACE = "▁"
#: Words and pairs of tokens that a worker remembers, and the longest word worth it.
_KEPT, _KEPT_LENGTH = 200_000, 40
_NEVER = float("-inf")


class PieceEncoder:
    """Token ids of texts by a BPE model with byte fallback."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.processor = model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        if any(model.is_unused(i) for i in ids) or not any(model.is_byte(i) for i in ids):
            raise ValueError(f"{path} has unused pieces or no byte fallback")
        self._ids = {model.id_to_piece(i): i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        self._scores = {piece: model.get_score(i) for piece, i in self._ids.items()}
        self._bytes = [model.piece_to_id(f"<0x{i:02X}>") for i in range(256)]
        self._ending = ahocorasick.Automaton()
        #: For each token the scores of the merges that make it, and its last and its first part before and after each of them.
        self._made: dict[str, tuple[list[float], list[str], list[str]]] = {}
        for piece in self._ids:
            if made := self._merge(piece):
                self._made[piece] = made
                self._ending.add_word(piece, piece)
        self._ending.make_automaton()
        self._words = self._cutter()
        self._pairs: dict[tuple[str, str], bool] = {}
        self._known: dict[str, bytes] = {}

    def _cutter(self) -> re.Pattern:
        """Cuts texts into words, which are encoded on their own: letters or other characters, with the spaces
        before them. Where some token would be cut, words end at spaces only, and if need be not at all."""
        marks = "".join(sorted({c for piece in self._ids for c in piece if c.isalnum() and not c.isalpha()}))
        letter = f"[^\\W\\d_{re.escape(marks)}]"
        finest = f"{SPACE}*(?:{letter}+|(?:(?!{letter}|{SPACE})[\\s\\S])+)|{SPACE}+"
        for pattern in map(re.compile, (finest, f"{SPACE}*[^{SPACE}]+|{SPACE}+")):
            if all(len(pattern.findall(piece)) == 1 for piece in self._ids):
                return pattern
        return re.compile(r"[\s\S]+")

    def _merge(self, text: str) -> tuple[list[float], list[str], list[str]] | None:
        """How merging makes one token of ``text``, if it does: the pair of the best score first, the leftmost of equals."""
        parts, scores = list(text), []
        lasts, firsts = [parts[-1]], [parts[0]]
        while len(parts) > 1:
            pairs = [(self._scores.get(a + b, _NEVER), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            score, i = max(pairs)
            if score == _NEVER:
                return None
            parts[-i : 2 - i] = [parts[-i] + parts[1 - i]]
            scores.append(score)
            lasts.append(parts[-1])
            firsts.append(parts[0])
        return [*scores, _NEVER], lasts, firsts

    def _compatible(self, left: str, right: str) -> bool:
        """Whether no merge joins the two tokens while they are made side by side."""
        left_scores, lasts, _ = self._made.get(left) or ([_NEVER], [left], [left])
        right_scores, _, firsts = self._made[right]
        i = j = 0
        while True:
            a, b, across = left_scores[i], right_scores[j], self._scores.get(lasts[i] + firsts[j], _NEVER)
            if across > a and across >= b:
                return False
            if a >= b:
                if a == _NEVER:
                    return True
                i += 1
            else:
                j += 1

    def word_ids(self, word: str) -> list[int]:
        # The last token of each prefix; characters outside the vocabulary are tokens of their own.
        last = [None if c in self._ids else c for c in word]
        for end, piece in self._ending.iter(word):
            if last[end] is None:
                before = end - len(piece)
                if before < 0:
                    last[end] = piece
                    continue
                pair = (last[before], piece)
                fits = self._pairs.get(pair)
                if fits is None:
                    if len(self._pairs) > _KEPT:
                        self._pairs.clear()
                    fits = self._pairs[pair] = self._compatible(*pair)
                if fits:
                    last[end] = piece
        ids, end = [], len(word) - 1
        while end >= 0:
            piece = last[end]
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids += [self._bytes[b] for b in reversed(piece.encode())]
            end -= len(piece)
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        words, known, out = self._words.findall(self.processor.normalize(text)), self._known, []
        for word in words:
            ids = known.get(word)
            if ids is None:
                ids = np.array(self.word_ids(word), np.int32).tobytes()
                if len(word) <= _KEPT_LENGTH:
                    if len(known) > _KEPT:
                        known.clear()
                    known[word] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), np.int32)


@functools.cache
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this process; it outlives a task, with the words it has met."""
    return PieceEncoder(path)


@functools.cache
def _decoder(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def _schema(df: DataFrame, added: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields), added])


def encode_texts(df: DataFrame, text: str, model: str, out: str = "ids") -> DataFrame:
    """``df`` with the token ids ``out`` of each text in place of the text, without begin and end ids.

    ``model`` is the path of a BPE model with byte fallback, which every
    worker can read. Null and empty texts have no ids. A column ``out`` is replaced;
    an empty table stays empty.
    """
    df = df.select(*[c for c in df.columns if c not in (text, out)], F.col(text).alias(out))
    columns = df.columns[:-1]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            for first, texts in text_slices(batch.column(len(columns))):
                ids = [encoder.encode(t) for t in texts.to_pylist()]
                bounds = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*batch.slice(first, len(texts)).columns[:-1], lists], [*columns, out])

    return df.mapInArrow(encode, _schema(df.select(*columns), f"`{out}` array<int>"))


def decode_ids(df: DataFrame, ids: str, model: str, out: str = "decoded") -> DataFrame:
    """``df`` with the text ``out`` that each row's token ids stand for; null for null ids. A column ``out`` is replaced."""
    df = df.select(*[c for c in df.columns if c != out])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(model)
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index(ids))
            texts = [None if i is None else decoder.decode(i.tolist()) if len(i) else "" for i in lists.to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, out])

    return df.mapInArrow(decode, _schema(df, f"`{out}` string"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them, by the model in the folder that TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    done = decode_ids(encode_texts(documents(spark, tables_dir).select("doc_id", "text"), "text", model), "ids", model)
    return done.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
