"""Fill-in-the-middle texts, SentencePiece ids and the source audit against plain Python on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from made_up import SCHEMA, corpus
from slatework.llm import fill_in_middle as middle
from slatework.llm import piece_tokens, source_audit
from slatework.llm.transducer import Transducer

# Made-up texts: marks inside, multibyte characters at every place, white space at either end.
ODD = ["a<P>b c", "é", "  x", "x  ", "日本 語 𐍈𐍈", "<S", "<P <S> M>", "\n", "aé日𐍈 " * 50, "<", "S> <", None, ""]
UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def rows() -> list[tuple]:
    return corpus() + [(10_000 + i, ODD[i % len(ODD)], None, None, None) for i in range(20 * len(ODD))]


@pytest.mark.parametrize("unit", ["word", "character"])
def test_texts_are_cut_and_restored(spark, unit):
    df = spark.createDataFrame(rows(), SCHEMA).withColumn("form", F.lit("old"))
    done = middle.fill_in_middle(df, "doc_id", "text", unit=unit).withColumn("restored", middle.restore(F.col("output"), F.col("form")))
    texts, seen = {row[0]: row[1] or "" for row in rows()}, Counter()
    for row in done.collect():
        text = texts[row["doc_id"]]
        parts = UNITS.findall(text) if unit == "word" else list(text)
        h = [int(hashlib.sha256(f"42:{row['doc_id']}".encode()).hexdigest()[i:i + 8], 16) for i in range(0, 32, 8)]
        low, high = sorted(x % (len(parts) + 1) for x in h[:2])
        p, m, s = "".join(parts[:low]), "".join(parts[low:high]), "".join(parts[high:])
        plain = not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50
        form = "plain" if plain else "spm" if h[3] % 100 < 80 else "psm"
        expected = {"plain": text, "psm": f"<P>{p}<S>{s}<M>{m}", "spm": f"<S>{s}<P>{p}<M>{m}"}[form]
        assert (row["n"], row["form"], row["output"], row["restored"]) == (len(parts), form, expected, text)
        assert (row["prefix_chars"], row["middle_chars"]) == ((None, None) if plain else (len(p), len(m)))
        seen[form] += 1
    assert min(seen.values()) > 5 and sum(seen.values()) == len(rows())
    assert middle.fill_in_middle(df.limit(0), "doc_id", "text").count() == 0


def test_only_multibyte_characters_are_indexed():
    text = "".join(random.Random(4).choices("ab é日𐍈", weights=[9, 9, 9, 1, 1, 1], k=3000))
    index = middle.CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    places = np.arange(len(text) + 1)
    at = np.array([len(text[:i].encode()) for i in places])
    assert (index.bytes(places) == at).all() and (index.characters(at) == places).all()
    assert len(index.at_byte) == sum(ord(c) > 127 for c in text)


def test_ids_are_those_of_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    rng = random.Random(6)
    pieces = [model.id_to_piece(i) for i in range(259, model.get_piece_size())]
    texts = [row[1] for row in rows()] + ["".join(rng.choices(pieces, k=rng.randint(1, 9))) for _ in range(2000)]
    texts += ["".join(rng.choices("aeinrst  \n▁oé日\x00𐍈²½.,", k=rng.randint(0, 40))) for _ in range(2000)] + ["x" * 50_000, " " * 999, "<s>a</s><0x0A>"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("old"))
    done = piece_tokens.decode_ids(piece_tokens.encode_texts(df, "text", path), "ids", path).collect()
    assert len(done) == len(texts)
    for row in done:
        ids = model.encode(texts[row["doc_id"]] or "")
        assert row["ids"] == ids and row["decoded"] == (model.decode(ids) if ids else "")
    assert piece_tokens.encode_texts(df.limit(0), "text", path).count() == 0


def test_a_transducer_gives_the_order_of_its_terms():
    rng = random.Random(8)
    terms = sorted({"".join(rng.choices("abcé日", k=rng.randint(1, 7))).encode() for _ in range(2000)})
    found = Transducer.build(terms)
    asked = [*terms, b"zz", b"abcabcabcabc", terms[5] + b"a" * 9]
    bounds = np.cumsum([0, *map(len, asked)])
    expected = [*range(len(terms)), *(terms.index(t) if t in terms else -1 for t in asked[len(terms):])]
    assert found.ordinals(np.frombuffer(b"".join(asked), np.uint8), bounds[:-1], bounds[1:]).tolist() == expected
    assert [found.spell(i) for i in range(len(terms))] == terms
    # Endings are shared: words of one ending need few states.
    assert len(Transducer.build(sorted(f"{c}ending".encode() for c in "abcdefgh")).final) == 8
    assert Transducer.build([]).ordinals(np.zeros(1, np.uint8), np.array([0]), np.array([1])).tolist() == [-1]


def audited(rows: list[tuple], ranks: int = 200) -> set[tuple]:
    """What the audit should find, by comparing everything."""
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    fold = {i: i + 32 for i in range(65, 91)}
    documents, counts, out = defaultdict(Counter), defaultdict(Counter), set()
    groups = defaultdict(set)
    for _, text, lang, source, _ in rows:
        words = term.findall((text or "").translate(fold))
        documents[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
        groups[lang or ""].add(source or "")
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]
        whole = sum((counts[lang, s] for s in sources), Counter())
        total = lambda c: sum(c[t] for t in kept) + len(kept)
        p = lambda c, t, n: 1 + 10**9 * (c[t] + 1) // n
        n = {s: total(counts[lang, s]) for s in sources}
        for s in sources:
            own = counts[lang, s]
            pairs = []
            for o in sources - {s}:
                values = [(p(own, t, n[s]), p(counts[lang, o], t, n[o])) for t in kept]
                pairs.append((o, sum((a - b) ** 2 // b for a, b in values)))
            told = [(t, p(own, t, n[s]), p(whole, t, total(whole))) for t in kept if own[t]]
            told = [(t, (a - b) ** 2 // b) for t, a, b in told if a > b]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", told, ranks)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, item, value, i) for i, (item, value) in enumerate(items[:most], 1)}
    return out


@pytest.mark.parametrize("small", [False, True])
def test_audit_equals_plain_counts(spark, monkeypatch, small):
    if small:  # many transducers, held a few at a time, and small blocks
        monkeypatch.setattr(source_audit, "PART_TERMS", 60)
        monkeypatch.setattr(source_audit, "HELD_TERMS", 150)
        monkeypatch.setattr(source_audit, "CELLS", 64)
    made = [*corpus(), (1, "Ünder ünder Über", "de", "a", 1), (1, "Ünder ünder über", "de", "a", 1), (2, "ünder 日本", "de", None, 1), (3, None, "de", "c", None),
            (4, "unheard", "xx", "a", 1), (5, "of", "xx", "b", 1), (None, None, None, None, None)]
    df = spark.createDataFrame(made, SCHEMA).withColumns({c: F.lit("old") for c in ("place", "part", "p", "n")})
    found = source_audit.audit_sources(df, "text", "lang", "source", ranks=20).collect()
    assert {tuple(r) for r in found} == audited(made, 20) and len(found) == len(audited(made, 20))
    assert source_audit.audit_sources(df.limit(0), "text", "lang", "source").count() == 0
