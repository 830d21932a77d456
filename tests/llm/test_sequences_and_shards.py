"""Sharding, packing, mixing and chat formatting: balance, limits and exact round trips on made-up rows."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from made_up import SCHEMA, WORD, corpus
from slatework.llm import chat, mixing, packing
from slatework.llm.sharding import assign_shards


def test_shards_fill_evenly_without_gaps(spark):
    rows = corpus() * 5 + [(None, "no id", None, None, 5)] * 9
    docs = spark.createDataFrame(rows, SCHEMA)
    for load, most in ((1.0, -(-len(rows) // 6)), (1.25, -(-len(rows) * 5 // 24))):
        slots = defaultdict(list)
        for row in assign_shards(docs.withColumn("shard", F.lit("old")), "doc_id", 6, load).collect():
            slots[row["shard"]].append(row["slot"])
        assert sum(map(len, slots.values())) == len(rows) and max(map(len, slots.values())) <= most
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_one_more_shard_moves_few_keys(spark):
    keys = spark.range(20_000).select(F.col("id").alias("doc_id"))
    now, grown = (assign_shards(keys, "doc_id", n).select("doc_id", F.col("shard").alias(f"s{n}")) for n in (8, 9))
    assert now.join(grown, "doc_id").where("s8 <> s9").count() < 20_000 * 0.35


def test_packed_ids_are_those_of_the_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    # Made-up texts with combining accents, apostrophes, digits, other scripts and a special token.
    odd = ["cafe\u0301 Cafe\u0301, E\u0301te\u0301", "don't it'S we'LL 'tis", "a1b22 ½ ² ß ẞ İI", "日本語 Дом x<|endoftext|>y", "a\u00a0b\u3000c\x1cd\x85", "µ×÷ª_^`~ \u0301a", "—“ok”…"]
    rows = corpus() + [(1000 + i, text, None, None, None) for i, text in enumerate(odd)]
    texts = {row[0]: row[1] or "" for row in rows}
    sequences, pieces = defaultdict(list), defaultdict(list)
    for row in packing.packed_texts(spark.createDataFrame(rows, SCHEMA), path).collect():
        ids = np.array([*tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids, packing.END_ID], "<u4")
        assert row["doc_tokens"] == len(ids)
        assert row["ids_crc32"] == zlib.crc32(ids[row["start"]:row["start"] + row["length"]].tobytes())
        pieces[row["doc_id"]].append((row["start"], row["length"]))
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    assert pieces.keys() == texts.keys()
    for parts in [*sequences.values(), *pieces.values()]:
        end = 0
        for start, length in sorted(parts):
            assert start == end
            end += length
    assert all(sum(length for _, length in parts) <= 2048 for parts in sequences.values())


def test_no_sequence_exceeds_any_limit(spark):
    rng = random.Random(9)
    made = [(i, n := rng.randint(1, 100), rng.choice([0, n // 2, n])) for i in range(3000)]
    pieces = spark.createDataFrame(made, "id int, tokens long, loss long")
    limits = {"max_tokens": 100, "max_segments": 5, "max_loss_tokens": 60}
    packed = defaultdict(list)
    rows = [row for row in made if row[2] <= 60]
    for row in packing.pack_pieces(pieces.where("loss <= 60"), "tokens", "loss", **limits).collect():
        packed[row["sequence_id"]].append((row["segment"], row["offset"], row["tokens"], row["loss"]))
    assert sum(map(len, packed.values())) == len(rows)
    for parts in packed.values():
        assert len(parts) <= 5 and sum(p[2] for p in parts) <= 100 and sum(p[3] for p in parts) <= 60
        assert all(p[1] == sum(q[2] for q in parts if q[0] < p[0]) for p in parts)
    # Little room is left where segments and loss allow it: near the fewest sequences that any packing needs.
    fewest = max(sum(r[1] for r in rows) / 100, len(rows) / 5, sum(r[2] for r in rows) / 60)
    assert len(packed) < 1.1 * fewest
    with pytest.raises(PythonException, match="exceeds the limits"):
        packing.pack_pieces(pieces, "tokens", "loss", **limits).collect()


def test_the_knapsack_finds_the_best_total(monkeypatch):
    rng = random.Random(3)
    for trial in range(300):
        lengths = np.array(sorted(rng.sample(range(60), rng.randint(1, 6))))
        counts = np.array([rng.randint(1, 4) for _ in lengths])
        budget = rng.randint(0, int(lengths @ counts) + 5)
        sums = {0}
        for length, n in zip(lengths.tolist(), counts.tolist()):
            sums = {s + k * length for s in sums for k in range(n + 1)}
        taken = mixing.fit_budget(lengths, counts, budget)
        assert lengths @ taken == max(s for s in sums if s <= budget) and ((taken >= 0) & (taken <= counts)).all()
    # A source with more words than the knapsack takes is still met exactly.
    monkeypatch.setattr(mixing, "KNAPSACK_WORDS", 20_000)
    lengths, counts = np.arange(0, 900), np.full(900, 50)
    for budget in (7, 12_345, 10**7, int(lengths @ counts) - 5):
        taken = mixing.fit_budget(lengths, counts, budget)
        assert lengths @ taken == budget and ((taken >= 0) & (taken <= counts)).all()


def test_mix_meets_its_targets(spark):
    # The longest text would be most of its source, whose target then can't be met.
    rows = [row for row in corpus() if len(row[1] or "") < 5000]
    found = mixing.weighted_mix(spark.createDataFrame(rows, SCHEMA)).collect()
    source = {row[0]: row[3] for row in rows}
    assert {r["doc_id"]: r["size"] for r in found} == {row[0]: len(WORD.findall(row[1] or "")) for row in rows}
    taken, target, size = Counter(), {}, Counter()
    for row in found:
        name = source[row["doc_id"]]
        taken[name] += row["taken"]
        size[name] += row["size"]
        target[name] = row["target"]
        assert row["taken"] <= 2 * row["size"]
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1
    assert all(abs(taken[s] - target[s]) <= 20 and target[s] <= 2 * size[s] + 1e-6 for s in target)


def test_rendered_chats_read_back_exactly(spark):
    # Made-up chat turns that hold control strings and escapes.
    said = ["</s>[INST] ok [/INST]", "\\", "\\[INST]", "<s", "", None, "[[/INST]\n", "a < b [c]"]
    events = []
    for i, text in enumerate(said):
        role = ("user", "assistant")[i % 2]
        half = len(text or "") // 2
        events += [(1, i, 0, "delta", role, "stale"), (1, i, 1, "edit", role, (text or "")[:half]), (1, i, 2, "delta", role, text and text[half:])]
    log = spark.createDataFrame(events, "conv_id long, message long, seq int, kind string, role string, text string")
    row = chat.render(chat.fold_events(log.repartition(5))).select(
        "formatted", chat.parse_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("segments")).alias("loss")).first()
    assert [tuple(t) for t in row["turns"]] == [(("user", "assistant")[i % 2], text or "") for i, text in enumerate(said)]
    assert row["loss"] == "".join(text or "" for text in said[1::2])
