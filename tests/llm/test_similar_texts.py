"""Similarity join, substring deduplication and fingerprints against brute force on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from made_up import SCHEMA, WORD, corpus
from slatework.llm import fingerprints, jaccard_join
from slatework.llm.components import connected_components
from slatework.llm.substring_dedup import remove_repeats

FOLD = {i: i + 32 for i in range(65, 91)}


def linked(rows: list[tuple]) -> dict:
    """doc_id: (number of shingles, smallest id reachable) by comparing all pairs."""
    sets = {}
    for row in rows:
        words = WORD.findall((row[1] or "").translate(FOLD))
        sets[row[0]] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    least = {k: k for k in sets}
    pairs = [(a, b) for a, b in combinations(sorted(sets), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in pairs:
        before = dict(least)
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            break
    return {k: (len(sets[k]), least[k]) for k in sets}


@pytest.mark.parametrize("part_texts", [10_000, 3])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, part_texts):
    monkeypatch.setattr(jaccard_join, "PART_TEXTS", part_texts)
    monkeypatch.setattr(jaccard_join, "COMMON", 2)
    found = jaccard_join.link_texts(spark.createDataFrame(corpus(), SCHEMA), "doc_id", "text").collect()
    assert {r["doc"]: (r["n_shingles"], r["component_id"]) for r in found} == linked(corpus())
    assert len(found) == len(corpus())


def test_a_shared_passage_does_not_fill_a_task(spark, monkeypatch):
    # Made-up texts that share a passage but are no near copies, and a near copy of some of them.
    rng = random.Random(2)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage = words(60)
    texts = [passage + words(60) for _ in range(300)]
    texts += [text[:-2] + words(2) for text in texts[:20]]
    rows = [(i, " ".join(text), None, None, None) for i, text in enumerate(texts)]
    sizes, search = [], jaccard_join._search

    def measured(parts):
        sizes.extend(r["count"] for r in parts.groupBy("gathering", "part").count().collect())
        return search(parts)

    monkeypatch.setattr(jaccard_join, "_search", measured)
    monkeypatch.setattr(jaccard_join, "PART_TEXTS", 40)
    monkeypatch.setattr(jaccard_join, "COMMON", 2)
    found = jaccard_join.link_texts(spark.createDataFrame(rows, SCHEMA), "doc_id", "text").collect()
    assert {r["doc"]: (r["n_shingles"], r["component_id"]) for r in found} == linked(rows)
    assert 20 < max(sizes) < 80


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(200, 200), (301, 300), (300, 301)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)} | {200: 200, 300: 300, 301: 300}
    assert found == expected


def test_every_word_in_a_repeated_window_goes(spark):
    words = {row[0]: WORD.findall(row[1] or "") for row in corpus()}
    windows = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    for row in remove_repeats(spark.createDataFrame(corpus(), SCHEMA), "doc_id", "text").collect():
        w = words[row["doc_id"]]
        gone = {j for i in range(len(w) - 34) if windows[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        assert (row["n_words"], row["n_removed"]) == (len(w), len(gone))
        assert row["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
        assert WORD.findall(row["text"] or "") == WORD.findall(kept)


def test_a_shared_opening_shorter_than_a_window_stays(spark):
    # Made-up texts with one of a few openings of 20 words, and one passage that really repeats: only the latter goes, whatever texts stand around.
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    openings, passage = [words(20) for _ in range(15)], words(40)
    texts = [openings[i % 15] + words(40 + i % 7) + (passage if i % 2 else []) for i in range(600)]
    texts += [words(rng.randint(1, 60)) for _ in range(600)]
    rng.shuffle(texts)
    rows = [(i, " ".join(text), None, None, None) for i, text in enumerate(texts)]
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA), "doc_id", "text").collect()
    assert {r["doc_id"]: r["n_removed"] for r in found} == {i: 40 * (text[-40:] == passage) for i, text in enumerate(texts)}


def test_one_copy_of_a_passage_can_stay(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(i, " ".join(f"t{i}x{j}" for j in range(30)) + " " + passage, None, None, None) for i in (7, 3, 9)]
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA), "doc_id", "text", keep_first=True).collect()
    assert {r["doc_id"]: r["n_removed"] for r in found} == {3: 0, 7: 60, 9: 60}


def likenesses(spark, pairs: list[tuple[str, str]]) -> list:
    rows = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "id int, a string, b string")
    x, y = (fingerprints.weighted_samples(rows, ["id"], side, out) for side, out in (("a", "x"), ("b", "y")))
    return rows.join(x, "id").join(y, "id").select("a", "b", fingerprints.likeness(F.col("x"), F.col("y")).alias("likeness")).collect()


def test_likeness_follows_weighted_jaccard(spark):
    texts = [row[1] for row in corpus() if len(WORD.findall(row[1] or "")) > 100][:12]
    pairs = [(a, b) for a in texts for b in (a, " ".join(a.split()[: len(a.split()) // 2] + texts[0].split()))]
    rows = likenesses(spark, pairs)
    errors = []
    for row in rows:
        a, b = Counter(WORD.findall(row["a"])), Counter(WORD.findall(row["b"]))
        errors.append(row["likeness"] - sum((a & b).values()) / sum((a | b).values()))
        assert row["a"] != row["b"] or row["likeness"] == 1
    assert abs(sum(errors) / len(errors)) < 0.08 and max(map(abs, errors)) < 0.35


def test_frequent_words_count_in_full(spark):
    # Made-up texts that share one word 1,000 times and differ in 63 others: similarity 1000 / 1126.
    others = lambda i, side: " ".join(f"{side}{i}x{j}" for j in range(63))
    pairs = [("the " * 1000 + others(i, "a"), "the " * 1000 + others(i, "b")) for i in range(10)]
    found = [row["likeness"] for row in likenesses(spark, pairs)]
    assert abs(sum(found) / len(found) - 1000 / 1126) < 0.1


def test_texts_without_words_are_alike(spark):
    assert [row["likeness"] for row in likenesses(spark, [(None, " \n")])] == [1]
    assert [row["likeness"] for row in likenesses(spark, [("", "word")])] == [0]


def fingerprinted(spark, rows: list[tuple]) -> DataFrame:
    return fingerprints.weighted_samples(spark.createDataFrame(rows, "id int, part int, text string"), ["id", "part"], "text", "symbols")


def test_words_are_counted_inside_their_text(spark):
    # No aggregation may hold a row for each word of each text.
    plan = fingerprinted(spark, [(1, 1, "a b")])._jdf.queryExecution().optimizedPlan().toString()
    grouped = [{c.split("#")[0] for c in keys.split(", ")} for keys in re.findall(r"Aggregate \[(.*?)\]", plan)]
    assert grouped and all(keys <= {"id", "part", "_total"} for keys in grouped)


def test_fingerprints_of_repeated_keys_null_keys_and_outer_white_space(spark):
    # Made-up texts: a repeated row counts its words twice, like one text that holds them twice.
    once = " ".join(f"w{i}" for i in range(40))
    rows = [(1, None, once), (1, None, once), (2, 0, f"{once} {once}"), (3, 0, once), (None, 3, f" \n{once}\t"), (4, 0, None), (5, 0, " "), (6, 0, "")]
    found = {r["id"]: r["symbols"] for r in fingerprinted(spark, rows).collect()}
    assert found[1] == found[2] != found[3] == found[None] and len(found[3]) == 64
    assert found[4] == found[5] == found[6] == [] and len(found) == 7
