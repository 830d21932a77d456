"""Language labels, quality rules and the quality classifier: held-out accuracy on made-up texts, counts by brute force."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from made_up import SCHEMA, WORD, corpus
from slatework.llm import language, quality_classifier, quality_rules

SPOKEN = {
    "en": "the house and the garden with many trees that were growing there for some time",
    "de": "das Haus und der Garten mit vielen Bäumen die dort schon eine Zeit lang wachsen",
    "ru": "дом и сад со многими деревьями",
}


def test_language_of_new_texts(spark):
    rng = random.Random(3)
    text = lambda lang, n: " ".join(rng.choices(SPOKEN[lang].split(), k=n))
    known = spark.createDataFrame([(text(lang, 30), lang) for lang in SPOKEN for _ in range(20)], "text string, lang string")
    model = language.learn_languages(known, "text", "lang")
    rows = [(text(lang, 12), lang) for lang in SPOKEN for _ in range(10)]
    rows += [(None, "und"), ("", "und"), ("12 ... !", "und"), (text("de", 40) + " " + text("en", 9), "de")]
    found = language.label_languages(spark.createDataFrame(rows, "text string, truth string"), "text", model)
    assert found.where("lang_pred <> truth").count() == 0
    assert found.where("score < 0 or score > 1 or (lang_pred = 'und' and score <> 0)").count() == 0
    assert found.count() == len(rows)


def test_text_measures_equal_plain_counts(spark):
    texts = {row[0]: row[1] or "" for row in corpus()} | {-1: "#a $b\n#a $b\n\n\nc|d", -2: "w " * 7, -3: "w " * 9}
    measured = quality_rules.text_measures(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), "text")
    for row in measured.collect():
        words, lines = WORD.findall(texts[row["doc_id"]]), [x for x in texts[row["doc_id"]].split("\n") if WORD.search(x)]
        places = {}
        for i in range(len(words) - 7):
            places.setdefault(tuple(words[i:i + 8]), []).append(i)
        repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"], row["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert row["n_symbols"] == sum(texts[row["doc_id"]].count(c) for c in "#*$%&|<>")


def test_votes_reveal_reliable_rules(spark):
    # Made-up votes: the first two rules are mostly right about bad texts, the third votes at random there.
    rng = random.Random(1)
    rows = []
    for i in range(2000):
        good = i % 5 > 0
        rows.append((good, *[1 if good else -1 if rng.random() < p else 1 for p in (0.9, 0.9, 0.5)]))
    votes = spark.createDataFrame(rows, "truth boolean, a int, b int, c int")
    start = quality_rules.Reliability(0.9, [0.98] * 3, [0.5] * 3)
    found = quality_rules.estimate_reliability(votes, ["a", "b", "c"], start)
    assert 0.75 < found.good < 0.85 and found.right_on_bad[0] > 0.8 and found.right_on_bad[2] < 0.6
    kept = votes.withColumn("kept", found.posterior(["a", "b", "c"]) >= 0.5)
    assert kept.where("truth and not kept").count() == 0 and kept.where("kept and not truth").count() < 40
    assert quality_rules.estimate_reliability(votes.limit(0), ["a", "b", "c"], start).good == 0.9


def test_one_bad_vote_does_not_decide(spark):
    # Made-up votes: junk fails two overlapping rules, and one good text in fifty fails a third rule alone.
    rows = [(-1, -1, 1)] * 80 + [(-1, -1, -1)] * 20 + [(1, 1, -1)] * 18 + [(1, 1, 1)] * 882
    votes = spark.createDataFrame(rows, "a int, b int, c int")
    found = quality_rules.estimate_reliability(votes, ["a", "b", "c"], quality_rules.Reliability(0.9, [0.98] * 3, [0.5] * 3))
    kept = votes.where(found.posterior(["a", "b", "c"]) >= 0.5)
    assert kept.count() == 900 and kept.where("a < 0").count() == 0


def test_repeated_lines_alone_are_no_junk(spark):
    # Made-up texts: junk ends its words in symbols, and some good texts repeat a short line.
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghijklm", k=rng.randint(3, 8)))
    good = [" ".join(word() for _ in range(60)) for _ in range(300)]
    lines = ["\n".join([*(" ".join(word() for _ in range(6)) for _ in range(6)), *["see the list"] * 4]) for _ in range(5)]
    junk = [" ".join(word() + rng.choice(["###", "$$$", "&&&"]) for _ in range(60)) for _ in range(30)]
    df = spark.createDataFrame([(t, kind) for kind, texts in (("good", good), ("lines", lines), ("junk", junk)) for t in texts], "text string, kind string")
    judged = quality_rules.judge_quality(df, "text").groupBy("kind").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    assert {r["kind"]: r["kept"] for r in judged.collect()} == {"good": 1, "lines": 1, "junk": 0}


def test_many_languages(spark):
    # Made-up languages, each of words of its own.
    rng = random.Random(4)
    own = {f"l{i:03}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(12)] for i in range(200)}
    text = lambda lang, n: " ".join(rng.choices(own[lang], k=n))
    model = language.learn_languages(spark.createDataFrame([(text(lang, 60), lang) for lang in own], "text string, lang string"), "text", "lang")
    rows = [(text(lang, 20), lang) for lang in own] + [(text("l150", 100_000), "l150")]
    found = language.label_languages(spark.createDataFrame(rows, "text string, truth string"), "text", model)
    assert found.where("lang_pred <> truth").count() <= 2 and found.where("truth = 'l150' and lang_pred <> truth").count() == 0


def test_spans_are_the_best_ones():
    # Every labelling of short made-up texts is tried.
    rng = np.random.default_rng(5)
    first = np.array([0, 4, 4, 9])
    scores = rng.normal(size=(9, 3)).astype(np.float32) * 3
    found = language.viterbi(scores, first, 2.0)
    for low, high in zip(first, first[1:]):
        worth = lambda labels: sum(scores[low + i, k] for i, k in enumerate(labels)) - 2.0 * sum(a != b for a, b in zip(labels, labels[1:]))
        assert worth(found[low:high].tolist()) >= max(map(worth, product(range(3), repeat=int(high - low)))) - 1e-4


def test_clean_texts_stay(spark):
    judged = quality_rules.judge_quality(spark.createDataFrame(corpus(), SCHEMA), "text")
    assert judged.where("n_words >= 30 and n_repeat_words = 0 and not kept").count() == 0
    assert judged.where("kept and n_words < 20").count() == 0
    assert judged.count() == len(corpus())


def test_sites_lend_their_quality(spark):
    # Made-up evidence: one host of good texts, one of bad ones; both have a text without evidence.
    rows = [("good", "p", 3.0)] * 30 + [("bad", "p", -3.0)] * 30 + [("good", "p", 0.0), ("bad", "p", 0.0), (None, None, 0.0)]
    found = quality_classifier.score_with_sites(spark.createDataFrame(rows, "host string, path string, evidence double"), "evidence", 0.0, "host", "path")
    plain = {r["host"]: r["quality"] for r in found.where("evidence = 0").collect()}
    assert plain["good"] > plain[None] > plain["bad"]
    assert found.where(F.col("quality").between(0, 1)).count() == len(rows)


def test_classes_of_texts_left_out_of_learning(spark):
    # Made-up texts: bad ones hold some words that good ones lack. Half of them are learned from.
    rng = random.Random(12)
    plain, bad = ([f"{kind}{''.join(rng.choices('abcdefgh', k=5))}" for _ in range(60)] for kind in "pb")
    text = lambda good: " ".join(rng.choices(plain, k=40) + ([] if good else rng.choices(bad, k=4)))
    rows = [(text(i % 4 > 0), i % 4 > 0, i % 8 < 4, None if i % 9 == 0 else f"h{i % 3}", None, "old") for i in range(800)]
    df = spark.createDataFrame(rows, "text string, good boolean, known boolean, host string, path string, evidence string")
    model = quality_classifier.learn_words(df.where("known"), "text", "good")
    judged = quality_classifier.classify(df.where("not known"), "text", model, "host", "path")
    assert judged.count() == 400 and judged.where("kept = good").count() > 390
    odd = spark.createDataFrame([(None, None, None), ("", "h", None)], "text string, host string, path string")
    assert quality_classifier.classify(odd, "text", model, "host", "path").where("quality between 0 and 1").count() == 2
    assert quality_classifier.classify(df.limit(0), "text", model, "host", "path").count() == 0
    untaught = quality_classifier.learn_words(df.limit(0), "text", "good")
    assert not untaught.weights.any()
