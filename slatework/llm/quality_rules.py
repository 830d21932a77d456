"""Judge text quality by rules that vote or abstain, weighed by how reliable they prove to be.

No rule decides alone. Rules overlap, so bad text usually fails several of them.
Expectation-maximisation over the counts of vote patterns estimates how often
each rule is right about good and about bad text, from a prior that the votes
move; the posterior probability of good text then replaces an all-must-pass filter.
Only built-in column functions run on the texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import WORD, documents, written

#: Votes that a rule's prior counts for.
PRIOR_VOTES = 20.0

MEASURES = ["n_words", "word_chars", "n_distinct", "n_symbols", "n_symbol_ends", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks"]

_SPACES = " \t\n\x0b\f\r"


def _words(text: Column) -> Column:
    bare = F.btrim(text, F.lit(_SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))


def _joined_hashes(hashes: str, width: int) -> Column:
    """From hashes of ``width`` words at each position, hashes of twice as many; the last ``width`` are of fewer."""
    return F.zip_with(hashes, F.slice(hashes, F.lit(width + 1), F.size(hashes)), lambda a, b: F.xxhash64(a, b))


def text_measures(df: DataFrame, text: str) -> DataFrame:
    """``df`` without ``text``, with counts that describe it; a null text counts as empty.

    n_words, word_chars (code points in words), n_distinct words, n_symbols
    (``#*$%&|<>``), n_symbol_ends (words that end in one),
    n_lines and n_dup_lines (lines with a word; those equal to an earlier one),
    n_repeat_words (words in windows of 8 words that the text holds more than
    once), n_upper, n_marks (``!`` and ``?``). Columns of these names are replaced.
    """
    keep = [c for c in df.columns if c != text and c not in MEASURES]
    window = 8
    count = lambda pattern: F.regexp_count("_text", F.lit(pattern)).cast("long")
    measured = (
        df.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("_text"))
        .withColumn("_words", _words(F.col("_text")))
        .withColumn("_lines", F.filter(F.split("_text", "\n", -1), lambda line: line.rlike(WORD)))
        .withColumn("_hashes", F.transform("_words", lambda word: F.xxhash64(word)))
        .withColumn("n_distinct", F.size(F.array_distinct("_hashes")).cast("long"))
    )
    for width in (1, 2, 4):
        measured = measured.withColumn("_hashes", _joined_hashes("_hashes", width))
    measured = measured.select(
        *keep,
        F.slice("_hashes", F.lit(1), F.greatest(F.size("_hashes") - (window - 1), F.lit(0))).alias("_hashes"),
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_distinct",
        count(r"[#*$%&|<>]").alias("n_symbols"),
        count(r"[#*$%&|<>](?![^\x20\x09-\x0D])").alias("n_symbol_ends"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        count(r"\p{Lu}").alias("n_upper"),
        count(r"[!?]").alias("n_marks"),
    )
    # Few texts repeat a window; only those sort theirs to find where.
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    ordered = F.when(repeats, F.array_sort(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("at")))))
    measured = measured.withColumn("_sorted", ordered).drop("_hashes")
    hash_at = lambda i: F.get("_sorted", i)["h"]
    shared = F.filter(
        F.sequence(F.lit(0), F.size("_sorted") - 1),
        lambda i: hash_at(i).eqNullSafe(hash_at(i - 1)) | hash_at(i).eqNullSafe(hash_at(i + 1)),
    )
    places = F.array_sort(F.transform(shared, lambda i: F.get("_sorted", i)["at"]))
    measured = measured.withColumn("_at", F.when(F.col("_sorted").isNotNull(), places)).drop("_sorted")
    # Windows that overlap cover their shared words once.
    covered = F.aggregate(
        "_at", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-window).cast("long").alias("last")),
        lambda acc, at: F.struct((acc["n"] + F.least(F.lit(window), at - acc["last"])).cast("long").alias("n"), at.cast("long").alias("last")),
        lambda acc: acc["n"],
    )
    return measured.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_at")


@dataclass(frozen=True)
class Rule:
    """Votes bad at ``bad`` or more, good at ``good`` or less, and abstains between or without a value.

    The last two are the shares of its votes that are thought right, before any are seen.
    """

    name: str
    measure: Column
    good: float
    bad: float
    right_on_good: float = 0.98
    right_on_bad: float = 0.5

    def vote(self) -> Column:
        return F.when(self.measure >= self.bad, -1).when(self.measure <= self.good, 1).otherwise(0)


def _per(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))


def default_rules() -> list[Rule]:
    return [
        Rule("symbols", _per("n_symbols", "n_words"), 0.05, 0.2),
        Rule("symbol_ends", _per("n_symbol_ends", "n_words"), 0.03, 0.1),
        # Long texts repeat their words by nature.
        Rule("few_words", F.when(F.col("n_words") <= 2000, _per("n_words", "n_distinct")), 2.5, 4.0),
        Rule("capitals", _per("n_upper", "word_chars"), 0.15, 0.35),
        Rule("marks", _per("n_marks", "n_words"), 0.05, 0.25),
        Rule("repeated_lines", _per("n_dup_lines", "n_lines"), 0.1, 0.3),
        Rule("repeated_words", _per("n_repeat_words", "n_words"), 0.1, 0.3),
        Rule("word_length", F.abs(_per("word_chars", "n_words") - 6.5), 3.5, 7.0),
    ]


@dataclass
class Reliability:
    """The share of good texts, and for each rule how often its votes are right about good and about bad texts."""

    good: float
    right_on_good: list[float]
    right_on_bad: list[float]

    def posterior(self, votes: list[str]) -> Column:
        """The probability that a text with these votes is good; abstentions say nothing."""
        score = F.lit(math.log(self.good / (1 - self.good)))
        for vote, a, b in zip(votes, self.right_on_good, self.right_on_bad, strict=True):
            score = score + F.when(F.col(vote) > 0, math.log(a / (1 - b))).when(F.col(vote) < 0, math.log((1 - a) / b)).otherwise(0.0)
        return 1 / (1 + F.exp(-score))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def _maximise(weighed: Column, start: Column) -> Column:
    """The reliability that fits vote patterns weighed by how many ``good`` texts and texts at all (``n``) have them, and the prior ``start``."""

    def total(part: Callable[[Column], Column], where: Callable[[Column], Column] = lambda p: F.lit(True)) -> Column:
        return F.aggregate(weighed, F.lit(0.0), lambda t, p: t + F.when(where(p), part(p)).otherwise(0.0))

    def rate(part: Column, whole: Column, prior: Column) -> Column:
        return (part + PRIOR_VOTES * prior) / (whole + PRIOR_VOTES)

    def right(part: Callable[[Column], Column], side: int, prior: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(prior) - 1), lambda i: rate(
            total(part, lambda p: F.get(p["votes"], i) == side), total(part, lambda p: F.get(p["votes"], i) != 0), F.get(prior, i)))

    good, bad = lambda p: p["good"], lambda p: p["n"] - p["good"]
    return F.struct(
        rate(total(good), total(lambda p: p["n"]), start["good"]).alias("good"),
        right(good, 1, start["right_on_good"]).alias("right_on_good"),
        right(bad, -1, start["right_on_bad"]).alias("right_on_bad"))


def _posterior(now: Column, votes: Column) -> Column:
    """``Reliability.posterior`` for estimates and votes that are columns."""
    def evidence(score: Column, i: Column) -> Column:
        a, b, vote = F.get(now["right_on_good"], i), F.get(now["right_on_bad"], i), F.get(votes, i)
        return score + F.when(vote > 0, F.log(a / (1 - b))).when(vote < 0, F.log((1 - a) / b)).otherwise(0.0)

    prior = F.log(now["good"] / (1 - now["good"]))
    return 1 / (1 + F.exp(-F.aggregate(F.sequence(F.lit(0), F.size(votes) - 1), prior, evidence)))


def estimate_reliability(votes: DataFrame, names: list[str], start: Reliability, rounds: int = 30) -> Reliability:
    """Expectation-maximisation over the counts of vote patterns, at most 3 to the number of rules of them.

    ``start`` is where it begins and the prior that it is held to, worth
    ``PRIOR_VOTES`` votes of each rule. Without any votes it is returned. All
    rounds run in one query, as a fold over the gathered patterns.
    """
    counted = votes.groupBy(F.array(*names).alias("votes")).agg(F.count("*").cast("double").alias("n"))
    patterns = counted.agg(F.collect_list(F.struct("votes", "n")).alias("patterns"))

    def turn(now: Column, _: Column) -> Column:
        weighed = F.transform("patterns", lambda p: F.struct(
            p["votes"].alias("votes"), p["n"].alias("n"), (p["n"] * _posterior(now, p["votes"])).alias("good")))
        return _let(weighed, lambda w: _maximise(w, first))

    first = F.struct(
        F.lit(start.good).alias("good"), F.array(*map(F.lit, start.right_on_good)).alias("right_on_good"),
        F.array(*map(F.lit, start.right_on_bad)).alias("right_on_bad"))
    found = patterns.where(F.size("patterns") > 0).select(F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), first, turn).alias("r")).first()
    return Reliability(found["r"]["good"], found["r"]["right_on_good"], found["r"]["right_on_bad"]) if found else start


def judge_quality(df: DataFrame, text: str, rules: list[Rule] | None = None) -> DataFrame:
    """``df`` without ``text``, with its measures, ``base_failed``, ``quality`` (0 to 1) and ``kept``.

    Texts of under 20 words, or with over 30% of their words in repeated
    windows, fail outright; of the rest those more probably good than bad are
    kept. Null and empty texts fail. Repeated rows are judged alike.
    """
    rules = rules or default_rules()
    measured = written(text_measures(df, text), "text_measures")
    names = [f"_vote_{rule.name}" for rule in rules]
    voted = measured.withColumns({name: rule.vote() for name, rule in zip(names, rules, strict=True)})
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    start = Reliability(0.9, [rule.right_on_good for rule in rules], [rule.right_on_bad for rule in rules])
    # Texts that fail outright would teach the rules about a kind of bad text that they needn't find.
    quality = estimate_reliability(voted.where(~failed), names, start).posterior(names)
    return voted.withColumns({"base_failed": failed, "quality": quality}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).drop(*names)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every document, with the counts that the outright failures rest on."""
    return judge_quality(documents(spark, tables_dir).select("doc_id", "text"), "text").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
