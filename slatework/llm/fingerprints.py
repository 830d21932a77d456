"""Fingerprint texts by consistent weighted sampling of their words.

A text is a bag of words weighted by their counts. For each symbol of the
fingerprint, every distinct word draws a gamma-based sample that depends on the
word, its weight and the symbol's place only; the smallest one gives the symbol.
Two texts agree in a symbol with the probability of their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger.
Built-in functions only. Samples are drawn in rows of words and not in arrays,
as Spark compiles expressions on rows but interprets those on array elements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Symbols of a fingerprint.
SYMBOLS = 64
#: The smallest sample of a text, times its number of words, is below this.
SURELY_BELOW = 30.0


def _uniform(bits: Column, shift: int) -> Column:
    """Sixteen of the bits as a number between 0 and 1."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit(0xFFFF)) + 0.5) / 65536.0


def _sample(word: Column, log_weight: Column, bar: Column, place: int) -> Column:
    """Log of the word's sample; null for no word, and for a sample that is surely above ``bar`` / weight.

    With r and c drawn from Gamma(2, 1) and b uniform, the weight is rounded to
    y = exp(r (t - b)), t = floor(ln(weight) / r + b), and the sample is c / (y exp(r)).
    As y is at most the weight and c = -ln(v) at least 1 - v, the sample is at least
    (1 - v) exp(-r) / weight. That takes no logarithm, and rules most words out.
    """
    bits = F.xxhash64(word, F.lit(place)).bitwiseXOR(word)
    u, v = _uniform(bits, 0) * _uniform(bits, 16), _uniform(bits, 32) * _uniform(bits, 48)
    r, b = -F.log(u), _uniform(F.xxhash64(bits), 0)
    return F.when((1.0 - v) * u <= bar, F.log(-F.log(v)) - r * (F.floor(log_weight / r + b) - b + 1.0))


def weighted_samples(df: DataFrame, keys: list[str], text: str, out: str) -> DataFrame:
    """``keys`` of each row of ``df`` and ``out``: the text's symbols as integers (place and symbol); none for null text or text without words.

    ``keys`` tell the rows apart. Words are runs of characters other than ASCII
    white space. Equal texts have equal symbols. Where the rows are dealt out by
    some of the keys already, as after a join on them, nothing is shuffled.
    Words are counted inside their text: a table of the words of all texts in a
    task would outgrow its memory. Rows with equal keys and equally many words
    count as one text.

    The smallest sample of a text of n words is exponential with rate n, so it
    lies below ``SURELY_BELOW`` / n but for a chance of 1e-13, and only samples
    that may lie there are worked out.
    """
    words = F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+")
    words = df.select(*keys, F.transform(words, lambda word: F.xxhash64(word)).alias("_words"))
    # White space at either end of a text leaves an empty word there.
    words = words.withColumn("_total", F.greatest(F.size("_words") - 2, F.lit(1)))
    words = words.groupBy(*keys, "_total").agg(F.sort_array(F.flatten(F.collect_list("_words"))).alias("_words"))
    # Equal words stand together now, so a word's count is the length of its run.
    edges = lambda step: F.filter(
        F.sequence(F.lit(0), F.size("_words") - 1), lambda i: ~F.get("_words", i).eqNullSafe(F.get("_words", i + step)))
    runs = words.select(*keys, "_total", "_words", F.explode(F.arrays_zip(edges(-1).alias("first"), edges(1).alias("last"))).alias("_run"))
    counted = runs.select(
        *keys, "_total", F.nullif(F.get("_words", "_run.first"), F.xxhash64(F.lit(""))).alias("_word"),
        (F.col("_run.last") - F.col("_run.first") + 1).alias("_n"))
    weighted = counted.select(*keys, "_word", F.log("_n").alias("_log"), (F.col("_n") * SURELY_BELOW / F.col("_total")).alias("_bar"))
    samples = [F.min(_sample(F.col("_word"), F.col("_log"), F.col("_bar"), i)).alias(f"_{i}") for i in range(SYMBOLS)]
    least = weighted.groupBy(*keys).agg(F.count("_word").alias("_some"), *samples)
    # A sample tells its word and rounded weight, so a part of its hash serves as symbol.
    symbols = F.array(*[(F.xxhash64(f"_{i}").bitwiseAND(F.lit(0xFFFF)) + (i << 16)).cast("int") for i in range(SYMBOLS)])
    return least.select(*keys, F.when(F.col("_some") == 0, F.array().cast("array<int>")).otherwise(symbols).alias(out))


def as_text(symbols: Column) -> Column:
    """A fingerprint as text: six hexadecimal digits for each symbol."""
    return F.array_join(F.transform(symbols, lambda x: F.lpad(F.lower(F.hex(x)), 6, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of places in which both texts have the same symbol; 1 where both have none."""
    places = F.greatest(F.size(a), F.size(b))
    return F.when(places == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / places)
