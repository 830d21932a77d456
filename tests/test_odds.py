"""Odds and staking expressions against worked values, plus their laws."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slatework.functions import odds


def evaluate(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


PRICES = [-110, -120, 100, 150, -100, 50, 0, -10000, None]
# Break-even probability, then the price back in each convention.
PRICE_TABLE = [
    (0.523810, 110, -110), (0.545455, 120, -120), (0.5, 100, 100), (0.4, -150, 150),
    (0.5, 100, 100), (0.666667, 200, -200), (0.0, -4900, 4900), (0.990099, 4900, -4900), (None, None, None),
]


def test_price_round_trip_table(spark):
    implied = evaluate(spark, PRICES, "int", odds.implied_probability)
    compat = evaluate(spark, PRICES, "int", lambda c: odds.fair_price(odds.implied_probability(c), "compat"))
    standard = evaluate(spark, PRICES, "int", lambda c: odds.fair_price(odds.implied_probability(c), "standard"))
    for got, back_c, back_s, (want, want_c, want_s) in zip(implied, compat, standard, PRICE_TABLE):
        if want is None:
            assert got is None and back_c is None and back_s is None
        else:
            assert got == pytest.approx(want, abs=1e-6)
            assert (back_c, back_s) == (want_c, want_s)


def test_clamp_and_fair_price_table(spark):
    probs = [-0.1, 0.02, 0.32, 0.499, 0.5, 0.52, 1.0, float("nan"), None]
    clamped = evaluate(spark, probs, "double", odds.clamp_probability)
    fair = evaluate(spark, probs, "double", lambda c: odds.fair_price(c, "compat"))
    assert clamped[:7] == [0.02, 0.02, 0.32, 0.499, 0.5, 0.52, 0.98]
    assert math.isnan(clamped[7]) and clamped[8] is None
    # 0.32 is the rounding tie: half to even gives -212, a plain round -213.
    assert fair == [-4900, -4900, -212, -100, 100, 108, 4900, None, None]


def test_grade_table(spark):
    evs = [3.0, 2.999, 1.0, 0.999, 0.0, -0.001, float("nan"), None]
    assert evaluate(spark, evs, "double", odds.grade) == ["A", "B", "B", "C", "C", "NO_PICK", "NO_PICK", "NO_PICK"]


def test_expected_value_and_kelly_at_the_default_floor(spark):
    ev = evaluate(spark, [0.52], "double", odds.expected_value_percent)[0]
    kelly = evaluate(spark, [0.52], "double", lambda c: odds.kelly_fraction(c, 0.25))[0]
    assert ev == pytest.approx(51.2732, abs=1e-9)
    assert kelly == pytest.approx(0.067143, abs=1e-6)


def test_standard_convention_at_minus_110(spark):
    df = spark.createDataFrame([(0.52, -110)], "p double, a int")
    b = odds.net_payoff("a")
    row = df.select(
        odds.expected_value_percent("p", b).alias("ev"),
        odds.kelly_fraction("p", 0.25, b).alias("k"),
        odds.kelly_fraction("p", 0.25, b, floor_at_zero=True).alias("k0"),
        odds.fair_price("p", "standard").alias("fair"),
    ).first()
    assert row.ev == pytest.approx(-0.727273, abs=1e-6)
    assert row.k == pytest.approx(-0.002, abs=1e-9)
    assert row.k0 == 0.0
    assert row.fair == -108


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-2, max_value=3, allow_nan=False), min_size=1, max_size=20))
def test_clamping_twice_equals_clamping_once(spark, values):
    once = evaluate(spark, values, "double", odds.clamp_probability)
    twice = evaluate(spark, values, "double", lambda c: odds.clamp_probability(odds.clamp_probability(c)))
    assert once == twice


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-50, max_value=50, allow_nan=False), min_size=2, max_size=20))
def test_higher_ev_never_grades_lower(spark, values):
    rank = {"NO_PICK": 0, "C": 1, "B": 2, "A": 3}
    values = sorted(values)
    grades = evaluate(spark, values, "double", odds.grade)
    assert [rank[g] for g in grades] == sorted(rank[g] for g in grades)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=101, max_value=4900), min_size=1, max_size=20), st.booleans())
def test_round_trip_negates_in_compat_and_returns_in_standard(spark, magnitudes, negative):
    prices = [-m if negative else m for m in magnitudes]
    compat = evaluate(spark, prices, "int", lambda c: odds.fair_price(odds.implied_probability(c), "compat"))
    standard = evaluate(spark, prices, "int", lambda c: odds.fair_price(odds.implied_probability(c), "standard"))
    assert compat == [-p for p in prices]
    assert standard == prices
