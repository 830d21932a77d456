"""Odds and staking math as native Spark column expressions.

Each function maps columns to a column, so it runs inside whole-stage
codegen over a whole quote or pick table. Two conventions exist:

* ``compat`` reproduces the stored picks: a favourite's fair price comes out
  positive, and the payoff is the fixed decimal 1.9091 whatever the price.
* ``standard`` uses the usual signs: favourites are negative, and the payoff
  is the net odds of the offered American price.

The order of operations follows the stored formulas exactly; regrouping can
change the last bit of a double and with it a rounding tie or a grade.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probability bounds of the fair-price conversion and of calibration.
PROB_FLOOR = 0.02
PROB_CEILING = 0.98
# Fixed payoff of the stored picks: the decimal odds of a -110 price.
COMPAT_PAYOFF = 1.9091
# Grade thresholds on EV percent: at least 3 is A, at least 1 is B, at least 0 is C.
GRADE_A_MIN = 3.0
GRADE_B_MIN = 1.0
GRADE_C_MIN = 0.0

CONVENTIONS = ("compat", "standard")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _missing(x: Column) -> Column:
    return x.isNull() | F.isnan(x)


def implied_probability(price: Column | str) -> Column:
    """Break-even probability of an American price; the margin stays in.

    Prices between -100 and 100 are not rejected: 0 gives 0 and 50 gives 2/3.
    """
    a = _col(price).cast("double")
    return F.when(a > 0, F.lit(100.0) / (a + F.lit(100.0))).otherwise(
        F.abs(a) / (F.abs(a) + F.lit(100.0))
    )


def clamp_probability(p: Column | str, lo: float = PROB_FLOOR, hi: float = PROB_CEILING) -> Column:
    """Limit a probability to [lo, hi]; NULL and NaN pass through unchanged.

    ``least``/``greatest`` skip NULL and rank NaN highest, so both are
    guarded first; otherwise a missing probability would clamp to ``hi``.
    """
    p = _col(p)
    return F.when(_missing(p), p).otherwise(F.greatest(F.least(p, F.lit(hi)), F.lit(lo)))


def fair_price(p: Column | str, convention: str = "compat") -> Column:
    """Fair American price of a probability, clamped first, rounded half to even.

    NULL or NaN gives NULL. ``compat`` gives +108 at 0.52 and -212 at 0.32;
    ``standard`` negates both, except that 0.5 stays +100.
    """
    if convention not in CONVENTIONS:
        raise ValueError(f"unknown convention {convention!r}; use one of {CONVENTIONS}")
    c = clamp_probability(p)
    one = F.lit(1.0)
    if convention == "compat":
        raw = F.when(c >= 0.5, F.lit(100.0) * c / (one - c)).otherwise(
            F.lit(-100.0) * (one - c) / c
        )
    else:
        raw = (
            F.when(c == 0.5, F.lit(100.0))
            .when(c > 0.5, F.lit(-100.0) * c / (one - c))
            .otherwise(F.lit(100.0) * (one - c) / c)
        )
    return F.when(_missing(c), F.lit(None).cast("int")).otherwise(F.rint(raw).cast("int"))


def net_payoff(price: Column | str) -> Column:
    """Profit per unit staked at an American price: a/100 above zero, else 100/|a|.

    A price of 0 has no payoff and gives NULL.
    """
    a = _col(price).cast("double")
    return F.when(a > 0, a / F.lit(100.0)).otherwise(F.try_divide(F.lit(100.0), F.abs(a)))


def edge(p: Column | str, payoff: Column | float) -> Column:
    """Expected profit per unit staked: p*b - (1-p)."""
    p = _col(p)
    b = payoff if isinstance(payoff, Column) else F.lit(float(payoff))
    return p * b - (F.lit(1.0) - p)


def expected_value_percent(p: Column | str, payoff: Column | float = COMPAT_PAYOFF) -> Column:
    """EV in percent: (p*b - (1-p)) * 100. NULL stays NULL and NaN stays NaN."""
    return edge(p, payoff) * F.lit(100.0)


def kelly_fraction(
    p: Column | str,
    kelly_scale: float | Column = 0.25,
    payoff: Column | float = COMPAT_PAYOFF,
    floor_at_zero: bool = False,
) -> Column:
    """Scaled Kelly stake: (p*b - (1-p)) / b * scale, optionally floored at 0."""
    b = payoff if isinstance(payoff, Column) else F.lit(float(payoff))
    k = kelly_scale if isinstance(kelly_scale, Column) else F.lit(float(kelly_scale))
    value = F.try_divide(edge(p, b), b) * k
    return F.greatest(value, F.lit(0.0)) if floor_at_zero else value


def grade(ev_percent: Column | str) -> Column:
    """Grade an EV percent: A from 3, B from 1, C from 0, else NO_PICK.

    NaN is tested first: Spark orders NaN above every number, so ``NaN >= 3``
    is true and would otherwise grade as A. NULL grades as NO_PICK.
    """
    ev = _col(ev_percent)
    return (
        F.when(_missing(ev), F.lit("NO_PICK"))
        .when(ev >= GRADE_A_MIN, F.lit("A"))
        .when(ev >= GRADE_B_MIN, F.lit("B"))
        .when(ev >= GRADE_C_MIN, F.lit("C"))
        .otherwise(F.lit("NO_PICK"))
    )


def valid_price(price: Column | str) -> Column:
    """True for a usable American price: present and not strictly between -100 and 100."""
    a = _col(price)
    return a.isNotNull() & ((a <= -100) | (a >= 100))
