"""Column expressions shared by the collocation operators.

All of them are Spark built-ins, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are totalled in integer units of 1e-5, truncated toward zero.
NPMI_UNIT_SCALE = 100000
# Decimals kept when ranking scores, so last-bit noise never reorders two pairs.
RANK_DECIMALS = 9
# An ASCII integer: optional sign, then digits, anchored at both ends of the text.
ASCII_INTEGER = r"\A[+-]?[0-9]+\z"


def col_or_name(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decade_of(year: str = "year") -> Column:
    """Integer division of the year by 10, times 10, truncated toward zero (1979 -> 1970)."""
    return F.expr(f"cast((`{year}` div 10) * 10 as int)")


def fold_case(word) -> Column:
    """Unicode default lower-casing, as the stop-word test compares words."""
    return F.lower(col_or_name(word))


def pmi(c12="c12", n="n", c1="c1", c2="c2") -> Column:
    """ln c12 + ln n - ln c1 - ln c2, null unless c12, c1 and c2 are positive.

    Computed as one logarithm of the count ratio (c12 n) / (c1 c2): products and
    quotients of doubles are correctly rounded, so a pair whose score is exactly
    a threshold (a ratio of 2 gives a score of exactly 1) lands exactly on it,
    instead of one last bit to either side as a sum of four logarithms would.
    """
    c12, n, c1, c2 = map(col_or_name, (c12, n, c1, c2))
    defined = (c12 > 0) & (c1 > 0) & (c2 > 0) & (n > 0)
    ratio = (c12.cast("double") * n.cast("double")) / (c1.cast("double") * c2.cast("double"))
    return F.when(defined, F.log(ratio))


def literal_npmi(c12="c12", n="n", c1="c1", c2="c2") -> Column:
    """``npmi`` as a sum of four logarithms over -ln(c12 / n), last bits included."""
    c12, n, c1, c2 = map(col_or_name, (c12, n, c1, c2))
    score = (F.log(c12) + F.log(n) - F.log(c1) - F.log(c2)) / -F.log(c12 / n)
    return F.when((c12 != n) & (c12 > 0) & (c1 > 0) & (c2 > 0) & (n > 0), score)


def npmi(c12="c12", n="n", c1="c1", c2="c2") -> Column:
    """PMI normalised by -ln(c12 / n); unclamped, null where undefined or where c12 = n."""
    c12c, nc = col_or_name(c12), col_or_name(n)
    # -ln(c12 / n) written as ln(n / c12): a pair with c1 c2 = c12^2 then divides
    # the logarithm of one double by itself and scores exactly 1 in any math library.
    inverse_p12 = nc.cast("double") / c12c.cast("double")
    return F.when((c12c != nc) & (c12c > 0) & (nc > 0),
                  F.try_divide(pmi(c12, n, c1, c2), F.log(inverse_p12)))


def npmi_units(score="npmi", stabilize: bool = True) -> Column:
    """A score in truncated units of 1e-5.

    With ``stabilize`` the scaled score is first rounded to six decimals, so a
    score one last bit below a multiple of 1e-5 is not pushed down a unit.
    """
    scaled = col_or_name(score) * F.lit(float(NPMI_UNIT_SCALE))
    if stabilize:
        scaled = F.round(scaled, 6)
    return scaled.cast("bigint")


def rank_score(score="npmi") -> Column:
    """The score as ranked: rounded to nine decimals."""
    return F.round(col_or_name(score), RANK_DECIMALS)


def parse_ascii_int(text, type_name: str) -> Column:
    """Parse ASCII [+-]digits into ``type_name``; null for anything else or out of range."""
    t = col_or_name(text)
    return F.when(t.rlike(ASCII_INTEGER), t.try_cast(type_name))


def java_double_text(score="npmi") -> Column:
    """A double as the shortest decimal that reads back to it, in Java's layout.

    Plain with at least one fraction digit when 1e-3 <= |x| < 1e7 (``0.58496``,
    ``1.0``), otherwise mantissa ``E`` exponent (``9.0E-4``); Spark's own cast
    to string prints exactly this.
    """
    return col_or_name(score).cast("string")
