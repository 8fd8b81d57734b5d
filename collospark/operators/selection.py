"""Selecting collocations: the absolute and the decade-relative NPMI test, and their order."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collospark.functions.expressions import col_or_name, java_double_text, rank_score
from collospark.operators.joins import join_small
from collospark.operators.ranking import number_within_groups

PASSES = ("both", "absolute", "relative", "neither")


def validate_thresholds(min_npmi, rel_min_npmi) -> tuple[float, float]:
    """Both thresholds must be finite numbers; checked before any work starts."""
    out = []
    for name, value in (("min_npmi", min_npmi), ("rel_min_npmi", rel_min_npmi)):
        if value is None or isinstance(value, bool):
            raise ValueError(f"{name} is required")
        try:
            number = float(value)
        except (TypeError, ValueError) as exc:
            raise ValueError(f"{name} is not a number: {value!r}") from exc
        if not math.isfinite(number):
            raise ValueError(f"{name} must be finite: {value!r}")
        out.append(number)
    return out[0], out[1]


def attach_decade_npmi_total(scores: DataFrame, totals: DataFrame) -> DataFrame:
    """Add npmi_total by decade; the per-decade table is checked and broadcast."""
    return join_small(scores, totals.select("decade", "npmi_total"), "decade")


def with_relative_npmi(df: DataFrame) -> DataFrame:
    """rel_npmi = npmi / npmi_total, null when the score is null or the total is 0."""
    return df.withColumn("rel_npmi", F.when(F.col("npmi_total") != 0,
                                            F.try_divide(F.col("npmi"), F.col("npmi_total"))))


def absolute_test(min_npmi: float, npmi="npmi") -> Column:
    return col_or_name(npmi) >= F.lit(float(min_npmi))


def relative_test(rel_min_npmi: float, npmi="npmi", npmi_total="npmi_total") -> Column:
    npmi, npmi_total = col_or_name(npmi), col_or_name(npmi_total)
    return (npmi_total != 0) & (F.try_divide(npmi, npmi_total) >= F.lit(float(rel_min_npmi)))


def kept_test(min_npmi: float, rel_min_npmi: float, npmi="npmi", npmi_total="npmi_total") -> Column:
    """A pair is kept when it passes either test; a null score passes neither."""
    return (F.coalesce(absolute_test(min_npmi, npmi), F.lit(False))
            | F.coalesce(relative_test(rel_min_npmi, npmi, npmi_total), F.lit(False)))


def filter_min_npmi(scores: DataFrame, min_npmi: float) -> DataFrame:
    """Pairs with npmi >= min_npmi (inclusive)."""
    return scores.where(absolute_test(min_npmi))


def filter_relative_npmi(with_totals: DataFrame, rel_min_npmi: float) -> DataFrame:
    """Pairs holding at least ``rel_min_npmi`` of their decade's total; never when the total is 0.

    With a negative total the test favours the lowest scores, as defined.
    """
    return with_relative_npmi(with_totals.where(relative_test(rel_min_npmi)))


def passes_label(min_npmi: float, rel_min_npmi: float) -> Column:
    """Which tests a pair passes: both, absolute, relative or neither."""
    a = F.coalesce(absolute_test(min_npmi), F.lit(False))
    r = F.coalesce(relative_test(rel_min_npmi), F.lit(False))
    return (F.when(a & r, "both").when(a, "absolute").when(r, "relative").otherwise("neither"))


def select_collocations(with_totals: DataFrame, min_npmi: float, rel_min_npmi: float) -> DataFrame:
    """Kept pairs, once each, as (decade, npmi, w1, w2)."""
    return with_totals.where(kept_test(min_npmi, rel_min_npmi)).select("decade", "npmi", "w1", "w2")


def numeric_order() -> list[Column]:
    """Score descending (rounded to nine decimals), then the words by code point."""
    return [rank_score("npmi").desc(), F.col("w1").asc(), F.col("w2").asc()]


def text_order() -> list[Column]:
    """The score's decimal text descending, compared by code point, then the words."""
    return [java_double_text("npmi").desc(), F.col("w1").asc(), F.col("w2").asc()]


def order_collocations(kept: DataFrame, order: str = "numeric", group_cols: list[str] | None = None) -> DataFrame:
    """Number kept pairs 1.. within each decade: ``position``.

    ``order="numeric"`` ranks by value; ``order="text"`` ranks the scores as
    their decimal text sorts, as a text-sorting job would.
    """
    keys = numeric_order() if order == "numeric" else text_order()
    groups = group_cols or ["decade"]
    return number_within_groups(kept, groups, keys, "position")
