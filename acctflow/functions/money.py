"""Exact sums of double amounts that may be NaN or infinite.

Finite amounts are summed as DECIMAL, so the order of addition cannot change the
result, and the total is rounded to double once.  NaN and the two infinities are
counted beside the decimal sum and turned back into the IEEE result at the end:
a NaN term, or both infinities, give NaN; otherwise an infinity wins.

Decimals hold amounts below 10**20 with at most ten decimal places.  The few others are *rare*:
:func:`rare_groups` finds which groups of nine digits they touch, and a sum that is given these
``groups`` adds each group up as a long of its own.  So every finite amount is summed exactly, and
sums over ordinary amounts pay only for the search.  Without ``groups``, an amount of 10**20 or
more counts as infinite: no sum may silently leave one out.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUM_TYPE = "decimal(38,10)"
LARGEST = 1e20
POS_INF = float("inf")
NEG_INF = float("-inf")


def is_finite(x: Column) -> Column:
    """Whether an amount is summed as a decimal."""
    return x.isNotNull() & (x < F.lit(LARGEST)) & (x > F.lit(-LARGEST))


def is_rare(x: Column) -> Column:
    """Whether an amount is finite, but not what a decimal of SUM_TYPE can hold."""
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(POS_INF))
    return finite & ((F.abs(x) >= F.lit(LARGEST)) | (x.try_cast(SUM_TYPE).cast("double") != x))


def _digits_and_exponent(x: Column) -> tuple[Column, Column]:
    """The shortest decimal digits of a finite amount as a signed long, and their power of ten."""
    text = F.split(x.cast("string"), "E")
    mantissa, power = text[0], F.coalesce(F.get(text, F.lit(1)).cast("int"), F.lit(0))
    return F.replace(mantissa, F.lit("."), F.lit("")).cast("long"), power - F.length(F.substring_index(mantissa, ".", -1))


def rare_groups(amounts: DataFrame) -> tuple[int, ...]:
    """The groups of nine digits that rare amounts touch, in any column; usually none.

    Group ``g`` holds the digits from 10**(9*g) on.  A double has some 70 groups at most.
    """
    spans = []
    for name in amounts.columns:
        _, low = _digits_and_exponent(F.col(name))
        groups = F.sequence(F.floor(low / 9).cast("int"), F.floor((low + 18) / 9).cast("int"))
        spans.append(amounts.where(is_rare(F.col(name))).select(F.explode(groups).alias("group")))
    return tuple(sorted(r["group"] for r in reduce(DataFrame.unionByName, spans).distinct().collect()))


def group_digits(x: Column, group: int) -> Column:
    """What a rare amount holds in a group, with its sign; 0 for other amounts."""
    digits, low = _digits_and_exponent(x)
    shift = low - F.lit(9 * group)
    power = F.concat(F.lit("1"), F.repeat(F.lit("0"), F.least(F.abs(shift), F.lit(18)))).cast("long")
    whole = F.lit(10**9)
    # Digits are cut off towards zero on both sides, so the groups of an amount add up to it.
    cut = F.when(shift >= 9, 0).when(shift >= 0, (digits % whole) * power % whole).when(shift > -19, ((digits - digits % power) / power).cast("long") % whole)
    return F.when(is_rare(x), F.coalesce(cut, F.lit(0))).otherwise(0).cast("long")


def group_names(groups: Sequence[int]) -> list[str]:
    return [f"group{i}" for i in range(len(groups))]


def exact_total(groups: Sequence[int]):
    """Function of a decimal total and an array of the groups' totals: their sum, rounded once."""
    @F.pandas_udf("double")
    def total(dec: pd.Series, parts: pd.Series) -> pd.Series:
        from fractions import Fraction

        def add(d, values):
            exact = Fraction(d) + sum(int(v) * Fraction(10) ** (9 * g) for g, v in zip(groups, values))
            try:
                return float(exact)
            except OverflowError:
                return float("inf") if exact > 0 else float("-inf")
        return pd.Series([add(d, v) for d, v in zip(dec, parts)], dtype="float64")
    return total


def amount_parts(x: Column, include: Column, groups: Sequence[int] = ()) -> dict[str, Column]:
    """The additive parts of an amount that is counted when ``include`` holds."""
    inc = F.coalesce(include, F.lit(False))
    if groups:
        infinite = lambda at: F.when(inc & (x == F.lit(at)), 1).otherwise(0).cast("long")
        ordinary = inc & is_finite(x) & ~is_rare(x)
        return {
            "dec": F.when(ordinary, x.try_cast(SUM_TYPE)).otherwise(F.lit(0).cast(SUM_TYPE)),
            "nan": F.when(inc & F.isnan(x), 1).otherwise(0).cast("long"), "pinf": infinite(POS_INF), "ninf": infinite(NEG_INF),
        } | {name: F.when(inc, group_digits(x, g)).otherwise(0).cast("long") for name, g in zip(group_names(groups), groups)}
    return {
        "dec": F.when(inc & is_finite(x), x.try_cast(SUM_TYPE)).otherwise(F.lit(0).cast(SUM_TYPE)),
        "nan": F.when(inc & F.isnan(x), F.lit(1)).otherwise(F.lit(0)).cast("long"),
        "pinf": F.when(inc & (x >= F.lit(LARGEST)) & ~F.isnan(x), F.lit(1)).otherwise(F.lit(0)).cast("long"),
        "ninf": F.when(inc & (x <= F.lit(-LARGEST)), F.lit(1)).otherwise(F.lit(0)).cast("long"),
    }


def combine(dec: Column, nan: Column, pinf: Column, ninf: Column, *parts: Column, groups: Sequence[int] = ()) -> Column:
    """Rebuild the double total from the parts, those of ``groups`` last."""
    dec = F.coalesce(dec, F.lit(0).cast(SUM_TYPE))
    total = exact_total(groups)(dec, F.array(*[F.coalesce(p, F.lit(0).cast("long")) for p in parts])) if groups else dec.cast("double")
    nan, pinf, ninf = (F.coalesce(c, F.lit(0)) for c in (nan, pinf, ninf))
    return (F.when((nan > 0) | ((pinf > 0) & (ninf > 0)), F.lit(float("nan")))
            .when(pinf > 0, F.lit(POS_INF))
            .when(ninf > 0, F.lit(NEG_INF))
            .otherwise(total))


def exact_sum(x: Column, groups: Sequence[int] = ()) -> Column:
    """Aggregate: exact sum of a double column with the NaN and infinity rules."""
    return combine(*[F.sum(p) for p in amount_parts(x, F.lit(True), groups).values()], groups=groups)


def parts_sql(x: str, include: str) -> dict[str, str]:
    """SQL text of amount_parts(), for plans with many generated expressions."""
    inc = f"coalesce({include}, false)"
    fin = f"({x} IS NOT NULL AND {x} < {LARGEST!r}D AND {x} > -{LARGEST!r}D)"
    return {
        "dec": f"CASE WHEN {inc} AND {fin} THEN try_cast({x} AS {SUM_TYPE}) ELSE CAST(0 AS {SUM_TYPE}) END",
        "nan": f"CAST(CASE WHEN {inc} AND isnan({x}) THEN 1 ELSE 0 END AS BIGINT)",
        "pinf": f"CAST(CASE WHEN {inc} AND {x} >= {LARGEST!r}D AND NOT isnan({x}) THEN 1 ELSE 0 END AS BIGINT)",
        "ninf": f"CAST(CASE WHEN {inc} AND {x} <= -{LARGEST!r}D THEN 1 ELSE 0 END AS BIGINT)",
    }


def combine_sql(dec: str, nan: str, pinf: str, ninf: str) -> str:
    """SQL text of combine()."""
    nan, pinf, ninf = (f"coalesce({c}, 0)" for c in (nan, pinf, ninf))
    return (f"CASE WHEN {nan} > 0 OR ({pinf} > 0 AND {ninf} > 0) THEN double('NaN') "
            f"WHEN {pinf} > 0 THEN double('inf') WHEN {ninf} > 0 THEN double('-inf') "
            f"ELSE CAST(coalesce({dec}, 0) AS DOUBLE) END")
