"""Exact sums of doubles, whatever their sizes.

Adding doubles rounds at every step, and a decimal has too few digits for a
table that holds both 1e15 and 1e-17.  Here every double is split into whole
multiples of a few powers of two that are `WIDTH` bits apart.  The multiples are
summed as integers, which is exact and doesn't depend on the order of the rows.
Most tables need two such parts, and the full range of doubles needs 35.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 60
PART_TYPE, SUM_TYPE = "decimal(28,0)", "decimal(38,0)"
#: A difference of this many units can't be made up for by the smaller parts of fewer than 2^60 rows.
DECIDED = 1 << 62


def _finite(value: str) -> Column:
    """The value, 0 if it is null, NaN or infinite."""
    size = F.abs(F.col(value))
    return F.when(size < F.lit(math.inf), F.col(value)).otherwise(F.lit(0.0))


def part_exponents(rows: DataFrame, value: str) -> list[int]:
    """Exponents of the powers of two that the values of a column are made of, largest first."""
    size = F.abs(_finite(value))
    least, most = rows.where(size > 0).agg(F.min(size), F.max(size)).first()
    if least is None:
        return [0]
    lowest_bit = max(math.frexp(least)[1] - 53, -1074)
    return list(range(lowest_bit, math.frexp(most)[1], WIDTH))[::-1]


def exact_parts(value: str, exponents: Sequence[int]) -> list[Column]:
    """How many of each power of two a value holds, without a rest.

    Remainders and quotients of doubles by powers of two don't round.
    """
    whole = _finite(value)
    rests = [whole, *(whole % F.lit(math.ldexp(1.0, e)) for e in exponents[:-1])]
    return [(rest / F.lit(math.ldexp(1.0, e))).cast("long").cast(PART_TYPE) for rest, e in zip(rests, exponents)]


def as_double(sums: Sequence[Column]) -> Column:
    """Summed parts as one double, in units of the largest power; equal sums give equal doubles."""
    total = F.lit(0.0)
    for place in reversed(range(len(sums))):
        total = total + sums[place].cast("double") * F.lit(math.ldexp(1.0, -WIDTH * place))
    return total


def exceeds_share(sums: Sequence[Column], totals: Sequence[int], share: float) -> Column:
    """Whether summed parts are more than a share of the totals, compared without rounding."""
    whole = 0
    for part in totals:
        whole = (whole << WIDTH) + int(part)
    limit, limits = math.floor(whole * Fraction(str(share))), []
    for _ in totals[1:]:
        limits.append(limit & (1 << WIDTH) - 1)
        limit >>= WIDTH
    limits.append(limit)

    def number(n: int) -> Column:
        return F.lit(str(n)).cast(SUM_TYPE)

    apart = F.array(*((s - number(n)).cast(SUM_TYPE) for s, n in zip(sums, reversed(limits))))
    more = F.aggregate(apart, number(0), lambda above, part: F.when(F.abs(above) >= number(DECIDED), above).otherwise(
        (above * F.lit(str(1 << WIDTH)).cast("decimal(19,0)") + part).cast(SUM_TYPE)))
    return more > 0
