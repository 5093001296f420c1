"""Exact sums, ratios, day differences and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as exact decimals, so totals do not depend on how rows are partitioned.  Amounts from LARGE on are
# whole multiples of LARGE_UNIT, in which they are counted; those from HUGE on, which no decimal holds, are added as doubles.
MONEY = "decimal(28,6)"
LARGE, LARGE_UNIT, HUGE = 1e22, 2.0**21, 1e34


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_parts(c: Column | str) -> Column:
    """Aggregate of a double money column that can be added up further by ``merged_money`` and read by ``money_total``."""
    value = _col(c)
    size = F.abs(value)
    return F.struct(
        F.sum(F.when(size < LARGE, value).cast(MONEY)).alias("usual"),
        F.sum(F.when((size >= LARGE) & (size < HUGE), value / LARGE_UNIT).cast("decimal(28,0)")).alias("large"),
        F.sum(F.when(size >= HUGE, value)).alias("huge"),
    )


def merged_money(parts: Column | str) -> Column:
    """Aggregate that adds up ``money_parts`` of several groups."""
    return F.struct(*[F.sum(_col(parts)[name]).alias(name) for name in ("usual", "large", "huge")])


def money_total(parts: Column | str) -> Column:
    """The sum that ``money_parts`` stand for, as a double; 0 when no rows matched."""
    found = _col(parts)
    usual, large, huge = (F.coalesce(found[name].cast("double"), F.lit(0.0)) for name in ("usual", "large", "huge"))
    return usual + large * LARGE_UNIT + huge


def money_sum(c: Column | str) -> Column:
    """Exact sum of a double money column of any size, returned as a double (0 when no rows match)."""
    return money_total(money_parts(c))


def round_half_even(c: Column | str, places: int) -> Column:
    """Round a double half to even on its exact binary value.

    ``format_number`` rounds the exact binary expansion half to even, which is
    how Python's ``round`` behaves (6.25 gives 6.2, 0.495 gives 0.49).  Spark's
    ``round`` and ``bround`` do not match it on such values.
    """
    text = F.regexp_replace(F.format_number(_col(c), places), ",", "")
    return text.try_cast("double")


def ratio_percent(part: Column | str, whole: Column | str, places: int = 1) -> Column:
    """(part / whole) x 100 rounded half to even; 0 when ``whole`` is 0."""
    p, w = _col(part).cast("double"), _col(whole).cast("double")
    return F.when(w == 0, F.lit(0.0)).otherwise(round_half_even((p / w) * 100.0, places))


def elapsed_days(later: Column | str, earlier: Column | str) -> Column:
    """Fractional days between two timestamps, negatives kept."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return micros / F.lit(86_400_000_000.0)


def floor_days(later: Column | str, earlier: Column | str) -> Column:
    """Whole elapsed days, floored: minus two hours is -1."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(micros / F.lit(86_400_000_000.0))
