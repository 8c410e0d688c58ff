"""Money and statistics expressions that stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.sources.schemas import MONEY


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """Cast to ``decimal(18,2)``; sums of money widen, so they come back through here."""
    return col_of(c).cast(MONEY)


def r2(c: Column | str) -> Column:
    """Round half up to cents, as money. Decimal rounding, so 1.005 gives 1.01."""
    return F.round(col_of(c).cast("decimal(38,10)"), 2).cast(MONEY)


def mean_r2(total: Column | str, count: Column | str) -> Column:
    """``total / count`` rounded half up to cents, exactly: integer cents, no intermediate rounding."""
    cents = (col_of(total) * 100).cast("decimal(38,0)")
    n = col_of(count).cast("decimal(38,0)")
    q = F.abs(cents) * 2 + n
    d = n * 2
    # (q - q mod d) / d is a whole number, so the decimal division is exact.
    whole = F.when(n > 0, F.signum(cents).cast("decimal(38,0)") * ((q - F.pmod(q, d)) / d).cast("decimal(38,0)"))
    return money(whole * F.lit(0.01).cast("decimal(3,2)"))


def zero() -> Column:
    return F.lit(0).cast(MONEY)


def msum(c: Column | str) -> Column:
    """Exact money sum; 0 when no row contributes."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0)).cast(MONEY)


def mean_double(c: Column | str) -> Column:
    """Mean of money as a double: the exact decimal sum divided by the count."""
    c = col_of(c)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def weighted(amount: Column | str, ratio: Column) -> Column:
    """``amount × ratio`` rounded half up to cents, with the ratio taken to ten decimal places."""
    return r2(col_of(amount) * ratio.cast("decimal(20,10)"))


def reliability(std: Column, mean: Column) -> Column:
    """``1 / (1 + std/m)`` with ``m`` the mean, or 1 when the mean is 0; NULL without a std."""
    m = F.when(mean == 0, F.lit(1.0)).otherwise(mean.cast("double"))
    return F.when(std.isNull(), F.lit(None).cast("double")).otherwise(
        F.try_divide(F.lit(1.0), F.lit(1.0) + F.try_divide(std.cast("double"), m))
    )


def pct(part: Column, total: Column) -> Column:
    """``100·part/total`` as a double; 0 unless the total is positive."""
    return F.when(total > 0, F.lit(100.0) * part.cast("double") / total.cast("double")).otherwise(F.lit(0.0))


def growth_pct(cur: Column, prev: Column) -> Column:
    """Percentage change over the previous value; NULL without one or from zero."""
    return F.when(
        prev.isNull() | (prev == 0), F.lit(None).cast("double")
    ).otherwise(F.lit(100.0) * (cur - prev).cast("double") / prev.cast("double"))
