"""Pearson correlation as an aggregate expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over rows where both are present; null for n < 2 or a constant column.

    Built from the regression sums, which skip a row when either value is null (so nulls
    drop pair by pair) and give a zero spread, hence null, for a constant column. Rounding
    can carry a near-perfect correlation just past 1 in magnitude; the result is held to
    [-1, 1], and a null stays null. It can also leave a constant column a tiny spread, so
    a constant is told by its smallest and largest value.
    """
    x, y = (F.col(c) if isinstance(c, str) else c for c in (x, y))
    of_pair = lambda f, c: f(F.when(x.isNotNull() & y.isNotNull(), c))
    constant = (of_pair(F.min, x) == of_pair(F.max, x)) | (of_pair(F.min, y) == of_pair(F.max, y))
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return F.when(constant, F.lit(None).cast("double")).when(r > 1, F.lit(1.0)).when(r < -1, F.lit(-1.0)).otherwise(r)
