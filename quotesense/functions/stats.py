"""Statistical aggregate expressions with well-defined edge cases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def ratio(a, b) -> Column:
    """a / b as doubles, NULL when b is zero or NULL.

    Sessions run with ANSI arithmetic, where a plain division by zero fails
    the whole job; a zero or missing price must yield a NULL ratio instead.
    """
    return F.try_divide(as_double(a), as_double(b))


def change_ratio(a, b) -> Column:
    """a / b - 1 (a return), NULL when b is zero or NULL."""
    return ratio(a, b) - F.lit(1.0)


def pearson(x, y) -> Column:
    """Pearson's r over the rows of a group as an aggregate expression.

    NULL when fewer than two rows pair up or either side is constant (Spark's
    ``corr`` would divide by zero there).  Rounding can push r a hair past
    +-1, so it is clamped to [-1, 1].
    """
    x, y = as_double(x), as_double(y)
    paired = F.when(x.isNotNull() & y.isNotNull(), F.lit(1))
    xs = F.when(paired.isNotNull(), x)
    ys = F.when(paired.isNotNull(), y)
    r = F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))
    usable = (F.count(paired) >= 2) & (F.min(xs) != F.max(xs)) & (F.min(ys) != F.max(ys))
    return F.when(usable & r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def nearest_rank(column: str, q: float) -> Column:
    """Nearest-rank percentile aggregate: the value at position ceil(q * n) in ascending order.

    ``percentile_disc`` returns the first value whose cumulative share reaches
    q, which is exactly that position.  It keeps one count per distinct value
    of the group, so use it on bounded groups (``operators.quantiles`` handles
    large ones).
    """
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY `{column}`)")


def approx_quantiles(column: str, qs, accuracy: int = 10000) -> Column:
    """Approximate quantiles that are always observed values.

    With ``accuracy`` 10000 the rank error is at most n / 10000, well inside a
    1 % rank tolerance, and memory per group stays bounded at any volume.
    """
    return F.percentile_approx(F.col(column), list(qs), accuracy)
