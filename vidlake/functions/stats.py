"""Aggregate expressions that stay defined on degenerate groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_corr(x, y) -> Column:
    """Pearson correlation, null when either column is constant in the group.

    Spark's ``corr`` raises a division by zero under ANSI mode there; this
    divides the population covariance by the product of population deviations
    with ``try_divide`` instead.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    x, y = x.cast("double"), y.cast("double")
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
