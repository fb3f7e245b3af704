"""Division helpers for rates and ratios under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den`` as a double, or 0 when ``den`` is 0 (a rate with no time or no rows)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def ratio_or_null(num: Column, den: Column) -> Column:
    """``num / den`` as a double, or null when ``den`` is 0 or either side is null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
