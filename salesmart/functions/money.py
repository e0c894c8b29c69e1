"""Money expressions: exact decimal sums and the report's rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_units(amount: Column) -> Column:
    """Round an exact decimal half away from zero and store it as bigint.

    Spark's ``round`` on decimals is HALF_UP, i.e. away from zero; a plain
    cast would truncate instead.
    """
    return F.round(amount, 0).cast("long")
