"""Distributed ranking: how many rows hold a strictly better value.

A rank over a whole table written as an unpartitioned window sorts every
row in one task.  Here the distinct values are counted first, cut into
value ranges at approximate quantiles (a few dozen boundaries reach the
driver), and ranked inside each range; each range is shifted by the row
count of the ranges before it.  The result is exact; the quantiles only
balance the ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def strictly_better(df: DataFrame, value: str, larger_is_better: bool,
                    out: str, ranges: int = 64) -> DataFrame:
    """Per distinct ``value`` of ``df``, column ``out``: the number of rows whose value is strictly better."""
    order = F.col("__v")
    counts = df.groupBy(F.col(value).alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    # Rank "better first": for larger-is-better, negate through the sort direction.
    probs = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(x for x in counts.approxQuantile("__v", probs, 0.001) if x is not None))
    cut_array = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<double>")
    bucket = F.size(F.filter(cut_array, lambda c: c <= order.cast("double")))
    if larger_is_better:
        bucket = F.lit(len(cuts)) - bucket
    ranged = counts.withColumn("__b", bucket)
    totals = ranged.groupBy("__b").agg(F.sum("__n").alias("__bn"))
    before = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__b", F.coalesce(F.sum("__bn").over(before), F.lit(0)).alias("__off"))
    inner_order = order.desc() if larger_is_better else order.asc()
    inside = Window.partitionBy("__b").orderBy(inner_order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(offsets), "__b")
            .select(F.col("__v").alias(value), (F.col("__off") + F.coalesce(F.sum("__n").over(inside), F.lit(0)))
                    .cast("long").alias(out)))
