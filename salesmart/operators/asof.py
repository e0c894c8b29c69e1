"""As-of lookup: the latest observation at or before each (key, day).

Resolving every fact against the observations of its item with a window
over the item would put all facts of a best-selling item into one task.
Instead only the distinct (key, day) pairs are resolved: per key they are
interleaved with one row per observation day, and the last observation
seen so far is carried forward.  Each key then holds at most two rows per
day of the span, whatever the number of facts; the facts join back on
(key, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_by_day(observations: DataFrame, key: str, time: str, rank: list[str],
                  values: list[str]) -> DataFrame:
    """Per (key, day of ``time``): the day's greatest (time, *rank) observation."""
    packed = F.max(F.struct(F.col(time).alias("__t"), *[F.col(r) for r in rank],
                            *[F.col(v) for v in values if v not in rank]))
    return (observations.groupBy(key, F.to_date(time).alias("__day"))
            .agg(packed.alias("__obs")))


def asof_by_day(pairs: DataFrame, observations: DataFrame, key: str, day: str, time: str,
                rank: list[str], values: list[str]) -> DataFrame:
    """For each distinct (key, day) of ``pairs``: the latest observation up to that day's end.

    Returns ``key, day, __obs`` where ``__obs`` is a struct of ``__t``
    (the observation time) and the ``rank``/``values`` fields, NULL when
    the key has no observation before the end of the day.
    """
    daily = latest_by_day(observations, key, time, rank, values)
    wanted = pairs.select(key, F.col(day).alias("__day")).distinct()
    obs_type = daily.schema["__obs"].dataType
    stream = (daily.select(key, "__day", F.lit(0).alias("__kind"), "__obs")
              .unionByName(wanted.select(key, "__day", F.lit(1).alias("__kind"),
                                         F.lit(None).cast(obs_type).alias("__obs"))))
    carried = Window.partitionBy(key).orderBy("__day", "__kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (stream.select(key, "__day", "__kind",
                          F.last("__obs", ignorenulls=True).over(carried).alias("__obs"))
            .where(F.col("__kind") == 1)
            .select(key, F.col("__day").alias(day), "__obs"))
