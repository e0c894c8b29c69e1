"""Type-1 dimensions (city, customer, item) derived from order batches.

Applying batches one by one in load_date order and overwriting each key
with the values of the batch leaves every key with the values of the
*latest* batch that holds it.  The operators here compute that state in
two aggregations.  The first keeps, for each key and set of values, only how
late it was last seen: numbers and dates, which Spark sums up by hashing where
the lines are read, without sorting them.  The second picks each key's latest
values from the few that are left.  So a key that holds a large share of the
lines (the wholesale account, a best-selling item) never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import DIMENSIONS


def latest_per_key(df: DataFrame, keys: list[str], rank: list[Column],
                   values: list[str]) -> DataFrame:
    """Top-1 row per key: the row with the greatest ``rank`` tuple.

    ``rank`` is compared field by field, NULL lowest; ``values`` are the
    columns returned from the winning row (later fields break ties).  To
    let a NULL win, rank on ``col.isNull()`` before ``col``.
    """
    rank_names = [f"__r{i}" for i in range(len(rank))]
    packed = F.max(F.struct(*[c.alias(n) for c, n in zip(rank, rank_names)],
                            *[F.col(v) for v in values])).alias("__top")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"__top.{v}").alias(v) for v in values])


def _with_lineage(df: DataFrame, key: str, values: list[str], rank: Column | None = None) -> DataFrame:
    """Per key: the values with the greatest ``rank`` (by default load date), ties to the greatest values in order."""
    seen = df.where(F.col(key).isNotNull()).groupBy(key, *values).agg(
        F.max("load_date" if rank is None else rank).alias("__rank"),
        F.max("load_date").alias("last_load_date"), F.min("load_date").alias("first_load_date"))
    return (seen.groupBy(key)
            .agg(F.max(F.struct("__rank", *values)).alias("__top"), F.max("last_load_date").alias("last_load_date"),
                 F.min("first_load_date").alias("first_load_date"))
            .select(key, *[F.col(f"__top.{v}").alias(v) for v in values], "last_load_date", "first_load_date"))


def _line_order(time: str) -> Column:
    """A number that orders lines by load date, then by ``time``, a missing time last."""
    day, t = F.unix_date(F.to_date(time)).cast("long"), F.col(time)
    seconds = (day * 86_400 + F.hour(t) * 3_600 + F.minute(t) * 60).cast("decimal(15,0)") + F.extract(F.lit("SECOND"), t)
    in_batch = F.coalesce(seconds, F.lit(10**13).cast("decimal(21,6)"))
    return F.unix_date("load_date").cast("decimal(7,0)") * F.lit(10**14).cast("decimal(15,0)") + in_batch


def city_state(lines: DataFrame) -> DataFrame:
    """Per city_id: its name in the latest batch holding it.

    Returns ``city_id, city_name, last_load_date, first_load_date``.  An
    accepted batch has one name per city, so the name is unambiguous.
    """
    return _with_lineage(lines, "city_id", ["city_name"])


def customer_state(lines: DataFrame) -> DataFrame:
    """Per customer_id: names and the largest city_id of its latest batch.

    The largest city id, not the most recent city: inside the latest
    batch the names are equal, so the struct's last field picks the
    maximum city id of that batch.
    """
    return _with_lineage(lines, "customer_id", ["first_name", "last_name", "city_id"])


def item_state(lines: DataFrame) -> DataFrame:
    """Per item_id: the name on its latest line within its latest batch.

    Latest means greatest ``date_time``, a NULL time ranking first (as a
    descending sort with NULLs first would); ties go to the greatest name
    by code point.  Only the latest batch is looked at, so a late line in
    it can bring back an older name.
    """
    return _with_lineage(lines, "item_id", ["item_name"], _line_order("date_time"))


STATE = {"d_city": city_state, "d_customer": customer_state, "d_item": item_state}


def dimension_state(name: str, lines: DataFrame) -> DataFrame:
    """State of dimension ``name`` after applying the batches in ``lines``."""
    return STATE[name](lines)


def batch_values(name: str, lines: DataFrame) -> DataFrame:
    """Per (load_date, key): the values batch ``load_date`` writes for the key."""
    key, attrs, _ = DIMENSIONS[name]
    if name == "d_item":
        rank = [F.col("date_time").isNull(), F.col("date_time"), F.col("item_name")]
    else:
        rank = [F.col(a) for a in attrs]
    return latest_per_key(lines.where(F.col(key).isNotNull()), ["load_date", key], rank, attrs)


def dimension_changes(lines: DataFrame) -> DataFrame:
    """Per accepted batch and dimension: keys inserted, changed and merely matched.

    Each batch's values per key are compared with the values the key held
    after its previous batch (NULL equal to NULL).  The window partitions
    by key over one row per (key, batch), so even a key present in every
    batch contributes only as many rows as there are batches.
    """
    parts = []
    for name, (key, attrs, _) in DIMENSIONS.items():
        values = batch_values(name, lines)
        w = Window.partitionBy(key).orderBy("load_date")
        previous = values.select(
            "load_date", key,
            F.lag(F.struct(F.lit(True).alias("seen"), *attrs)).over(w).alias("prev"),
            F.struct(F.lit(True).alias("seen"), *attrs).alias("cur"))
        parts.append(previous.groupBy("load_date").agg(
            F.count_if(F.col("prev").isNull()).alias("inserted"),
            F.count_if(F.col("prev").isNotNull() & ~F.col("prev").eqNullSafe(F.col("cur"))).alias("changed"),
            F.count_if(F.col("prev").eqNullSafe(F.col("cur"))).alias("unchanged"))
            .select("load_date", F.lit(name).alias("dimension"), "inserted", "changed", "unchanged"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
