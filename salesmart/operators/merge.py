"""Keyed merges on append-only storage: upsert, insert-if-absent, surrogate ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def insert_absent(target: DataFrame, rows: DataFrame, keys: list[str], first: str, null_safe: bool = True) -> DataFrame:
    """Distinct keys of ``rows`` not stored in ``target`` yet (ON CONFLICT DO NOTHING), each with its least ``first``.

    Stored keys are grouped together with the new ones, so either move once and
    neither is sorted.  With ``null_safe=False`` a key holding a NULL never
    matches a stored one, so it is kept once per value of ``first``.
    """
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    stored = target.select(*keys, F.lit(None).cast(rows.schema[first].dataType).alias(first), F.lit(True).alias("__stored"))
    groups = list(keys)
    if not null_safe:
        stored = stored.where(~has_null)
        groups.append(F.when(has_null, F.col(first)).alias("__again"))
    both = rows.select(*keys, first, F.lit(False).alias("__stored")).unionByName(stored)
    # Hardly any rows share a key: they are grouped once they have met, not before as well.
    return (both.repartition(*keys).groupBy(*groups).agg(F.min(first).alias(first), F.bool_or("__stored").alias("__stored"))
            .where(~F.col("__stored")).select(*keys, first))


def assign_ids(rows: DataFrame, base_id: int, order_col: str, keys: list[str],
               buckets: int = 64, id_col: str = "id", stored_by: tuple[str, ...] = ()) -> DataFrame:
    """Number ``rows`` with unique surrogate ids above ``base_id``.

    Rows with a greater ``order_col`` (e.g. the first load date) get
    greater ids.  A global ``row_number`` would run in one task, so rows
    are numbered inside (order value, hash bucket) groups and shifted by
    the running count of the groups before them.  That count table has
    one row per order value and bucket, a size set by the parameters and
    not by the data, so it is broadcast back.  The rows come out sorted by
    ``stored_by`` first, columns that ``keys`` decide: a table partitioned by
    them is then written without sorting the rows again.
    """
    groups = [*stored_by, order_col, "__bucket"]
    bucketed = rows.withColumn("__bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    counts = bucketed.groupBy(*groups).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy(order_col, "__bucket", *stored_by).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*[F.col(g).alias(f"__of_{g}") for g in groups],
                            F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__offset"))
    within = Window.partitionBy(*groups).orderBy(*keys)
    numbered = bucketed.withColumn("__rn", F.row_number().over(within))
    return (numbered.join(F.broadcast(offsets), reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"__of_{g}")) for g in groups]))
            .withColumn(id_col, (F.lit(base_id) + F.col("__offset") + F.col("__rn")).cast("long"))
            .drop("__bucket", "__offset", "__rn", *[f"__of_{g}" for g in groups]))


def upsert(target: DataFrame, updates: DataFrame, key: str, attrs: list[str],
           base_id: int, order_col: str = "first_load_date", id_col: str = "id") -> DataFrame:
    """Merge ``updates`` into ``target`` on ``key`` (ON CONFLICT DO UPDATE).

    Keys only in the target keep their row ('kept'); keys only in the
    updates are added with new ids above ``base_id`` ('inserted'); keys
    in both take the update's attribute values, NULLs included, and keep
    their id ('updated').  Returns ``id, key, *attrs, action``.
    """
    t = target.select(F.col(id_col).alias("__id"), F.col(key).alias("__tkey"),
                      *[F.col(a).alias(f"__t_{a}") for a in attrs])
    u = updates.select(F.col(key).alias("__ukey"), *[F.col(a).alias(f"__u_{a}") for a in attrs],
                       F.col(order_col).alias("__order"))
    joined = t.join(u, F.col("__tkey") == F.col("__ukey"), "full_outer")
    merged = joined.select(
        "__id", F.coalesce("__tkey", "__ukey").alias(key),
        *[F.when(F.col("__ukey").isNotNull(), F.col(f"__u_{a}")).otherwise(F.col(f"__t_{a}")).alias(a)
          for a in attrs],
        F.when(F.col("__ukey").isNull(), "kept").when(F.col("__tkey").isNull(), "inserted")
        .otherwise("updated").alias("action"),
        "__order")
    new = assign_ids(merged.where(F.col("__id").isNull()).drop("__id"), base_id, "__order", [key],
                     id_col=id_col)
    old = merged.where(F.col("__id").isNotNull()).withColumnRenamed("__id", id_col)
    cols = [id_col, key, *attrs, "action"]
    return old.select(*cols).unionByName(new.select(*cols))
