"""What the loads read of their order lines, on made-up rows."""

from pyspark.sql import functions as F

from salesmart.plans.jobs import latest_accepted_batch
from salesmart.plans.loads import merge_dimension
from salesmart.sources.warehouse import Warehouse

from .fixtures import BATCH_1, BATCH_2, DAY_1, DAY_2, batch, line


def test_only_recent_batches_are_validated_to_find_the_latest(spark):
    orders = batch(spark, BATCH_1, DAY_1).unionByName(batch(spark, BATCH_2, DAY_2))
    unread = F.when(F.col("load_date") == F.lit(DAY_1), F.raise_error("an old line was read")).otherwise(F.col("city_name"))
    assert latest_accepted_batch(orders.withColumn("city_name", unread), at_once=1) == DAY_2


def test_rejected_batches_are_passed_over_to_find_the_latest(spark):
    bad = [line(1, None, 1, "Alder", 10, "Ada", "Lin", 100, "Tea", 1, "10.25")]  # without a time
    assert latest_accepted_batch(batch(spark, BATCH_1, DAY_1).unionByName(batch(spark, bad, DAY_2)), at_once=1) == DAY_1
    assert latest_accepted_batch(batch(spark, bad, DAY_2)) is None


def test_a_dimension_reads_each_line_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(name):
        read.add(1)
        return name

    wh = Warehouse(spark, str(tmp_path / "wh")).init()
    lines = batch(spark, BATCH_1, DAY_1).withColumn("city_name", counted("city_name"))
    merged = merge_dimension(wh, "d_city", lines)
    assert {(r.city_id, r.city_name, r.action) for r in merged.collect()} == {(1, "Alder", "inserted"), (2, "Birch", "inserted")}
    assert read.value == len(BATCH_1)
