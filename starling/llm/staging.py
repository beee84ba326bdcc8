"""Reading corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.operators.lineage import scratch_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` once to the shared checkpoint folder and read it back.

    Later steps re-read the files instead of repeating the work above, also
    after an executor is lost.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_position(df: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """Number all rows from 0 in the given order, without sorting them in one task.

    Rows are sorted inside range partitions and stored; each partition's first
    number is the count of rows before it. The table of these counts has one
    row per partition, which bounds its broadcast. The order should end in a
    unique column, so that a hot value is spread over partitions.
    """
    placed = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_range", F.spark_partition_id())
              .withColumn("_place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    placed = stage(placed, "positions")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    first = (placed.groupBy("_range").count()
             .select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first")))
    return (placed.join(F.broadcast(first), "_range")
            .withColumn(name, F.col("_first") + F.col("_place")).drop("_range", "_place", "_first"))
