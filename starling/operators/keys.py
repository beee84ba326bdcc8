"""Dense, repeatable surrogate keys without a single-task global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.lineage import cut_lineage


def default_buckets(df: DataFrame) -> int:
    """Number of numbering buckets: at least the shuffle partition count.

    Buckets only bound how many rows one numbering window sorts; adaptive
    execution packs small buckets into fewer tasks, so many buckets cost
    nothing on small data.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1024, parts)


def with_surrogate_key(
    df: DataFrame,
    key_name: str,
    order_cols: Sequence[str],
    start: int = 0,
    buckets: int | None = None,
    materialize: bool = True,
    dedupe: bool = False,
) -> DataFrame:
    """Number the rows of `df` densely from `start`, as BIGINT column `key_name`.

    Rows must be distinct over `order_cols`, or `dedupe` must be set: the rows
    are then hash-partitioned by bucket and made distinct within it, so the
    distinct and the numbering share one shuffle. Each row falls in a hash bucket of
    its `order_cols`; within a bucket, rows are numbered in the total order of
    `order_cols`, and each bucket is shifted by the number of rows in all lower
    buckets. The offsets table has exactly `buckets` rows, so broadcasting it is
    bounded by construction. Numbers depend only on the data, never on
    partitioning or task order, so a retried task reproduces them exactly.
    """
    n = buckets or default_buckets(df)
    # Declared as never null: a check for nulls on one side only would keep the numbered rows
    # and their counts from sharing a shuffle.
    bucketed = df.withColumn("_bucket", F.coalesce(F.pmod(F.xxhash64(*order_cols), F.lit(n)), F.lit(0)))
    if dedupe:
        # Partitioned by bucket, the distinct needs no further exchange: the
        # bucket is one of its grouping columns.
        bucketed = bucketed.repartition("_bucket").distinct()
    within = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_last() for c in order_cols])
    numbered = bucketed.withColumn("_rn", F.row_number().over(within))
    if materialize:
        # Numbered rows are checkpointed once; the per-bucket counts and the
        # final offset join both read the checkpoint without another shuffle.
        numbered = cut_lineage(numbered)
    counts = numbered.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # `counts` holds at most `n` rows: one partition is enough for the running sum.
    offsets = counts.select(
        "_bucket", (F.sum("_n").over(running) - F.col("_n")).alias("_offset")
    )
    out = numbered.join(F.broadcast(offsets), "_bucket").withColumn(
        key_name, (F.lit(start) + F.col("_offset") + F.col("_rn") - 1).cast("bigint")
    )
    return out.drop("_bucket", "_offset", "_rn")
