"""Sharding that gives every shard the source mixture of the whole corpus.

Rows are shuffled by a seeded hash and ranked inside their source; sorting all rows
by fractional rank interleaves the sources in proportion, and equal cuts of that
order are the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.staging import read_table, stage, with_position

ROW_OVERHEAD_BYTES = 16


def interleave(rows: DataFrame, shards: int, source_col: str = "source", id_col: str = "doc_id",
               seed: int = 20) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (0, 1, ... inside the shard) to `rows`.

    Shards differ by one row at most. A null source is a source of its own; rows
    that repeat an id are placed separately. An empty table gives no rows.
    """
    shuffled = rows.withColumn("_shuffled", F.xxhash64(F.lit(seed), F.col(id_col)))
    ranked = with_position(shuffled, [source_col, "_shuffled", id_col], "_rank")
    sources = (ranked.groupBy(F.col(source_col).alias("_source"))
               .agg(F.min("_rank").alias("_start"), F.count("*").alias("_rows")))
    fraction = (F.col("_rank") - F.col("_start") + F.lit(0.5)) / F.col("_rows")
    mixed = (ranked.join(sources, F.col(source_col).eqNullSafe(F.col("_source")))
             .withColumn("_fraction", fraction).drop("_source", "_start", "_rows", "_rank"))
    placed = with_position(mixed, ["_fraction", "_shuffled", id_col], "_index")
    total = placed.count()
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", F.expr(f"cast((_index * {shards}L) div {max(total, 1)}L as int)"))
            .withColumn("slot", F.col("_index") - first).drop("_index", "_fraction", "_shuffled"))


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard and slot, with its stored size and text checksum."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return interleave(stage(rows, "sizes"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
