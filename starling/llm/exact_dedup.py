"""Exact text deduplication that keeps frequent texts out of the shuffle.

A Misra-Gries summary per partition finds the text digests that may be frequent;
an exact second count settles each one's surviving row, and these few winners are
broadcast, so that copies of frequent texts are decided where they are read. Only
the remaining digests are shuffled, and none of those has many rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.staging import read_table, stage

COUNTERS = 4096


def merge_counts(counts: dict, more: dict, counters: int) -> dict:
    """Merge two Misra-Gries summaries: add the counts, then take the first count
    that no longer fits off all of them."""
    for key, n in more.items():
        counts[key] = counts.get(key, 0) + n
    if len(counts) <= counters:
        return counts
    excess = sorted(counts.values(), reverse=True)[counters]
    return {key: n - excess for key, n in counts.items() if n > excess}


def _summaries(counters: int):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = {}
        for batch in batches:
            found = pc.value_counts(batch.column(0))
            new = dict(zip(found.field("values").to_pylist(), found.field("counts").to_pylist(), strict=True))
            counts = merge_counts(counts, new, counters)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()),
                                          pa.array(list(counts.values()), pa.int64())], ["text_sha256", "n"])
    return summarise


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most `counters` digests, among them each that has over 2/counters of all rows.

    A summary understates a digest by at most 1/counters of the rows it has
    read, and all summaries together count no more than all rows; so a cut at
    1/counters of the rows lets through `counters` digests at most.
    """
    floor = max(2.0, digests.count() / counters)
    return (digests.select("text_sha256").mapInArrow(_summaries(counters), "text_sha256 string, n long")
            .groupBy("text_sha256").agg(F.sum("n").alias("n")).filter(F.col("n") >= floor).select("text_sha256"))


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    counters: int = COUNTERS) -> DataFrame:
    """For each row of `docs`: which row of its group of equal texts stays.

    Returns (id_col, keep_id, group_size, kept, text_sha256). A null text counts as
    empty. The largest id stays; a null id is smaller than any other, and of rows
    that repeat both id and text exactly one stays. An empty table gives no rows.
    """
    digests = stage(docs.select(
        F.col(id_col).alias("_id"),
        F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("text_sha256"),
        F.monotonically_increasing_id().alias("_row")), "digests")
    # The row number tells repeats of one id apart.
    last = F.max(F.struct(F.col("_id").isNotNull().alias("known"), "_id", "_row"))
    winners = stage(
        digests.join(F.broadcast(frequent_digests(digests, counters)), "text_sha256", "left_semi")
        .groupBy("text_sha256").agg(last.alias("_last"), F.count("*").alias("group_size")), "frequent-texts")
    frequent = digests.join(F.broadcast(winners), "text_sha256")
    group = Window.partitionBy("text_sha256")
    others = (digests.join(F.broadcast(winners.select("text_sha256")), "text_sha256", "left_anti")
              .withColumns({"_last": last.over(group), "group_size": F.count("*").over(group)}))
    return frequent.unionByName(others).select(
        F.col("_id").alias(id_col), F.col("_last._id").alias("keep_id"), "group_size",
        (F.col("_row") == F.col("_last._row")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that `mark_duplicates` keeps, one for each different text, all columns unchanged.

    The rows are shuffled once, by text and id together, so that copies with different ids spread.
    """
    def address(digest: Column) -> Column:
        return F.concat_ws("=", digest, F.col(f"`{id_col}`").cast("string"))

    marks = (mark_duplicates(docs, id_col, text_col).groupBy(address(F.col("text_sha256")).alias("address"))
             .agg(F.max("kept").alias("kept")).filter("not kept"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, address(F.sha2(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), 256)).alias("address"))
    return (rows.join(stage(marks, "dropped-texts").hint("merge"), "address", "left_anti")
            .dropDuplicates(["address"]).select("row.*"))  # repeated rows are already together


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the row that stays of its group of equal texts."""
    return mark_duplicates(read_table(spark, tables_dir, "documents"))


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
