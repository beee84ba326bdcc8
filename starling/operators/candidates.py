"""Telling rows without a match apart before a join shuffles them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ids are marked in a table of so many words of 64 bits, whatever their number.
ID_WORDS = 1 << 18


def flag_candidates(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """`rows` with a column `_candidate`: false only where `key` is surely not in `ids`, which has that column too.

    Rows with long texts are told apart in this way before a join, so that those without a match
    are not shuffled. `ids` sets one bit for each id's hash, which bounds what is broadcast. Ids that share a bit
    are candidates by mistake, so the join itself still has to follow.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(ID_WORDS * 64))
    bits = (ids.select(slot.alias("_slot"))
            .groupBy(F.expr("_slot div 64").alias("_word")).agg(F.expr("bit_or(shiftleft(1L, int(_slot % 64)))").alias("_bits")))
    return (rows.withColumn("_slot", slot).join(F.broadcast(bits), F.expr("_slot div 64 = _word"), "left")
            .withColumn("_candidate", F.expr("_bits is not null and getbit(_bits, int(_slot % 64)) = 1"))
            .drop("_slot", "_word", "_bits"))
