"""Compact token files: canonical Huffman codes of token ids, decoded in blocks by table.

Code lengths follow from the ids' counts over the whole corpus and are limited, so that
one table lookup decodes any code. Each text is coded by itself, and the bit offset of
every BLOCK-th id is kept: blocks are decoded independently, many at a time.

A folder holds `codebook` (id, bits) and `texts`, both Parquet. `texts` is sorted by id
column over its parts; each row has a text's id, its number of ids, the ids before it in
its part, the block offsets and the coded bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.bpe import vocabulary_text, worker_encoder
from starling.llm.staging import read_table
from starling.llm.textbytes import binary_column, text_slices
from starling.operators.lineage import scratch_dir

LONGEST_CODE = 20
BLOCK = 1024
END_OF_TEXT = 0


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Bits of each symbol's code, for the shortest total under the limit (package-merge).
    A symbol that never occurs gets 0, a single one 1."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols do not fit codes of {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.int64)
    packages, leaves = np.zeros(0, np.int64), []
    for _ in range(longest):
        together = np.concatenate([weights, packages])
        by_weight = np.argsort(together, kind="stable")
        leaves.append(by_weight < len(weights))
        together = together[by_weight]
        pairs = len(together) // 2
        packages = together[:2 * pairs].reshape(pairs, 2).sum(axis=1)
    chosen = 2 * len(weights) - 2
    for leaf in reversed(leaves):
        n = int(leaf[:chosen].sum())
        lengths[order[:n]] += 1
        chosen = 2 * (chosen - n)
    return lengths


class Codebook:
    """Canonical codes: shorter codes first, equal lengths in the order of ids."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.longest = max(1, int(lengths.max(initial=1)))
        symbols = np.lexsort((np.arange(len(lengths)), lengths))
        symbols = symbols[lengths[symbols] > 0]
        width = 1 << (self.longest - lengths[symbols])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[symbols] = (np.cumsum(width) - width) >> (self.longest - lengths[symbols])
        self.table = np.zeros(1 << self.longest, np.int64)
        self.table[:width.sum()] = np.repeat(symbols, width)

    def encode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Code texts whose ids stand between `bounds`: the bytes, each text's bounds in them, and
        the bit at which each id starts, counted from its text's start."""
        size, code = self.lengths[ids], self.codes[ids]
        ends = np.append(0, np.cumsum(size))
        in_text = ends[:-1] - np.repeat(ends[bounds[:-1]], np.diff(bounds))
        byte_bounds = np.append(0, np.cumsum((np.diff(ends[bounds]) + 7) // 8))
        at = in_text + np.repeat(byte_bounds[:-1] * 8, np.diff(bounds))
        word = at >> 5
        placed = code << (64 - (at & 31) - size).astype(np.uint64)
        words = np.zeros(int(byte_bounds[-1]) // 4 + 3, np.uint64)
        if len(ids):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            words[word[first]] += np.add.reduceat(placed >> np.uint64(32), first)
            words[word[first] + 1] += np.add.reduceat(placed & np.uint64(0xFFFFFFFF), first)
        return words.astype(">u4").view(np.uint8)[:byte_bounds[-1]], byte_bounds, in_text

    def decode(self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Decode blocks that start at the bits `starts` and have `counts` ids, one id of each block at a time."""
        ids = np.zeros(int(counts.sum()), np.uint32)
        padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint32)
        window = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
        longest_first = np.argsort(-counts, kind="stable")
        bit, to = starts[longest_first], (np.cumsum(counts) - counts)[longest_first]
        active = np.searchsorted(-counts[longest_first], -np.arange(int(counts.max(initial=0))), "left")
        for step, n in enumerate(active):
            at = bit[:n]
            symbol = self.table[(window[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.longest)]
            ids[to[:n] + step] = symbol
            bit[:n] += self.lengths[symbol]
        return ids


def tokenise(docs: DataFrame, vocabulary: str, id_col: str, text_col: str) -> DataFrame:
    """(id_col, ids): each text's ids and the end id, as little-endian 32-bit integers."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        for batch in batches:
            for first, data, bounds in text_slices(batch.column(1)):
                ids, id_bounds = encoder.encode(data, bounds)
                ids = np.insert(ids, id_bounds[1:], END_OF_TEXT)
                id_bounds = id_bounds + np.arange(len(id_bounds))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(bounds) - 1),
                                                  binary_column(ids.astype("<u4"), id_bounds)], [id_col, "ids"])

    key = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}"
    return docs.select(id_col, text_col).mapInArrow(convert, f"{key}, ids binary")


def count_ids(tokens: DataFrame) -> DataFrame:
    """(id, n) over all texts. A partition gives one row for each different id at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for _, data, _ in text_slices(batch.column(0), 1 << 24):
                found = np.bincount(data.view("<u4"))
                total = np.pad(total, (0, max(0, len(found) - len(total))))
                total[:len(found)] += found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    return tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(tokens: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write (id_col, ids) as token files in ascending order of `id_col`, nulls first."""
    spark = tokens.sparkSession
    counts = count_ids(tokens).toPandas()  # one row for each id of the vocabulary at most
    total = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    total[counts["id"].to_numpy(int)] = counts["n"]
    lengths = code_lengths(total)
    spark.createDataFrame([(i, int(lengths[i])) for i in np.flatnonzero(lengths).tolist()], "id int, bits int") \
        .coalesce(1).write.parquet(f"{path}/codebook")
    key = f"`{id_col}` {tokens.schema[id_col].dataType.simpleString()}"
    shared = spark.sparkContext.broadcast(lengths)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(shared.value)
        for batch in batches:
            for first, data, bounds in text_slices(batch.column(1), 1 << 23):
                n, bounds = len(bounds) - 1, bounds // 4
                bits, byte_bounds, at = book.encode(data.view("<u4"), bounds)
                blocks = -(-np.diff(bounds) // BLOCK)
                ends = np.append(0, np.cumsum(blocks))
                block = np.repeat(bounds[:-1] - ends[:-1] * BLOCK, blocks) + np.arange(ends[-1]) * BLOCK
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, n), pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(at[block])),
                    binary_column(bits, byte_bounds)], [id_col, "n_ids", "blocks", "bits"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            n = batch.column(1).to_numpy()
            ends = before + np.cumsum(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(n), part, np.int32)), pa.array(ends - n), *batch.columns],
                ["part", "ids_before", id_col, "n_ids", "blocks", "bits"])
            before = int(ends[-1]) if len(n) else before

    fields = f"{key}, n_ids long, blocks array<long>, bits binary"
    (tokens.select(id_col, "ids").mapInArrow(code, fields)
     .repartitionByRange(id_col, F.crc32("bits")).sortWithinPartitions(id_col, F.crc32("bits"))
     .mapInArrow(place, f"part int, ids_before long, {fields}").write.parquet(f"{path}/texts"))


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """(id_col, start, ids) of every text in the files; `start` counts the ids of all texts before it."""
    book = spark.read.parquet(f"{path}/codebook").toPandas()
    lengths = np.zeros(int(book["id"].max()) + 1 if len(book) else 1, np.int64)
    lengths[book["id"].to_numpy(int)] = book["bits"]
    texts = spark.read.parquet(f"{path}/texts")
    parts = texts.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").toPandas()  # one row for each file
    first = dict(zip(parts["part"].tolist(), (parts["n"].cumsum() - parts["n"]).tolist(), strict=True))
    shared = spark.sparkContext.broadcast((lengths, first))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, first = shared.value
        book = Codebook(lengths)
        for batch in batches:
            for row, data, bounds in text_slices(batch.column(5), 1 << 22):
                part, before, key, n_ids, blocks, _ = (c.slice(row, len(bounds) - 1) for c in batch.columns)
                n = n_ids.to_numpy()
                per_text = -(-n // BLOCK)
                size = np.full(int(per_text.sum()), BLOCK)
                size[np.cumsum(per_text) - 1] = n - (per_text - 1) * BLOCK
                bits = blocks.flatten().to_numpy() + np.repeat(bounds[:-1] * 8, per_text)
                start = before.to_numpy() + np.array([first[p] for p in part.to_pylist()], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [key, pa.array(start), binary_column(book.decode(data, bits, size), np.append(0, np.cumsum(n)))],
                    [id_col, "start", "ids"])

    key = f"`{id_col}` {texts.schema[id_col].dataType.simpleString()}"
    return (texts.select("part", "ids_before", id_col, "n_ids", "blocks", "bits")
            .mapInArrow(decode, f"{key}, start long, ids binary"))


def write_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's ids to token files and describe what the files hold."""
    path = scratch_dir(spark, "token-files")
    # The ids are kept, as they are counted before they can be coded.
    tokenise(read_table(spark, tables_dir, "documents"), vocabulary_text(tokenizer_dir), "doc_id", "text") \
        .write.option("compression", "zstd").parquet(f"{path}/ids")
    write_token_files(spark.read.parquet(f"{path}/ids"), path)
    return read_token_files(spark, path).selectExpr(
        "doc_id", "start", "cast(octet_length(ids) div 4 as bigint) as n_tokens", "crc32(ids) as ids_crc32")
