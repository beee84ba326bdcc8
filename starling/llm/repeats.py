"""Removal of long byte strings that repeat across all documents, by suffix arrays.

Each text's strings of LENGTH bytes are dealt into short stretches by an anchor that depends
on the string alone, so equal strings always meet. A stretch that repeats as a whole is
removed but for its first place. Different stretches around one anchor may still share
strings: they are joined into shards of bounded size, and a suffix array of each shard,
with its common prefixes, tells which strings are equal. Where the stretches around one anchor
are too many for a shard, as around a passage that very many documents share, their strings are
grouped by hash instead, and only each string's first place is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.staging import read_table, stage, with_position
from starling.llm.suffixes import common_prefixes, suffix_array
from starling.llm.textbytes import mix, prefix_sums, span_hashes, text_slices

# Strings of this many bytes that also start earlier are removed.
LENGTH = 100
GRAM = 32
# A string reaches so far beyond its anchor on one side at least.
REACH = (LENGTH - GRAM) // 2
# Bytes after which a shard is closed.
SHARD_BYTES = 1 << 20
# Copies within so many bytes of texts are settled before the shuffle.
WINDOW_BYTES = 1 << 22
_POSITION = np.uint64((1 << 23) - 1)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of `width` values."""
    runs = len(values) - width + 1
    padded = np.append(values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype))
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:runs], ahead[width - 1:width - 1 + runs])


def find_stretches(data: np.ndarray, bounds: np.ndarray, window: int = WINDOW_BYTES) -> tuple[np.ndarray, ...]:
    """Cut each text's LENGTH-byte strings into stretches of neighbours with one anchor.

    A string's anchor is its GRAM-byte piece with the smallest hash, so equal strings
    have equal anchors at the same place in them. Gives for each stretch its text, the first
    string's start in it, the number of strings, the anchor's hash and place, and a hash of all its bytes.

    Places must fit in _POSITION, so longer data is taken in windows that overlap by LENGTH - 1
    bytes. A stretch cut at a border is two stretches with one anchor, which still meet its copies.
    """
    if len(data) > window:
        parts = []
        for at in range(0, len(data) - LENGTH + 1, window - LENGTH + 1):
            part = data[at:at + window]
            owner, start, *rest = find_stretches(part, np.clip(bounds - at, 0, len(part)), window)
            parts.append((owner, start + np.maximum(at - bounds[owner], 0), *rest))
        return tuple(np.concatenate(columns) for columns in zip(*parts, strict=True))
    if len(data) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.int64, np.uint64))
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    sums = prefix_sums(data)
    place = np.arange(len(data) - GRAM + 1)
    grams = span_hashes(sums, place, place + GRAM)
    least = sliding_min((grams & ~_POSITION) | place.astype(np.uint64), LENGTH - GRAM + 1)
    starts = np.flatnonzero(text[:len(least)] == text[LENGTH - 1:])
    anchors = (least[starts] & _POSITION).astype(np.int64)
    first = np.flatnonzero((np.diff(anchors, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    count = np.diff(first, append=len(starts))
    start, anchor = starts[first], anchors[first]
    whole = span_hashes(sums, start, start + count + LENGTH - 1)
    owner = text[start] if len(start) else start
    return owner, start - bounds[owner], count, grams[anchor], anchor - start, mix(whole ^ (anchor - start).astype(np.uint64))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All stretches. One that a slice of texts has earlier as a whole is settled here: its
    `stretch` is null and its `gram` a hash of its place, so that a passage which very many
    documents share is not shuffled to one task."""
    for batch in batches:
        for first, data, bounds in text_slices(batch.column(1), WINDOW_BYTES):
            owner, start, count, gram, anchor, stretch = find_stretches(data, bounds)
            doc = batch.column(0).slice(first, len(bounds) - 1).to_numpy()[owner]
            order = np.argsort(stretch)
            same = stretch[order[1:]] == stretch[order[:-1]]
            order = order[np.append(same, False) | np.append(False, same)] if len(order) else order
            order = order[np.lexsort((start[order], doc[order], stretch[order]))]
            again = np.zeros(len(stretch), bool)
            again[order[1:]] = stretch[order[1:]] == stretch[order[:-1]]
            gram = np.where(again, mix(mix(doc.view(np.uint64)) ^ start.view(np.uint64)), gram)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc), pa.array(gram.view(np.int64)), pa.array(stretch.view(np.int64), mask=again),
                 pa.array(start.astype(np.int32)), pa.array(count.astype(np.int16)),
                 pa.array(anchor.astype(np.int16))], ["doc", "gram", "stretch", "start", "strings", "anchor"])


def repeated_stretches(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(doc, start, strings, anchor, again, crowded) of all stretches whose anchor occurs twice or more:
    `again` for those that also stand earlier as a whole, `crowded` if all around the anchor exceed a shard."""
    found = docs.select("doc", "text").mapInArrow(
        _stretches, "doc long, gram long, stretch long, start int, strings short, anchor short")
    near = Window.partitionBy("gram").orderBy("stretch", "doc", "start")
    group = near.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    again = F.coalesce(F.col("stretch").isNull() | (F.lag("stretch").over(near) == F.col("stretch")), F.lit(False))
    several = F.first("stretch").over(group) != F.last("stretch").over(group)
    crowded = F.sum(F.col("strings") + F.lit(LENGTH - 1)).over(group) > shard_bytes
    return (found.withColumns({"again": again, "several": several, "crowded": crowded}).filter("again or several")
            .select("doc", "start", "strings", "anchor", "again", "crowded"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the stretches out of the texts, each in two: strings that reach far to the left of the
    anchor, and the others. `key` is a hash of the bytes that all equal strings share with them."""
    for batch in batches:
        rows = []
        for doc, text, places in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            text = text.encode()
            for p in places:
                start, end, anchor = p["start"], p["start"] + p["strings"], p["start"] + p["anchor"]
                middle = min(end, max(start, anchor - REACH + 1))
                if start < middle:
                    rows.append((text[anchor - REACH:anchor + GRAM] + b"<", doc, start, text[start:middle + LENGTH - 1]))
                if middle < end:
                    rows.append((text[anchor:anchor + GRAM + REACH] + b">", doc, middle, text[middle:end + LENGTH - 1]))
        near, doc, start, piece = zip(*rows, strict=True) if rows else ([], [], [], [])
        lengths = np.array([len(x) for x in near], np.int64)
        data, ends = np.frombuffer(b"".join(near), np.uint8), np.cumsum(lengths)
        keys = span_hashes(prefix_sums(data), ends - lengths, ends) if rows else np.zeros(0, np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(doc, pa.int64()),
                                          pa.array(start, pa.int32()), pa.array(piece, pa.binary())],
                                         ["key", "doc", "start", "piece"])


def _first_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash every string of the stretches and give the first place of each in the batch."""
    for batch in batches:
        rows = [(doc, p["start"], p["strings"], text[p["start"]:p["start"] + p["strings"] + LENGTH - 1])
                for doc, text, places in zip(batch.column(0).to_pylist(), (t.encode() for t in batch.column(1).to_pylist()),
                                             batch.column(2).to_pylist(), strict=True) for p in places]
        doc, start, count, pieces = zip(*rows, strict=True) if rows else ([], [], [], [])
        count = np.array(count, np.int64)
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        lengths = count + LENGTH - 1
        at = np.repeat(np.cumsum(lengths) - lengths, count) + within
        strings = span_hashes(prefix_sums(np.frombuffer(b"".join(pieces), np.uint8)), at, at + LENGTH)
        doc, start = np.repeat(np.array(doc, np.int64), count), np.repeat(np.array(start, np.int64), count) + within
        order = np.lexsort((start, doc, strings))
        first = order[np.append(True, strings[order[1:]] != strings[order[:-1]])[:len(order)]]
        yield pa.RecordBatch.from_arrays([pa.array(strings[first].view(np.int64)), pa.array(doc[first]),
                                          pa.array(start[first].astype(np.int32))], ["string", "doc", "start"])


def later_strings(doc: np.ndarray, start: np.ndarray, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Document and start of every LENGTH-byte string of the pieces that another place has earlier."""
    lengths = np.array([len(p) for p in pieces])
    text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int64) + 2
    ends = np.cumsum(lengths + 1) - 1
    text[ends] = 1
    text = np.append(text, 0)
    order = suffix_array(text)
    group = np.cumsum(common_prefixes(text, order, LENGTH) < LENGTH)
    piece = np.searchsorted(ends, order)
    begins = np.append(ends - lengths, len(text))[piece]
    whole = order + LENGTH <= np.append(ends, 0)[piece]
    order, group, piece = order[whole], group[whole], piece[whole]
    place = start[piece] + order - begins[whole]
    rank = np.lexsort((place, doc[piece], group))
    later = rank[1:][group[rank][1:] == group[rank][:-1]]
    # The same place can stand in two pieces of one shard.
    first = np.ones(len(rank), bool)
    first[1:] = group[rank][1:] != group[rank][:-1]
    leader = rank[np.maximum.accumulate(np.where(first, np.arange(len(rank)), 0))]
    leader_of = np.empty(len(rank), np.int64)
    leader_of[rank] = leader
    lead = leader_of[later]
    moved = (doc[piece][later] != doc[piece][lead]) | (place[later] != place[lead])
    return doc[piece][later[moved]], place[later[moved]]


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join pieces, which come sorted by key, into shards and give the strings to remove."""
    shard: list[tuple] = []
    group: list[tuple] = []
    size = 0

    def judged() -> pa.RecordBatch:
        doc, start, pieces = zip(*shard, strict=True) if shard else ([], [], [])
        doc, start = np.array(doc, np.int64), np.array(start, np.int64)
        if shard:
            doc, start = later_strings(doc, start, list(pieces))
        order = np.lexsort((start, doc))
        doc, start = doc[order], start[order]
        new = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(start, prepend=-2) > 1)) if len(doc) else order
        last = np.append(new[1:], len(doc)) - 1 if len(doc) else order
        return pa.RecordBatch.from_arrays([pa.array(doc[new]), pa.array(start[new].astype(np.int32)),
                                           pa.array((start[last] - start[new] + 1).astype(np.int32))],
                                          ["doc", "start", "strings"])

    last = None
    for batch in batches:
        for key, *piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != last:
                if len(group) > 1:
                    shard += group
                    size += sum(len(p[2]) for p in group)
                if size >= SHARD_BYTES:
                    yield judged()
                    shard, size = [], 0
                group, last = [], key
            group.append(piece)
    if len(group) > 1:
        shard += group
    yield judged()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the spans to remove out of the texts, but for strings that are `kept`."""
    for batch in batches:
        n_bytes, n_removed, n_spans, kept = [], [], [], []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
            text = text.encode()
            parts, at, removed, runs = [], 0, 0, 0
            if spans.is_valid:
                start = spans.values.field("start").to_numpy().astype(np.int64)
                strings = spans.values.field("strings").to_numpy().astype(np.int64)
                stays = spans.values.field("kept").to_numpy(zero_copy_only=False)
                if stays.any():
                    first, count = start[~stays], strings[~stays]
                    every = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                    start, strings = np.setdiff1d(every, start[stays]), 1
                end = start + strings + LENGTH - 1
                order = np.argsort(start, kind="stable")
                start, end = start[order], np.maximum.accumulate(end[order])
                new = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
                new = new[:len(start)]
                for a, b in zip(start[new].tolist(), end[np.append(new[1:], len(end))[:len(new)] - 1].tolist(), strict=True):
                    parts.append(text[at:a])
                    at, removed, runs = b, removed + b - a, runs + 1
            parts.append(text[at:])
            n_bytes.append(len(text))
            n_removed.append(removed)
            n_spans.append(runs)
            kept.append(b"".join(parts))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()),
                                          pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary())],
                                         ["doc", "n_bytes", "n_removed", "n_spans", "kept"])


def _with_places(texts: DataFrame, stretches: DataFrame) -> DataFrame:
    """(doc, text, places) of the texts that have any of the stretches."""
    places = stretches.groupBy("doc").agg(F.collect_list(F.struct("start", "strings", "anchor")).alias("places"))
    return texts.join(places, "doc").select("doc", "text", "places")


def shard_pieces(texts: DataFrame, found: DataFrame) -> DataFrame:
    """(key, doc, start, piece) of the stretches that suffix arrays judge; the pieces with one key fit in a shard."""
    return _with_places(texts, found.filter("not again and not crowded")).mapInArrow(
        _pieces, "key long, doc long, start int, piece binary")


def crowded_spans(texts: DataFrame, found: DataFrame) -> DataFrame:
    """(doc, start, strings, kept): the crowded stretches, and each of their strings' first place as `kept`."""
    crowded = found.filter("not again and crowded")
    # A batch has whole documents, so a string comes once at most with each document.
    first = (_with_places(texts, crowded).mapInArrow(_first_strings, "string long, doc long, start int")
             .groupBy("string").agg(F.min_by("start", "doc").alias("start"), F.min("doc").alias("doc")))
    return (crowded.select("doc", "start", F.col("strings").cast("int").alias("strings"), F.lit(False).alias("kept"))
            .unionByName(first.select("doc", "start", F.lit(1).alias("strings"), F.lit(True).alias("kept"))))


def remove_repeats(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of `docs` (doc_id, text).

    Every byte goes that lies in a string of LENGTH bytes which also starts earlier: in a
    document with a smaller doc_id, or earlier in the same one. Strings are judged on the
    texts as given and never cross texts. `kept` has the remaining bytes, which may end
    inside a character. Null texts are empty. If doc_ids repeat or are null, rows are ordered
    by doc_id (nulls first) and text and judged one by one. An empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").isEmpty():
        texts = texts.select(F.col("doc_id").cast("long").alias("doc"), "text")
        ids = None
    else:
        numbered = with_position(texts, ["doc_id", F.xxhash64("text")], "doc")
        texts, ids = numbered.select("doc", "text"), numbered.select("doc", "doc_id")
    found = stage(repeated_stretches(texts, shard_bytes), "repeated-stretches")
    judged = (shard_pieces(texts, found).repartition("key").sortWithinPartitions("key")
              .mapInArrow(_judge, "doc long, start int, strings int"))
    spans = (found.filter("again").select("doc", "start", F.col("strings").cast("int").alias("strings"))
             .unionByName(judged).withColumn("kept", F.lit(False)))
    if not found.filter("not again and crowded").isEmpty():
        spans = spans.unionByName(crowded_spans(texts, found))
    spans = spans.groupBy("doc").agg(F.collect_list(F.struct("start", "strings", "kept")).alias("spans"))
    result = texts.join(spans, "doc", "left").select("doc", "text", "spans").mapInArrow(
        _cut, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
    if ids is None:
        return result.withColumnRenamed("doc", "doc_id")
    return result.join(ids, "doc").select("doc_id", "n_bytes", "n_removed", "n_spans", "kept")


def remove_document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without repeated strings, as counts and a digest."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
