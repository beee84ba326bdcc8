"""Finds benchmark items inside training documents.

The items form a BM25 inverted index, and every passage of every document is a query.
As in block-max WAND, bounds come before scores: a passage whose terms' best weights do not
reach the threshold is skipped, then each block of items whose best weights do not; the
remaining items are scored. Only an item's rarer terms propose it. Its most frequent ones, which
can't lift it to the threshold, add to its score when it is proposed. Many passages are handled
at once, so many that their postings fit in memory. What is retrieved counts only if the runs of
words of both the question and the answer stand in the passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.shingles import SHINGLE_WORDS, shingle_hashes
from starling.llm.staging import read_table
from starling.llm.textbytes import IS_PUNCTUATION, gather, lower_ascii, prefix_sums, span_hashes, text_slices, word_spans

# Share of an item's BM25 weight that a passage must have to be retrieved.
SCORE = 0.6
# Share of the question's and of the answer's runs of words that must stand in it.
OVERLAP = 0.8
K1, B = 1.2, 0.75
BLOCK_ITEMS = 16
# Text of the items in one index; a larger benchmark is searched in several passes.
INDEX_BYTES = 16_000_000
# An item's most frequent terms with less than this share of its weight don't propose it.
COMMON = SCORE / 2
# Postings that are looked at together; the terms of one passage have no more than the index has.
POSTINGS = 1 << 21


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, A-Z in lower case and without ASCII punctuation, and each text's bounds in them."""
    data = lower_ascii(data)
    starts, ends, words = word_spans(data, bounds, IS_PUNCTUATION)
    return span_hashes(prefix_sums(data), starts, ends), words


def question_and_answer(text: str) -> tuple[str, str]:
    """Take an item's last sentence as its answer; a single sentence is cut in the middle."""
    parts = re.split(r"(?<=[.?!])\s+", text.strip())
    if len(parts) > 1:
        return text.strip()[:-len(parts[-1])], parts[-1]
    words = text.split()
    return " ".join(words[:len(words) // 2]), " ".join(words[len(words) // 2:])


@dataclass(frozen=True)
class ItemIndex:
    """Normalised BM25 weights of the items' terms, and the items' words.

    The rarer terms of the items have postings by term, with their maxima by block of items. The
    common ones are listed by item; `rest` and `block_rest` hold what they add at most.
    """

    ids: list
    parts: list[tuple[np.ndarray, np.ndarray]]
    passage: int
    terms: np.ndarray
    best: np.ndarray
    bounds: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    block_bounds: np.ndarray
    blocks: np.ndarray
    block_best: np.ndarray
    common_bounds: np.ndarray
    common_terms: np.ndarray
    common_weights: np.ndarray
    rest: np.ndarray
    block_rest: np.ndarray


def build_index(items: list[tuple]) -> ItemIndex | None:
    """Index (id, question, answer) items. One of fewer than SHINGLE_WORDS words has to be found as one whole run;
    one without words is left out."""
    ids, parts = [], []
    for item_id, *texts in items:
        raw = [t.encode() for t in texts]
        hashes, words = word_hashes(np.frombuffer(b"".join(raw), np.uint8), np.append(0, np.cumsum([len(r) for r in raw])))
        if len(hashes):
            cut = words[1] if len(hashes) >= SHINGLE_WORDS else len(hashes)
            ids.append(item_id)
            parts.append((hashes[:cut], hashes[cut:]))
    if not ids:
        return None
    n = len(ids)
    length = np.array([len(q) + len(a) for q, a in parts])
    owner = np.repeat(np.arange(n), length)
    terms, term = np.unique(np.concatenate([x for p in parts for x in p]), return_inverse=True)
    pairs, tf = np.unique(term * n + owner, return_counts=True)
    term, item = pairs // n, pairs % n
    df = np.bincount(term)
    idf = np.log1p((n - df + 0.5) / (df + 0.5))
    weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length[item] / length.mean()))
    weight /= np.bincount(item, weight)[item]
    best = np.maximum.reduceat(weight, np.append(0, np.cumsum(df)[:-1]))

    order = np.lexsort((term, -df[term], item))  # each item's terms, the most frequent first
    own = np.bincount(item, minlength=n)
    before = np.append(0, np.cumsum(weight[order]))
    so_far = before[1:] - np.repeat(before[np.cumsum(own) - own], own)
    common = order[so_far < COMMON]
    rest = np.bincount(item[common], weight[common], n)
    rare = np.ones(len(term), bool)
    rare[common] = False
    postings, weights = pairs[rare], weight[rare]
    term_of, item_of = postings // n, postings % n
    blocks, first = np.unique(term_of * n + item_of // BLOCK_ITEMS, return_index=True)
    every_term = np.arange(len(terms) + 1)
    return ItemIndex(
        ids, parts, int(length.max()), terms, best, np.searchsorted(term_of, every_term), item_of, weights,
        np.searchsorted(blocks // n, every_term), blocks % n, np.maximum.reduceat(weights, first),
        np.searchsorted(item[common], np.arange(n + 1)), term[common], weight[common],
        rest, np.maximum.reduceat(rest, np.arange(0, n, BLOCK_ITEMS)))


def _sums(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, which = np.unique(keys, return_inverse=True)
    return found, np.bincount(which, weights, len(found))


def bounded_runs(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut a list into runs (first, last) whose sizes add up to `limit` at most; a larger element is a run of its own."""
    ends, first = np.append(0, np.cumsum(sizes)), 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield first, last
        first = last


def score_items(index: ItemIndex, passage: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (passage * number of items + item) that score at least SCORE, and their scores.

    `passage` and `term` list the different terms of each passage, sorted by both.
    """
    n, least = len(index.ids), SCORE - 1e-9
    count, start = np.diff(index.block_bounds)[term], index.block_bounds[term]
    blocks, bound = _sums(np.repeat(passage, count) * n + gather(index.blocks, start, count),
                          gather(index.block_best, start, count))
    blocks = blocks[bound + index.block_rest[blocks % n] >= least]
    count, start = np.diff(index.bounds)[term], index.bounds[term]
    owner, item = np.repeat(passage, count), gather(index.items, start, count)
    keep = np.isin(owner * n + item // BLOCK_ITEMS, blocks)
    pairs, score = _sums((owner * n + item)[keep], gather(index.weights, start, count)[keep])
    keep = score + index.rest[pairs % n] >= least
    pairs, score = pairs[keep], score[keep]

    present = passage * len(index.terms) + term
    count, start = np.diff(index.common_bounds)[pairs % n], index.common_bounds[pairs % n]
    for first, last in bounded_runs(count, POSTINGS):
        run, of = count[first:last], start[first:last]
        wanted = np.repeat(pairs[first:last] // n, run) * len(index.terms) + gather(index.common_terms, of, run)
        at = np.minimum(np.searchsorted(present, wanted), len(present) - 1)
        score[first:last] += np.bincount(np.repeat(np.arange(last - first), run),
                                         gather(index.common_weights, of, run) * (present[at] == wanted), last - first)
    return pairs[score >= least], score[score >= least]


def retrieve(index: ItemIndex, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of passage and item that score at least SCORE: text, passage start, item and score.

    A passage has twice the words of the longest item and starts every such length, so any
    place of an item lies within one. Repeated words of a passage count once.
    """
    n = len(index.ids)
    at = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
    place = np.flatnonzero(index.terms[at] == words)
    term = at[place]
    text = np.searchsorted(bounds, place, "right") - 1
    step = (place - bounds[text]) // index.passage
    ends = np.append(0, np.cumsum(np.diff(bounds) // index.passage + 1))
    own = ends[text] + step
    keys = np.unique(np.concatenate([own, own[step > 0] - 1]) * len(index.terms) + np.concatenate([term, term[step > 0]]))
    passage, term = keys // len(index.terms), keys % len(index.terms)
    keep = np.bincount(passage, index.best[term], ends[-1])[passage] >= SCORE - 1e-9
    passage, term = passage[keep], term[keep]

    first_term = np.append(np.flatnonzero(np.diff(passage, prepend=-1)), len(passage))
    postings = np.diff(np.append(0, np.cumsum(np.diff(index.bounds)[term]))[first_term])
    found = [score_items(index, passage[first_term[a]:first_term[b]], term[first_term[a]:first_term[b]])
             for a, b in bounded_runs(postings, POSTINGS)]
    pairs = np.concatenate([np.zeros(0, np.int64), *[p for p, _ in found]])
    score = np.concatenate([np.zeros(0), *[s for _, s in found]])
    text = np.searchsorted(ends, pairs // n, "right") - 1
    return text, bounds[text] + (pairs // n - ends[text]) * index.passage, pairs % n, score


def run_overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """The share of a part's runs of SHINGLE_WORDS words, or of the whole part if shorter, that the passage has."""
    if not len(part):
        return 1.0
    size = min(SHINGLE_WORDS, len(part))
    return float(np.isin(shingle_hashes(part, size), shingle_hashes(passage, size)).mean())


def find_items(index: ItemIndex, column: pa.Array) -> Iterator[tuple]:
    """(row, item id, score, question overlap, answer overlap) for each item found in each text, once."""
    for first, data, bounds in text_slices(column):
        words, bounds = word_hashes(data, bounds)
        if not len(words):
            continue
        found: dict[tuple, tuple] = {}
        for text, start, item, score in zip(*(x.tolist() for x in retrieve(index, words, bounds)), strict=True):
            passage = words[start:min(start + 2 * index.passage, bounds[text + 1])]
            overlaps = [run_overlap(part, passage) for part in index.parts[item]]
            if min(overlaps) >= OVERLAP:
                found[text, item] = max(found.get((text, item), (0.0,)), (score, *overlaps))
        for (text, item), values in found.items():
            yield first + text, index.ids[item], *values


def item_indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Index the benchmark (item_id, text, or question and answer instead of text) in parts of bounded size."""
    fields = ["question", "answer"] if {"question", "answer"} <= set(benchmark.columns) else ["text"]
    items = benchmark.select("item_id", *[F.coalesce(f, F.lit("")).alias(f) for f in fields])
    size = items.agg(F.sum(sum(F.octet_length(f) for f in fields))).first()[0] or 0
    parts = 1 + size // INDEX_BYTES
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id", *fields), F.lit(parts)) == part).collect()
        index = build_index([(r[0], *(r[1:] if len(fields) > 1 else question_and_answer(r[1]))) for r in rows])
        if index:
            yield index


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) for each item that a document contains.

    Clean documents give no row. Null texts are empty and contain nothing; rows that repeat are
    reported each, and an empty benchmark finds nothing.
    """
    kinds = [docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, score double, question_overlap double, answer_overlap double"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in item_indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(find_items(shared.value, batch.column(1)))
                if rows:
                    row, *values = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *map(pa.array, values)],
                                                     ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` whose text contains no benchmark item, all columns unchanged."""
    at = docs.columns.index("text")
    for index in item_indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[[row for row, *_ in find_items(shared.value, batch.column(at))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it was found."""
    return contaminated_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
