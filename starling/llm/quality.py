"""A document quality score learned from pairwise preferences (Bradley-Terry).

Each pair of a good and a bad labelled document says that the first should score higher.
The weights minimise the logistic loss on feature differences; the threshold is the
quantile of the labelled scores at the share of bad labels.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.staging import read_table, stage
from starling.llm.textbytes import lower_ascii, prefix_sums, span_hashes, text_slices, word_spans
from starling.operators.candidates import flag_candidates

# Values that describe a text: one for each byte, and four more.
FEATURES = 260
# Labelled documents are compared with each other in shards of about so many, with so many of each kind at least.
SHARD = 1024
LEAST_OF_A_KIND = 16
# Scores are counted between so many edges at a time to find a quantile.
EDGES = 1024
# A score of at least this much predicts a good document.
THRESHOLD = 0.3
PENALTY = 1e-3


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def text_features(column: pa.Array) -> np.ndarray:
    """One row for each text: the root of each byte's share, the shares of repeated
    neighbours and of different words, and the lengths of text and words."""
    rows = []
    for _, data, bounds in text_slices(column):
        n, length = len(bounds) - 1, np.diff(bounds)
        text = np.repeat(np.arange(n), length)
        bytes_ = np.bincount(text * 256 + data, minlength=n * 256).reshape(n, 256)
        starts, ends, words = word_spans(data, bounds)
        count = np.diff(words)
        hashes = span_hashes(prefix_sums(lower_ascii(data)), starts, ends)
        owner = np.repeat(np.arange(n), count)
        again = np.bincount(owner[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])], minlength=n)
        order = np.lexsort((hashes, owner))
        fresh = np.ones(len(order), bool)
        fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
        different = np.bincount(owner[order][fresh], minlength=n)
        rows.append(np.column_stack([
            np.sqrt(_share(bytes_, length[:, None])), _share(again, count), _share(different, np.sqrt(count)) / 10,
            np.log1p(length) / 10, _share(length, count) / 10]).astype(np.float32))
    return np.concatenate(rows) if rows else np.zeros((0, FEATURES), np.float32)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    cut: float

    def score(self, column: pa.Array) -> np.ndarray:
        """0 to 1 for each text, rising with quality; THRESHOLD where the learned score is at the cut."""
        raw = text_features(column) @ self.weights - self.cut + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(raw, -500, 500)))


def fold_shards(shards: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray], join: np.ufunc = np.add) -> np.ndarray:
    """`measure(good, bad)` of every shard's features, joined into one array. Tasks join their own shards first."""
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            for pair in zip(*batch.columns, strict=True):
                part = measure(*(np.frombuffer(x.as_buffer(), np.float32).reshape(-1, FEATURES).astype(np.float64) for x in pair))
                found = part if found is None else join(found, part)
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array([found.astype(np.float64).tobytes()], pa.binary())], ["part"])

    parts = [np.frombuffer(r.part) for r in shards.mapInArrow(own, "part binary").collect()]
    return join.reduce(parts) if parts else np.zeros(0)


def compare(good: np.ndarray, bad: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Number of pairs, slope and curvature of the logistic loss over all pairs of a good and a bad text."""
    wrong = 1 / (1 + np.exp(np.clip((good @ weights)[:, None] - bad @ weights, -500, 500)))
    slope = bad.T @ wrong.sum(0) - good.T @ wrong.sum(1)
    wrong *= 1 - wrong
    mixed = good.T @ (wrong @ bad)
    curve = good.T @ (good * wrong.sum(1)[:, None]) + bad.T @ (bad * wrong.sum(0)[:, None]) - mixed - mixed.T
    return np.concatenate([[wrong.size], slope, curve.ravel()])


def fit_preferences(shards: DataFrame, copies: tuple[int, int]) -> QualityModel:
    """Learn weights by Newton steps on the logistic loss of feature differences.

    With labels of one kind only there is no preference: all texts then score 0.5.
    """
    weights = np.zeros(FEATURES)
    for _ in range(12):
        sums = fold_shards(shards, lambda good, bad, at=weights: compare(good, bad, at))
        if not sums.size or not sums[0]:
            return QualityModel(weights, float(np.log(THRESHOLD / (1 - THRESHOLD))))
        slope, curve = sums[1:FEATURES + 1] / sums[0], sums[FEATURES + 1:].reshape(FEATURES, FEATURES) / sums[0]
        step = np.linalg.solve(curve + PENALTY * np.eye(FEATURES), slope + PENALTY * weights)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return QualityModel(weights, score_at_bad_share(shards, copies, weights))


def score_at_bad_share(shards: DataFrame, copies: tuple[int, int], weights: np.ndarray) -> float:
    """The quantile of all labelled scores at the share of bad labels, midway between its two neighbours."""
    def extremes(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
        scores = np.concatenate([good, bad]) @ weights
        return np.array([scores.max(), -scores.min()])

    highest, lowest = fold_shards(shards, extremes, np.maximum) * [1, -1]
    spans = np.array([[lowest, highest]] * 2)
    for _ in range(3):  # each time, the two neighbours are sought in a span that is EDGES times as narrow
        edges = np.linspace(spans[:, 0], spans[:, 1], EDGES, axis=1)

        def up_to(good: np.ndarray, bad: np.ndarray, edges: np.ndarray = edges) -> np.ndarray:
            return np.concatenate([[len(x), *np.searchsorted(np.sort(x @ weights), edges.ravel(), "right")] for x in (good, bad)])

        good, bad = fold_shards(shards, up_to).reshape(2, -1) / np.array(copies)[:, None]
        total, counts = good[0] + bad[0], (good + bad)[1:].reshape(2, EDGES)
        rank = (total - 1) * bad[0] / total
        first = [min(int(np.searchsorted(c, r + 1 - 1e-6)), EDGES - 1) for c, r in zip(counts, (np.floor(rank), np.ceil(rank)))]
        spans = np.array([[e[max(0, i - 1)], e[i]] for e, i in zip(edges, first)])
    return float(spans[:, 1].mean())


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the score on all labelled documents: `labels` has doc_id and quality (1 good, 0 bad).

    The documents are dealt by a hash of the id to shards of about SHARD texts, where each good one is compared with
    each bad one. If one kind is rare, its documents go to several shards, so that every shard has some.
    Null labels, ids and texts are left out. If nothing is left, every text passes.
    """
    wanted = (labels.filter("doc_id is not null and quality is not null")
              .select("doc_id", (F.col("quality") == 1).alias("good")))
    number = {r["good"]: r["count"] for r in wanted.groupBy("good").count().collect()}
    shards = math.ceil(sum(number.values()) / SHARD) or 1
    copies = tuple(min(shards, math.ceil(shards * LEAST_OF_A_KIND / number.get(kind, shards * LEAST_OF_A_KIND)))
                   for kind in (True, False))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_features(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r.tobytes() for r in rows], pa.binary()), batch.column(2)], ["doc_id", "features", "good"])

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        kinds = (b"".join(sorted(shard["features"][shard["good"] == kind])) for kind in (True, False))
        return pd.DataFrame([kinds], columns=["good", "bad"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    known = (flag_candidates(docs.select("doc_id", "text").filter("text is not null"), wanted).filter("_candidate")
             .join(wanted, "doc_id").select("doc_id", "text", "good")
             .mapInArrow(features, f"doc_id {kind}, features binary, good boolean"))
    place = F.explode(F.sequence(F.lit(1), F.when(F.col("good"), copies[0]).otherwise(copies[1])))
    dealt = known.withColumn("_copy", place).withColumn("shard", F.pmod(F.xxhash64("doc_id", "_copy"), F.lit(shards)))
    packed = stage(dealt.select("shard", "features", "good").groupBy("shard").applyInPandas(pack, "good binary, bad binary"),
                   "labelled-features")
    # Few enough tasks to add up their sums in one place, and few enough shards in each to hold them.
    return fit_preferences(packed.coalesce(max(32, shards // 32)), copies)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every row. A null text scores as an empty one; an empty table gives no rows."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(batch.column(1)), pa.float64())],
                                             ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The rows of `docs` whose text scores at least THRESHOLD, all columns unchanged."""
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(batch.column(at)) >= THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels to learn from; every fifth, by a checksum of the id, is held out to measure accuracy."""
    return labels.filter(~held_out())


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, and whether it was held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_quality(docs, training_labels(read_table(spark, tables_dir, "labels")))
    return score_documents(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
