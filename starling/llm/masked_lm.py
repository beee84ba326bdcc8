"""Document scores from a masked language model that reads both sides of every word.

The network sees two words to the left and two to the right and predicts the one between;
a document's score is the sum of the log-probabilities of all its words. Less frequent words
share tokens: the network gives the token's probability, and the counts of all words of the
corpus give each word's share in it. The weights come from the whole corpus too: its texts are
dealt into shards, each shard trains a copy of the network in numpy, and the copies are averaged by
the words they have seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.decontamination import word_hashes
from starling.llm.staging import read_table, stage
from starling.llm.textbytes import text_slices

# A token is a pair of digits, which are predicted one after the other. The most frequent words
# are tokens of their own; the others share RARE tokens by hash. Token 0 stands beyond the text.
DIGITS = 32
TOKENS = DIGITS * DIGITS
RARE = 64
# Words that share a token and make up more than one part in COMMON of all such words are looked up
# in memory, so there are fewer than COMMON of them. The others are joined.
COMMON = 1 << 20
SIDES = (-2, -1, 1, 2)
HIDDEN = 24
BATCH = 4096
RATE = 2.0
# The copies are averaged so many times; each shard takes part once and has about SHARD_WORDS words.
ROUNDS = 2
SHARD_WORDS = 1 << 22


def initial_weights(seed: int = 3) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    shapes = {"context": (len(SIDES), TOKENS, HIDDEN), "high": (HIDDEN, DIGITS), "low": (HIDDEN, DIGITS)}
    weights = {k: rng.normal(0, 0.1, s).astype(np.float32) for k, s in shapes.items()}
    return weights | {"high_bias": np.zeros(DIGITS, np.float32), "low_bias": np.zeros((DIGITS, DIGITS), np.float32)}


def flatten(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([w.ravel() for w in weights.values()])


def unflatten(flat: np.ndarray) -> dict[str, np.ndarray]:
    shapes = {k: w.shape for k, w in initial_weights().items()}
    ends = np.cumsum([np.prod(s) for s in shapes.values()])
    return {k: x.reshape(s) for (k, s), x in zip(shapes.items(), np.split(flat, ends[:-1]), strict=True)}


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): the hash and count of every word of the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word_hashes(data, bounds)[0] for _, data, bounds in text_slices(batch.column(0))]
            found, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame) -> np.ndarray:
    """The sorted hashes of the most frequent words, as many as there are tokens for."""
    rows = counts.orderBy(F.desc("n"), "word").limit(TOKENS - RARE - 1).collect()
    return np.sort(np.array([r["word"] for r in rows], np.int64).view(np.uint64))


def texts_as_tokens(column: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each run of texts: its first row, every word's hash and token, the tokens around it, and the texts' bounds."""
    for first, data, bounds in text_slices(column):
        words, bounds = word_hashes(data, bounds)
        at = np.searchsorted(vocabulary, words)
        known = np.append(vocabulary, np.uint64(0))[at] == words
        tokens = np.where(known, at + 1, TOKENS - 1 - (words % np.uint64(RARE)).astype(np.int64))
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        around = np.zeros((len(SIDES), len(tokens)), np.int64)
        for side, values in zip(SIDES, around, strict=True):
            to, of = (slice(-side, None), slice(None, side)) if side < 0 else (slice(None, -side), slice(side, None))
            values[to] = np.where(text[to] == text[of], tokens[of], 0)
        yield first, words, tokens, around, bounds


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def predict(weights: dict[str, np.ndarray], around: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
    """The hidden layer and the log-probabilities of both digits, the second given the first."""
    hidden = np.tanh(sum(table[near] for table, near in zip(weights["context"], around, strict=True)))
    return (hidden, _log_softmax(hidden @ weights["high"] + weights["high_bias"]),
            _log_softmax(hidden @ weights["low"] + weights["low_bias"][tokens // DIGITS]))


def log_probabilities(weights: dict[str, np.ndarray], around: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The log-probability of each token given the tokens on both sides."""
    result = np.zeros(len(tokens))
    for start in range(0, len(tokens), BATCH):
        part = slice(start, start + BATCH)
        _, high, low = predict(weights, around[:, part], tokens[part])
        row = np.arange(len(high))
        result[part] = high[row, tokens[part] // DIGITS] + low[row, tokens[part] % DIGITS]
    return result


def train_step(weights: dict[str, np.ndarray], around: np.ndarray, tokens: np.ndarray) -> None:
    """One step of gradient descent on a batch, in place."""
    hidden, high, low = predict(weights, around, tokens)
    row, first, second = np.arange(len(tokens)), tokens // DIGITS, tokens % DIGITS
    high, low = np.exp(high), np.exp(low)
    high[row, first] -= 1
    low[row, second] -= 1
    back = (high @ weights["high"].T + low @ weights["low"].T) * (1 - hidden * hidden)
    scale = np.float32(RATE / len(tokens) ** 0.5)
    size = np.float32(RATE / len(tokens))
    for table, near in zip(weights["context"], around, strict=True):
        order = np.argsort(near, kind="stable")
        start = np.flatnonzero(np.diff(near[order], prepend=-1))
        count = np.diff(start, append=len(near))[:, None]
        table[near[order][start]] -= scale * np.add.reduceat(back[order], start) / np.sqrt(count)
    weights["high"] -= size * (hidden.T @ high)
    weights["low"] -= size * (hidden.T @ low)
    weights["high_bias"] -= size * high.sum(axis=0)
    order = np.argsort(first, kind="stable")
    start = np.flatnonzero(np.diff(first[order], prepend=-1))
    weights["low_bias"][first[order][start]] -= size * np.add.reduceat(low[order], start)


def deal_texts(docs: DataFrame, shards: int, rounds: int, part: int) -> DataFrame:
    """The texts of one round, each shard in a partition of its own, dealt and ordered by a hash of id and text."""
    shard = F.pmod("key", F.lit(shards * rounds))
    return (docs.select("text", F.xxhash64("doc_id", "text").alias("key")).filter(shard % rounds == part)
            .repartitionById(shards, (shard / rounds).cast("int")).sortWithinPartitions("key").select("text"))


def train(docs: DataFrame, counts: DataFrame, vocabulary: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Train on all texts and return the averaged weights. `counts` are the `word_counts` of `docs`.

    The weights don't depend on how `docs` is partitioned. Each round trains on other shards, from
    the average of the round before.
    """
    flat = flatten(initial_weights())
    shards = 1 + (counts.agg(F.sum("n")).first()[0] or 0) // (rounds * SHARD_WORDS)
    for part in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast((vocabulary, flat))

        def learn(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            vocabulary, flat = shared.value
            weights, seen = unflatten(flat.copy()), 0
            for batch in batches:
                for _, _, tokens, around, _ in texts_as_tokens(batch.column(0), vocabulary):
                    for start in range(0, len(tokens), BATCH):
                        train_step(weights, around[:, start:start + BATCH], tokens[start:start + BATCH])
                    seen += len(tokens)
            if seen:
                total = flatten(weights).astype(np.float64) * seen
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total),
                                                  pa.array(np.full(len(total), seen))], ["weight", "total", "seen"])

        sums = (deal_texts(docs, shards, rounds, part).mapInArrow(learn, "weight long, total double, seen long")
                .groupBy("weight").agg((F.sum("total") / F.sum("seen")).alias("value")).toPandas())
        flat = flat.copy()
        flat[sums["weight"].to_numpy(int)] = sums["value"]  # one row for each weight of the network
    return flat


def score_texts(docs: DataFrame, counts: DataFrame, vocabulary: np.ndarray, flat: np.ndarray, common: int = COMMON) -> DataFrame:
    """(doc_id, n_words, log_likelihood, mean_log_likelihood) for every row.

    `counts` are the `word_counts` of the corpus. A word's share in its token is (n + 1) / (sum of
    n + 1 over the token's words, + 1), so that a word the corpus does not have counts less than any
    it has. A null text, or one without words, has the sum 0 and no mean. An empty table gives no rows.
    """
    rare = counts.filter(~F.col("word").isin(vocabulary.view(np.int64).tolist())).withColumn("n", F.col("n") + 1)
    sizes = np.zeros(RARE)
    for r in rare.groupBy(F.pmod("word", F.lit(RARE)).alias("slot")).agg(F.sum("n").alias("n")).collect():
        sizes[r["slot"]] = r["n"]
    held = rare.filter(F.col("n") > float(sizes.sum() / common)).toPandas()
    hashes = held["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    shared = docs.sparkSession.sparkContext.broadcast(
        (vocabulary, flat, np.log(sizes + 1), hashes[order], np.log(held["n"].to_numpy(float))[order]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each text, and one for each of its different words that are still to be looked up."""
        vocabulary, flat, sizes, held, logs = shared.value
        weights, held_or_none = unflatten(flat), np.append(held, np.uint64(0))
        names = ["row", "doc_id", "n_words", "log_likelihood", "word", "times"]
        for batch in batches:
            for first, words, tokens, around, bounds in texts_as_tokens(batch.column(2), vocabulary):
                values = log_probabilities(weights, around, tokens)
                rare = np.flatnonzero(tokens >= TOKENS - RARE)
                values[rare] -= sizes[TOKENS - 1 - tokens[rare]]
                at = np.searchsorted(held, words[rare])
                known = held_or_none[at] == words[rare]
                values[rare[known]] += logs[at[known]]
                sums = np.append(0, np.cumsum(values))
                rows, ids = (batch.column(i).slice(first, len(bounds) - 1) for i in (0, 1))
                yield pa.RecordBatch.from_arrays([rows, ids, pa.array(np.diff(bounds)), pa.array(np.diff(sums[bounds])),
                                                  rows, pa.array(np.zeros(len(rows), np.int64))], names)
                rest = rare[~known]
                text, word = np.searchsorted(bounds, rest, "right") - 1, words[rest]
                order = np.lexsort((word, text))
                text, word = text[order], word[order]
                new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (word[1:] != word[:-1]))[:len(text)])
                nothing = np.zeros(len(new), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows.to_numpy()[text[new]]), pa.nulls(len(new), ids.type), pa.array(nothing),
                     pa.array(nothing.astype(float)), pa.array(word[new].view(np.int64)),
                     pa.array(np.diff(new, append=len(text)))], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        score, f"row long, doc_id {kind}, n_words long, log_likelihood double, word long, times long")
    # A text's own row has its number as the word, which spreads these rows, and counts it 0 times.
    value = F.col("log_likelihood") + F.col("times") * F.log(F.coalesce("n", F.lit(1)))
    scored = (parts.join(rare, "word", "left").groupBy("row")
              .agg(F.first("doc_id", ignorenulls=True).alias("doc_id"), F.sum("n_words").alias("n_words"),
                   F.sum(value).alias("log_likelihood")).drop("row"))
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def score_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's masked pseudo-log-likelihood under a model of all documents."""
    docs = read_table(spark, tables_dir, "documents")
    counts = stage(word_counts(docs), "word-counts")
    vocabulary = frequent_words(counts)
    return score_texts(docs, counts, vocabulary, train(docs, counts, vocabulary))
