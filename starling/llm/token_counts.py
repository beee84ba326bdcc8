"""Token counts that are worked out once for each different text and tokenizer.

A cache table holds (tokenizer, text_digest, n_tokens), where `tokenizer` is a digest of
the vocabulary file. Documents are joined with it by the digest of their content; only
texts that it lacks are encoded, once each, and appended. A new version of a vocabulary
has another digest, so its counts never mix with older ones.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.bpe import VOCABULARY_FILE, worker_encoder
from starling.llm.staging import read_table, stage
from starling.llm.textbytes import text_slices
from starling.operators.lineage import scratch_dir

TOKEN_LIMIT = 1024
CACHE_SCHEMA = "text_digest binary, n_tokens long, tokenizer string"


def _counter(name: str, content: bytes) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that counts the tokens of UTF-8 texts standing between bounds.

    .model files are for sentencepiece. Of .json files, byte-level BPE goes through the
    fragment encoder, which gives the same ids as the tokenizers library; that library
    counts all others. No begin, end or other special tokens are added.
    """
    def texts(data: np.ndarray, bounds: np.ndarray) -> list[str]:
        raw = data.tobytes()
        return [raw[a:b].decode() for a, b in zip(bounds, bounds[1:])]

    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        pieces = SentencePieceProcessor(model_proto=content)
        return lambda data, bounds: np.array([len(i) for i in pieces.encode(texts(data, bounds), num_threads=1)])
    model = json.loads(content)
    if (model.get("pre_tokenizer") or {}).get("type") == "ByteLevel" and not model.get("normalizer"):
        encoder = worker_encoder(content.decode())
        return lambda data, bounds: np.diff(encoder.encode(data, bounds)[1])
    from tokenizers import Tokenizer
    library = Tokenizer.from_str(content.decode())
    library.no_truncation()
    library.no_padding()
    return lambda data, bounds: np.array(
        [len(library.encode(t, add_special_tokens=False).ids) for t in texts(data, bounds)])


def _read_cache(spark: SparkSession, cache_dir: str, version: str) -> DataFrame:
    """The cached counts of one tokenizer version; of counts that were appended twice, one."""
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], CACHE_SCHEMA)
    return (stored.filter(F.col("tokenizer") == version)
            .groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens")))


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_bytes, n_tokens) for every row of `docs`, by the vocabulary in `tokenizer_file`.

    `cache_dir` is a folder on shared storage, made on first use. Null texts count as empty.
    Rows that repeat an id, or have none, are counted each; an empty table gives no rows.
    A job that stops may leave part of its counts in the cache, which the next one uses.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as file:
        content = file.read()
    version, name = hashlib.sha256(content).hexdigest(), os.path.basename(tokenizer_file)
    shared = spark.sparkContext.broadcast(content)  # a few MB, whatever the corpus
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.unhex(F.sha2(text, 256)).alias("text_digest")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in batches:
            counter = counter or _counter(name, shared.value)
            for first, data, bounds in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(bounds) - 1), pa.array(counter(data, bounds), pa.int64())],
                    ["text_digest", "n_tokens"])

    # Copies go first, so that each task sends a frequent text on only once.
    missing = (docs.select(digest, text.alias("text")).dropDuplicates(["text_digest"])
               .join(_read_cache(spark, cache_dir, version), "text_digest", "left_anti"))
    (missing.mapInArrow(count, "text_digest binary, n_tokens long").withColumn("tokenizer", F.lit(version))
     .write.mode("append").partitionBy("tokenizer").parquet(cache_dir))
    sized = docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), digest)
    # Joined from a stored table, so that Spark can split the rows of a text that very many documents have.
    counts = stage(_read_cache(spark, cache_dir, version), "known-counts")
    return sized.join(counts, "text_digest").select(id_col, "n_bytes", "n_tokens")


def count_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                          cache_dir: str | None = None) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds TOKEN_LIMIT.

    Without a `cache_dir` to keep, the counts go to a new one.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    counts = count_tokens(read_table(spark, tables_dir, "documents"), file,
                          cache_dir or scratch_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
