"""Byte-level BPE encoding of large corpora in independent fragments, and decoding.

Where a pair of bytes occurs inside no vocabulary token, no merge can cross the
point between the two: it is a certain cut. Text is split at such points, each
different fragment is encoded once by a worker, and the results are concatenated.
The ids equal those of encoding the whole text with the tokenizers library.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from starling.llm.staging import read_table
from starling.llm.textbytes import IS_SPACE, SLICE_BYTES, binary_column, gather, prefix_sums, span_hashes, text_slices

VOCABULARY_FILE = "byte_bpe_50k.json"
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# The last first byte of Latin letters in UTF-8. All Unicode versions agree on these;
# text beyond is left to the tokenizers library.
SETTLED_BYTES = 0xC9

# The slots for fragments that a worker remembers, and the room for their ids.
REMEMBERED = 1 << 21
REMEMBERED_IDS = 1 << 23


def vocabulary_text(tokenizer_dir: str | None = None) -> str:
    """The vocabulary file's JSON, a few MB whatever the corpus; TOKENIZER_DIR names the default folder."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def certain_cuts(tokens: list[bytes]) -> np.ndarray:
    """cuts[a, b]: whether text may always be cut between the bytes a and b.

    No token may have the pair inside, and b has to be white space after another
    byte, where the library's split pattern has a boundary too.
    """
    inside = np.zeros((256, 256), bool)
    for token in tokens:
        data = np.frombuffer(token, np.uint8)
        inside[data[:-1], data[1:]] = True
    return ~inside & ~IS_SPACE[:, None] & IS_SPACE[None, :]


class FragmentEncoder:
    """Encodes and decodes texts with a byte-level BPE vocabulary.

    Encoded fragments are remembered in a table of fixed size, found by their
    64-bit hash; a new fragment takes the place of another with the same slot.
    """

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)
        letters = byte_letters()
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items()
                 if token not in special}
        self.size = 1 + max([*ranks.values(), *special.values()])
        tokens = [b""] * self.size
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            tokens[i] = token
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._lengths = np.array([len(t) for t in tokens])
        self._offsets = np.cumsum(self._lengths) - self._lengths
        self._cuts = certain_cuts(list(ranks)).ravel()
        self._fast = tiktoken.Encoding("fragments", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._library = Tokenizer.from_str(vocabulary)
        self._library.no_truncation()
        self._library.no_padding()
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(REMEMBERED, np.uint64)
        self._places = np.zeros(REMEMBERED, np.int32)
        self._counts = np.zeros(REMEMBERED, np.int32)
        self._pool = np.zeros(REMEMBERED_IDS, np.uint32)
        self._filled = 0

    def _encode_fragments(self, fragments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all fragments in a row, and how many each has.

        Fragments that may follow one another are encoded as one text, and its
        ids are dealt out by the bytes they stand for.
        """
        apart = {i for i, f in enumerate(fragments)
                 if not (IS_SPACE[f[0]] and self._cuts[f[-1] * 256 + 32]) or b"<|" in f or max(f) > SETTLED_BYTES}
        row = [f for i, f in enumerate(fragments) if i not in apart]
        ids = np.array(self._fast.encode_ordinary(b"".join(row).decode()), np.uint32)
        ends = np.searchsorted(np.cumsum(self._lengths[ids]), np.cumsum([len(f) for f in row])) + 1
        together = iter(np.split(ids, ends[:-1]) if row else [])
        each = [np.array(self._library.encode(f.decode(), add_special_tokens=False).ids, np.uint32)
                if i in apart else next(together) for i, f in enumerate(fragments)]
        return np.concatenate(each), np.array([len(x) for x in each])

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of UTF-8 texts that stand in `data` between `bounds`, and each text's bounds in them.

        A single text of any length is encoded in windows that end at certain cuts.
        """
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        if len(bounds) == 2 and len(data) > 2 * SLICE_BYTES:
            windows = [self._encode(w, np.array([0, len(w)]))[0] for w in self._windows(data)]
            return np.concatenate(windows), np.array([0, sum(map(len, windows))])
        return self._encode(data, bounds)

    def _windows(self, data: np.ndarray) -> Iterator[np.ndarray]:
        """`data` in parts of about SLICE_BYTES, or longer where it has no certain cut."""
        start = 0
        while start < len(data):
            end = start + SLICE_BYTES
            while end < len(data):
                near = data[end - 1:end + SLICE_BYTES]
                cut = np.flatnonzero(self._cuts[near[:-1].astype(np.int32) * 256 + near[1:]])
                if len(cut):
                    end += int(cut[0])
                    break
                end += len(near) - 1
            yield data[start:end]
            start = end

    def _encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = np.ones(len(data), bool)
        cut[1:] = self._cuts[data[:-1].astype(np.int32) * 256 + data[1:]]
        cut[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(prefix_sums(data), starts, ends)
        slots = (hashes % np.uint64(REMEMBERED)).astype(np.int64)
        unknown = np.flatnonzero(self._hashes[slots] != hashes)
        places, counts = self._places[slots].astype(np.int64), self._counts[slots].astype(np.int64)
        pool = self._pool
        if len(unknown):
            new, first, which = np.unique(hashes[unknown], return_index=True, return_inverse=True)
            raw, first = data.tobytes(), unknown[first]
            ids, n = self._encode_fragments([raw[a:b] for a, b in zip(starts[first], ends[first], strict=True)])
            own = np.cumsum(n) - n
            if self._filled + len(ids) > len(pool):  # the ids found before stay in `pool`
                self._forget()
            if len(ids) <= len(self._pool):
                at = slots[first]
                self._pool[self._filled:self._filled + len(ids)] = ids
                self._hashes[at], self._places[at], self._counts[at] = new, own + self._filled, n
                self._filled += len(ids)
            known = np.ones(len(hashes), bool)
            known[unknown] = False
            used = np.concatenate([gather(pool, places[known], counts[known]), ids])
            places[known] = np.cumsum(counts[known]) - counts[known]
            places[unknown] = own[which] + len(used) - len(ids)
            counts[unknown] = n[which]
            pool = used
        id_bounds = np.append(0, np.cumsum(counts))
        return gather(pool, places, counts), id_bounds[np.searchsorted(starts, bounds)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of texts whose ids stand in `ids` between `bounds`, and each text's bounds in them."""
        counts = self._lengths[ids]
        return gather(self._bytes, self._offsets[ids], counts), np.append(0, np.cumsum(counts))[bounds]


_encoders: dict[str, FragmentEncoder] = {}


def worker_encoder(vocabulary: str) -> FragmentEncoder:
    """One encoder for each vocabulary and Python worker, which keeps what it remembers between tasks."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = FragmentEncoder(vocabulary)
    return _encoders[key]


def encode_round_trip(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, ids, decoded): each text's ids as little-endian 32-bit integers and the text they decode to.

    Null and empty texts have no ids and decode to an empty text. Strings of
    special tokens in a text become these tokens, as the library has it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        for batch in batches:
            for first, data, bounds in text_slices(batch.column(1)):
                ids, id_bounds = encoder.encode(data, bounds)
                decoded, text_bounds = encoder.decode(ids, id_bounds)
                raw = decoded.tobytes()
                texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(text_bounds, text_bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), binary_column(ids.astype("<u4"), id_bounds),
                     pa.array(texts, pa.string())], [id_col, "ids", "decoded"])

    key = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}"
    return docs.select(id_col, text_col).mapInArrow(convert, f"{key}, ids binary, decoded string")


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count and digests of its ids and of its decoded text."""
    coded = encode_round_trip(read_table(spark, tables_dir, "documents"), vocabulary_text(tokenizer_dir))
    return coded.selectExpr("doc_id", "cast(octet_length(ids) div 4 as bigint) as n_tokens",
                            "sha2(ids, 256) as ids_sha256", "sha2(decoded, 256) as decoded_sha256")
