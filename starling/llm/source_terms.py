"""How the word use of a corpus differs between its sources, language by language.

Texts are counted in chunks between white space. Each different chunk of the whole corpus
is taken apart into terms once, and the chunks' counts pass to their terms. The
documents that use a term are at least those of its most used chunk and at most those of
all its chunks; only where the wanted number lies between are documents told apart.

The counts are kept for each (lang, source) group. The report lists all pairs of sources
of a language, so the table of groups is always small beside it and can be broadcast.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.staging import read_table, stage
from starling.llm.textbytes import text_slices

# A term is a run of ASCII letters and of characters beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCUMENTS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
# Texts are counted in parts of about so many bytes.
PART_BYTES = 1 << 25
# Chunks whose documents have to be told apart are marked in a table of so many bits.
MARKS = 1 << 22
# Terms that are compared between sources at a time.
BLOCK_TERMS = 4096


def source_groups(docs: DataFrame) -> DataFrame:
    """(lang, source, grp): every combination that occurs, numbered; nulls count as ''."""
    found = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    return stage(found.withColumn("grp", F.row_number().over(Window.orderBy("lang", "source")) - 1), "source-groups")


def _with_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    plain = docs.select("text", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")])
    return plain.join(F.broadcast(groups), ["lang", "source"]).select("text", "grp")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """For parts of the texts: their different chunks, the chunk and the text of each occurrence, and
    the texts' groups. A-Z become a-z."""
    for batch in batches:
        for first, _, bounds in text_slices(batch.column(0), PART_BYTES):
            texts = pc.ascii_lower(pc.fill_null(batch.column(0).slice(first, len(bounds) - 1), ""))
            words = pc.ascii_split_whitespace(texts)
            coded = words.flatten().dictionary_encode()
            owner = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy(zero_copy_only=False))
            yield (coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), owner,
                   batch.column(1).slice(first, len(texts)).to_numpy(zero_copy_only=False).astype(np.int64))


def chunk_counts(docs: DataFrame) -> DataFrame:
    """(chunk, grp, n, docs): how often each chunk occurs in each group's texts, and in how many of them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks, code, owner, group in _chunks(batches):
            width = int(group.max(initial=0)) + 1
            place = np.sort((code * width + group[owner]) * len(group) + owner)
            of_group = place // max(1, len(group))
            first = np.flatnonzero(np.diff(of_group, prepend=-1))
            texts = np.add.reduceat(np.diff(place, prepend=-1) > 0, first, dtype=np.int64) if len(first) else first
            key = of_group[first]
            yield pa.RecordBatch.from_arrays(
                [chunks.take(pa.array(key // width)), pa.array((key % width).astype(np.int32)),
                 pa.array(np.diff(np.append(first, len(place)))), pa.array(texts)], ["chunk", "grp", "n", "docs"])

    return (docs.select("text", "grp").mapInArrow(count, "chunk string, grp int, n long, docs long")
            .filter("chunk <> ''").groupBy("chunk", "grp").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def chunk_terms(counts: DataFrame) -> DataFrame:
    """(chunk, term, times): the terms of each different chunk."""
    found = counts.select("chunk").distinct().select(
        "chunk", F.explode(F.regexp_extract_all("chunk", F.lit(TERM), F.lit(0))).alias("term"))
    return found.groupBy("chunk", "term").agg(F.count("*").alias("times"))


def documents_with(docs: DataFrame, groups: DataFrame, wanted: DataFrame) -> DataFrame:
    """(lang, term, docs): how many texts have each term of `wanted` (lang, term, chunk) in any of its chunks.

    A table of marks, whose size is fixed, tells which chunks may be wanted before they are shuffled.
    """
    marks = np.zeros(MARKS, bool)
    places = wanted.select((F.crc32("chunk") % MARKS).cast("int").alias("mark")).distinct()
    marks[places.toPandas()["mark"].to_numpy(np.int64)] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(marks))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked, before = np.unpackbits(shared.value).astype(bool), TaskContext.get().partitionId() << 40
        for chunks, code, owner, group in _chunks(batches):
            hashes = (zlib.crc32(c.as_buffer() or b"") % MARKS for c in chunks.cast(pa.binary()))
            hit = marked[np.fromiter(hashes, np.int64, len(chunks))][code]
            pairs = np.unique(code[hit] * len(group) + owner[hit])
            text = pairs % max(1, len(group))
            yield pa.RecordBatch.from_arrays(
                [chunks.take(pa.array(pairs // max(1, len(group)))), pa.array(group[text].astype(np.int32)),
                 pa.array(text + before)], ["chunk", "grp", "text"])
            before += len(group)

    return (docs.select("text", "grp").mapInArrow(find, "chunk string, grp int, text long")
            .join(F.broadcast(groups), "grp").join(wanted, ["lang", "chunk"])
            .groupBy("lang", "term").agg(F.count_distinct("text").alias("docs")))


def kept_terms(docs: DataFrame, groups: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """(lang, grp, term, n): occurrences in each group of the terms that at least `least` texts of the lang have."""
    counts = stage(chunk_counts(docs), "chunk-counts")
    vocabulary = stage(chunk_terms(counts), "chunk-terms")
    terms = stage(counts.join(vocabulary, "chunk").groupBy("term", "grp").agg(
        F.sum(F.col("n") * F.col("times")).alias("n"), F.max("docs").alias("low"), F.sum("docs").alias("high"))
        .join(F.broadcast(groups.select("grp", "lang")), "grp"), "group-terms")
    bounds = (terms.groupBy("lang", "term").agg(F.sum("low").alias("low"), F.sum("high").alias("high"))
              .filter(F.col("high") >= least))
    open_ = bounds.filter(F.col("low") < least).select("lang", "term")
    wanted = stage(open_.join(vocabulary.select("chunk", "term"), "term"), "undecided-terms")
    kept = (bounds.filter(F.col("low") >= least).select("lang", "term")
            .union(documents_with(docs, groups, wanted).filter(F.col("docs") >= least).select("lang", "term")))
    return terms.join(kept, ["lang", "term"], "left_semi").select("lang", "grp", "term", "n")


def smoothed_share(n: Column, size: Column) -> Column:
    """1 + floor(SCALE * (n + SMOOTHING) / size), exactly."""
    return (F.call_function("div", (n + SMOOTHING).cast("decimal(25,0)") * F.lit(SCALE), size.cast("decimal(25,0)"))
            + 1).cast("long")


def compare_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every (lang, source) group of `docs` (text, lang, source).

    Part `pair` ranks the other sources of the lang by the sum of differences between the
    groups' term shares; part `term` lists the `top` terms that the group uses more than
    its lang does. Shares are in units of 1 / SCALE and smoothed. Nulls count as empty
    strings; a lang without kept terms has pairs of value 0; an empty table gives no rows.
    """
    groups = source_groups(docs)
    docs = _with_group(docs, groups)
    found = stage(kept_terms(docs, groups, least), "kept-terms")
    sizes = (groups.join(found.groupBy("grp").agg(F.sum("n").alias("n")), "grp", "left")
             .join(found.groupBy("lang").agg(F.count_distinct("term").alias("terms")), "lang", "left")
             .fillna(0, ["n", "terms"]).withColumn("size", F.col("n") + SMOOTHING * F.col("terms"))
             .withColumn("lang_size", F.sum("n").over(Window.partitionBy("lang")) + SMOOTHING * F.col("terms")))
    sizes = stage(sizes.select("lang", "source", "grp", "terms", "size", "lang_size"), "group-sizes")
    of_lang = F.sum("n").over(Window.partitionBy("lang", "term"))
    shares = (found.withColumn("lang_n", of_lang).join(F.broadcast(sizes.drop("lang")), "grp")
              .withColumn("p", smoothed_share(F.col("n"), F.col("size")))
              .withColumn("q", smoothed_share(F.col("lang_n"), F.col("lang_size"))))
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    terms = (shares.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                           (F.col("p") - F.col("q")).alias("value"))
             .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top))
    names = sizes.select("lang", "source", "grp")
    pairs = (names.join(names.select("lang", F.col("source").alias("item"), F.col("grp").alias("other")), "lang")
             .filter("grp <> other").join(_differences(shares, sizes), ["grp", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
             .withColumn("rank", F.row_number().over(ranked)))
    return pairs.unionByName(terms)


def _differences(shares: DataFrame, sizes: DataFrame) -> DataFrame:
    """(grp, other, value): summed differences of the groups' shares, over blocks of terms."""
    langs = {lang: (part["grp"].to_numpy(), np.array([1 + SCALE * SMOOTHING // max(1, int(n)) for n in part["size"]]))
             for lang, part in sizes.orderBy("grp").toPandas().groupby("lang")}

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        groups, unused = langs[block["lang"].iloc[0]]
        term, values = pd.factorize(block["term"])
        table = np.tile(unused, (len(values), 1))
        table[term, np.searchsorted(groups, block["grp"])] = block["p"]
        sums = [np.abs(table - table[:, i:i + 1]).sum(axis=0) for i in range(len(groups))]
        return pd.DataFrame({"grp": np.repeat(groups, len(groups)), "other": np.tile(groups, len(groups)),
                             "value": np.concatenate(sums)})

    blocks = F.ceil(F.col("terms") / BLOCK_TERMS)
    return (shares.select("lang", "term", "grp", "p", (F.crc32("term") % blocks).alias("block"))
            .groupBy("lang", "block").applyInPandas(compare, "grp int, other int, value long")
            .groupBy("grp", "other").agg(F.sum("value").alias("value")))


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of the document table differ in their words."""
    return compare_sources(read_table(spark, tables_dir, "documents"))
