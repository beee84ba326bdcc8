"""Each corpus operator against a brute-force version, an exact round trip or held-out accuracy."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from time import process_time

import numpy as np
import pytest
from tokenizers import Tokenizer

from starling.llm import (
    bpe,
    decontamination,
    exact_dedup,
    masked_lm,
    quality,
    repeats,
    sharding,
    suffixes,
    token_files,
    url_filter,
)
from starling.operators.candidates import flag_candidates

SCHEMA = "doc_id long, text string, source string"
RNG = np.random.default_rng(5)
WORDS = ["river", "Stone", "über", "naïve", "cloud,", "tree.", "seven", "walks", "night", "à", "42", "glass"]


def prose(n: int) -> str:
    return " ".join(WORDS[i] + str(i * n % 7) for i in RNG.integers(0, len(WORDS), n))


# Invented texts: copies, near copies, a shared passage, empty, null and white-space texts.
LONG, PASSAGE = prose(120), prose(40)
TEXTS = [LONG, LONG, LONG + " end", prose(60) + " " + PASSAGE + " " + prose(50), PASSAGE, prose(30) + "\n" + PASSAGE,
         None, "", " \t ", "one two", "One  two", "x" * 400, "<|endoftext|> à  la  carte \n\n 日本 ", prose(3000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 4 else None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """Repeated rows, null ids and no rows at all."""
    return (spark.createDataFrame([(1, "a b", None), (1, "a b", None), (None, "a b", "s"), (None, None, None)], SCHEMA),
            spark.createDataFrame([], SCHEMA))


def test_exact_dedup(docs, odd):
    got = {r.doc_id: r for r in exact_dedup.mark_duplicates(docs, counters=2).collect()}
    for i, text in enumerate(TEXTS):
        same = [j for j, t in enumerate(TEXTS) if (t or "") == (text or "")]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert got[i].text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert exact_dedup.drop_duplicates(docs).count() == len({t or "" for t in TEXTS})
    assert exact_dedup.drop_duplicates(odd[0]).count() == 2
    assert exact_dedup.drop_duplicates(odd[1]).count() == 0


def test_dropping_copies_keeps_columns_of_any_name(spark):
    # Invented rows; every column has a name that the operator uses itself.
    rows = [(1, "a", 5, "p"), (1, "a", 5, "p"), (2, "a", 6, "q"), (3, None, 7, "r"), (None, "", 8, "s"), (2, "b", 9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest long, row string")
    docs = docs.withColumn("repeated", docs.digest).withColumn("_text_sha256", docs.row)
    got = exact_dedup.drop_duplicates(docs)
    assert got.columns == docs.columns
    assert Counter(map(tuple, got.collect())) == Counter([(2, "a", 6, "q", 6, "q"), (3, None, 7, "r", 7, "r"), (2, "b", 9, None, 9, None)])
    twice = exact_dedup.drop_duplicates(docs.filter("doc_id = 1"))
    assert [tuple(r) for r in twice.collect()] == [(1, "a", 5, "p", 5, "p")]


def test_only_possible_matches_are_candidates(spark):
    rows = spark.range(5000).selectExpr("if(id % 7 = 0, null, id) doc_id", "id")
    flagged = flag_candidates(rows, spark.range(0, 5000, 50).toDF("doc_id"))
    assert flagged.columns == ["doc_id", "id", "_candidate"] and flagged.count() == 5000
    found = {r.id for r in flagged.filter("_candidate").collect()}
    assert found >= {i for i in range(0, 5000, 50) if i % 7} and len(found) < 120
    assert flag_candidates(rows, spark.range(0).toDF("doc_id")).filter("_candidate").count() == 0


def test_misra_gries_keeps_frequent_items():
    items = RNG.permutation([0] * 400 + [1] * 300 + list(range(2, 500))).tolist()
    counts: dict = {}
    for start in range(0, len(items), 50):
        counts = exact_dedup.merge_counts(counts, Counter(items[start:start + 50]), 9)
    assert len(counts) <= 9 and {0, 1} <= set(counts)


def test_suffix_arrays():
    for size in range(40):
        text = np.append(RNG.integers(1, 4, size), 0)
        order, symbols = suffixes.suffix_array(text), text.tolist()
        assert order.tolist() == sorted(range(len(text)), key=lambda i: symbols[i:])
        for a, b, n in zip(order, order[1:], suffixes.common_prefixes(text, order)[1:]):
            assert symbols[a:a + n] == symbols[b:b + n] and symbols[a + n] != symbols[b + n]


def test_suffix_arrays_take_a_few_sorts():
    text = np.append(np.tile(RNG.integers(1, 200, 1 << 16), 4), 0)
    at = process_time()
    for _ in range(3):
        np.argsort(RNG.integers(0, 1 << 60, len(text)))
    sorts = process_time() - at
    at = process_time()
    order = suffixes.suffix_array(text)
    assert suffixes.common_prefixes(text, order, 100).max() == 100
    assert process_time() - at < 20 * sorts


def test_repeated_strings(docs, odd):
    seen, want = set(), []
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - repeats.LENGTH + 1):
            piece = data[s:s + repeats.LENGTH]
            gone[s:s + repeats.LENGTH] |= piece in seen
            seen.add(piece)
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want.append((i, len(data), int(gone.sum()), runs, bytes(np.frombuffer(data, np.uint8)[~gone])))
    for shard_bytes in (repeats.SHARD_BYTES, 400, 0):
        assert sorted((*r[:4], bytes(r[4])) for r in repeats.remove_repeats(docs, shard_bytes).collect()) == want
    assert repeats.remove_repeats(odd[0]).count() == 4
    assert repeats.remove_repeats(odd[1]).count() == 0


def test_a_passage_in_many_documents_does_not_outgrow_a_shard(spark):
    rows = [(i, f"{prose(30)} {PASSAGE} {prose(30)}", None) for i in range(200)]
    texts = spark.createDataFrame(rows, SCHEMA).selectExpr("doc_id doc", "text")
    found = repeats.repeated_stretches(texts, 5000).cache()
    sizes = repeats.shard_pieces(texts, found).groupBy("key").agg({"piece": "count"}).collect()
    assert found.filter("crowded and not again").count() > 200
    assert all(r[1] * repeats.LENGTH <= 5000 for r in sizes)


def test_repeats_far_into_a_long_text_are_found(spark):
    # Invented letters.
    letters = RNG.integers(97, 123, (1 << 23) + 1000, np.uint8).tobytes().decode()
    rows = [(1, letters, None), (2, "A" + letters[-500:-200] + "B", None)]
    got = {r.doc_id: r.n_removed for r in repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: 0, 2: 300}


def test_windows_keep_every_string_and_its_anchor():
    texts = [t.encode() for t in (LONG, "short", PASSAGE * 3, "x" * 400, prose(90))]
    data, bounds = np.frombuffer(b"".join(texts), np.uint8), np.append(0, np.cumsum([len(t) for t in texts]))

    def strings(window):
        return [(text, start + i, gram, start + anchor) for text, start, n, gram, anchor, _
                in zip(*(c.tolist() for c in repeats.find_stretches(data, bounds, window)), strict=True) for i in range(n)]

    for window in (repeats.LENGTH, 150, 1000):
        assert strings(window) == strings(len(data))


def test_tokens_equal_the_library_and_come_back(spark, docs, tmp_path):
    vocabulary = bpe.vocabulary_text()
    library = Tokenizer.from_str(vocabulary)
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    for r in bpe.encode_round_trip(docs, vocabulary).collect():
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == ids[r.doc_id]
        assert r.decoded == (TEXTS[r.doc_id] or "")
    token_files.write_token_files(token_files.tokenise(docs, vocabulary, "doc_id", "text"), str(tmp_path / "files"))
    start = 0
    for r in token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("doc_id").collect():
        data = np.array([*ids[r.doc_id], 0], "<u4").tobytes()
        assert (r.start, zlib.crc32(bytes(r.ids))) == (start, zlib.crc32(data))
        start += len(data) // 4


def test_code_lengths_respect_the_limit():
    counts = np.array([2 ** i for i in range(20)])
    lengths = token_files.code_lengths(counts, longest=8)
    assert lengths.max() == 8 and (0.5 ** lengths).sum() == 1


def test_contamination(spark, docs):
    rows = [(7, PASSAGE), (8, prose(40)), (9, None), (10, "one two"), (11, "two one"), (12, "?!")]
    item = spark.createDataFrame(rows, "item_id long, text string")
    found = decontamination.contaminated_documents(docs, item).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, found)) == [(3, 7), (4, 7), (5, 7), (9, 10), (10, 10)]
    assert decontamination.drop_contaminated(docs, item).count() == len(TEXTS) - 5
    assert decontamination.contaminated_documents(docs, item.limit(0)).count() == 0
    assert decontamination.drop_contaminated(docs.limit(0), item).count() == 0


@pytest.mark.parametrize("postings", [1, 50, decontamination.POSTINGS])
def test_retrieval_scores_equal_brute_force(monkeypatch, postings):
    monkeypatch.setattr(decontamination, "POSTINGS", postings)
    # Invented words, some far more frequent than others, and texts that hold parts of items.
    names = [f"w{i}" for i in range(60)]
    items = [[names[i] for i in (60 * RNG.random(n) ** 3).astype(int)] for n in (1 + i % 24 for i in range(70))]
    texts = [[w for i in RNG.integers(0, 70, 4) for w in items[i][:RNG.integers(1, 25)]] for _ in range(40)] + [[]]
    index = decontamination.build_index([(i, " ".join(w), "") for i, w in enumerate(items)])
    data = [" ".join(t).encode() for t in texts]
    words, bounds = decontamination.word_hashes(np.frombuffer(b"".join(data), np.uint8), np.append(0, np.cumsum([len(t) for t in data])))
    got = {(text, start - bounds[text], item): score for text, start, item, score
           in zip(*(x.tolist() for x in decontamination.retrieve(index, words, bounds)), strict=True)}

    df, mean, want = Counter(w for i in items for w in set(i)), np.mean([len(i) for i in items]), {}
    for number, item in enumerate(items):
        weight = {w: np.log1p((70 - df[w] + 0.5) / (df[w] + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(item) / mean))
                  for w, n in Counter(item).items()}
        for t, text in enumerate(texts):
            for start in range(0, len(text), 24):
                score = sum(weight.get(w, 0) for w in set(text[start:start + 48])) / sum(weight.values())
                if score >= decontamination.SCORE:
                    want[t, start, number] = score
    assert max(map(len, items)) == index.passage == 24 and len(want) > 100
    assert got == pytest.approx(want)


def test_quality_on_held_out_documents(spark):
    rows = [(i, prose(40) if i % 3 else " ".join(w.upper() + "!!" for w in prose(40).split()), None) for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    model = quality.fit_quality(docs, quality.training_labels(labels))
    held = {r.doc_id for r in labels.filter(quality.held_out()).collect()}
    right = [(r.score >= quality.THRESHOLD) == (r.doc_id % 3 > 0)
             for r in quality.score_documents(docs, model).collect() if r.doc_id in held]
    assert len(right) > 30 and np.mean(right) > 0.95


def test_quality_learns_from_every_label(spark, monkeypatch):
    seen = []
    fit = quality.fit_preferences
    monkeypatch.setattr(quality, "fit_preferences", lambda shards, copies: seen.append((shards, copies)) or fit(shards, copies))
    docs = spark.range(25_000).selectExpr(
        "id doc_id", "if(id % 1000 = 0, repeat('#%& ', 9), concat('some plain words ', id)) text", "'' source")
    model = quality.fit_quality(docs, docs.selectExpr("doc_id", "int(doc_id % 1000 > 0) quality"))
    (shards, copies), = seen
    good, bad = quality.fold_shards(shards, lambda good, bad: np.array([len(good), len(bad)]))
    assert (good, bad) == (24_975 * copies[0], 25 * copies[1])
    assert quality.fold_shards(shards, lambda good, bad: np.array([-len(bad)]), np.maximum)[0] < 0
    assert {r.doc_id for r in quality.score_documents(docs, model).filter(f"score < {quality.THRESHOLD}").collect()} == set(range(0, 25_000, 1000))


def test_shards_match_the_mixture(spark, odd):
    rows = spark.range(1000).selectExpr("id as doc_id", "'t' as text", "if(id % 3 = 0, 'hot', string(id % 5)) as source")
    placed = sharding.interleave(rows, 7).toPandas()
    sizes = placed.groupby("shard").size()
    assert len(placed) == 1000 and sizes.max() - sizes.min() <= 1
    assert all(sorted(s) == list(range(len(s))) for _, s in placed.groupby("shard").slot)
    hot = placed[placed.source == "hot"].groupby("shard").size()
    assert hot.max() - hot.min() <= 2
    assert sharding.interleave(odd[0], 3).count() == 4 and sharding.interleave(odd[1], 3).count() == 0


def test_blocks_follow_redirects_and_canonical_links(spark):
    # Invented pages and links.
    pages = spark.createDataFrame([
        (1, "http://A.example.org/es/1#top", ""), (2, "https://mirror.net/x", ""),
        (3, "http://copy.net/y", '<link rel="canonical" href="https://mirror.net/x">'),
        (4, "http://other.org/z", '<link href="/w" rel=canonical>'), (5, None, None), (6, "no scheme", None),
    ], "page_id long, url string, html string")
    redirects = spark.createDataFrame([("http://a.example.org/es/1", "http://mirror.net/x")], "url string, target string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, redirects=redirects).collect()}
    assert got == {1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("mirror.net", "/x", None, "block"),
                   3: ("copy.net", "/y", None, "block"), 4: ("other.org", "/z", "org/", "allow"),
                   5: ("", "", None, "allow"), 6: ("", "", None, "allow")}


def test_blocks_follow_relative_links_but_not_urls_without_an_address(spark):
    # Invented pages and links.
    def canonical(href):
        return f'<link rel="canonical" href="{href}">'

    bad = "http://site.net/d/bad.html"
    pages = spark.createDataFrame([
        (1, "http://site.net/d/one", canonical("bad.html")), (2, "http://site.net/d/e/two", canonical("./../bad.html")),
        (3, "http://site.net/list", canonical("?id=3")), (4, "http://site.net", canonical("d/bad.html")),
        (5, "no scheme", canonical(bad)), (6, "none here", canonical("http://good.net/")), (7, "http://good.net/", ""),
        (8, "http://site.net/mail", canonical("mailto:bad.html")),
        (9, "http://home.net/", canonical(bad)), (0, "http://home.net", ""),
    ], "page_id long, url string, html string")
    redirects = spark.createDataFrame([("http://site.net/list?id=3", bad)], "url string, target string")
    rules = [url_filter.Rule("site.net", "/d/bad.html", "block")]
    got = {r.page_id: r.verdict for r in url_filter.filter_urls(pages, rules, redirects).collect()}
    assert got == {i: "allow" if 5 <= i <= 8 else "block" for i in range(10)}


def test_language_model_learns_word_order(spark):
    cycle = " ".join(["red green blue black white"] * 400)
    mixed = " ".join(RNG.permutation(cycle.split()))
    train = spark.createDataFrame([(i, cycle, None) for i in range(40)], SCHEMA).coalesce(1)
    counts = masked_lm.word_counts(train)
    words = masked_lm.frequent_words(counts)
    weights = masked_lm.train(train, counts, words)
    tests = spark.createDataFrame([(1, cycle, None), (2, mixed, None), (3, None, None)], SCHEMA)
    got = {r.doc_id: r for r in masked_lm.score_texts(tests, counts, words, weights).collect()}
    assert got[1].mean_log_likelihood > got[2].mean_log_likelihood + 0.5
    assert (got[3].n_words, got[3].log_likelihood, got[3].mean_log_likelihood) == (0, 0.0, None)


def test_partitions_do_not_change_the_language_model(spark, monkeypatch):
    monkeypatch.setattr(masked_lm, "SHARD_WORDS", 2000)
    texts = spark.createDataFrame([(i, prose(100), None) for i in range(200)] + [(None, None, None)], SCHEMA)
    counts = masked_lm.word_counts(texts).cache()
    words = masked_lm.frequent_words(counts)
    one, many = (masked_lm.train(texts.repartition(n), counts, words) for n in (1, 16))
    assert np.abs(one - masked_lm.flatten(masked_lm.initial_weights())).max() > 0.1
    assert one == pytest.approx(many, abs=1e-6)
    sizes = [len(part) for r in range(2) for part in masked_lm.deal_texts(texts, 5, 2, r).rdd.glom().collect()]
    assert len(sizes) == 10 and sum(sizes) == 201 and min(sizes) > 5
    none = texts.limit(0)
    assert masked_lm.score_texts(none, masked_lm.word_counts(none), words[:0], masked_lm.train(none, masked_lm.word_counts(none), words[:0])).count() == 0


def test_words_that_share_a_token_count_by_their_own_frequency(spark):
    def token(word):
        return int(decontamination.word_hashes(np.frombuffer(word.encode(), np.uint8), np.array([0, len(word)]))[0][0]) % masked_lm.RARE

    # Invented words: 959 frequent ones, which have tokens of their own, and less frequent ones.
    frequent = [f"often{i}" for i in range(masked_lm.TOKENS - masked_lm.RARE - 1)]
    seldom = {f"seldom{i}": 1 + i % 7 for i in range(300)}
    corpus = spark.createDataFrame([(0, " ".join(frequent * 9), None), (1, " ".join(w for w, n in seldom.items() for _ in range(n)), None)], SCHEMA)
    counts, flat = masked_lm.word_counts(corpus), masked_lm.flatten(masked_lm.initial_weights())
    words = masked_lm.frequent_words(counts)
    slot = token("seldom6")
    unseen = next(w for w in (f"qzx{i}" for i in range(9999)) if token(w) == slot)
    size = sum(n + 1 for w, n in seldom.items() if token(w) == slot) + 1
    around = np.zeros((len(masked_lm.SIDES), 1), np.int64)
    alone = masked_lm.log_probabilities(masked_lm.unflatten(flat), around, np.array([masked_lm.TOKENS - 1 - slot]))[0]
    tests = spark.createDataFrame([(1, "seldom6", None), (2, unseen, None), (2, None, None), (None, "seldom6", None)], SCHEMA)
    want = [(None, 1, alone + np.log(8 / size)), (1, 1, alone + np.log(8 / size)), (2, 0, 0), (2, 1, alone + np.log(1 / size))]
    for common in (1, masked_lm.COMMON):  # all words joined, and all looked up in memory
        got = masked_lm.score_texts(tests, counts, words, flat, common).orderBy("doc_id", "n_words").collect()
        assert [r[:2] for r in got] == [w[:2] for w in want]
        assert [r.log_likelihood for r in got] == pytest.approx([w[2] for w in want], abs=1e-5)
