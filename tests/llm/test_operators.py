"""Corpus operators against brute force, the library they must agree with, or
held-out accuracy, on small rows made up for these tests."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from keel.llm import (
    components, licence_texts, licences, near_copies, packing, prefix_encoding, quality, shards, text_encoder, top_scores, toxicity,
)

WORDS = "red green blue stone river cloud paper window garden silver engine market".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: null, empty and long texts, repeated rows, a null id, clashing columns."""
    rng = random.Random(5)
    rows = [(i, sentence(rng, rng.randrange(1, 120)), "en", 1) for i in range(60)]
    rows += [rows[3], rows[3], (None, "no id", None, None), (70, None, "en", 1), (71, "", "en", 1), (72, sentence(rng, 30_000), "de", 1),
             (73, rows[5][1], "en", 1), (74, "it's <|endoftext|> 漢字 \x1c É", None, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, component_id int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_shards_keep_records_when_one_is_added(spark):
    keys = spark.range(20_000).select("id")
    for weights in ([1, 1, 1, 1], [1, 3, 0, 2]):
        rows = keys.select(shards.rendezvous_shard(keys["id"], weights).alias("a"), shards.rendezvous_shard(keys["id"], [*weights, 1]).alias("b")).collect()
        assert all(r["a"] == r["b"] or r["b"] == len(weights) for r in rows)
        sizes = Counter(r["a"] for r in rows)
        for shard, weight in enumerate(weights):
            assert abs(sizes[shard] - 20_000 * weight / sum(weights)) < 400


def test_bins_are_full_and_hold_every_length():
    rng = random.Random(2)
    for capacity in (10, 64):
        counts = Counter(min(capacity, int(rng.expovariate(4 / capacity)) + 1) for _ in range(500))
        bins = packing.plan_bins(counts, capacity)
        held = Counter()
        for times, lengths in bins:
            assert sum(n * k for n, k in lengths.items()) <= capacity
            for n, k in lengths.items():
                held[n] += times * k
        assert held == counts
        assert sum(t for t, _ in bins) <= -(-sum(n * k for n, k in counts.items()) // capacity) + 1


def test_fullest_bin_matches_trying_everything():
    rng = random.Random(3)
    for _ in range(100):
        free = Counter(rng.randrange(1, 30) for _ in range(9))
        rest = [n for n, k in (free - Counter([max(free)])).items() for _ in range(k)]
        best = max(s for m in range(1 << len(rest)) if (s := sum(n for i, n in enumerate(rest) if m >> i & 1)) <= 40 - max(free))
        chosen = packing.fullest_bin(dict(free), 40)
        assert sum(n * k for n, k in chosen.items()) == best + max(free)
        assert all(free[n] >= k for n, k in chosen.items())


def test_packed_pieces_cover_each_document(docs, empty):
    tokenizer = text_encoder.tokenizer_file("byte_bpe_50k.json")
    placed = packing.pack_documents(docs, tokenizer, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    assert (placed.offset == placed.groupby("sequence_id").length.cumsum() - placed.length).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 64
    long = placed[placed.doc_id == 72].sort_values("piece")
    assert (long.start == long.length.cumsum() - long.length).all() and (long.length[1:] == 64).all()
    assert len(placed[placed.doc_id == 70]) == 1 and (placed.piece == 0).sum() == docs.count()
    assert packing.pack_documents(empty, tokenizer).count() == 0


def test_licences_match_in_any_dress(spark, empty):
    mit = dict(licences.KNOWN_TEXTS[:1])["MIT"]
    rows = [(1, "Copyright (c) 2001 A. Body\n\n" + mit.upper().replace(",", " ;")), (2, "A text.\nreleased under the mit licence\nMore."),
            (3, mit + " And more."), (4, None), (5, "..."), (6, "Licensed under CC BY-NC 4.0."), (6, "Licensed under CC BY-NC 4.0.")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["line"], r["licence"]) for r in found) == [(1, 0, "MIT"), (2, 2, "MIT"), (6, 0, "CC-BY-NC-4.0"), (6, 0, "CC-BY-NC-4.0")]
    assert licences.find_licences(empty).count() == 0


def test_whole_licence_files_match(spark):
    from importlib.resources import files

    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files("keel.llm").joinpath("licence_files").iterdir()}
    short = dict(reversed(licence_texts.SHORT_TEXTS))
    texts |= {"MIT": f"The MIT License (MIT)\n\nCopyright (c) 2020 A. Body\n\n{short['MIT']}\n",
              "BSD-3-Clause": f"BSD 3-Clause License\n\nCopyright (c) 2020, A. Body\nAll rights reserved.\n\n{short['BSD-3-Clause']}"}
    names = sorted(texts)
    made = [(i, texts[n]) for i, n in enumerate(names)] + [(99, texts["Apache-2.0"].split("   APPENDIX: How to apply")[0])]
    found = licences.find_licences(spark.createDataFrame(made, "doc_id long, text string")).where("line = 0").collect()
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0"} <= set(names)
    assert sorted((r["doc_id"], r["licence"]) for r in found) == [*enumerate(names), (99, "Apache-2.0")]


def test_repeated_words_match_marking_each():
    rng = random.Random(4)
    for _ in range(200):
        words = [rng.choice("abc") for _ in range(rng.randrange(14))]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        marked = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert quality.measure(" ".join(words))[4] == len(marked)
    assert quality.measure("a #\n\n a #\nb|") [:4] == (5, 6, 3, 0) and quality.measure("x\nx\n \nx")[3] == 2
    assert quality.measure(None) == (0,) * 7


def test_binomial_bound_is_exact():
    for k, n, p in ((0, 100, 0.03), (2, 300, 0.02), (5, 200, 0.1)):
        tail = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        assert quality.rejects_few(k, n, p, tail * 1.001) and not quality.rejects_few(k, n, p, tail * 0.999)


def test_cutoffs_reject_poor_and_spare_good(spark, empty):
    rng = random.Random(6)
    rows = [(i, sentence(rng, 80) + (" # | #" * 12 if i % 4 == 0 else ""), "en") for i in range(4000)]
    made = spark.createDataFrame(rows, "doc_id long, text string, stratum string")
    measured = made.select("doc_id", "stratum", quality.measures(made["text"]).alias("m")).cache()
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(4000)], "doc_id long, quality int")
    cutoffs = quality.fit_cutoffs(measured, labels)
    assert "symbols" in cutoffs["en"]
    kept = {r["doc_id"] for r in measured.where(quality.passes("m", "stratum", cutoffs)).collect()}
    assert sum(i % 4 > 0 for i in kept) > 2900 and sum(i % 4 == 0 for i in kept) < 100
    assert quality.fit_cutoffs(measured.limit(0), labels) == {}


def test_cutoffs_hold_with_a_few_hundred_labels(spark):
    rng = random.Random(7)
    # Made-up texts; one in ten has a sign on every word.
    rows = [(i, sentence(rng, 80).replace(" ", "&&& " if i % 10 == 0 else " "), "abcd"[i // 10 % 4]) for i in range(2000)]
    made = spark.createDataFrame(rows, "doc_id long, text string, stratum string")
    measured = made.select("doc_id", "stratum", quality.measures(made["text"]).alias("m")).cache()
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(2000)], "doc_id long, quality int")
    cutoffs = quality.fit_cutoffs(measured, labels)
    kept = {r["doc_id"] for r in measured.where(quality.passes("m", "stratum", cutoffs)).collect()}
    assert set(cutoffs) == set("abcd") and sum(i % 10 == 0 for i in kept) < 20 and sum(i % 10 > 0 for i in kept) > 1764
    assert quality.fit_cutoffs(measured, labels.where("doc_id < 800")) == {}


def test_trie_join_links_as_comparing_all_pairs_does():
    rng = np.random.default_rng(1)
    for n, centres, flips in ((300, 5, 4), (800, 40, 6), (1, 1, 0), (0, 1, 0)):
        keys = rng.integers(0, 2**63, centres, dtype=np.uint64)[rng.integers(0, centres, n)] * np.uint64(2)
        for _ in range(flips):
            keys = keys ^ np.where(rng.random(n) < 0.7, np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64), np.uint64(0))
        keys = np.unique(keys)
        near, low = np.bitwise_count(keys[:, None] ^ keys) <= 3, np.arange(len(keys))
        while len(keys) and (low != (lower := np.where(near, low, n).min(1))).any():
            low = lower
        assert (near_copies.trie_components(np.zeros(len(keys), int), keys, 3) == low).all()


def test_near_copies_share_a_group(spark, docs, empty):
    groups = {r["doc_id"]: r["component_id"] for r in near_copies.near_copy_groups(docs).collect()}
    assert groups[5] == groups[73] == 5 and groups[70] == groups[71] == 70 and len(groups) == 66
    assert near_copies.near_copy_groups(docs).count() == docs.count()
    assert near_copies.near_copy_groups(empty).count() == 0


def test_missing_and_shared_ids_join_no_groups(spark):
    rng = random.Random(10)
    a, b, c, d, e = (sentence(rng, 60) for _ in range(5))
    rows = [(None, a), (None, a), (None, b), (1, c), (1, d), (1, d), (2, e), (None, e), (3, d)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, made, "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter([(None, a), (None, b), (1, c), (1, d), (2, e)])
    links = near_copies.near_copy_groups(made).select("print", "component_id").distinct().collect()
    assert len(links) == 5 and sorted((r["component_id"] or 0) for r in links) == [0, 0, 1, 1, 2]


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 200), (200, 300), (300, 100), (7, 7)]
    found = {r["vertex"]: r["component"] for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, 200: 100, 300: 100}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_prefix_encoding_gives_the_library_ids(name):
    path, rng = text_encoder.tokenizer_file(name), random.Random(8)
    encoder, library = prefix_encoding.PrefixEncoder(path, most_pieces=50), Tokenizer.from_file(path)
    texts = ["", "a  b <|endoftext|> c", "Größe’s 12 3² 漢字 🙂 İΣ", "aaaaaaaaaaaa!!!!!!!", " \n x"]
    texts += ["".join(rng.choice("abcdeinorst 'É.") for _ in range(60)) for _ in range(200)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == ids
        assert encoder.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_encoded_documents(docs, empty):
    path = text_encoder.tokenizer_file("word_bpe_49k.json")
    rows = {r["doc_id"]: r for r in prefix_encoding.encode_documents(docs, path).collect()}
    assert rows[70]["n_tokens"] == 0 and rows[70]["ids_sha256"] == hashlib.sha256(b"").hexdigest() == rows[71]["decoded_sha256"]
    assert prefix_encoding.encode_documents(empty, path).count() == 0


def test_toxicity_on_texts_held_out():
    rng = random.Random(9)
    insult = lambda: " ".join(rng.choice(["blockhead", "nitwit"]) if rng.random() < 0.1 else rng.choice(WORDS) + rng.choice("aeiou") for _ in range(80))
    plain = lambda: " ".join(rng.choice(WORDS) + rng.choice("aeiou") for _ in range(80))
    model = toxicity.train_toxicity([insult() for _ in range(60)], [plain() for _ in range(120)], 0.3)
    assert np.mean([model.score(insult()) >= 0.3 for _ in range(50)]) > 0.9
    assert np.mean([model.score(plain()) >= 0.3 for _ in range(50)]) < 0.1
    assert model.score(None) == model.score("") < 0.3
    assert toxicity.train_toxicity([], ["x"], 0.0).score("y") == 0.0


@pytest.mark.parametrize("shelf,batch", [(4096, 8192), (50, 20)])
def test_top_scores_match_scoring_everything(spark, monkeypatch, shelf, batch):
    monkeypatch.setattr(top_scores, "SHELF", shelf)
    monkeypatch.setattr(top_scores, "QUERIES", batch)
    rng = np.random.default_rng(3)
    rows = [(int(i), rng.integers(-4, 5, 6).tolist()) for i in range(900)]
    odd = [(5000, None), (5010, [1, None]), (None, [1, 2]), (5020, [9, 9]), rows[7]]
    found = top_scores.top_scores(spark.createDataFrame(rows + odd, "vec_id long, vector array<long>"), _tenth(), 7)
    got = {}
    for r in found.collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    table = {i: np.array(v + [0] * (6 - len(v))) for i, v in rows + [(5020, [9, 9])]}
    assert set(got) == {i for i in table if i % 10 == 0}
    for query, hits in got.items():
        best = sorted((-int(table[query] @ v), i) for i, v in table.items() if i != query)[:7]
        assert sorted(hits) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]


def test_top_scores_of_nothing_and_with_other_columns(spark):
    made = spark.createDataFrame([(10, [2], 1), (11, [3, 1], 1), (12, [3], 1)], "vec_id long, vector array<long>, query_id int")
    assert sorted(map(tuple, top_scores.top_scores(made, _tenth(), 5).collect())) == [(10, 1, 11, 6), (10, 2, 12, 6)]
    assert top_scores.top_scores(made.limit(0), _tenth()).count() == top_scores.top_scores(made.where("vec_id > 10"), _tenth()).count() == 0


def _tenth():
    from pyspark.sql import functions as F

    return F.col("vec_id") % 10 == 0


def test_search_prunes_but_stays_exact():
    rng = np.random.default_rng(4)
    vectors = np.eye(40, dtype=int)[rng.integers(0, 40, 3000)] * rng.integers(1, 50, 3000)[:, None]
    query, ids, score = top_scores.search(vectors[:5], np.arange(5), vectors, np.arange(3000), 4)
    for q in range(5):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:4]
        assert sorted(zip(-score[query == q], ids[query == q])) == best


@pytest.fixture(scope="module")
def ranks_file():
    return text_encoder.tokenizer_file("byte_bpe_multi_50k.tiktoken")
