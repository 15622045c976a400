"""The corpus jobs over small folders of tables made up for these tests."""

import random
import re
import textwrap
import zlib
from collections import Counter, defaultdict
from importlib.resources import files

import pytest
import xxhash

import corpus_pipeline
from keel.llm import licences, near_copies, packing, shards, text_encoder, toxicity

# Made-up words; the last two stand for insults.
WORDS = "red green blue stone river cloud paper window garden silver engine market".split()
INSULTS = ["blockhead", "nitwit"]


def _text(rng, n, toxic=False):
    return " ".join(rng.choice(INSULTS) if toxic and rng.random() < 0.12 else rng.choice(WORDS) + rng.choice("aeiou") + rng.choice("lmnrst") for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """documents and labels: a quarter toxic, with copies, nulls, empty and long texts, and a repeated row."""
    rng = random.Random(1)
    rows = [(i, _text(rng, rng.randrange(60, 140), i % 4 == 0), "en", f"s{i % 3}", 1) for i in range(400)]
    rows += [(500 + i, rows[1][1], "en", None, 1) for i in range(5)] + [(600, None, None, None, None), (601, "", "en", "s1", 0), (602, _text(rng, 20_000), "de", "s1", 0), rows[9]]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(400)] + [(601, None, None), (9999, 0, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, rows


def test_shards_of_documents(spark, corpus):
    folder, rows = corpus
    found = shards.document_shards(spark, folder).collect()
    expected = Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == expected
    slots, shard = defaultdict(list), defaultdict(set)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        shard[r["doc_id"]].add((r["shard"], r["grown_shard"]))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values()) and set(slots) <= set(range(24))
    assert all(len(s) == 1 for s in shard.values()) and all(b in (a, 24) for s in shard.values() for a, b in s)


def test_toxicity_of_documents(spark, corpus):
    folder, rows = corpus
    found = toxicity.document_toxicity(spark, folder).collect()
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in found)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in found)
    unseen = [r for r in found if r["held_out"] and r["doc_id"] < 400]
    assert sum(r["predicted"] == (r["doc_id"] % 4 == 0) for r in unseen) > 0.9 * len(unseen)


def test_fingerprints_match_counting_bits(spark, corpus):
    folder, rows = corpus
    found = {r["doc_id"]: r["fingerprint"] for r in near_copies.document_near_copies(spark, folder).collect()}
    for i, text, *_ in rows[::40] + rows[-5:]:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
        assert found[i] == f"{bits:016x}"


def test_packed_ids_and_checksums(spark, corpus):
    folder, rows = corpus
    tokenizer = text_encoder.tokenizer_file("byte_bpe_50k.json")
    encoder = text_encoder.text_encoder(tokenizer)
    found = packing.packed_documents(spark, folder).collect()
    texts = dict((i, t) for i, t, *_ in rows)
    for r in found:
        ids = encoder.encode(texts[r["doc_id"]]) + (2).to_bytes(4, "little")
        assert r["ids_crc32"] == zlib.crc32(ids[4 * r["start"] : 4 * (r["start"] + r["length"])])
    total = sum(len(encoder.encode(t)) // 4 + 1 for _, t, *_ in rows)
    assert sum(r["length"] for r in found) == total
    assert len({r["sequence_id"] for r in found}) <= -(-total // 1024) + 1


def test_pipeline_keeps_clean_documents_once(spark, corpus):
    folder, rows = corpus
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    clean = {i for i in range(400) if i % 4}
    assert len(kept & clean) > 0.9 * len(clean) and len(kept - clean - {1, 602}) <= 10
    assert len(kept & {1, *range(500, 505)}) == 1


def test_stages_take_empty_tables(spark, corpus):
    folder, _ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name


def test_long_licences_match_however_their_lines_break(spark):
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files("keel.llm").joinpath("licence_files").iterdir()}
    made = []
    for name, text in texts.items():
        paragraphs = re.split(r"\n\s*\n", text)
        made.append((name, "\n".join(" ".join(p.split()) for p in paragraphs), 1))
        if name in ("Apache-2.0", "MPL-2.0", "MPL-1.1"):
            made += [(name, "\n\n".join(textwrap.fill(" ".join(p.split()), width, break_on_hyphens=False) for p in paragraphs), 1) for width in (50, 100)]
    found = licences.find_licences(spark.createDataFrame(made, "doc_id string, text string, line int")).where("line = 0")
    assert Counter((r["doc_id"], r["licence"]) for r in found.collect()) == Counter((name, name) for name, *_ in made)
