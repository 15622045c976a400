"""Whitening, vector codes and source mixing against plain computations, on
small rows made up for these tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from keel.llm import mixing, running, vector_codes, whitening

VECTORS = "vec_id long, vector array<long>, label int, copies string"


@pytest.fixture(scope="module")
def made():
    """Vectors with one that a third of the rows share, and a clashing column."""
    rng = np.random.default_rng(1)
    mixed = rng.integers(-60, 60, (200, 16)) @ np.triu(rng.integers(-2, 3, (16, 16)) + 3 * np.eye(16, dtype=int))
    mixed[rng.random(200) < 0.35] = mixed[7]
    return [(i, v.tolist(), None if i % 5 == 0 else i % 3, "x") for i, v in enumerate(mixed)]


# No vector, no id, and a repeated row.
ODD = [(900, None, 1, "x"), (None, [5] * 16, 2, "x"), (901, [1] * 15, None, "x"), (901, [1] * 15, None, "x")]


def _padded(rows):
    return np.array([v + [0] * (16 - len(v)) for _, v, _, _ in rows if v is not None])


def test_whitened_components_match_a_plain_computation(spark, made):
    rows = made + ODD
    found = whitening.whiten(spark.createDataFrame(rows, VECTORS), most=10).toPandas()
    x = _padded(rows)
    n, centred = len(x), x - x.mean(0)
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ basis / np.sqrt(values))[:, ::-1][:, :10]
    assert len(found) == 10 * n and (found["n"] == n).all() and found["identity_error"].max() < 1e-9
    got = found[found["vec_id"] < 200].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    signs = np.sign((got * expected[:200]).sum(0))
    assert np.allclose(got * signs, expected[:200], atol=1e-9)
    assert np.allclose(found[found["vec_id"] == 3].sort_values("component")["explained"], values[::-1][:10] / values.sum())
    deviation = {r["vec_id"]: r["deviation"] for r in found.to_dict("records")}
    assert all(deviation[i] == ((n * x[i] - x.sum(0)) ** 2).sum() for i in range(200))
    once = whitening.whiten(spark.createDataFrame(made, VECTORS), by_copies=False).toPandas()
    assert (once["n"] == len({tuple(v) for _, v, _, _ in made})).all() and len(once) == 16 * 200


def test_whitening_without_spread(spark, made):
    assert whitening.whiten(spark.createDataFrame(made[:0], VECTORS)).count() == 0
    assert whitening.whiten(spark.createDataFrame(ODD[:1], VECTORS)).count() == 0
    same = whitening.whiten(spark.createDataFrame([(1, [3, 4], 0, ""), (2, [3, 4], 0, "")], VECTORS)).collect()
    assert len(same) == 4 and all(r["whitened"] is None and r["deviation"] == 0 and r["identity_error"] == 0 for r in same)


def test_deviations_beyond_a_long():
    sums = np.array([30, 0])
    assert whitening.deviations(np.array([[1 << 40, 0], [10, 0]]), 3, sums) == [None, 0]
    assert whitening.deviations(np.array([[1 << 29, 0], [10, 1]]), 3, sums) == [(3 * (1 << 29) - 30) ** 2, 9]


def _plain_codes(x, width, rounds):
    parts = x.reshape(len(x), -1, width)
    books = parts[:16].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        far = ((parts[:, :, None] - books) ** 2).sum(-1)
        codes = far.argmin(2)
        for p, k in {(p, k) for row in codes for p, k in enumerate(row)} if turn < rounds else ():
            own = parts[codes[:, p] == k, p]
            books[p, k] = own.sum(0) // len(own)
    return codes, far.min(2).sum(1), books


def test_vector_codes_match_comparing_all_entries(spark, made):
    rows = made + ODD
    found = vector_codes.encode_vectors(spark.createDataFrame(rows, VECTORS).repartition(3)).collect()
    held = [r for r in sorted(rows, key=lambda r: (r[0] is None, r[0])) if r[1] is not None]
    codes, error, books = _plain_codes(_padded(held), 2, 6)
    by_label = Counter()
    for (_, _, label, _), e in zip(held, error.tolist()):
        by_label[label] += e
    expected = Counter((r[0], bytes(c.tolist()).hex(), e, by_label[r[2]]) for r, c, e in zip(held, codes, error.tolist()))
    assert Counter((r["vec_id"], r["code"], r["error"], r["label_error"]) for r in found) == expected
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    assert {r["codebooks_sha256"] for r in found} == {digest}
    assert vector_codes.encode_vectors(spark.createDataFrame(rows[:0], VECTORS)).count() == 0


def test_grid_cells_keep_every_nearest_entry(monkeypatch):
    rng = np.random.default_rng(2)
    monkeypatch.setattr(vector_codes, "REMEMBERED", 50)
    for spread in (3, 1000):
        entries, parts = rng.integers(-spread, spread, (16, 3)), rng.integers(-2 * spread, 2 * spread, (500, 3))
        book = vector_codes.Codebook(entries)
        far = ((parts[:, None] - entries) ** 2).sum(2)
        for _ in range(2):
            best, distance = book.nearest(parts)
            assert (best == far.argmin(1)).all() and (distance == far.min(1)).all()
        assert np.mean([book.candidates(parts[i : i + 1] // book.side).sum() for i in range(99)]) < 14


def test_running_totals_match_a_loop(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "a", "a", None, "b"]), rng.randrange(5), i, rng.randrange(9)) for i in range(300)]
    found = running.running_totals(spark.createDataFrame(rows, "g string, b int, i int, v long"), "g", "b", ["i"], {"before": "v"}).collect()
    seen = defaultdict(int)
    expected = {}
    for g, _, i, v in sorted(rows, key=lambda r: (r[1], r[2])):
        expected[i] = seen[g]
        seen[g] += v
    assert {r["i"]: r["before"] for r in found} == expected


def _plain_targets(sizes, weights, share, repeats):
    """Share out, and give what is over to the others, until no source is over."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, rest = {}, share * sum(sizes.values())
    while True:
        free = [s for s in order if s not in full]
        target = {s: (rest - sum(full.values())) * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if target[s] > repeats * sizes[s]]
        if not over:
            return full | target
        full |= {s: repeats * sizes[s] for s in over}


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["big"] * 8 + ["a", "é", "Z", None]), "w " * rng.randrange(1, 90), 1) for i in range(900)]
    rows += [(901, "a", None, 1), (None, "a", "no id", 1), (902, "Z", "", 1), rows[5], rows[5], (903, "é", "long " * 20_000, 1), (904, "none", " \n", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int").repartition(4)
    found, mix = mixing.mix_sources(docs)
    found, mix = found.toPandas(), mix.toPandas()
    sizes = Counter()
    for _, source, text, _ in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets = _plain_targets(sizes, (3, 1, 2), 1.5, 2)
    found["source"] = [r["source"] for r in found["row"]]
    keys = lambda frame: [(r["source"], r["number"]) for r in frame["row"]]
    assert Counter(found["doc_id"].fillna(-1)) == Counter(-1 if r[0] is None else r[0] for r in rows) and len(set(keys(found))) == len(rows)
    taken, size = Counter(), dict(zip(keys(found), found["size"]))
    for key, start, length in zip(keys(mix), mix["start"], mix["length"]):
        assert 0 <= start and length > 0 and start + length <= size[key]
        taken[key] += length
    assert all(n <= 2 * size[key] for key, n in taken.items())
    for source, target in targets.items():
        own = found[[s == source for s in found["source"]]]
        assert (own["source_size"] == sizes[source]).all() and np.allclose(own["target"], target)
        assert abs(sum(n for (s, _), n in taken.items() if s == source) - target) <= 5
    # Every stretch of slots holds nearly the whole mix's shares.
    big = {r["source"]: 0 for r in mix["row"]} | Counter(r["source"] for r, slot in zip(mix["row"], mix["slot"]) if slot < 2000)
    assert abs(big["big"] / sum(big.values()) - targets["big"] / sum(targets.values())) < 0.03


def test_mixing_nothing_and_again(spark):
    rows = [(i, "ab"[i % 2], "word " * (i % 7)) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    counts = lambda d: sorted((r["row"]["source"], r["row"]["number"], r["slot"], r["start"], r["length"]) for r in mixing.mix_sources(d)[1].collect())
    assert counts(docs) == counts(docs.repartition(5)) != []
    for nothing in (docs.limit(0), docs.where("doc_id % 7 = 0")):
        found, mix = mixing.mix_sources(nothing)
        assert found.count() == nothing.count() and mix.count() == 0
