"""Toxic text by compression distance.

Two zstandard dictionaries are made from labelled texts: one holds what is
typical of ordinary text, the other the same and, beside it, what toxic texts
say and ordinary ones do not.  A text is read in windows of a few words.  Where
a window takes fewer bytes with the toxic dictionary than with the ordinary
one, it resembles toxic text.  How often and how much it does so becomes a
probability, calibrated on labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keel.llm.corpus import read_corpus

WINDOW_WORDS = 6
FOLDS = 4
WORD = re.compile(r"\w+")
# Ways to begin a word, and the whole word, are what a dictionary can hold of it.
SHORTEST, LONGEST = 4, 11


def _phrases(text: str) -> set[str]:
    words = set(WORD.findall(text.lower()))
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)}


def _joined(phrases: Iterable[str], size: int) -> bytes:
    """The phrases as dictionary content of at most ``size`` bytes, the first last,
    where a compressor reaches them most cheaply."""
    taken: list[bytes] = []
    for phrase in phrases:
        taken.append(f" {phrase.strip()}".encode())
        size -= len(taken[-1])
        if size < 0:
            taken.pop()
            break
    return b"".join(reversed(taken))


def without_near_copies(texts: Iterable[str]) -> list[str]:
    """The texts without those that repeat much of an earlier one, whose words
    would otherwise look common."""
    kept, seen = [], set()
    for text in texts:
        words = text.encode(errors="replace").lower().split()
        marks = {h for i in range(max(1, len(words) - 3)) if (h := zlib.crc32(b" ".join(words[i : i + 4]))) % 8 == 0}
        if len(marks & seen) <= 0.2 * len(marks):
            kept.append(text)
            seen |= marks
    return kept


def make_dictionaries(toxic: list[str], ordinary: list[str], size: int = 8192) -> tuple[bytes, bytes]:
    """Dictionaries of equal length for ordinary and for toxic text.

    The toxic one adds the phrases found in at least 2.5% of toxic texts (and
    four of them) and ten times as often there as in ordinary ones.
    """
    seen = Counter(p for text in toxic for p in _phrases(text))
    least = max(4, 0.025 * len(toxic))
    common = {p: n for p, n in seen.most_common() if n >= least}
    usual = Counter(p for text in ordinary for p in common.keys() & _phrases(text))
    telling = {p: n for p, n in common.items() if n / len(toxic) >= 10 * (usual[p] + 1) / (len(ordinary) + 1)}
    # A beginning that nearly always goes on in the same way says nothing more.
    for phrase, n in sorted(telling.items(), key=lambda x: -len(x[0])):
        for end in range(SHORTEST + 1, len(phrase)):
            if telling.get(phrase[:end], n / 0.8 + 1) * 0.8 <= n:
                del telling[phrase[:end]]
    words = Counter(w for text in ordinary for w in set(WORD.findall(text.lower())))
    whole = Counter({w: n * len(w) for w, n in words.items()})
    base = _joined((p for p, _ in whole.most_common(size)), size) + b" "
    added = _joined(telling, size)
    return bytes(len(added)) + base, added + base


@lru_cache(maxsize=4)
def _compressor(content: bytes):
    parameters = zstandard.ZstdCompressionParameters(
        window_log=15, hash_log=15, chain_log=15, search_log=4, min_match=4, target_length=32,
        strategy=zstandard.STRATEGY_BTLAZY2, write_content_size=False, write_checksum=False, write_dict_id=False)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters).compress


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the weights that turn their gains into a probability."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]

    def gains(self, text: str | None) -> np.ndarray:
        """What the toxic dictionary saves over the whole text: the share of
        windows it shortens by over two bytes, the root mean square saving, the
        mean, and the largest."""
        words = (text or "").lower().encode(errors="replace").split()
        plain, toxic = _compressor(self.ordinary), _compressor(self.toxic)
        windows = (b" %b " % b" ".join(words[i : i + WINDOW_WORDS]) for i in range(0, len(words), WINDOW_WORDS))
        saved = np.array([len(plain(w)) - len(toxic(w)) for w in windows] or [0], float)
        return np.array([(saved > 2).mean(), np.sqrt((saved.clip(0) ** 2).mean()), saved.mean(), saved.max() / 10])

    def score(self, text: str | None) -> float:
        """How likely the text is toxic, from 0 to 1.  Null and empty texts get
        what a text without any saving gets."""
        if not any(self.weights[1:]):
            return self.weights[0]
        return float(1 / (1 + np.exp(-np.clip(self.weights[0] + self.gains(text) @ self.weights[1:], -30, 30))))

    def column(self, text: Column) -> Column:
        @F.pandas_udf("double")
        def toxicity(texts: pd.Series) -> pd.Series:
            return pd.Series([self.score(t) for t in texts], dtype=float)

        return toxicity(text)


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression, the intercept first, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[0, 0] = 1e-6
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if abs(step).max() < 1e-6:
            break
    return w


def train_toxicity(toxic: list[str], ordinary: list[str], toxic_share: float) -> ToxicityModel:
    """A model from labelled texts; ``toxic_share`` is how common toxic ones are.
    With fewer than eight texts of either kind every text scores ``toxic_share``."""
    toxic, ordinary = without_near_copies(toxic), without_near_copies(ordinary)
    if min(len(toxic), len(ordinary)) < 8:
        return ToxicityModel(b"", b"", (toxic_share, 0.0))
    x, y = [], []
    for fold in range(FOLDS):  # each text is weighed by dictionaries made without it
        rest = [[t for i, t in enumerate(texts) if i % FOLDS != fold] for texts in (toxic, ordinary)]
        model = ToxicityModel(*make_dictionaries(*rest), ())
        for kind, texts in ((1.0, toxic), (0.0, ordinary)):
            x += [model.gains(t) for t in texts[fold::FOLDS]]
            y += [kind] * len(texts[fold::FOLDS])
    w = _logistic(np.array(x), np.array(y))
    w[0] += np.log(toxic_share / (1 - toxic_share)) - np.log(len(toxic) / len(ordinary))
    return ToxicityModel(*make_dictionaries(toxic, ordinary), tuple(w.tolist()))


def is_held_out(doc_id: Column | str) -> Column:
    """The quarter of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_toxic: int = 1200, most_ordinary: int = 2400) -> ToxicityModel:
    """Train on labelled documents that are not held out: at most ``most_toxic``
    and ``most_ordinary`` of them, chosen by the hash of their id."""
    known = (labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .where(~is_held_out("doc_id")))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
              for kind, most in ((1, most_toxic), (0, most_ordinary))]
    # As many rows as the two limits allow.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
            .dropDuplicates(["doc_id"]).collect())
    rows.sort(key=lambda r: r["doc_id"])
    texts = [[r["text"] for r in rows if r["toxic"] == kind and r["text"]] for kind in (1, 0)]
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return train_toxicity(*texts, share)


def document_toxicity(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """Every document's toxicity, and whether it reaches the threshold."""
    docs = read_corpus(spark, base_dir, "documents")
    model = fit_toxicity(docs, read_corpus(spark, base_dir, "labels"))
    scored = docs.select("doc_id", is_held_out("doc_id").alias("held_out"), model.column(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
