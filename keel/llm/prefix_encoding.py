"""Byte-pair encoding by dynamic programming over prefixes.

Byte-pair encoding merges the best-ranked neighbours of a word again and again.
Its result can also be built from the left.  The encoding of a prefix ends in
one certain token, and what stands before that token is the encoding of a
shorter prefix.  So one token is kept for each prefix: of the tokens that end
there, the one that can follow the last token of the prefix before it.  Two
tokens can stand side by side if merging would never have joined pieces across
their border.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keel.llm.corpus import read_corpus
from keel.llm.text_encoder import DROPPING_BLANKS, KEEPING_BLANKS, NOT_PLAIN, byte_alphabet, tokenizer_file

NEVER = float("inf")
WORD_END = " "  # no byte is shown as a blank


class PrefixEncoder(dict):
    """Encodes and decodes texts with the vocabulary of a byte-level tokenizer file.

    As a mapping it remembers the ids of pieces, ``most_pieces`` at a time.
    """

    def __init__(self, path: str, most_pieces: int = 400_000):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)  # for normalising and cutting unusual texts
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        suffix = spec["model"]["end_of_word_suffix"] or ""
        self.end = WORD_END if suffix else ""
        shown = (lambda t: t[: -len(suffix)] + WORD_END if t.endswith(suffix) else t) if suffix else (lambda t: t)
        self.ids = {shown(t): i for t, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in (spec["model"]["vocab"] | self.special).items()}
        self.lower, self.bytewise = spec["normalizer"] is not None, spec["decoder"] is not None
        self.pattern = DROPPING_BLANKS if self.lower else KEEPING_BLANKS
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.alphabet, self.most_pieces = byte_alphabet(), most_pieces
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.rank = {(shown(a), shown(b)): i for i, (a, b) in enumerate(merges)}
        parts = {a + b: (a, b) for a, b in self.rank}
        # Along each edge of a token: the pieces that stood there, from the
        # first symbol to the whole, and the rank of the merge that ended each.
        self.left, self.right = {}, {}
        self.beside: dict[tuple[str, str], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token in sorted(self.ids, key=lambda t: self.rank.get(parts.get(t), -1)):
            if token in parts:
                a, b = parts[token]
                if a not in self.left or b not in self.left or not self._can_meet(a, b, self.rank[a, b]):
                    continue  # merging never arrives at this token
                born = self.rank[a, b]
                self.left[token] = [*self.left[a][:-1], (a, born), (token, NEVER)]
                self.right[token] = [*self.right[b][:-1], (b, born), (token, NEVER)]
            else:
                self.left[token] = self.right[token] = [(token, NEVER)]
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()

    def _can_meet(self, a: str, b: str, until: float = NEVER) -> bool:
        """Whether tokens a and b stay apart through all merges ranked below ``until``."""
        right, left, i, j = self.right[a], self.left[b], 0, 0
        while True:
            (x, x_ends), (y, y_ends) = right[i], left[j]
            joins = self.rank.get((x, y), NEVER)
            # Of equal merges the leftmost comes first.
            if joins < until and joins < x_ends and joins <= y_ends:
                return False
            if x_ends == y_ends == NEVER:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def __missing__(self, piece: str) -> tuple[int, ...]:
        word = piece.encode().decode("latin-1").translate(self.alphabet) + self.end
        last: list[str | None] = [None] * (len(word) + 1)
        for end, token in self.automaton.iter(word):
            end += 1
            if last[end] is None:
                start = end - len(token)
                if start:
                    before = last[start]
                    if before is None:
                        continue
                    fits = self.beside.get((before, token))
                    if fits is None:
                        fits = self.beside[before, token] = self._can_meet(before, token)
                    if not fits:
                        continue
                last[end] = token
        found, at = [], len(word)
        while at:
            found.append(self.ids[last[at]])
            at -= len(last[at])
        self[piece] = ids = tuple(reversed(found))
        return ids

    def _pieces(self, text: str) -> Iterable[str]:
        if not NOT_PLAIN.search(text):
            return self.pattern.findall(text.lower() if self.lower else text)
        if self.library.normalizer:
            text = self.library.normalizer.normalize_str(text)
        back = {ord(shown): byte for byte, shown in self.alphabet.items()}
        return [bytes(back[ord(c)] for c in shown).decode() for shown, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def encode(self, text: str | None) -> list[int]:
        """The text's ids, without added special tokens; none for null.

        The strings of special tokens, where they stand in the text, count as
        those tokens.
        """
        if len(self) > self.most_pieces:
            self.clear()
        if len(self.beside) > 4 * self.most_pieces:
            self.beside.clear()
        ids: list[int] = []
        for part in self.split.split(text or "") if self.split else [text or ""]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                ids += chain.from_iterable(map(self.__getitem__, self._pieces(part)))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, special tokens included.  Files without a decoder
        have their tokens set side by side, with blanks between them."""
        tokens = map(self.names.__getitem__, ids)
        if not self.bytewise:
            return " ".join(tokens)
        back = {shown: byte for byte, shown in self.alphabet.items()}
        return b"".join(t.encode() if t in self.special else bytes(back[c] for c in t) for t in tokens).decode(errors="replace")


@lru_cache(maxsize=1)
def prefix_encoder(path: str) -> PrefixEncoder:
    """The encoder of a file, built once per worker process."""
    return PrefixEncoder(path)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode each document: ``doc_id``, ``n_tokens``, and digests of
    the ids, written as numbers with blanks between them, and of the decoded text."""
    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        encoder, rows = prefix_encoder(tokenizer), []
        for text in texts:
            ids = encoder.encode(text)
            written = " ".join(map(str, ids)), encoder.decode(ids)
            rows.append((len(ids), *(hashlib.sha256(w.encode()).hexdigest() for w in written)))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def document_encodings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    return encode_documents(read_corpus(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
