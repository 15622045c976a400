"""Subword ids of whole texts, with the ids of each word remembered.

The two kinds of tokenizer file this reads first cut a text into small pieces
(words, digits, punctuation, blanks) and then merge within each piece.  A
corpus repeats its words, so the merges run once per distinct piece and worker.
Texts with characters outside a plain alphabet, for which the cut would need
the library's Unicode tables, go through the library whole.
"""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache

import numpy as np

LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# Beside letters: blanks, ASCII signs and digits, Latin-1 signs that are
# neither letters, numbers nor blanks, and common typographic marks.
NOT_PLAIN = re.compile(rf"[^{LETTERS}\t-\r -~¡-©«-¬®-±´¶-¸»¿×÷–—‘’“”„•…€]")
CONTRACTIONS = "'(?:s|t|re|ve|m|ll|d)"
KEEPING_BLANKS = re.compile(rf"{CONTRACTIONS}| ?[{LETTERS}]+| ?[0-9]+| ?[^\s{LETTERS}0-9]+|\s+(?!\S)|\s+")
DROPPING_BLANKS = re.compile(rf"{CONTRACTIONS}|[{LETTERS}]+|[0-9]|[^\s{LETTERS}0-9]+")


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class _Pieces(dict):
    """Little-endian 32-bit ids of each piece seen so far."""

    def __init__(self, model):
        self.model, self.alphabet = model, byte_alphabet()

    def __missing__(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():  # only the blank is shown as another character
            shown = piece.replace(" ", self.alphabet[32])
        else:
            shown = piece.encode().decode("latin-1").translate(self.alphabet)
        ids = [t.id for t in self.model.tokenize(shown)]
        self[piece] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed


class TextEncoder:
    """``encode`` gives the ids that the tokenizers library gives for a text
    without adding special tokens.

    ``most_pieces`` bounds the memory for remembered pieces; beyond it they are
    forgotten and learned anew, which changes no result.
    """

    def __init__(self, path: str, most_pieces: int = 500_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.lower = spec["normalizer"] is not None
        self.pattern = DROPPING_BLANKS if self.lower else KEEPING_BLANKS
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.find_special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)").search
        self.pieces, self.most_pieces = _Pieces(self.tokenizer.model), most_pieces

    def encode(self, text: str | None) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        if NOT_PLAIN.search(text) or self.find_special(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self.pieces) > self.most_pieces:
            self.pieces.clear()
        return b"".join(map(self.pieces.__getitem__, self.pattern.findall(text.lower() if self.lower else text)))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a file, loaded once per worker process."""
    return TextEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
