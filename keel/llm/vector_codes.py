"""Short codes for vectors: each part is replaced by the number of its nearest codebook entry.

Finding the nearest entry goes by way of a coarse grid.  A part falls into a
cell of the grid, and for each cell those entries are remembered that can be
nearest to some point of it: no other entry is closer to the whole cell.  Only
these are compared with the part itself, so the result is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keel.llm.corpus import keep, read_corpus
from keel.llm.vectors import even_vectors, join_distinct, matrix, scaled, total_of

PARTS, ENTRIES, ROUNDS = 8, 16, 6
CELLS = 4  # cells of the grid across the span of a codebook, in each dimension
REMEMBERED = 200_000  # cells held in memory; beyond it they are forgotten and worked out anew
LARGEST = float(1 << 27)  # below it, sums of squares over 64 components fit a long


class Codebook:
    """The entries of one part, and what is known about the grid's cells."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.side = np.maximum(1, -(-(entries.max(0) - entries.min(0)) // CELLS))
        self.cells: dict[bytes, np.ndarray] = {}

    def candidates(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries some point of it may be nearest to."""
        low = (cells * self.side)[:, None]
        high = low + self.side - 1
        least = np.maximum(np.maximum(low - self.entries, self.entries - high), 0)
        most = np.maximum(np.abs(self.entries - low), np.abs(self.entries - high))
        return (least**2).sum(2) <= (most**2).sum(2).min(1)[:, None]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, the lower of tied ones, and its squared distance."""
        cells = np.ascontiguousarray(parts // self.side)
        keys, first, of = np.unique(cells.view(np.dtype((np.void, cells.itemsize * cells.shape[1]))).ravel(), return_index=True, return_inverse=True)
        keys = [k.tobytes() for k in keys]
        if len(self.cells) + len(keys) > REMEMBERED:
            self.cells.clear()
        new = [i for i, k in enumerate(keys) if k not in self.cells]
        for at in range(0, len(new), 4096):
            some = new[at : at + 4096]
            self.cells.update(zip((keys[i] for i in some), self.candidates(cells[first[some]])))
        row, entry = np.nonzero(np.array([self.cells[k] for k in keys])[of])
        far = np.full((len(parts), len(self.entries)), np.iinfo(np.int64).max)
        far[row, entry] = ((parts[row] - self.entries[entry]) ** 2).sum(1)
        best = far.argmin(1)
        return best, far[np.arange(len(parts)), best]


def _coded(books: list[Codebook], vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's entries, part by part, and the sum of their squared distances."""
    found = [book.nearest(np.ascontiguousarray(part)) for book, part in zip(books, np.split(vectors, len(books), axis=1))]
    return np.stack([best for best, _ in found], 1), sum(far for _, far in found)


def fit_codebooks(rows: DataFrame, width: int, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as an array of part, entry and place.

    They start as the vectors of the smallest ids.  In each round, every entry
    becomes the floored mean of the parts that are nearest to it.
    """
    start = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    books = np.array([r["vector"] for r in start], np.int64).reshape(len(start), parts, width // parts).transpose(1, 0, 2)
    for _ in range(rounds if len(start) else 0):
        held = [Codebook(b) for b in books if len(b)]

        def share(batch: pa.RecordBatch) -> np.ndarray:
            vectors = matrix(batch, "vector", width)
            codes, _ = _coded(held, vectors)
            sums = np.zeros((parts, len(start), width // parts + 1), np.int64)  # the last place counts
            for part, (values, own) in enumerate(zip(np.split(vectors, parts, axis=1), codes.T)):
                np.add.at(sums[part, :, :-1], own, values)
                sums[part, :, -1] = np.bincount(own, minlength=len(start))
            return sums

        sums = total_of(rows, share, (parts, len(start), width // parts + 1), np.int64)
        count = sums[..., -1:]
        books = np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), books)
    return books


def encode_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Code each row of ``vectors`` (``vec_id``, ``vector`` of whole numbers, ``label``).

    Returns ``vec_id``, ``code`` (two hex digits a part), ``error`` (squared
    distance to what the code stands for), ``label_error`` (its sum over all rows
    of the same label, nulls together) and ``codebooks_sha256`` (of all entries'
    components in decimal, joined by commas).

    Rows without a vector are left out.  Missing ids come last where the codebooks
    start; repeated rows count each time; other columns are ignored.  Vectors are
    filled up with zeros to the longest, and to a multiple of ``parts``.
    """
    if entries > 256:
        raise ValueError("two hex digits can tell 256 entries apart")
    rows, width = even_vectors(vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "vector", "label"), "vectors", parts)
    width = max(width, parts)  # of an empty table
    books = fit_codebooks(rows, width, parts, entries, rounds)
    held = [Codebook(b) for b in books if len(b)]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, error = _coded(held, matrix(batch, "vector", width))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes.astype(np.uint8)]), pa.array(error)],
                                                 ["vec_id", "label", "code", "error"])

    label = rows.schema["label"].dataType.simpleString()
    coded = keep(rows.mapInArrow(code, f"vec_id bigint, label {label}, code string, error bigint"), "vector-codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("copies"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (join_distinct(coded, by_label, "label", "copies", coded.count())
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's code of eight parts.

    A component x counts as floor(4096 x).  Vectors with a component that is
    null, not finite or beyond 2**27 in that unit take no part.
    """
    return encode_vectors(read_corpus(spark, base_dir, "embeddings").select("vec_id", scaled("embedding", 4096, LARGEST).alias("vector"), "label"))
