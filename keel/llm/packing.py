"""Packing documents into as few training sequences as possible.

A document longer than a sequence is cut into full pieces and one remainder.
What matters for packing is only how many pieces there are of each length, a
table no longer than a sequence.  Bins are planned on that table one
combination of lengths at a time, and the pieces then look up their places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keel.llm.corpus import keep, read_corpus
from keel.llm.numbering import number_within
from keel.llm.text_encoder import text_encoder, tokenizer_file

PIECES = "doc_id bigint, piece int, start bigint, length int, ids_crc32 bigint"


def fullest_bin(free: dict[int, int], capacity: int) -> dict[int, int]:
    """The combination of free lengths that leaves the least room in a bin and
    holds the longest one: how often it takes each length.

    Bit s of a set tells whether some of the lengths up to here add up to s.
    The combination is read back from the longest length down, taking as many
    of each as the rest can complete, which leaves the handy short ones.
    """
    longest = max(free)
    room = capacity - longest
    mask, sums, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted(n for n in free if n <= room):
        steps.append((length, sums))
        most = min(free[length] - (length == longest), room // length)
        step = 1
        while most > 0:  # up to `most` times this length, in doubling steps
            taken = min(step, most)
            sums |= sums << (taken * length) & mask
            most, step = most - taken, step * 2
    filled, chosen = sums.bit_length() - 1, {longest: 1}
    for length, below in reversed(steps):
        for n in range(min(free[length] - (length == longest), filled // length), -1, -1):
            if below >> (filled - n * length) & 1:
                break
        if n:
            chosen[length] = chosen.get(length, 0) + n
            filled -= n * length
    return chosen


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Bins for ``counts`` pieces of each length: (how many bins, what each holds).

    The fullest combination stays the fullest for as long as there is enough
    of each of its lengths, so it is planned once for all those bins.
    """
    free, bins = {n: c for n, c in counts.items() if c > 0}, []
    while free:
        held = fullest_bin(free, capacity)
        times = min(free[n] // k for n, k in held.items())
        bins.append((times, held))
        for n, k in held.items():
            free[n] -= times * k
            if not free[n]:
                del free[n]
    return bins


def _cut(tokenizer: str, end_id: int, capacity: int):
    closing = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py()) + closing
                n = len(ids) // 4
                starts = [0, *range((n - 1) % capacity + 1, n, capacity)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], n])):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
            columns = zip(*rows) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return cut


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of each document's ids: all full but, perhaps, the first.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Null and
    empty texts consist of ``end_id`` alone.
    """
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _cut(tokenizer, end_id, capacity), PIECES)


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each piece a sequence and an offset there.

    ``pieces`` is read three times.  Its ``length`` runs from 1 to ``capacity``.
    Equal rows get places of their own; no pieces give no rows.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    places, used, sequence = [], dict.fromkeys(counts, 0), 0
    for times, held in plan_bins(counts, capacity):
        offset = 0
        for length, k in held.items():
            places.append((length, used[length], k, sequence, offset))
            used[length] += times * k
            offset += k * length
        sequence += times
    # In order of length and of number among pieces of that length.
    table = np.array(sorted(places), np.int64).reshape(-1, 5)

    def look_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = (table[:, 0] << 48) + table[:, 1]
        for frame in frames:
            length, number = frame["length"].to_numpy(np.int64), frame.pop("_number").to_numpy(np.int64)
            _, first, each, sequence, offset = table[np.searchsorted(keys, (length << 48) + number, "right") - 1].T
            bins, within = np.divmod(number - first, each)
            yield frame.assign(sequence_id=sequence + bins, offset=offset + within * length)

    numbered = number_within(pieces, "length", counts, ["doc_id", "piece", "ids_crc32"], "_number")
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id bigint, offset bigint"
    return numbered.select(*pieces.columns, "_number").mapInPandas(look_up, schema)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Where each piece of each document goes, in sequences of ``capacity`` ids."""
    return place_pieces(keep(cut_documents(docs, tokenizer, end_id, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents packed into sequences of 1,024 ids."""
    return pack_documents(read_corpus(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
