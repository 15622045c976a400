"""Near copies of documents by the fingerprints of their words.

Documents with much the same shingles get 64-bit fingerprints that differ in
few bits.  Fingerprints within that distance of each other are found by
joining a binary trie of them with itself.  Pairs of nodes go down the trie
together and add up the bits in which they differ; a pair that exceeds the
allowed number is dropped with everything below it.

To spread the join, fingerprints are dealt out by a quarter of their bits.  Of
four quarters, one must be equal if at most three bits differ, so each quarter
in turn heads the trie, and a task joins subtries of equal heads only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keel.llm.components import connected_components
from keel.llm.corpus import keep, read_corpus, split_count

SEED = 42
CHUNK = 1 << 18


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit similarity hash of a text's word shingles, repeats included.

    A bit is set if it is set in over half of the shingles' hashes.  Fewer words
    than a shingle has form one; without any word the fingerprint is 0.
    """
    words = (text or "").encode(errors="replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in zip(*(words[i:] for i in range(shingle)))], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The fingerprint as a signed long."""
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return of(text)


def _merge(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Labels after linking leaves i and j: each component's lowest leaf."""
    while True:
        a, b = label[i], label[j]
        apart = a != b
        if not apart.any():
            return label
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        up = np.arange(len(label))
        np.minimum.at(up, np.maximum(a, b), np.minimum(a, b))
        while (up[up] != up).any():
            up = up[up]
        label = up[label]


def trie_components(heads: np.ndarray, keys: np.ndarray, most: int) -> np.ndarray:
    """Which leaves of equal ``heads`` are linked by steps of at most ``most`` bits.

    ``heads`` and, within each, ``keys`` ascend: a node of the trie is a range
    of leaves with equal leading bits.  Gives each leaf's lowest linked leaf.
    """
    n = len(keys)
    label = np.arange(n)
    starts = np.flatnonzero(np.append(True, heads[1:] != heads[:-1])) if n else np.zeros(0, np.int64)
    ends = np.append(starts[1:], n)
    many = ends - starts > 1
    starts, ends = starts[many], ends[many]
    # Node pairs: two ranges of leaves, the next bit to look at, bits that differ.
    zero = np.zeros(len(starts), np.int8)
    stack = [(starts[k : k + CHUNK], ends[k : k + CHUNK], starts[k : k + CHUNK], ends[k : k + CHUNK], zero[k : k + CHUNK] + 63, zero[k : k + CHUNK])
             for k in range(0, len(starts), CHUNK)]
    breaks = np.arange(n)  # counts changes of label along the leaves
    while stack:
        a0, a1, b0, b1, bit, off = stack.pop()
        # Leaves that are linked already need no further look.
        open_ = (breaks[a0] != breaks[a1 - 1]) | (breaks[b0] != breaks[b1 - 1]) | (label[a0] != label[b0])
        a0, a1, b0, b1, bit, off = (x[open_] for x in (a0, a1, b0, b1, bit, off))
        leaf = (a1 - a0 == 1) & (b1 - b0 == 1)
        if leaf.any():
            i, j = a0[leaf], b0[leaf]
            near = np.bitwise_count(keys[i] ^ keys[j]) <= most
            if near.any():
                label = _merge(label, i[near], j[near])
                breaks = np.concatenate([[0], np.cumsum(label[1:] != label[:-1])])
            a0, a1, b0, b1, bit, off = (x[~leaf] for x in (a0, a1, b0, b1, bit, off))
        if not len(a0):
            continue
        # Where each node parts by its next bit: the first leaf that has it set.
        cut_a, cut_b = _parting(keys, a0, a1, bit), _parting(keys, b0, b1, bit)
        same = (a0 == b0) & (a1 == b1)
        below = []
        for x0, x1, y0, y1, differs in ((a0, cut_a, b0, cut_b, 0), (cut_a, a1, cut_b, b1, 0), (a0, cut_a, cut_b, b1, 1), (cut_a, a1, b0, cut_b, 1)):
            stay = (x0 < x1) & (y0 < y1) & (off + differs <= most)
            if differs and x0 is cut_a:
                stay &= ~same  # the mirror image of the pair before
            elif not differs:
                stay &= ~(same & (x1 - x0 == 1))  # a leaf with itself
            below.append((x0[stay], x1[stay], y0[stay], y1[stay], bit[stay] - 1, off[stay] + np.int8(differs)))
        joined = [np.concatenate(x) for x in zip(*below)]
        stack += [tuple(x[k : k + CHUNK] for x in joined) for k in range(0, len(joined[0]), CHUNK)]
    return label


def _parting(keys: np.ndarray, low: np.ndarray, high: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """In each range of leaves, the first with ``bit`` set, by bisection."""
    low, high, mask = low.copy(), high.copy(), np.uint64(1) << bit.astype(np.uint64)
    while (going := low < high).any():
        middle = (low + high) // 2
        is_set = (keys[np.minimum(middle, len(keys) - 1)] & mask) != 0
        high = np.where(going & is_set, middle, high)
        low = np.where(going & ~is_set, middle + 1, low)
    return low


def _links(most: int):
    """Links between the fingerprints of a task, which come in order of head and key."""
    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            held = frame if held is None else pd.concat([held, frame], ignore_index=True)
            head = held["head"].to_numpy()
            whole = int((head != head[-1]).sum())  # the last head may go on in the next frame
            if whole:
                yield found(held[:whole])
                held = held[whole:].reset_index(drop=True)
        if held is not None:
            yield found(held)

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        ids, label = rows["id"].to_numpy(), trie_components(rows["head"].to_numpy(), rows["key"].to_numpy().view(np.uint64), most)
        linked = label != np.arange(len(label))
        return pd.DataFrame({"a": ids[linked], "b": ids[label[linked]]})

    return link


def near_links(prints: DataFrame, most: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that join every two ids of ``prints`` (``id``,
    ``print``, all prints different) within ``most`` bits, directly or by way
    of others.  At most one link for each fingerprint and head comes out."""
    parts = most + 1
    if 64 % parts:
        raise ValueError("64 bits must divide into one more part than bits may differ")
    width = 64 // parts
    turned = [F.expr(f"shiftleft(print, {k * width}) | shiftrightunsigned(print, {64 - k * width})") if k else F.col("print") for k in range(parts)]
    rows = prints.select("id", F.posexplode(F.array(*turned)).alias("turn", "key"))
    rows = rows.select("id", "key", (F.shiftrightunsigned("key", 64 - width) * parts + F.col("turn")).alias("head"))
    # Shifted by half the range, signed numbers sort as unsigned ones do.
    ordered = rows.repartition(split_count(prints), "head").sortWithinPartitions("head", F.col("key").bitwiseXOR(F.lit(-(1 << 63))))
    return ordered.mapInPandas(_links(most), "a bigint, b bigint")


def near_copy_groups(docs: DataFrame, shingle: int = 3, most: int = 3) -> DataFrame:
    """Each document's fingerprint and group: ``doc_id``, ``digest`` of the text,
    ``print``, ``component_id``, the smallest id that it reaches over near
    copies, and ``leads``.

    Groups are told apart by fingerprints, so missing or shared ids join nothing;
    ``component_id`` is null where the whole group has no id.  Equal fingerprints
    are one vertex, so many copies cost no more than one.  Texts without words are
    copies of each other.  One text of each group leads: of those with the
    smallest id, or of all if none has an id, that of the smallest digest.
    """
    marked = keep(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("digest"),
                              fingerprints(F.col("text"), shingle).alias("print")), "fingerprints")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest")
    vertices = keep(marked.groupBy("print").agg(F.min(place).alias("first")), "vertices")
    components = connected_components(near_links(vertices.select(F.col("print").alias("id"), "print"), most))
    grouped = keep(vertices.join(components, vertices["print"] == components["vertex"], "left")
                   .select("print", "first", F.coalesce("component", "print").alias("component")), "grouped-fingerprints")
    leaders = keep(grouped.groupBy("component").agg(F.min("first").alias("leader")), "leaders")
    return marked.join(grouped.join(leaders, "component").select("print", "leader"), "print").select(
        "doc_id", "digest", "print", F.col("leader.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("leader.doc_id")) & (F.col("digest") == F.col("leader.digest"))).alias("leads"))


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-copy group of every document."""
    groups = near_copy_groups(read_corpus(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
