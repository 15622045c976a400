"""Exact search for the vectors with the highest inner products.

Each component is a term, and a vector holds every term with a weight.  The
candidates lie in blocks, with the largest and smallest weight of each term in
a block.  Summed up for a query, these bound what any vector of the block can
score.  A query visits blocks from the highest bound down and stops where the
bound falls below the last score that it would keep.

Candidates are packed into shelves and queries into batches.  A task takes one
batch past many shelves and carries its best scores along, so it returns no more rows
than the answer has, whatever the number of shelves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keel.llm.corpus import keep, read_corpus, split_count
from keel.llm.vectors import scaled

BLOCK = 128
SHELF = 4096  # candidates in a row
QUERIES = 8192  # queries in a row, about
EXACT = float(1 << 53)  # up to here sums of whole numbers are exact in doubles


def _best(query: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """Which hits are among the k best of their query: in order of query, score and smaller id."""
    order = np.lexsort((vec_id, -score, query))
    query = query[order]
    first = np.searchsorted(query, query)
    return order[np.arange(len(order)) - first < k]


NO_HITS = tuple(np.zeros(0, np.int64) for _ in range(3))


def _worst(hits, n: int, k: int, kind: type) -> np.ndarray:
    """The score that each of ``n`` queries must reach: its k-th, if it has that many."""
    query, _, score = hits
    worst = np.full(n, np.iinfo(np.int64).min, kind)
    last = np.flatnonzero(np.append(query[1:] != query[:-1], True)) if len(query) else query
    full = np.bincount(query, minlength=n)[query[last]] == k
    worst[query[last[full]]] = score[last[full]]
    return worst


def search(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, hits=NO_HITS):
    """The k best of ``vectors`` (whole numbers, a row each) and earlier ``hits``
    for each query: arrays of query row, vector id and score.  A vector whose id is the
    query's ``own`` is passed over."""
    largest = np.abs(queries).max(initial=0) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    kind = np.float64 if largest < EXACT else np.int64
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    # Vectors with the same leading term lie together, which tightens the bounds.
    order = np.argsort(np.abs(vectors).argmax(1), kind="stable")
    vectors, ids = vectors[order], ids[order]
    starts = np.arange(0, len(vectors), BLOCK)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = queries.clip(0) @ high.T + queries.clip(None, 0) @ low.T
    visits = np.argsort(-bounds, axis=1, kind="stable")
    bounds = np.take_along_axis(bounds, visits, 1)
    worst = _worst(hits, len(queries), k, kind)
    done, step = 0, 1
    while done < len(starts):
        live = bounds[:, done : done + step] >= worst[:, None]
        if not live.any():
            break
        of_query, place = np.nonzero(live)
        block = visits[of_query, done + place]
        by_block = np.argsort(block, kind="stable")
        found = [hits]
        for group in np.split(by_block, np.flatnonzero(np.diff(block[by_block])) + 1):
            rows, start = of_query[group], starts[block[group[0]]]
            scores = queries[rows] @ vectors[start : start + BLOCK].T
            r, c = np.nonzero((scores >= worst[rows, None]) & (ids[start : start + BLOCK] != own[rows, None]))
            found.append((rows[r], ids[start + c], scores[r, c].astype(np.int64)))
        query, vec_id, score = (np.concatenate(x) for x in zip(*found))
        best = _best(query, score, vec_id, k)
        hits = query[best], vec_id[best], score[best]
        worst = _worst(hits, len(queries), k, kind)
        done, step = done + step, step * 2
    return hits


PACKED = "batch bigint, share bigint, is_shelf boolean, width int, ids binary, matrix binary"


def _packed(rows: pd.DataFrame, is_shelf: bool) -> pd.DataFrame:
    """Vectors as one row, filled up with zeros to the longest."""
    width = max(map(len, rows["vector"]))
    matrix = np.zeros((len(rows), width), "<i8")
    for row, vector in zip(matrix, rows["vector"]):
        row[: len(vector)] = vector
    return pd.DataFrame({"batch": [0], "share": [0], "is_shelf": [is_shelf], "width": [width], "ids": [rows["vec_id"].to_numpy("<i8").tobytes()], "matrix": [matrix.tobytes()]})


def _pack_shelves(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for at in range(0, len(frame), SHELF):
            yield _packed(frame[at : at + SHELF], True)


def _pack_batch(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    return _packed(rows, False).assign(batch=key[0])


def _meet(k: int):
    """Take each batch of queries past the shelves that follow it."""
    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def result() -> pd.DataFrame:
            query, vec_id, score = hits
            return pd.DataFrame({"query_id": own[query], "vec_id": vec_id, "score": score})

        own, queries, hits = np.zeros(0, np.int64), np.zeros((0, 1), np.int64), NO_HITS
        for frame in frames:
            for row in frame.itertuples():
                ids, vectors = np.frombuffer(row.ids, "<i8"), np.frombuffer(row.matrix, "<i8").reshape(-1, row.width)
                if row.is_shelf:
                    width = max(queries.shape[1], row.width)
                    pad = lambda m: np.pad(m, ((0, 0), (0, width - m.shape[1])))
                    hits = search(pad(queries), own, pad(vectors), ids, k, hits)
                else:
                    yield result()
                    own, queries, hits = ids, vectors, NO_HITS
        yield result()

    return meet


def top_scores(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """For each query, its ``k`` highest inner products with all other vectors.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; those
    for which ``is_query`` holds are the queries.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.
    Null ids, null vectors and such that hold a null take no part.  Equal rows
    count once, other columns are ignored.  Of vectors of unequal length the shorter ends in zeros.
    """
    rows = keep(vectors.where("vec_id is not null and not exists(vector, x -> x is null) and size(vector) > 0")
                .select(F.col("vec_id").cast("bigint").alias("vec_id"), "vector").distinct(), "vectors")
    asked, tasks = rows.where(is_query), split_count(rows)
    batches = max(1, -(-asked.count() // QUERIES))
    shares = max(1, -(-tasks // batches))  # of all shelves: a batch meets each share in a task of its own
    numbered = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    queries = (asked.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(batches)).alias("batch")).applyInPandas(_pack_batch, PACKED)
               .withColumn("share", numbered(shares)))
    shelves = keep(rows.mapInPandas(_pack_shelves, PACKED), "shelves")
    shelves = shelves.withColumn("share", F.pmod(F.xxhash64("ids"), F.lit(shares))).withColumn("batch", numbered(batches))
    met = (queries.unionByName(shelves).repartition(tasks, "batch", "share").sortWithinPartitions("batch", "share", "is_shelf"))
    hits = met.mapInPandas(_meet(k), "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str, every: int = 20, k: int = 20) -> DataFrame:
    """The best matches of each embedding whose id is divisible by ``every``.

    A component x counts as floor(64 x).  Vectors with a component that is null,
    not finite or, in that unit, beyond a long (2**63) take no part.
    """
    vectors = read_corpus(spark, base_dir, "embeddings").select("vec_id", scaled("embedding", 64, 2.0**63).alias("vector"))
    return top_scores(vectors, F.col("vec_id") % every == 0, k)
