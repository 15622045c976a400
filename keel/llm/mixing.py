"""Mixing documents of several sources to target weights.

A mix is a row of slots, each filled by one block of words.  A low-discrepancy
sequence gives every slot a point between 0 and 1, and the sources share that
range by their targets, so every stretch of slots, however short, holds the
sources in nearly their target shares.  The documents of a source, in shuffled
order, form one stream of words, cut into equal blocks.  A source's slots take
its blocks in order, and start over where the stream ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keel.llm.corpus import keep, read_corpus, split_count
from keel.llm.running import running_totals

GOLDEN = 1_327_217_885  # 2**31 / 1.618..., rounded to an odd number, so that multiples visit every point
POINTS = 1 << 31
CELLS = 1024  # of the range of points, over which slots find their source
LEAST_SLOTS = 1 << 16  # blocks shrink until a mix has so many slots, which keeps sources close to their targets
BLOCK = 1024  # words in a block at most
SLOTS_TOGETHER = 1 << 12  # slots that one task numbers


def count_words(text: Column) -> Column:
    """The number of runs of characters other than ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, repeats: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for each source of ``sizes`` (``source``, ``size``).

    Sources in order of code points, null last, weigh ``weights``, repeating, and
    share ``share`` times all words.  No target exceeds ``repeats`` times its
    source's size; what is over goes to the others by weight.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # All windows below run over one row a source.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = by_source.withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), (place % len(weights) + 1).cast("int")))
    # Raising one level for all (target = level x weight), the source with the least size for its weight is full first.
    cap, fills = F.col("source_size") * float(repeats), Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = fills.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    full = F.coalesce(F.sum(cap).over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) * float(share) - full) / F.sum("weight").over(rest)
    # It grows while the next source would be full, and falls from there on: the highest is the one that holds for all.
    target = F.least(cap, F.max("level").over(every) * F.col("weight"))
    return weighed.withColumn("level", level).select("source", "source_size", target.alias("target"))


def schedule(shares: DataFrame, slots: int) -> DataFrame:
    """Give each of ``slots`` slots a source: ``slot``, ``source``, and ``turn``,
    its number among the source's slots, from 0.

    ``shares`` has each ``source`` and its ``target``.
    """
    upto = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row a source
    total = F.sum("target").over(Window.partitionBy())
    ends = shares.where("target > 0").select("source", F.round(F.sum("target").over(upto) / total * POINTS).cast("bigint").alias("high"))
    spans = ends.withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("high", F.col("source").asc_nulls_last())), F.lit(0))).where("low < high")
    width = POINTS // CELLS
    spans = spans.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") / width), F.floor((F.col("high") - 1) / width))))
    points = spans.sparkSession.range(slots).select(F.col("id").alias("slot"), (F.col("id") % POINTS * GOLDEN % POINTS).alias("point"))
    # At most a row for each cell and source: Spark measures them and broadcasts if they are few.
    chosen = points.withColumn("cell", F.floor(F.col("point") / width)).join(spans, "cell").where("point >= low and point < high")
    chosen = chosen.select("slot", "source", F.floor(F.col("slot") / SLOTS_TOGETHER).alias("stretch"), F.lit(1).cast("bigint").alias("one"))
    return running_totals(chosen, "source", "stretch", ["slot"], {"turn": "one"}).select("slot", "source", "turn")


def mix_sources(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, repeats: int = 2) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs`` (``doc_id``, ``source``, ``text``) to target weights.

    Returns the documents (``row``, ``doc_id``, ``size`` in words,
    ``source_size``, ``target``) and the mix: for each ``slot`` the pieces that fill
    it, with the document's ``row``, its first word ``start`` there, and ``length``.
    No piece is taken more than ``repeats`` times.  The same documents give the
    same mix.

    Null texts have no words; documents without words are in no slot.  Missing
    ids and sources are allowed, repeated rows are taken like others, and other columns are
    ignored.  An empty table gives an empty mix.
    """
    shuffled = F.xxhash64("doc_id", F.xxhash64("text"))
    sizes = keep(docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), shuffled.alias("shuffled")), "sizes")
    targets = keep(source_targets(sizes, weights, share, repeats), "targets")
    total = int(targets.agg(F.sum("target")).first()[0] or 0)
    block = max(1, min(BLOCK, total // LEAST_SLOTS))
    # Buckets are ranges of the shuffled order, as many as keep any source's share of one small.
    buckets = 16 * split_count(sizes)
    placed = running_totals(sizes.withColumn("bucket", F.pmod(F.shiftrightunsigned("shuffled", 8), F.lit(buckets))).withColumn("one", F.lit(1).cast("bigint")),
                            "source", "bucket", ["shuffled", "doc_id", "size"], {"first": "size", "number": "one"})
    known = placed.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    rows = keep(known.select(F.struct("source", "number").alias("row"), "doc_id", "source", "size", "first", "source_size", "target"), "placed-documents")

    ends = F.col("first") + F.col("size")
    pieces = (rows.where("size > 0").select("row", "source", "first", ends.alias("end"), F.explode(F.sequence(F.floor(F.col("first") / block), F.floor((ends - 1) / block))).alias("block"))
              .select("row", "source", "block", F.greatest("first", F.col("block") * block).alias("from"), F.least("end", (F.col("block") + 1) * block).alias("to"), "first"))
    slots = schedule(targets, -(-total // block))
    blocks = targets.select(F.col("source").alias("_source"), F.ceil(F.col("source_size") / block).alias("blocks"))
    filled = (slots.join(blocks, F.col("source").eqNullSafe(F.col("_source"))).where(F.col("turn") < F.col("blocks") * repeats)
              .select("slot", F.col("source").alias("_source"), (F.col("turn") % F.col("blocks")).alias("_block")))
    mix = (pieces.join(filled, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
           .select("slot", "row", (F.col("from") - F.col("first")).alias("start"), (F.col("to") - F.col("from")).alias("length")))
    return rows.select("row", "doc_id", "size", "source_size", "target"), mix


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    rows, mix = mix_sources(read_corpus(spark, base_dir, "documents"))
    taken = mix.groupBy("row").agg(F.sum("length").alias("taken"))
    return rows.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
