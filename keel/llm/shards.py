"""Dealing records out to weighted shards by rendezvous hashing.

Every shard draws a number for every record from the hash of the record's key
and the shard; the highest draw, scaled by weight, wins the record.  A shard's
draws do not depend on the other shards, so a new shard takes records only into
itself, its fair share from each, and a removed one gives up only its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keel.llm.corpus import read_corpus
from keel.llm.numbering import number_within


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) that wins the record with this key.

    A shard gets records in proportion to its weight; one of weight 0 gets
    none.  Records of equal keys, null among them, share a shard.
    """
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            # Uniform in (0, 1), from the hash's upper 53 bits.
            u = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
            draws.append(F.struct((F.lit(float(weight)) / -F.ln(u)).alias("draw"), F.lit(-shard).alias("shard")))
    if not draws:
        raise ValueError("no shard has a weight above 0")
    return -(F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def document_shards(spark: SparkSession, base_dir: str, shards: int = 24) -> DataFrame:
    """Each document's shard among ``shards`` of equal weight, its place there,
    and the shard it would have with one more.

    ``size`` is the text's UTF-8 bytes plus 8; a null text counts as empty.
    """
    docs = read_corpus(spark, base_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    placed = docs.select("doc_id", rendezvous_shard(F.col("doc_id"), [1] * shards).alias("shard"),
                         (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    sizes = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}  # one row a shard
    numbered = number_within(placed, "shard", sizes, ["doc_id", "text_crc32"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                           rendezvous_shard(F.col("doc_id"), [1] * (shards + 1)).alias("grown_shard"))
