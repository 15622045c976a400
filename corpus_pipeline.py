"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the documents that the one
before kept and returns those that it keeps, with the columns of ``documents``;
the last returns where each document's pieces go.  ``run`` writes every stage's
result to the shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keel.llm.corpus import keep, read_corpus
from keel.llm.near_copies import near_copy_groups
from keel.llm.packing import pack_documents
from keel.llm.quality import fit_cutoffs, measures, passes
from keel.llm.text_encoder import tokenizer_file
from keel.llm.toxicity import fit_toxicity

TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold."""
    model = fit_toxicity(docs, read_corpus(spark, sf_dir, "labels"))
    return docs.where(model.column(F.col("text")) < TOXIC)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language."""
    measured = keep(docs.select(F.struct("*").alias("doc"), measures(F.col("text")).alias("m")), "measured-documents")
    measured = measured.withColumn("stratum", F.coalesce("doc.lang", F.lit("")))
    cutoffs = fit_cutoffs(measured.select("doc.doc_id", "stratum", "m"), read_corpus(spark, sf_dir, "labels"))
    return measured.where(passes("m", "stratum", cutoffs)).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that of the smallest id.

    Documents without an id stay only where their whole group has none.  Of
    repeated rows one stays; different texts that share an id are judged apart.
    """
    first = near_copy_groups(docs).where("leads").select("doc_id", "digest").distinct()
    same = docs["doc_id"].cast("bigint").eqNullSafe(first["doc_id"]) & (F.xxhash64(docs["text"]) == first["digest"])
    return docs.join(first, same, "left_semi").dropDuplicates(["doc_id", "text"])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' places in sequences of 1,024 ids."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
