"""Finding texts that are a known licence or licence notice.

Known texts and corpus texts are brought to one canonical form, without case,
punctuation, copyright lines and differences of spelling, and compared by the
digest of the whole form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keel.llm.corpus import read_corpus
from keel.llm.licence_texts import EQUIVALENT, KNOWN_TEXTS

# A line that begins with "(c)" is one only with a year: licences also number their clauses so.
COPYRIGHT_LINE = r"(?m)^[^\p{L}\n]*(?:(?:copyright|copr)\b[^\n]*?(?:\(c\)|©|\d{4})|\(c\)[^\n]*\b(?:19|20)\d{2}\b|©|all rights reserved)[^\n]*$"


def canonical_lines(text: Column) -> Column:
    """The text's words in canonical form, a blank between them, line by line."""
    text = F.regexp_replace(F.lower(text), r"\r\n?", "\n")
    text = F.when(text.rlike(COPYRIGHT_LINE), F.regexp_replace(text, COPYRIGHT_LINE, "")).otherwise(text)
    words = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    spelled = words
    for variant, usual in EQUIVALENT:
        spelled = F.regexp_replace(spelled, rf"\b{variant}\b", usual)
    variants = rf"\b(?:{'|'.join(v for v, _ in EQUIVALENT)})\b"
    return F.when(words.rlike(variants), spelled).otherwise(words)


def _digest(words: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(words, r"\s+", " ")), 256)


def find_licences(docs: DataFrame, known: list[tuple[str, str]] = KNOWN_TEXTS) -> DataFrame:
    """Where ``docs`` (``doc_id``, ``text``) hold known texts.

    One row for each find: ``doc_id``, ``line`` (0 if the whole document is the
    known text, else which line, from 1, is), ``licence`` and the ``digest``.
    A document of one line counts as a whole.  Null texts and texts without a
    letter or digit match nothing; repeated documents each give their rows.
    """
    spark = docs.sparkSession
    # As many rows as known texts.
    table = (spark.createDataFrame(sorted(set(known)), "licence string, text string")
             .select("licence", _digest(canonical_lines(F.col("text"))).alias("digest")).distinct())
    lines = F.split(F.col("words"), "\n")
    units = F.when(F.size(lines) > 1, F.concat(F.array("words"), lines)).otherwise(lines)
    found = (docs.select("doc_id", canonical_lines(F.col("text")).alias("words"))
             .select("doc_id", F.posexplode(units).alias("line", "unit"))
             .where(F.col("unit").rlike(r"[\p{L}\p{N}]"))
             .select("doc_id", "line", _digest(F.col("unit")).alias("digest")))
    return found.join(F.broadcast(table), "digest").select("doc_id", "line", "licence", "digest")


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence texts and notices among the documents."""
    return find_licences(read_corpus(spark, base_dir, "documents"))
