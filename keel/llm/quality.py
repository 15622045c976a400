"""Quality rules whose cutoffs come with a guarantee.

A rule rejects texts in which a measure is too high.  How high is too high is
decided on documents that people labelled as good: a cutoff holds only if an
exact binomial test shows that all rules together reject few good documents.
The strata share one error allowance, so all cutoffs hold at once.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keel.llm.corpus import keep, read_corpus

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")
MEASURED = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_capitals bigint, n_marks bigint"
# What each rule compares: a share of the words or of their characters.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "exclamations": ("n_marks", "n_words"),
    "long_words": ("word_chars", "n_words"),
}
CUTS = 40
SHARES = [0.001 * 300 ** (i / (CUTS - 1)) for i in range(CUTS)]  # of all documents, what a rule's cutoffs reject


def measure(text: str | None) -> tuple[int, ...]:
    """Counts over a whole text, in the order of ``MEASURED``; all 0 for null."""
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    repeat_words = 0
    if len(set(windows)) < len(windows):
        seen, covered = Counter(windows), 0  # covered: up to which word
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeat_words += i + 3 - max(i, covered)
                covered = i + 3
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(SYMBOL.findall(text)), len(lines) - len(set(lines)), repeat_words,
            len(CAPITALS.findall(text)), text.count("!"))


def measures(text: Column) -> Column:
    """The counts of :func:`measure` as a struct."""
    @F.pandas_udf(MEASURED)
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=[c.split()[0] for c in MEASURED.split(", ")])

    return count(text)


def fails_base(m: str) -> Column:
    """Whether the measures in struct ``m`` show a text of under 50 words, or one
    of which over half stands in repeated three-word windows."""
    return (F.col(f"{m}.n_words") < 50) | (100 * F.col(f"{m}.n_repeat_words") > 50 * F.col(f"{m}.n_words"))


def share(m: str, rule: str) -> Column:
    over, under = RULES[rule]
    return F.coalesce(F.col(f"{m}.{over}") / F.nullif(F.col(f"{m}.{under}"), F.lit(0)), F.lit(0.0))


def rejects_few(rejected: int, good: int, limit: float, error: float) -> bool:
    """Whether ``rejected`` of ``good`` documents prove a rejection rate of at
    most ``limit``: at a higher rate, so few would be rejected with a
    probability of at most ``error`` (the exact binomial bound)."""
    total = 0.0
    for k in range(rejected + 1):
        log = (math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1)
               + k * math.log(limit) + (good - k) * math.log1p(-limit))
        total += math.exp(log)
        if total > error:
            return False
    return True


def tightening(caught: dict[int, Counter]) -> list[tuple[int, int]]:
    """In which order to tighten the rules: pairs of a rule and a place in ``SHARES``.

    ``caught`` counts, for each rule, known poor documents by how many of the
    rule's cutoffs they exceed.  Rules that catch many poor documents for what
    they reject of all documents come first, each from its mildest cutoff on.
    What catches less than twice its share is left out.
    """
    steps = []
    for rule, side in caught.items():
        best = 0.0
        for i in reversed(range(CUTS)):
            above = sum(n for level, n in side.items() if level >= CUTS - i) / side.total()
            best = max(best, above / (SHARES[i] + 0.005))  # a single document must not decide
            steps.append((-best, rule, i))
    return [(rule, i) for worth, rule, i in sorted(steps) if worth < -2]


def fit_cutoffs(measured: DataFrame, labels: DataFrame, limit: float = 0.02, error: float = 0.05) -> dict[str, dict[str, float]]:
    """For each stratum, the lowest cutoffs that together provably reject few.

    ``measured`` has ``doc_id``, ``stratum`` and struct ``m``.  Within a stratum
    all rules together reject at most the share ``limit`` of good documents;
    that this holds in every stratum has a probability of at least 1 - ``error``.
    Cutoffs are quantiles over all documents.  They are tightened one by one, in
    an order that good documents have no part in, until a test of all rules
    together fails; so a stratum needs one allowance, however many tests it has.
    With four strata, a stratum without some 220 good documents gets no rule.
    """
    rows = measured.where(~fails_base("m")).select("doc_id", "stratum", F.array(*[share("m", r) for r in RULES]).alias("values"))
    each = rows.select("doc_id", "stratum", F.posexplode("values").alias("rule", "value"))
    grid = each.groupBy("stratum", "rule").agg(F.percentile_approx("value", [1 - s for s in SHARES], 10_000).alias("cuts"))
    cuts = {(r["stratum"], r["rule"]): r["cuts"] for r in grid.collect()}
    if not cuts:
        return {}
    grid = measured.sparkSession.createDataFrame([(*k, c) for k, c in cuts.items()], "stratum string, rule int, cuts array<double>")
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    poor = (each.join(known.where("quality <= 0"), "doc_id").join(F.broadcast(grid), ["stratum", "rule"])
            .withColumn("level", F.size(F.filter("cuts", lambda c: c < F.col("value"))))
            .groupBy("stratum", "rule", "level").count().collect())
    caught: dict[str, dict[int, Counter]] = {}
    for r in poor:
        caught.setdefault(r["stratum"], {}).setdefault(r["rule"], Counter())[r["level"]] += r["count"]
    steps = {stratum: [(rule, cuts[stratum, rule][i]) for rule, i in tightening(side)] for stratum, side in caught.items()}
    ladder = measured.sparkSession.createDataFrame(list(steps.items()), "stratum string, steps array<struct<rule: int, cut: double>>")
    # Good documents by the first step that rejects them, from 1; 0 if none does.
    first = F.array_position(F.transform("steps", lambda s: F.get("values", s["rule"]) > s["cut"]), True)
    good: dict[str, Counter] = {}
    for r in (rows.join(known.where("quality > 0"), "doc_id").join(F.broadcast(ladder), "stratum")
              .groupBy("stratum", first.alias("step")).count().collect()):
        good.setdefault(r["stratum"], Counter())[r["step"]] = r["count"]
    strata, found = len({stratum for stratum, _ in cuts}), {}
    for stratum, side in good.items():
        rejected = 0
        for step, (rule, cut) in enumerate(steps[stratum], 1):
            rejected += side[step]
            if not rejects_few(rejected, side.total(), limit, error / strata):
                break
            found.setdefault(stratum, {})[list(RULES)[rule]] = cut
    return found


def passes(m: str, stratum: str, cutoffs: dict[str, dict[str, float]]) -> Column:
    """Whether the text passes the base check and every rule of its stratum."""
    verdict = ~fails_base(m)
    for name, rules in cutoffs.items():
        broken = F.lit(False)
        for rule, cut in rules.items():
            broken |= share(m, rule) > cut
        verdict &= ~((F.col(stratum) == name) & broken)
    return verdict


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's counts and whether it is kept; strata are languages."""
    docs = read_corpus(spark, base_dir, "documents")
    measured = keep(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), measures(F.col("text")).alias("m")), "measures")
    cutoffs = fit_cutoffs(measured, read_corpus(spark, base_dir, "labels"))
    return measured.select("doc_id", *[f"m.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                           fails_base("m").alias("base_failed"), passes("m", "stratum", cutoffs).alias("kept"))
