"""Count rows that break key, check and not-null rules.

A check fails only when its condition is false (NULL passes); a key counts
NULL values as equal, so several NULL keys are a violation, and even one
NULL primary key is.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named rule of a table: either ``holds``, a SQL condition on each row (NULL
    passes), or ``unique``, columns that no two rows share (NULLs are equal).
    A unique rule can be limited to the rows for which ``where`` is true."""

    name: str
    holds: str | None = None
    unique: tuple[str, ...] = ()
    where: str | None = None


def with_broken_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``broken_rules``, the names of the rules that each row breaks, in
    order.  A row that breaks one still counts for the others."""
    out, marks = df, []
    for i, rule in enumerate(rules):
        if rule.unique:
            own = F.coalesce(F.expr(rule.where), F.lit(False)) if rule.where else F.lit(True)
            # Only keys that repeat are joined back: a frequent one is a single row there.
            again = (df.where(own).groupBy(*[F.col(c).alias(f"_{i}_{c}") for c in rule.unique]).agg(F.count("*").alias("_n"))
                     .where("_n > 1").withColumn(f"_{i}_again", F.lit(True)).drop("_n"))
            same = own
            for c in rule.unique:
                same = same & df[c].eqNullSafe(F.col(f"_{i}_{c}"))
            out = out.join(again, same, "left")
            marks.append(F.when(F.col(f"_{i}_again"), F.lit(rule.name)))
        else:
            marks.append(F.when(~F.expr(rule.holds), F.lit(rule.name)))
    broken = F.filter(F.array(*marks), lambda name: name.isNotNull()) if marks else F.array().cast("array<string>")
    return out.select(*[df[c] for c in df.columns], broken.alias("broken_rules"))


def count_broken_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``rule`` and ``violating_rows`` for each rule that some row breaks."""
    return with_broken_rules(df, rules).select(F.explode("broken_rules").alias("rule")).groupBy("rule").agg(F.count("*").alias("violating_rows"))


def constraint_violations(df: DataFrame, primary_key: Sequence[str] | str | None = None,
                          checks: Sequence[tuple[str, object]] = (), not_null: Sequence[str] = (),
                          unique: Sequence[Sequence[str]] = (), row_key: str | None = None) -> DataFrame:
    """One row per rule: ``rule``, ``violating_rows``, ``violating_keys``.

    ``checks`` are (name, Column) pairs; ``not_null`` names columns; rules
    are named ``pk_<cols>``, ``uq_<cols>``, the check name and
    ``nn_<column>``.  ``violating_keys`` counts distinct key values (for a
    key rule) or distinct ``row_key`` values of failing rows (others;
    default: the primary key's first column).
    """
    pk = [primary_key] if isinstance(primary_key, str) else list(primary_key or [])
    ident = row_key or (pk[0] if pk else None)
    parts = []
    for kind, cols in ([("pk", pk)] if pk else []) + [("uq", list(u)) for u in unique]:
        per_key = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        any_null = F.lit(False)
        for c in cols:
            any_null = any_null | F.col(c).isNull()
        bad = (F.col("n") > 1) | any_null if kind == "pk" else (F.col("n") > 1)
        parts.append(per_key.where(bad).agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violating_rows"),
            F.count(F.lit(1)).alias("violating_keys"),
        ).select(F.lit(f"{kind}_{'_'.join(cols)}").alias("rule"), "violating_rows", "violating_keys"))
    row_rules = [(name, ~F.coalesce(cond, F.lit(True))) for name, cond in checks]
    row_rules += [(f"nn_{c}", F.col(c).isNull()) for c in not_null]
    if row_rules:
        aggs = []
        for i, (_, failed) in enumerate(row_rules):
            aggs.append(F.count_if(failed).alias(f"r{i}"))
            key_expr = F.when(failed, F.col(ident)) if ident else F.lit(None)
            aggs.append(F.count_distinct(key_expr).alias(f"k{i}"))
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{name}', r{i}, k{i}" for i, (name, _) in enumerate(row_rules))
        parts.append(wide.selectExpr(f"stack({len(row_rules)}, {stack}) as (rule, violating_rows, violating_keys)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
