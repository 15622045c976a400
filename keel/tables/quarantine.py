"""Load rows that keep all rules, and set the others aside."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keel.operators.constraints import Rule, with_broken_rules
from keel.tables import store
from keel.tables.history import History, split_name


def load_valid_rows(spark: SparkSession, source: DataFrame, target: str, quarantine: str, rules: Sequence[Rule],
                    history: History | None = None) -> DataFrame:
    """Append the rows of ``source`` that keep all ``rules`` to the
    range-partitioned table ``target``, and write the others to the new table
    ``quarantine``, with ``broken_rules``, the names of the rules they break.

    Every row goes to exactly one of the two.  Returns the rows set aside.
    """
    if store.table_exists(spark, quarantine):
        raise ValueError(f"{quarantine} already exists")
    valid = F.size("broken_rules") == 0
    # Judged once, so that both writes see the same verdicts.
    with store.staged(spark, with_broken_rules(source, rules), f"{quarantine}_judged") as judged:
        store.append(spark, store.load(spark, target), judged.where(valid).drop("broken_rules"))
        judged.where(~valid).write.format("parquet").saveAsTable(quarantine)
        if history:
            loaded = judged.where(valid).count()
            history.log("LOAD_VALID_ROWS", *split_name(target), rows_affected=loaded, command_text=f"{judged.count() - loaded} rows set aside in {quarantine}")
    return spark.table(quarantine)
