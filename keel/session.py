"""Where jobs keep the tables and checkpoints they create.

All working state lives under the shared folder named by the session's
``spark.checkpoint.dir``.  When a session leaves it unset (a notebook or a
unit test), the session's warehouse directory is used instead and the
SparkContext's checkpoint directory is pointed there, so nothing is ever written to a
machine-local temporary folder behind the user's back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for working tables and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        # The setting is static once the session runs, so the fallback is
        # given to the SparkContext instead.
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        # Spark Connect sessions have no SparkContext; DataFrame.checkpoint
        # then uses the server's configured directory.
        pass
    return root.rstrip("/")


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def run_folder(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/keel/{name}-{run_id or new_run_id()}"


def run_database(spark: SparkSession, name: str) -> str:
    """Create a fresh catalog database, stored under the shared root, for the
    tables one run of a job creates.  Returns the database name."""
    run_id = new_run_id()
    db = f"keel_{name}_{run_id}"
    location = run_folder(spark, name, run_id)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    return db
