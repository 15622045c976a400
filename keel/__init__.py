"""keel: PySpark jobs for maintaining range-partitioned tables and analysing
database-operations data (error and DDL logs, maintenance history and
telemetry captured from a fleet of database servers).

Every job is a DataFrame plan built from Spark's built-in functions; the
writers keep their state in catalog tables so that a rerun or a resumed run
is exact.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "tables", "logs", "jobs"]
