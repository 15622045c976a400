"""The weekly-partitioned error log: building log rows, writing the log and
maintaining its weekly partitions."""
