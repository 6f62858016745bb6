"""Access to a folder of input tables, one Parquet dataset per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LOG_LINES = "log_lines"
COLLECTOR_LINES = "collector_lines"
BUSY_LINES = "busy_lines"
LOG_MESSAGES = "log_messages"
DOMAIN_CONF = "domain_conf"
NODE_CONF = "node_conf"
IP_RANGES = "ip_ranges"
COMMIT_OFFSETS = "commit_offsets"
FAILED_ROWS = "failed_rows"
HIT_HISTORY = "hit_history"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))
