"""Session settings and the shared work folder.

Jobs that write intermediate tables (partials, daily tables, archives,
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage; only a local session without it gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings the jobs are designed around: adaptive execution re-plans joins
# and coalesces shuffle partitions at run time, skew-join splitting guards
# the hot-domain keys, and all wall-clock values are read without a zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Tables that are written at the same time.
TABLES_AT_ONCE = 4


def build_session(master: str | None = None, app_name: str = "cdnpulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``.

    When it is unset, a local session gets a fresh temporary folder (as in
    tests); a cluster session must configure it, because a machine-local
    folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="cdnpulse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the work root for one job run."""
    return os.path.join(work_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def side_by_side(work: Callable, items: Iterable) -> list:
    """``work`` of every item, in their order, a few at a time.  Jobs that write
    separate tables then fill the cores that each leaves idle at its start and end."""
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        running = [pool.submit(inheritable_thread_target(work), item) for item in items]
        return [job.result() for job in running]
