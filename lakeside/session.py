"""Where jobs keep their intermediate and output files.

Jobs that write (layouts, keyed tables, ledgers, stream sinks and checkpoints) put their
files under the shared folder the cluster names in ``spark.checkpoint.dir``.  On a
cluster that folder is on shared storage, so a lost executor or a restarted driver still
finds everything.  Only a local-mode session without the setting gets a fresh temporary
folder of its own, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job files, taken from the session.

    Reads ``spark.checkpoint.dir`` (or a directory set with ``setCheckpointDir``).  If
    neither is set and the session runs in local mode, a fresh temporary folder is
    created and registered as the checkpoint directory.  A cluster session without the
    setting is an error: a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lakeside jobs")
        root = tempfile.mkdtemp(prefix="lakeside-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of the job ``name``."""
    return f"{shared_root(spark)}/lakeside/{name}-{uuid.uuid4().hex[:12]}"


def unique_name(name: str) -> str:
    """A catalog-safe unique table or view name derived from ``name``."""
    return f"{name}_{uuid.uuid4().hex[:10]}"


def read_with(spark: SparkSession, settings: dict[str, str], read: Callable[[SparkSession], DataFrame]) -> DataFrame:
    """What ``read`` gives for a session like ``spark`` that has these ``settings`` too.

    Spark lists and splits a table's files by the settings of the session that reads it.  The
    result belongs to ``spark`` itself, whose settings stay as they are."""
    reader = spark.newSession()
    for name, value in (spark.conf.getAll | settings).items():
        if reader.conf.isModifiable(name):
            reader.conf.set(name, value)
    reader.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    view = unique_name("read")
    read(reader).createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)
