"""Session-level helpers: where durable intermediate data lives, and table loading.

Every job that cuts lineage (iterative mining and clustering) or writes a report
needs a folder that all executors share. That folder is the one the cluster names
in ``spark.checkpoint.dir``. It is read from the session; only a local session
without one gets a fresh scratch folder, so that tests and laptops work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a scratch one only for local sessions.

    ``spark.checkpoint.dir`` is a core setting fixed when the session starts, so a
    missing folder is registered with ``SparkContext.setCheckpointDir`` instead.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CONF_KEY, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(
            f"{_CONF_KEY} is not set; a cluster job needs a shared folder for checkpoints and reports"
        )
    root = tempfile.mkdtemp(prefix="quarry-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared checkpoint root for one run's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and return a plan that reads it back.

    Used between the rounds of iterative jobs so that plans do not grow with the
    number of rounds and a lost executor never forces recomputation from the start.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
