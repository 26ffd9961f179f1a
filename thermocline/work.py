"""Where jobs keep the tables, checkpoints and intermediate results they write.

Everything goes under the folder the session names in ``spark.checkpoint.dir``
(the cluster's shared checkpoint folder), in a fresh sub-folder per job run,
so reruns never collide and a lost executor's work can be recomputed from
files every executor can read.  Only a local session without that setting
gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_ROOT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(_ROOT_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors before running jobs that write"
            )
        root = tempfile.mkdtemp(prefix="thermocline-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty location for one table or checkpoint of one job run."""
    return f"{work_root(spark)}/runs/{uuid.uuid4().hex}/{name}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared work folder.  It is computed once and
    survives a lost executor, since every executor can read the files."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
