"""Session settings and the shared work folder of a job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, shuffle_partitions: int = 8,
                  app_name: str = "marketlens", **extra: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins at run time (broadcasting sides that turn out small, splitting skewed
    partitions), the time zone is pinned to UTC and Arrow carries data to Python workers in
    batches of at most 2048 rows and 64 MB, so batches of image rows stay small.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
        "spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20),
        "spark.ui.enabled": "false",
    }
    conf.update(extra)
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none (a local run), a fresh folder is made and registered as the
    checkpoint folder, so later calls and ``DataFrame.checkpoint`` use the same place.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            root = tempfile.mkdtemp(prefix="marketlens-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def write_once(df: DataFrame, name: str, by: tuple[str, ...] = ()) -> DataFrame:
    """The same rows, written as Parquet under the shared folder and read back.

    Later passes read only the columns they use, and a lost executor costs no recomputation. Passes over
    some values of the ``by`` columns, which come last, read only their rows.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one job run."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}") if "://" not in root \
        else f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
