"""Session settings the jobs rely on, and where jobs keep their working files.

All event times are handled as UTC. Jobs set the session time zone to UTC so
that casts between instants and wall-clock values, and the JSON wire format,
never depend on where the cluster runs.

Working files (streaming checkpoints, landed topics, job outputs) live under
the shared folder the cluster names in ``spark.checkpoint.dir``. Only a local
session without that setting gets a fresh private folder, the way tests run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Make the session compute and render times in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    On a local session without ``spark.checkpoint.dir`` a new private folder is
    made and registered; a cluster session without the setting is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    made = tempfile.mkdtemp(prefix="telemetra-")
    sc.setCheckpointDir(made)
    return (sc.getCheckpointDir() or made).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder for one run of a job, unique to that run, under the shared folder."""
    root = shared_dir(spark)
    path = f"{root}/telemetra-runs/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def write_once(rows: DataFrame, path: str) -> bool:
    """Write ``rows`` as Parquet to ``path`` unless a complete write is already there.

    A complete write carries Spark's ``_SUCCESS`` marker; then nothing is
    written (the rows are the same, since a micro-batch is replayed from the
    same offsets). Only an incomplete leftover of an earlier attempt at this
    same folder is replaced. Returns whether the rows were written.
    """
    if path_exists(rows.sparkSession, f"{path.rstrip('/')}/_SUCCESS"):
        return False
    rows.write.mode("overwrite").parquet(path)
    return True
