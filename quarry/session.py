"""Where jobs keep their tables and progress.

Every job writes its results and progress under one shared root so that a restarted
job on another machine finds them. The root is, in order of preference:

1. the session setting ``quarry.output.dir``;
2. the cluster's shared checkpoint folder (``spark.checkpoint.dir``);
3. the session's warehouse folder (``spark.sql.warehouse.dir``), unless that is a local
   folder of the driver while the executors run on other machines.

Nothing here ever deletes a path.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "quarry.output.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write tables and progress."""
    for key in (OUTPUT_DIR_KEY, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    one_machine = re.match(r"local(\[|$)", spark.sparkContext.master)
    if not one_machine and re.match("file:|/|[^:]*$", warehouse):
        raise ValueError(
            f"the warehouse folder {warehouse} is local to each machine; set {OUTPUT_DIR_KEY} or "
            "spark.checkpoint.dir to a folder that all executors share"
        )
    return warehouse


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared root when the session has no
    checkpoint folder yet (for example a bare local session)."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/_rdd_checkpoints")


def fingerprint(*parts: object) -> str:
    """A short stable hash of a job's inputs and parameters, used to name its
    progress folder so that a rerun of the same job finds it again."""
    text = "\x1f".join(repr(p) for p in parts)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


def file_versions(spark: SparkSession, df: DataFrame) -> list[tuple[str, int, int]]:
    """Path, size and modification time of every file that ``df`` reads, so that progress
    made on a table ends when the table is replaced under the same name."""
    conf, path_of = spark._jsc.hadoopConfiguration(), spark._jvm.org.apache.hadoop.fs.Path
    found = []
    for name in sorted(df.inputFiles()):
        path = path_of(spark._jvm.java.net.URI(name))
        status = path.getFileSystem(conf).getFileStatus(path)
        found.append((name, status.getLen(), status.getModificationTime()))
    return found


def job_dir(spark: SparkSession, job: str, key: str) -> str:
    """Stable folder of one job instance (same job, inputs and parameters)."""
    return f"{shared_root(spark)}/quarry/{job}/{key}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's output tables; never reused, never removed."""
    return f"{shared_root(spark)}/quarry/{job}/run-{uuid.uuid4().hex}"
