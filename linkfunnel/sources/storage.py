"""Where jobs write: the cluster's shared checkpoint folder, fresh run folders, Parquet versions.

Tables are plain Parquet, so a change is a *new version*: a job reads the current version and
writes the next one to a new folder, never reading and overwriting one path in the same job.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share, from ``spark.checkpoint.dir``.

    Only a local-mode session with no setting gets a fresh folder of its own (tests, one-machine
    runs); on a cluster the setting is required, since a machine-local folder would not survive
    an executor loss.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        _ensure_checkpoint_dir(spark, conf)
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="linkfunnel-")
    spark.conf.set("spark.checkpoint.dir", folder)
    _ensure_checkpoint_dir(spark, folder)
    return folder


def _ensure_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def write_version(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return the table read back.

    Reading back cuts the lineage, so later steps do not recompute the job.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def fs_path(spark: SparkSession, path: str):
    """Hadoop file system and path object for ``path`` (works for any scheme the cluster mounts)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p))


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write one output of a run at ``path`` unless the run has finished it before, and read it back.

    The table is written beside ``path`` and takes that name when it is whole, so a write that stopped
    halfway is never read, and a run repeated after a stop neither doubles nor changes what is there. A
    folder without a ``_SUCCESS`` mark is someone else's unfinished work: it stays, and the next free name
    is used.
    """
    spark, at, tries = df.sparkSession, path, 0
    while exists(spark, at) and not exists(spark, f"{at}/_SUCCESS"):
        tries += 1
        at = f"{path}-retry{tries}"
    if not exists(spark, at):
        draft = f"{at}.{uuid.uuid4().hex[:12]}.draft"
        df.write.parquet(draft, partitionBy=partition_by)
        fs, written = fs_path(spark, draft)
        if not fs.rename(written, fs_path(spark, at)[1]):
            raise OSError(f"cannot give {draft} its name {at}")
    return spark.read.schema(df.schema).parquet(at)


def committed(spark: SparkSession, path: str) -> dict[str, str]:
    """Finished outputs below ``path``: for every folder matching it, one attempt with a ``_SUCCESS`` mark."""
    fs, p = fs_path(spark, f"{path.rstrip('/')}/attempt=*/_SUCCESS")
    attempts = sorted((status.getPath().getParent() for status in fs.globStatus(p) or []), key=str, reverse=True)
    return {str(a.getParent()): str(a) for a in attempts}


def write_batch_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Idempotent micro-batch output under ``path``: each attempt writes its own folder.

    A replayed batch finds a finished attempt and skips. Readers take finished attempts only, one for each
    batch, so files that a stopped attempt left are never counted. Nothing is deleted.
    """
    if committed(df.sparkSession, path):
        return
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path.rstrip('/')}/attempt={uuid.uuid4().hex}")
