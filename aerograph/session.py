"""Session helpers: a configured SparkSession and a per-run scratch folder.

Iterative jobs cut their lineage by writing each round as a Parquet table in a
folder below the session's ``spark.checkpoint.dir``.  On a cluster that setting
must name shared storage (HDFS, S3, ...), so it is read from the session and
never invented there.  Only a local-mode session without the setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "aerograph", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, taken from the session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="aerograph-ckpt-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    raise RuntimeError(
        "spark.checkpoint.dir is not set; iterative jobs need a shared folder "
        "(HDFS, S3, ...) to write their rounds to")


class Scratch:
    """A unique folder of this run below the checkpoint root.

    ``drop`` deletes only paths this object handed out, so a job can release
    superseded rounds without touching anything it did not create.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.base = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
        self._made: set[str] = set()

    def path(self, name: str) -> str:
        p = f"{self.base}/{name}"
        self._made.add(p)
        return p

    def drop(self, path: str) -> None:
        if path not in self._made:
            raise ValueError(f"refusing to delete a path this run did not create: {path}")
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.delete(hpath, True)
        self._made.discard(path)
