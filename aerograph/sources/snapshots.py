"""Tables replaced atomically by snapshot.

A table is a list of data folders.  Each commit writes new data folders, then
creates the next numbered entry in ``_versions`` listing the folders that
make up the new table.  Creating that small file without overwrite is the
commit: it is atomic, and of two concurrent writers only one can create a
given version.  Readers take the highest version, so they see the old table
or the new one, never a half-written mix; a failed write leaves no entry.

With a partition column, data is written one folder per partition value and
a commit may replace only some partitions: the new entry lists the rewritten
partitions from the new write and every other partition from before, so an
update costs in proportion to the partitions it touches, not to the table.
Each file keeps the partition column, so folders from different commits read
back as one table.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSIONS = "_versions"
_PART = "_part"


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str, partition_col: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_col = partition_col
        self._seen: int | None = None      # the version last read, which the next commit builds on
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # ------------------------------------------------------------ versions

    def _at_seen(self) -> list[str]:
        return [] if self._seen < 0 else self._entry(self._seen)

    def _latest(self) -> tuple[int, list[str]] | None:
        vdir = self._Path(f"{self.root}/{_VERSIONS}")
        if not self._fs.exists(vdir):
            return None
        versions = sorted(int(s.getPath().getName()) for s in self._fs.listStatus(vdir)
                          if s.getPath().getName().isdigit())
        if not versions:
            return None
        return versions[-1], self._entry(versions[-1])

    def _entry(self, version: int) -> list[str]:
        stream = self._fs.open(self._Path(f"{self.root}/{_VERSIONS}/{version:020d}"))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            folders = []
            line = reader.readLine()
            while line is not None:
                if line.strip():
                    folders.append(line.strip())
                line = reader.readLine()
        finally:
            stream.close()
        return folders

    def _publish(self, folders: list[str]) -> None:
        """Make ``folders`` the version after the one that this writer started from.

        The entry is written under a hidden name and then renamed, so a reader or a
        crash never meets half of it.  The rename fails if the version exists, that is,
        if another writer committed in between.
        """
        version = self._seen + 1
        entry = f"{self.root}/{_VERSIONS}/{version:020d}"
        draft = self._Path(f"{self.root}/{_VERSIONS}/.draft-{uuid.uuid4().hex}")
        out = self._fs.create(draft, False)
        try:
            out.write(bytearray("\n".join(folders).encode("utf-8")))
        finally:
            out.close()
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        files = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs.getUri(), conf)
        kind = getattr(self._jvm.org.apache.hadoop.fs, "Options$Rename")
        try:
            files.rename(self._fs.makeQualified(draft), self._fs.makeQualified(self._Path(entry)),
                         self.spark.sparkContext._gateway.new_array(kind, 0))
        except Py4JJavaError as error:
            self._fs.delete(draft, False)
            raise RuntimeError(f"version {version} of {self.root} was committed by another writer") from error
        self._seen = version

    def _write(self, df: DataFrame) -> list[str]:
        """Write ``df`` to a new folder; the data folders it produced."""
        base = f"{self.root}/data-{uuid.uuid4().hex}"
        if self.partition_col is None:
            df.write.parquet(base)
            return [base]
        # Range-partition on the partition value plus a row hash: each value
        # lands in a few contiguous tasks (few files per folder instead of one
        # per task and value), and a very large value still spreads over tasks.
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        spread = F.xxhash64(*[F.col(c) for c in df.columns])
        (df.withColumn(_PART, F.col(self.partition_col))
         .repartitionByRange(n, F.col(_PART), spread)
         .write.partitionBy(_PART).parquet(base))
        if not self._fs.exists(self._Path(base)):
            return []
        return [s.getPath().toString() for s in self._fs.listStatus(self._Path(base))
                if s.isDirectory() and s.getPath().getName().startswith(f"{_PART}=")]

    # ------------------------------------------------------------ reading

    def folders(self) -> list[str] | None:
        latest = self._latest()
        self._seen = -1 if latest is None else latest[0]
        return None if latest is None else latest[1]

    def read(self, partitions: list[str] | None = None, schema=None) -> DataFrame | None:
        """The current table, or only the partitions whose folder value is listed."""
        folders = self.folders()
        if folders is None:
            return None
        if partitions is not None:
            wanted = {f"{_PART}={v}" for v in partitions}
            folders = [f for f in folders if f.rsplit("/", 1)[-1] in wanted]
        reader = self.spark.read.option("recursiveFileLookup", "true")
        if schema is not None:
            reader = reader.schema(schema)
        if not folders:
            if schema is None:
                raise ValueError("an empty selection needs a schema")
            return self.spark.createDataFrame([], schema)
        return reader.parquet(*folders)

    # ------------------------------------------------------------ writing

    def commit(self, df: DataFrame) -> None:
        """Replace the whole table with ``df``."""
        if self._seen is None:
            self.folders()
        self._publish(self._write(df))

    def commit_partitions(self, df: DataFrame) -> None:
        """Replace the partitions present in ``df``; keep all others as they are."""
        if self.partition_col is None:
            raise ValueError("partial commits need a partition column")
        before = self.folders() if self._seen is None else self._at_seen()
        new = self._write(df)
        replaced = {f.rsplit("/", 1)[-1] for f in new}
        kept = [f for f in (before or []) if f.rsplit("/", 1)[-1] not in replaced]
        self._publish(kept + new)
