"""Round storage for iterative jobs.

Each round's table is written as Parquet below the run's scratch folder,
partitioned by ``is_new`` (rows that changed in that round), and read back
with a known schema.  Writing cuts the lineage, survives executor loss and
gives the planner measured sizes.  Whether a round changed anything is a
file-system check for the ``is_new=true`` folder, not an extra Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aerograph.session import Scratch


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


class RoundStore:
    """Holds the latest round of an iteration and releases the one before."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.scratch = Scratch(spark, label)
        self.round = -1
        self.path: str | None = None
        self.schema: T.StructType | None = None

    def write(self, df: DataFrame) -> DataFrame:
        """Store ``df`` (which has a boolean ``is_new`` column) as the next round."""
        self.round += 1
        path = self.scratch.path(f"round-{self.round}")
        cols = [c for c in df.columns if c != "is_new"] + ["is_new"]
        df = df.select(*cols)
        self.schema = df.schema
        df.write.partitionBy("is_new").parquet(path)
        if self.path is not None:
            self.scratch.drop(self.path)
        self.path = path
        return self.state()

    def state(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def changed(self) -> bool:
        return path_exists(self.spark, f"{self.path}/is_new=true")

    def frontier(self) -> DataFrame:
        fields = [f for f in self.schema.fields if f.name != "is_new"]
        return self.spark.read.schema(T.StructType(fields)).parquet(f"{self.path}/is_new=true")

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write a side table of this run (not a round) and read it back."""
        path = self.scratch.path(name)
        df.write.parquet(path)
        return self.spark.read.parquet(path)
