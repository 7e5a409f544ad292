"""Tables that an operation writes between its steps.

They lie in the folder shared by the cluster, so a lost executor costs no more
than the tasks it ran.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tracemill.session import work_root


class Workspace:
    """A new folder under the session's shared work folder."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.path = f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Writes a table and returns it as read from storage."""
        at = f"{self.path}/{name}"
        df.write.parquet(at)
        return self.spark.read.schema(df.schema).parquet(at)

    def drop(self, name: str) -> None:
        """Deletes a table that this workspace wrote and nothing reads any more."""
        at = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        at.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(at, True)
