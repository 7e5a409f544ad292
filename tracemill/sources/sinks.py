"""Outputs of the enrichment: the enriched trace log, the raw archive and the
current trace table.

* The enriched log is JSON key/value records in the broker layout, keyed by
  message position (plus group for COMMITs), written by UTC day of broker
  time. A run appends what the log does not hold yet, so slices of one day add
  up and a rerun changes nothing; recomputed days replace the old ones.
* The raw archive is append-only Parquet partitioned by day. Before
  appending, records already archived at the same trace-log position are
  removed with an anti join on (day, partition, offset), which reads only the
  days being appended; so replays add nothing.
* The current table is kept as numbered versions under one folder; a run
  writes the next version and readers take the newest complete one.
"""

from __future__ import annotations

import re
from datetime import date
from functools import reduce
from operator import and_
from typing import Optional, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tracemill.functions.time import day_of
from tracemill.schema import DOCUMENT_COLUMNS, DOCUMENT_SCHEMA, TRACE_COLUMNS, TRACE_SCHEMA

#: Ids are random hex digits, which Parquet's default codec leaves at full length and this one nearly halves.
COMPRESSION = "zstd"
ARCHIVE_COLUMNS = TRACE_COLUMNS + ["day"]
ARCHIVE_KEY = ["day", "src_partition", "src_offset"]
_VERSION = re.compile(r"^v(\d{8})$")


def encode_enriched(enriched: DataFrame, topic: str = "_aggregatedTrace", keep: Sequence[str] = ()) -> DataFrame:
    """Enriched traces as JSON key and value text, null fields left out.

    The value holds the trace fields; the key the message position, plus the
    group for COMMITs. ``keep`` names extra columns to carry along.
    """
    value = F.to_json(F.struct(*DOCUMENT_COLUMNS))
    key = F.to_json(
        F.struct(
            "topic",
            "partition",
            "offset",
            F.when(F.col("type") == "COMMIT", F.col("groupId")).alias("groupId"),
        )
    )
    return enriched.select(key.alias("key"), value.alias("value"), F.lit(topic).alias("topic"), *keep)


def append_enriched_log(enriched: DataFrame, path: str, topic: str = "_aggregatedTrace") -> None:
    """Appends the encoded enriched stream by UTC day, without the records that the log holds already."""
    records = encode_enriched(enriched.withColumn("day", day_of("ts")), topic, keep=["day"])
    _append_new(records, path, ["day", "key", "value"])


def replace_enriched_days(enriched: DataFrame, days: Sequence[date], path: str, topic: str = "_aggregatedTrace") -> None:
    """Replaces whole days of the enriched log; a day without rows is left empty."""
    records = encode_enriched(enriched.withColumn("day", day_of("ts")), topic, keep=["day"])
    records.write.mode("overwrite").option("compression", COMPRESSION).option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    held = {r.day for r in read_table(enriched.sparkSession, path, records.schema).filter(F.col("day").isin(list(days))).select("day").distinct().collect()}
    fresh = {r.day for r in records.select("day").distinct().collect()}
    for day in sorted(held - fresh):
        # An empty file set under the day's own folder takes the place of its old rows.
        records.limit(0).drop("day").write.mode("overwrite").parquet(f"{path.rstrip('/')}/day={day}")


def read_enriched_log(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, StructType.fromDDL("key string, value string, topic string, day date")).select("key", "value", "topic")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet table, empty if its folder holds no data file yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _append_new(rows: DataFrame, path: str, key: Sequence[str]) -> None:
    """Appends rows, partitioned by day, whose key the table does not hold; only the rows' own days are compared."""
    spark = rows.sparkSession
    if path_exists(spark, path):
        days = [r.day for r in rows.select("day").distinct().collect()]
        existing = read_table(spark, path, rows.schema).filter(F.col("day").isin(days)).select(*key)
        matches = reduce(and_, [rows[c].eqNullSafe(existing[c]) for c in key])
        rows = rows.join(existing, matches, "left_anti")
    rows.write.mode("append").option("compression", COMPRESSION).partitionBy("day").parquet(path)


def publish_to_kafka(enriched: DataFrame, bootstrap_servers: str, topic: str = "_aggregatedTrace") -> None:
    """Writes the encoded enriched stream to a Kafka topic (needs the Kafka connector)."""
    (
        encode_enriched(enriched, topic)
        .select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder this process created in the same run (staging only)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


def make_folder(spark: SparkSession, path: str) -> None:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def path_state(spark: SparkSession, path: str) -> str:
    """Size and last change of a file or folder; empty if there is none."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return ""
    return f"{fs.getContentSummary(hpath).getLength()} {fs.getFileStatus(hpath).getModificationTime()}"


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def archive_rows(traces: DataFrame) -> DataFrame:
    """Decoded traces in the archive layout, with their UTC day."""
    return traces.withColumn("day", day_of("ts")).select(*ARCHIVE_COLUMNS)


def append_archive(traces: DataFrame, path: str) -> None:
    """Appends decoded traces not yet archived at their trace-log position."""
    _append_new(archive_rows(traces), path, ARCHIVE_KEY)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, StructType([*TRACE_SCHEMA.fields, StructField("day", DateType())])).select(*ARCHIVE_COLUMNS)


def append_quarantine(rejected: DataFrame, path: str) -> None:
    """Appends rejected records not yet quarantined at their trace-log position."""
    _append_new(rejected.withColumn("day", day_of("ts")), path, ARCHIVE_KEY)


def latest_version(spark: SparkSession, root: str) -> Optional[str]:
    """Path of the newest complete version of a versioned table, if any."""
    versions = sorted(n for n in _list_dirs(spark, root) if _VERSION.match(n))
    for name in reversed(versions):
        candidate = f"{root.rstrip('/')}/{name}"
        if path_exists(spark, candidate + "/_SUCCESS"):
            return candidate
    return None


def read_current_table(spark: SparkSession, root: str) -> Optional[DataFrame]:
    latest = latest_version(spark, root)
    if latest is None:
        return None
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(latest)


def write_current_table(table: DataFrame, root: str) -> str:
    """Writes the next version of the current table; returns its path."""
    return write_version(table.select(*DOCUMENT_COLUMNS), root)


def write_version(table: DataFrame, root: str) -> str:
    """Writes a table as the next version in a folder, beside the earlier ones; returns its path."""
    spark = table.sparkSession
    numbers = [int(_VERSION.match(n).group(1)) for n in _list_dirs(spark, root) if _VERSION.match(n)]
    target = f"{root.rstrip('/')}/v{(max(numbers) + 1 if numbers else 1):08d}"
    table.write.mode("errorifexists").option("compression", COMPRESSION).parquet(target)
    return target
