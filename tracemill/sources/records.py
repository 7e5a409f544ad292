"""Read the trace log and the business topics in the broker's record layout.

Stored logs are Parquet files with the columns of Spark's Kafka source
(key, value, topic, partition, offset, timestamp, headers). The same layout
comes straight from a Kafka cluster through ``format("kafka")`` with
``includeHeaders``; that path needs the Kafka connector on the classpath.
"""

from __future__ import annotations

from typing import Mapping, Optional

from pyspark.sql import DataFrame, SparkSession

from tracemill.schema import DOCUMENT_SCHEMA, RECORD_SCHEMA

TRACE_LOG = "trace_records"
UNREAD_LOG = "trace_backlog"
MESSAGE_LOG = "topic_messages"
STORED_TRACES = "trace_documents"
TABLES = (TRACE_LOG, UNREAD_LOG, MESSAGE_LOG, STORED_TRACES)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """A stored log in the record layout, read with the explicit schema."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """A stored current-trace table (one row per trace id)."""
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_trace_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_records(spark, table_path(tables_dir, TRACE_LOG))


def read_unread_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trace records that an earlier run had not read when it stopped."""
    return read_records(spark, table_path(tables_dir, UNREAD_LOG))


def read_message_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_records(spark, table_path(tables_dir, MESSAGE_LOG))


def read_stored_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_documents(spark, table_path(tables_dir, STORED_TRACES))


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Optional[str] = None,
    pattern: Optional[str] = None,
    options: Optional[Mapping[str, str]] = None,
) -> DataFrame:
    """A batch read of Kafka topics, with headers, in the record layout."""
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("includeHeaders", "true")
    )
    if pattern is not None:
        reader = reader.option("subscribePattern", pattern)
    else:
        reader = reader.option("subscribe", topics or "")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*RECORD_SCHEMA.fieldNames())
