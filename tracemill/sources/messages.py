"""Correlation ids of business messages.

A message is traced when its headers hold the correlation header. Header
names repeat and order matters: the last header of that exact name wins, and
its value is read as UTF-8 with invalid bytes replaced. Only the headers and
the position are read; keys and payloads are pruned at the scan.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.config import DEFAULT_CONFIG, TraceConfig
from tracemill.functions.text import utf8_text

MESSAGE_POSITION = ["topic", "partition", "offset"]


def last_header(headers: Column, name: str) -> Column:
    """The last header struct with exactly this name, or null."""
    return F.try_element_at(F.filter(headers, lambda h: h["key"] == F.lit(name)), F.lit(-1))


def select_topics(
    messages: DataFrame, topics: Optional[Sequence[str]] = None, pattern: Optional[str] = None
) -> DataFrame:
    """Messages of the listed topics, or of topics matching a pattern; all by default."""
    if topics is not None:
        messages = messages.filter(F.col("topic").isin(list(topics)))
    if pattern is not None:
        messages = messages.filter(F.col("topic").rlike(pattern))
    return messages


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message position; repeated deliveries are identical copies."""
    return messages.dropDuplicates(MESSAGE_POSITION)


def extract_correlation(messages: DataFrame, config: TraceConfig = DEFAULT_CONFIG, dedupe: bool = True) -> DataFrame:
    """Correlation id, position and broker time of each traced message.

    Repeated deliveries are removed unless ``dedupe`` is off (streams remove
    them before, with a watermark).
    """
    header = last_header(F.col("headers"), config.header_name)
    picked = (
        select_topics(messages, config.topics, config.topic_pattern)
        .select(*MESSAGE_POSITION, F.col("timestamp").alias("ts"), header.alias("h"))
        .filter(F.col("h").isNotNull() & F.col("h")["value"].isNotNull())
    )
    out = picked.select(*MESSAGE_POSITION, utf8_text(F.col("h")["value"]).alias("correlationId"), "ts")
    return distinct_messages(out) if dedupe else out
