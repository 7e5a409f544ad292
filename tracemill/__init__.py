"""tracemill: message-trace enrichment and analytics on Apache Spark.

Producers and consumers emit one trace per SEND, ACK, CONSUME and COMMIT of a
business message. tracemill decodes the raw trace log, ties every trace to the
position (topic, partition, offset) of its message, measures acknowledgement,
end-to-end and commit latency, keeps one current row per trace id and derives
operational reports from it, in batch (DataFrames) and continuously
(Structured Streaming).
"""

from tracemill.config import TraceConfig

__all__ = ["TraceConfig"]
