"""Explicit schemas of the inputs and outputs.

Both logs use the broker's record layout. Trace keys and values travel as JSON
text inside it; the trace frame is the decoded value plus the record's broker
time and its own place in the trace log.
"""

from pyspark.sql import types as T

HEADER = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]
)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("headers", T.ArrayType(HEADER)),
    ]
)

CORRUPT = "_corrupt"

# The JSON trace value with its natural types; a field of another JSON type
# marks the record corrupt.
TRACE_VALUE_JSON = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("correlationId", T.StringType()),
        T.StructField("clientId", T.StringType()),
        T.StructField("groupId", T.StringType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

# Only the fields needed to say why a value was rejected; text fields accept
# any JSON value, so this parse fails only on text that is not JSON.
TRACE_VALUE_LENIENT_JSON = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

TRACE_KEY_JSON = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("groupId", T.StringType()),
        T.StructField("correlationId", T.StringType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

TRACE_TYPES = ("SEND", "ACK", "CONSUME", "COMMIT")

# Columns of a decoded trace, in output order.
VALUE_COLUMNS = [
    "id",
    "type",
    "date",
    "topic",
    "partition",
    "offset",
    "correlationId",
    "clientId",
    "groupId",
]
LOG_COLUMNS = ["ts", "src_partition", "src_offset"]
TRACE_COLUMNS = VALUE_COLUMNS + LOG_COLUMNS
ENRICHED_COLUMNS = VALUE_COLUMNS + ["durationMs"] + LOG_COLUMNS
DOCUMENT_COLUMNS = VALUE_COLUMNS + ["durationMs"]
POSITION = ["topic", "partition", "offset"]

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("correlationId", T.StringType()),
        T.StructField("clientId", T.StringType()),
        T.StructField("groupId", T.StringType()),
        T.StructField("durationMs", T.LongType()),
    ]
)

TRACE_SCHEMA = T.StructType(
    [f for f in DOCUMENT_SCHEMA.fields if f.name != "durationMs"]
    + [
        T.StructField("ts", T.TimestampType()),
        T.StructField("src_partition", T.IntegerType()),
        T.StructField("src_offset", T.LongType()),
    ]
)

ENRICHED_SCHEMA = T.StructType(
    list(DOCUMENT_SCHEMA.fields)
    + [
        T.StructField("ts", T.TimestampType()),
        T.StructField("src_partition", T.IntegerType()),
        T.StructField("src_offset", T.LongType()),
    ]
)
